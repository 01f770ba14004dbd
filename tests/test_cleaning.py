"""The clean incident table: schema, profiles, plan shape and partition independence."""


from blotter.jobs import cleaning as jobs
from blotter.plans import cleaning
from blotter.schema import CLEAN_COLUMNS, CLEAN_NAMES
from blotter.sources.tables import read_staging, read_table


def test_clean_table_schema_and_rows(spark, sf001):
    for profile in ("analysis", "etl"):
        clean = cleaning.clean_incidents(read_staging(spark, sf001), read_table(spark, sf001, "code_labels"), profile)
        assert [(f.name, f.dataType.simpleString()) for f in clean.schema.fields] == CLEAN_COLUMNS
    staging = read_staging(spark, sf001)
    clean = cleaning.clean_incidents(staging, read_table(spark, sf001, "code_labels"))
    assert clean.count() == staging.drop("id", "_c0").distinct().count()


def test_profiles_differ_only_where_intended(spark, sf001):
    a = jobs.clean_incidents(spark, sf001)
    e = jobs.clean_incidents_etl(spark, sf001)
    same = [c for c in CLEAN_NAMES if c not in ("crime_description", "crime_location", "weapon_description", "street_address", "victim_gender", "delay_category", "time_slot")]
    assert a.select(*same).exceptAll(e.select(*same)).count() == 0


def test_no_python_in_cleaning_plan(spark, sf001):
    clean = jobs.clean_incidents(spark, sf001)
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_result_independent_of_partitioning(spark, sf001):
    staging = read_staging(spark, sf001)
    labels = read_table(spark, sf001, "code_labels")
    one = cleaning.clean_incidents(staging.repartition(1), labels)
    many = cleaning.clean_incidents(staging.repartition(13), labels)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_window_filter_reaches_parquet_scan(spark, sf001):
    from blotter.jobs import loading

    plan = loading.staging_window(spark, sf001, "2024-03-01")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date_rptd), GreaterThanOrEqual(date_rptd" in plan


def test_report_scan_prunes_columns(spark, sf001):
    from blotter.jobs import reports

    plan = reports.by_case_status(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<dr_no:string" in plan


def test_csv_export_has_no_index_column(spark, sf001, scratch):
    back = jobs.clean_csv_export(spark, sf001, ds="2024-03-01", target=scratch)
    header = spark.read.text(f"{scratch}/clean_incidents_2024-03-01.csv").first().value
    assert header.split(",") == CLEAN_NAMES
    assert back.count() == jobs.clean_incidents(spark, sf001).count()


def test_report_suite_matches_single_reports(spark, sf001, scratch):
    from blotter.jobs import reports as report_jobs
    from blotter.plans import suite

    written = suite.run_reports(
        spark, read_staging(spark, sf001), read_table(spark, sf001, "code_labels"), scratch, names=["top_crimes", "delay_mix", "by_descent"]
    )
    for name, folder in written.items():
        got = spark.read.parquet(folder)
        want = getattr(report_jobs, name)(spark, sf001)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name


def test_reports_independent_of_shuffle_partitions(spark, sf001):
    from blotter.operators.dedup import incidents
    from blotter.plans import reports

    labels = read_table(spark, sf001, "code_labels")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            inc = incidents(read_staging(spark, sf001).repartition(int(parts)))
            results.append(
                [
                    sorted(reports.delay_mix(inc).collect()),
                    reports.top_crimes(inc).collect(),
                    sorted(reports.area_by_descent(inc, labels).collect()),
                    sorted(reports.hour_by_descent(inc, labels).collect()),
                ]
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
