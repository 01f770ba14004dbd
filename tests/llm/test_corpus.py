"""Language, benchmark leaks, shards and the stages of the corpus pipeline."""

import random
import zlib

import pytest

from blotter.llm import decontamination, language, sharding

ITEM = "Which of the rivers that cross the old town was dammed twice before the mill burned down?"


def edit_distance(item, text):
    """Smallest number of edits between ``item`` and any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row, last = [i], row
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance():
    pick = random.Random(1)
    for _ in range(300):
        item, text = ("".join(pick.choices("abc", k=pick.randint(1, n))) for n in (12, 30))
        assert decontamination.best_end(item, text)[0] == edit_distance(item, text)


def test_items_in_documents(spark):
    texts = [None, "", "nothing here", f"before {ITEM} after", ITEM.upper().replace(" ", "\n "), ITEM.replace("rivers", "rivrs").replace("mill", "mall"), ITEM[:60]]
    given = spark.createDataFrame([(k, x, "other") for k, x in enumerate(texts)], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, ""), (7, ITEM)], "item_id long, text string")
    found = decontamination.find_items(given, items).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(3, 7, 0), (4, 7, 0), (5, 7, 2)]
    assert [r.doc_id for r in decontamination.drop_contaminated(given, items).orderBy("doc_id").collect()] == [0, 1, 2, 6]
    assert decontamination.find_items(given, items.where("item_id < 0")).count() == 0


def test_items_without_own_ids(spark):
    other = "How many of the lamps along the northern quay still burned when the last ferry came in?"
    given = spark.createDataFrame([(1, ITEM), (2, other), (3, "nothing here")], "doc_id long, text string")
    for item_id in (7, None):
        items = spark.createDataFrame([(item_id, ITEM), (item_id, other), (item_id, other.upper())], "item_id long, text string")
        found = decontamination.find_items(given, items).collect()
        assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(1, item_id, 0), (2, item_id, 0)]
        assert [r.doc_id for r in decontamination.drop_contaminated(given, items).collect()] == [3]


def test_labelled_texts_without_letters(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang")
    empty = spark.createDataFrame([("", "en"), ("12 !", "en"), ("\u2014 7", "xx")], "text string, lang string")
    plain, model = language.fit(documents), language.fit(documents.unionByName(empty))
    assert model.languages == plain.languages
    assert model.least.min() > 0.5 * plain.least.min() > 0
    assert model.nearest("漢字仮名" * 9)[2]


def test_languages(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit(documents.where(~language.held_out()))
    checked = documents.where(language.held_out()).select("doc_id", "lang")
    found = language.identify(documents, model).join(checked, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert not any(r.rejected for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "漢字仮名" * 9)], "doc_id long, text string")
    assert [(r.lang_pred, r.rejected) for r in language.identify(odd, model).orderBy("doc_id").collect()][:3] == [("und", True)] * 3
    assert [r.doc_id for r in language.keep_identified(odd, model).collect()] == []
    assert language.identify(odd, language.fit(documents.where("doc_id < 0"))).where("lang_pred != 'und'").count() == 0


def test_shards_of_equal_bytes(spark):
    pick = random.Random(9)
    texts = [None, "", "é" * 500, *["x" * pick.randint(0, 300) for _ in range(3000)]]
    given = spark.createDataFrame([(k, x, "other") for k, x in enumerate(texts)], "doc_id long, text string, shard string")
    rows = sharding.shard_documents(given, 5, 512).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == [(k, len((x or "").encode()) + 8, zlib.crc32((x or "").encode())) for k, x in enumerate(texts)]
    loads = [sum(r.size for r in rows if r.shard == s) for s in range(5)]
    assert max(loads) < 1.01 * min(loads)
    for s in range(5):
        places = sorted(r.slot for r in rows if r.shard == s)
        assert places == list(range(len(places)))
    assert sharding.shard_documents(given.where("doc_id < 0"), 5).count() == 0


def test_pipeline_stages(spark, sf001):
    pipeline = pytest.importorskip("corpus_pipeline")
    documents = spark.read.parquet(f"{sf001}/documents.parquet").limit(150)
    folder = f"{sf001}"
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, documents, folder)
        assert kept.columns == documents.columns
        ids = [r.doc_id for r in kept.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and 0 < len(ids) <= documents.count()
        documents = documents.where(documents.doc_id.isin(ids))
    packed = pipeline.STAGES[-1][1](spark, documents, folder)
    assert packed.select("doc_id").distinct().count() == len(ids)


def test_rebalancing_moves_few_slots(spark):
    sizes = spark.createDataFrame([(k, 100 + k % 7) for k in range(200)], "virtual_slot int, bytes long")
    first = sharding.balance(sizes, 5)
    old = {r.virtual_slot: r.shard for r in first.collect()}
    # Twenty slots of one shard grow tenfold, and one slot is new.
    grown = {k: (100 + k % 7) * (10 if k in [x for x in range(200) if old[x] == 2][:20] else 1) for k in range(200)} | {500: 90}
    new_sizes = spark.createDataFrame(list(grown.items()), "virtual_slot int, bytes long")
    second = sharding.rebalance(first, new_sizes, 5)
    new = {r.virtual_slot: r.shard for r in second.collect()}
    assert {r.version for r in second.collect()} == {2} and new.keys() == grown.keys()
    assert all(new[k] == old[k] for k in old if old[k] != 2)
    loads = [sum(n for k, n in grown.items() if new[k] == s) for s in range(5)]
    assert max(loads) < 1.15 * sum(loads) / 5
    more = {r.virtual_slot: r.shard for r in sharding.rebalance(first.unionByName(second), new_sizes, 6).collect()}
    assert set(more.values()) == set(range(6))
    assert sum(more[k] != new[k] for k in new) < len(new) / 3
