"""Column expressions: parsing, decoding, binning and text tidying.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it runs inside whole-stage code generation on the JVM.
Two cleaning profiles exist: ``"analysis"`` (the notebook's rules, whose
results match their labels) and ``"etl"`` (the production job's rules,
quirks included).
"""

PROFILES = ("analysis", "etl")


def check_profile(profile: str) -> str:
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, got {profile!r}")
    return profile
