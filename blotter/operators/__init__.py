"""DataFrame -> DataFrame operators: dedup, lookups, profiling, frequency,
sketches, time series and upserts."""
