"""blotter: incident-report analytics on Spark.

Loads police incident reports from paged API responses, CSV extracts and a
staging table; deduplicates, decodes, cleans and enriches them; profiles data
quality; builds frequency, ranking, distribution and reporting-delay tables;
and decomposes and forecasts many monthly series at once.  Every operator is a
DataFrame -> DataFrame function, so Catalyst plans each job as a whole.
"""

__version__ = "0.1.0"
