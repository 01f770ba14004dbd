"""Readers and writers: stored tables, API pages, CSV extracts, staging and sinks."""
