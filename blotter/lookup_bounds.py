"""Row bounds under which a dimension table is broadcast to every task."""

# Code dictionaries and top-k lists.
DIMENSION_BROADCAST_MAX_ROWS = 200_000
# One header row per CSV extract file.
HEADER_BROADCAST_MAX_ROWS = 100_000
# Distinct report dates of one load window.
DATES_BROADCAST_MAX_ROWS = 100_000
