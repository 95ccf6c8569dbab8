"""Default plan parameters, for the six weeks up to 2 February 2025."""

from datetime import date, datetime, timezone

DOWNLOAD_HOST = "origin.store.example"

ARCHIVE_START = date(2017, 6, 4)
RUN_DATE = date(2025, 2, 2)

# Data that arrived before this timestamp forms a table's initial load or a model's training set.
CUTOFF = datetime(2025, 1, 20, tzinfo=timezone.utc)
FORECAST_START = date(2025, 1, 27)
