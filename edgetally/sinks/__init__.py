"""Writers for tables, single objects and incremental job state. None of them deletes data."""
