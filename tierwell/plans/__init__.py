"""Dataset-agnostic jobs that modify a lake: ingestion, curation, publishing and maintenance."""
