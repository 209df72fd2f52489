"""Permanent deletion of records covered by an erasure request."""

from __future__ import annotations

from tierwell.periods import Period, collect_periods
from tierwell.plans import silver
from tierwell.plans.lake import Lake
from tierwell.tables.notes import compute_fingerprint


def erase(lake: Lake, condition: str) -> list[Period]:
    """Delete rows matching an SQL condition on bronze columns and return the affected periods.

    Rows are deleted from bronze, silver and quarantine, rewriting only the affected periods. The
    request is persisted first and applied by every later load, so erasure is idempotent and a
    rerun completes an interrupted one. Copies are not deleted from the landing folder, archives,
    exports, the raw text saved by lenient loads or the backups kept for rolling back a load.
    """
    lake.bronze.finish_rewrite()
    periods = collect_periods(lake.bronze.read().filter(condition))
    request_path = lake.erasure_requests / f"{compute_fingerprint(condition)}.sql"
    if not request_path.exists():
        with lake.erasure_requests.temporary_folder() as temp_dir:
            (temp_dir / "request").write_text(condition)
            (temp_dir / "request").move_to(request_path)
    if periods:
        lake.bronze.rewrite_periods(periods, lambda df: df.filter(~lake.is_withdrawn()))
    if lake.silver.exists():
        silver.refresh_incrementally(lake)
    return periods
