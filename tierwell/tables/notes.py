"""Fingerprints stored alongside a table so that later runs can skip unchanged periods."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping

from tierwell.periods import Period
from tierwell.sources.filesystem import StoragePath


def compute_fingerprint(value: object) -> str:
    """Return a truncated SHA-256 hex digest of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(value).encode()).hexdigest()[:32]


class PeriodFingerprintStore:
    """Stores one fingerprint per period in a small JSON file.

    A missing fingerprint only causes the period to be scanned again, so a lost or partially
    written file does not affect correctness.
    """

    def __init__(self, file: StoragePath) -> None:
        self._file = file

    def read(self) -> dict[Period, str]:
        try:
            fingerprints = (
                json.loads(self._file.read_text()) if self._file.exists() else {}
            )
        except json.JSONDecodeError:
            return {}
        return {
            Period.parse(period): fingerprint
            for period, fingerprint in fingerprints.items()
        }

    def update(
        self, fingerprints: Mapping[Period, str], forget: Iterable[Period] = ()
    ) -> None:
        """Remove the entries for the periods in ``forget``, then upsert ``fingerprints``."""
        existing, forget = self.read(), set(forget)
        updated = {
            period: digest
            for period, digest in existing.items()
            if period not in forget
        } | fingerprints
        if updated != existing:
            self._file.write_text(
                json.dumps({str(period): updated[period] for period in sorted(updated)})
            )
