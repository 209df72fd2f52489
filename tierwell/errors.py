"""Exceptions raised by lake operations."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

BAD_VALUE_PREFIX = "Bad value in column"


class LakeError(Exception):
    """Base error for rejected requests. ``cause`` is a stable code for schedulers and alerts."""

    cause = "refused"


class InvalidArgumentError(LakeError, ValueError):
    """The arguments are invalid regardless of the data."""

    cause = "bad_request"


class MissingFileError(LakeError):
    """A required monthly file is missing from the landing folder."""

    cause = "missing_file"


class UnreadableFileError(LakeError):
    """A monthly file exists but cannot be read as Parquet."""

    cause = "unreadable_file"


class MissingColumnError(LakeError):
    """A required column is missing."""

    cause = "missing_column"


class UnexpectedColumnError(LakeError):
    """A file contains a column that is not in the table or the other files."""

    cause = "extra_column"


class InvalidValueError(LakeError):
    """A value cannot be safely cast to its column's declared type."""

    cause = "bad_value"


class ConvergenceError(RuntimeError):
    """An iterative fit reached its iteration limit before converging."""


_TASK_FAILURE_PATTERNS = (
    (re.compile(rf"({BAD_VALUE_PREFIX} .*?) SQLSTATE", re.DOTALL), InvalidValueError),
    (re.compile(r"\[FAILED_READ_FILE\.FILE_NOT_EXIST\] (.*)"), MissingFileError),
    (re.compile(r"\[FAILED_READ_FILE[A-Z_.]*\] (.*)"), UnreadableFileError),
)


@contextmanager
def naming_data_faults() -> Iterator[None]:
    """Translate task failures caused by bad input into ``LakeError``; re-raise all others."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        message = str(exc)
        for pattern, error_cls in _TASK_FAILURE_PATTERNS:
            if match := pattern.search(message):
                raise error_cls(match.group(1)) from exc
        raise
