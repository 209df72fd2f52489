"""Row-level data quality rules for separating valid and rejected rows."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, isnotnull, lit, when

from tierwell.functions.casts import truncating_cast
from tierwell.functions.names import quoted
from tierwell.operators.conform import conform, require_columns


@dataclass(frozen=True)
class Rule:
    """A validation check on one column. ``name`` is the rejection reason for failing rows."""

    name: str
    column: str
    test: Callable[[Column], Column]


def not_null(name: str, column: str) -> Rule:
    """Build a rule that rejects nulls. NaN is not null, so it passes."""
    return Rule(name, column, isnotnull)


def above_zero(name: str, column: str) -> Rule:
    """Build a rule that requires a positive value. Nulls are rejected."""
    return Rule(name, column, lambda value: value > 0)


@dataclass(frozen=True)
class Curation:
    """The output schema and validation rules of a curated table.

    Rules are evaluated after casting to the output type, so 0.9 cast to an integer is checked as 0.
    All operations are row-level, require no shuffle, and support both batch and streaming input.
    """

    types: Mapping[str, str]
    rules: Sequence[Rule]

    def curate(self, df: DataFrame) -> DataFrame:
        """Return the valid rows, projected and cast to the output schema."""
        valid_df = self.valid(df).select(*map(quoted, self.types))
        return conform(valid_df, self.types, cast=truncating_cast)

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, unchanged."""
        return df.filter(self.passes(df))

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows unchanged, adding the failed rule names as ``reasons``."""
        reasons = [when(failed, name) for name, failed in self.failures(df).items()]
        rejected_df = df.filter(~self.passes(df).eqNullSafe(True))
        return rejected_df.withColumn("reasons", concat_ws(",", *reasons))

    def passes(self, df: DataFrame) -> Column:
        return reduce(operator.and_, self._tests(df).values(), lit(True))

    def failures(self, df: DataFrame) -> dict[str, Column]:
        """Map each rule name to a non-null boolean column that is true when the rule fails."""
        return {
            name: ~predicate.eqNullSafe(True)
            for name, predicate in self._tests(df).items()
        }

    def definition(self, df: DataFrame) -> str:
        """Serialize the output schema and rule expressions to a string for change detection."""
        return repr((dict(self.types), self._tests(df)))

    def _tests(self, df: DataFrame) -> dict[str, Column]:
        require_columns(
            df, dict.fromkeys([*self.types, *(rule.column for rule in self.rules)])
        )
        source_types = dict(df.dtypes)
        target_types = {**source_types, **self.types}
        return {
            rule.name: rule.test(
                truncating_cast(rule.column, source_types, target_types[rule.column])
            )
            for rule in self.rules
        }
