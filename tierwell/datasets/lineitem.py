"""Order line item dataset, delivered by ship month."""

from __future__ import annotations

from tierwell.datasets.dataset import Dataset
from tierwell.operators.rules import Curation, above_zero, not_null
from tierwell.periods import LOAD_TIMESTAMP_COLUMN, FileNaming

MONTHLY_LINES_VIEW = "gold_monthly_lines"

LINES_BY_PERIOD_AND_LOAD = """
    SELECT year, month, dat_import, count(*) AS line_count,
           avg(l_extendedprice) AS mean_price, avg(l_quantity) AS mean_quantity
    FROM {silver}
    GROUP BY ALL
"""

LINEITEM = Dataset(
    name="lineitem",
    naming=FileNaming("lineitem_"),
    types={
        "l_orderkey": "bigint",
        "l_linenumber": "int",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_shipdate": "timestamp_ntz",
    },
    silver=Curation(
        types={
            "l_orderkey": "bigint",
            "l_quantity": "bigint",
            "l_extendedprice": "double",
            "year": "int",
            "month": "int",
            LOAD_TIMESTAMP_COLUMN: "timestamp",
        },
        rules=(
            not_null("null_price", "l_extendedprice"),
            above_zero("no_quantity", "l_quantity"),
        ),
    ),
    views={MONTHLY_LINES_VIEW: LINES_BY_PERIOD_AND_LOAD},
    match_key=("l_orderkey", "l_linenumber"),
)
