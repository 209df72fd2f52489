import pytest

from tests.support import collect_sorted_rows
from tierwell.llm.samples import bounded_sample


@pytest.mark.parametrize(("size", "expected"), [(0, 0), (20, 20), (500, 100)])
def test_duplicates_do_not_change_sample(spark, size, expected):
    distinct_df = spark.range(100)
    duplicated_df = spark.range(5_000).selectExpr("if(id < 100, id, 7) AS id")
    sample = collect_sorted_rows(bounded_sample(duplicated_df, size))
    assert len(sample) == expected
    assert sample == collect_sorted_rows(bounded_sample(distinct_df, size))


def test_empty_input_returns_empty_sample(spark):
    assert bounded_sample(spark.range(0), 10).isEmpty()
