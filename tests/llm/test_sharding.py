import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import get_query_plan
from tierwell.errors import InvalidArgumentError
from tierwell.llm import queries, sharding
from tierwell.session import settings


def check_shard_sizes(rows) -> dict[int, int]:
    """Assert that each shard's slots are contiguous from 0 and return the size of each shard."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_shards_are_balanced_with_many_duplicate_texts(spark):
    texts = (
        [generate_text(n, 5 + n % 40) for n in range(4_000)]
        + ["a copy " * 20] * 2_000
        + EDGE_CASE_TEXTS
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 12}):
        rows = sharding.shard(
            with_conflicting_columns(make_documents(spark, enumerate(texts))), 5
        ).collect()
    sizes = check_shard_sizes(rows)
    assert sizes == pytest.approx(
        dict.fromkeys(range(5), sum(sizes.values()) / 5), rel=0.004
    )
    assert sorted((row.doc_id, row.size, row.key) for row in rows) == [
        (n, len((text or "").encode()) + 8, "mine") for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("hot_key", [None, 2**63 - 1])
def test_hot_key_is_split_across_balanced_shards(spark, hot_key):
    rows = [
        (n, generate_text(n, 10), n - 1_000 if n % 2 else hot_key) for n in range(6_000)
    ]
    result = sharding.shard(
        make_documents(spark, rows, "site long"), 6, col("site")
    ).collect()
    sizes = check_shard_sizes(result)
    assert sizes == pytest.approx(
        dict.fromkeys(range(6), sum(sizes.values()) / 6), rel=0.004
    )
    keys = [
        row.site or 0 for row in sorted(result, key=lambda row: (row.shard, row.slot))
    ]
    assert keys == sorted(site or 0 for _, _, site in rows)


def test_clustered_keys_are_balanced_and_sorted_with_one_shuffle(spark):
    ids = [-(2**63), *range(10**15, 10**15 + 998), 2**63 - 1]
    docs_df = make_documents(spark, [(n, "text") for n in reversed(ids)])
    sharded_df = sharding.shard(docs_df, 2, col("doc_id"))
    assert get_query_plan(sharded_df).count(") Exchange") == 1
    assignments = sorted(
        (row.shard, row.slot, row.doc_id) for row in sharded_df.collect()
    )
    assert assignments == [(*divmod(index, 500), n) for index, n in enumerate(ids)]


def test_assigns_slots_to_duplicates_null_ids_and_oversized_text(spark):
    rows = [(None, None)] * 3 + [(1, "same")] * 4 + [(2, "x" * 500_000)]
    sizes = check_shard_sizes(sharding.shard(make_documents(spark, rows), 4).collect())
    assert sum(sizes.values()) == 8 * 8 + 16 + 500_000
    assert sizes.keys() <= {0, 1, 2, 3}


def test_write_shards_preserves_all_documents(spark, tmp_path):
    docs_df = make_documents(spark, [(n, generate_text(n, 10)) for n in range(60)])
    sharding.write_shards(docs_df, str(tmp_path / "shards"), 3)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.select("doc_id", "text").collect()) == sorted(
        docs_df.collect()
    )


def test_shard_accepts_empty_input_and_rejects_zero_shards(spark):
    assert sharding.shard(make_documents(spark, []), 3).collect() == []
    with pytest.raises(InvalidArgumentError, match="at least one shard"):
        sharding.shard(make_documents(spark, []), 0)


def test_job_balances_shards_within_max_document_size(spark, data_root):
    result = collect_by_id(queries.balanced_shards(spark, str(data_root / "sf0.01")))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in sample_rows(data_root, scale="sf0.01")
    }
    assert {n: row.text_crc32 for n, row in result.items()} == {
        n: zlib.crc32(text) for n, text in texts.items()
    }
    sizes = check_shard_sizes(result.values())
    expected_sizes = dict.fromkeys(range(24), sum(sizes.values()) / 24)
    assert sizes == pytest.approx(expected_sizes, abs=max(map(len, texts.values())) + 8)
