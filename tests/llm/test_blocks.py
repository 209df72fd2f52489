from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import make_documents
from tierwell.llm import arrays
from tierwell.llm.blocks import Blocks, unpack_rows
from tierwell.llm.columns import digest

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.none() | st.text(" \n\0aé", max_size=40), max_size=8))
def test_word_spans_and_hashes_are_independent_of_adjacent_text(texts):
    data, byte_offsets = arrays.flatten_binary(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    starts, lengths, word_offsets = arrays.find_word_spans(
        data, byte_offsets, arrays.NON_WHITESPACE
    )
    words = arrays.extract_spans(data, starts, lengths)
    expected = [(text or "").encode().split() for text in texts]
    assert arrays.to_list_array(words, word_offsets).to_pylist() == expected
    hashes = arrays.hash_spans(data, starts, lengths).tolist()
    words = words.to_pylist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@hypothesis_settings
@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 50))
def test_sliding_min_matches_brute_force(values, width):
    actual = arrays.sliding_min(np.array(values, np.uint32), width)
    assert actual.tolist() == [
        min(values[start : start + width]) for start in range(len(values))
    ]


def test_duplicates_are_combined_per_partition_before_shuffle(spark):
    docs = make_documents(
        spark, [(n, "copied" if n % 3 else str(n)) for n in range(3_000)]
    )
    blocks = Blocks.deal(docs.withColumn("key", digest(col("text"))), 8, block_bytes=1)
    shuffled = unpack_rows(blocks.packs.toArrow()).to_pylist()
    duplicates = [row for row in shuffled if row["text"] == "copied"]
    assert len(duplicates) <= 3
    assert min(row["doc_id"] for row in duplicates) == 1
    assert sum(row["copies"] for row in duplicates) == 2_000
    assert max(Counter(row["block"] for row in shuffled).values()) < 1_000 / 8 * 1.4
