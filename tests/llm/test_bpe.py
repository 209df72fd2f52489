import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import get_query_plan
from tierwell.errors import InvalidArgumentError
from tierwell.llm import bpe, queries
from tierwell.llm.vocabularies import resolve_tokenizer_path
from tierwell.session import create_metadata_df

# Randomly concatenated into synthetic texts to cover every kind of word boundary.
FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u1680\u180e\u2003\u2028\u202f\u205f\u3000\u200b",
    *".,;:!?'\0\x7f-",
    *["  ", "a", "Word", "'s", "'ll", "12", "é", "日本", "😀", "—", "\U00031350"],
    *["<|endoftext|>", "<|"],
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BPE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def encode_reference_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encode_matches_reference_tokenizer_and_round_trips(spark, path, library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3_000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text("long", 50_000),
        "z" * 20_000,
        " " * 5_000,
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    encoded = bpe.encode(
        with_conflicting_columns(make_documents(spark, rows)), path, block_bytes=100_000
    )
    actual = Counter(
        (n, tuple(ids), text) for n, ids, text in bpe.decode(encoded, path).collect()
    )
    assert actual == Counter(
        (n, tuple(encode_reference_ids(library, text)), text or "") for n, text in rows
    )


def test_word_shared_across_sections_is_encoded_in_each(
    spark, path, library, monkeypatch
):
    monkeypatch.setattr(bpe, "SECTION_BLOCKS", 2)
    rows = [(n, f"the {generate_text(n, 20)} the") for n in range(50)]
    encoded = bpe.encode(make_documents(spark, rows), path, block_bytes=500)
    assert get_query_plan(encoded).count("hashpartitioning(word") == 1
    assert sorted(encoded.collect()) == [
        (n, encode_reference_ids(library, text)) for n, text in rows
    ]


def test_serialized_vocab_stays_small_with_one_word_per_block():
    words = [f" word{n}" for n in range(500)]
    ids = [[n, n + 1] for n in range(500)]
    int_list_type = pa.list_(pa.int32())
    blocks = pa.array([[n] for n in range(500)], int_list_type)
    batch = pa.record_batch(
        {"word": words, "blocks": blocks, "ids": pa.array(ids, int_list_type)}
    )
    serialized = pa.table(bpe._serialize_vocab(batch))
    assert serialized["block"].to_pylist() == list(range(500))
    assert serialized.nbytes < 100 * len(words)
    assert [column.to_pylist() for column in bpe._deserialize_vocab(serialized)] == [
        words,
        ids,
    ]


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, path, library):
    rng = random.Random(0)
    sequences = [rng.choices(range(300), k=12) for _ in range(300)]
    sequences += [[], [99_999, 13], list(range(50_257))]
    rows = [(ids, ids) for ids in sequences] + [(None, []), ([None, 13], [13])]
    decoded = bpe.decode(
        create_metadata_df(spark, rows, "ids array<int>, like array<int>"), path
    )
    for row in decoded.collect():
        assert row.text == library.decode(row.like, skip_special_tokens=False)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_produces_no_token_ids(spark, path, rows):
    result = bpe.decode(bpe.encode(make_documents(spark, rows), path), path)
    assert sorted(result.collect()) == [(doc_id, [], "") for doc_id, _ in rows]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(InvalidArgumentError, match="byte-level"):
        bpe.encode(
            make_documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_job_digests_match_reference_tokenizer_on_sample_data(
    spark, data_root, library
):
    expected = []
    for row in sample_rows(data_root):
        ids = encode_reference_ids(library, row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((row["doc_id"], len(ids), *digests))
    assert (
        sorted(queries.token_round_trip(spark, str(data_root / "sf0.001")).collect())
        == expected
    )
