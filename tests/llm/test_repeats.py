import hashlib
import random
import re
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    replace_words,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tierwell.llm import queries, repeats
from tierwell.llm.suffix_array import (
    DIVERSE,
    left_diverse_intervals,
    find_maximal_repeats,
)


def brute_force_dedup(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple[list, bytes]]:
    """Return each document's spans covered by previously seen windows, and its remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes
    return result


def collect_removals(spark, texts, config) -> dict[int, tuple[list, bytes]]:
    rows = repeats.remove_repeats(
        make_documents(spark, texts.items()), config
    ).collect()
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    }


@pytest.mark.parametrize("hot_anchor", [1_000, 2])
def test_removal_matches_brute_force_regardless_of_hot_anchor_threshold(
    spark, hot_anchor
):
    passage = generate_text("passage", 60)
    line = generate_text("line", 11)
    base = generate_text("base", 150)
    texts = [
        f"{generate_text(n, 20)} {passage if n % 2 else line} {generate_text(-n, 20)}"
        for n in range(1, 200)
    ]
    texts += [replace_words(base, [n], n) for n in range(40)] + [
        base,
        base,
        "short",
        "short",
    ]
    texts += [
        "a" * 99,
        "a" * 99,
        "a" * 100,
        "a" * 40_000,
        "ab\0" * 200,
        "é" * 120,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "q" * 60,
        "q" * 60,
        generate_text("long", 40_000) + passage + generate_text("long", 30),
    ]
    random.Random(0).shuffle(texts)
    config = repeats.RepeatSearchConfig(
        100, hot_anchor, pieces_per_array=500, block_bytes=100_000
    )
    texts = dict(enumerate(texts))
    assert collect_removals(spark, texts, config) == brute_force_dedup(texts, 100)


def test_removal_matches_brute_force_with_many_short_overlapping_repeats(spark):
    rng = random.Random(2)
    texts = {
        n - 50: "".join(rng.choices("a\0", k=rng.randint(0, 60))) for n in range(150)
    }
    config = repeats.RepeatSearchConfig(
        13, hot_anchor=200, pieces_per_array=300, block_bytes=1_000
    )
    assert collect_removals(spark, texts, config) == brute_force_dedup(texts, 13)


def test_job_matches_brute_force_on_sample_data(spark, data_root):
    texts = {row["doc_id"]: row["text"] for row in sample_rows(data_root)}
    result = collect_by_id(queries.repeated_passages(spark, str(data_root / "sf0.001")))
    assert result.keys() == texts.keys()
    for doc_id, (spans, kept_bytes) in brute_force_dedup(texts, 100).items():
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert result[doc_id] == (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        )


def test_handles_duplicate_rows_null_ids_and_split_utf8_characters(spark):
    passage = generate_text("passage", 40)
    rows = [(None, passage), *[(1, f"{passage}é")] * 2, (2, f"<{passage}è>"), (3, None)]
    result = (
        repeats.remove_repeats(with_conflicting_columns(make_documents(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        "",
        f"{passage}é",
        f"{passage}é",
        "<>",
        None,
    ]
    assert bytes(result[3].kept) == b"<\xa8>"
    assert {(row.key, row.row, row["a.b c"]) for row in result} == {("mine",) * 3}


def test_repeat_group_lists_all_occurrences_and_flags_first(spark):
    passage = generate_text("passage", 50)
    texts = {n: f"{'-' * n}{n}{passage}{n}" for n in range(5)}
    texts[9] = texts[0]
    texts[10] = f"{generate_text('refrain', 40)}|{generate_text('refrain', 40)}"
    groups = defaultdict(set)
    repeat_length = len(generate_text("refrain", 40))
    for group_id, *occurrence in repeats.find_repeat_groups(
        make_documents(spark, texts.items())
    ).collect():
        groups[group_id].add(tuple(occurrence))
    assert sorted(groups.values(), key=min) == [
        {(0, 0, len(texts[0]), True), (9, 0, len(texts[0]), False)},
        {
            (n, texts[n].index(passage), len(passage), n == 0)
            for n in (0, 1, 2, 3, 4, 9)
        },
        {(10, 0, repeat_length, True), (10, repeat_length + 1, repeat_length, False)},
    ]


def test_exact_duplicates_form_one_group_and_groups_cover_removed_spans(spark):
    duplicate = generate_text("copied", 40)
    quoted = generate_text("quoted", 40)
    shared = generate_text("shared", 40)
    partial_overlap = f"{generate_text('partly', 40)}[{shared}]"
    min_length_text = "é" * 50
    texts = {n: duplicate for n in range(3, 40)} | {
        40: quoted,
        41: quoted,
        42: f"<{quoted}>",
    }
    texts |= {
        50: partial_overlap,
        51: partial_overlap,
        52: f"({shared})",
        60: min_length_text,
        61: min_length_text,
    }
    texts |= {
        70: "a" * 99,
        71: "a" * 99,
        72: None,
        73: None,
        80: generate_text("alone", 40),
    }
    docs = make_documents(
        spark, [*texts.items(), (80, texts[80]), (3, duplicate), (None, duplicate)]
    )
    groups = defaultdict(list)
    covered_offsets = defaultdict(set)
    for group_id, doc_id, start, length, is_first in repeats.find_repeat_groups(
        docs
    ).collect():
        groups[group_id].append((doc_id, start, length, is_first))
        if not is_first:
            covered_offsets[doc_id].update(range(start, start + length))
    expected = [
        [(n, 0, len(duplicate), n == 3) for n in (*range(3, 40), None)],
        [(n, texts[n].index(quoted), len(quoted), n == 40) for n in (40, 41, 42)],
        [(n, texts[n].index(shared), len(shared), n == 50) for n in (50, 51, 52)],
        [(n, 0, len(partial_overlap), n == 50) for n in (50, 51)],
        [(n, 0, 100, n == 60) for n in (60, 61)],
    ]
    assert sorted(map(len, groups.values())) == sorted(map(len, expected))
    assert set(map(frozenset, groups.values())) == set(map(frozenset, expected))
    for row in repeats.remove_repeats(docs).collect():
        assert covered_offsets[row.doc_id] == {
            offset for span in row.removed for offset in range(*span)
        }


def test_empty_input_returns_no_rows(spark):
    assert repeats.find_repeat_groups(make_documents(spark, [])).collect() == []
    assert repeats.remove_repeats(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "text", ["mississippi", "xabcyiiizabcqabcyr", "aaaaaa", "abcdef"]
)
def test_left_diverse_intervals_match_maximal_repeats(text):
    def common_prefix_length(a, b):
        return len(commonprefix([text[a:], text[b:]]))

    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [*map(common_prefix_length, suffix_array, suffix_array[1:]), 0]
    preceding_chars = [
        ord(text[start - 1]) if start else DIVERSE for start in suffix_array
    ]
    actual = {
        text[suffix_array[begin] :][:length]: sorted(suffix_array[begin:end])
        for length, begin, end in left_diverse_intervals(lcp, preceding_chars)
    }
    expected = {}
    for substring in {text[a:b] for b in range(len(text) + 1) for a in range(b)}:
        starts = [
            start for start in range(len(text)) if text.startswith(substring, start)
        ]
        left_chars, right_chars = zip(
            *((text[:n][-1:], text[n + len(substring) :][:1]) for n in starts)
        )
        if len(set(left_chars)) > 1 and len(set(right_chars)) > 1:
            expected[substring] = starts
    assert actual == expected


def test_nested_repeats_each_include_all_matching_segments():
    segments = [b"xxCOREyy", b"axCOREyb", b"cdCOREef"]
    zeros = np.zeros(3, np.int64)
    is_repeated = np.array([False, False, True])
    occurrences = find_maximal_repeats(
        pa.array(segments), zeros, zeros + 2, is_repeated, 4
    )
    actual = defaultdict(set)
    for _, length, segment_idx, offset in zip(*occurrences):
        actual[segments[segment_idx][offset : offset + length]].add(segment_idx)
    assert actual == {b"CORE": {0, 1, 2}, b"xCOREy": {0, 1}, b"cdCOREef": {2}}
