import re
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_query_plan
from tierwell.llm import quality, queries

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def extract_metrics(rows_by_id: dict) -> dict:
    return {
        doc_id: tuple(row[name] for name in METRIC_COLUMNS)
        for doc_id, row in rows_by_id.items()
    }


def test_metrics_match_brute_force_on_edge_case_and_long_texts(spark):
    repeated_text = generate_text("refrain", 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n\nx\n \n \nx \nx",
        "<#> 5% & $|*",
        "a " * 20_000,
    ]
    texts += [
        f"{repeated_text} {generate_text(n, n)}\n{repeated_text}"
        for n in (69, 70, 30_000)
    ]
    rows = [(n, text, None) for n, text in enumerate(texts)]
    result = quality.apply_rules(make_documents(spark, rows, "source string"))
    assert "Python" not in get_query_plan(result)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", get_query_plan(result.select("doc_id", "kept"))
    )
    assert shuffle_inputs and not re.search(r"\b(row|text)#", "".join(shuffle_inputs))
    assert extract_metrics(collect_by_id(result)) == dict(
        enumerate(map(brute_force, texts))
    )


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    menu = generate_text("menu", 40)
    bodies = {n: generate_text(n, 30) for n in range(100)}
    rows = [(n, f"{menu} 200{n}\n\n{bodies[n]}", None) for n in range(5)]
    rows += [(5, f" {menu.upper()}\t1999\r\nfew words left", None), (6, None, None)]
    rows += [(7, f"{menu} 2000\n{bodies[7]}", "elsewhere")]
    rows += [(n, bodies[10], "copies") for n in range(10, 40)]
    rows += [
        (n, bodies[n] + "\nshared by few" * (n < 45), "large") for n in range(40, 100)
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, rows[0], (None, *rows[1][1:])], "source string")
    )
    result = quality.apply_rules(docs).collect()
    expected = {n: (text, 0, text is not None) for n, text, _ in rows}
    expected |= {n: (f"\n{bodies[n]}", 1, True) for n in range(5)}
    expected |= {5: ("few words left", 1, False), None: expected[1]}
    assert len(result) == len(rows) + 2
    assert {
        row.doc_id: (row.text, row.n_removed_lines, row.kept) for row in result
    } == expected
    depleted = [
        (row.doc_id, row.base_failed, row.key) for row in result if row.depleted
    ]
    assert depleted == [(5, False, "mine")]


def test_removes_line_above_absolute_threshold_regardless_of_host_size(spark):
    def make_footer(n):
        return "over the limit" if n < 21 else "at the limit" if n < 41 else ""

    rows = [
        (n, f"{generate_text(n, 25)}\n{make_footer(n)}", "host") for n in range(400)
    ]
    result = quality.apply_rules(make_documents(spark, rows, "source string"))
    assert collect_by_id(result.filter("n_removed_lines > 0")).keys() == set(range(21))


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.apply_rules(make_documents(spark, [], "source string")).collect() == []
    )


def test_job_computes_metrics_and_keeps_valid_documents_on_sample_data(
    spark, data_root
):
    result = collect_by_id(queries.quality_verdicts(spark, str(data_root / "sf0.001")))
    expected = {
        row["doc_id"]: brute_force(row["text"]) for row in sample_rows(data_root)
    }
    assert extract_metrics(result) == expected
    valid_kept_flags = [row.kept for row in result.values() if not row.base_failed]
    assert (
        sum(valid_kept_flags)
        == sum(row.kept for row in result.values())
        >= 0.97 * len(valid_kept_flags)
    )
