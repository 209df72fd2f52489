from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tierwell.tables.scratch import materialize

COLUMNS = "lang string, source string, n_chars long"
PASSAGE = generate_text("passage", 60)


@pytest.fixture(scope="module")
def stages(spark):
    """Return the input followed by each stage's output, for a corpus with a test case per stage."""
    texts = {n: generate_text(n, 200) for n in range(40)}
    texts |= {
        40: None,
        41: "",
        42: "12 34",
        43: texts[0],
        44: replace_words(texts[1], [50]),
    }
    texts |= {
        45: f"{generate_text(45, 80)} {PASSAGE}",
        46: f"{PASSAGE}|{generate_text(46, 80)}",
    }
    texts[None], sources = generate_text("no id", 9), ("a", "b", None)
    rows = [
        (n, text, "aa", sources[(n or 0) % 3], len(text or ""))
        for n, text in texts.items()
    ]
    outputs = [
        with_conflicting_columns(make_documents(spark, [*rows, rows[2]], COLUMNS))
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "")))
    return outputs


def ids(docs) -> Counter:
    return Counter(row.doc_id for row in docs.collect())


def test_all_stages_except_last_preserve_input_columns(stages):
    for docs in stages[1:-1]:
        assert docs.dtypes == stages[0].dtypes
        assert docs.select("row", "size").distinct().collect() == [("mine", "mine")]


def test_filters_by_language_then_removes_duplicates(stages):
    assert ids(stages[0]) - ids(stages[1]) == Counter([40, 41, 42])
    assert ids(stages[1]) - ids(stages[2]) == Counter([2, 43, 44])


def test_removes_only_second_occurrence_of_passage(stages):
    changed = (
        stages[3].exceptAll(stages[2]).select("doc_id", "text", "n_chars").collect()
    )
    assert changed == [
        (46, f"|{generate_text(46, 80)}", len(generate_text(46, 80)) + 1)
    ]


def test_mixing_upsamples_documents_and_every_copy_is_encoded(stages):
    words_before, words_after = (
        sum(len(row.text.split()) for row in docs.collect()) for docs in stages[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)
    assert stages[4].subtract(stages[3]).collect() == []
    expected = stages[4].selectExpr("doc_id", "sha2(text, 256)").collect()
    assert Counter(stages[5].select("doc_id", "decoded_sha256").collect()) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents(spark, [], COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    assert result.collect() == []
