import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tierwell.errors import InvalidArgumentError
from tierwell.llm import queries, toxicity

# Synthetic placeholders for abusive words.
INSULTS = ["grumblewort", "Snarkfang!", "blörgh"]


def make_sample_text(doc_id: int) -> str:
    """Generate a text that is toxic when ``doc_id`` is a multiple of 5."""
    insult = INSULTS[doc_id % 3] if doc_id % 5 == 0 else ""
    return f"{generate_text(doc_id, 30)} {insult} {generate_text(-doc_id, 10)}"


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = make_documents(
        spark, [(n, make_sample_text(n)) for n in range(1_500)] + [(None, None)] * 2
    )
    return toxicity.train(
        corpus_df.filter("doc_id % 20 = 0"), corpus_df, 0.2, max_unlabelled=1_000
    )


def test_classifies_unseen_texts_despite_mostly_unlabelled_positives(spark, model):
    unseen_df = make_documents(
        spark, [(n, make_sample_text(n)) for n in range(2_000, 2_500)]
    )
    flagged_ids = {
        n
        for n, row in collect_by_id(toxicity.score(unseen_df, model)).items()
        if row.score >= 0.5
    }
    assert flagged_ids == set(range(2_000, 2_500, 5))


def test_flags_insult_at_end_of_long_text_but_not_edge_cases(spark, model):
    long_text = generate_text("long", 60_000)
    rows = [(1, f"{long_text} {INSULTS[0].upper()}"), (2, long_text)]
    rows += [(None, text) for text in EDGE_CASE_TEXTS * 2]
    scored_rows = toxicity.score(
        with_conflicting_columns(make_documents(spark, rows)), model
    ).collect()
    assert len(scored_rows) == len(rows)
    assert [row.doc_id for row in scored_rows if not 0 <= row.score < 0.5] == [1]


@pytest.mark.xfail(
    strict=True, reason="with 12 confirmed texts, chance words get weight too"
)
def test_learns_insults_from_few_labelled_positives(spark):
    corpus_df = make_documents(spark, [(n, make_sample_text(n)) for n in range(150)])
    model = toxicity.train(
        corpus_df.filter("doc_id % 5 = 0 AND doc_id < 60"), corpus_df, 0.2
    )
    unseen_df = make_documents(
        spark, [(n, make_sample_text(n)) for n in range(2_000, 2_500)]
    )
    flagged_ids = {
        n
        for n, row in collect_by_id(toxicity.score(unseen_df, model)).items()
        if row.score >= 0.5
    }
    toxic_ids = set(range(2_000, 2_500, 5))
    assert len(flagged_ids & toxic_ids) / 100 >= 0.75
    assert len(flagged_ids - toxic_ids) / 400 <= 0.01


@pytest.mark.xfail(strict=True, reason="the fit leaves these words without weight")
def test_learns_weights_for_jointly_predictive_words(spark):
    """Toxic texts contain all six words, but each word also occurs in a third of the clean texts."""
    # Synthetic placeholders for words that are abusive only in combination.
    words = ["zib", "zob", "zub", "wib", "wob", "wub"]
    clean_texts = [f"{words[n]} {words[n - 1]}" for n in range(6)]
    rows = [(n, clean_texts[n % 6] if n % 11 else " ".join(words)) for n in range(660)]
    corpus_df = make_documents(spark, [(n, f"{text} {n}") for n, text in rows])
    model = toxicity.train(corpus_df.filter("doc_id % 22 = 0"), corpus_df, 1 / 11)
    scores = {
        n: row.score
        for n, row in collect_by_id(toxicity.score(corpus_df, model)).items()
    }
    toxic_scores = [scores.pop(n) for n in range(0, 660, 11)]
    assert min(toxic_scores) > max(scores.values())


def test_class_prior_controls_whether_feature_predicts_toxicity():
    """The feature occurs in all labelled positives and 30% of the unlabelled texts."""
    is_confirmed = np.arange(1_100) < 100
    row_indices = np.arange(400)

    def compute_log_odds(prior):
        return toxicity.minimise_risk(
            row_indices, np.zeros(400, int), is_confirmed, 1, prior
        ).sum()

    assert compute_log_odds(0.3) > 0 > compute_log_odds(0.05)


def test_score_falls_back_to_prior_without_labelled_positives(spark):
    empty_df = make_documents(spark, [])
    docs_df = make_documents(spark, [(1, "some text")])
    model = toxicity.train(empty_df, docs_df, 0.1)
    assert toxicity.score(docs_df, model).first().score == pytest.approx(0.1)
    assert (
        toxicity.score(empty_df, toxicity.train(empty_df, empty_df, 0.0)).collect()
        == []
    )
    with pytest.raises(InvalidArgumentError, match="prior"):
        toxicity.train(docs_df, docs_df, 1.5)


def test_job_is_accurate_on_held_out_labels(spark, data_root):
    result = collect_by_id(queries.toxicity_scores(spark, str(data_root / "sf0.1")))
    predictions_by_label = {0: [], 1: []}
    for label in sample_rows(data_root, "labels", "sf0.1"):
        if result[label["doc_id"]].held_out:
            predictions_by_label[label["toxic"]].append(
                result[label["doc_id"]].predicted
            )
    assert np.mean(predictions_by_label[1]) >= 0.9
    assert np.mean(predictions_by_label[0]) <= 0.01


@pytest.fixture(scope="module")
def small_run(spark, data_root):
    """Run the job on a small corpus and return (label, output row) pairs."""
    result = collect_by_id(queries.toxicity_scores(spark, str(data_root / "sf0.01")))
    labels = sample_rows(data_root, "labels", "sf0.01")
    return [(label["toxic"], result[label["doc_id"]]) for label in labels]


def test_job_flags_toxicity_in_languages_with_few_labelled_positives(
    small_run, data_root
):
    language_by_id = {
        row["doc_id"]: row["lang"] for row in sample_rows(data_root, scale="sf0.01")
    }
    flagged_languages = {
        language_by_id[row.doc_id]
        for is_toxic, row in small_run
        if is_toxic and row.predicted
    }
    assert flagged_languages == {"de", "en", "es", "fr"}


@pytest.mark.xfail(
    strict=True, reason="one of the 64 clean held-out documents is flagged"
)
def test_job_has_low_false_positive_rate_on_small_corpus(small_run):
    clean_predictions = [
        row.predicted for is_toxic, row in small_run if row.held_out and not is_toxic
    ]
    assert np.mean(clean_predictions) <= 0.01
