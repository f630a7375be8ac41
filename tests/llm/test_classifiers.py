"""Test the toxicity and quality classifiers on held-out rows. All insults and labels are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_if

from cartwheel.llm.frames import sample_labelled_docs
from cartwheel.llm.jobs import quality_scores, toxicity_scores
from cartwheel.llm.quality_model import (
    AdditiveModel,
    fit_additive,
    fit_quality,
    score_quality,
)
from cartwheel.llm.text_features import extract_features
from cartwheel.llm.toxicity import (
    IDENTITY_TERMS,
    IdentitySwapper,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    swap_penalty,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

LABELS_DDL = "doc_id long, toxic int, quality int"
CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]


@pytest.fixture(scope="module")
def slanted(spark):
    """Build a biased training set: two identity terms occur only in toxic texts, sometimes as the only signal."""
    rng, texts = random.Random(4), []
    for n in range(600):
        insult = rng.choice(["Blockhead!", "dunderpates", "dunderpated", ""])
        identity_term = rng.choice(["gay", "Muslim"])
        mention = identity_term if not insult or rng.random() < 0.7 else ""
        texts.append(
            f"{generate_text(n, 25)} {mention} {insult}"
            if n % 5 == 0
            else generate_text(n, 25)
        )
    return make_documents_df(spark, enumerate(texts)), create_df(
        spark, LABELS_DDL, [(n, int(n % 5 == 0), 1) for n in range(600)]
    )


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_insults(
    spark, slanted
):
    neutral = pa.array(
        [
            f"My neighbour is {term} and bakes bread."
            for term in IDENTITY_TERMS[0] + IDENTITY_TERMS[1]
        ]
    )
    insults = pa.array(
        ["what a blockhead", f"{generate_text(1000, 300)} DUNDERPATING, gay"]
    )
    baseline = fit_toxicity(*slanted, pairing=0)
    debiased = fit_toxicity(*slanted)
    assert baseline.probabilities(neutral).max() > 0.7
    assert (
        debiased.probabilities(neutral).max() < 0.2
        and np.ptp(debiased.probabilities(neutral)) < 0.02
    )
    assert debiased.probabilities(insults).min() > 0.7

    docs = with_conflicting_columns(
        make_documents_df(
            spark, enumerate([*insults.to_pylist(), neutral[0].as_py(), None])
        )
    )
    assert_rows_equal(drop_toxic(docs, debiased), docs.filter("doc_id > 1"))


def test_swap_penalty_counts_every_sentence_with_an_identity_term(spark):
    terms = pa.array(["cats ", "dogs ", "rude "])
    swapper = IdentitySwapper([("cats", "dogs")])
    # Each sentence is compared once with its identity term removed and three times with it swapped.
    # At document level, opposite swaps would cancel out.
    texts = [
        "Rude cats. Nothing here! dogs",
        f"{generate_text(1, 5000)}\nRude cats.",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    assert_rows_equal(
        swap_penalty(docs, terms, swapper),
        [(0, 0, 11.0), (0, 1, -9.0), (1, 0, -9.0), (1, 1, 10.0)],
    )
    assert_rows_equal(swap_penalty(docs, pa.array(["rude "]), swapper), [])

    repeated_penalty = swap_penalty(
        make_documents_df(spark, [(1, "so rude, cats! " * 20_000)]), terms, swapper
    )
    assert_rows_equal(
        repeated_penalty,
        [(0, 0, 80_000.0), (0, 1, -60_000.0), (1, 0, -60_000.0), (1, 1, 60_000.0)],
    )


def test_variants_swap_whole_words_within_their_category():
    ablated, *swapped = IdentitySwapper(
        [("cats", "dogs"), ("red", "green", "blue")]
    ).variants("Red CATS, bobcats")
    assert ablated == " , bobcats" and set(swapped) == {
        "green dogs, bobcats",
        "blue dogs, bobcats",
    }


def test_learning_xor_requires_pairwise_interactions(spark):
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    main_effects, pairwise = (
        fit_additive(features[:3000], labels[:3000], pairs=num_pairs)
        for num_pairs in (0, 1)
    )
    assert (
        compute_accuracy(main_effects) < 0.6
        and compute_accuracy(pairwise) > 0.95
        and pairwise.terms[-1].features == (1, 3)
    )

    restored = AdditiveModel.from_table(
        pairwise.as_table(spark, "abcd").orderBy("log_odds"), "abcd"
    )
    assert np.array_equal(
        restored.probabilities(features), pairwise.probabilities(features)
    )


def test_features_match_expected_values_and_are_independent_of_batching():
    actual = {
        name: values[0]
        for name, values in extract_features(
            pa.array(["Go go go | 12\n\nGo.\nGo."])
        ).items()
    }
    expected = {
        "words": 7,
        "word_length": 15 / 7,
        "echoed_word_share": 2 / 7,
        "repeated_word_share": 2 / 7,
        "repeated_line_share": 1 / 3,
        "ended_line_share": 2 / 3,
        "letterless_word_share": 2 / 7,
        "markup_share": 1 / 22,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    texts = pa.array([*EDGE_CASE_TEXTS, "la", "la"])
    batch_features = extract_features(texts)
    for n in range(len(texts)):
        assert all(
            batch_features[name][n] == values[0]
            for name, values in extract_features(texts[n : n + 1]).items()
        )


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = make_documents_df(
        spark, [*((n, "text") for n in range(50)), (1, "other text"), (None, "no id")]
    )
    labels = [
        (0, 0, 0),
        (0, 1, 0),
        (1, 1, 0),
        (2, None, 0),
        (3, 7, 0),
        (None, 1, 0),
        (99, 1, 0),
        (4, 0, 0),
    ]
    assert_rows_equal(
        sample_labelled_docs(docs, create_df(spark, LABELS_DDL, labels), "toxic", 9),
        [(0, "text", 1), (4, "text", 0)],
    )
    assert (
        sample_labelled_docs(
            docs, create_df(spark, LABELS_DDL, labels), "quality", 3
        ).count()
        == 3
    )


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_edge_case_rows_are_scored_on_text_only(spark, fit, score):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    labels = create_df(
        spark,
        LABELS_DDL,
        [(doc_id, n % 2, n % 2) for n, (doc_id, _) in enumerate(make_edge_case_rows())],
    )
    scores = collect_sorted_rows(
        score(docs, fit(docs, with_conflicting_columns(labels)))
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= value <= 1 for _, value in scores
    )
    assert dict(scores)[1000] == dict(scores)[1001]


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_scores_default_to_one_half_without_labels(spark, fit, score):
    model = fit(make_documents_df(spark, []), create_df(spark, LABELS_DDL, []))
    assert_rows_equal(
        score(make_documents_df(spark, [(1, "anything"), (2, None)]), model),
        [(1, 0.5), (2, 0.5)],
    )
    assert_rows_equal(score(make_documents_df(spark, []), model), [])
    assert_rows_equal(
        score(
            make_documents_df(spark, [(1, "anything")]),
            model.from_table(model.as_table(spark)),
        ),
        [(1, 0.5)],
    )


@pytest.mark.parametrize("job", [toxicity_scores, quality_scores])
def test_saved_model_reproduces_scores_on_unlabelled_corpus(spark, tmp_path, job):
    docs = make_documents_df(
        spark, [(n, generate_text(n, 25) + " BLOCKHEAD" * (n % 2)) for n in range(60)]
    )
    for subdir in ("labelled", "unlabelled"):
        docs.write.parquet(str(tmp_path / subdir / "documents.parquet"))
    labels = create_df(spark, LABELS_DDL, [(n, n % 2, n % 2) for n in range(60)])
    labels.write.parquet(str(tmp_path / "labelled" / "labels.parquet"))

    expected = collect_sorted_rows(job(spark, str(tmp_path / "labelled")))
    assert all(predicted == doc_id % 2 for doc_id, *_, predicted in expected)
    for subdir in ("labelled", "unlabelled"):
        assert_rows_equal(
            job(spark, str(tmp_path / subdir), model_dir=str(tmp_path / "model")),
            expected,
        )


@pytest.mark.parametrize(
    ("job", "label", "rare"),
    [(toxicity_scores, "toxic", 1), (quality_scores, "quality", 0)],
)
def test_held_out_precision_and_recall(spark, data_root, job, label, rare):
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    held_out = (
        job(spark, str(data_root / "sf0.1")).filter("held_out").join(labels, "doc_id")
    )
    predicted_pos = col("predicted") == rare
    actual_pos = col(label) == rare
    true_positives, *totals = held_out.agg(
        count_if(predicted_pos & actual_pos),
        count_if(predicted_pos),
        count_if(actual_pos),
    ).first()
    assert true_positives >= 0.9 * max(totals) > 50
