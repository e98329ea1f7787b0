"""Test the quality and toxicity models on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import columns
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, random_text
from tillbook.llm import ordinal, quality, toxicity
from tillbook.llm.training import SampleLimits, collect_labelled_sample

# Synthetic placeholders for toxic words, keyed by the grade assigned to texts containing them.
TOXIC_WORDS_BY_GRADE = {
    1: ["grumblik", "snarfle"],
    2: ["blorgast", "vexmire"],
    3: ["krullgor", "zothrak"],
}


def make_low_quality_text(seed):
    words = random_text(seed, 60).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"only{seed} " * 60][seed % 3]


def make_toxic_text(seed, grade, n_toxic_words=2):
    rng = random.Random(seed)
    words = random_text(seed, rng.randrange(20, 200)).split()
    return " ".join(
        words
        + (rng.choices(TOXIC_WORDS_BY_GRADE[grade], k=n_toxic_words) if grade else [])
    )


def odd_documents(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (0, None)]
    conflicting_cols = {
        name: F.lit("x") for name in ("score", "predicted", "grade", "label", "turn")
    }
    return make_documents_df(spark, rows).withColumns(conflicting_cols)


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark, {n: "x" * (5_000 if n % 10 == 0 else n) for n in range(100)}
    )
    labels_df = columns(
        spark, doc_id=[*range(120), 1, 1], mark=[None, *[0] * 119, 3, None]
    )
    texts, labels = collect_labelled_sample(
        docs, labels_df, "mark", SampleLimits(1_000, 10**6)
    )
    assert (len(texts), labels.sum()) == (99, 3)
    assert (
        len(collect_labelled_sample(docs, labels_df, "mark", SampleLimits(7, 10**6))[0])
        == 7
    )
    limits = SampleLimits(50, 1_000)
    sample, repartitioned_sample = (
        collect_labelled_sample(docs.repartition(n), labels_df, "mark", limits)[0]
        for n in (1, 5)
    )
    assert (
        sample == repartitioned_sample
        and 900 < sum(map(len, sample.to_pylist())) <= 1_000
    )


def test_quality_model_generalizes_and_scores_full_text(spark):
    texts = {
        n: make_low_quality_text(n) if n % 4 == 0 else random_text(n, 10 + n)
        for n in range(400)
    }
    labels_df = columns(
        spark, doc_id=range(300), quality=[int(n % 4 > 0) for n in range(300)]
    )
    model = quality.fit_quality(make_documents_df(spark, texts), labels_df)
    held_out = {n: texts[n] for n in range(300, 400)} | {
        400: random_text(0, 2_000) + make_low_quality_text(0) * 400
    }
    scored_rows = quality.score_quality(
        make_documents_df(spark, held_out), model
    ).collect()
    assert {row.doc_id: row.predicted for row in scored_rows} == {
        n: int(n % 4 > 0) for n in held_out
    }
    assert (
        quality.drop_low_quality(make_documents_df(spark, held_out), model).count()
        == 75
    )

    edge_case_rows = quality.score_quality(odd_documents(spark), model).collect()
    assert len(edge_case_rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score <= 1 for row in edge_case_rows
    )
    assert all(
        row.score == pytest.approx(0.75, abs=0.01)
        for row in edge_case_rows
        if not row.text
    )


def test_scoring_and_training_use_the_same_features():
    texts = pa.array([random_text(0, 50), "é😀 a a a", "ab"])
    logits = np.random.default_rng(0).normal(size=(3, 1_000))
    features = quality._extract_features(texts, 1_000)
    mean_logits = np.array(
        [logits[:, indices] @ weights for indices, weights in features]
    )
    actual = quality.QualityModel(logits, np.zeros(3)).probabilities(texts)
    assert actual.T == pytest.approx(
        np.exp(mean_logits) / np.exp(mean_logits).sum(axis=1, keepdims=True)
    )
    # Seven features: the word itself and the n-grams "<a", "ab", "b>", "<ab", "ab>" and "<ab>".
    assert quality._extract_features(texts, 1 << 20)[2][1].tolist() == pytest.approx(
        [1 / 7] * 7
    )


def test_ordinal_regression_recovers_true_parameters():
    rng, n_rows = np.random.default_rng(0), 20_000
    dense = rng.poisson(0.4, (n_rows, 4))
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 3.0])
    grades = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=n_rows))
    features = ordinal.SparseRows(
        *dense.nonzero(), dense[dense != 0].astype(float), n_rows
    )
    fitted_params = ordinal.fit(features, grades, 4, l1=0.1, l2=0.01)
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_toxicity_model_predicts_grades_and_severity_is_expected_value(spark):
    texts = {n: make_toxic_text(n, n % 4) for n in range(500)} | {
        503: random_text(0, 30_000) + " KRULLGOR!" * 2
    }
    labels_df = columns(spark, doc_id=range(400), grade=[n % 4 for n in range(400)])
    model = toxicity.fit_grades(make_documents_df(spark, texts), labels_df)
    assert (np.diff(model.thresholds) > 0).all()
    held_out_df = make_documents_df(spark, texts).filter("doc_id >= 400")
    for row in toxicity.score_toxicity(held_out_df, model).collect():
        grade_probs = -np.diff([1, *row.exceedance, 0])
        assert (grade_probs >= 0).all() and row.severity == pytest.approx(
            grade_probs @ np.arange(4)
        )
        assert row.grade == row.doc_id % 4

    edge_case_rows = toxicity.score_toxicity(odd_documents(spark), model).collect()
    assert [row.grade for row in edge_case_rows] == [0] * (len(EDGE_CASE_TEXTS) + 2)


def test_binary_labels_yield_grades_by_toxic_word_count(spark):
    toxic_word_counts = [0, 0, 0, 1, 4, 16]
    texts = {n: make_toxic_text(n, 1, toxic_word_counts[n % 6]) for n in range(480)}
    labels_df = columns(
        spark, doc_id=range(420), toxic=[int(n % 6 > 2) for n in range(420)]
    )
    model = toxicity.fit_flags(make_documents_df(spark, texts), labels_df)
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, texts).filter("doc_id >= 420"), model
    )
    assert all(row.grade == max(row.doc_id % 6 - 2, 0) for row in scored_df.collect())


@pytest.mark.parametrize("marks", [[None, None], [1, 1], [0, 0]])
def test_null_or_single_class_labels_still_produce_scores(spark, marks):
    docs = odd_documents(spark)
    marks = pa.array(marks, pa.int32())
    labels_df = columns(spark, doc_id=[1, 3], quality=marks, toxic=marks)
    scored_df = quality.score_quality(docs, quality.fit_quality(docs, labels_df))
    for row in toxicity.score_toxicity(
        scored_df, toxicity.fit_flags(docs, labels_df)
    ).collect():
        expected_sign = 0 if marks.null_count else 2 * marks[0].as_py() - 1
        assert np.sign(row.score - 0.5) == np.sign(row.toxicity - 0.5) == expected_sign
