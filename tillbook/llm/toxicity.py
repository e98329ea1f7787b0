"""Score document toxicity using ordinal regression on hashed word counts.

The model is trained on a size-limited sample of labelled documents. Scoring is a single pass over
the full texts with no shuffle, and returns grade probabilities and the expected severity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import arrays, ordinal
from tillbook.llm.ordinal import SparseRows
from tillbook.llm.tasks import text_column, slice_texts
from tillbook.llm.training import SampleLimits, collect_labelled_sample
from tillbook.llm.words import NOT_ASCII_PUNCTUATION, Words

_FEATURE_BITS = 22
# A word's stem is also a feature, so the model generalizes to other forms of the word.
_STEM_BYTES = 6
# A feature is selected if its association with higher grades exceeds this many standard errors.
_MIN_ASSOCIATION_SCORE = 4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Regularization strengths and size limits for the training sample."""

    l1: float = 0.01
    l2: float = 0.02
    sample: SampleLimits = SampleLimits(rows=10_000, text_bytes=24 << 20)


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return log(1 + count) for each hashed word and stem, ignoring ASCII case and punctuation."""
    chunks = [np.zeros((3, 0), np.int32)]
    for row_slice in slice_texts(texts):
        words = Words(texts[row_slice], NOT_ASCII_PUNCTUATION, fold_case=True)
        hashes = np.append(words.hashes(), ~words.hashes(_STEM_BYTES))
        columns = (hashes >> (64 - _FEATURE_BITS)).view(np.int64)
        row_indices = row_slice.start + np.tile(
            arrays.lengths_to_row_indices(words.counts), 2
        )
        chunks.append(np.array(arrays.distinct_pairs(row_indices, columns), np.int32))
    rows, columns, counts = np.concatenate(chunks, axis=1)
    return SparseRows(rows, columns, np.log1p(counts), len(texts))


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with one weight per hashed feature (16 MB) and ascending grade thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > 0), P(grade > 1), and so on for each text."""
        return ordinal.sigmoid(
            _extract_features(texts).times(self.weights)[:, None] - self.thresholds
        )


def _select_features(features: SparseRows, grades: np.ndarray) -> np.ndarray:
    """Return a mask of entries whose feature is significantly associated with higher grades."""
    _, feature_indices, doc_counts = np.unique(
        features.columns, return_inverse=True, return_counts=True
    )
    centered = grades - grades.sum() / max(len(grades), 1)
    variance = (centered**2).sum() / max(len(grades), 1)
    deviation_sums = np.bincount(feature_indices, centered[features.rows])
    return (deviation_sums > _MIN_ASSOCIATION_SCORE * np.sqrt(doc_counts * variance))[
        feature_indices
    ]


def _fit(
    features: SparseRows, grades: np.ndarray, num_grades: int, config: TrainingConfig
) -> ToxicityModel:
    is_selected = _select_features(features, grades > 0)
    feature_ids, columns = np.unique(features.columns[is_selected], return_inverse=True)
    selected_features = SparseRows(
        features.rows[is_selected], columns, features.values[is_selected], len(grades)
    )
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    weights[feature_ids], thresholds = ordinal.fit(
        selected_features, grades, num_grades, config.l1, config.l2
    )
    return ToxicityModel(weights, thresholds)


def fit_grades(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "grade",
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the ordinal grades in `labels_df`, which start at 0 (non-toxic).

    Training data is limited by `config.sample` and selected by `collect_labelled_sample`. With no
    labels, every text gets a toxicity of 0.5 and grade 0.
    """
    texts, grades = collect_labelled_sample(
        docs_df, labels_df, label_col, config.sample
    )
    return _fit(_extract_features(texts), grades, grades.max(initial=1) + 1, config)


def fit_flags(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    num_toxic_grades: int = 3,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model like `fit_grades`, but from binary labels: toxic (1) or non-toxic (0).

    An initial binary model identifies abusive words. Toxic documents are then ranked by abusive
    word count and binned into `num_toxic_grades` grades of roughly equal size, with ties taking
    the lower grade. Severity therefore measures the amount of abuse, not its type.
    """
    texts, flags = collect_labelled_sample(docs_df, labels_df, label_col, config.sample)
    features = _extract_features(texts)
    is_toxic = flags > 0
    is_abusive = _fit(features, is_toxic.astype(int), 2, config).weights > 0
    abusive_counts = features._replace(values=np.expm1(features.values).round()).times(
        is_abusive
    )
    ranks = np.searchsorted(np.sort(abusive_counts[is_toxic]), abusive_counts)
    grades = np.where(
        is_toxic, 1 + ranks * num_toxic_grades // max(is_toxic.sum(), 1), 0
    )
    return _fit(features, grades, num_toxic_grades + 1, config)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace four toxicity columns, computed solely from each row's full `text`.

    `exceedance` contains P(grade > 0), P(grade > 1), and so on; `toxicity` is its first element,
    `severity` is the expected grade and `grade` is the median grade. Every row is scored, including
    rows with missing or duplicate ids. A null or empty text scores the same as a text with no
    abusive words.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict_exceedance(texts: pa.Array) -> pa.Array:
        matrix = broadcast_model.value.exceedance(texts)
        return pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
        )

    exceedance = text_column(
        docs_df.sparkSession, predict_exceedance, "array<double>", F.col("text")
    )
    probabilities = F.col("exceedance")
    return docs_df.withColumn("exceedance", exceedance).withColumns(
        {
            "toxicity": probabilities[0],
            "severity": F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc + p),
            "grade": F.size(F.filter(probabilities, lambda p: p > 0.5)),
        }
    )
