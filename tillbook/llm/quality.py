"""A document quality classifier based on learned subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Words
and their character n-grams are hashed to rows of an embedding table. A word vector is the mean of
its rows, a document vector is the mean of its word vectors, and a softmax layer outputs class
probabilities. The model is trained by stochastic gradient descent on a bounded sample. Scoring
takes a single pass with no shuffle.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import arrays
from tillbook.llm.tasks import text_column, slice_texts
from tillbook.llm.training import SampleLimits, collect_labelled_sample
from tillbook.llm.words import Words

GOOD_LABEL = 1

_NGRAM_LENGTHS = (2, 3, 4)
_FEATURE_SLICE_BYTES = 128 << 10
# Sentinel for a word that repeats the previous one, which mean pooling could not otherwise capture.
# It is whitespace, so it cannot collide with a real word.
_REPEAT_MARKER = b" "


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, training hyperparameters and training sample limits."""

    buckets: int = 1 << 19
    dimensions: int = 16
    epochs: int = 5
    learning_rate: float = 0.5
    seed: int = 0
    sample: SampleLimits = SampleLimits(rows=10_000, text_bytes=12 << 20)


class _Subwords:
    """Maps a batch of texts to their distinct words, and each word to its embedding table rows.

    Attributes:
        owners, words, shares: text index, word id and relative frequency of each distinct word in
            each text.
        rows: embedding row indices for all words; word w has `sizes[w]` starting at `offsets[w]`.
    """

    def __init__(self, texts: pa.Array, buckets: int):
        words = Words(texts)
        encoded = words.strings.dictionary_encode()
        doc_indices = arrays.lengths_to_row_indices(words.counts)
        word_ids = encoded.indices.to_numpy()
        word_ids = np.where(
            arrays.is_run_start(doc_indices, word_ids),
            word_ids,
            len(encoded.dictionary),
        )
        self.owners, self.words, counts = arrays.distinct_pairs(doc_indices, word_ids)
        self.shares = counts / words.counts[self.owners]

        vocabulary = pa.concat_arrays([encoded.dictionary, pa.array([_REPEAT_MARKER])])
        data, offsets = arrays.to_byte_buffer(
            pc.binary_join_element_wise(b"<", vocabulary, b">", b"")
        )
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        char_offsets = np.flatnonzero(is_char_start)
        word_starts = np.cumsum(is_char_start)[offsets] - 1
        ngram_counts = [
            np.maximum(np.diff(word_starts) - length + 1, 0)
            for length in _NGRAM_LENGTHS
        ]
        self.sizes = 1 + sum(ngram_counts)
        self.offsets = arrays.lengths_to_offsets(self.sizes)[:-1]

        hash_spans = arrays.SpanHasher(arrays.hash64(np.arange(256))[data])
        hashes = np.empty(self.sizes.sum(), np.uint64)
        hashes[self.offsets] = arrays.hash64(hash_spans(offsets[:-1], offsets[1:]))
        write_offsets = self.offsets + 1
        for length, count in zip(_NGRAM_LENGTHS, ngram_counts):
            starts = arrays.concat_ranges(word_starts[:-1], count)
            ngram_hashes = hash_spans(
                char_offsets[starts], char_offsets[starts + length]
            )
            hashes[arrays.concat_ranges(write_offsets, count)] = ngram_hashes
            write_offsets += count
        self.rows = ((hashes >> 32) * buckets >> 32).view(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier.

    Mean pooling and the output layer are linear, so only the product of the output weights and the
    embedding table is stored.

    Attributes:
        row_logits: the contribution of each embedding row to each class's logit.
        bias: the logits of a text without words.
    """

    row_logits: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities as an array of shape (classes, texts)."""
        subwords = _Subwords(texts, self.row_logits.shape[1])
        logits = []
        for row_logits, bias in zip(self.row_logits, self.bias):
            word_logits = (
                np.add.reduceat(
                    row_logits[subwords.rows], subwords.offsets, dtype=float
                )
                / subwords.sizes
            )
            weighted_logits = word_logits[subwords.words] * subwords.shares
            logits.append(
                bias + np.bincount(subwords.owners, weighted_logits, len(texts))
            )
        return _softmax(np.array(logits))

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability of `GOOD_LABEL`, rounded to 9 decimals so identical texts tie."""
        broadcast_model = spark.sparkContext.broadcast(self)

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.probabilities(texts)[GOOD_LABEL].round(9)
            )

        return text_column(spark, score, "double", text)


def _extract_features(
    texts: pa.Array, buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct embedding rows and weights, whose weighted sum is its vector."""
    features = []
    for chunk in slice_texts(texts, _FEATURE_SLICE_BYTES):
        subwords = _Subwords(texts[chunk], buckets)
        sizes = subwords.sizes[subwords.words]
        rows = subwords.rows[
            arrays.concat_ranges(subwords.offsets[subwords.words], sizes)
        ]
        doc_indices = np.repeat(subwords.owners, sizes)
        keys, inverse = np.unique(doc_indices * buckets + rows, return_inverse=True)
        weights = np.bincount(
            inverse, np.repeat(subwords.shares / sizes, sizes)
        ).astype(np.float32)
        rows = (keys % buckets).astype(np.int32)
        bounds = np.searchsorted(
            keys, np.arange(chunk.stop - chunk.start + 1) * buckets
        )
        features.extend(
            (rows[start:end], weights[start:end]) for start, end in pairwise(bounds)
        )
    return features


def fit_texts(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train the model on in-memory texts and their zero-based class labels."""
    rng = np.random.default_rng(config.seed)
    dimensions = config.dimensions
    num_classes = labels.max(initial=GOOD_LABEL) + 1
    # Start the embeddings at zero so that rows unseen in training add nothing at inference time.
    embeddings = np.zeros((config.buckets, dimensions), np.float32)
    output_weights = rng.normal(
        0, dimensions**-0.5, (num_classes, dimensions)
    ).astype(np.float32)
    class_counts = np.bincount(labels, minlength=num_classes) + 1
    bias = np.log(class_counts / class_counts.sum()).astype(np.float32)

    features = _extract_features(texts, config.buckets)
    sample_order = np.concatenate(
        [rng.permutation(len(texts)) for _ in range(config.epochs)]
    )
    for step, sample_index in enumerate(sample_order):
        rows, weights = features[sample_index]
        if not len(rows):
            continue
        vectors = embeddings.take(rows, axis=0)
        hidden = weights @ vectors
        error = _softmax(output_weights @ hidden + bias)
        error[labels[sample_index]] -= 1
        error *= config.learning_rate * (1 - step / len(sample_order))
        # Scale the update so that the change in a text's vector is independent of its row count.
        embeddings[rows] = vectors - np.outer(
            weights / (weights @ weights), error @ output_weights
        )
        output_weights -= np.outer(error, hidden) / (1 + hidden @ hidden)
    return QualityModel(output_weights @ embeddings.T, bias)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on the documents that `labels` marks as good (1) or as another class.

    The sample is capped by `config.sample` and selected by `collect_labelled_sample`. With no
    labels, the model scores every text 0.5.
    """
    return fit_texts(
        *collect_labelled_sample(docs, labels, label_col, config.sample), config
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add or replace `score` and `predicted`, which is 1 if the score is at least `threshold`.

    The score depends only on the full `text`. Every row is scored regardless of its id, including
    duplicates. A null text or one without words scores approximately the fraction of good documents
    in the training sample.
    """
    scored = docs.withColumn("score", model.score(docs.sparkSession, F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows that `score_quality` predicts to be good, leaving their columns unchanged."""
    return docs.filter(model.score(docs.sparkSession, F.col("text")) >= threshold)
