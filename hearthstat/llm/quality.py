"""Score document quality with random-indexing word vectors and a small neural network.

Each word has a fixed, sparse, random index vector. Its word vector is the sum of its neighbours'
index vectors over the corpus (Sahlgren, 2005), computed in a single unsupervised pass. A
document's word vectors are pooled into a feature vector, which `hearthstat.llm.network` scores.

Runs of ASCII punctuation and of line breaks count as words because they are strong quality signals.
Words are hashed into a fixed number of buckets, so model size is independent of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from hearthstat.llm.network import MLPClassifier, fit_mlp
from hearthstat.llm.texts import iter_text_blocks, split_at_offsets, flatten_utf8
from hearthstat.sources.workspace import ship_package

DIMENSIONS = 48
# Mean word vector, mean squared difference between consecutive vectors, and log word count.
NUM_FEATURES = 2 * DIMENSIONS + 1
INDEX_SIGNS = (1, -1, 1, -1)
BLOCK_BYTES = 1 << 20
WORDS_AT_ONCE = 1 << 12

_BLANK, _LETTERS, _PUNCTUATION, _LINE_BREAK = range(4)
_BYTE_CLASSES = np.full(256, _LETTERS, np.uint8)
_BYTE_CLASSES[list(punctuation.encode())] = _PUNCTUATION
_BYTE_CLASSES[list(b" \t\v\f\r")] = _BLANK
_BYTE_CLASSES[ord("\n")] = _LINE_BREAK
_SUM_COLUMNS = [f"sum_{dimension}" for dimension in range(DIMENSIONS)]


def hash_words(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash bucket, and the offsets delimiting the texts, from 0 to the total word count."""
    data, offsets = flatten_utf8(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_start = (
        np.diff(byte_classes, prepend=np.uint8(_BLANK), append=np.uint8(_BLANK)) != 0
    )
    is_start[offsets] = True
    in_word = byte_classes != _BLANK
    words = split_at_offsets(
        data[in_word], np.flatnonzero(is_start[:-1][in_word])
    ).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    bucket_ids = (
        np.fromiter(map(xxh32_intdigest, vocabulary), np.int64, len(vocabulary))
        % buckets
    )
    return bucket_ids[words.indices.to_numpy()], np.searchsorted(
        np.flatnonzero(is_start[:-1] & in_word), offsets
    )


def get_index_positions(buckets: int) -> np.ndarray:
    """Return the positions of `INDEX_SIGNS` in each bucket's left-context and right-context index vectors."""
    return np.random.default_rng(0).integers(
        DIMENSIONS, size=(2, len(INDEX_SIGNS), buckets), dtype=np.uint8
    )


def compute_context_sums(docs: DataFrame, buckets: int) -> np.ndarray:
    """Sum the index vectors of neighbouring words for each bucket, over all texts in ``docs``."""
    ship_package(docs.sparkSession)
    schema = ", ".join(f"{name} long" for name in ["bucket", *_SUM_COLUMNS])
    partial_sums = docs.select("text").mapInArrow(
        partial(_sum_contexts, buckets=buckets), schema
    )
    totals = partial_sums.groupBy("bucket").sum(*_SUM_COLUMNS).toArrow()
    sums = np.zeros((buckets, DIMENSIONS), np.int64)
    sums[totals["bucket"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in totals.columns[1:]]
    )
    return sums


def _sum_contexts(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    sums, (left_dims, right_dims) = np.zeros(
        (buckets, DIMENSIONS), np.int64
    ), get_index_positions(buckets)
    for batch in batches:
        for texts in iter_text_blocks(batch["text"], BLOCK_BYTES):
            word_ids, offsets = hash_words(texts, buckets)
            has_previous = np.ones(len(word_ids) + 1, bool)
            has_previous[offsets] = False
            left = word_ids[:-1][has_previous[1:-1]]
            right = word_ids[1:][has_previous[1:-1]]
            for rows, neighbours, dims in [
                (right * DIMENSIONS, left, left_dims),
                (left * DIMENSIONS, right, right_dims),
            ]:
                for sign, dim_by_bucket in zip(INDEX_SIGNS, dims):
                    np.add.at(sums.reshape(-1), rows + dim_by_bucket[neighbours], sign)
    nonzero_buckets = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        [nonzero_buckets, *sums[nonzero_buckets].T], ["bucket", *_SUM_COLUMNS]
    )


def build_word_vectors(sums: np.ndarray) -> np.ndarray:
    """Build unit vectors from `compute_context_sums`, removing the common direction due to frequent neighbours."""

    def normalize(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True).clip(min=1e-9)

    common_direction = normalize(sums.sum(axis=0))
    return normalize(sums - np.outer(sums @ common_direction, common_direction)).astype(
        np.float32
    )


def extract_pooled_features(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return `NUM_FEATURES` features pooled over each full text, or all zeros for a text with no words."""
    rows = []
    for block in iter_text_blocks(texts, BLOCK_BYTES):
        word_ids, offsets = hash_words(block, len(vectors))
        rows.extend(
            _pool_word_vectors(vectors, word_ids[start:end])
            for start, end in pairwise(offsets.tolist())
        )
    return np.array(rows).reshape(len(texts), NUM_FEATURES)


def _pool_word_vectors(vectors: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    features = np.zeros(NUM_FEATURES)
    for start in range(0, len(word_ids), WORDS_AT_ONCE):
        batch = vectors.take(word_ids[start : start + WORDS_AT_ONCE + 1], axis=0)
        features[:DIMENSIONS] += np.einsum("wd->d", batch[:WORDS_AT_ONCE])
        deltas = batch[1:] - batch[:-1]
        features[DIMENSIONS:-1] += np.einsum("wd,wd->d", deltas, deltas)
    features /= max(len(word_ids), 1)
    features[-1] = np.log1p(len(word_ids))
    return features


@dataclass(frozen=True)
class QualityModel:
    """Word vectors indexed by hash bucket, and the classifier that scores their pooled features."""

    vectors: np.ndarray
    network: MLPClassifier


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 10_000,
    buckets: int = 1 << 15,
) -> QualityModel:
    """Train word vectors on all ``docs`` (doc_id, text), and a classifier on those labelled 0 or 1 in ``labels``.

    The classifier trains on at most ``max_examples`` documents, sampled by id hash. Null ids, null
    or non-binary labels, and ids with conflicting labels are excluded. Duplicate ids are deduplicated,
    keeping the first text in sort order. Other columns are ignored. With no training examples, as with
    an empty table, every score is 0.5.
    """
    vectors = build_word_vectors(compute_context_sums(docs, buckets))
    vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(extract_pooled_features(vectors_bc.value, texts).astype(np.float32)),
            pa.list_(pa.float32()),
        )

    examples = _sample_training_examples(
        docs, labels.select("doc_id", F.col(label).alias("label")), max_examples
    )
    table = (
        examples.select("doc_id", "label", featurize("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    return QualityModel(
        vectors, fit_mlp(features.astype(np.float64), table["label"].to_numpy())
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    eligible = mean_labels.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = F.broadcast(eligible.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    labelled = docs.select("doc_id", "text").join(sampled, "doc_id")
    return labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def predict_quality(
    spark: SparkSession, model: QualityModel, text: Column | str = "text"
) -> Column:
    """Return the probability of label 1 for each full text, without a shuffle. Nulls are scored as empty text."""
    ship_package(spark)
    model_bc = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_quality(texts: pa.Array) -> pa.Array:
        return pa.array(
            model_bc.value.network.probabilities(
                extract_pooled_features(model_bc.value.vectors, texts)
            )
        )

    return score_quality(text)
