"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language
whose tree encodes it in the fewest bits. The coder is PPM with escape method C and exclusions
(Moffat, 1990). Counts are frozen after training, so each text is scored independently.

Texts are normalized to case-folded words with a single space around each, so that markup and
capitalization don't dominate the score. NUL bytes pad the context before the start of a text.

A text may be in none of the trained languages. If no tree encodes it in under eight bits per byte, as
with an unknown script, it scores 0 regardless of the best language's margin over the others.
"""

import logging
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthstat.llm.rows import exclusive_running_sum
from hearthstat.llm.texts import iter_text_blocks, plain_words, release_memory
from hearthstat.sources.workspace import materialize, ship_package

log = logging.getLogger(__name__)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# A column with more distinct labels than ISO 639-3 has languages is not a language column.
MAX_LANGUAGES = 10_000
TRAINING_BYTES = 16 << 20
# A tree node is a byte string packed into 64 bits: a leading sentinel 1 followed by its bytes.
MAX_ORDER = 6
BLOCK_BYTES = 1 << 20
_START_PADDING = bytes(7)
_PREDICTION_SCHEMA = "lang_pred string, score double, code_bits double"


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language: code lengths for each observed (context, byte) pair and each context's escape."""

    nodes: np.ndarray
    node_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, nodes: np.ndarray, counts: np.ndarray) -> "ContextTree":
        """Build a tree from node counts. ``nodes`` must be sorted and include every suffix of each node."""
        contexts, context_idx = np.unique(nodes >> 8, return_inverse=True)
        num_symbols = np.bincount(context_idx)
        totals = np.bincount(context_idx, counts) + num_symbols

        # An escape excludes the context's own bytes from the next shorter context. With frozen counts,
        # this scales the remaining probabilities by a constant, which is folded into the escape cost.
        # The empty context, which sorts first, backs off to a uniform distribution over all 256 bytes.
        backoff_counts = np.where(
            context_idx == 0,
            1,
            counts[np.searchsorted(nodes, _drop_oldest_byte(nodes))],
        )
        backoff_totals = np.append(
            256, totals[np.searchsorted(contexts, _drop_oldest_byte(contexts[1:]))]
        )
        remaining_mass = 1 - np.bincount(context_idx, backoff_counts) / backoff_totals
        return cls(
            nodes,
            -np.log2(counts / totals[context_idx]),
            contexts,
            -np.log2(num_symbols / totals / remaining_mass),
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        pending_idx = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            sentinel = 1 << 8 * length
            nodes = ngrams[pending_idx] & (sentinel - 1) | sentinel
            is_seen, seen_bits = _lookup_sorted(self.nodes, self.node_bits, nodes)
            bits[pending_idx] += seen_bits
            pending_idx = pending_idx[~is_seen]
            bits[pending_idx] += _lookup_sorted(
                self.contexts, self.escape_bits, nodes[~is_seen] >> 8
            )[1]
        bits[pending_idx] += 8
        return bits


def _drop_oldest_byte(nodes: np.ndarray) -> np.ndarray:
    sentinels = 1 << 8 * np.arange(MAX_ORDER + 2)
    sentinel = sentinels[np.searchsorted(sentinels, nodes, "right") - 2]
    return nodes & (sentinel - 1) | sentinel


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``queries`` in the sorted ``keys``, returning a found mask and the values (0 where missing)."""
    idx = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    found = keys[idx] == queries
    return found, np.where(found, values[idx], 0.0)


def _unique_with_inverse(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices like ``np.unique``, but sort only the distinct values."""
    encoded = pa.array(ngrams).dictionary_encode()
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, ranks.take(encoded.indices.to_numpy())


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of byte n-grams packed into integers, along with each text's n-gram count in the block."""
    padded = [
        b"%b %b " % (_START_PADDING, plain_words(text)) for text in texts.to_pylist()
    ]
    data = b"".join(padded)
    ends = np.cumsum([len(text) - len(_START_PADDING) for text in padded])
    byte_windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    for start in range(0, len(byte_windows), BLOCK_BYTES):
        ngrams = byte_windows[start : start + BLOCK_BYTES] & (
            (1 << 8 * (order + 1)) - 1
        )
        ngrams = ngrams[ngrams & 0xFF != 0]
        yield ngrams, np.diff(ends.clip(0, len(ngrams)), prepend=0)
        ends -= len(ngrams)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one context tree per language, and per-language text counts as priors."""

    order: int
    languages: tuple[str, ...]
    trees: tuple[ContextTree, ...]
    text_counts: tuple[int, ...]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        return self._coded_and_plain_bits(texts)[:, :-1]

    def _coded_and_plain_bits(self, texts: pa.Array) -> np.ndarray:
        return np.vstack(
            [
                np.zeros((0, len(self.trees) + 1)),
                *map(self._code_block, iter_text_blocks(texts, BLOCK_BYTES)),
            ]
        )

    def _code_block(self, texts: pa.Array) -> np.ndarray:
        bits = np.zeros((len(texts), len(self.trees) + 1))
        for ngrams, sizes in _iter_ngrams(texts, self.order):
            bits[:, -1] += 8 * sizes
            distinct, inverse = _unique_with_inverse(ngrams)
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            for column, tree in enumerate(self.trees):
                bits[sizes > 0, column] += np.add.reduceat(
                    tree.code_lengths(distinct, self.order)[inverse], starts
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language, with its posterior probability and code length."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        best_bits = np.full(len(texts), np.nan)
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            bits = self._coded_and_plain_bits(texts)[has_letter]
            bits, is_compressed = bits[:, :-1], bits[:, :-1].min(axis=1) < bits[:, -1]
            surprisal = bits - np.log2(self.text_counts)
            best_idx = surprisal.argmin(axis=1)
            labels[has_letter] = np.array(self.languages, object)[best_idx]
            scores[has_letter] = is_compressed / np.exp2(
                surprisal.min(axis=1, keepdims=True) - surprisal
            ).sum(axis=1)
            best_bits[has_letter] = bits[np.arange(len(best_idx)), best_idx]
        columns = [
            pa.array(labels, pa.string()),
            pa.array(scores),
            pa.array(best_bits, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "code_bits"])


def train_language_model(
    docs: DataFrame, order: int = 4, training_bytes: int = TRAINING_BYTES
) -> LanguageModel:
    """Train a model with contexts of up to ``order`` bytes on a sample of whole texts from ``docs`` (text, lang).

    Sampling bounds the model size. The ``training_bytes`` budget is split equally across languages,
    except that a language with less text uses only what it has. Each language samples distinct texts
    in hash order until its quota is reached, so it gets at least one. Sampled texts are weighted by
    their number of occurrences, and language priors are computed from all rows, not just the sample.

    Rows with a null lang or no letters are skipped. Other columns are ignored, and empty input
    produces a model with no languages.
    """
    if not 1 <= order <= MAX_ORDER or training_bytes < 1:
        raise ValueError(
            f"order must be from 1 to {MAX_ORDER}, and training_bytes at least 1"
        )
    texts = docs.select(
        *(F.make_valid_utf8(name).alias(name) for name in ("lang", "text"))
    )
    labelled_df = texts.where(
        F.isnotnull("lang") & F.col("text").rlike(LETTER_PATTERN)
    ).withColumn("draw", F.xxhash64("text"))
    hashes_df = materialize(
        labelled_df.select("lang", "draw", F.octet_length("text").alias("size")),
        "draws",
    )
    totals_df = hashes_df.groupBy("lang").agg(
        F.count("*"), F.sum("size"), F.min("draw")
    )
    lang_stats = (
        totals_df.toDF("lang", "texts", "bytes", "first_draw")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
        .sort_by("lang")
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    cutoffs_df = F.broadcast(
        _compute_sample_cutoffs(hashes_df, lang_stats, training_bytes)
    )
    sample_df = (
        labelled_df.join(cutoffs_df, "lang")
        .where("draw <= last_draw")
        .groupBy("lang", "text")
        .count()
    )
    nodes = _count_context_nodes(sample_df, order).toArrow().sort_by("node")
    languages = lang_stats["lang"].to_pylist()
    node_tables = (nodes.filter(pc.field("lang") == language) for language in languages)
    trees = (
        ContextTree.from_counts(table["node"].to_numpy(), table["count"].to_numpy())
        for table in node_tables
    )
    return LanguageModel(
        order, tuple(languages), tuple(trees), tuple(lang_stats["texts"].to_pylist())
    )


def _compute_sample_cutoffs(
    hashes_df: DataFrame, lang_stats: pa.Table, training_bytes: int
) -> DataFrame:
    """Return each language's sampling cutoff: the hash of the text that fills its byte quota."""
    sizes = np.sort(lang_stats["bytes"].to_numpy())
    # Languages below the quota use all their text, and the others split the remaining budget.
    quota = float(
        (
            (training_bytes - (sizes.cumsum() - sizes)) / np.arange(len(sizes), 0, -1)
        ).max(initial=1)
    )
    # Only the lowest hashes can be sampled, so prefilter to about twice the quota before ranking.
    is_candidate = F.col("draw") / 2.0**64 + 0.5 <= 2 * quota / F.col("bytes")
    joined_df = hashes_df.join(
        F.broadcast(hashes_df.sparkSession.createDataFrame(lang_stats)), "lang"
    )
    candidates_df = (
        joined_df.where(is_candidate | (F.col("draw") == F.col("first_draw")))
        .select(hashes_df.columns)
        .distinct()
    )
    ranked_df = candidates_df.withColumn(
        "before",
        exclusive_running_sum("size", Window.partitionBy("lang").orderBy("draw")),
    )
    return (
        ranked_df.where(F.col("before") < quota)
        .groupBy("lang")
        .agg(F.max("draw").alias("last_draw"))
    )


def _count_context_nodes(texts: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams in ``texts`` (lang, text, count), then sum them by suffix for lower orders."""
    ship_package(texts.sparkSession)
    partial_counts_df = texts.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, count long"
    )
    ngrams_df = partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    sentinels = [1 << 8 * length for length in range(1, order + 2)]
    suffix = F.explode(
        F.array(*(F.col("gram") % sentinel + sentinel for sentinel in sentinels))
    )
    return (
        ngrams_df.withColumn("node", suffix)
        .groupBy("lang", "node")
        .agg(F.sum("count").alias("count"))
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, weight, texts in zip(
            *pa.table(batch).group_by(["lang", "count"]).aggregate([("text", "list")])
        ):
            for block in iter_text_blocks(texts.values, BLOCK_BYTES):
                for ngrams, _ in _iter_ngrams(block, order):
                    distinct, counts = np.unique(ngrams, return_counts=True)
                    columns = {"gram": distinct, "count": counts * weight.as_py()}
                    yield pa.record_batch(
                        {"lang": pa.repeat(language, len(counts)), **columns}
                    )


def predicted_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct column of ``lang_pred``, its posterior probability ``score``, and the text's ``code_bits``.

    Null texts and texts without letters get ``und``, 0 and null, as do all texts if the model has no
    languages. A text that no language compresses gets the closest language with a score of 0. Ties
    are broken by language name. Only ``text`` is read, row by row, so there is no shuffle, and extra
    columns, duplicate rows and empty input need no special handling.
    """
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = broadcast_model.value.predict(texts)
        release_memory()
        return predictions

    return predict_language(F.make_valid_utf8(text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter ``docs`` to rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all trained languages. Null texts and texts without letters are always
    dropped. A model with no languages cannot classify the remaining texts, so they are all kept.
    """
    if not model.languages:
        log.warning(
            "no language was learned, so only texts without letters are rejected"
        )
        return docs.where(F.col("text").rlike(LETTER_PATTERN))
    prediction = predicted_language(docs.sparkSession, model)
    allowed_languages = model.languages if languages is None else languages
    return docs.where(
        prediction["lang_pred"].isin(list(allowed_languages))
        & (prediction["score"] >= min_score)
    )
