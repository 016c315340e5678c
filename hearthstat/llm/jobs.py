"""Jobs that apply each operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm import (
    chat,
    decontamination,
    exact_dedup,
    language,
    packing,
    quality,
    sharding,
    simhash,
    tokens,
)
from hearthstat.llm.embedding_dedup import THRESHOLD, find_near_duplicate_vectors
from hearthstat.llm.hard_negatives import mine_hard_negatives
from hearthstat.llm.manifest import MerkleManifest
from hearthstat.llm.rows import null_to_empty
from hearthstat.llm.warc import WebArchive
from hearthstat.sources.tables import read_table, read_tables
from hearthstat.sources.workspace import new_folder


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the doc_id string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(
    spark: SparkSession, data_dir: str, training_bytes: int = language.TRAINING_BYTES
) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, 4)
    model = language.train_language_model(
        docs.filter(~is_held_out), training_bytes=training_bytes
    )
    prediction = language.predicted_language(spark, model)
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select("doc_id", "held_out", "guess.*")


def formatted_conversations(
    spark: SparkSession, data_dir: str, turns_per_part: int | None = None
) -> DataFrame:
    """Format each conversation as a single training text, with the spans that count toward the loss."""
    return chat.format_conversations(
        read_table(spark, data_dir, "conversations"), turns_per_part=turns_per_part
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and digests from each formatted conversation, for validation against its source."""
    return chat.digest_formatted_conversations(formatted_conversations(spark, data_dir))


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.DEFAULT_SEQUENCE_LENGTH,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize and pack the documents, returning each piece's sequence position and token id checksum."""
    pieces = packing.tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), capacity, vocabulary
    )
    return packing.pack_pieces(packing.with_checksums(pieces).drop("ids"), capacity)


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, radius
    )


def contaminated_documents(
    spark: SparkSession, data_dir: str, error_rate: float = decontamination.ERROR_RATE
) -> DataFrame:
    """Flag documents that contain benchmark items, and report which items match and where."""
    return decontamination.find_benchmark_overlap(
        *read_tables(spark, data_dir, "documents", "benchmark"), error_rate
    )


def short_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items that are too short for reliable substring matching and only match whole texts."""
    return (
        decontamination.normalize_benchmark_items(
            read_table(spark, data_dir, "benchmark")
        )
        .filter("is_short")
        .drop("is_short")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels for evaluation."""
    (docs, labels), is_held_out = read_tables(
        spark, data_dir, "documents", "labels"
    ), _is_in_fold(1, 3)
    score = quality.predict_quality(
        spark, quality.train_quality_model(docs, labels.filter(~is_held_out))
    )
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = 8, output_dir: str | None = None
) -> DataFrame:
    """Assign documents to contiguous shards of similar byte size and return a manifest with text checksums.

    Identical texts share a shard unless their combined size exceeds one shard. Shards are written to
    ``output_dir`` if it is given; otherwise no text is shuffled. Adding a shard shifts every byte-based
    boundary, so ``grown_shard`` is always null.
    """
    docs = read_table(spark, data_dir, "documents")
    checksum = F.crc32(null_to_empty("text")).alias("text_crc32")
    passthrough_columns = ["*"] if output_dir else ["doc_id", checksum]
    sharded_df = sharding.assign_shards(
        docs, shards, keep_copies_together=True, columns=passthrough_columns
    )
    if output_dir:
        sharding.write_shards(sharded_df, output_dir)
    return sharded_df.select(
        "doc_id",
        "size",
        checksum if output_dir else "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, limit: int = 1024, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than ``limit`` tokens."""
    counts_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        tokens.token_count(spark, "text", vocabulary).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    revisit_min_bytes: int = 0,
) -> DataFrame:
    """Write the pages to a web archive and return the metadata of the records read back from it."""
    archive = WebArchive(spark, output_dir or new_folder(spark, "web-archive"))
    records = archive.write(
        read_table(spark, data_dir, "pages"), revisit_min_bytes
    ).records(payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace differences."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def hard_negative_triplets(
    spark: SparkSession,
    data_dir: str,
    anchor_every: int = 50,
    positives: int = 5,
    negatives: int = 3,
) -> DataFrame:
    """Mine training triplets from all embeddings, using ids that are multiples of ``anchor_every`` as anchors."""
    is_anchor = F.col("vec_id") % anchor_every == 0
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), is_anchor, positives, negatives
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each embedding's near-duplicate count by cosine similarity, its group, and whether to keep it."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Merkle root of the documents, with each document's leaf and witness (inclusion proof)."""
    return MerkleManifest(read_table(spark, data_dir, "documents")).proofs()


def verified_documents(
    spark: SparkSession, data_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Verify the documents in ``copy_dir`` (default: ``data_dir``) against the Merkle root of the originals."""
    manifest = MerkleManifest(read_table(spark, data_dir, "documents"))
    return manifest.verify(read_table(spark, copy_dir or data_dir, "documents"))
