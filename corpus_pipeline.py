"""Pipeline that converts raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the input tables. All
stages except the last only filter rows and preserve the input schema, regardless of column names.
All stages process texts without truncation, accept null and duplicate ids, and return empty output for empty input.
Stages that run Python code set a small Arrow batch size on the session, unless one is already configured.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthstat import cli
from hearthstat.llm import decontamination, exact_dedup, language, packing, simhash
from hearthstat.session import SMALL_ARROW_BATCH_SETTINGS, apply_default_settings
from hearthstat.sources.tables import read_table
from hearthstat.sources.workspace import materialize_with_cleanup


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts whose top probability is below 0.5.

    Also drops texts that are null, empty, have no letters or are not compressed by any language's model.
    A null lang does not cause a row to be dropped, and duplicate rows are kept or dropped together.
    If no document is labelled, every text that contains a letter is kept.
    """
    apply_default_settings(spark, SMALL_ARROW_BATCH_SETTINGS)
    return language.filter_by_language(docs, language.train_language_model(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest doc_id.

    Null, empty and blank texts are treated as equal. Null ids sort last, and identical rows are reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the smallest doc_id in each connected component.

    Documents are linked when their fingerprints of three-word shingles are within Hamming distance 3.
    Null, empty and blank texts have fingerprint 0. Null ids sort last, and identical rows are reduced to one.
    """
    apply_default_settings(spark, SMALL_ARROW_BATCH_SETTINGS)
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Items too short to indicate contamination only match when they make up the entire text.
    Null and empty texts are kept, duplicate rows are kept or dropped together, and an empty benchmark drops nothing.
    """
    apply_default_settings(spark, SMALL_ARROW_BATCH_SETTINGS)
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's token ids and position in a 2048-token sequence.

    A null or empty text produces only the end token. Every row is packed, including duplicates.
    """
    apply_default_settings(spark, SMALL_ARROW_BATCH_SETTINGS)
    return packing.pack_pieces(
        packing.with_checksums(packing.tokenize_into_pieces(docs))
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    Once a result is written, the previous result and the stage's intermediate data are cleaned up.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    cli.main(jobs={"run": run})
