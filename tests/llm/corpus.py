"""Small synthetic corpora for tests."""

from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

# Null, empty, blank and non-alphabetic texts, whitespace variants, multibyte characters and a special token.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "12 345 ...",
    "x",
    "one two",
    "ÉCOLE Straße İstanbul",
    "no break　wide \u0085 next\x1cfile",
    "漢字のテキスト 🙂🙂 é",
    "nul\x00byte <|endoftext|> after",
]
# Null, empty and zero vectors, null or non-finite components, and very large and very small magnitudes.
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1.0, None, 1.0],
    [1.0, float("nan"), 1.0],
    [1.0, float("-inf"), 1.0],
    [1e30, 2e30, -1e29],
    [1e6, 2e6, 3e6],
    [1e-300, 0.0, 3e-300],
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "winner",
    "rank",
    "part",
    "place",
    "fingerprint",
    "text_sha256",
    "score",
    "a.b",
]
CONFLICTING_COLUMNS += [
    "digest",
    "node",
    "copies",
    "scaled",
    "is_anchor",
    "group",
    "id",
    "root",
    "kept",
]


def generate_text(
    seed, num_words, syllables=("ka", "lo", "mi", "ren", "tu", "sa", "vi", "on")
):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def frame(spark, rows, **types):
    columns = list(zip(*rows)) or [[]] * len(types)
    table = pa.table(
        {
            name: pa.array(column, dtype)
            for (name, dtype), column in zip(types.items(), columns)
        }
    )
    return spark.createDataFrame(table)


def make_documents_df(spark, rows):
    return frame(spark, rows, doc_id="int64", text="string")


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]
