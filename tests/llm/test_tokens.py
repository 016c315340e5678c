"""Test token IDs and counts against unchunked encoding with the ``tokenizers`` library."""

import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthstat.llm import jobs, tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, records

# Inputs sensitive to chunk boundaries: contractions, whitespace runs, special tokens and multi-token characters.
TEXT_FRAGMENTS = [
    *"ab1.,'<|> \n\té́  \x1c漢🙂",
    "'ll",
    "'s",
    "   ",
    " the",
    "<|endoftext|>",
    "endoftext",
    "z" * 30,
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=40, max_size=150).map(
    "".join
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / request.param).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return (
        tokens.Encoder(tokenizer_json),
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(text=TEXTS, chunk_chars=st.integers(8, 70), overlap=st.integers(1, 7))
def test_chunked_encoding_matches_reference(encoders, text, chunk_chars, overlap):
    encoder, reference_encode = encoders
    assert np.concatenate(
        list(encoder.spliced(text, chunk_chars, overlap))
    ).tolist() == reference_encode(text)


def test_overlap_grows_for_word_longer_than_chunk_then_shrinks(encoders):
    encoder, reference_encode = encoders
    text = f"{generate_text(1, 300)} {'ab' * 1500}{' ' * 900}{generate_text(2, 3000)}"
    token_chunks = list(encoder.spliced(text, chunk_chars=400, overlap=80))
    assert np.concatenate(token_chunks).tolist() == reference_encode(text)
    assert len(token_chunks) > 40


@settings(max_examples=100, deadline=None, database=None)
@given(texts=st.lists(TEXTS | st.sampled_from(EDGE_CASE_TEXTS), max_size=5))
def test_encoding_with_word_cache_matches_reference(encoders, texts):
    encoder, reference_encode = encoders
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(reference_encode, texts)
    )


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 2000)
    encoder, reference_encode = encoders
    for text in (generate_text(seed, 40) for seed in range(10)):
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_encode(text)


def test_counts_tokens_in_edge_case_duplicate_and_large_texts(spark, library_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(3, 60_000)),
        (20, "=" * 70_000),
    ]
    counts_df = with_conflicting_columns(make_documents_df(spark, rows)).select(
        "doc_id", tokens.token_count(spark)
    )
    assert_rows(counts_df, [(doc_id, len(library_ids(text))) for doc_id, text in rows])


def test_sample_data_token_counts_match_reference(spark, sample_dir, library_ids):
    counts = [
        (row["doc_id"], row["text"], len(library_ids(row["text"])))
        for row in records(sample_dir, "documents")
    ]
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in counts
    ]
    assert_rows(jobs.document_token_counts(spark, sample_dir), expected)
