import hashlib
import itertools

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tagtide.llm import queries
from tagtide.llm.byte_bpe import (
    SPLIT_PATTERN,
    PieceEncoder,
    decode_to_bytes,
    encode_documents,
    merge_chunk_boundaries,
)
from tests.llm.corpora import documents, make_edge_case_rows, read_parquet_rows, table

SPLITTER = regex.compile(SPLIT_PATTERN)
FRAGMENTS = [
    "'",
    "s",
    "ll",
    " ",
    "  ",
    "\n",
    "é",
    "7",
    "!",
    "🙂",
    "a" * 30,
    " " * 30,
    "1" * 31,
]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\p{N}{1,3}|\P{N}"])
@settings(deadline=None, max_examples=300)
@given(text=TRICKY_TEXTS, chunk=st.integers(12, 40), overlap=st.integers(9, 12))
def test_merged_chunk_boundaries_match_single_scan(pattern, text, chunk, overlap):
    splitter = regex.compile(pattern)
    chunks = [
        text[start : start + chunk + overlap] for start in range(0, len(text), chunk)
    ]
    piece_lengths = [np.array([*map(len, splitter.findall(part))]) for part in chunks]
    expected = itertools.accumulate(map(len, splitter.findall(text)), initial=0)
    assert merge_chunk_boundaries(text, splitter, piece_lengths, chunk) == list(
        expected
    )


def test_bpe_merges_match_tiktoken(ranks, library):
    encoder = PieceEncoder(ranks)

    @settings(deadline=None, max_examples=300)
    @given(TRICKY_TEXTS | st.text(st.characters(max_codepoint=0x4FF)))
    def assert_matches_tiktoken(text):
        actual = encoder.encode([SPLITTER.findall(text)])
        assert actual.to_pylist() == [library.encode_ordinary(text)]

    assert_matches_tiktoken()


@pytest.mark.parametrize("chunks", [{}, {"chunk_chars": 20, "overlap_chars": 10}])
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks, library, chunks):
    encoded = encode_documents(documents(spark, make_edge_case_rows()), ranks, **chunks)
    rows = encoded.withColumn(
        "decoded", decode_to_bytes(F.col("token_ids"), ranks)
    ).collect()
    assert sorted((row[:2] for row in rows), key=str) == sorted(
        make_edge_case_rows(), key=str
    )
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_decoding_returns_raw_bytes_and_rejects_unknown_ids(spark, ranks):
    def decode(*id_lists):
        df = table(spark, "ids array<int>", [(token_ids,) for token_ids in id_lists])
        return [
            data
            for (data,) in df.select(decode_to_bytes(F.col("ids"), ranks)).collect()
        ]

    assert decode([ranks[b"\xc3"]], [], None) == [b"\xc3", b"", b""]
    with pytest.raises(PythonException):
        decode([len(ranks) + 5])


def test_sample_digests_match_tiktoken(spark, sample_dir, library):
    def summarize(doc_id: int, text: str) -> tuple:
        ids = np.array(library.encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        )
        return doc_id, len(ids), *digests

    expected = [
        summarize(row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    actual = queries.byte_pair_round_trip(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
