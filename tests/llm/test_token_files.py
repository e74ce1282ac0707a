import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tagtide.llm import queries
from tagtide.llm.plane_shards import (
    DOCUMENT_DTYPE,
    ShardLayout,
    ShardReader,
    pack_shard,
)
from tagtide.llm.token_files import read_token_files, write_token_files
from tagtide.llm.vocabularies import WORD_TOKENIZER_FILE, vocabulary_path
from tagtide.llm.word_tokenizer import WordTokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    read_parquet_rows,
)

NO_DOCUMENTS = np.empty(0, DOCUMENT_DTYPE)
FRAGMENTS = [*"aZsJ'.,!?;7<|> \n\xa0́̌Σİßǅ漢🙂\x1c", "ll", "<|endoftext|>", "</w>"]


@pytest.fixture(scope="module")
def ids_of():
    reference = Tokenizer.from_file(str(vocabulary_path(WORD_TOKENIZER_FILE)))
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(name, by_word):
    tokenizer_json = vocabulary_path(name).read_text("utf-8")
    tokenizer = WordTokenizer(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    assert tokenizer.by_word == by_word
    fragment_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            fragment_texts | st.text() | st.sampled_from(EDGE_CASE_TEXTS[1:]),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = tokenizer.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("plane_bits", [1, 8])
@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 2**32 - 1), max_size=50), cut=st.slices(50))
def test_shard_round_trips_any_token_range(plane_bits, ids, cut):
    layout = ShardLayout(chunk_ids=7, plane_bits=plane_bits)
    shard = ShardReader(
        pack_shard(0, 0, NO_DOCUMENTS, np.array(ids, np.uint32), layout)
    )
    start, end = sorted(slice(cut.start, cut.stop).indices(len(ids))[:2])
    assert shard.ids(start, end).tolist() == ids[start:end]


def test_corruption_is_detected_and_isolated_to_one_chunk():
    ids = np.arange(3000, dtype=np.uint32)
    content = bytearray(
        pack_shard(0, 0, NO_DOCUMENTS, ids, ShardLayout(chunk_ids=1000))
    )
    assert len(content) < ids.nbytes / 4
    content[-1] ^= 1
    shard = ShardReader(bytes(content))
    assert shard.ids(500, 2000).tolist() == list(range(500, 2000))
    with pytest.raises(zstandard.ZstdError):
        shard.ids(2000, 2001)
    with pytest.raises(ValueError, match="no token shard"):
        ShardReader(b"something else")


def test_edge_case_rows_are_written_in_order_across_shards(spark, output, ids_of):
    docs = documents(spark, reversed(make_edge_case_rows())).selectExpr(
        "*", "1 AS key", "2 AS content"
    )
    write_args = (
        docs,
        output,
        vocabulary_path(WORD_TOKENIZER_FILE),
        2,
        ShardLayout(100, 1, shard_ids=400),
    )
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, False)
    try:
        write_token_files(*write_args)
    finally:
        spark.conf.unset(coalesce_conf_key)

    rows = read_token_files(spark, output).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert sorted(row.token_ids for row in rows) == sorted(
        [*ids_of(t), 2] for _, t in make_edge_case_rows()
    )
    end_offsets = itertools.accumulate(len(row.token_ids) for row in rows[:-1])
    assert [row.start for row in rows] == [0, *end_offsets]

    shards = [
        ShardReader(path.read_bytes())
        for path in sorted(Path(output, "shards").glob("part-*"))
    ]
    assert len(shards) > len({shard.header.part for shard in shards}) > 1
    stored_ids = np.concatenate([shard.ids(0, shard.header.ids) for shard in shards])
    assert stored_ids.tolist() == [token for row in rows for token in row.token_ids]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*write_args)


def test_sample_corpus_round_trips_through_token_files(spark, sample_dir, ids_of):
    expected, start = [], 0
    for row in sorted(
        read_parquet_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*ids_of(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    actual = queries.token_file_round_trip(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == expected
