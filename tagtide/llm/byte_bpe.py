"""Byte-level BPE encoding and decoding, with long texts pre-tokenised in overlapping chunks.

Regex pre-tokenisation dominates the cost and appears sequential, since each piece starts where the
previous one ended. However, a scan from any offset soon reaches a true piece boundary and matches
the full-text scan from there on. Chunks of a long text are therefore scanned in parallel, and the
results are merged at a boundary that adjacent chunks share.
"""

import heapq
import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import (
    binary_array,
    distinct,
    list_array,
    counts_to_offsets,
    cache_per_worker,
    iter_slice_bounds,
    iter_text_slices,
    to_bytes_and_offsets,
)
from tagtide.llm.columns import (
    document_key,
    select_with_document_key,
    unique_column_name,
    sanitized_text,
    join_results,
)
from tagtide.llm.id_cache import TokenIdCache
from tagtide.session import get_shuffle_partitions

# The pre-tokenisation pattern used with the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum number of characters a pattern may look ahead past the end of a piece.
LOOKAHEAD = 8
_TEXT_SLICE_BYTES = 3 << 20
_DECODE_BATCH_IDS = 1 << 20


class PieceEncoder:
    """Encodes pre-tokenised pieces as token ids, with a bounded cache of BPE merge results."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._cache = TokenIdCache(self._encode_new)

    def encode(self, texts: Iterable[list[str]]) -> pa.Array:
        """Return the token ids of each text, given as a list of pieces."""
        pieces = [pa.array(text, pa.string()) for text in texts]
        text_offsets = counts_to_offsets(list(map(len, pieces)))
        ids, offsets = self._cache.encode(
            *distinct(pa.concat_arrays(pieces)), text_offsets
        )
        return list_array(ids.view(np.int32), offsets)

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        ranks, ids, offsets = self._ranks, [], [0]
        for piece in np.asarray(pieces.cast(pa.binary())):
            ids += map(
                ranks.__getitem__, [piece] if piece in ranks else self._merge(piece)
            )
            offsets.append(len(ids))
        return binary_array(np.array(ids, np.uint32), np.array(offsets))

    def _merge(self, data: bytes) -> list[bytes]:
        """Repeatedly merge the lowest-ranked adjacent pair, leftmost on ties, in O(n log n)."""
        get_rank, size = self._ranks.get, len(data)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_ends[start]
            if not start < middle < end or token_ends[middle] != end:
                continue
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if (
                end < size
                and (rank := get_rank(data[start : token_ends[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, token_ends[end]))
        return [data[start:end] for start, end in enumerate(token_ends) if end]


def encode_documents(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``token_ids`` by splitting each text with ``pattern`` and BPE-merging by ``ranks``.

    The pattern must cover any text without gaps and must not use lookbehind. Chunking does not
    affect the result. There are no special tokens. Null and empty texts get an empty array, and
    duplicate rows are kept and get identical ids. Only texts longer than one chunk are shuffled.
    """
    if not LOOKAHEAD < overlap_chars <= chunk_chars:
        raise ValueError(
            f"the overlap is more than {LOOKAHEAD} characters and a chunk at most"
        )
    splitter = regex.compile(pattern)
    get_encoder = cache_per_worker(docs.sparkSession, PieceEncoder, ranks)

    @F.arrow_udf("array<int>")
    def encode_short_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, _TEXT_SLICE_BYTES):
            yield get_encoder().encode(map(splitter.findall, texts.to_pylist()))

    def split_text(text: str, scan: pa.ListScalar) -> list[str]:
        boundaries = merge_chunk_boundaries(
            text, splitter, [chunk.values.to_numpy() for chunk in scan], chunk_chars
        )
        return [text[start:end] for start, end in itertools.pairwise(boundaries)]

    @F.arrow_udf("array<int>")
    def encode_long_texts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, scans in batches:
            for start, end in iter_slice_bounds(
                to_bytes_and_offsets(texts)[1], _TEXT_SLICE_BYTES
            ):
                yield get_encoder().encode(
                    map(split_text, texts[start:end].to_pylist(), scans[start:end])
                )

    is_long = F.zeroifnull(F.octet_length(F.col("text").cast("string"))) > chunk_chars
    long_docs = docs.filter(is_long)
    scans_col = unique_column_name(docs, "scans")
    chunk_scans = _scan_chunks(long_docs, splitter, chunk_chars, overlap_chars).toDF(
        "key", scans_col
    )
    encoded_long_docs = (
        join_results(long_docs, document_key(), chunk_scans)
        .withColumn("token_ids", encode_long_texts(sanitized_text(), scans_col))
        .drop(scans_col)
    )
    return (
        docs.filter(~is_long)
        .withColumn("token_ids", encode_short_texts(sanitized_text()))
        .union(encoded_long_docs)
    )


class Decoder:
    """Decodes lists of token ids to raw bytes, which are not necessarily valid UTF-8."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        id_offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        decoded = []
        for start, end in iter_slice_bounds(id_offsets, _DECODE_BATCH_IDS):
            tokens = self._tokens.take(id_lists[start:end].flatten())
            if tokens.null_count:
                raise ValueError("an id is null or not in the vocabulary")
            data, offsets = to_bytes_and_offsets(tokens)
            row_offsets = id_offsets[start : end + 1] - id_offsets[start]
            decoded.append(binary_array(data, offsets[row_offsets]))
        return pa.concat_arrays(decoded)


def decode_to_bytes(token_ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode token ids to the concatenated raw bytes of their tokens.

    Null and empty lists decode to empty bytes. A null or out-of-vocabulary id fails the job.
    """
    decoder = Decoder(ranks)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return decode(token_ids)


def merge_chunk_boundaries(
    text: str,
    splitter: "regex.Pattern",
    piece_lengths: Sequence[np.ndarray],
    chunk_chars: int,
) -> list[int]:
    """Merge per-chunk piece lengths into the piece boundaries of the full text.

    Each chunk's scan is used from a confirmed boundary until shortly before its truncated end.
    If the next chunk does not share that boundary, e.g. inside a piece longer than the overlap,
    the text is scanned sequentially until it realigns with a chunk's scan.
    """
    scans = [
        counts_to_offsets(lengths) + index * chunk_chars
        for index, lengths in enumerate(piece_lengths)
    ]
    boundaries = [0]
    while (position := boundaries[-1]) < len(text):
        scan = scans[position // chunk_chars]
        current, safe_end = np.searchsorted(scan, [position, scan[-1] - LOOKAHEAD])
        if scan[current] == position and current + 1 < safe_end:
            boundaries.extend(scan[current + 1 : safe_end].tolist())
        else:
            boundaries.append(splitter.match(text, position).end())
    return boundaries


def _scan_chunks(
    docs: DataFrame, splitter: regex.Pattern, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return the piece lengths of every chunk, grouped by document ``key``."""

    @F.arrow_udf("array<int>")
    def get_piece_lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunks in iter_text_slices(batches):
            lengths = [
                list(map(len, splitter.findall(chunk))) for chunk in chunks.to_pylist()
            ]
            yield pa.array(lengths, pa.list_(pa.int32()))

    chunk_pattern = (
        f"(?s)(?=(.{{1,{chunk_chars + overlap_chars}}}+)).{{1,{chunk_chars}}}+"
    )
    chunks = F.regexp_extract_all(sanitized_text(), F.lit(chunk_pattern), 1)
    return (
        select_with_document_key(docs, chunks.alias("chunks"))
        .select("key", F.posexplode("chunks").alias("index", "chunk"))
        .repartition(get_shuffle_partitions(docs.sparkSession), "key", "index")
        .dropDuplicates(["key", "index"])
        .select(
            "key",
            F.struct("index", get_piece_lengths("chunk").alias("lengths")).alias(
                "scan"
            ),
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("scan"))["lengths"].alias("scans"))
    )
