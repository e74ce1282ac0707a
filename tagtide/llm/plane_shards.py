"""Binary token shard format: chunks of token ids, split into byte or bit planes and compressed.

Small ids are the most frequent, so the high bits of adjacent ids are far more repetitive than the
full ids. All numbers are little-endian. A shard contains these sections, in order:

    header           HEADER_FORMAT: magic bytes, the shard's position in the corpus, section sizes
    document table   one DOCUMENT_DTYPE record per document: id, non-null id flag, token count
    chunk index      an unsigned 64-bit offset into the planes section for each plane of each chunk,
                     followed by the end offset
    planes           one checksummed zstandard frame per plane, in chunk order

Chunk i starts at token offset i * chunk_ids. Plane j holds byte j or bit j of each id in the chunk.
"""

import struct
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import zstandard

from tagtide.llm.batches import counts_to_offsets

MAGIC = b"PLANES01"
HEADER_FORMAT = "<8sqqqqIBB"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("ids", "<u4")])


@dataclass(frozen=True)
class ShardLayout:
    """Layout with ``chunk_ids`` ids per chunk, 1- or 8-bit planes, up to ``shard_ids`` per file."""

    chunk_ids: int = 1 << 16
    plane_bits: int = 8
    shard_ids: int = 1 << 23
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or min(self.chunk_ids, self.shard_ids) < 1:
            raise ValueError(
                "planes have 1 or 8 bits, and chunks and shards hold at least one id"
            )


class ShardHeader(NamedTuple):
    """Header of a shard that starts at token ``offset`` within ordered corpus part ``part``."""

    magic: bytes
    part: int
    offset: int
    ids: int
    documents: int
    chunk_ids: int
    plane_bits: int
    planes: int


def pack_shard(
    part: int,
    offset: int,
    documents: np.ndarray,
    token_ids: np.ndarray,
    layout: ShardLayout,
) -> bytes:
    """Serialize a shard, using only as many planes as its largest token id requires."""
    num_planes = max(
        1, -(-int(token_ids.max(initial=0)).bit_length() // layout.plane_bits)
    )
    compressor = zstandard.ZstdCompressor(layout.level, write_checksum=True)
    frames = []
    for start in range(0, len(token_ids), layout.chunk_ids):
        chunk = token_ids[start : start + layout.chunk_ids]
        for plane in range(num_planes):
            plane_data = (chunk >> plane * layout.plane_bits).astype(np.uint8)
            plane_data = (
                np.packbits(plane_data & 1) if layout.plane_bits == 1 else plane_data
            )
            frames.append(compressor.compress(plane_data.tobytes()))
    sizes = (
        len(token_ids),
        len(documents),
        layout.chunk_ids,
        layout.plane_bits,
        num_planes,
    )
    index = counts_to_offsets([len(frame) for frame in frames]).astype("<u8")
    header = struct.pack(HEADER_FORMAT, MAGIC, part, offset, *sizes)
    return b"".join([header, documents.tobytes(), index.tobytes(), *frames])


def read_header(content: bytes) -> ShardHeader:
    if len(content) < struct.calcsize(HEADER_FORMAT) or not content.startswith(MAGIC):
        raise ValueError("this is no token shard")
    return ShardHeader(*struct.unpack_from(HEADER_FORMAT, content))


class ShardReader:
    """Random-access token reader that decompresses only the chunks in the requested range."""

    def __init__(self, content: bytes):
        self.header = header = read_header(content)
        self.documents = np.frombuffer(
            content, DOCUMENT_DTYPE, header.documents, struct.calcsize(HEADER_FORMAT)
        )
        index_start = struct.calcsize(HEADER_FORMAT) + self.documents.nbytes
        num_frames = -(-header.ids // header.chunk_ids) * header.planes
        self._index = np.frombuffer(content, "<u8", num_frames + 1, index_start)
        self._planes = memoryview(content)[index_start + self._index.nbytes :]
        self._decompressor = zstandard.ZstdDecompressor()

    def ids(self, start: int, end: int) -> np.ndarray:
        chunk_size = self.header.chunk_ids
        chunks = [
            self._chunk(chunk_index)
            for chunk_index in range(start // chunk_size, -(-end // chunk_size))
        ]
        return np.concatenate([np.empty(0, np.uint32), *chunks])[start % chunk_size :][
            : end - start
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        header = self.header
        token_ids = np.zeros(
            min(header.chunk_ids, header.ids - chunk_index * header.chunk_ids),
            np.uint32,
        )
        for plane in range(header.planes):
            start, end = self._index[chunk_index * header.planes + plane :][:2]
            plane_data = np.frombuffer(
                self._decompressor.decompress(self._planes[start:end]), np.uint8
            )
            plane_data = (
                np.unpackbits(plane_data, count=len(token_ids))
                if header.plane_bits == 1
                else plane_data
            )
            token_ids |= plane_data.astype(np.uint32) << plane * header.plane_bits
        return token_ids
