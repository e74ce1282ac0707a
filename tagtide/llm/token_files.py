"""Read and write a corpus as files of token ids in document order.

A corpus directory contains ``shards``, binary files in the ``plane_shards`` format, and ``parts``,
a small Parquet table with the starting token offset of each part. ``parts`` is written last, so it
also marks the corpus as complete. Shards use Spark's text writer, whose commit protocol makes task
retries safe on any file system. As a result, they have a .txt extension and a trailing newline.
"""

import posixpath
import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.batches import (
    list_array,
    counts_to_offsets,
    cache_per_worker,
    iter_slice_bounds,
    to_bytes_and_offsets,
)
from tagtide.llm.columns import document_key, sanitized_text
from tagtide.llm.plane_shards import (
    DOCUMENT_DTYPE,
    HEADER_FORMAT,
    ShardLayout,
    ShardReader,
    pack_shard,
    read_header,
)
from tagtide.llm.word_tokenizer import WordTokenizer
from tagtide.session import session_defaults

_PARTS_SCHEMA = "part long, start long, ids long"
_TEXT_SLICE_BYTES = 4 << 20
_IDS_PER_BATCH = 1 << 20
# Keep batches small: several copies of each are held off-heap and in the Python worker.
_SMALL_BATCHES_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: Path | str,
    eos_id: int,
    layout: ShardLayout = ShardLayout(),
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the ids to the new directory ``path``.

    Documents are sorted by ascending ``doc_id``, with nulls last and ties broken by text hash.
    Duplicate rows are preserved. A null or empty text yields only ``eos_id``, other columns are
    ignored, and an empty table produces an empty corpus. Texts are range-partitioned in a single
    shuffle. Each partition becomes one part, and its task holds one shard in memory at a time.
    """
    spark = docs.sparkSession
    get_tokenizer = cache_per_worker(
        spark, WordTokenizer, Path(tokenizer_file).read_text("utf-8")
    )

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = get_tokenizer().encode(batch["text"])
        pa.default_memory_pool().release_unused()
        documents = np.empty(len(batch), DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0)
        documents["has_id"] = batch["doc_id"].is_valid()
        documents["ids"] = np.diff(offsets) + 1
        return documents, np.insert(ids, offsets[1:], eos_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            encode_batch(batch[start:end])
            for batch in batches
            for start, end in iter_slice_bounds(
                to_bytes_and_offsets(batch["text"])[1], _TEXT_SLICE_BYTES
            )
        )
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for documents, ids in _group_into_shards(encoded, layout.shard_ids):
            content = pack_shard(partition_id, offset, documents, ids, layout)
            yield pa.record_batch({"content": pa.array([content], pa.binary())})
            offset += len(ids)

    shards = (
        docs.select(document_key().alias("key"), sanitized_text().alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .select("key.doc_id", "text")
        .mapInArrow(pack_partition, "content binary")
    )
    writer = shards.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    with session_defaults(spark, _SMALL_BATCHES_CONF):
        writer.text(posixpath.join(path, "shards"), compression="none")
    _summarize_parts(spark, path).coalesce(1).write.parquet(
        posixpath.join(path, "parts")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, and ``token_ids``."""
    schema = "doc_id long, start long, token_ids array<int>"
    return map_token_files(spark, path, lambda batch: batch, schema)


def map_token_files(
    spark: SparkSession,
    path: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each batch of ``read_token_files`` rows, with output ``schema``.

    It runs in the worker that unpacks the ids, which avoids passing them through the JVM.
    """
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(posixpath.join(path, "parts"))
    part_starts = {row.part: row.start for row in parts.collect()}

    def unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            ShardReader(content.as_py())
            for batch in batches
            for content in batch["content"]
        ):
            offsets = counts_to_offsets(shard.documents["ids"])
            shard_start = part_starts[shard.header.part] + shard.header.offset
            for start, end in iter_slice_bounds(offsets, _IDS_PER_BATCH):
                documents = shard.documents[start:end]
                bounds = offsets[start : end + 1]
                ids = shard.ids(bounds[0], bounds[-1]).view(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": shard_start + bounds[:-1],
                        "token_ids": list_array(ids, bounds - bounds[0]),
                    }
                )

    return _read_shards(spark, path).mapInArrow(
        lambda batches: map(transform, unpack_shards(batches)), schema
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(posixpath.join(path, "shards"))
    return files.filter(F.col("length") > 0).select("content")


def _summarize_parts(spark: SparkSession, path: str) -> DataFrame:
    """Compute each part's token count and start offset from the committed shard headers.

    There is at most one part per shuffle partition.
    """

    @F.arrow_udf("part long, ids long")
    def read_shard_sizes(headers: pa.Array) -> pa.Array:
        sizes = [
            (header.part, header.ids)
            for header in map(read_header, headers.to_pylist())
        ]
        return pa.array(sizes, pa.struct({"part": pa.int64(), "ids": pa.int64()}))

    size = read_shard_sizes(
        F.substring("content", 1, struct.calcsize(HEADER_FORMAT))
    ).alias("size")
    totals = (
        _read_shards(spark, path)
        .select(size)
        .groupBy("size.part")
        .agg(F.sum("size.ids"))
    )
    part_ids, counts = totals.toArrow().sort_by("part").columns
    table = pa.table(
        {
            "part": part_ids,
            "start": counts_to_offsets(counts.to_numpy())[:-1],
            "ids": counts,
        }
    )
    return spark.createDataFrame(table, _PARTS_SCHEMA)


def _group_into_shards(
    encoded: Iterator[tuple[np.ndarray, np.ndarray]], max_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group documents and their token ids into shards. An oversized document gets its own shard."""
    buffer, buffered_tokens = [], 0
    for documents, ids in encoded:
        offsets = counts_to_offsets(documents["ids"])
        for start, end in iter_slice_bounds(offsets, -(-max_tokens // 16)):
            chunk_ids = ids[offsets[start] : offsets[end]]
            if buffer and buffered_tokens + len(chunk_ids) > max_tokens:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, buffered_tokens = [], 0
            buffer.append((documents[start:end], chunk_ids))
            buffered_tokens += len(chunk_ids)
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))
