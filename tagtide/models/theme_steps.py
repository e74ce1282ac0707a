"""Training iterations for the theme model, run on partition-local blocks of documents.

Each partition stores one bounded-size block as arrays. An iteration transfers only aggregates: one
partial sum per block and distinct tag goes to the model shard that owns the tag, and the totals are
sent back. Blocks are stored in an RDD because a DataFrame cannot be zipped with the totals
partition by partition without a shuffle.

Task functions are nested so that executors need numpy but not this package.
"""

import zlib
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from tagtide.session import get_shuffle_partitions

# Pseudo-count added to every tag in every theme.
_SMOOTHING = 0.1
# Fraction of its previous shares that a document retains. All documents update simultaneously, so
# without damping two of them could swap themes indefinitely.
_DAMPING = 0.25


@contextmanager
def shares_after(
    members: DataFrame, steps: int, tag_count: int, model_fits: bool
) -> Iterator[DataFrame]:
    """Yield a DataFrame of each document's ``id`` and ``shares`` after ``steps`` iterations.

    Use the result only inside the ``with`` block. Each partition of ``members`` becomes a block, so
    it must produce the same rows in the same order if it is lost and recomputed. The model is
    broadcast if ``model_fits`` is true, and shuffled otherwise.
    """
    spark = members.sparkSession
    blocks = _build_blocks(members)
    num_shards = min(blocks.getNumPartitions(), get_shuffle_partitions(spark))
    join_model = _join_model_by_broadcast if model_fits else _join_model_by_shuffle
    try:
        theme_totals = _materialize_blocks(blocks)
        for _ in range(steps):
            previous, model = blocks, _aggregate_shard_counts(
                _partition_counts_by_shard(blocks, num_shards)
            )
            blocks = _update_responsibilities(
                join_model(previous, model),
                theme_totals + _SMOOTHING * tag_count,
                num_shards,
            )
            try:
                theme_totals = _materialize_blocks(blocks)
            finally:
                previous.unpersist()
        rows = blocks.flatMap(
            lambda block: zip(block.ids, map(np.ndarray.tolist, block.shares.T))
        )
        yield spark.createDataFrame(
            rows, "id bigint, shares array<double>", verifySchema=False
        )
    finally:
        blocks.unpersist()


def _build_blocks(members: DataFrame) -> RDD:
    """Pack each partition into a block with dictionary-encoded tags.

    ``tags`` holds the block's distinct tags, and ``uses`` holds indices into it in document order.
    """

    def pack_partition(rows: Iterable[Row]) -> Iterator[SimpleNamespace]:
        ids = array("q")
        lengths = array("i")
        tag_indices = array("i")
        shares = array("d")
        tag_to_index = {}
        for doc_id, tags, doc_shares in rows:
            ids.append(doc_id)
            lengths.append(len(tags))
            tag_indices.extend(
                [tag_to_index.setdefault(tag, len(tag_to_index)) for tag in tags]
            )
            shares.extend(doc_shares)
        if ids:
            yield SimpleNamespace(
                ids=ids,
                lengths=np.array(lengths),
                uses=np.array(tag_indices),
                tags=np.array(list(tag_to_index), object),
                hashes=np.array([zlib.crc32(tag.encode()) for tag in tag_to_index]),
                shares=np.array(shares).reshape(len(ids), -1).T.copy(),
            )

    return members.select("id", "tags", "shares").rdd.mapPartitions(pack_partition)


def _materialize_blocks(blocks: RDD) -> np.ndarray:
    """Compute and cache ``blocks``, and return the total expected tag count for each theme."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    return blocks.map(lambda block: (block.shares * block.lengths).sum(axis=1)).sum()


def _partition_counts_by_shard(blocks: RDD, num_shards: int) -> RDD:
    """Partition each block's expected tag counts by shard, as (block id, tags, counts) values."""

    def split_by_shard(
        block_id: int, partition: Iterable[SimpleNamespace]
    ) -> Iterator[tuple]:
        for block in partition:
            occurrence_weights = (
                np.repeat(shares, block.lengths) for shares in block.shares
            )
            counts = np.array(
                [np.bincount(block.uses, weights) for weights in occurrence_weights]
            )
            shard_ids = block.hashes % num_shards
            for shard in np.unique(shard_ids).tolist():
                in_shard = shard_ids == shard
                yield shard, (block_id, block.tags[in_shard], counts[:, in_shard])

    return blocks.mapPartitionsWithIndex(split_by_shard).partitionBy(num_shards, int)


def _aggregate_shard_counts(partial_counts: RDD) -> RDD:
    """Sum partial counts into (shard, tag-to-index map, totals, tag indices per block) records."""

    def sum_counts(records: Iterable[tuple]) -> Iterator[tuple]:
        tag_to_index = {}
        indices_by_block = {}
        totals = None
        for shard, (block_id, tags, counts) in records:
            indices_by_block[block_id] = np.array(
                [tag_to_index.setdefault(tag, len(tag_to_index)) for tag in tags]
            )
            totals = counts[:, :0] if totals is None else totals
            totals = np.pad(totals, [(0, 0), (0, len(tag_to_index) - totals.shape[1])])
            totals[:, indices_by_block[block_id]] += counts
        if indices_by_block:
            yield shard, tag_to_index, totals, indices_by_block

    return partial_counts.mapPartitions(sum_counts)


def _join_model_by_broadcast(blocks: RDD, model: RDD) -> RDD:
    """Pair each block with its per-shard tag totals by broadcasting the model."""
    num_shards = model.getNumPartitions()
    broadcast_model = blocks.context.broadcast(
        model.map(lambda shard: shard[:3]).collect()
    )

    def look_up_totals(block: SimpleNamespace) -> tuple:
        shard_ids = block.hashes % num_shards
        return block, [
            (
                shard,
                totals[
                    :, [tag_to_index[tag] for tag in block.tags[shard_ids == shard]]
                ],
            )
            for shard, tag_to_index, totals in broadcast_model.value
        ]

    return blocks.map(look_up_totals)


def _join_model_by_shuffle(blocks: RDD, model: RDD) -> RDD:
    """Pair each block with its per-shard tag totals by shuffling them to the block's partition."""

    def split_by_block(model_shard: tuple) -> Iterator[tuple]:
        shard, _, totals, indices_by_block = model_shard
        return (
            (block_id, (shard, totals[:, indices]))
            for block_id, indices in indices_by_block.items()
        )

    shard_totals = (
        model.flatMap(split_by_block)
        .partitionBy(blocks.getNumPartitions(), int)
        .values()
    )
    pairs = blocks.glom().zip(shard_totals.glom())
    return pairs.flatMap(lambda pair: ((block, pair[1]) for block in pair[0]))


def _update_responsibilities(
    joined_blocks: RDD, theme_totals: np.ndarray, num_shards: int
) -> RDD:
    """Update each document's theme shares from leave-one-out tag counts, with damping."""

    def update_block(pair: tuple) -> SimpleNamespace:
        block, shard_totals = pair
        model = np.empty((len(theme_totals), len(block.tags)))
        shard_ids = block.hashes % num_shards
        for shard, totals in shard_totals:
            model[:, shard_ids == shard] = totals
        starts = np.cumsum(block.lengths) - block.lengths
        log_probs = np.empty_like(block.shares)
        for theme, theme_shares in enumerate(block.shares):
            leave_one_out_counts = model[theme][block.uses] - np.repeat(
                theme_shares, block.lengths
            )
            log_counts = np.add.reduceat(
                np.log(leave_one_out_counts + _SMOOTHING), starts
            )
            log_probs[theme] = log_counts - block.lengths * np.log(
                theme_totals[theme] - theme_shares * block.lengths
            )
        weights = np.exp(log_probs - log_probs.max(axis=0))
        shares = (1 - _DAMPING) * (
            weights / weights.sum(axis=0)
        ) + _DAMPING * block.shares
        return SimpleNamespace(**vars(block) | {"shares": shares})

    return joined_blocks.map(update_block)
