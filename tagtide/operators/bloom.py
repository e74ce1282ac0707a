"""A blocked Bloom filter stored as a table (Putze, Sanders and Singler, 2007).

Each id hashes to one block of eight 64-bit words and sets one bit per word. Inserts are therefore a
grouped ``bit_or`` and lookups an equi-join, so the filter never has to fit on a single machine.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 64
_BITS_PER_POSITION = 6
_WORDS = [f"word_{index}" for index in range(8)]

BLOCK_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", *_WORDS))


def blocks_needed(capacity: int, error_rate: float) -> int:
    """Return the block count for ``capacity`` ids at the given maximum false positive rate."""
    ids_per_block = float(_WORD_BITS)
    while _error_rate(ids_per_block) > error_rate:
        ids_per_block *= 0.97
    return math.ceil(capacity / ids_per_block)


def add_ids(blocks: DataFrame, ids: DataFrame, block_count: int) -> DataFrame:
    """Insert every ``photo_id`` and return the updated ``blocks``. Empty blocks have no row."""
    bit_masks = [_bit_mask(word, block_count).alias(word) for word in _WORDS]
    return (
        blocks.unionByName(
            ids.select(_block_index(block_count).alias("block"), *bit_masks)
        )
        .groupBy("block")
        .agg(*(F.bit_or(word).alias(word) for word in _WORDS))
    )


def absent_ids(blocks: DataFrame, ids: DataFrame, block_count: int) -> DataFrame:
    """Return the rows of ``ids`` whose ``photo_id`` is definitely not in the filter."""
    bit_checks = [
        F.col(word).bitwiseAND(_bit_mask(word, block_count)) != 0 for word in _WORDS
    ]
    join_condition = reduce(
        operator.and_, bit_checks, F.col("block") == _block_index(block_count)
    )
    return ids.join(blocks, join_condition, "left_anti")


def checksum() -> Column:
    """Return an aggregate checksum that detects missing or modified blocks."""
    return F.bit_xor(F.xxhash64("block", *_WORDS))


def _block_index(block_count: int) -> Column:
    return F.pmod(F.xxhash64("photo_id"), F.lit(block_count))


def _bit_mask(word: str, block_count: int) -> Column:
    id_hash = F.xxhash64(F.lit(block_count), "photo_id")
    shifted_hash = F.shiftright(id_hash, _WORDS.index(word) * _BITS_PER_POSITION)
    bit_index = shifted_hash.bitwiseAND(_WORD_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _error_rate(ids_per_block: float) -> float:
    """Estimate the false positive rate, assuming Poisson-distributed block loads."""
    rate = 0.0
    load_probability = math.exp(-ids_per_block)
    for load in range(1, 4 * _WORD_BITS):
        load_probability *= ids_per_block / load
        rate += load_probability * (1 - (1 - 1 / _WORD_BITS) ** load) ** len(_WORDS)
    return rate
