"""Detect documents that contain benchmark items, even with different numbers, names or units.

Items and documents are split into sliding token windows, which are hashed as templates and joined
on the hash. Each window's literal tokens are also hashed, because a copy with different casing
lacks the capitals that mark names. Aligned matches are then verified slot by slot: a
re-parameterised question substitutes each value consistently, while a coincidental match does not.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import (
    SLICE_BYTES,
    list_array,
    hash_ngrams,
    iter_slice_bounds,
    to_bytes_and_offsets,
)
from tagtide.llm.columns import document_key, let, sanitized_text, join_results
from tagtide.llm.groups import (
    replicate_per_salt,
    disable_broadcast,
    salt_bucket,
    salt_bitmask,
)
from tagtide.llm.templates import NAME, WORD, Tokens
from tagtide.storage.scratch import Workspace, materialize

_WINDOW_SCHEMA = (
    "hash long, position int, tokens int, values array<long>, kinds array<tinyint>"
)
_FILTER_BITS_PER_WINDOW = 512
_MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a benchmark item in a document.

    Windows of ``window`` tokens must cover ``min_covered`` of the item's tokens, or all of a
    shorter item. An item shorter than a window forms a single window, and items under
    ``min_item_tokens`` are skipped as too generic. An aligned run of windows counts if the fraction
    of consistent slots is at least ``min_consistency``.
    """

    window: int = 8
    min_covered: int = 13
    min_item_tokens: int = 6
    min_consistency: float = 0.8

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_tokens <= self.window:
            raise ValueError("min_item_tokens lies between 1 and the window")


@dataclass(frozen=True)
class _WindowFilter:
    """A Bloom filter (32 MiB max) that prunes most windows before the join; no false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, windows: DataFrame, count: int) -> "_WindowFilter":
        num_bits = min(
            _MAX_FILTER_BITS,
            1 << (_FILTER_BITS_PER_WINDOW * max(1, count)).bit_length(),
        )
        bit_indices = (
            F.shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
            for shift in (0, 32)
        )
        word_masks = (
            windows.select(F.explode(F.array(*bit_indices)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("mask"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may match a benchmark window."""
        indices = np.flatnonzero(self._is_set(hashes))
        return indices[self._is_set(hashes[indices] >> 32)]

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words[(hashes >> 6) & (len(self.words) - 1)]
        return ((words >> (hashes & 63)) & 1).astype(bool)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` found, and whether any was ``reparameterised``.

    ``benchmark`` has columns ``item_id`` and ``text``. Case, punctuation and whitespace are ignored.
    Null and empty texts never match on either side, and an empty benchmark flags no documents.
    An item with a null id still flags a document, but is not listed. Duplicate rows get identical
    results, and rows with the same id but different text are evaluated independently.
    """
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy("key")
        .agg(
            F.lit(True).alias("contaminated"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return join_results(
        docs, document_key(), disable_broadcast(matches_by_doc)
    ).withColumns(
        {
            "contaminated": F.coalesce("contaminated", F.lit(False)),
            "item_ids": F.coalesce("item_ids", F.array()),
            "reparameterised": F.coalesce("reparameterised", F.lit(False)),
        }
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag, preserving the input schema."""
    matched_keys = disable_broadcast(
        find_benchmark_matches(docs, benchmark, config).select("key")
    )
    return docs.join(matched_keys, document_key() == matched_keys["key"], "left_anti")


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return a materialized table with a row per document ``key`` and matched ``item_id``."""
    item_key = F.struct("item_id", F.xxhash64(sanitized_text()).alias("text_hash"))
    sizes = range(config.min_item_tokens, config.window + 1)
    with Workspace() as workspace:
        item_windows, (count, sizes_in_use) = workspace.save_measured(
            _windows(benchmark, item_key, sizes, None).distinct(),
            F.struct(F.count("*"), F.collect_set(F.size("values"))),
        )
        doc_windows = _windows(
            docs, document_key(), sizes_in_use, _WindowFilter.of(item_windows, count)
        )
        salt = salt_bucket(F.struct("key", "position")).alias("salt")
        candidates = workspace.save(
            doc_windows.select("key", "hash", "position", "values", salt)
        )
        return materialize(
            _verify_matches(_join_matching_windows(candidates, item_windows), config)
        )


def _windows(
    rows: DataFrame,
    key: Column,
    sizes: Sequence[int],
    bloom_filter: _WindowFilter | None,
) -> DataFrame:
    """Extract document windows that pass ``bloom_filter``, or benchmark windows if it is None."""

    def select_windows(
        tokens: Tokens, size: int, as_template: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        token_values = tokens.template() if as_template else tokens.values
        starts, hashes = hash_ngrams(token_values, tokens.owners, size)
        hashes = hashes.view(np.int64)
        if bloom_filter:
            selected = bloom_filter.passing(hashes)
        else:
            selected = (
                np.minimum(np.diff(tokens.bounds), max(sizes))[tokens.owners[starts]]
                == size
            )
        starts = starts[selected]
        hashes = hashes[selected]
        if not as_template:
            return starts, hashes
        # A template that is mostly placeholders would match any numeric table or list of names.
        slot_counts = (tokens.kinds[starts[:, None] + np.arange(size)] != WORD).sum(
            axis=1
        )
        is_template = (slot_counts > 0) & (3 * slot_counts <= 2 * size)
        return starts[is_template], hashes[is_template]

    def extract_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = Tokens.of(batch["text"])
        for size in sizes:
            for as_template in (False, True):
                starts, hashes = select_windows(tokens, size, as_template)
                row_indices = tokens.owners[starts]
                token_indices = (starts[:, None] + np.arange(size)).ravel()
                offsets = size * np.arange(len(starts) + 1)
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(row_indices),
                        "hash": hashes,
                        "position": (starts - tokens.bounds[row_indices]).astype(
                            np.int32
                        ),
                        "tokens": np.diff(tokens.bounds)[row_indices].astype(np.int32),
                        "values": list_array(
                            tokens.values[token_indices].view(np.int64), offsets
                        ),
                        "kinds": list_array(tokens.kinds[token_indices], offsets),
                    }
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slice_bounds(
                to_bytes_and_offsets(batch["text"])[1], SLICE_BYTES
            ):
                yield from extract_windows(batch[start:end])

    keyed = rows.select(key.alias("key"), sanitized_text().alias("text"))
    key_type = keyed.schema["key"].dataType.simpleString()
    return keyed.mapInArrow(process_partition, f"key {key_type}, {_WINDOW_SCHEMA}")


def _join_matching_windows(
    candidates: DataFrame, benchmark_windows: DataFrame
) -> DataFrame:
    """Join windows on hash and pair their tokens. Salted, as a common passage can cause skew."""
    item_windows = benchmark_windows.select(
        "hash",
        F.col("key").alias("item"),
        F.col("position").alias("item_position"),
        F.col("values").alias("item_values"),
        "tokens",
        "kinds",
    )
    salts = candidates.groupBy("hash").agg(salt_bitmask())
    pairs = F.transform(
        "values",
        lambda value, index: F.struct(
            (F.col("item_position") + index).alias("place"),
            F.col("kinds")[index].alias("kind"),
            F.col("item_values")[index].alias("asked"),
            value.alias("found"),
        ),
    )
    shift = F.col("position") - F.col("item_position")
    matches = candidates.join(
        replicate_per_salt(item_windows.join(salts, "hash")), ["hash", "salt"]
    )
    return matches.select(
        "key", "item", "tokens", shift.alias("shift"), pairs.alias("pairs")
    )


def _verify_matches(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Keep the document-item pairs whose consistent alignments together cover enough tokens."""

    def count_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values))

    def count_conflicts(slots: Column, side: str) -> Column:
        """Count the distinct mappings beyond the first for each value on ``side``."""
        mappings = F.transform(
            slots, lambda slot: F.xxhash64(slot["asked"], slot["found"])
        )
        return count_distinct(mappings) - count_distinct(slots[side])

    def is_consistent(slots: Column) -> Column:
        name_slots = F.filter(slots, lambda s: s["kind"] == NAME)
        num_slots = count_distinct(slots["place"])
        num_consistent = (
            num_slots
            - count_conflicts(slots, "asked")
            - count_conflicts(name_slots, "found")
        )
        return num_consistent >= config.min_consistency * num_slots

    pairs = F.col("pairs")
    positions = F.sort_array(F.array_distinct(pairs["place"]))
    return (
        matches.groupBy("key", "item", "tokens", "shift")
        .agg(F.flatten(F.collect_set("pairs")).alias("pairs"))
        .filter(let(F.filter(pairs, lambda pair: pair["kind"] != WORD), is_consistent))
        .groupBy("key", "item", "tokens")
        .agg(
            count_distinct(F.flatten(F.collect_set(positions))).alias("covered"),
            F.bool_or(pairs["asked"] != pairs["found"]).alias("reparameterised"),
        )
        .filter(F.col("covered") >= F.least("tokens", F.lit(config.min_covered)))
        .select("key", "item.item_id", "covered", "reparameterised")
    )
