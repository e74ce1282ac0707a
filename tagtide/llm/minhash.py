"""Cluster near-duplicate documents with MinHash LSH, verifying candidates on full shingle sets.

1. Compute one sketch per text and pick one representative for each distinct shingle set.
2. Bucket the representatives by band. Each bucket's pivot is the member with the largest total
   bucket size, which in a cluster of near-duplicates is the one closest to the original. Buckets
   with the same pivot form a neighbourhood, which avoids comparing a pair again for every band.
3. Split neighbourhoods into blocks of bounded size, and compare members within each block and with
   the pivot. Cross-block comparisons are needed only for members still disconnected from the pivot
   that an exact bound cannot prune. Each block emits a spanning forest instead of all its pairs.
4. Merge the forests into connected components with the large-star/small-star algorithm.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.batches import (
    binary_array,
    list_array,
    iter_slice_bounds,
    struct_array,
    iter_text_slices,
    to_bytes_and_offsets,
)
from tagtide.llm.columns import (
    document_key,
    unique_column_name,
    sanitized_text,
    join_results,
)
from tagtide.llm.components import connected_components
from tagtide.llm.groups import (
    replicate_per_salt,
    disable_broadcast,
    salt_bucket,
    salt_bitmask,
    with_group_aggregates,
)
from tagtide.llm.shingles import ShingleSets, SimilarityConfig, band_keys, cluster_block
from tagtide.session import get_shuffle_partitions
from tagtide.storage.scratch import Workspace, materialize

BLOCK_SHINGLES = 1 << 20
# Minimum weight per member, which also bounds the number of short texts in a block.
MIN_WEIGHT = 1 << 11


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's smallest ``doc_id``) and ``kept``.

    ``kept`` flags the document with the smallest id in each component. Null ids sort last, so
    ``component_id`` is null only if no member has an id. Ties are broken by text hash. Rows with
    the same id and text are treated as one document and get the same result. Null texts and texts
    without words have no shingles and never match. Shingles are compared by their 64-bit hashes.

    Bucket sizes are not capped. ``block_shingles`` bounds task memory without affecting the result.
    """
    groups_df = _groups(docs, similarity, block_shingles)
    return join_results(docs, document_key(), groups_df.drop("copies"))


def remove_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per document kept by ``near_duplicate_groups``, with the input schema."""
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "turn")
    groups_df = _groups(docs, similarity, block_shingles).withColumnRenamed(
        "key", key_col
    )
    keyed_df = docs.withColumn(key_col, document_key())
    is_kept_with_copies = F.col("kept") & (F.col("copies") > 1)
    deduped_df = keyed_df.join(
        groups_df.filter(is_kept_with_copies | ~F.col("kept")), key_col, "left_anti"
    )
    if not groups_df.filter(is_kept_with_copies).isEmpty():
        duplicates_df = keyed_df.join(
            groups_df.filter(is_kept_with_copies), key_col, "left_semi"
        )
        window_spec = Window.partitionBy(key_col).orderBy(
            F.xxhash64(F.to_json(F.struct("*")))
        )
        ranked_df = duplicates_df.withColumn(
            row_number_col, F.row_number().over(window_spec)
        )
        deduped_df = deduped_df.union(
            ranked_df.filter(F.col(row_number_col) == 1).drop(row_number_col)
        )
    return deduped_df.drop(key_col)


def _groups(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Materialize the group assignment and row count (``copies``) for each document ``key``."""
    with Workspace() as workspace:
        sketches_df = workspace.save(_compute_sketches(docs, similarity))
        nodes_df = workspace.save(_group_identical_sets(sketches_df))
        members_df = _build_neighbourhoods(nodes_df, workspace)
        shingles_df = workspace.save(
            _compute_shingle_sets(
                docs, nodes_df.join(members_df, "node", "left_semi"), similarity
            )
        )
        edges_df = _find_similarity_edges(
            members_df, shingles_df, similarity, block_shingles, workspace
        )
        workspace.release(members_df, shingles_df)
        groups_df = _assign_duplicate_groups(
            sketches_df, nodes_df, connected_components(edges_df, workspace), workspace
        )
        return disable_broadcast(materialize(groups_df))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @F.arrow_udf("n_shingles long, digest binary, buckets array<long>")
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
            bucket_keys = band_keys(
                shingle_sets.signatures(similarity.minima), similarity
            )
            hashes_per_text = np.split(shingle_sets.hashes, shingle_sets.offsets[1:-1])
            yield struct_array(
                n_shingles=shingle_sets.sizes(),
                digest=pa.array(
                    [
                        xxhash.xxh3_128_digest(hashes.tobytes())
                        for hashes in hashes_per_text
                    ]
                ),
                buckets=list_array(
                    bucket_keys.ravel(), similarity.bands * np.arange(len(texts) + 1)
                ),
            )

    sketches_df = docs.select(
        document_key().alias("key"), sketch_udf(sanitized_text()).alias("sketch")
    )
    return sketches_df.select(
        "key", salt_bucket(F.col("key")).alias("salt"), "sketch.*"
    )


def _group_identical_sets(sketches_df: DataFrame) -> DataFrame:
    """Return a ``node`` id and the first document key for each distinct, non-empty shingle set."""
    return (
        sketches_df.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("key").alias("key"),
            F.first("buckets").alias("buckets"),
            salt_bitmask(),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _build_neighbourhoods(nodes_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Pair each ``pivot`` with every ``node`` in its buckets (itself included) and its weight."""
    node = F.col("node")
    bucketed_df = nodes_df.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    size_aggs = [F.count("*").alias("size")]
    collisions_df = workspace.save(
        with_group_aggregates(
            bucketed_df, ["bucket"], size_aggs, node, F.col("size") > 1
        )
    )
    scored_df = (
        collisions_df.groupBy(
            "node", F.greatest("n_shingles", F.lit(MIN_WEIGHT)).alias("weight")
        )
        .agg(F.sum("size").alias("company"), F.collect_list("bucket").alias("buckets"))
        .select("node", "weight", "company", F.explode("buckets").alias("bucket"))
    )
    pivot = F.max(F.struct("company", "node"))["node"].alias("pivot")
    with_pivot_df = with_group_aggregates(scored_df, ["bucket"], [pivot], node)
    members_df = workspace.save(
        with_pivot_df.select("pivot", "node", "weight").distinct()
    )
    workspace.release(collisions_df)
    return members_df


def _compute_shingle_sets(
    docs: DataFrame, candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute shingles and signatures for the candidate nodes only."""

    @F.arrow_udf("signature binary, shingles binary")
    def shingle_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
            low_bytes = shingle_sets.signatures(similarity.minima).astype(np.uint8)
            yield struct_array(
                signature=binary_array(
                    low_bytes, similarity.minima * np.arange(len(texts) + 1)
                ),
                shingles=binary_array(shingle_sets.hashes, shingle_sets.offsets),
            )

    return (
        docs.select(document_key().alias("key"), "text")
        .join(disable_broadcast(candidates_df.select("key", "node")), "key")
        .dropDuplicates(["key"])
        .select("node", shingle_udf(sanitized_text()).alias("described"))
        .select("node", "described.*")
    )


def _find_similarity_edges(
    members_df: DataFrame,
    shingles_df: DataFrame,
    similarity: SimilarityConfig,
    limit: int,
    workspace: Workspace,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all matches in neighbourhoods."""
    intra_block_df = _compare_blocks(
        _assign_blocks(members_df, limit), shingles_df, similarity
    )
    forests_df, unresolved_count = workspace.save_measured(
        intra_block_df, F.count_if(_is_unresolved())
    )
    if unresolved_count:
        unique_members_df = forests_df.filter(
            (F.col("node") != F.col("pivot")) | (F.col("block") == 0)
        )
        neighbourhoods_df, max_open_blocks = workspace.save_measured(
            _find_unresolved_neighbourhoods(unique_members_df, limit),
            F.max("open_blocks"),
        )
        if max_open_blocks > 1:
            shingle_counts_df = workspace.save(
                _with_common_shingles(neighbourhoods_df, shingles_df)
            )
            neighbourhoods_df = _find_unresolved_neighbourhoods(
                workspace.save(
                    _prune_unmatchable_members(shingle_counts_df, similarity.percent)
                ),
                limit,
            )
        forests_df = forests_df.union(
            workspace.save(
                _compare_blocks(
                    _block_pairs(neighbourhoods_df), shingles_df, similarity
                )
            )
        )
    return forests_df.select(F.col("node").alias("a"), F.col("root").alias("b"))


def _assign_blocks(members_df: DataFrame, limit: int) -> DataFrame:
    """Hash each member to a block of its neighbourhood and replicate the pivot to every block."""
    block_count_aggs = [_num_blocks(F.col("weight"), limit).alias("blocks")]
    pivot_blocks = F.when(
        F.col("node") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    return (
        with_group_aggregates(members_df, ["pivot"], block_count_aggs, F.col("node"))
        .withColumn(
            "block",
            F.explode(pivot_blocks.otherwise(F.array(_hash_to_block("blocks")))),
        )
        .withColumns({"probing": F.col("block"), "probed": F.col("block")})
    )


def _is_unresolved() -> Column:
    """Check whether a member is disconnected from its pivot and needs cross-block comparison."""
    return (F.col("blocks") > 1) & (F.col("root") != F.col("pivot"))


def _find_unresolved_neighbourhoods(members_df: DataFrame, limit: int) -> DataFrame:
    """Select neighbourhoods with unresolved members and count unresolved and resolved blocks."""
    block_count_aggs = [
        _num_blocks(F.when(_is_unresolved(), F.col("weight")), limit).alias(
            "open_blocks"
        ),
        _num_blocks(F.when(~_is_unresolved(), F.col("weight")), limit).alias(
            "settled_blocks"
        ),
    ]
    multi_block_df = members_df.filter(F.col("blocks") > 1).drop(
        "open_blocks", "settled_blocks"
    )
    return with_group_aggregates(
        multi_block_df,
        ["pivot"],
        block_count_aggs,
        F.col("node"),
        F.col("open_blocks") > 0,
    )


def _spans_multiple_blocks() -> Column:
    """Check whether unresolved members span multiple blocks, requiring all-pairs comparison."""
    return F.col("open_blocks") > 1


def _with_common_shingles(crowds: DataFrame, shingles_df: DataFrame) -> DataFrame:
    """Add each member's total (``size``) and shared (``common``) shingle counts.

    Sharing is measured only across neighbourhoods with multiple unresolved blocks. A shingle is
    shared if it occurs in more than one of their members.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slice_bounds(
                to_bytes_and_offsets(batch["shingles"])[1], 8 * BLOCK_SHINGLES
            ):
                data, offsets = to_bytes_and_offsets(batch["shingles"][start:end])
                nodes = np.repeat(
                    batch["node"][start:end].to_numpy(), np.diff(offsets) // 8
                )
                unique_result = np.unique(
                    data.view(np.int64), return_index=True, return_counts=True
                )
                shingles, first_indices, counts = unique_result
                yield pa.record_batch(
                    {"shingle": shingles, "node": nodes[first_indices], "uses": counts}
                )

    multi_block_shingles_df = shingles_df.join(
        crowds.filter(_spans_multiple_blocks()), "node", "left_semi"
    ).select("node", "shingles")
    unshared_counts_df = (
        multi_block_shingles_df.mapInArrow(
            count_shingles, "shingle long, node long, uses long"
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("uses").alias("uses"))
        .filter(F.col("uses") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    sizes_df = shingles_df.select(
        "node", (F.octet_length("shingles") / 8).cast("long").alias("size")
    )
    shingle_counts_df = crowds.join(sizes_df, "node").join(
        unshared_counts_df, "node", "left"
    )
    return shingle_counts_df.withColumn(
        "common", F.col("size") - F.zeroifnull("own")
    ).drop("own")


def _prune_unmatchable_members(crowds: DataFrame, percent: int) -> DataFrame:
    """Drop members with too many unshared shingles to reach the Jaccard similarity threshold.

    Texts that share a long passage or template collide in the same buckets. Pairwise comparison is
    quadratic, whereas shingle counts can prune them in one pass: the intersection of two texts is
    at most the ``common`` count of either. The smaller text of a matching pair must therefore pass
    the bound against its own size, and every matching text must pass it against the ``smallest``
    size for which that holds.
    """
    size, common = F.col("size"), F.col("common")

    def can_reach_threshold(other_size: Column) -> Column:
        return 100 * common >= percent * (size + other_size - common)

    min_size = F.min(F.when(can_reach_threshold(size), size)).alias("smallest")
    is_candidate = can_reach_threshold(F.col("smallest")) & can_reach_threshold(common)
    with_min_size_df = with_group_aggregates(
        crowds, ["pivot"], [min_size], F.col("node")
    )
    return with_min_size_df.filter(~_spans_multiple_blocks() | is_candidate).drop(
        "size", "common", "smallest"
    )


def _block_pairs(crowds: DataFrame) -> DataFrame:
    """Put unresolved members in the first blocks and pair each with itself and all later blocks."""
    resolved_block = F.col("open_blocks") + _hash_to_block("settled_blocks")
    block = F.when(_is_unresolved(), _hash_to_block("open_blocks")).otherwise(
        resolved_block
    )
    num_paired_blocks = F.col("open_blocks") + F.when(
        _is_unresolved(), F.col("settled_blocks")
    ).otherwise(0)
    return (
        crowds.withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .withColumn("probing", F.least("block", "partner"))
        .withColumn("probed", F.greatest("block", "partner"))
    )


def _num_blocks(weight: Column, limit: int) -> Column:
    return F.ceil(F.zeroifnull(F.sum(weight)) / limit).cast("int")


def _hash_to_block(num_blocks_col: str) -> Column:
    return F.pmod(
        F.xxhash64(F.lit(num_blocks_col), "node"), F.col(num_blocks_col)
    ).cast("int")


def _compare_blocks(
    block_pairs_df: DataFrame, shingles_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare blocks ``probing`` and ``probed`` and assign each node a ``root`` within that pair.

    The pivot is the root of its own component. Other components use their smallest node id.
    """
    passthrough_cols = ["pivot", "node", "weight", "blocks", "block"]

    def cluster_block_pair(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        table = table.take(np.lexsort([nodes, nodes != table["pivot"].to_numpy()]))
        probes, targets = (
            np.flatnonzero(table["block"].to_numpy() == table[side].to_numpy())
            for side in ("probing", "probed")
        )
        signatures, shingles = (
            table[name].combine_chunks() for name in ("signature", "shingles")
        )
        labels = cluster_block(signatures, shingles, probes, targets, similarity)
        _, first_indices, cluster_indices = np.unique(
            labels, return_index=True, return_inverse=True
        )
        return table.select(passthrough_cols).append_column(
            "root", table["node"].take(first_indices[cluster_indices])
        )

    group_cols = ["pivot", "probing", "probed"]
    output_schema = (
        "pivot long, node long, weight long, blocks int, block int, root long"
    )
    return (
        block_pairs_df.select(*passthrough_cols, "probing", "probed")
        .join(shingles_df, "node")
        .repartition(get_shuffle_partitions(block_pairs_df.sparkSession), *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(cluster_block_pair, output_schema)
    )


def _assign_duplicate_groups(
    sketches_df: DataFrame,
    nodes_df: DataFrame,
    components_df: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    with_root_df = nodes_df.join(components_df, "node", "left").select(
        "digest",
        "key",
        F.col("salts").alias("parts"),
        F.coalesce("root", "node").alias("root"),
    )
    canonical_keys_df = with_group_aggregates(
        workspace.save(with_root_df),
        ["root"],
        [F.min("key").alias("leader")],
        F.col("digest"),
    )
    salted_df = replicate_per_salt(
        canonical_keys_df.select("digest", "leader", F.col("parts").alias("salts"))
    )
    canonical_key = F.coalesce("leader", "key")
    return (
        sketches_df.groupBy("key", "digest", "salt", "n_shingles")
        .agg(F.count("*").alias("copies"))
        .join(salted_df, ["digest", "salt"], "left")
        .select(
            "key",
            "copies",
            "n_shingles",
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == F.col("key")).alias("kept"),
        )
    )
