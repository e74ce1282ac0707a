"""Exact nearest neighbours by cosine similarity, for sparse unit vectors with positive weights.

A vector is a set of (``id``, ``tag``, ``weight``) rows. A self-join on all tags would be close to a
cross join, so each vector *defers* its most expensive and least informative tags:

- A sample of its highest-weight tags gives a lower bound on its k-th best similarity. Frequent,
  low-weight tags are deferred while their norm stays below that threshold, since a vector that
  shares only those tags cannot reach it.
- If its few *hot* tags would cost more than all the rest, it defers those instead and searches
  them with the threshold algorithm (Fagin, Lotem and Naor, 2003): each tag's posting list is
  scanned by descending weight until no unread vector can enter the top k.

Products on deferred tags are computed only for the pairs that survive upper-bound pruning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.operators.joins import join_totals
from tagtide.operators.ordering import with_row_number
from tagtide.operators.ranking import top_per_group
from tagtide.session import get_shuffle_partitions
from tagtide.storage.scratch import Workspace, materialize

HOT_TAG_THRESHOLD = 2000

_PAIR_KEYS = ["id", "other"]
_DECIMALS = 9
_TIE_MARGIN = 2 * 10.0**-_DECIMALS
_DEPTH_GROWTH = 4
# Tags sampled per vector and vectors sampled per tag. Tags rarer than this are not deferred.
_CANDIDATE_SAMPLE_SIZE = 16
# Maximum norm of low-weight tags as a fraction of the threshold. Higher values weaken pruning.
_LIGHT_SHARE = 0.6


def nearest_vectors(
    vectors: DataFrame, k: int, crowd_size: int = HOT_TAG_THRESHOLD
) -> DataFrame:
    """Return the top ``k`` ``other`` vectors per ``id`` by ``similarity``, ranked in ``place``.

    Only vectors that share a tag are returned. Ties at nine decimal places are broken by id.
    A tag in more than ``crowd_size`` vectors is hot; this affects performance, not the result.
    """
    tag_frequency = F.count("*")
    tag_stats = tag_frequency.alias("holders"), F.ceil(
        tag_frequency / crowd_size
    ).alias("shards")
    shared_tags = vectors.groupBy("tag").agg(*tag_stats).filter(F.col("holders") > 1)
    with Workspace() as workspace:
        postings = workspace.save(join_totals(vectors, shared_tags, "tag"))
        flagged, search_count = workspace.save_measured(
            _with_search_flags(postings, k), F.count_if("searches")
        )
        deferred = flagged.filter("deferred")
        non_deferred = flagged.filter(~F.col("deferred"))
        candidates = workspace.save(
            _prune_candidates(
                workspace.save(_partial_similarities(non_deferred, postings)),
                deferred,
                k,
            )
        )
        top_pairs = _top_k_pairs(
            _sum_similarities(
                candidates.unionByName(
                    _compute_pair_products(candidates, deferred, postings)
                )
            ),
            k,
        )
        if search_count:
            hot_postings = postings.filter(_is_hot_tag())
            top_pairs = _search_hot_tags(
                deferred.filter("searches"), hot_postings, top_pairs, k, workspace
            )
        return materialize(top_pairs)


def _with_search_flags(postings: DataFrame, k: int) -> DataFrame:
    """Add the flags ``searches`` (the vector uses the hot-tag search) and ``deferred`` (per row)."""
    is_hot = _is_hot_tag()
    tag_frequency = F.col("holders")
    squared_weight = F.pow("weight", 2)
    # Bucket tags into a bounded number of levels to avoid sorting a whole vector in one task.
    level = F.when(
        tag_frequency > _CANDIDATE_SAMPLE_SIZE,
        F.floor(4 * F.log2(squared_weight / tag_frequency)),
    )
    level_cutoffs = (
        postings.filter(level.isNotNull())
        .groupBy("id", level.alias("level"))
        .agg(F.sum(squared_weight).alias("part"))
        .withColumn(
            "length",
            F.sqrt(F.sum("part").over(Window.partitionBy("id").orderBy("level"))),
        )
        .join(_top_k_thresholds(_sample_lower_bounds(postings), k), "id")
        .filter(F.col("length") + _TIE_MARGIN < _LIGHT_SHARE * F.col("floor"))
        .groupBy("id")
        .agg(F.max("level").alias("light_up_to"))
    )
    join_cost = F.sum(F.when(is_hot, tag_frequency).otherwise(0))
    lookup_cost = F.count_if(is_hot) * (F.sum(tag_frequency) - join_cost)
    search_flags = postings.groupBy("id").agg(
        (lookup_cost < join_cost).alias("searches")
    )
    is_low_weight = F.coalesce(level <= F.col("light_up_to"), F.lit(False))
    return join_totals(
        postings, search_flags.join(level_cutoffs, "id", "left"), "id"
    ).withColumn("deferred", F.when(F.col("searches"), is_hot).otherwise(is_low_weight))


def _sample_lower_bounds(postings: DataFrame) -> DataFrame:
    """Compute similarity lower bounds for a bounded sample of candidate pairs per vector."""
    top_tags = top_per_group(
        postings, ["id"], [F.desc("weight"), "tag"], _CANDIDATE_SAMPLE_SIZE
    )
    top_vectors = top_per_group(
        postings, ["tag"], [F.desc("weight"), "id"], _CANDIDATE_SAMPLE_SIZE
    )
    return _partial_similarities(top_tags, top_vectors)


def _top_k_thresholds(lower_bounds: DataFrame, k: int) -> DataFrame:
    """Return ``floor``, a lower bound on the k-th best similarity, for ids with >= ``k`` pairs."""
    kth_pairs = _top_k_pairs(lower_bounds, k).filter(F.col("place") == k)
    return kth_pairs.select("id", (F.col("similarity") - _TIE_MARGIN).alias("floor"))


def _partial_similarities(vectors: DataFrame, other_vectors: DataFrame) -> DataFrame:
    """Compute each pair's partial ``similarity`` and ``other``'s residual norm (``elsewhere``)."""
    other_weight = F.col("other_weight")
    return (
        _salted_join_on_tag(vectors, other_vectors)
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.sum(F.col("weight") * other_weight).alias("similarity"),
            F.sqrt(1 + _TIE_MARGIN - F.sum(other_weight * other_weight)).alias(
                "elsewhere"
            ),
        )
    )


def _prune_candidates(
    partial_sums: DataFrame, deferred: DataFrame, k: int
) -> DataFrame:
    """Keep the pairs that could reach the top ``k`` with their deferred tags, by Cauchy-Schwarz."""
    norms = deferred.groupBy("id").agg(
        F.sqrt(F.sum(F.pow("weight", 2))).alias("length")
    )
    bounds = _top_k_thresholds(partial_sums, k).join(norms, "id", "left")
    upper_bound = F.col("similarity") + F.zeroifnull("length") * F.col("elsewhere")
    candidates = join_totals(partial_sums, bounds, "id", "left")
    return candidates.filter(upper_bound >= F.zeroifnull("floor")).select(
        *_PAIR_KEYS, "similarity"
    )


def _search_hot_tags(
    query_vectors: DataFrame,
    hot_postings: DataFrame,
    top_pairs: DataFrame,
    k: int,
    workspace: Workspace,
) -> DataFrame:
    """Update ``top_pairs`` with the neighbours of ``query_vectors`` that share only hot tags."""
    posting_lists = workspace.save(_build_posting_lists(hot_postings, k))
    position = F.col("position")
    scanned_depth, depth = 0, _DEPTH_GROWTH * (k + 1)
    while True:
        previous_dfs = top_pairs, query_vectors
        candidates = _salted_join_on_tag(
            query_vectors,
            posting_lists.filter(position.between(scanned_depth + 1, depth)),
        )
        new_scores = _sum_similarities(
            _compute_pair_products(
                candidates.select(*_PAIR_KEYS).distinct(), query_vectors, hot_postings
            )
        )
        # A pair that also shares non-hot tags is already present with its full, higher score.
        scores = top_pairs.drop("place").unionByName(new_scores).groupBy(*_PAIR_KEYS)
        top_pairs = workspace.save(
            _top_k_pairs(scores.agg(F.max("similarity").alias("similarity")), k)
        )
        unresolved_ids = _find_unresolved_ids(
            query_vectors, posting_lists.filter(position == depth + 1), top_pairs, k
        )
        query_vectors, remaining_count = workspace.save_measured(
            query_vectors.join(unresolved_ids, "id", "left_semi"), F.count("*")
        )
        workspace.release(*previous_dfs)
        if not remaining_count:
            return top_pairs
        scanned_depth = depth
        depth = _DEPTH_GROWTH * depth


def _build_posting_lists(hot_postings: DataFrame, k: int) -> DataFrame:
    """Rank each hot tag's vectors by descending weight, as ``position``.

    Among vectors with identical hot-tag weights, only the first ``k + 1`` by id are kept, since
    the rest cannot reach the top ``k`` on hot tags alone.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "tag", "weight")) for seed in (1, 2)]
    fingerprints = hot_postings.groupBy("id").agg(
        F.struct(*hashes).alias("fingerprint")
    )
    candidates = top_per_group(fingerprints, ["fingerprint"], ["id"], k + 1)
    postings = hot_postings.join(candidates, "id", "left_semi").withColumn(
        "lightness", -F.col("weight")
    )
    return with_row_number(postings, ["tag"], ["lightness", "id"], "position")


def _find_unresolved_ids(
    query_vectors: DataFrame, next_postings: DataFrame, top_pairs: DataFrame, k: int
) -> DataFrame:
    """Return the ids for which an unread vector could still enter the top ``k``."""
    weight_bounds = next_postings.select("tag", F.col("weight").alias("limit"))
    return (
        query_vectors.join(weight_bounds, "tag")
        .groupBy("id")
        .agg(F.sum(F.col("weight") * F.col("limit")).alias("at_most"))
        .join(top_pairs.filter(F.col("place") == k), "id", "left")
        .filter(F.col("at_most") + _TIE_MARGIN >= F.zeroifnull("similarity"))
    )


def _salted_join_on_tag(vectors: DataFrame, other_vectors: DataFrame) -> DataFrame:
    """Join on ``tag``, salting the ``vectors`` of each hot tag across its ``shards``."""
    salted = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))
    replicated = other_vectors.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    # The join fans out, so the partition count must not be derived from the input size.
    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    return (
        salted.repartition(num_partitions, "tag", "shard")
        .join(replicated.select(*_other_side_columns(), "shard"), ["tag", "shard"])
        .filter(F.col("id") != F.col("other"))
    )


def _compute_pair_products(
    pairs: DataFrame, vectors: DataFrame, other_vectors: DataFrame
) -> DataFrame:
    """Compute each pair's weight products on the tags that ``vectors`` lists for its ``id``."""
    pair_tags = pairs.select(*_PAIR_KEYS).join(vectors, "id")
    matched = pair_tags.join(
        other_vectors.select(*_other_side_columns()), ["tag", "other"]
    )
    return matched.select(
        *_PAIR_KEYS, (F.col("weight") * F.col("other_weight")).alias("similarity")
    )


def _other_side_columns() -> list[Column]:
    return [
        F.col("id").alias("other"),
        F.col("tag"),
        F.col("weight").alias("other_weight"),
    ]


def _is_hot_tag() -> Column:
    return F.col("shards") > 1


def _sum_similarities(products: DataFrame) -> DataFrame:
    return products.groupBy(*_PAIR_KEYS).agg(F.sum("similarity").alias("similarity"))


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        pairs, ["id"], [F.round("similarity", _DECIMALS).desc(), "other"], k
    )
