"""Tag themes, modelled as a mixture of tag distributions fitted by expectation-maximisation (EM).

A document is the tag set of a photo. Photos with the same tags, day and location are deduplicated
into one document, so a bulk upload does not get its own theme. The model is a table with one row
per tag: it is trained on all tags and documents and never has to fit on a single machine.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.tags import distinct_tags
from tagtide.functions.times import to_utc_date
from tagtide.models.theme_steps import shares_after
from tagtide.operators.events import filter_valid_time
from tagtide.operators.joins import BROADCAST_LIMIT_BYTES, ROW_OVERHEAD_BYTES
from tagtide.operators.ranking import top_per_group
from tagtide.schemas import LOCATION_KEYS
from tagtide.storage.scratch import Workspace, materialize

_TAGS_PER_NAME = 5
# Initialise themes almost identically, so tag co-occurrence separates them rather than noise.
_INITIAL_PERTURBATION = 0.2
# Documents per block. Tags repeat more in larger blocks, giving fewer partial sums per document.
_SMALL_BLOCK, _LARGE_BLOCK = 50_000, 400_000
_STEPS_PER_SAVE = 16


def daily_theme_mix(
    events: DataFrame, themes: int = 8, steps: int = 15, seed: int = 1
) -> DataFrame:
    """Return each theme's top tags and its ``share`` of the ``photos`` per day and location.

    Runs ``steps`` EM iterations, each over all tagged photos with a valid time. Tags are lowercased.
    """
    group_keys = ["taken_day", *LOCATION_KEYS]
    tag_sets = (
        filter_valid_time(events.filter(F.trim("tags") != ""))
        .withColumn("taken_day", to_utc_date(F.col("taken")))
        .groupBy(
            *group_keys, F.sort_array(distinct_tags(F.lower("tags"))).alias("tags")
        )
        .agg(F.count("*").alias("photos"))
    )
    with Workspace() as workspace:
        documents = workspace.save(
            tag_sets.withColumn("id", F.monotonically_increasing_id())
        )
        memberships = _fit_theme_model(documents, themes, steps, seed, workspace)
        share = F.sum(F.col("share") * F.col("photos")) / F.sum("photos")
        return materialize(
            memberships.select("*", F.posexplode("shares").alias("theme_no", "share"))
            .groupBy(*group_keys, "theme_no")
            .agg(share.alias("share"), F.sum("photos").alias("photos"))
            .join(F.broadcast(_build_theme_labels(memberships, themes)), "theme_no")
            .select(*group_keys, "theme_no", "theme_tags", "share", "photos")
        )


def _fit_theme_model(
    documents: DataFrame, themes: int, steps: int, seed: int, workspace: Workspace
) -> DataFrame:
    """Fit the model and return the documents with their theme probabilities as ``shares``."""

    def theme_noise(theme: int) -> Column:
        tag_noise = F.transform(
            "tags", lambda tag: F.hash(F.lit(seed), F.lit(theme), tag) / 2**31
        )
        return F.aggregate(tag_noise, F.lit(0.0), lambda acc, x: acc + x) / F.size(
            "tags"
        )

    vocabulary = documents.select(_explode_tags()).distinct()
    row_bytes = F.octet_length("tag") + 8 * themes + ROW_OVERHEAD_BYTES
    tag_count, model_bytes = vocabulary.agg(
        F.count("*"), F.zeroifnull(F.sum(row_bytes))
    ).first()
    can_broadcast = model_bytes <= BROADCAST_LIMIT_BYTES
    block_count = _block_count(documents)

    def repartition_by_id(df: DataFrame) -> DataFrame:
        return df.repartition(block_count, "id").sortWithinPartitions("id")

    logits = {
        f"leaning_{theme}": _INITIAL_PERTURBATION * theme_noise(theme)
        for theme in range(themes)
    }
    shares = F.array(*_softmax([F.col(name) for name in logits])).alias("shares")
    memberships = (
        repartition_by_id(documents)
        .withColumns(logits)
        .select(*documents.columns, shares)
    )
    for completed_steps in range(0, steps if tag_count else 0, _STEPS_PER_SAVE):
        previous_df = memberships
        next_steps = min(_STEPS_PER_SAVE, steps - completed_steps)
        input_df = repartition_by_id(previous_df) if completed_steps else previous_df
        with shares_after(
            input_df, next_steps, tag_count, can_broadcast
        ) as updated_shares:
            memberships = workspace.save(
                documents.join(updated_shares.hint("merge"), "id")
            )
        workspace.release(previous_df)
    return memberships


def _block_count(documents: DataFrame) -> int:
    """Return the number of blocks: one per core, adjusted to avoid tiny or oversized tasks."""
    count = documents.count()
    cores = documents.sparkSession.sparkContext.defaultParallelism
    return max(
        1, math.ceil(count / _LARGE_BLOCK), min(cores, math.ceil(count / _SMALL_BLOCK))
    )


def _build_theme_labels(memberships: DataFrame, themes: int) -> DataFrame:
    """Return one row per theme with its most distinctive tags.

    Ranking by frequency would label every theme with the same globally popular tags.
    """
    (theme_sizes,) = memberships.agg(_theme_sizes(themes)).first()
    conditional_prob = F.try_divide(
        "in_theme", F.get(F.lit(theme_sizes), F.col("theme_no"))
    )
    marginal_prob = sum(F.col("uses")[theme] for theme in range(themes)) / sum(
        theme_sizes
    )
    exploded_counts = F.posexplode("uses").alias("theme_no", "in_theme")
    tag_counts = _expected_tag_counts(memberships, themes).select("*", exploded_counts)
    salience = conditional_prob * F.log(conditional_prob / marginal_prob)
    top_tags = top_per_group(
        tag_counts, ["theme_no"], [salience.desc(), "tag"], _TAGS_PER_NAME
    )
    sorted_tags = F.sort_array(F.collect_list(F.struct("place", "tag")))
    return top_tags.groupBy("theme_no").agg(
        F.array_join(sorted_tags["tag"], " ").alias("theme_tags")
    )


def _expected_tag_counts(memberships: DataFrame, themes: int) -> DataFrame:
    """Return the model table: each ``tag`` with its expected count per theme as ``uses``."""
    counts = F.array(*(F.sum(F.col("shares")[theme]) for theme in range(themes)))
    return (
        memberships.select("shares", _explode_tags())
        .groupBy("tag")
        .agg(counts.alias("uses"))
    )


def _explode_tags() -> Column:
    return F.explode("tags").alias("tag")


def _theme_sizes(themes: int) -> Column:
    """Aggregate documents into the expected total tag count of each theme."""
    counts = (F.col("shares")[theme] * F.size("tags") for theme in range(themes))
    return F.array(*(F.zeroifnull(F.sum(count)) for count in counts))


def _softmax(logits: list[Column]) -> list[Column]:
    """Convert unnormalised log probabilities to probabilities that sum to 1."""
    max_logit = F.array_max(F.array(*logits))
    weights = [F.exp(logit - max_logit) for logit in logits]
    total = sum(weights)
    return [weight / total for weight in weights]
