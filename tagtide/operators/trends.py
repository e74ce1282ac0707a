"""Tag and traffic trends over the event archive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.tags import split_tags, distinct_tags
from tagtide.functions.times import (
    DAY,
    HOUR,
    floor_to_multiple,
    to_local_date,
    format_time,
    to_utc_date,
)
from tagtide.operators.events import (
    explode_distinct_tags,
    filter_countable,
    filter_valid_time,
    filter_has_location,
    lowercase_tags,
    explode_tags,
)
from tagtide.operators.joins import join_null_safe, join_totals
from tagtide.operators.ranking import top_per_group, top_tags
from tagtide.schemas import LOCATION_KEYS
from tagtide.settings import TOP_K
from tagtide.storage.scratch import materialize

_SUBTOTAL_LEVELS = ["all", "day", "location"]


def daily_rollup(events: DataFrame) -> DataFrame:
    """Count occurrences, photos and owners per day, location and tag, with three subtotal levels.

    Subtotals aggregate one row per event rather than per occurrence. Distinct photos and owners
    are counted by grouping on their ids first, which distributes even the grand total across tasks.
    """
    level, tag_array = F.col("level"), F.col("pieces")
    is_subtotal = level < len(_SUBTOTAL_LEVELS)
    # Prepend one null tag per subtotal level so that a single scan produces every grain.
    padded_tags = F.concat(
        F.array_repeat(F.lit(None).cast("string"), len(_SUBTOTAL_LEVELS)), tag_array
    )
    exploded = (
        filter_countable(events)
        .withColumn("pieces", split_tags(F.col("tags")))
        .select("*", F.posexplode(padded_tags).alias("level", "tag"))
        .withColumn(
            "grain",
            F.when(is_subtotal, F.get(F.lit(_SUBTOTAL_LEVELS), level)).otherwise("tag"),
        )
    )
    grain = F.col("grain")
    group_keys = {
        "grain": grain,
        "taken_day": F.when(grain != "all", to_utc_date(F.col("taken"))),
        **{
            key: F.when(grain.isin("location", "tag"), F.col(key))
            for key in LOCATION_KEYS
        },
        "tag": F.col("tag"),
    }
    counts_by_id = (
        exploded.withColumns(
            {**group_keys, "uses": F.when(is_subtotal, F.size(tag_array)).otherwise(1)}
        )
        .select(
            *group_keys,
            "uses",
            F.posexplode(F.array("photo_id", "owner")).alias("kind", "id"),
        )
        .groupBy(*group_keys, "kind", "id")
        .agg(F.sum("uses").alias("uses"))
    )
    is_photo = F.col("kind") == 0
    return counts_by_id.groupBy(*group_keys).agg(
        F.sum(F.when(is_photo, F.col("uses"))).alias("tag_count"),
        F.count(F.when(is_photo, F.col("id"))).alias("photos"),
        F.count(F.when(~is_photo, F.col("id"))).alias("owners"),
    )


def daily_top_tags(events: DataFrame, time_zone: str, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` tags per location and calendar day in ``time_zone``."""
    dated_events = filter_valid_time(events).withColumn(
        "local_day", to_local_date(F.col("taken"), time_zone)
    )
    group_keys = ["local_day", *LOCATION_KEYS]
    counts = (
        explode_tags(dated_events)
        .groupBy(*group_keys, "tag")
        .agg(F.count("*").alias("tag_count"))
    )
    return top_tags(counts, group_keys, k)


def hourly_tags_by_owners(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each location's hourly top tags by distinct owners, so bulk uploads can't dominate."""
    valid_events = filter_valid_time(events.filter(F.col("owner").isNotNull()))
    owner_counts = (
        explode_distinct_tags(lowercase_tags(valid_events))
        .groupBy(
            floor_to_multiple(F.col("taken"), HOUR).alias("hour_start"),
            *LOCATION_KEYS,
            "tag",
        )
        .agg(F.count_distinct("owner").alias("owners"))
    )
    ranked = top_tags(owner_counts, ["hour_start", *LOCATION_KEYS], k, by="owners")
    return ranked.withColumn("hour_start", format_time(F.col("hour_start")))


def rising_tags(
    events: DataFrame, k: int = TOP_K, lookback_days: int = 7, min_count: int = 3
) -> DataFrame:
    """Return the fastest growing tags per location and day, relative to their trailing mean.

    The mean covers the previous ``lookback_days`` days. Daily counts use add-one smoothing to
    keep growth finite for new tags.
    """
    group_keys = ["taken_day", *LOCATION_KEYS]
    daily_counts = (
        explode_distinct_tags(
            filter_valid_time(events).withColumn(
                "taken_day", to_utc_date(F.col("taken"))
            )
        )
        .groupBy(*group_keys, "tag")
        .agg(F.count("*").alias("uses"))
    )
    trailing_window = (
        Window.partitionBy(*LOCATION_KEYS, "tag")
        .orderBy(F.unix_date("taken_day"))
        .rangeBetween(-lookback_days, -1)
    )
    rising = (
        daily_counts.withColumn(
            "earlier_uses", F.coalesce(F.sum("uses").over(trailing_window), F.lit(0))
        )
        .withColumn(
            "growth",
            lookback_days
            * (F.col("uses") + 1)
            / (F.col("earlier_uses") + lookback_days),
        )
        .filter((F.col("uses") >= min_count) & (F.col("growth") > 1))
    )
    return top_tags(rising, group_keys, k, by="growth")


def top_tags_by_lift(
    events: DataFrame, k: int = TOP_K, min_count: int = 5
) -> DataFrame:
    """Return each location's top tags by ``lift``, the ratio of local share to global share."""
    tagged_events = events.filter(F.trim("tags") != "")
    # Append a null tag to every event so that the same scan also counts events per location.
    tag = F.explode(
        F.array_append(distinct_tags(F.col("tags")), F.lit(None).cast("string"))
    )
    counts = materialize(
        tagged_events.withColumn("tag", tag)
        .groupBy(*LOCATION_KEYS, "tag")
        .agg(F.count("*").alias("uses"))
    )
    tag_counts = counts.filter(F.col("tag").isNotNull())
    tag_totals = tag_counts.groupBy("tag").agg(F.sum("uses").alias("all_uses"))
    location_totals = counts.filter(F.isnull("tag")).select(
        *LOCATION_KEYS, F.col("uses").alias("events")
    )
    # Within a location this ratio is proportional to lift, and a single division keeps ties exact.
    local_share = F.col("uses") / F.col("all_uses")
    candidates = join_totals(
        tag_counts.filter(F.col("uses") >= min_count), tag_totals, "tag"
    )
    ranked = top_per_group(
        candidates, LOCATION_KEYS, [local_share.desc(), F.desc("uses"), "tag"], k
    )
    lift = local_share * location_totals.agg(F.sum("events")).scalar() / F.col("events")
    return join_null_safe(ranked, location_totals, LOCATION_KEYS).select(
        *LOCATION_KEYS, "place", "tag", "uses", lift.alias("lift")
    )


def tag_origins(events: DataFrame, early_window_seconds: int = DAY) -> DataFrame:
    """Return the first location and early spread of each tag seen at multiple locations."""
    first_arrivals = (
        explode_distinct_tags(filter_has_location(events))
        .groupBy("tag", *LOCATION_KEYS)
        .agg(F.min("arrived_at").alias("reached_at"))
    )
    earliest_arrival = F.min(F.struct("reached_at", *LOCATION_KEYS))
    origins = (
        first_arrivals.groupBy("tag")
        .agg(earliest_arrival.alias("first"), F.count("*").alias("locations"))
        .filter(F.col("locations") > 1)
        .select(
            "tag",
            F.col("first.reached_at").alias("first_seen"),
            F.col("first.lat").alias("origin_lat"),
            F.col("first.lon").alias("origin_lon"),
            "locations",
        )
    )
    is_early = (
        F.unix_micros("reached_at") - F.unix_micros("first_seen")
        <= early_window_seconds * 1_000_000
    )
    return (
        join_totals(first_arrivals, origins, "tag")
        .groupBy(*origins.columns)
        .agg(F.count_if(is_early).alias("early_locations"))
    )


def hourly_spikes(
    events: DataFrame,
    lookback_hours: int = 24,
    z_threshold: int = 3,
    min_photos: int = 5,
) -> DataFrame:
    """Detect spikes in each location's hourly photo count against the previous ``lookback_hours``.

    Empty hours contribute zero to the sums, so no gap filling is needed. The z-score comparison
    is squared and scaled to integers to keep it exact.
    """
    hourly_counts = (
        filter_valid_time(events)
        .groupBy(floor_to_multiple(F.col("taken"), HOUR).alias("hour"), *LOCATION_KEYS)
        .agg(F.count_distinct("photo_id").alias("photos"))
    )
    trailing_window = (
        Window.partitionBy(*LOCATION_KEYS)
        .orderBy("hour")
        .rangeBetween(-lookback_hours * HOUR, -HOUR)
    )

    def trailing_sum(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(trailing_window), F.lit(0))

    photos = F.col("photos").cast("decimal(15, 0)")
    total = F.col("total")
    scaled_deviation = lookback_hours * photos - total
    scaled_variance = lookback_hours * F.col("squares") - total * total
    is_spike = (scaled_deviation > 0) & (
        scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance
    )
    return (
        hourly_counts.withColumns(
            {"total": trailing_sum(photos), "squares": trailing_sum(photos * photos)}
        )
        .filter((photos >= min_photos) & is_spike)
        .select(
            format_time(F.col("hour")).alias("hour_start"),
            *LOCATION_KEYS,
            "photos",
            (total.cast("double") / lookback_hours).alias("usual"),
            (F.sqrt(scaled_variance) / lookback_hours).alias("spread"),
        )
    )
