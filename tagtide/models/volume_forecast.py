"""Seasonal forecast of hourly event volume per location."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.geo import parse_degrees
from tagtide.functions.times import HOUR, period_index, format_time
from tagtide.operators.events import filter_valid_time, filter_has_location
from tagtide.schemas import LOCATION_KEYS
from tagtide.storage.scratch import materialize_with_metric

_HOURS_PER_DAY = 24
_DEGREES_PER_HOUR = 15


def forecast_hourly_events(
    events: DataFrame,
    train_from: datetime,
    forecast_from: datetime,
    hours: int = 7 * _HOURS_PER_DAY,
    prior_events: float = 3000.0,
) -> DataFrame:
    """Forecast ``expected_events`` over ``hours`` hours for each location with training data.

    Photo activity follows daylight, so all locations share a daily profile in local solar time.
    Volume is estimated per location, and a location's own profile outweighs the shared prior once
    it has more than ``prior_events`` events. The training period should span whole days.
    """
    train_start, train_end = (
        int(dt.timestamp()) // HOUR for dt in (train_from, forecast_from)
    )
    if train_end <= train_start:
        raise ValueError("the training period must not be empty")
    hour = F.col("hour")
    day_hours = range(_HOURS_PER_DAY)
    # Valid times compare correctly as strings, and string bounds allow predicate pushdown.
    train_bounds = (
        format_time(F.lit(seconds))
        for seconds in (train_start * HOUR, train_end * HOUR - 1)
    )
    profiles = (
        filter_valid_time(
            filter_has_location(events).filter(
                F.col("date_taken").between(*train_bounds)
            )
        )
        .groupBy(*LOCATION_KEYS, period_index(F.col("taken"), HOUR).alias("hour"))
        .count()
        .withColumn("solar_hour", _solar_hour(hour))
        .groupBy(*LOCATION_KEYS)
        .agg(
            F.sum("count").alias("total"),
            F.array(
                *(_sum_events_in_hour(solar_hour) for solar_hour in day_hours)
            ).alias("rhythm"),
        )
    )
    profiles, pooled_counts = materialize_with_metric(
        profiles,
        F.array(*(F.zeroifnull(F.sum(F.col("rhythm")[index])) for index in day_hours)),
    )
    prior_profile = F.lit(
        [count / max(sum(pooled_counts), 1) for count in pooled_counts]
    )

    total = F.col("total")
    solar_hour = F.col("solar_hour")
    share = (
        F.get("rhythm", solar_hour) + prior_events * F.get(prior_profile, solar_hour)
    ) / (total + prior_events)
    events_per_day = total * _HOURS_PER_DAY / (train_end - train_start)
    return (
        profiles.withColumn(
            "hour",
            F.explode(F.sequence(F.lit(train_end), F.lit(train_end + hours - 1))),
        )
        .withColumn("solar_hour", _solar_hour(hour))
        .select(
            *LOCATION_KEYS,
            format_time(hour.cast("long") * HOUR).alias("hour_start"),
            (events_per_day * share).alias("expected_events"),
        )
    )


def _sum_events_in_hour(solar_hour: int) -> Column:
    return F.sum(F.when(F.col("solar_hour") == solar_hour, F.col("count")).otherwise(0))


def _solar_hour(hour: Column) -> Column:
    """Return the local solar hour of day, falling back to UTC if ``lon`` is invalid."""
    longitude = parse_degrees(F.col("lon"))
    utc_offset = F.when(
        longitude.between(-180, 180), F.rint(longitude / _DEGREES_PER_HOUR)
    ).otherwise(0)
    return F.pmod(hour + utc_offset.cast("int"), F.lit(_HOURS_PER_DAY)).cast("int")
