"""K-means clustering of locations by tag profile.

Profiles and centroids are sparse tables with one row per tag, so neither has to fit in a vector.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.profiles import build_normalised_profiles
from tagtide.operators.ranking import top_per_group
from tagtide.schemas import LOCATION_KEYS
from tagtide.storage.scratch import Workspace, materialize

log = logging.getLogger(__name__)


def cluster_by_tags(
    events: DataFrame,
    num_clusters: int = 8,
    min_locations: int = 5,
    max_iterations: int = 20,
    tolerance: float = 0.002,
) -> DataFrame:
    """Return each location's ``cluster_no`` and its ``squared_distance`` to the cluster centroid.

    Centroids are seeded with the locations that have the most tags. Iteration stops once
    reassigning locations to their nearest centroids would reduce the total squared distance by no
    more than the fraction ``tolerance``.
    """
    locations, profiles = build_normalised_profiles(events, min_locations)
    seeds = top_per_group(
        profiles.groupBy("id").count(), [], [F.desc("count"), "id"], num_clusters
    )
    sizes = F.array(*(F.count_if(F.col("nearest") == i) for i in range(num_clusters)))
    metrics = F.struct(
        sizes, *(F.zeroifnull(F.sum(name)) for name in ("squared_distance", "least"))
    )
    with Workspace() as workspace:
        initial_assignments = seeds.select("id", (F.col("place") - 1).alias("nearest"))
        assignments, cluster_sizes = workspace.save_measured(initial_assignments, sizes)
        for iteration in range(max_iterations + 1):
            with Workspace() as iter_workspace:
                previous, updated = assignments, _run_kmeans_iteration(
                    profiles, assignments, cluster_sizes, iter_workspace
                )
                assignments, (cluster_sizes, cost, reassigned_cost) = (
                    workspace.save_measured(updated, metrics)
                )
            workspace.release(previous)
            if iteration and cost - reassigned_cost <= tolerance * cost:
                break
        else:
            log.warning(
                "The clusters were still improving after %d steps.", max_iterations
            )
        clustered = assignments.join(locations, "id")
        return materialize(
            clustered.select(*LOCATION_KEYS, "cluster_no", "squared_distance")
        )


def _run_kmeans_iteration(
    profiles: DataFrame,
    assignments: DataFrame,
    cluster_sizes: list[int],
    workspace: Workspace,
) -> DataFrame:
    """Reassign locations to their ``nearest`` cluster, then recompute centroids and distances."""
    cluster_no = F.col("cluster_no")
    weight = F.col("weight")
    reassigned = assignments.select("id", F.col("nearest").alias("cluster_no"))
    assigned_profiles = profiles.join(reassigned, "id", "left")
    means = [
        F.sum(F.when(cluster_no == i, weight).otherwise(0)) / max(size, 1)
        for i, size in enumerate(cluster_sizes)
    ]
    centroid_coords = [F.col("centre")[i] for i in range(len(cluster_sizes))]
    centroids, squared_norms = workspace.save_measured(
        assigned_profiles.groupBy("tag").agg(F.array(*means).alias("centre")),
        F.array(*(F.zeroifnull(F.sum(coord * coord)) for coord in centroid_coords)),
    )
    distances = [
        F.greatest(1 + squared_norm - 2 * F.sum(weight * coord), F.lit(0.0))
        for coord, squared_norm in zip(centroid_coords, squared_norms)
    ]
    min_distance = F.array_min("distances")
    return (
        assigned_profiles.join(centroids, "tag")
        .groupBy("id", cluster_no)
        .agg(F.array(*distances).alias("distances"))
        .select(
            "id",
            cluster_no,
            F.get("distances", cluster_no).alias("squared_distance"),
            min_distance.alias("least"),
            (F.array_position("distances", min_distance) - 1)
            .cast("int")
            .alias("nearest"),
        )
    )
