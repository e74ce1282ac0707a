"""Queries for tag co-occurrence and tag-based location similarity."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import mood, profiles, tag_network
from tagtide.sources.datasets import read_table


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar tags for each tag, by Jaccard similarity."""
    return tag_network.find_similar_tags(_read_events(spark, data_dir))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-occurring tag pairs and triples."""
    return tag_network.frequent_itemsets(_read_events(spark, data_dir))


def tag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar tags so that one real-world event is not reported as several trends."""
    return tag_network.find_tag_components(_read_events(spark, data_dir))


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's PageRank centrality in the co-occurrence graph."""
    return tag_network.centrality(_read_events(spark, data_dir))


def spread_tag_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate mood lexicon scores to all reachable tags in the co-occurrence graph."""
    return mood.propagate_moods(
        _read_events(spark, data_dir), read_table(spark, data_dir, "tag_moods")
    )


def similar_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's five nearest neighbours by cosine similarity of tag counts."""
    return profiles.find_similar_locations(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photo_events")
