"""Tokenization of a photo's ``tags`` string. The only delimiter is the space character U+0020."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tags(tags: Column) -> Column:
    """Return the raw tokens used for window counts, including empty strings and duplicates."""
    return F.split(tags, " ")


def distinct_tags(tags: Column) -> Column:
    """Return a photo's distinct, non-empty tags."""
    return F.array_distinct(F.array_remove(split_tags(tags), ""))
