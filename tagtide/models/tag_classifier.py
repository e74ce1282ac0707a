"""Binary naive Bayes classifier on tags, with the model stored as a table.

Training is one aggregation and scoring is one join, so the vocabulary can be of any size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.tags import distinct_tags
from tagtide.operators.events import explode_distinct_tags, lowercase_tags
from tagtide.storage.scratch import materialize, materialize_with_metric

# Store evidence as fixed-point integers so that sums do not depend on the order of addition.
_UNITS_PER_NAT = 1_000_000_000


@dataclass(frozen=True)
class TagClassifier:
    """Fitted model. ``evidence`` holds each tag's log-odds shift relative to ``prior_log_odds``."""

    prior_log_odds: float
    evidence: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, smoothing: float = 4.0) -> "TagClassifier":
        """Train on rows with ``tags`` and a boolean ``label``, ignoring rows with a null label.

        Each tag gets ``smoothing`` pseudo-counts, split by the class prior, to limit the influence
        of rare tags.
        """
        label = F.col("label")
        class_counts = [F.count_if(label).alias("yes"), F.count_if(~label).alias("no")]
        examples, totals = materialize_with_metric(
            examples.select("tags", label).filter(label.isNotNull()),
            F.struct(*class_counts),
        )
        prior = (totals["yes"] + 1) / (totals["yes"] + totals["no"] + 2)
        prior_log_odds = math.log(prior / (1 - prior))
        odds = (F.col("yes") + smoothing * prior) / (
            F.col("no") + smoothing * (1 - prior)
        )
        shift = ((F.log(odds) - prior_log_odds) * _UNITS_PER_NAT).cast("long")
        evidence = (
            explode_distinct_tags(lowercase_tags(examples))
            .filter(F.lit(totals["yes"] > 0 and totals["no"] > 0))
            .groupBy("tag")
            .agg(*class_counts)
            .select("tag", shift.alias("shift"))
        )
        return cls(prior_log_odds, materialize(evidence))

    def score(self, photos: DataFrame, output_col: str) -> DataFrame:
        """Replace ``tags`` with the positive-class probability, named ``output_col``.

        The remaining columns form the photo's key. A photo's tags are correlated, so their summed
        evidence is divided by the square root of the number of in-vocabulary tags.
        """
        key_cols = [column for column in photos.columns if column != "tags"]
        shift = (
            F.sum("shift")
            / F.sqrt(F.greatest(F.count("shift"), F.lit(1)))
            / _UNITS_PER_NAT
        )
        probability = 1 / (1 + F.exp(-self.prior_log_odds - F.zeroifnull(shift)))
        return (
            photos.select(
                *key_cols, F.explode_outer(distinct_tags(F.lower("tags"))).alias("tag")
            )
            .join(self.evidence, "tag", "left")
            .groupBy(*key_cols)
            .agg(probability.alias(output_col))
        )
