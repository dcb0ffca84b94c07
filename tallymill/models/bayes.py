"""A naive Bayes classifier that stores its counts in DataFrames.

MLlib's version keeps a dense feature-by-label matrix in one process. Here either can have billions
of values: only the pairs seen in training are stored, and they are joined to the cases being scored.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.columns import union_by_name
from tallymill.operators.joins import lookup_join
from tallymill.scratch import materialize

# Weights are fixed-point integers (thousandths), so their sums do not depend on aggregation order.
_SCALE = 1000


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: the training row count per class in column ``label``, and the majority class."""

    label: str
    priors: DataFrame
    training_rows: int
    commonest: str | None
    commonest_rows: int

    @classmethod
    def fit(cls, training_df: DataFrame, label_col: str) -> "NaiveBayes":
        """Count the rows per label. ``training_df`` must not contain null labels."""
        priors = materialize(
            training_df.groupBy(label_col).count().toDF("_label", "_label_rows")
        )
        label_rows = F.col("_label_rows")
        majority_expr = F.min_by("_label", F.struct(-label_rows, "_label"))
        total_rows, majority_label, majority_rows = priors.agg(
            F.sum(label_rows), majority_expr, F.max(label_rows)
        ).first()
        return cls(
            label_col, priors, total_rows or 0, majority_label, majority_rows or 1
        )

    def evidence(
        self, training_df: DataFrame, feature_col: str, smoothing: float
    ) -> DataFrame:
        """Compute an evidence weight for each (feature value, label) pair seen in training.

        The weight is the log lift: the label's frequency given the value over its overall frequency.
        Adding ``smoothing`` pseudo-counts that follow the prior limits the influence of rare values.
        """
        pair_counts = materialize(
            training_df.groupBy(feature_col, F.col(self.label).alias("_label")).count()
        )
        lift = F.col("count") / (F.col("_label_rows") * smoothing) * self.training_rows
        weight = (_SCALE * F.log1p(lift)).cast("long")
        return (
            lookup_join(pair_counts, self.priors, "_label")
            .withColumn("_weight", weight)
            .drop("count")
        )

    def predict(
        self,
        df: DataFrame,
        key_col: str,
        evidence_dfs: Iterable[DataFrame],
        prediction_col: str,
    ) -> DataFrame:
        """Add each row's most likely label, given evidence joined to each distinct ``key_col`` value.

        A label without evidence has only its prior, which never exceeds that of the majority class.
        It is therefore enough to compare the majority class with the labels that have evidence.
        """
        label_rows = F.col("_label_rows")
        log_prior_ratio = F.round(
            _SCALE * (F.ln(label_rows) - math.log(self.commonest_rows))
        )
        candidates = (
            union_by_name(evidence_dfs)
            .groupBy(key_col, "_label", label_rows)
            .agg((F.sum("_weight") + log_prior_ratio).alias("_lead"))
            .filter("_lead > 0")
        )
        best_label = F.min_by(
            "_label", F.struct(-F.col("_lead"), -label_rows, "_label")
        )
        predictions = lookup_join(
            df,
            materialize(
                candidates.groupBy(key_col).agg(best_label.alias(prediction_col))
            ),
            key_col,
        )
        return predictions.withColumn(
            prediction_col, F.coalesce(prediction_col, F.lit(self.commonest))
        )
