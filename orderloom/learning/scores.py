"""Model predictions and their evaluation metrics on held-out data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when, zeroifnull

from orderloom.operators.ordered import with_running_total

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scores:
    """Predictions (``rows``) and the evaluation metrics (``quality``) computed on their labelled subset."""

    rows: DataFrame
    quality: dict[str, float | None]

    def reported(self, model_name: str) -> DataFrame:
        """Log the evaluation metrics and return the scored rows."""
        log.info("%s on held-out rows: %s", model_name, self.quality)
        return self.rows


def compute_classification_metrics(
    df: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Return the count of rows labelled 0 or 1, the accuracy at a 0.5 threshold, and the exact ROC AUC."""
    negatives, positives = col("no"), col("yes")
    counts_df = df.groupBy(probability_col).agg(
        count_if(col(label_col) == 0).alias("no"),
        count_if(col(label_col) == 1).alias("yes"),
    )
    # Mann-Whitney U: for each positive, count the negatives with a lower score. Ties count as half.
    concordant_pairs = F.sum(positives * (col("no_so_far") - negatives / 2))
    num_correct = F.sum(
        when(col(probability_col) >= 0.5, positives).otherwise(negatives)
    )
    metrics_df = with_running_total(
        counts_df, [], [probability_col], "no", "no_so_far"
    ).agg(
        zeroifnull(F.sum(negatives + positives)).alias("verdicts"),
        try_divide(num_correct, F.sum(negatives + positives)).alias("accuracy"),
        try_divide(
            concordant_pairs, F.sum(negatives).cast("double") * F.sum(positives)
        ).alias("roc_auc"),
    )
    return metrics_df.first().asDict()
