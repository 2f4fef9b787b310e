"""Time-based train/test split of analyst labels, to prevent data leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame

LAST_TRAIN_ROUND = 3


def split_labels(labels: DataFrame, train_until: int = LAST_TRAIN_ROUND) -> DataFrame:
    """Drop null labels and set ``label_use``: ``train`` through ``train_until``, then ``test``."""
    return labels.filter("is_bot IS NOT NULL").selectExpr(
        "ip",
        "is_bot",
        f"if(review_round <= {train_until}, 'train', 'test') AS label_use",
    )
