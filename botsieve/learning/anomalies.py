"""Score windows by their distance from a baseline fitted on human-labelled traffic."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FEATURES = ("ln(1 + click_count)", "ln(1 + view_count)", "ln(1 + category_count)")

# Added to the diagonal of the covariance matrix to keep it invertible.
_RIDGE = 0.001


@dataclass(frozen=True)
class Baseline:
    """Feature means and covariance matrix of normal traffic windows."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, windows: DataFrame) -> Baseline | None:
        """Fit the baseline in a single aggregation, or return ``None`` if the input is empty."""
        dim = len(_FEATURES)
        moments = windows.selectExpr(
            *(f"avg({expr})" for expr in _FEATURES),
            *(
                f"covar_pop({left}, {right})"
                for left in _FEATURES
                for right in _FEATURES
            ),
        ).first()
        if moments[0] is None:
            return None
        covariance = np.reshape(moments[dim:], (dim, dim)) + _RIDGE * np.eye(dim)
        return cls(np.array(moments[:dim]), covariance)

    def distance(self) -> Column:
        """Return the squared Mahalanobis distance, as a sum of squares to keep it non-negative."""
        centred = [
            f"({expr} - {mean!r}D)" for expr, mean in zip(_FEATURES, self.mean.tolist())
        ]
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        components = (
            " + ".join(f"{weight!r}D * {term}" for weight, term in zip(row, centred))
            for row in whitening
        )
        return F.expr(" + ".join(f"pow({component}, 2)" for component in components))


def score_anomalies(windows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` to window counts; null if there are no human-labelled windows.

    Materialize ``windows`` first, as it is scanned twice.
    """
    baseline = Baseline.fit(
        windows.join(labels.filter("NOT is_bot"), "ip", "left_semi")
    )
    score = baseline.distance() if baseline else F.lit(None).cast("double")
    return windows.withColumn("anomaly_score", score)
