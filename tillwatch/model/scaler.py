"""Feature standardisation using training-set statistics."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, when

from tillwatch.functions.features import feature, feature_vector
from tillwatch.operators.features import compute_feature_statistics

# The low-order bits of a floating-point sum depend on partitioning. Rounding them off
# makes refits reproducible, with a relative error of about 1e-10.
PRECISION_BITS = 34


def fit_scaler(payments: DataFrame) -> DataFrame:
    """Compute each feature's mean and population standard deviation. Constant features get scale 1."""
    stddev = col("deviation")
    scale = when(stddev > 0, stddev).otherwise(1.0)
    return (
        compute_feature_statistics(payments)
        .withColumn("scale_value", scale)
        .drop("deviation")
    )


def _round_statistic(value: float, scale: float) -> float:
    """Round a statistic relative to the larger of its magnitude and the feature's scale."""
    exponent = math.frexp(max(abs(value), scale))[1] - PRECISION_BITS
    return math.ldexp(round(math.ldexp(value, -exponent)), exponent)


@dataclass(frozen=True)
class Scaler:
    """A model's ordered feature names with their training means and scales."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    n_rows: int

    @classmethod
    def fit(cls, payments: DataFrame) -> "Scaler":
        """Fit on all of `payments` in a single pass."""
        statistics = sorted(fit_scaler(payments).collect())
        if not statistics or statistics[0].n_rows < 2:
            raise ValueError("Fitting a detector takes at least two rows")
        for row in statistics:
            if not (math.isfinite(row.mean_value) and math.isfinite(row.scale_value)):
                raise ValueError(
                    f"The values of {row.feature_name} are too large to standardise"
                )
        return cls(
            features=tuple(row.feature_name for row in statistics),
            means=tuple(
                _round_statistic(row.mean_value, row.scale_value) for row in statistics
            ),
            scales=tuple(
                _round_statistic(row.scale_value, row.scale_value) for row in statistics
            ),
            n_rows=statistics[0].n_rows,
        )

    def columns(self) -> list[Column]:
        """Return the standardised features as expressions over the raw payment columns."""
        return [
            (feature(name) - mean) / scale
            for name, mean, scale in zip(
                self.features, self.means, self.scales, strict=True
            )
        ]


def apply_scaler(payments: DataFrame, scaler: Scaler) -> DataFrame:
    """Add feature_vector and scaled_vector, both in the scaler's feature order."""
    return payments.withColumns(
        {
            "feature_vector": feature_vector(scaler.features),
            "scaled_vector": array(*scaler.columns()),
        }
    )
