"""A fixed linear reference predictor of ozone.

It stands in for a trained model wherever the data flow around a model (metrics,
folds, importance, sinks) must be checked against an exact answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Intercept and coefficients of the fixed predictor, in thousandths of a ppb;
# every other feature has coefficient 0.
REFERENCE_INTERCEPT = 22500
REFERENCE_COEFFICIENTS = {"t2m": 30, "humidity": -15, "column_amount_o3": 12, "o3": 20}
REFERENCE_SCALE = 1000


def reference_prediction(columns: dict[str, Column] | None = None) -> Column:
    """(22500 + 30 t2m - 15 humidity + 12 column_amount_o3 + 20 o3) / 1000."""
    cols = columns or {}
    total = F.lit(float(REFERENCE_INTERCEPT))
    for name, coef in REFERENCE_COEFFICIENTS.items():
        total = total + F.lit(float(coef)) * cols.get(name, F.col(name))
    return total / F.lit(float(REFERENCE_SCALE))
