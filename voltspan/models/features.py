"""Helpers for fitting MLlib models to SQL expressions."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.functions.times import DAY_S, epoch_seconds


def with_features(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """Add the vector column ``features``. The expressions must not be null."""
    values = ", ".join(f"DOUBLE({expression})" for expression in expressions)
    return df.withColumn("features", array_to_vector(F.expr(f"array({values})")))


def time_of_day_features(ts: str, harmonics: int = 1) -> list[str]:
    """Return Fourier terms (sines and cosines) that let a linear model learn daily seasonality."""
    angle = f"2 * pi() * pmod({epoch_seconds(ts)}, {DAY_S}) / {DAY_S}"
    return [
        f"{trig_func}({n} * {angle})"
        for n in range(1, harmonics + 1)
        for trig_func in ("sin", "cos")
    ]


def fit_least_squares(train_df: DataFrame) -> LinearRegressionModel:
    """Fit ``label`` in one distributed pass. A small ridge penalty handles collinear features."""
    return LinearRegression(solver="normal", regParam=1e-6).fit(train_df)
