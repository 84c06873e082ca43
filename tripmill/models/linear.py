"""Fit an MLlib linear model and export it as a SQL expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.expressions import array, double

# Longer durations come from meters left running and would distort training.
MAX_MINUTES = 180
LOG_MILES = "ln(greatest(trip_distance, 0.01d))"


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    bins: DataFrame,
    terms: Sequence[str],
) -> str:
    """Fit ``label`` on ``bins``, weighted by ``trips``, and return the linear predictor as a SQL expression.

    Scoring with the expression stays within whole-stage codegen and avoids building a vector per trip.
    """
    features = array_to_vector(F.expr(array(f"double({term})" for term in terms)))
    model = estimator.setWeightCol("trips").fit(bins.withColumn("features", features))
    weighted_terms = (
        f"{double(weight)} * double({term})"
        for weight, term in zip(model.coefficients.toArray(), terms)
    )
    return f"({' + '.join([double(model.intercept), *weighted_terms])})"
