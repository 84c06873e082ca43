"""Classify trips as card or cash to impute missing payment types."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from tripmill.functions.clock import timestamp_literal
from tripmill.functions.expressions import named, with_columns
from tripmill.models.linear import LOG_MILES, fit_linear
from tripmill.schema import PICKUP
from tripmill.storage.report import Report
from tripmill.storage.workspace import checkpoint

CARD, CASH = 1, 2

# Only card tips are recorded. If the tip is missing, derive it from the total.
_TIP = "coalesce(nanvl(tip_amount, NULL), nanvl(total_amount - fare_amount - extra - tolls_amount, NULL))"
_FEATURE_EXPRS = {
    "is_tipped": f"({_TIP} > 0.005) IS TRUE",
    "tip_is_unknown": f"{_TIP} IS NULL",
    "log_miles": f"rint({LOG_MILES} * 4) / 4",
    "log_fare": "rint(ln(greatest(fare_amount, 1d)) * 4) / 4",
    "on_weekend": "is_weekend",
}
_IS_LABELLED = f"payment_type IN ({CARD}, {CASH})"


@dataclass(frozen=True)
class PaymentModel:
    """Logistic regression on tip, distance, fare and weekend features."""

    log_odds: str
    commoner_type: int

    @classmethod
    def fit(cls, trips: DataFrame) -> "PaymentModel | None":
        """Fit the model on the card and cash trips among valid ``trips``, or return ``None`` if there are none."""
        bins = checkpoint(
            trips.filter(_IS_LABELLED)
            .groupBy(*named(**_FEATURE_EXPRS, label=f"double(payment_type = {CARD})"))
            .agg(*named(trips="count(*)")),
            card_share="try_divide(sum(trips * label), sum(trips))",
        )
        if not bins.row_count:
            return None
        estimator = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4)
        majority_class = CARD if bins.figures["card_share"] >= 0.5 else CASH
        return cls(
            fit_linear(estimator, bins.frame, list(_FEATURE_EXPRS)), majority_class
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``card_probability`` and ``predicted_type``."""
        probability = f"1 / (1 + exp(-{self.log_odds}))"
        scored = with_columns(
            with_columns(trips, _FEATURE_EXPRS), {"card_probability": probability}
        ).drop(*_FEATURE_EXPRS)
        return with_columns(
            scored, {"predicted_type": f"if(card_probability >= 0.5, {CARD}, {CASH})"}
        )


def impute_payment_types(
    trips: DataFrame, cutoff: datetime, report: Report
) -> DataFrame:
    """Train on trips before ``cutoff`` and store a prediction for each trip with a null payment type.

    Later card and cash trips are also scored as a test set. The report compares the model's error rate on
    them against a baseline that always predicts the majority class.
    """
    is_before_cutoff = f"{PICKUP} < {timestamp_literal(cutoff)}"
    trips_to_score = trips.filter(
        f"payment_type IS NULL OR ({_IS_LABELLED} AND NOT {is_before_cutoff})"
    )
    model = PaymentModel.fit(trips.filter(is_before_cutoff))
    if model is None:
        return trips_to_score.selectExpr(
            "trip_seq",
            "payment_type",
            "double(NULL) AS card_probability",
            "int(NULL) AS predicted_type",
        ).limit(0)
    predictions = report.watch(
        "share_wrong",
        model.predict(trips_to_score).selectExpr(
            "trip_seq", "payment_type", "card_probability", "predicted_type"
        ),
        test_trips="count(payment_type)",
        model="avg(int(payment_type <> predicted_type))",
        baseline=f"avg(int(payment_type <> {model.commoner_type}))",
    )
    return report.store("predictions", predictions).frame
