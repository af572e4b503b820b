"""Predict a customer's risk of appearing on the inactivity report with logistic regression.

The model is trained on the period before the cutoff: features are computed as of its start, and the
label is whether the customer was inactive during it. Scoring uses features as of the cutoff.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, date_diff, exp, lit, log1p, when

from tillworks.plans.execution import materialize, run_for_each
from tillworks.reports.standard import INACTIVE_DAYS
from tillworks.warehouse.model import Star

log = logging.getLogger(__name__)

# Round fitted weights for reproducibility: their last digits depend on task completion order.
_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression model of inactivity risk. The default ``weights`` use only recency."""

    weights: tuple[float, ...] = (1.0,)
    intercept: float = -4.5

    @classmethod
    def fit(cls, train_df: DataFrame) -> "RiskModel":
        """Fit on ``features`` and a boolean ``label``, or use the default if a class is missing."""
        if train_df.select("label").distinct().count() < 2:
            return cls()
        vectors_df = train_df.select(
            array_to_vector(col("features")).alias("features"),
            col("label").cast("double"),
        )
        model = LogisticRegression(maxIter=25, regParam=0.02, tol=1e-4).fit(vectors_df)
        weights = (
            round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients
        )
        return cls(tuple(weights), round(model.intercept, _WEIGHT_DECIMALS))

    def risk(self, features: Column) -> Column:
        """Return the probability that a customer with these features makes no purchase."""
        log_odds = sum(
            features[index] * weight for index, weight in enumerate(self.weights)
        )
        return 1 / (1 + exp(-(log_odds + self.intercept)))


def score_inactivity_risk(
    star: Star, cutoff: date, days: int = INACTIVE_DAYS
) -> DataFrame:
    """Return the ``risk`` and actual outcome for each customer with a purchase before ``cutoff``.

    Logs the ROC AUC of the risk score and, as a baseline, of ``recency_days`` alone.
    """
    sale_date = col("full_date")
    train_cutoff = cutoff - timedelta(days=days)
    star = star.one_key_per("customer")
    customers_df = materialize(
        star.facts("date")
        .groupBy("customer_key")
        .agg(
            _recency(cutoff).alias("recency_days"),
            (F.max(sale_date) < cutoff).alias("became_inactive"),
            _build_features(cutoff, days).alias("features"),
            _build_features(train_cutoff, days).alias("earlier_features"),
        )
        .filter("recency_days IS NOT NULL")
        .join(star.dim_customer, "customer_key")
    )
    train_df = customers_df.filter("earlier_features[0] IS NOT NULL").select(
        col("earlier_features").alias("features"),
        (col("recency_days") > days).alias("label"),
    )
    model = RiskModel.fit(train_df)
    risk = model.risk(col("features")).alias("risk")
    scored_df = customers_df.select(
        "customer_id", "recency_days", "became_inactive", risk
    )
    log.info("%s has the areas under the ROC curve %s", model, compute_auc(scored_df))
    return scored_df


def compute_auc(scored_df: DataFrame) -> dict[str, float]:
    """Return the ROC AUC of ``risk`` and ``recency_days`` as predictors of inactivity."""

    def evaluate_score(score_col: str) -> float:
        eval_df = scored_df.selectExpr(
            f"double({score_col}) AS score", "double(became_inactive) AS label"
        )
        return BinaryClassificationEvaluator(
            rawPredictionCol="score", numBins=0
        ).evaluate(eval_df)

    return run_for_each(
        scored_df.sparkSession, ("risk", "recency_days"), evaluate_score
    )


def _recency(cutoff: date) -> Column:
    sale_date = col("full_date")
    return date_diff(lit(cutoff), F.max(when(sale_date < cutoff, sale_date)))


def _build_features(cutoff: date, days: int) -> Column:
    """Build log-scaled recency, tenure, and total and recent purchase counts as of ``cutoff``."""
    age_days = date_diff(lit(cutoff), "full_date")
    features = (
        _recency(cutoff),
        F.max(when(age_days > 0, age_days)),
        count_if(age_days > 0),
        count_if(age_days.between(1, days)),
        count_if(age_days.between(1, 2 * days)),
    )
    return array(*map(log1p, features))
