"""Which High-tier customers are about to leave: a logistic model fitted by Spark aggregations.

The model has a handful of weights. Each step of the fit sums the loss, its slopes and its
curvature over all customer-years in one aggregation, so only those sums reach the driver,
however many customers there are.
"""

from __future__ import annotations

from math import inf, isfinite

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.exprs import div_or_null
from vitrine.operators.customers import DROPPED, OLD

FEATURES = ["frequency", "aov", "return_rate", "promo_rate", "avg_shipping_time", "avg_rating", "is_old"]
LEAST_DEVIATION = 1e-8  # a feature that varies less is constant
MOST_STEPS, LAST_STEP = 100, 1e-10


def churn_rows(panel: DataFrame, metrics: DataFrame) -> DataFrame:
    """Active customer-years with their features and ``dropped``: 1 without a row in the next year.

    The label of the latest year isn't known yet, whatever ``dropped`` says there.
    """
    active = panel.where(F.col("status") != DROPPED)
    later = active.select("customer_id", (F.col("year") - 1).alias("year"), F.lit(0).alias("_stayed"))
    rows = active.join(metrics, ["customer_id", "year"]).join(later, ["customer_id", "year"], "left")
    return rows.withColumn("is_old", (F.col("status") == OLD).cast("int")).select(
        "customer_id", "year", "customer_group", "high_revenue", *(F.col(c).cast("double") for c in FEATURES),
        F.coalesce("_stayed", F.lit(1)).alias("dropped"))


def scaling(rows: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature's values; 1 for the deviation of a constant."""
    found = rows.agg(*(f(c).alias(f"{c}_{f.__name__}") for c in features for f in (F.avg, F.stddev_pop))).first()
    mean = {c: found[f"{c}_avg"] or 0.0 for c in features}
    spread = {c: found[f"{c}_stddev_pop"] or 0.0 for c in features}
    return {c: (mean[c], spread[c] if spread[c] >= LEAST_DEVIATION else 1.0) for c in features}


def scaled(name: str, scales: dict[str, tuple[float, float]]) -> Column:
    """The z-score of a feature; 0 for a missing value."""
    mean, deviation = scales[name]
    return F.coalesce((F.col(name) - mean) / deviation, F.lit(0.0))


def probability(weights: list[float], terms: list[Column]) -> Column:
    """``1 / (1 + exp(−w·x))``; the first weight is the intercept."""
    score = F.lit(float(weights[0]))
    for weight, term in zip(weights[1:], terms, strict=True):
        score = score + float(weight) * term
    return 1 / (1 + F.exp(-score))


def logistic_fit(rows: DataFrame, terms: list[Column], label: str, penalty: float = 1.0) -> list[float]:
    """Intercept and weights with the lowest log loss plus half of ``penalty`` times the squared weights.

    The loss is convex, so Newton's method reaches its only minimum; a step that would raise the
    loss is halved. If every label is the same, the intercept has no bound: the weights are 0 and
    the intercept infinite. Without rows all are NaN.
    """
    share, = rows.agg(F.avg(label)).first()
    if share is None or share in (0, 1):
        return [float("nan") if share is None else inf if share else -inf] + [0.0] * len(terms)
    x = [F.lit(1.0), *terms]
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    ridge = np.diag([0.0] + [penalty] * len(terms))

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        p = probability(weights, terms)
        score = sum((float(w) * t for w, t in zip(weights[1:], terms)), F.lit(float(weights[0])))
        # log(1 + exp(s)) − y·s, written so that a large score can't overflow.
        loss = F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score))) - F.col(label) * score
        row = rows.agg(F.sum(loss), *(F.sum((p - F.col(label)) * t) for t in x),
                       *(F.sum(p * (1 - p) * x[i] * x[j]) for i, j in pairs)).first()
        slope, curvature = np.array(row[1:len(x) + 1]), np.zeros((len(x), len(x)))
        for (i, j), value in zip(pairs, row[len(x) + 1:], strict=True):
            curvature[i, j] = curvature[j, i] = value
        return row[0] + weights @ ridge @ weights / 2, slope + ridge @ weights, curvature + ridge

    weights = np.array([np.log(share / (1 - share))] + [0.0] * len(terms))
    loss, slope, curvature = sums(weights)
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(curvature, slope)
        while np.abs(step).max() > LAST_STEP:
            new_loss, new_slope, new_curvature = sums(weights - step)
            # Near the minimum, rounding can raise the loss a little.
            if isfinite(new_loss) and new_loss <= loss + 1e-12 * abs(loss):
                break
            step = step / 2
        else:
            return [float(w) for w in weights]
        weights, loss, slope, curvature = weights - step, new_loss, new_slope, new_curvature
    raise ArithmeticError("the fit did not settle")


def churn_model(rows: DataFrame, before: int) -> Column:
    """Probability of dropping out, learnt from the labelled rows of the years before ``before``."""
    past = rows.where(F.col("year") < before)
    scales = scaling(past, FEATURES)
    terms = [scaled(c, scales) for c in FEATURES]
    return probability(logistic_fit(past, terms, "dropped"), terms)


def churn_scores(rows: DataFrame, year: int) -> DataFrame:
    """Per customer of ``year``: the probability of dropping out and the revenue at risk."""
    return rows.where(F.col("year") == year).withColumn("drop_probability", churn_model(rows, year)).select(
        "customer_id", "customer_group", "high_revenue", "drop_probability",
        (F.col("drop_probability") * F.col("high_revenue")).alias("revenue_at_risk"))


def churn_holdout(rows: DataFrame, year: int) -> DataFrame:
    """How a model of earlier years does on ``year``, whose outcome is known, by tenth of probability.

    Per band: customers, how many dropped out, how many were expected to, and the log loss of the
    model and of giving every customer the share of earlier years.
    """
    earlier = rows.where(F.col("year") < year).agg(F.avg("dropped").alias("_share"))
    scored = rows.where(F.col("year") == year).withColumn("p", churn_model(rows, year)).crossJoin(F.broadcast(earlier))

    def log_loss(p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-12)), F.lit(1e-12))
        return -F.ln(F.when(F.col("dropped") == 1, p).otherwise(1 - p))

    return (scored.groupBy(F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int").alias("band"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("dropped").cast("bigint").alias("dropped"),
                 F.sum("p").alias("expected"), F.sum(log_loss(F.col("p"))).alias("log_loss"),
                 F.sum(log_loss(F.col("_share"))).alias("constant_log_loss"))
            .select(F.lit(year).alias("year"), "band", "customers", "dropped", "expected",
                    div_or_null("dropped", "customers").alias("dropped_share"), "log_loss", "constant_log_loss")
            .orderBy("band"))
