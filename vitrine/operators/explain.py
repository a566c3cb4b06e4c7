"""Forecast explanations: feature themes, per-day contributions and driver summaries.

A linear model's prediction in log space is exactly the intercept plus the sum of
``coef·(x − mu)/sigma`` over the features, so these contributions are exact, not
approximate. All steps are joins and windows partitioned by (series, target, date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.features import CALENDAR_COLUMNS

# Business themes of model features, first match wins. Each rule lists substrings of the
# lower-case feature name, except where a rule says "prefix".
THEME_RULES = [
    (("roll_mean_364", "lag_364"), "same-season yearly pattern"),
    (("roll_mean", "lag_"), "recent sales momentum"),
    ("prefix", ("sales_md_", "sales_mwd_"), "historical sales seasonality"),
    (("promo",), "promotion intensity"),
    (("stock", "fill_rate", "inventory"), "inventory availability"),
    (("refund", "return"), "return/refund pressure"),
    (("rating", "review"), "customer satisfaction signal"),
    (("session", "page_view", "bounce"), "web demand signal"),
    (("region", "east", "west", "central"), "regional demand mix"),
    (("outdoor", "streetwear", "casual"), "product category mix"),
    (("payment", "installment"), "payment behavior"),
]
CALENDAR_THEME = "calendar effect"
OTHER_THEME = "other model signal"


def theme_expr(feature: Column) -> Column:
    """The business theme of a feature name, as a ``when`` chain (first rule wins)."""
    expr = None
    for rule in THEME_RULES:
        if rule[0] == "prefix":
            _, prefixes, theme = rule
            cond = F.lit(False)
            for p in prefixes:
                cond = cond | feature.startswith(p)
        else:
            subs, theme = rule
            cond = F.lit(False)
            for s in subs:
                cond = cond | feature.contains(s)
        expr = F.when(cond, F.lit(theme)) if expr is None else expr.when(cond, F.lit(theme))
    calendar = feature.isin(CALENDAR_COLUMNS) | feature.endswith("_sin") | feature.endswith("_cos")
    return expr.when(calendar, F.lit(CALENDAR_THEME)).otherwise(F.lit(OTHER_THEME))


def feature_signal_labels(features: DataFrame) -> DataFrame:
    """``feature, theme`` for a table with a ``feature`` column (one row per feature)."""
    return features.select("feature", theme_expr(F.col("feature")).alias("theme"))


def model_features(frame_map: DataFrame) -> DataFrame:
    """The distinct features of a model frame (its ``features`` map) with their positions."""
    # Rows share their key list, so the distinct lists (one per partition after the partial
    # aggregation) are exploded rather than every row's keys.
    names = frame_map.select(F.map_keys("features").alias("names")).distinct()
    return (names.select(F.posexplode("names").alias("pos", "feature"))
            .select((F.col("pos") + 1).cast("int").alias("position"), "feature").distinct())


def explain_dates(contrib: DataFrame, model: DataFrame, dates: DataFrame, labels: DataFrame,
                  top_n: int = 10) -> DataFrame:
    """Top ``top_n`` contributions by absolute size per (series, target, date) for the chosen dates.

    The prediction is summed over all features before the top rows are kept.
    """
    chosen = contrib.join(dates.select("series_id", "date").distinct(), ["series_id", "date"], "left_semi")
    b0 = model.where(F.col("position") == 0).select("series_id", "target", F.col("coef").alias("b0"))
    part = Window.partitionBy("series_id", "target", "date")
    ranked = (chosen.join(b0, ["series_id", "target"])
              .withColumn("_log", F.col("b0") + F.sum("contribution").over(part))
              .withColumn("_rank", F.row_number().over(part.orderBy(F.abs("contribution").desc(),
                                                                     F.col("position").asc()))))
    top = ranked.where(F.col("_rank") <= top_n).join(F.broadcast(labels), "feature", "left")
    return top.select(
        "series_id", "target", "date",
        (F.exp("_log") - 1).alias("predicted_value"), (F.exp("b0") - 1).alias("baseline_value"),
        "feature", "feature_value", F.col("contribution").alias("shap_log_contribution"),
        F.when(F.col("contribution") >= 0, "pushes forecast up").otherwise("pushes forecast down").alias("direction"),
        F.col("theme").alias("business_signal"), F.col("_rank").alias("rank"))


def driver_summary(explained: DataFrame, top_k: int = 3) -> DataFrame:
    """Per (series, target, date): main upward and downward drivers and a one-sentence reading."""
    item = F.struct(F.col("shap_log_contribution").alias("c"), F.col("business_signal").alias("theme"),
                    F.col("feature").alias("feature"), F.col("rank").alias("rank"))
    grouped = explained.groupBy("series_id", "target", "date").agg(
        F.first("predicted_value").alias("predicted_value"), F.collect_list(item).alias("items"))

    def drivers(sign: int, empty: str) -> Column:
        picked = F.filter("items", lambda r: (r["c"] > 0) if sign > 0 else (r["c"] < 0))
        keyed = F.transform(picked, lambda r: F.struct((r["c"] * -sign).alias("k"), r["rank"].alias("rank"),
                                                       r["theme"].alias("theme"), r["feature"].alias("feature")))
        best = F.slice(F.sort_array(keyed), 1, top_k)
        text = F.array_join(F.transform(best, lambda r: F.concat(F.coalesce(r["theme"], F.lit("")), F.lit(" ("),
                                                                 r["feature"], F.lit(")"))), "; ")
        return F.when(F.size(best) == 0, F.lit(empty)).otherwise(text)

    out = grouped.select("series_id", "target", "date", "predicted_value",
                         drivers(1, "no major upward driver").alias("main_upward_drivers"),
                         drivers(-1, "no major downward driver").alias("main_downward_drivers"))
    reading = F.concat(F.lit("For "), F.col("target"), F.lit(", the forecast is mainly lifted by "),
                       F.col("main_upward_drivers"), F.lit(". It is mainly reduced by "),
                       F.col("main_downward_drivers"), F.lit("."))
    return out.withColumn("business_reading", reading)


def theme_contributions(contrib: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (series, target, date) and business theme: the summed log contribution of the
    theme's features, how many features it has, and the direction it moves the forecast.

    With the intercept, the theme sums of a date add up to its log prediction. The labels
    have one row per model feature, so they are broadcast.
    """
    themed = contrib.join(F.broadcast(labels.select("feature", "theme")), "feature", "left")
    themed = themed.withColumn("theme", F.coalesce("theme", F.lit(OTHER_THEME)))
    per = themed.groupBy("series_id", "target", "date", "theme").agg(
        F.sum("contribution").alias("contribution"), F.count(F.lit(1)).alias("feature_count"))
    return per.select(
        "series_id", "target", "date", F.col("theme").alias("business_signal"), "contribution", "feature_count",
        F.when(F.col("contribution") >= 0, "pushes forecast up").otherwise("pushes forecast down").alias("direction"))
