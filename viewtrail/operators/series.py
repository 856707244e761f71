"""Daily count series per account: change point and forecast.

A series holds one row per calendar day between an account's first and
last watch day, so its size is bounded by the calendar, not by activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_PART_DAYS = 7


def daily_series(daily: DataFrame) -> DataFrame:
    """Fill ``daily`` (account_id, day, n) with n = 0 on missing days
    between each account's first and last day."""
    span = daily.groupBy("account_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    days = span.select("account_id", F.explode(F.sequence("d0", "d1")).alias("day"))
    return (days.join(daily, ["account_id", "day"], "left")
            .select("account_id", "day", F.coalesce("n", F.lit(0)).cast("double").alias("n")))


def change_point(series: DataFrame, min_days: int = MIN_PART_DAYS) -> DataFrame:
    """Best split of each account's series into two constant levels.

    For a split day d (days before d | days from d on, each part at least
    ``min_days`` long) the cost is the sum of squared deviations from each
    part's mean, computed from prefix sums: SSE = sum(x^2) - sum(x)^2 / len.
    Returns account_id, change_day, mean_before, mean_after (earliest d on
    ties); accounts with fewer than 2 * min_days days have no row.
    """
    w = Window.partitionBy("account_id").orderBy("day")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("account_id")
    s = (series
         .withColumn("i", F.row_number().over(w) - 1)
         .withColumn("len", F.count(F.lit(1)).over(whole))
         .withColumn("tot", F.sum("n").over(whole))
         .withColumn("tot2", F.sum(F.col("n") * F.col("n")).over(whole))
         .withColumn("s1", F.coalesce(F.sum("n").over(before), F.lit(0.0)))
         .withColumn("s2", F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), F.lit(0.0))))
    left_n = F.col("i").cast("double")
    right_n = (F.col("len") - F.col("i")).cast("double")
    cost = ((F.col("s2") - F.col("s1") * F.col("s1") / left_n) +
            ((F.col("tot2") - F.col("s2")) - (F.col("tot") - F.col("s1")) ** 2 / right_n))
    cand = (s.where((F.col("i") >= min_days) & (F.col("len") - F.col("i") >= min_days))
            .select("account_id", F.col("day").alias("change_day"),
                    F.round(cost, 9).alias("cost"),
                    (F.col("s1") / left_n).alias("mean_before"),
                    ((F.col("tot") - F.col("s1")) / right_n).alias("mean_after")))
    best = Window.partitionBy("account_id").orderBy("cost", "change_day")
    return (cand.withColumn("_r", F.row_number().over(best)).where("_r = 1")
            .select("account_id", "change_day", "mean_before", "mean_after"))


def weekday_mean_forecast(series: DataFrame, origin: DataFrame, weeks: int = 8,
                          horizon_days: int = 28) -> DataFrame:
    """Seasonal-mean forecast of daily counts.

    ``origin`` gives per account the last day the data covers (origin_day).
    The forecast for each of the ``horizon_days`` days after it is the mean
    count of the same weekday over the ``weeks`` weeks up to origin_day,
    days without watches counting 0. An account whose first watch is more
    recent is averaged over the weeks since then only. Returns account_id, forecast_day,
    expected_watches.
    """
    window_days = 7 * weeks
    hist = (series.join(origin, "account_id")
            .where((F.col("day") <= F.col("origin_day")) &
                   (F.col("day") > F.date_sub(F.col("origin_day"), window_days)))
            .groupBy("account_id", F.weekday("day").alias("wd"))
            .agg(F.sum("n").alias("total")))
    # Weeks of history, counted back from the last day of the data.
    known = (series.join(origin, "account_id").where(F.col("day") <= F.col("origin_day"))
             .groupBy("account_id").agg(F.least(F.lit(float(weeks)), F.ceil(
                 (F.datediff(F.first("origin_day"), F.min("day")) + 1) / 7).cast("double")).alias("known_weeks")))
    days = origin.select("account_id", F.explode(F.sequence(
        F.date_add("origin_day", 1), F.date_add("origin_day", horizon_days))).alias("forecast_day"))
    return (days.withColumn("wd", F.weekday("forecast_day"))
            .join(hist, ["account_id", "wd"], "left").join(known, "account_id", "left")
            .select("account_id", "forecast_day",
                    (F.coalesce("total", F.lit(0.0)) / F.coalesce("known_weeks", F.lit(1.0))).alias("expected_watches")))
