"""Next year's revenue per category."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.expressions import MONEY_SUM, add_months
from emporium.session import cut_lineage

YEAR = 12
# So many past years show how the seasons and the categories share the revenue.
PATTERN_YEARS = 3


def _year_after(monthly: DataFrame, categories: DataFrame, first, last) -> DataFrame:
    """Forecast of the twelve months after ``last`` from the months ``first`` to ``last``."""
    known = (last.year - first.year) * YEAR + last.month - first.month + 1
    years = min(PATTERN_YEARS, known // YEAR)
    back = lambda months: (F.col("purchase_month") > add_months(F.lit(last), -months)) & (F.col("purchase_month") <= F.lit(last))
    ahead = categories.withColumn("purchase_month", F.explode(F.transform(F.sequence(F.lit(1), F.lit(YEAR)), lambda n: F.add_months(F.lit(last), n))))
    past = monthly.where(back(YEAR * years if years else max(known, 0)))
    total, level = past.agg(F.sum("revenue"), F.sum(F.when(back(YEAR), F.col("revenue")))).first()
    if not total or total <= 0 or level <= 0:
        return ahead.withColumn("forecast_revenue", F.lit(0.0))
    by_category = past.groupBy(F.col("product_category_name").alias("category")).agg((F.sum("revenue") / total).alias("share"))
    ahead = ahead.join(by_category, F.col("product_category_name").eqNullSafe(F.col("category")), "left")
    if years:
        by_season = past.groupBy(F.month("purchase_month").alias("season")).agg((F.sum("revenue") / total).alias("part"))
        ahead = ahead.join(by_season, F.month("purchase_month") == F.col("season"), "left")
    else:  # less than a year is known: every month is like the mean one
        ahead = ahead.withColumn("part", F.lit(1 / known))
    expected = level * F.greatest("share", F.lit(0.0)) * F.greatest("part", F.lit(0.0))
    return ahead.select("product_category_name", "purchase_month", F.coalesce(expected, F.lit(0.0)).alias("forecast_revenue"))


def category_revenue_forecast(monthly_category_performance: DataFrame) -> DataFrame:
    """Per category: actual and forecast revenue of the last twelve months, and the forecast of the next twelve.

    The forecast is last year's revenue of the whole shop, dealt out by the category's share
    and the month's share of the past three years. Sharing the seasons among all categories
    evens out the chance of single months. The last twelve months are forecast in the same way
    from the months before them only.
    """
    monthly = monthly_category_performance.where(F.col("purchase_month").isNotNull()).select(
        "product_category_name", "purchase_month", F.coalesce("net_revenue", F.lit(0)).cast(MONEY_SUM).alias("actual_revenue")
    )
    # One row per category and month.
    monthly = cut_lineage(monthly.withColumn("revenue", F.col("actual_revenue").cast("double")))
    first, last, year_ago = monthly.agg(F.min("purchase_month"), F.max("purchase_month"), F.max(add_months("purchase_month", -YEAR))).first()
    if last is None:
        return monthly.select("product_category_name", "purchase_month", "actual_revenue", F.col("revenue").alias("forecast_revenue"))
    categories = monthly.select("product_category_name").distinct()
    forecast = reduce(DataFrame.unionByName, [_year_after(monthly, categories, first, end) for end in (year_ago, last)])
    actual = monthly.select(F.col("product_category_name").alias("category"), F.col("purchase_month").alias("month"), "actual_revenue")
    same = F.col("product_category_name").eqNullSafe(F.col("category")) & (F.col("purchase_month") == F.col("month"))
    sold = F.when(F.col("purchase_month") <= F.lit(last), F.coalesce("actual_revenue", F.lit(0).cast(MONEY_SUM)))
    return forecast.join(actual, same, "left").select("product_category_name", "purchase_month", sold.alias("actual_revenue"), "forecast_revenue")
