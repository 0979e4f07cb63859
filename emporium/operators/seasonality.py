"""A trend plus month-of-year model of monthly delivered revenue.

Ordinary least squares through the normal equations: Spark sums the
products of the 13 regressors over the monthly rows, and only that fixed
13 x 13 system reaches the driver, where it is solved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from emporium.operators.ranking import attach_scalars

TERMS = ["intercept", "trend"] + [f"month_{k}" for k in range(2, 13)]

MODEL_SCHEMA = StructType([StructField("term", StringType()), StructField("coefficient", DoubleType())])


def _design(monthly: DataFrame) -> DataFrame:
    """Regressor columns x0..x12 and the response y, one row per month."""
    first = monthly.agg(F.min("purchase_month").alias("_first"))
    rows = attach_scalars(monthly, first)
    t = F.months_between("purchase_month", "_first").cast("double")
    month = F.month("purchase_month")
    xs = [F.lit(1.0), t] + [F.when(month == k, 1.0).otherwise(0.0) for k in range(2, 13)]
    return rows.select(*[x.alias(f"x{i}") for i, x in enumerate(xs)], F.col("net_revenue").cast("double").alias("y"))


def revenue_seasonality_model(monthly_sales_df: DataFrame) -> DataFrame:
    """Coefficients of ``revenue ~ intercept + trend * t + month_2 .. month_12``.

    ``t`` counts months since the earliest month. When the data do not fix
    the solution uniquely (fewer than 13 months, or a calendar month never
    observed), no rows are returned.
    """
    spark = monthly_sales_df.sparkSession
    monthly = monthly_sales_df.where(F.col("purchase_month").isNotNull() & F.col("net_revenue").isNotNull())
    d = _design(monthly)
    p = len(TERMS)
    sums = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"xx_{i}_{j}") for i in range(p) for j in range(i, p)]
    sums += [F.sum(F.col(f"x{i}") * F.col("y")).alias(f"xy_{i}") for i in range(p)]
    sums += [F.count(F.lit(1)).alias("n")]
    row = d.agg(*sums).first()
    if row is None or row["n"] < p:
        return spark.createDataFrame([], MODEL_SCHEMA)
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xty = np.array([row[f"xy_{i}"] or 0.0 for i in range(p)])
    # Each month dummy must be observed; with at least 13 distinct months the
    # trend is then separable from the dummies.
    if any(xtx[k, k] == 0.0 for k in range(2, p)) or np.linalg.matrix_rank(xtx) < p:
        return spark.createDataFrame([], MODEL_SCHEMA)
    beta = np.linalg.solve(xtx, xty)
    return spark.createDataFrame([(name, float(b)) for name, b in zip(TERMS, beta)], MODEL_SCHEMA)
