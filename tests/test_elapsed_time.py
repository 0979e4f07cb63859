"""Elapsed times follow the wall clock, and their means hold for any number of rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from emporium.functions.expressions import MICROS_PER_DAY, elapsed_days, elapsed_micros, mean_elapsed


def test_elapsed_time_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Clocks there went forward from 02:00 to 03:00 that night.
        times = spark.sql("select timestamp_ntz'2024-03-10 02:30:00' a, timestamp_ntz'2024-03-10 03:30:00.000001' b, timestamp_ntz'2024-03-12 02:30:00' c")
        row = times.select(elapsed_micros("a", "b"), elapsed_micros("b", "a"), elapsed_days("a", "c")).first()
        assert tuple(row) == (3_600_000_001, -3_600_000_001, Decimal("2.00"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_mean_of_very_many_rows(spark):
    n = 5_000_000_000
    total = F.lit(Decimal(3 * n * MICROS_PER_DAY // 2))
    assert spark.range(1).select(mean_elapsed(total, F.lit(n), MICROS_PER_DAY)).first()[0] == Decimal("1.50")
    assert spark.range(1).select(mean_elapsed(total, F.lit(0), MICROS_PER_DAY)).first()[0] is None
