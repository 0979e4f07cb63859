"""Each query returns its documented columns, in order, with their Spark types."""

import pytest

from shop_tables import data_dir
from emporium import queries
from expected_columns import EXPECTED_COLUMNS

LAZY = [n for n in EXPECTED_COLUMNS if n != "incremental_month_refresh"]
# Jobs that store or stream run when called; their schemas are checked in the storage tests.
STORED = {
    "raw_csv_import", "grain_repair", "personal_data_expiry",
    "raw_file_load", "raw_table_refresh", "keyed_layout", "layered_views", "mart_export", "mart_build",
    "metrics_refresh", "dashboard_refresh", "full_refresh", "data_quality_report", "dq_failing_rows",
    "streaming_order_status", "streaming_monthly_sales", "streaming_item_quality", "revenue_seasonality_model",
}


def _describe(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("name", [n for n in LAZY if n not in STORED])
def test_schema(spark, name):
    df = getattr(queries, name)(spark, data_dir("sf0.001"))
    assert _describe(df) == EXPECTED_COLUMNS[name]


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_job_schema(spark, name):
    df = getattr(queries, name)(spark, data_dir("sf0.001"))
    assert _describe(df) == EXPECTED_COLUMNS[name]
