"""Values at the edge of their types, damaged stored tables and customers or products without recent sales."""

from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from tillbook.models.anomalies import invoice_anomaly_flags
from tillbook.models.churn import current_behaviour
from tillbook.models.forecast import product_demand_forecast
from tillbook.operators.returns import return_rate_by_country
from tillbook.plans.stored import read_stored
from tillbook.plans.tables import workspace
from tillbook.schema import SALES_SCHEMA


def _sales(spark, rows):
    """Clean lines from (customer, invoice, stockcode, days before the latest sale, quantity, is_return)."""
    table = spark.createDataFrame(rows, "customerid long, invoice string, stockcode string, age int, quantity int, is_return int")
    latest = F.lit("2022-06-15 12:00:00").cast("timestamp_ntz")
    values = {
        "description": F.lit("Mug"),
        "invoicedate": latest - F.make_dt_interval(F.col("age")),
        "price": F.lit(2),
        "country": F.lit("France"),
        "totalamount": F.col("quantity").cast("decimal(38,3)") * 2,
    }
    table = table.withColumns(values)
    return table.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in SALES_SCHEMA.fields))


def test_missing_table_is_empty_but_damaged_one_stops_the_job(spark, tmp_path):
    assert read_stored(spark, workspace(spark, "missing"), SALES_SCHEMA).count() == 0
    (tmp_path / "part-0.parquet").write_bytes(b"no parquet")
    with pytest.raises(Exception, match="(?i)parquet|footer|file"):
        read_stored(spark, str(tmp_path), SALES_SCHEMA).collect()


def test_smallest_integer_counts_as_returned(spark):
    sales = _sales(spark, [(1, "1", "a", 0, 5, 0), (1, "C2", "a", 0, -(2**31), 1)])
    assert return_rate_by_country(sales).first().total_return_qty == 2**31
    assert {r.invoice: r.return_share for r in invoice_anomaly_flags(sales).collect()} == {"1": 0.0, "C2": 1.0}


def test_product_last_sold_long_ago_is_forecast(spark):
    sales = _sales(spark, [(1, "1", "new", 0, 5, 0), (1, "2", "old", 800, 7, 0)])
    found = {(r.stockcode, r.months_ahead): r.forecast_units for r in product_demand_forecast(sales).collect()}
    assert len(found) == 6 and found["old", 1] == 0


def test_customer_without_dated_purchase_has_behaviour(spark):
    sales = _sales(spark, [(1, "1", "a", 0, 5, 0), (2, "2", "a", 40, 5, 0), (3, "C3", "a", 1, -1, 1), (4, "4", "a", None, 5, 0)])
    found = {r.customerid: (r.recency_days, r.orders) for r in current_behaviour(sales).collect()}
    assert found == {1: (0, 1), 2: (40, 1), 3: (40, 0), 4: (40, 0)}


def test_one_large_invoice_among_eight_is_flagged(spark):
    values = [10, 11, 12, 10, 11, 12, 11, 500]
    rows = [(f"i{i}", 1, "France", float(v), 1, 0) for i, v in enumerate(values)]
    sales = spark.createDataFrame(
        rows, "invoice string, customerid long, country string, totalamount double, quantity int, is_return int"
    )
    found = invoice_anomaly_flags(sales).where("value_vs_customer").collect()
    assert [r.invoice for r in found] == ["i7"]
    others = [10, 11, 12, 10, 11, 12, 11]
    assert abs(found[0].z_value_customer / ((500 - mean(others)) / stdev(others)) - 1) < 1e-6
