"""What keeps jobs on large feeds cheap: one shuffle of the lines, and shared steps that run once.  All lines are made up for the tests."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillbook.models.anomalies import invoice_anomaly_flags
from tillbook.models.churn import churn_risk_scores
from tillbook.operators import cleaning, margins, products, profiles, quality, settlement, trends
from tillbook.plans.tables import workspace
from tillbook.schema import LINE_FEED_SCHEMA, RAW_COLUMNS, REVISION_SCHEMA, SALES_SCHEMA


def _lines(spark, schema):
    """Eight invoices of two customers, four lines each; two customers stop buying early."""
    number = F.col("id")
    invoice = F.floor(number / 4)
    values = {
        "invoice": invoice.cast("string"),
        "stockcode": (number % 4).cast("string"),
        "description": F.concat(F.lit("Mug "), (number % 4).cast("string")),
        "quantity": F.lit(2),
        "invoicedate": F.lit("2022-01-01").cast("timestamp_ntz") + F.make_dt_interval((invoice * 30).cast("int")),
        "price": F.lit(1),
        "customerid": F.when(invoice < 2, invoice + 3).otherwise(invoice % 2 + 1),
        "country": F.lit("France"),
        "ingested_at": F.lit("2023-01-01").cast("timestamp_ntz"),
        "batch_id": F.lit(1),
        "totalamount": F.lit(2),
        "is_return": F.lit(0),
    }
    rows = spark.range(32).select(*(values[f.name].cast(f.dataType).alias(f.name) for f in schema.fields))
    return spark.createDataFrame(rows.collect(), schema)


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("report", [cleaning.duplicate_lines_report, quality.batch_quality_metrics])
def test_lines_are_shuffled_before_they_are_grouped(spark, capsys, report):
    feed = _lines(spark, LINE_FEED_SCHEMA)
    # The plan is printed from its last step to its first: nothing groups lines after "Exchange".
    first_steps = _plan(report(feed.union(feed)), capsys).rpartition("Exchange")[2]
    assert "country" in first_steps and "Aggregate" not in first_steps


def test_large_feeds_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 2)
    feed = _lines(spark, LINE_FEED_SCHEMA)
    gathered = cleaning.gather_equal_lines(feed.union(feed))
    assert gathered.rdd.getNumPartitions() == 32
    assert cleaning.dedup_lines(gathered).count() == 32


@pytest.mark.parametrize(
    "job, rows",
    [(products.product_pair_counts, 6), (products.association_rules_pairs, 12), (churn_risk_scores, 4), (invoice_anomaly_flags, 8)],
)
def test_sales_are_computed_once(spark, capsys, job, rows):
    found = job(_lines(spark, SALES_SCHEMA))
    plan = _plan(found, capsys)
    assert "ExistingRDD[invoice" not in plan and "LocalTableScan" not in plan
    assert found.count() == rows


@pytest.mark.parametrize("report", [lambda costed: costed, margins.margin_by_category], ids=["lines", "margins"])
def test_costing_reads_the_sales_once(spark, capsys, report):
    revisions = spark.createDataFrame([(1, "1", datetime(2022, 1, 1), "Home", "Mugs", Decimal(1))], REVISION_SCHEMA)
    sales = _lines(spark, SALES_SCHEMA)
    costed = margins.costed_sales(sales, revisions, dated=sales)
    assert _plan(report(costed), capsys).count("ExistingRDD[invoice") == 1
    assert costed.where("unit_cost = 1").count() == 8


def test_excluded_descriptions_are_found_without_title_case(spark, capsys):
    kelvin = "Ban\u212a Charges"
    names = ["POSTAGE", "postage", "Postage Stamp", kelvin, "Mug", "manual"]
    lines = _lines(spark, LINE_FEED_SCHEMA).limit(1).drop("description")
    lines = lines.crossJoin(spark.createDataFrame([(n,) for n in names], "description string"))
    terms = [("description", t) for t in ("Postage", "Bank Charges", "mug", "manual", None)]
    sales = cleaning.clean_sales(lines, spark.createDataFrame(terms, "exclusion_type string, exclusion_value string"))
    assert sorted(r.description for r in sales.collect()) == ["Manual", "Mug", "Postage Stamp"]
    plan = _plan(trends.revenue_rolling_avg(sales), capsys)
    assert "lower(" in plan


def test_customer_table_reads_the_lines_once_more_for_countries_only(spark, capsys):
    table = profiles.customer_dimension(_lines(spark, SALES_SCHEMA))
    assert _plan(table, capsys).count("ExistingRDD[invoice") == 1
    assert table.where("total_orders = 1 AND total_revenue = 8").count() == 2


def test_returns_are_settled_on_stored_lines(spark, capsys):
    settled = settlement.settle_returns(_lines(spark, SALES_SCHEMA))
    assert "ExistingRDD[invoice" not in _plan(settled, capsys)
    assert settled.count() == 32


def test_a_task_compares_a_bounded_number_of_lines(spark):
    same = [F.lit(1).alias(c) for c in RAW_COLUMNS[1:]]
    lines = spark.range(2_600_000).select(F.col("id").alias("invoice"), *same)
    assert cleaning.gather_equal_lines(lines).rdd.getNumPartitions() == 11
