"""Costs, customer months, releases and expiry on small tables.  All lines are made up for the tests."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import UK, golden_raw, raw_from
from tillbook.operators.cleaning import clean_sales, customer_sales
from tillbook.operators.margins import costed_sales, margin_by_category
from tillbook.operators.profiles import customer_dimension, customer_month_history
from tillbook.plans import expiry, release
from tillbook.plans.tables import workspace
from tillbook.schema import RAW_SCHEMA, REVISION_SCHEMA, SALES_SCHEMA
from tillbook.sources.exclusion import exclusion_terms


def _day(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M")


def _sales(spark, rows):
    return clean_sales(raw_from(spark, rows), exclusion_terms(spark))


# (revision, product, holds from, department, category, cost)
REVISIONS = [
    (1, "A1", "2021-01-01 00:00", "Home", "Light", 1),
    (2, "A1", "2021-03-10 00:00", "Home", None, None),
    (4, "A1", "2021-03-20 00:00", "Home", "Light", 3),
    (3, "A1", "2021-03-20 00:00", "Home", "Light", 9),
    (5, "B2", "2021-03-05 12:00", "Home", "Mugs", 2),
]


@pytest.fixture(scope="module")
def costed(spark):
    sales = _sales(
        spark,
        [
            ("1", "A1", "LIGHT", 1, "2020-12-31 23:59", 5, 1, UK),
            ("2", "A1", "LIGHT", 2, "2021-01-01 00:00", 5, 1, UK),
            ("3", "A1", "LIGHT", 3, "2021-03-09 23:59", 5, 2, UK),
            ("4", "A1", "LIGHT", 4, "2021-03-10 00:00", 5, 1, UK),
            ("C5", "A1", "LIGHT", -5, "2021-03-20 00:00", 5, 1, UK),
            ("6", "A1", "LIGHT", 6, "2021-06-01 00:00", 5, None, UK),
            ("7", "A1", "LIGHT", 7, None, 5, 1, UK),
            ("8", "B2", "MUG", 8, "2021-03-05 11:59", 5, 1, UK),
            ("9", "B2", "MUG", 9, "2021-03-05 12:00", 5, 1, UK),
            ("10", "a1", "LIGHT", 10, "2021-06-01 00:00", 5, 1, UK),
        ],
    )
    rows = [(i, s, _day(t), d, c, None if u is None else Decimal(u)) for i, s, t, d, c, u in REVISIONS]
    return costed_sales(sales, spark.createDataFrame(rows, REVISION_SCHEMA)).cache()


def test_lines_take_the_cost_of_their_day(costed):
    costs = {r.invoice: r.cost_amount for r in costed.collect()}
    assert costs == {"1": None, "2": 2, "3": 3, "4": None, "C5": -15, "6": 18, "7": None, "8": None, "9": 18, "10": None}


def test_margins_of_all_levels_cover_every_line(costed):
    rows = margin_by_category(costed).collect()
    for level in ("category", "department", "all"):
        assert sum(r.revenue for r in rows if r.level == level) == sum(r.totalamount for r in costed.collect())
    march = {(r.level, r.department, r.category): r for r in rows if r.month_start == _day("2021-03-01 00:00")}
    # The mug sold before its first revision has no department.
    assert set(march) == {
        ("category", "Home", None), ("category", "Home", "Light"), ("category", "Home", "Mugs"), ("category", None, None),
        ("department", "Home", None), ("department", None, None), ("all", None, None),
    }
    total = march["all", None, None]
    assert (total.costed_revenue, total.cost, total.margin_pct, total.buyers) == (35, 6, Decimal("82.86"), 2)


def test_margins_without_revisions_or_lines(spark, costed):
    none = spark.createDataFrame([], REVISION_SCHEMA)
    rows = costed_sales(costed.select(*(f.name for f in SALES_SCHEMA.fields)), none).collect()
    assert len(rows) == 10 and all(r.margin is None for r in rows)
    assert costed_sales(spark.createDataFrame([], SALES_SCHEMA), none).count() == 0


def test_quiet_months_and_split_invoices(spark):
    sales = _sales(
        spark,
        [
            ("1", "A1", "LIGHT", 1, "2021-01-31 23:00", 5, 1, UK),
            ("1", "B2", "MUG", 1, "2021-02-01 00:00", 5, 1, UK),
            ("C2", "A1", "LIGHT", -1, "2021-03-02 00:00", 5, 1, UK),
            ("C3", "A1", "LIGHT", -1, "2020-12-02 00:00", 5, 1, UK),
            ("4", "A1", "LIGHT", 2, "2021-04-02 00:00", 5, 2, UK),
            ("C5", "A1", "LIGHT", -2, "2021-04-02 00:00", 5, 3, UK),
        ],
    )
    rows = customer_month_history(customer_sales(sales)).orderBy("customerid", "month_start").collect()
    found = [(r.customerid, r.month_start.month, r.orders, int(r.returned_amount), r.orders_to_date, int(r.revenue_to_date), r.months_since_purchase) for r in rows]
    assert found == [(1, 1, 1, 0, 1, 5, 0), (1, 2, 1, 0, 1, 10, 0), (1, 3, 0, -5, 1, 10, 1), (1, 4, 0, 0, 1, 10, 2), (2, 4, 1, 0, 1, 10, 0)]


def test_home_country_is_the_most_frequent(spark):
    lines = [("1", "FRANCE"), ("2", "france"), ("3", "Spain"), ("4", None), ("5", None), ("6", None)]
    rows = [(i, "A1", "LIGHT", 1, "2021-01-01 00:00", 5, 1, c) for i, c in lines]
    rows += [("C7", "A1", "LIGHT", -1, "2021-01-01 00:00", 5, 2, None), ("8", "A1", "LIGHT", 1, None, 5, 3, "Spain"), ("9", "A1", "LIGHT", 1, None, 5, 3, "EIRE")]
    found = {r.customerid: r for r in customer_dimension(customer_sales(_sales(spark, rows))).collect()}
    assert {c: r.country_name for c, r in found.items()} == {1: "France", 2: None, 3: "Eire"}
    assert found[2].total_orders is None and found[2].segment is None and found[2].returned_amount == -5


def test_release_that_fails_its_check_leaves_the_former_one(spark, monkeypatch):
    root, terms = workspace(spark, "release"), exclusion_terms(spark)
    with pytest.raises(release.ReleaseError, match="nothing was released"):
        release.read_release(spark, root)
    release.publish_release(golden_raw(spark), terms, root)
    before = [tuple(r) for r in release.release_summary(release.read_release(spark, root)).collect()]
    assert before[1][2] == before[3][2]
    with monkeypatch.context() as patch:
        patch.setattr(release, "customer_dimension", lambda known: customer_dimension(known).where("customerid <> 1"))
        with pytest.raises(release.ReleaseError, match="customerid"):
            release.publish_release(golden_raw(spark), terms, root)
    assert [tuple(r) for r in release.release_summary(release.read_release(spark, root)).collect()] == before
    release.publish_release(spark.createDataFrame([], RAW_SCHEMA), terms, root)
    assert [tuple(r)[1:] for r in release.release_summary(release.read_release(spark, root)).collect()] == [(0, 0), (0, 0), (0, None), (0, 0)]
