"""Expected results on the hand-made 26-line table."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import golden_raw
from tillbook.operators import cleaning, rankings, returns, trends
from tillbook.operators.returns import INCOMPLETE_HISTORY_FLAG
from tillbook.sources.exclusion import exclusion_terms


@pytest.fixture(scope="module")
def raw(spark):
    return golden_raw(spark)


@pytest.fixture(scope="module")
def sales(spark, raw):
    return cleaning.clean_sales(raw, exclusion_terms(spark)).cache()


@pytest.fixture(scope="module")
def known(sales):
    return cleaning.customer_sales(sales).cache()


def D(s):
    return Decimal(s)


def test_cleaning_funnel(spark, raw):
    rows = dict(cleaning.cleaning_funnel(raw, exclusion_terms(spark)).collect())
    assert rows == {"raw": 26, "distinct": 24, "valid": 19, "sales": 16, "known": 15, "purchases": 11}


def test_clean_descriptions(sales):
    descs = sorted({r.description for r in sales.select("description").collect()})
    assert descs == ["", "Blue Mug", "Manual Whisk", "Old Lamp", "Red T-Light", "Unknown"]
    total = sales.agg(F.sum("totalamount")).first()[0]
    assert total == D("235.505")


def test_return_flag_never_changes_sign(sales):
    row = sales.where(F.col("invoice") == "C1008").first()
    assert row.is_return == 1 and row.totalamount == D("2.500")


def test_revenue_by_year(sales):
    assert [tuple(r) for r in trends.revenue_by_year(sales).collect()] == [
        (2022, D("35.000")),
        (2021, D("130.005")),
        (2020, D("70.500")),
    ]


def test_revenue_by_calendar_month(sales):
    got = [tuple(r) for r in trends.revenue_by_calendar_month(sales).collect()]
    assert got == [(2, D("165.005")), (11, D("77.000")), (12, D("-6.500"))]


def test_mom_growth_and_rolling(sales):
    growth = [(r.month_start.month, r.total_revenue, r.prev_month_revenue, r.mom_growth_pct)
              for r in trends.revenue_mom_growth(sales).collect()]
    assert growth == [
        (11, D("77.000"), D("77.000"), D("0.00")),
        (12, D("-6.500"), D("77.000"), D("-108.44")),
        (2, D("130.005"), D("-6.500"), D("-2100.08")),
        (2, D("35.000"), D("130.005"), D("-73.08")),
    ]
    rolling = [r.rolling_3m_avg for r in trends.revenue_rolling_avg(sales).collect()]
    assert rolling == [D("77.00"), D("35.25"), D("66.84"), D("52.84")]


def test_top_customers(known):
    got = [tuple(r) for r in rankings.top_customers(known).collect()]
    assert got == [
        (1, "United Kingdom", D("111.50")),
        (4, "France", D("21.00")),
        (2, "France", D("10.00")),
        (3, "France", D("7.00")),
        (6, "France", D("5.00")),
        (5, "United Kingdom", D("0.01")),
        (7, "Spain", D("-9.00")),
        (2, "Eire", D("-10.00")),
    ]


def test_top_products_and_countries(sales):
    by_qty = [(r.product_name, r.country_name, r.total_quantity)
              for r in rankings.top_products_by_quantity(sales).collect()]
    assert by_qty[:3] == [("Red T-Light", "United Kingdom", 79), ("Manual Whisk", "United Kingdom", 5),
                          ("Red T-Light", "France", 4)]
    countries = [tuple(r) for r in rankings.top_countries(sales).collect()]
    assert countries == [("United Kingdom", D("211.51")), ("France", D("43.00")),
                         ("Spain", D("-9.00")), ("Eire", D("-10.00"))]


def test_top_customers_per_country(known):
    got = [(r.country_name, r.customer_id, r.rank_per_country)
           for r in rankings.top_customers_per_country(known).collect()]
    assert got == [
        ("Eire", 2, 1),
        ("France", 4, 1),
        ("France", 6, 1),
        ("France", 2, 2),
        ("France", 3, 3),
        ("Spain", 7, 1),
        ("United Kingdom", 1, 1),
        ("United Kingdom", 5, 2),
    ]


def test_return_rates(known):
    prod = {(r.stockcode, r.description): (r.total_sales_qty, r.total_return_qty, r.return_percentage,
                                           r.data_quality_flag)
            for r in returns.return_rate_by_product(known).collect()}
    assert prod[("B2", "Blue Mug")] == (5, 6, D("120.00"), INCOMPLETE_HISTORY_FLAG)
    assert prod[("A1", "Red T-Light")] == (44, 3, D("6.82"), "Valid")
    assert ("Z9", "Old Lamp") not in prod
    country = {r.country_name: (r.total_sales_qty, r.total_return_qty, r.return_percentage)
               for r in returns.return_rate_by_country(known).collect()}
    assert country == {"EIRE": (4, 6, D("150.00")), "United Kingdom": (47, 3, D("6.38")),
                       "FRANCE": (1, 0, D("0.00")), "France": (8, 0, D("0.00"))}
    pc = {(r.stockcode, r.description, r.country): r.rank_by_return
          for r in returns.return_rate_by_product_country(known).collect()}
    assert pc[("C3", "Unknown", "United Kingdom")] == 2
    assert pc[("A1", "Red T-Light", "United Kingdom")] == 1


def test_month_start_is_zone_free(spark, sales):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        months = [r.month_start for r in trends.monthly_revenue(sales).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert months[0] == datetime(2020, 11, 1)
