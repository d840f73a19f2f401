"""Returns settled against purchases, product classes, ranks and running values over several ranges.

All lines are made up for the tests.
"""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillbook.functions.ordering import POSITION, running, with_global_position
from tillbook.operators import products, return_reasons, returns, settlement, trends
from tillbook.schema import SALES_SCHEMA


def _sales(spark, rows):
    """Clean lines from (customer, invoice, stockcode, day or None, quantity, price, is_return)."""
    table = spark.createDataFrame(
        rows, "customerid long, invoice string, stockcode string, day int, quantity int, price int, is_return int"
    )
    values = {
        "description": F.col("stockcode"),
        "invoicedate": F.lit("2022-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.col("day")),
        "country": F.lit("France"),
        "totalamount": F.col("quantity").cast("decimal(38,3)") * F.col("price"),
    }
    return table.withColumns(values).select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in SALES_SCHEMA.fields))


def _settled_by_hand(rows):
    """Units returned per purchase, and units set aside per return, taken one return after the other."""
    stacks, returned, aside = defaultdict(list), Counter(), Counter()
    for customer, invoice, code, day, quantity, price, is_return in sorted(rows, key=lambda r: (r[3] is None, r[3] or 0, r[6])):
        units = abs(quantity)
        if day is None:
            aside["all"] += units * is_return
            continue
        stack = stacks[customer, code]
        if not is_return:
            stack.append([day, invoice, price, quantity, units])
            continue
        for bought in sorted(stack, key=lambda b: (-b[0], b[1], b[2], b[3])):
            taken = min(units, bought[4])
            bought[4] -= taken
            units -= taken
        aside["all"] += units
    for (customer, code), stack in stacks.items():
        for day, invoice, price, quantity, left in stack:
            returned[customer, code, invoice, day, quantity, price, quantity - left] += 1
    return returned, aside["all"]


def test_returns_take_the_latest_purchases_first(spark):
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        back = int(rng.random() < 0.4)
        quantity = rng.randrange(1, 9) * (-1 if back and rng.random() < 0.9 else 1)
        # One customer and product holds most lines.
        customer = 1 if rng.random() < 0.7 else rng.randrange(2, 5)
        day = None if rng.random() < 0.03 else rng.randrange(300)
        rows.append((customer, f"{'C' * back}{rng.randrange(50)}", rng.choice("aaab"), day, quantity, rng.randrange(1, 4), back))
    settled = settlement.settle_returns(_sales(spark, rows)).cache()
    found = Counter()
    origin = F.lit("2022-01-01 00:00:00").cast("timestamp_ntz")
    nets = settlement.net_purchases(settled).withColumn("day", F.timestamp_diff("DAY", origin, "invoicedate")).collect()
    for r in nets:
        assert r.net_amount == (r.quantity - r.returned_quantity) * r.price
        if r.day is not None:
            found[r.customerid, r.stockcode, r.invoice, r.day, r.quantity, int(r.price), r.returned_quantity] += 1
        else:
            assert r.returned_quantity == 0
    expected, aside = _settled_by_hand(rows)
    assert found == expected
    unmatched = settlement.returns_without_purchase(settled).agg(F.sum("unmatched_quantity")).first()[0]
    assert unmatched == aside
    assert unmatched + sum(r.returned_quantity for r in nets) == sum(abs(r[4]) for r in rows if r[6])


@pytest.mark.parametrize("how, reverse, inclusive", [("sum", False, True), ("min", True, True), ("max", False, False)])
def test_running_values_cross_ranges(spark, how, reverse, inclusive):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", None]) if i % 5 else "hot", i, rng.randrange(-9, 9)) for i in range(300)]
    table = spark.createDataFrame(rows, "k string, i int, v int")
    placed = with_global_position(table, [F.col("k").asc(), F.col("i").asc()], num_ranges=7)
    found = {r.i: r.x for r in running(placed, ["k"], "v", "x", how, reverse, inclusive).collect()}
    for k, i, _ in rows:
        before = [v for k2, j, v in rows if k2 == k and ((j > i) if reverse else (j < i) or False)]
        own = [v for k2, j, v in rows if j == i] if inclusive else []
        values = before + own
        assert found[i] == ({"sum": sum, "min": min, "max": max}[how](values) if values else None)


def test_product_that_crosses_a_limit_keeps_the_better_class(spark):
    # 80 + 15 + 5 = 100: the shares before the second and third product are exactly 0.8 and 0.95.
    rows = [(1, "1", "top", 0, 80, 1, 0), (1, "2", "middle", 0, 15, 1, 0), (1, "3", "low", 0, 5, 1, 0), (1, "C4", "loss", 0, -7, 1, 1)]
    found = {r.product_name: (r.abc_class, r.cumulative_share) for r in products.product_abc_classes(_sales(spark, rows)).collect()}
    assert found == {"top": ("A", 0.8), "middle": ("B", 0.95), "low": ("C", 1.0), "loss": ("C", 1.0)}
    wider = products.product_abc_classes(_sales(spark, rows), a_share=Decimal("0.801")).collect()
    assert [r.abc_class for r in wider] == ["A", "A", "C", "C"]
    losses = products.product_abc_classes(_sales(spark, rows[3:])).collect()
    assert [(r.abc_class, r.cumulative_share) for r in losses] == [("C", None)]


def test_country_that_drops_out_shows_its_loss(spark):
    sales = _sales(spark, [(1, "1", "a", 0, 30, 1, 0), (1, "2", "a", 1, 10, 1, 0), (1, "3", "a", 40, 10, 1, 0), (1, "4", "a", 99, 5, 1, 0)])
    sales = sales.withColumn("country", F.when(F.col("invoice") == "1", "spain").otherwise(F.col("country")))
    found = [(r.month_start.month, r.country_name, int(r.total_revenue), float(r.share_pct), float(r.share_change)) for r in trends.country_mix_shift(sales).collect()]
    assert found == [
        (1, "France", 10, 25.0, 0.0),
        (1, "Spain", 30, 75.0, 0.0),
        (2, "France", 10, 100.0, 75.0),
        (2, "Spain", 0, 0.0, -75.0),
        (4, "France", 5, 100.0, 0.0),
    ]


def test_return_counts_where_the_goods_were_bought(spark):
    sales = _sales(spark, [(1, "1", "a", 0, 10, 1, 0), (1, "2", "a", 0, 10, 1, 0), (1, "C3", "a", 5, -2, 1, 1), (1, "C4", "a", 5, -3, 1, 1)])
    delivered = spark.createDataFrame([("1", 1), ("1", 2), ("2", 2), ("C3", 2), ("C4", 2)], "invoice string, batch_id long")
    batches = spark.sql("select * from values (1L, 'till', timestamp_ntz'2022-01-01'), (2L, 'web', timestamp_ntz'2022-01-02') t(batch_id, source, received_at)")
    notes = spark.createDataFrame(
        [(1, "C3", "2", "faulty"), (2, "C3", "1", "wrong item"), (3, "C4", "9?", "changed mind")],
        "note_id long, invoice string, original_invoice string, reason string",
    )
    found = return_reasons.product_return_reasons(sales, return_reasons.invoice_channels(delivered, batches), notes).collect()
    assert {r.channel: (r.total_sales_qty, r.total_return_qty, r.main_reason) for r in found} == {
        "till": (10, 2, "wrong item"),
        "web": (10, 3, "changed mind"),
    }


def test_ranks_in_a_country_count_ties_once(spark):
    rows = [(1, "1", c, 0, 10, 1, 0) for c in "abcd"] + [(1, "C2", c, 1, -5, 1, 1) for c in "bc"]
    ranked = returns.return_rate_by_product_country(_sales(spark, rows)).collect()
    assert {r.stockcode: r.rank_by_return for r in ranked} == {"b": 1, "c": 1, "a": 3, "d": 3}
    assert POSITION not in ranked[0].asDict()
