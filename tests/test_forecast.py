"""Demand forecasts against plain Python over made-up sales."""

import datetime as dt
import random
from collections import Counter

import pytest

from larder.plans.forecast import daily_store_products, forecast_demand

START = dt.date(2024, 1, 1)
DAYS = 120
TEST_WEEK = START + dt.timedelta(days=DAYS - 7)
SCHEMA = "store_id string, sku string, order_day date, items long"


def made_up_sales(pattern):
    """Sales whose level on a day follows ``pattern``; every pair sells on the last day."""
    rng = random.Random(3)
    sold = {}
    for store in ("s1", "s2", "hot"):
        for sku in "ABCDE":
            for n in range(DAYS):
                items = sum(rng.random() < pattern(n) for _ in range(20 if store == "hot" else 4))
                if items or n == DAYS - 1:
                    sold[store, sku, START + dt.timedelta(days=n)] = max(items, 1)
    return sold


def forecast(spark, sold):
    return forecast_demand(spark.createDataFrame([(*key, n) for key, n in sold.items()], SCHEMA)).collect()


def errors(rows, sold):
    """Squared errors of the forecast and of each pair's average."""
    totals = Counter()
    for (store, sku, day), items in sold.items():
        if day < TEST_WEEK:
            totals[store, sku] += items
    tested = [r for r in rows if r.actual_items is not None]
    average = sum((totals[r.store_id, r.sku] / (DAYS - 7) - r.actual_items) ** 2 for r in tested)
    return sum((r.forecast_items - r.actual_items) ** 2 for r in tested), average


@pytest.fixture(scope="module")
def weekends():
    return made_up_sales(lambda n: 0.9 if n % 7 > 4 else 0.1)


def test_rows_and_actual_sales(spark, weekends):
    sold = weekends | {("s1", "new", TEST_WEEK): 5, ("s2", "rare", START): 1}
    rows = forecast(spark, sold)
    pairs = {(s, k) for s, k, _ in sold} - {("s1", "new")}
    days = [TEST_WEEK + dt.timedelta(days=n) for n in range(14)]
    want = {(*pair, day): sold.get((*pair, day), 0) if n < 7 else None for pair in pairs for n, day in enumerate(days)}
    assert {(r.store_id, r.sku, r.order_day): r.actual_items for r in rows} == want
    assert len(rows) == len(want)
    assert all(r.forecast_items >= 0 for r in rows)


def test_weekday_pattern_is_found(spark, weekends):
    found, average = errors(forecast(spark, weekends), weekends)
    assert found < average / 3


def test_sales_without_a_pattern_keep_close_to_the_average(spark):
    sold = made_up_sales(lambda n: 0.3)
    found, average = errors(forecast(spark, sold), sold)
    assert found <= 1.02 * average


def test_test_week_is_not_seen_by_its_own_forecast(spark, weekends):
    changed = {key: n * 50 if key[2] >= TEST_WEEK else n for key, n in weekends.items()}
    before, after = (
        {(r.store_id, r.sku, r.order_day): r.forecast_items for r in forecast(spark, sold) if r.actual_items is not None}
        for sold in (weekends, changed)
    )
    assert before == pytest.approx(after)


def test_short_and_empty_histories(spark):
    assert forecast(spark, {}) == []
    assert forecast(spark, {("s", "A", START): 2}) == []
    rows = forecast(spark, {("s", "A", START): 2, ("s", "A", START + dt.timedelta(days=8)): 1})
    assert len(rows) == 14
    assert {r.forecast_items for r in rows if r.actual_items is not None} == {1.0}


def test_items_that_count(spark):
    at = dt.datetime(2024, 1, 1, 23, 59)
    orders = spark.createDataFrame(
        [("o1", "s1", at), ("o2", None, at), ("o3", "s1", None)], "id string, store_id string, ordered_at timestamp"
    )
    items = spark.createDataFrame(
        [("1", "o1", "A"), ("2", "o1", "A"), ("3", "o1", None), ("4", "o2", "A"), ("5", "o3", "A"), ("6", None, "A"), ("7", "o9", "A")],
        "id string, order_id string, sku string",
    )
    assert [tuple(r) for r in daily_store_products(items, orders).collect()] == [("s1", "A", at.date(), 2)]
