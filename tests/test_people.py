"""Linked accounts against a plain union-find; churn probabilities that rest on the past alone."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shoplake.operators.churn_model import _past_habits, churn_risk
from shoplake.operators.cleaning import clean_customers
from shoplake.operators.people import linked_accounts
from shoplake.plans.warehouse import build_warehouse
from tests.rows import raw_tables


def people(accounts):
    root = {i: i for i, _ in accounts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    owner = {}
    for i, email in accounts:
        key = (email or "").strip().lower()
        if "@" in key and "." in key:
            a, b = find(i), find(owner.setdefault(key, i))
            root[max(a, b)] = min(a, b)
    found = {i: find(i) for i in root}
    return {(i, p, list(found.values()).count(p)) for i, p in found.items()}


def test_accounts_equal_union_find(spark):
    rng = random.Random(2)
    # A made-up address that a third of the accounts use, a long chain in mixed order, pairs, and invalid addresses.
    accounts = [(1000 + i, rng.choice(["Shared@Shop.example", " shared@shop.example "])) for i in range(100)]
    chain = rng.sample(range(5000, 6000), 80)
    accounts += [(chain[i + k], f"link{i}@shop.example") for i in range(79) for k in (0, 1)]
    accounts += [(rng.randrange(200, 260), f"p{rng.randrange(80)}@shop.example") for _ in range(70)]
    accounts += [(i, e) for i in range(10) for e in (None, "no address", "x@y")]
    accounts += accounts[:5]
    rows = [(i, "Ann", e, None, "VIP") for i, e in accounts]
    got = [tuple(r) for r in linked_accounts(clean_customers(raw_tables(spark, customers=rows).customers)).collect()]
    assert len(got) == len(set(got)) and set(got) == people(accounts)
    assert linked_accounts(clean_customers(raw_tables(spark).customers)).count() == 0


def test_later_orders_change_no_probability(spark):
    rng = random.Random(3)
    day = dt.date(2025, 7, 1)
    orders = []
    for customer in range(120):
        every = rng.choice([20, 45, 90, 400])
        at = day - dt.timedelta(days=rng.randrange(300, 700))
        while (at := at + dt.timedelta(days=rng.randrange(1, 2 * every))) < day + dt.timedelta(days=400):
            orders.append((len(orders), str(customer), f"{at} 10:00:00", "PLACED", "NORTH"))

    def run(rows):
        found = churn_risk(build_warehouse(raw_tables(spark, orders=rows)).orders, day).collect()
        return {r.customer_id: (r.churn_probability, r.churned) for r in found}

    before = run(orders)
    after = run([o for o in orders if o[2] < str(day)])
    assert {c: p for c, (p, _) in before.items()} == {c: p for c, (p, _) in after.items()}
    assert all(churned for _, churned in after.values()) and not all(churned for _, churned in before.values())
    last = {int(o[1]): o[2][:10] for o in orders if o[2] < str(day)}
    assert before.keys() == {c for c, d in last.items() if d >= str(day - dt.timedelta(days=180))}
    during = {int(o[1]) for o in orders if str(day) <= o[2][:10] < str(day + dt.timedelta(days=180))}
    assert {c for c, (_, churned) in before.items() if not churned} == during & before.keys()
    mean = lambda wanted: sum(p for p, churned in before.values() if churned is wanted) / max(
        sum(churned is wanted for _, churned in before.values()), 1)
    assert 0 <= min(before.values())[0] and max(before.values())[0] <= 1 and mean(True) > mean(False)


def test_without_a_past_the_share_is_used(spark):
    orders = build_warehouse(raw_tables(spark, orders=[(1, "5", "2025-06-01 00:00:00", "PLACED", "NORTH")])).orders
    assert [tuple(r) for r in churn_risk(orders, dt.date(2025, 7, 1)).collect()] == [(5, 0.5, True)]
    assert churn_risk(orders.where(F.lit(False)), dt.date(2025, 7, 1)).count() == 0


def test_habits_are_counted_in_more_than_one_task(spark):
    dated = spark.createDataFrame([(1, dt.date(2025, 1, 1))], "customer_id long, order_day date")
    plan = _past_habits(dated, F.lit("2025-07-01").cast("date"), 180)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange SinglePartition" in plan and "Coalesce" not in plan
