"""Monthly totals that follow changes, against totals computed afresh."""

from __future__ import annotations

import glob
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.plans import monthly_rollup
from revlens.plans.monthly_rollup import FIGURES, KEYS, MonthlyRollup, monthly_totals, order_changes

from .oracle import assert_same_rows, duck


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="rollup-")


def made_up_orders(rng, ids):
    pick = lambda *values: rng.choice(values)
    return [
        (f"ORD-{k}", pick("2024-01-05", "2024-01-31", "2024-02-01", None), pick("Completed", "Completed", "Returned", None),
         pick(None, *map(Decimal, (1, 2, 2, 5, -3))), pick(None, Decimal(1)), pick("A", "B", None), pick("", "x"), pick("r", None), "Web")
        for k in ids
    ]


def test_totals_follow_random_changes(spark, root):
    rng = random.Random(4)
    schema = "order_id string, order_date string, status string, net_revenue decimal(18,2), profit decimal(18,2), region string, category string, sales_rep string, channel string"
    table = lambda rows: spark.createDataFrame(rows, schema).withColumn("order_date", F.to_date("order_date"))
    rows = {r[0]: r for r in made_up_orders(rng, range(30))}
    totals = MonthlyRollup(spark, root)
    totals.build(table(list(rows.values())))
    for _ in range(4):
        before = table(list(rows.values()))
        changed = {r[0]: r for r in made_up_orders(rng, rng.sample(range(40), 12))}
        rows |= changed
        after = table(list(rows.values()))
        ids = after.filter(F.col("order_id").isin(list(changed)))
        totals.apply(order_changes(before, after, ids), after)
        totals.apply(order_changes(after, after, ids), after)
        assert_same_rows(totals.table().collect(), monthly_totals(after).select(*KEYS, *FIGURES).collect())


def test_months_without_changes_are_not_written_again(spark, root, sf0001):
    orders = jobs.deduplicate_orders(spark, sf0001)
    gone = F.col("order_date").between("2023-05-01", "2023-05-31") & (F.col("region") == "Boreal")
    after = orders.withColumn("status", F.when(gone, "Returned").otherwise(F.col("status")))
    found = monthly_rollup.update_totals(orders, after, orders, root)
    assert_same_rows(found.collect(), monthly_totals(after).select(*KEYS, *FIGURES).collect())
    latest = max(glob.glob(f"{root}/table/attempt=*"))
    assert [p.rsplit("/", 1)[1] for p in glob.glob(f"{latest}/month=*")] == ["month=2023-05"]


def test_totals_after_the_feed_match_sql(spark, sf001):
    found = jobs.maintain_monthly_rollup(spark, sf001)
    con = duck(sf001)
    merged = jobs.refresh_orders_from_feed(spark, sf001).toArrow()
    con.execute("DROP VIEW order_facts")
    con.register("order_facts", merged)
    assert_same_rows(found.collect(), con.execute(monthly_rollup.MONTHLY_TOTALS_SQL).fetchall())
