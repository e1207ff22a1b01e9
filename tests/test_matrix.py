"""Matrices, facets and column dependencies against SQL and plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.operators import dependencies, filters, history, matrix

from .oracle import compare

FOLDERS = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job, sql", [
    ("report_matrix", matrix.REPORT_MATRIX_SQL),
    ("cross_filter_members", matrix.CROSS_FILTER_MEMBERS_SQL),
    ("revenue_as_reported", history.REVENUE_AS_REPORTED_SQL),
])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    compare(getattr(jobs, job)(spark, path), sql, path)


def test_selected_members_add_up_to_the_selected_rows(spark, sf001):
    orders = jobs.completed_orders(spark, sf001)
    n = filters.slice_orders(orders, filters.SLICE_EXAMPLE).count()
    members = matrix.cross_filter_members(orders, filters.SLICE_EXAMPLE).filter("is_selected")
    assert {r["field"]: r["n"] for r in members.groupBy("field").agg(F.sum("orders").alias("n")).collect()} == dict.fromkeys(("year", "region", "channel"), n)


def test_last_reported_month_equals_the_current_trend(spark, sf001):
    reported = jobs.revenue_as_reported(spark, sf001)
    last = reported.agg(F.max("as_of_month")).first()[0]
    found = {tuple(r) for r in reported.filter(F.col("as_of_month") == last).select("month", "orders", "revenue").collect()}
    from revlens.operators.reports import monthly_trend

    assert found == {tuple(r) for r in monthly_trend(jobs.deduplicate_orders(spark, sf001)).select("month", "orders", "revenue").collect()}


def plain_dependencies(rows, names, tolerance):
    found = {}
    for size in range(1, len(names)):
        for a in combinations(range(len(names)), size):
            for b in set(range(len(names))) - set(a):
                if any(known == b and set(part) <= set(a) for part, known in found):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[k] for k in a)][r[b]] += 1
                breaking = sum(g.total() - max(g.values()) for g in groups.values())
                if breaking <= tolerance * len(rows):
                    found[a, b] = breaking
    return {(", ".join(names[k] for k in a), names[b]): n for (a, b), n in found.items()}


@pytest.mark.parametrize("seed", range(3))
def test_dependencies_match_a_plain_search(spark, seed):
    rng = random.Random(seed)
    names = ["a", "b", "c", "d"]
    rows = []
    for _ in range(200):
        a, b = rng.choice([None, "", "x", "y"]), rng.choice("pqr")
        rows.append((a, b, f"{a}{b}" if rng.random() > 0.03 * seed else "odd", b.upper() if rng.random() > 0.01 else None))
    found = dependencies.column_dependencies(spark.createDataFrame(rows, "a string, b string, c string, d string"), names, "0.02").collect()
    assert {(r[0], r[1]): r[2] for r in found} == plain_dependencies(rows, names, 0.02)
    assert all(r["breaking_share"] == r["breaking_rows"] / 200 for r in found)


def test_no_rows_have_no_dependencies(spark, sf0001):
    assert dependencies.column_dependencies(jobs.completed_orders(spark, sf0001).limit(0)).count() == 0
