"""Results that are replaced as a whole, releases of all reports, and the clustered order table."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.operators import filters
from revlens.operators.filters import SLICE_EXAMPLE
from revlens.plans import clustered, exports, releases as report_releases
from revlens.plans.releases import ReportReleases, publish_update
from revlens.sources.tables import read_orders


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="versions-")


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("job", ["load_order_feed", "write_partitioned_orders", "generate_order_data", "dashboard_snapshot", "write_clustered_orders"])
def test_results_survive_the_next_run(spark, sf0001, job):
    first = getattr(jobs, job)(spark, sf0001)
    second = getattr(jobs, job)(spark, sf0001)
    assert first.count() == second.count() > 0


def test_release_tells_what_changed(spark, sf0001, root):
    orders = read_orders(spark, sf0001).filter("order_date IS NOT NULL")
    lost = orders.filter((F.col("order_date") >= "2023-01-01") | (F.col("region") != "Boreal"))
    changes = {(r["report"], r["name"]): tuple(r)[2:] for r in publish_update(orders, lost, root).collect()}
    assert len(changes) == 17
    releases = ReportReleases(spark, root)
    for (report, name), (count, added, removed) in changes.items():
        now, before = rows(releases.read(report, name)), rows(releases.read(report, name, age=1))
        assert (count, added, removed) == (now.total(), (now - before).total(), (before - now).total()), name
    # Only 2022 lost orders, so one of three yearly rows is another.
    assert changes["catalog", "01_revenue_by_year"][1:] == (1, 1)


def test_stored_orders_are_not_stored_again(spark, sf0001, root, monkeypatch):
    orders, stored, write = read_orders(spark, sf0001), [], report_releases.written
    monkeypatch.setattr(report_releases, "written", lambda df: stored.append(df) or write(df))
    publish_update(orders.limit(100), orders, root)
    assert len(stored) == 1


def test_half_a_release_is_not_seen(spark, sf0001, root, monkeypatch):
    orders = read_orders(spark, sf0001)
    releases = ReportReleases(spark, root)
    releases.publish(orders)
    before = rows(releases.read("catalog", "01_revenue_by_year"))

    def fail(*_):
        raise RuntimeError("stopped half-way")

    monkeypatch.setattr(exports.filters, "preview_rows", fail)
    with pytest.raises(RuntimeError):
        releases.publish(orders.limit(10))
    assert rows(releases.read("catalog", "01_revenue_by_year")) == before


def test_clustered_orders_keep_all_rows_and_selections(spark, sf001, root):
    orders = read_orders(spark, sf001)
    odd = orders.union(orders.limit(50)).union(orders.limit(5).withColumn("region", F.lit("")))
    back = clustered.write_clustered_orders(odd, f"{root}/orders")
    assert back.schema == orders.schema and rows(back) == rows(odd)
    assert rows(filters.slice_orders(back, SLICE_EXAMPLE)) == rows(filters.slice_orders(odd, SLICE_EXAMPLE))
    assert back.filter("region IS NULL").count() == odd.filter("region IS NULL").count() > 0
    assert clustered.write_clustered_orders(orders.limit(0), f"{root}/empty").count() == 0


def test_lookups_skip_most_files(spark, data_root, root):
    clustered.write_clustered_orders(read_orders(spark, os.path.join(data_root, "sf0.1")), f"{root}/orders")
    files = {f: pq.ParquetFile(f).metadata for f in glob.glob(f"{root}/orders/*/*.parquet")}
    sizes = {f: os.path.getsize(f) for f in files}

    def share(**selection):
        """The share of bytes in files whose minima and maxima allow the selected values."""
        read = 0
        for f, meta in files.items():
            columns = {meta.schema.column(k).name: k for k in range(meta.num_columns)}
            stats = [(meta.row_group(0).column(columns[c]).statistics, v) for c, v in selection.items()]
            read += sizes[f] * all(s.has_min_max and s.min <= v <= s.max for s, v in stats)
        return read / sum(sizes.values())

    reps = ["House Account", *(r[0] for r in spark.read.parquet(f"{data_root}/sf0.1/rep_roster.parquet").select("sales_rep").limit(20).collect())]
    assert max(share(sales_rep=rep, region=region) for rep in reps for region in ("Boreal", "Orient", "Central")) < 0.2
    assert share(category="Devices") < 0.7 and share(status="Returned") < 0.3 and share(region="Boreal") < 0.5
