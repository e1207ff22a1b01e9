"""Exploration results: shares, multi-dimension summaries, pivots and distributions.

Multi-dimension results (one row per dimension member) are computed in a
single scan: each row is exploded into one (dimension, member) pair per
dimension and a single grouped aggregation follows. The partial aggregate
runs right after the explode on the map side, so the shuffle carries at most
one row per member per partition regardless of how skewed a member is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.dates import month_text, year_text
from ..functions.numeric import duckdb_round_div as rd
from ..functions.numeric import money_sum, round_div_double
from ..session import written
from .filters import completed_orders


def member_value(dimension: str) -> Column:
    """The member of a row in a dimension; ``year`` is the ``yyyy`` text of order_date."""
    if dimension == "year":
        return year_text("order_date")
    return F.col(dimension).cast("string")


def explode_members(df: DataFrame, dimensions: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per (input row, dimension): columns dimension, member and ``keep``."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(d).alias("dimension"), member_value(d).alias("member"))
                for d in dimensions
            ]
        )
    ).alias("pair")
    return df.select(pairs, *keep).select("pair.dimension", "pair.member", *keep)


def category_share(orders: DataFrame) -> DataFrame:
    """Completed revenue per category and its share of all completed revenue (1 place)."""
    per_category = completed_orders(orders).groupBy("category").agg(
        money_sum("net_revenue").alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return per_category.withColumn("share_pct", round_div_double(F.col("revenue") * 100, total, 1))


CATEGORY_SHARE_SQL = f"""
WITH c AS (SELECT category, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue
           FROM order_facts WHERE status = 'Completed' GROUP BY category)
SELECT category, revenue, {rd('revenue * 100', '(SELECT sum(revenue) FROM c)', 1)} AS share_pct FROM c
"""

SUMMARY_DIMENSIONS = ("year", "region", "category", "sales_rep", "channel")


def dimension_summaries(orders: DataFrame, dimensions: Sequence[str] = SUMMARY_DIMENSIONS) -> DataFrame:
    """Completed orders, revenue, profit and revenue-weighted margin per dimension member.

    margin_pct = profit / revenue x 100 to 1 place (a ratio of sums, unlike the
    mean row margin of the other reports).
    """
    pairs = explode_members(completed_orders(orders), dimensions, ["net_revenue", "profit"])
    return (
        pairs.groupBy("dimension", "member")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money_sum("net_revenue").alias("revenue"),
            money_sum("profit").alias("profit"),
        )
        .withColumn("margin_pct", round_div_double(F.col("profit") * 100, F.col("revenue"), 1))
    )


def _summary_sql(dimension: str, member: str) -> str:
    return f"""
SELECT '{dimension}' AS dimension, {member} AS member, count(*) AS orders,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(profit) AS DECIMAL(38,2)) AS profit,
       {rd('sum(profit) * 100', 'sum(net_revenue)', 1)} AS margin_pct
FROM order_facts WHERE status = 'Completed' GROUP BY 2"""


DIMENSION_SUMMARIES_SQL = "\nUNION ALL".join(
    _summary_sql(d, "strftime(order_date, '%Y')" if d == "year" else d) for d in SUMMARY_DIMENSIONS
)


def status_value_counts(orders: DataFrame) -> DataFrame:
    """Rows per non-null status value, every status, exact text."""
    return (
        orders.filter(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("count"))
    )


STATUS_VALUE_COUNTS_SQL = """
SELECT status, count(*) AS count FROM order_facts WHERE status IS NOT NULL GROUP BY status
"""


def quarter_year_pivot(orders: DataFrame, years: Sequence[int] | None = (2022, 2023, 2024)) -> DataFrame:
    """Completed revenue in millions, one row per quarter and one column per year.

    A given year list fixes the output columns and saves the extra job Spark
    runs to discover pivot values; ``None`` takes every year present. Rows of
    other years or undated rows are ignored; a missing cell is NULL.
    """
    dated = completed_orders(orders).filter(F.col("order_date").isNotNull())
    if years is not None:
        years = [int(y) for y in years]
        lo = F.make_date(F.lit(min(years)), F.lit(1), F.lit(1))
        hi = F.make_date(F.lit(max(years) + 1), F.lit(1), F.lit(1))
        dated = dated.filter((F.col("order_date") >= lo) & (F.col("order_date") < hi) & F.year("order_date").isin(years))
    grouped = dated.withColumn("year", year_text("order_date")).groupBy(
        F.quarter("order_date").cast("int").alias("quarter")
    )
    pivoted = (grouped.pivot("year", [str(y) for y in years]) if years is not None else grouped.pivot("year")).agg(
        F.sum("net_revenue")
    )
    cells = [(F.col(f"`{c}`").cast("double") / F.lit(1e6)).alias(c) for c in pivoted.columns if c != "quarter"]
    return pivoted.select("quarter", *cells)


def _quarter_year_sql(years: Sequence[int]) -> str:
    cols = ",\n       ".join(
        f"CAST(sum(net_revenue) FILTER (WHERE year(order_date) = {y}) AS DOUBLE) / 1e6 AS \"{y}\""
        for y in years
    )
    listed = ", ".join(str(y) for y in years)
    return f"""
SELECT CAST(quarter(order_date) AS INTEGER) AS quarter,
       {cols}
FROM order_facts WHERE status = 'Completed' AND year(order_date) IN ({listed}) GROUP BY 1
"""


QUARTER_YEAR_PIVOT_SQL = _quarter_year_sql((2022, 2023, 2024))


def in_millions(pivoted: DataFrame) -> DataFrame:
    """Pivoted sums (after a first column of keys) in millions, 0 for missing ones.

    Column names don't tell upper from lower case, so of names that differ only by
    case all but the first get a number.
    """
    key, *names = pivoted.columns
    seen: dict[str, int] = {}
    plain = pivoted.toDF(key, *(f"_{i}" for i in range(len(names))))
    cells = []
    for i, name in enumerate(names):
        n = seen[name.lower()] = seen.get(name.lower(), 0) + 1
        label = name if n == 1 else f"{name} ({n})"
        cells.append(F.coalesce(F.col(f"_{i}").cast("double") / F.lit(1e6), F.lit(0.0)).alias(label))
    return plain.select(key, *cells)


def channel_category_pivot(orders: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Completed revenue in millions, one row per channel and one column per category.

    A missing cell is 0. Without an explicit category list the columns are the
    categories present, which Spark discovers with one extra distinct job.
    """
    grouped = completed_orders(orders).groupBy("channel")
    pivoted = (grouped.pivot("category", list(categories)) if categories else grouped.pivot("category")).agg(
        F.sum("net_revenue")
    )
    return in_millions(pivoted)


# --- distributions --------------------------------------------------------------


def _value_column(value: Column | str | None) -> tuple[Column, int]:
    """The value to summarise and its number of decimal places.

    The default is profit_margin x 100, a decimal with 4 places.
    """
    if value is None:
        return F.col("profit_margin") * F.lit(100), 4
    if isinstance(value, str):
        return F.col(value), 0
    return value, 0


def scaled_value(rows: DataFrame, value: Column | str | None = None, scale: int | None = None) -> tuple[Column, int]:
    """The value times 10^scale as a double, and the scale.

    For decimal values it is a whole number, so quartiles (multiples of 1/4) and fences (multiples of
    1/8) are exact and a value on a fence compares as equal.
    """
    val, default_scale = _value_column(value)
    if isinstance(value, str) and isinstance(rows.schema[value].dataType, DecimalType):
        default_scale = rows.schema[value].dataType.scale
    scale = default_scale if scale is None else scale
    return (val * F.lit(10**scale)).cast("double"), scale


def _box_values(orders: DataFrame, value, by: str, scale: int | None) -> tuple[DataFrame, int]:
    """Completed rows with a non-null value: grp, order_id and ``w`` as in :func:`scaled_value`."""
    w, scale = scaled_value(orders, value, scale)
    rows = completed_orders(orders).select(F.col(by).cast("string").alias("grp"), "order_id", w.alias("w"))
    return rows.filter(F.col("w").isNotNull()), scale


QUARTILES = (0.25, 0.5, 0.75)


def counted_values(values: DataFrame) -> DataFrame:
    """Rows ``c`` per distinct (grp, w), in ranges."""
    return in_ranges(values.groupBy("grp", "w").agg(F.count(F.lit(1)).alias("c")))


def in_ranges(counted: DataFrame) -> DataFrame:
    """Distinct (grp, w) with their count ``c``, written in ranges of (grp, w) with the number of each range as ``pid``."""
    return written(counted.repartitionByRange("grp", "w").withColumn("pid", F.spark_partition_id()))


def exact_quantiles(ranged: DataFrame, probs: tuple[float, ...] = QUARTILES) -> DataFrame:
    """Per ``grp`` of :func:`counted_values`: n and the quantiles of ``w``, interpolated at positions (n - 1) x p.

    A distributed exact selection that never gathers a group in one task:
    values are first counted per distinct (grp, w); those pairs are range
    partitioned by (grp, w), so a group holding most rows spans many
    partitions; each partition's offset within its group comes from a small
    table of per-partition counts; a running count inside each partition then
    gives every distinct value its rank interval, and only the values at the
    two ranks around each position are kept.
    """
    per_part = ranged.groupBy("pid", "grp").agg(F.sum("c").alias("pc"))
    before = Window.partitionBy("grp").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        F.col("pid").alias("o_pid"), F.col("grp").alias("o_grp"), F.coalesce(F.sum("pc").over(before), F.lit(0)).alias("off")
    )
    sizes = per_part.groupBy("grp").agg(F.sum("pc").alias("n"))
    inside = Window.partitionBy("pid", "grp").orderBy("w").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.withColumn("cum", F.sum("c").over(inside))
    keyed = ranked.join(
        offsets, (F.col("pid") == F.col("o_pid")) & F.col("grp").eqNullSafe(F.col("o_grp")), "inner"
    ).select(
        "grp", "w", (F.col("off") + F.col("cum") - F.col("c")).alias("first"), (F.col("off") + F.col("cum") - 1).alias("last")
    )
    keyed = keyed.join(sizes.withColumnRenamed("grp", "s_grp"), F.col("grp").eqNullSafe(F.col("s_grp")), "inner")
    targets = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                F.floor((F.col("n") - 1) * F.lit(p)).alias("k0"),
                F.ceil((F.col("n") - 1) * F.lit(p)).alias("k1"),
            )
            for i, p in enumerate(probs)
        ]
    )
    hits = keyed.select("grp", "n", "w", "first", "last", F.explode(targets).alias("t")).filter(
        ((F.col("t.k0") >= F.col("first")) & (F.col("t.k0") <= F.col("last")))
        | ((F.col("t.k1") >= F.col("first")) & (F.col("t.k1") <= F.col("last")))
    )
    picks = []
    for i, p in enumerate(probs):
        at_i = F.col("t.i") == i
        lo = F.max(F.when(at_i & (F.col("t.k0") >= F.col("first")) & (F.col("t.k0") <= F.col("last")), F.col("w")))
        hi = F.max(F.when(at_i & (F.col("t.k1") >= F.col("first")) & (F.col("t.k1") <= F.col("last")), F.col("w")))
        picks += [lo.alias(f"lo{i}"), hi.alias(f"hi{i}")]
    chosen = hits.groupBy("grp", "n").agg(*picks)
    out = [F.col("grp"), F.col("n")]
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(p)
        frac = pos - F.floor(pos)
        out.append((F.col(f"lo{i}") + (F.col(f"hi{i}") - F.col(f"lo{i}")) * frac).alias(f"q{i}"))
    return chosen.select(*out)


#: Groups whose fences any executor can hold.
FEW_GROUPS = 100_000


def box_fences(counted: DataFrame) -> DataFrame:
    """Per group: n, quartiles by linear interpolation and the 1.5 iqr fences, in ``w`` units."""
    q = exact_quantiles(counted)
    q1, med, q3 = F.col("q0"), F.col("q1"), F.col("q2")
    return written(
        q.select(
            F.col("grp").alias("f_grp"),
            "n",
            q1.alias("q1w"),
            med.alias("medw"),
            q3.alias("q3w"),
            (q1 - F.lit(1.5) * (q3 - q1)).alias("low_w"),
            (q3 + F.lit(1.5) * (q3 - q1)).alias("high_w"),
        )
    )


def _with_fences(values: DataFrame, fences: DataFrame) -> DataFrame:
    """``values`` beside their group's fences, not shuffled by group if the groups are few."""
    few = F.broadcast(fences) if fences.count() <= FEW_GROUPS else fences
    return values.join(few, F.col("grp").eqNullSafe(F.col("f_grp")), "inner").drop("f_grp")


def box_stats(orders: DataFrame, value=None, by: str = "category", scale: int | None = None) -> DataFrame:
    """Box-plot statistics per group over completed rows with a non-null value.

    Quartiles interpolate linearly at (n - 1) x p; whiskers reach the furthest
    values within 1.5 iqr of the box; the notch is median -/+ 1.57 iqr / sqrt(n).
    Quartiles and whiskers both come from the counted distinct values, so the orders are read once.
    """
    values, scale = _box_values(orders, value, by, scale)
    return box_stats_of_counts(values.groupBy("grp", "w").agg(F.count(F.lit(1)).alias("c")), scale)


def box_stats_of_counts(counts: DataFrame, scale: int) -> DataFrame:
    """The same from distinct (``grp``, ``w``) and how often each occurs (``c``)."""
    counted = in_ranges(counts)
    w = F.col("w")
    stats = _with_fences(counted, box_fences(counted)).groupBy("grp", "n", "q1w", "medw", "q3w").agg(
        F.min(F.when(w >= F.col("low_w"), w)).alias("wlo"),
        F.max(F.when(w <= F.col("high_w"), w)).alias("whi"),
    )
    factor = F.lit(float(10**scale))
    iqr = (F.col("q3w") - F.col("q1w")) / factor
    notch = F.lit(1.57) * iqr / F.sqrt(F.col("n"))
    median = F.col("medw") / factor
    return stats.select(
        "grp",
        F.col("n").cast("bigint").alias("n"),
        (F.col("q1w") / factor).alias("q1"),
        median.alias("median"),
        (F.col("q3w") / factor).alias("q3"),
        (F.col("wlo") / factor).alias("whisker_low"),
        (F.col("whi") / factor).alias("whisker_high"),
        (median - notch).alias("notch_low"),
        (median + notch).alias("notch_high"),
    )


def box_outliers(orders: DataFrame, value=None, by: str = "category", scale: int | None = None) -> DataFrame:
    """Completed rows whose value lies strictly outside their group's fences (repeats kept)."""
    values, scale = _box_values(orders, value, by, scale)
    w = F.col("w")
    return (
        _with_fences(values, box_fences(counted_values(values)))
        .filter((w < F.col("low_w")) | (w > F.col("high_w")))
        .select("grp", "order_id", (w / F.lit(float(10**scale))).alias("value"))
    )


_BOX_VALUES_SQL = """
SELECT CAST(category AS VARCHAR) AS grp, order_id,
       CAST(profit_margin * 100 * 10000 AS DOUBLE) AS w
FROM order_facts WHERE status = 'Completed' AND profit_margin IS NOT NULL
"""

BOX_STATS_SQL = f"""
WITH v AS ({_BOX_VALUES_SQL}),
s AS (SELECT grp, count(*) AS n,
             quantile_cont(w, 0.25) AS q1w, quantile_cont(w, 0.5) AS medw, quantile_cont(w, 0.75) AS q3w
      FROM v GROUP BY grp),
f AS (SELECT *, q1w - 1.5 * (q3w - q1w) AS lo, q3w + 1.5 * (q3w - q1w) AS hi FROM s)
SELECT f.grp, f.n, f.q1w / 10000.0 AS q1, f.medw / 10000.0 AS median, f.q3w / 10000.0 AS q3,
       min(CASE WHEN v.w >= f.lo THEN v.w END) / 10000.0 AS whisker_low,
       max(CASE WHEN v.w <= f.hi THEN v.w END) / 10000.0 AS whisker_high,
       f.medw / 10000.0 - 1.57 * ((f.q3w - f.q1w) / 10000.0) / sqrt(f.n) AS notch_low,
       f.medw / 10000.0 + 1.57 * ((f.q3w - f.q1w) / 10000.0) / sqrt(f.n) AS notch_high
FROM f JOIN v ON f.grp IS NOT DISTINCT FROM v.grp
GROUP BY f.grp, f.n, f.q1w, f.medw, f.q3w
"""

BOX_OUTLIERS_SQL = f"""
WITH v AS ({_BOX_VALUES_SQL}),
s AS (SELECT grp, quantile_cont(w, 0.25) AS q1w, quantile_cont(w, 0.75) AS q3w FROM v GROUP BY grp)
SELECT v.grp, v.order_id, v.w / 10000.0 AS value
FROM v JOIN s ON v.grp IS NOT DISTINCT FROM s.grp
WHERE v.w < s.q1w - 1.5 * (s.q3w - s.q1w) OR v.w > s.q3w + 1.5 * (s.q3w - s.q1w)
"""


def approx_box_stats(orders: DataFrame, value: str = "net_revenue", by: str = "category",
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per group with bounded memory for any group size.

    Uses Spark's mergeable quantile sketch: each returned value is a value of
    the group whose rank is within n / accuracy of the requested rank (0.01 %
    with the default), and the sketch size is independent of the group size.
    """
    values = completed_orders(orders).filter(F.col(value).isNotNull())
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return values.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def approx_distinct_orders(orders: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact rows and approximate distinct order ids per ``yyyy-MM`` month, every status.

    HyperLogLog++ with a 0.5 % relative standard deviation keeps about 48 KB of
    registers per month and merges partial sketches across partitions.
    """
    return orders.groupBy(month_text("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("distinct_orders"),
    )
