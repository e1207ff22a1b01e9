"""Data-quality jobs: declared-rule checks, money-formula checks, domain conformance and dedup.

The order table's declared key and NOT NULL rules are not enforced when rows
are written, so they are checked here as data. All checks are single scans:
per-row flags are computed in the map stage and summed in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import duckdb_round_div_decimal as rdd
from ..functions.numeric import duckdb_round_div as rd
from ..functions.numeric import round_div
from ..schema import ORDER_TABLE_COLUMNS, REQUIRED_COLUMNS


def constraint_violations(orders: DataFrame) -> DataFrame:
    """Ten rows: the primary-key rule on order_id and nine NOT NULL rules, with violation counts.

    Key violations = rows - distinct non-null order ids (an id used three times
    counts 2). Distinct counting shuffles on order_id after a partial aggregate.
    """
    null_counts = [F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_COLUMNS]
    totals = orders.agg(
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("order_id"), *null_counts
    )
    stacked = ", ".join(
        ["'primary_key', 'order_id', order_id"]
        + [f"'not_null', '{c}', `{c}`" for c in REQUIRED_COLUMNS]
    )
    return totals.selectExpr(
        f"stack({1 + len(REQUIRED_COLUMNS)}, {stacked}) AS (rule, column_name, violations)"
    ).select("rule", "column_name", F.col("violations").cast("bigint"))


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    ["SELECT 'primary_key' AS rule, 'order_id' AS column_name, "
     "count(*) - count(DISTINCT order_id) AS violations FROM order_facts"]
    + [f"SELECT 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM order_facts" for c in REQUIRED_COLUMNS]
)


def financial_consistency_check(orders: DataFrame) -> DataFrame:
    """One row per (order row, broken money rule): order_id, loaded_at, rule.

    Rules: gross = quantity x unit_price; net = gross x (1 - discount) to
    cents (missing discount as 0); profit = net - cogs; margin = profit / net
    to 4 places, or 0 when net is 0. A rule with a NULL operand (other than
    discount) is not checked. All comparisons are exact decimals.
    """
    q, price = F.col("quantity"), F.col("unit_price")
    gross, net, cogs = F.col("gross_revenue"), F.col("net_revenue"), F.col("cogs")
    profit, margin = F.col("profit"), F.col("profit_margin")
    # Expected values keep their natural (wider) decimal types, so a dirty row
    # whose recomputed figure does not fit the stored column is flagged rather
    # than overflowing.
    expected_net_wide = F.round(gross * (F.lit(1) - F.coalesce(F.col("discount"), F.lit(0))), 2)
    # Spark's decimal quotient carries 20 fraction digits, so rounding it to 4
    # is exact unless |net| reaches about 10^14; beyond that the integer formula is used.
    quick = F.round(F.try_divide(profit, net), 4)
    expected_margin_wide = (
        F.when(net == 0, F.lit(0))
        .when(F.abs(net) < F.lit(10**14), quick)
        .otherwise(round_div(profit, net, 4))
    )
    broken = {
        "gross": gross != q * price,
        "net": net != expected_net_wide,
        "profit": profit != net - cogs,
        "margin": profit.isNotNull() & (margin != expected_margin_wide),
    }
    # A comparison with a NULL operand is NULL, which coalesces to "not broken".
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in broken.items()])
    return orders.select("order_id", "loaded_at", F.explode(F.array_compact(flags)).alias("rule"))


FINANCIAL_CONSISTENCY_CHECK_SQL = f"""
SELECT order_id, loaded_at, 'gross' AS rule FROM order_facts
WHERE gross_revenue <> CAST(quantity * unit_price AS DECIMAL(18,2))
UNION ALL
SELECT order_id, loaded_at, 'net' FROM order_facts
WHERE net_revenue <> CAST(round(gross_revenue * (1 - coalesce(discount, 0)), 2) AS DECIMAL(18,2))
UNION ALL
SELECT order_id, loaded_at, 'profit' FROM order_facts WHERE profit <> net_revenue - cogs
UNION ALL
SELECT order_id, loaded_at, 'margin' FROM order_facts
WHERE profit IS NOT NULL AND profit_margin <> CASE WHEN net_revenue = 0 THEN 0
      ELSE CAST({rdd('profit', 'net_revenue', 4)} AS DECIMAL(9,4)) END
"""

DOMAIN_RULES = [
    "unknown_region",
    "unknown_country",
    "country_region_mismatch",
    "unknown_rep",
    "unknown_product",
    "category_mismatch",
    "unknown_channel",
    "price_out_of_range",
    "discount_out_of_range",
]


def _one_row_each(names: DataFrame) -> DataFrame:
    """The least row of each name in the first column."""
    name, *others = names.columns
    return names.groupBy(name).agg(F.min(F.struct(*others)).alias("row")).select(name, "row.*") if others else names.distinct()


def domain_conformance(
    orders: DataFrame,
    territories: DataFrame,
    product_catalog: DataFrame,
    channel_terms: DataFrame,
    rep_roster: DataFrame,
) -> DataFrame:
    """Nine rows: order rows whose names, prices or discounts break the domain tables.

    The domain tables are short lists, which Spark broadcasts by their file size, so the
    check is one scan of the orders. Matches are exact; a NULL value breaks no rule. Of a
    name that a domain table repeats one row counts, so no order is counted twice.
    """
    regions = territories.select(F.col("region").alias("_t_region")).distinct()
    countries = _one_row_each(
        territories.select(F.col("country").alias("_t_country"), F.col("region").alias("_t_country_region"))
    )
    reps = _one_row_each(rep_roster.select(F.col("sales_rep").alias("_r_rep")))
    products = _one_row_each(
        product_catalog.select(
            F.col("product").alias("_p_product"),
            F.col("category").alias("_p_category"),
            "price_min",
            "price_max",
        )
    )
    channels = _one_row_each(
        channel_terms.select(F.col("channel").alias("_c_channel"), "discount_min", "discount_max")
    )
    rows = orders.select("region", "country", "sales_rep", "product", "category", "channel", "unit_price", "discount")
    rows = rows.join(regions, rows["region"] == F.col("_t_region"), "left")
    rows = rows.join(countries, rows["country"] == F.col("_t_country"), "left")
    rows = rows.join(reps, rows["sales_rep"] == F.col("_r_rep"), "left")
    rows = rows.join(products, rows["product"] == F.col("_p_product"), "left")
    rows = rows.join(channels, rows["channel"] == F.col("_c_channel"), "left")

    region_known = F.col("_t_region").isNotNull()
    country_known = F.col("_t_country").isNotNull()
    product_known = F.col("_p_product").isNotNull()
    channel_known = F.col("_c_channel").isNotNull()
    price, disc = F.col("unit_price"), F.col("discount")
    rules = {
        "unknown_region": F.col("region").isNotNull() & ~region_known,
        "unknown_country": F.col("country").isNotNull() & ~country_known,
        "country_region_mismatch": region_known & country_known & (F.col("_t_country_region") != F.col("region")),
        "unknown_rep": F.col("sales_rep").isNotNull() & F.col("_r_rep").isNull(),
        "unknown_product": F.col("product").isNotNull() & ~product_known,
        "category_mismatch": product_known & F.col("category").isNotNull() & (F.col("category") != F.col("_p_category")),
        "unknown_channel": F.col("channel").isNotNull() & ~channel_known,
        "price_out_of_range": product_known & price.isNotNull()
        & ((price < F.col("price_min")) | (price > F.col("price_max"))),
        "discount_out_of_range": channel_known & disc.isNotNull()
        & ((disc < F.col("discount_min")) | (disc > F.col("discount_max"))),
    }
    totals = rows.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    stacked = ", ".join(f"'{name}', `{name}`" for name in DOMAIN_RULES)
    return totals.selectExpr(f"stack({len(DOMAIN_RULES)}, {stacked}) AS (rule, violations)").select(
        "rule", F.col("violations").cast("bigint")
    )


DOMAIN_CONFORMANCE_SQL = """
WITH r AS (SELECT DISTINCT region FROM territories)
SELECT 'unknown_region' AS rule, count(*) AS violations FROM order_facts o
 WHERE o.region IS NOT NULL AND o.region NOT IN (SELECT region FROM r)
UNION ALL SELECT 'unknown_country', count(*) FROM order_facts o
 WHERE o.country IS NOT NULL AND o.country NOT IN (SELECT country FROM territories)
UNION ALL SELECT 'country_region_mismatch', count(*) FROM order_facts o JOIN territories t ON o.country = t.country
 WHERE o.region IN (SELECT region FROM r) AND t.region <> o.region
UNION ALL SELECT 'unknown_rep', count(*) FROM order_facts o
 WHERE o.sales_rep IS NOT NULL AND o.sales_rep NOT IN (SELECT sales_rep FROM rep_roster)
UNION ALL SELECT 'unknown_product', count(*) FROM order_facts o
 WHERE o.product IS NOT NULL AND o.product NOT IN (SELECT product FROM product_catalog)
UNION ALL SELECT 'category_mismatch', count(*) FROM order_facts o JOIN product_catalog p ON o.product = p.product
 WHERE o.category IS NOT NULL AND o.category <> p.category
UNION ALL SELECT 'unknown_channel', count(*) FROM order_facts o
 WHERE o.channel IS NOT NULL AND o.channel NOT IN (SELECT channel FROM channel_terms)
UNION ALL SELECT 'price_out_of_range', count(*) FROM order_facts o JOIN product_catalog p ON o.product = p.product
 WHERE o.unit_price < p.price_min OR o.unit_price > p.price_max
UNION ALL SELECT 'discount_out_of_range', count(*) FROM order_facts o JOIN channel_terms c ON o.channel = c.channel
 WHERE o.discount < c.discount_min OR o.discount > c.discount_max
"""


def latest_per_order(rows: DataFrame, order_keys: list[str], columns: list[str]) -> DataFrame:
    """One row per order_id: the row that is greatest in ``order_keys``, then in every column.

    Expressed as ``max(struct(...))`` per order_id rather than a window: the
    aggregate is partial (combined on the map side), so an order id repeated
    across many partitions never lands in one task as a whole group. NULL
    sorts lowest inside the struct, as the tie rules require.
    """
    names = order_keys + [c for c in columns if c not in order_keys and c != "order_id"]
    best = F.max(F.struct(*names)).alias("_best")
    return rows.groupBy("order_id").agg(best).select(*[F.col(c if c == "order_id" else f"_best.{c}").alias(c) for c in columns])


#: Order ids are counted in so many shares.
ID_SHARES = 65_536
#: Rows that one task can sort in memory.
SORTABLE_ROWS = 1_000_000


def latest_per_stored_order(rows: DataFrame, order_keys: list[str], columns: list[str]) -> DataFrame:
    """What :func:`latest_per_order` gives, for large ``rows`` that are cheap to read twice.

    Spark sorts whole rows to combine them before a shuffle. A full input partition may not fit in memory then, and it
    gains little, as few orders repeat within one. So rows are shuffled first and sorted in the smaller partitions after it.
    Only shares of ids with more than ``SORTABLE_ROWS`` rows, as a very frequent id makes them, are combined before.
    """
    share = F.pmod(F.xxhash64("order_id"), F.lit(ID_SHARES)).alias("_share")
    crowded = F.broadcast(rows.groupBy(share).count().filter(F.col("count") > SORTABLE_ROWS).select("_share"))
    shared = rows.select("*", share)
    usual = shared.join(crowded, "_share", "left_anti").drop("_share").repartition("order_id")
    frequent = shared.join(crowded, "_share", "left_semi")
    return latest_per_order(usual, order_keys, columns).union(latest_per_order(frequent, order_keys, columns))


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """One current row per order_id: latest loaded_at, then greatest status, then greatest net revenue.

    Idempotent: running it on its own output changes nothing.
    """
    return latest_per_stored_order(orders, ["loaded_at", "status", "net_revenue"], ORDER_TABLE_COLUMNS)


_TIE_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["loaded_at", "status", "net_revenue"]
    + [c for c in ORDER_TABLE_COLUMNS if c not in ("loaded_at", "status", "net_revenue")]
)

DEDUPLICATE_ORDERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_TIE_ORDER}) AS rn
  FROM order_facts) WHERE rn = 1
"""


def late_arrivals(orders: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Per order month: rows, rows loaded more than ``threshold_days`` after their order date,
    their share in percent (2 places) and the longest lag in days.

    Late rows change months that reports already showed, so this tells how far
    back a refresh has to look. One aggregate, no shuffle of rows.
    """
    lag = F.datediff(F.to_date("loaded_at"), F.col("order_date"))
    late = F.coalesce(lag > threshold_days, F.lit(False))
    per_month = orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
    return per_month.withColumn("late_pct", round_div(F.col("late_rows") * 100, F.col("rows"), 2).cast("double"))


LATE_ARRIVALS_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', order_date, CAST(loaded_at AS DATE)) > 30) AS late_rows,
       CAST(max(date_diff('day', order_date, CAST(loaded_at AS DATE))) AS INTEGER) AS max_lag_days,
       {rd("count(*) FILTER (WHERE date_diff('day', order_date, CAST(loaded_at AS DATE)) > 30) * 100", 'count(*)', 2)}
         AS late_pct
FROM order_facts GROUP BY 1
"""
