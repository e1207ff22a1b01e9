"""Typing and validation of the raw CSV feed.

Each feed row is one CSV data line with every order field as text. Parsing
is a narrow, per-row projection of built-in expressions (regular
expressions, exact decimal casts, strict date parsing), so it runs inside
whole-stage code generation with no Python in the hot path.

Rules: fields are trimmed; empty, ``NULL`` and ``N/A`` mean missing. A line
is valid when order_id is ``ORD-`` plus digits (prefix in any case, output
upper case); order_date and any ship_date are real dates written
``YYYY-MM-DD``; region, sales_rep, category, product, channel and status are
present; quantity is a whole number >= 1; unit_price is a plain decimal >= 0;
other numbers are plain decimals or missing. A missing discount becomes 0.
Numbers keep their exact value: more decimals than the column holds, or a
value out of its range, makes the line invalid. Money and margin fields are
taken as given, not recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import stripped
from ..schema import ORDER_COLUMNS, ORDER_FIELDS, REQUIRED_COLUMNS

MISSING_TOKENS = ["", "NULL", "N/A"]
# \z is the very end; $ would also match before a last line break.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ORDER_ID = r"^(?i)ord-[0-9]+\z"

REQUIRED = ["order_id", *REQUIRED_COLUMNS]
RAW_PREFIX = "raw_"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"

FIELD_TYPES = {f.name: f.dataType for f in ORDER_FIELDS}


def cleaned(name: str) -> Column:
    """The field without outer white space, NULL when empty, ``NULL`` or ``N/A``."""
    t = stripped(name)
    return F.when(t.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(t)


def decimal_pattern(precision: int, scale: int) -> str:
    """A plain decimal with at most ``precision - scale`` integer digits (after
    leading zeros) and at most ``scale`` decimals, as one anchored pattern."""
    whole = f"-?0*[0-9]{{1,{precision - scale}}}"
    return f"^{whole}\\z" if scale == 0 else f"^{whole}(\\.[0-9]{{1,{scale}}})?\\z"


def _fits_decimal(text: Column, precision: int, scale: int) -> Column:
    """A plain decimal that fits decimal(precision, scale) exactly."""
    return text.rlike(decimal_pattern(precision, scale))


def _fits_int(text: Column) -> Column:
    """A whole number within the 32-bit integer range."""
    wide = F.when(text.rlike(decimal_pattern(10, 0)), text.try_cast(T.DecimalType(10, 0)))
    return F.coalesce((wide >= -(2**31)) & (wide <= 2**31 - 1), F.lit(False))


def _strict_date(text: Column) -> Column:
    """The date written as ``YYYY-MM-DD`` when it is a real calendar date, else NULL."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every feed row with its typed order fields, ``reason`` (NULL when valid) and raw text.

    Output columns: the 19 typed order fields, file_name, line_no, loaded_at,
    ``reason`` and ``raw_<field>`` for each order field.

    The reason names every field at fault, in column order: ``region missing; quantity invalid``.

    Three narrow projections: cleaned text, then typed values with one
    validity flag per field, then the reason. Each cleaned field and each
    flag is computed once per row and reused, rather than re-derived inside
    every rule that mentions it.
    """
    meta = ["file_name", "line_no", "loaded_at"]
    raw = [F.col(name).alias(RAW_PREFIX + name) for name in ORDER_COLUMNS]
    text = feed.select(*meta, *raw, *[cleaned(name).alias(f"t_{name}") for name in ORDER_COLUMNS])

    def t(name: str) -> Column:
        return F.col(f"t_{name}")

    typed_cols: list[Column] = []
    flags: list[Column] = []
    typed_cols.append(F.upper(t("order_id")).alias("order_id"))
    flags.append(F.coalesce(t("order_id").rlike(ORDER_ID), F.lit(False)).alias("ok_order_id"))
    for name in ("order_date", "ship_date"):
        typed_cols.append(_strict_date(t(name)).alias(name))
    for name in ("region", "country", "sales_rep", "category", "product", "channel", "status"):
        typed_cols.append(t(name).alias(name))
    for name in ("quantity", "days_to_ship"):
        fits = _fits_int(t(name))
        flags.append(fits.alias(f"ok_{name}"))
        typed_cols.append(F.when(fits, t(name).try_cast("int")).alias(name))
    for name in ("unit_price", "discount", "gross_revenue", "net_revenue", "cogs", "profit", "profit_margin"):
        dtype = FIELD_TYPES[name]
        fits = _fits_decimal(t(name), dtype.precision, dtype.scale)
        flags.append(F.coalesce(fits, F.lit(False)).alias(f"ok_{name}"))
        typed_cols.append(F.when(fits, t(name).try_cast(dtype)).alias(name))
    typed = text.select(*meta, *[F.col(RAW_PREFIX + n) for n in ORDER_COLUMNS], *[t(n) for n in ORDER_COLUMNS],
                        *typed_cols, *flags)

    def ok(name: str) -> Column:
        return F.col(f"ok_{name}")

    invalid = {name: ~ok(name) for name in ORDER_COLUMNS if f"ok_{name}" in typed.columns}
    invalid |= {name: F.col(name).isNull() for name in ("order_date", "ship_date")}
    invalid["quantity"] = ~ok("quantity") | (F.col("quantity") < 1)
    invalid["unit_price"] = ~ok("unit_price") | (F.col("unit_price") < 0)

    def fault(name: str) -> Column:
        missing = F.when(t(name).isNull(), F.lit(f"{name} missing" if name in REQUIRED else None))
        return missing.when(F.coalesce(invalid[name], F.lit(True)), f"{name} invalid") if name in invalid else missing

    # concat_ws skips the NULLs of fields without fault.
    explained = typed.select("*", F.concat_ws("; ", *map(fault, ORDER_COLUMNS)).alias("_reason"))
    discount = F.coalesce(F.col("discount"), F.lit(0).cast(FIELD_TYPES["discount"]))
    return explained.select(
        *[(discount if name == "discount" else F.col(name)).cast(FIELD_TYPES[name]).alias(name) for name in ORDER_COLUMNS],
        *meta,
        F.when(F.col("_reason") != "", F.col("_reason")).alias("reason"),
        *[F.col(RAW_PREFIX + name) for name in ORDER_COLUMNS],
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of valid lines: the 19 order fields then file_name, line_no, loaded_at."""
    return parsed.filter(F.col("reason").isNull()).select(*ORDER_COLUMNS, "file_name", "line_no", "loaded_at")


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Invalid lines: file_name, line_no, loaded_at, raw fields and the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name",
        "line_no",
        "loaded_at",
        *[F.col(RAW_PREFIX + name).alias(name) for name in ORDER_COLUMNS],
        "reason",
    )


def outcome_table(parsed: DataFrame) -> DataFrame:
    """Accepted and quarantined lines in one table, split by an ``outcome`` column.

    Written once and partitioned by outcome, the feed is scanned and parsed a
    single time; the typed table and the quarantine are the two partitions.
    Raw text is kept only for quarantined lines and typed fields only for
    accepted ones.
    """
    ok = F.col("reason").isNull()
    return parsed.select(
        *[F.when(ok, F.col(name)).alias(name) for name in ORDER_COLUMNS],
        "file_name",
        "line_no",
        "loaded_at",
        "reason",
        *[F.when(~ok, F.col(RAW_PREFIX + name)).alias(RAW_PREFIX + name) for name in ORDER_COLUMNS],
        F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)).alias("outcome"),
    )


def write_outcomes(parsed: DataFrame, path: str) -> None:
    """Write accepted and quarantined lines under ``path``, one folder per outcome, replacing it."""
    outcome_table(parsed).write.mode("overwrite").partitionBy("outcome").parquet(path)


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows written by :func:`write_outcomes`."""
    return valid_rows(spark.read.parquet(path).filter(F.col("outcome") == ACCEPTED))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined lines written by :func:`write_outcomes`."""
    return quarantine_rows(spark.read.parquet(path).filter(F.col("outcome") == QUARANTINED))


def feed_load_report(feed: DataFrame) -> DataFrame:
    """Per load of a file (file_name, loaded_at): lines read, accepted and quarantined, and line range."""
    parsed = parse_feed(feed)
    return parsed.groupBy("file_name", "loaded_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid_lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


def _duck_stripped(name: str) -> str:
    return f"trim({name}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _duck_clean(name: str) -> str:
    return f"CASE WHEN {_duck_stripped(name)} IN ('', 'NULL', 'N/A') THEN NULL ELSE {_duck_stripped(name)} END AS {name}"


def _duck_decimal_ok(name: str, precision: int, scale: int) -> str:
    frac = "" if scale == 0 else f"(\\.[0-9]{{1,{scale}}})?"
    return f"coalesce(regexp_full_match({name}, '-?0*[0-9]{{1,{precision - scale}}}{frac}'), false)"


def _duck_int_ok(name: str) -> str:
    return (f"coalesce({_duck_decimal_ok(name, 10, 0)} AND TRY_CAST({name} AS DECIMAL(10,0)) "
            f"BETWEEN -2147483648 AND 2147483647, false)")


def _duck_date_ok(name: str) -> str:
    return (f"coalesce(regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND try_strptime({name}, '%Y-%m-%d') IS NOT NULL, false)")


_MONEY_FIELDS = ["gross_revenue", "net_revenue", "cogs", "profit"]

# DuckDB statement of the feed rules over order_feed: cleaned text and a validity flag per line.
FEED_CHECKED_SQL = f"""
SELECT *, (
    coalesce(regexp_full_match(order_id, '(?i)ord-[0-9]+'), false)
    AND {_duck_date_ok('order_date')}
    AND (ship_date IS NULL OR {_duck_date_ok('ship_date')})
    AND region IS NOT NULL AND sales_rep IS NOT NULL AND category IS NOT NULL
    AND product IS NOT NULL AND channel IS NOT NULL AND status IS NOT NULL
    AND {_duck_int_ok('quantity')} AND TRY_CAST(quantity AS INTEGER) >= 1
    AND (days_to_ship IS NULL OR {_duck_int_ok('days_to_ship')})
    AND {_duck_decimal_ok('unit_price', 12, 2)} AND TRY_CAST(unit_price AS DECIMAL(12,2)) >= 0
    AND (discount IS NULL OR {_duck_decimal_ok('discount', 4, 3)})
    AND {' AND '.join(f"({m} IS NULL OR {_duck_decimal_ok(m, 18, 2)})" for m in _MONEY_FIELDS)}
    AND (profit_margin IS NULL OR {_duck_decimal_ok('profit_margin', 9, 4)})
  ) AS valid
FROM (SELECT file_name, line_no, loaded_at, {', '.join(_duck_clean(c) for c in ORDER_COLUMNS)} FROM order_feed)
"""


def _duck_fault(name: str) -> str:
    c, kind = f"c_{name}", FIELD_TYPES[name]
    if name in ("order_date", "ship_date"):
        ok = _duck_date_ok(c)
    elif isinstance(kind, T.DecimalType):
        ok = _duck_decimal_ok(c, kind.precision, kind.scale)
    else:
        ok = _duck_int_ok(c) if isinstance(kind, T.IntegerType) else "true"
    extra = {
        "order_id": f" AND regexp_full_match({c}, '(?i)ord-[0-9]+')",
        "quantity": f" AND TRY_CAST({c} AS INTEGER) >= 1",
        "unit_price": f" AND TRY_CAST({c} AS DECIMAL(12,2)) >= 0",
    }
    missing = f"'{name} missing'" if name in REQUIRED else "NULL"
    return f"CASE WHEN {c} IS NULL THEN {missing} WHEN NOT ({ok}{extra.get(name, '')}) THEN '{name} invalid' END"


FEED_QUARANTINE_SQL = f"""
SELECT file_name, line_no, loaded_at, {', '.join(ORDER_COLUMNS)}, concat_ws('; ', {', '.join(map(_duck_fault, ORDER_COLUMNS))}) AS reason
FROM (SELECT *, {', '.join(f"nullif(nullif(nullif({_duck_stripped(c)}, ''), 'NULL'), 'N/A') AS c_{c}" for c in ORDER_COLUMNS)} FROM order_feed)
WHERE reason <> ''
"""

LOAD_ORDER_FEED_SQL = f"""
SELECT upper(order_id) AS order_id, TRY_CAST(order_date AS DATE) AS order_date, TRY_CAST(ship_date AS DATE) AS ship_date,
       region, country, sales_rep, category, product, channel, TRY_CAST(quantity AS INTEGER) AS quantity,
       TRY_CAST(unit_price AS DECIMAL(12,2)) AS unit_price, TRY_CAST(coalesce(discount, '0') AS DECIMAL(4,3)) AS discount,
       {', '.join(f"TRY_CAST({m} AS DECIMAL(18,2)) AS {m}" for m in _MONEY_FIELDS)},
       TRY_CAST(profit_margin AS DECIMAL(9,4)) AS profit_margin, status, TRY_CAST(days_to_ship AS INTEGER) AS days_to_ship,
       file_name, line_no, loaded_at
FROM ({FEED_CHECKED_SQL}) WHERE valid
"""

FEED_LOAD_REPORT_SQL = f"""
SELECT file_name, loaded_at, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid_lines,
       count(*) FILTER (WHERE NOT valid) AS invalid_lines, min(line_no) AS first_line, max(line_no) AS last_line
FROM ({FEED_CHECKED_SQL}) GROUP BY file_name, loaded_at
"""


def feed_reloads(feed: DataFrame) -> DataFrame:
    """Per feed file: how many times it was loaded, lines per load, and the first and last load.

    A file loaded twice at once shows as lines above one load's worth; a file
    re-sent later shows as more than one load. One aggregate over the feed.
    """
    per_load = feed.groupBy("file_name", "loaded_at").agg(F.count(F.lit(1)).alias("lines"))
    return per_load.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("lines").alias("lines"),
        F.max("lines").alias("max_lines_per_load"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


FEED_RELOADS_SQL = """
WITH l AS (SELECT file_name, loaded_at, count(*) AS lines FROM order_feed GROUP BY 1, 2)
SELECT file_name, count(*) AS loads, sum(lines) AS lines, max(lines) AS max_lines_per_load,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM l GROUP BY file_name
"""
