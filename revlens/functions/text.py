"""Comparable names, and display text for report figures: money, millions, thousands, percentages and counts.

Every figure is rounded exactly (half away from zero, on decimals) before it
is formatted, so the formatter's own rounding never applies. Numbers of 1,000
and more carry comma separators.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .numeric import round_div


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: Column | str) -> Column:
    """Text without outer white space."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def folded(c: Column | str) -> Column:
    """What names are compared by where case and outer white space don't count."""
    return F.lower(stripped(c))


def money_text(c: Column | str) -> Column:
    """Whole currency units: ``$1,234``."""
    return F.concat(F.lit("$"), F.format_number(round_div(_col(c), F.lit(1), 0), 0))


def millions_text(c: Column | str) -> Column:
    """Millions to one place: ``$225.8M``."""
    return F.concat(F.lit("$"), F.format_number(round_div(_col(c), F.lit(1_000_000), 1), 1), F.lit("M"))


def thousands_text(c: Column | str) -> Column:
    """Thousands to one place: ``$57.1K``."""
    return F.concat(F.lit("$"), F.format_number(round_div(_col(c), F.lit(1_000), 1), 1), F.lit("K"))


def percent_text(c: Column | str) -> Column:
    """A percentage to one place: ``52.6%``."""
    return F.concat(F.format_number(round_div(_col(c), F.lit(1), 1), 1), F.lit("%"))


def signed_percent_text(c: Column | str) -> Column:
    """A change in percent to one place with its sign: ``+7.6%``, ``-2.0%``."""
    value = round_div(_col(c), F.lit(1), 1)
    sign = F.when(value > 0, F.lit("+")).otherwise(F.lit(""))
    return F.concat(sign, F.format_number(value, 1), F.lit("%"))


def count_text(c: Column | str) -> Column:
    """A whole count with separators: ``3,954``."""
    return F.format_number(round_div(_col(c), F.lit(1), 0), 0)


FORMATS = {
    "money": money_text,
    "millions": millions_text,
    "thousands": thousands_text,
    "percent": percent_text,
    "signed_percent": signed_percent_text,
    "count": count_text,
}


def format_report_columns(df: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Replace each named numeric column with its display text, e.g. ``{"revenue": "millions"}``."""
    unknown = {kind for kind in formats.values() if kind not in FORMATS}
    if unknown:
        raise ValueError(f"unknown formats {sorted(unknown)}; known: {sorted(FORMATS)}")
    return df.select(
        *[FORMATS[formats[c]](c).alias(c) if c in formats else F.col(c) for c in df.columns]
    )
