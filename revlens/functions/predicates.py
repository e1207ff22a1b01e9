"""Row predicates: status tests and slicer selections.

Slicers follow report semantics: any chosen value within a field, all chosen
fields together. Years become date ranges so that the condition reaches the
Parquet scan as a pushed filter; ``year(order_date) = y`` would not.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import AT_RISK_STATUSES, COMPLETED

# Slicer fields that select on text columns of the order table.
TEXT_SLICERS = ("region", "country", "sales_rep", "category", "product", "channel", "status")
# Slicer fields derived from order_date.
DATE_SLICERS = ("years", "quarters")
SLICERS = DATE_SLICERS + TEXT_SLICERS

Filters = Mapping[str, Sequence]


def is_completed(status: Column | str = "status") -> Column:
    """Exactly ``"Completed"``; other spellings and NULL are not completed."""
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(col == F.lit(COMPLETED), F.lit(False))


def is_at_risk(status: Column | str = "status") -> Column:
    """Exactly Pending, Cancelled or Returned; anything else is not at risk."""
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(col.isin(AT_RISK_STATUSES), F.lit(False))


def _year_condition(years: Iterable[int]) -> Column:
    cond = F.lit(False)
    for y in sorted({int(v) for v in years}):
        lo = F.make_date(F.lit(y), F.lit(1), F.lit(1))
        hi = F.make_date(F.lit(y + 1), F.lit(1), F.lit(1))
        cond = cond | ((F.col("order_date") >= lo) & (F.col("order_date") < hi))
    return cond


def field_condition(field: str, values: Sequence) -> Column | None:
    """Condition for one slicer field; None when the list is empty or absent."""
    if values is None or len(values) == 0:
        return None
    if field == "years":
        return _year_condition(values)
    if field == "quarters":
        return F.quarter("order_date").isin([int(q) for q in values])
    if field in TEXT_SLICERS:
        return F.col(field).isin(list(values))
    raise ValueError(f"unknown slicer field {field!r}; expected one of {SLICERS}")


def slice_condition(filters: Filters | None, exclude: Iterable[str] = ()) -> Column:
    """Conjunction of the slicer lists, leaving out the fields in ``exclude``.

    A NULL value matches no list: in a filter the condition is NULL and the
    row is dropped. The bare comparisons stay pushable to the Parquet scan;
    wrap the result in ``coalesce(.., false)`` where a value is needed.
    """
    skip = set(exclude)
    cond = None
    for field, values in (filters or {}).items():
        if field in skip:
            continue
        part = field_condition(field, values)
        if part is not None:
            cond = part if cond is None else cond & part
    return cond if cond is not None else F.lit(True)


def has_filter(filters: Filters | None, field: str) -> bool:
    values = (filters or {}).get(field)
    return values is not None and len(values) > 0
