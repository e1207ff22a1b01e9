"""Which columns determine others, exactly or but for a few rows."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written

DESCRIPTIVE_COLUMNS = ("region", "country", "sales_rep", "category", "product", "channel", "status")

Dependency = tuple[frozenset[str], str]


def breaking_rows(counted: DataFrame, columns: Sequence[str], candidates: Sequence[Dependency]) -> dict[Dependency, int]:
    """The fewest rows to remove so that each candidate holds: of every determinant's value all but its commonest dependent one.

    ``counted`` has each combination of ``columns`` once, with the number ``n`` of its rows. Candidates over the same
    columns share the first and larger of two aggregations; all go through one job.
    """
    spanned = sorted({a | {b} for a, b in candidates}, key=sorted)
    kept = lambda names: [F.when(F.lit(c in names), F.col(c)).alias(c) for c in columns]
    spans = F.explode(F.array(*[F.struct(F.lit(k).alias("span"), *kept(s)) for k, s in enumerate(spanned)]))
    combined = counted.select(spans.alias("s"), "n").select("s.*", "n").groupBy("span", *columns).agg(F.sum("n").alias("n"))
    within = [[F.struct(F.lit(i).alias("candidate"), *kept(a)) for i, (a, b) in enumerate(candidates) if a | {b} == s] for s in spanned]
    split = F.array(*within[0])
    for k, structs in enumerate(within[1:], 1):
        split = F.when(F.col("span") == k, F.array(*structs)).otherwise(split)
    per_value = combined.select(F.explode(split).alias("d"), "n").groupBy("d").agg((F.sum("n") - F.max("n")).alias("breaking"))
    totals = per_value.groupBy("d.candidate").agg(F.sum("breaking")).collect()
    return {candidates[k]: breaking for k, breaking in totals}


def column_dependencies(rows: DataFrame, columns: Sequence[str] = DESCRIPTIVE_COLUMNS, tolerance: str = "0.02") -> DataFrame:
    """The minimal dependencies that at most a share ``tolerance`` of the rows break.

    Text matches exactly and NULL equals NULL. Determinants grow by one column per step. A column that a part
    of a determinant already determines isn't tried again, and one that even all others together don't determine
    is never tried. The rows are read once; all steps work on the counts of their distinct combinations.
    """
    counted = written(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")))
    total = counted.agg(F.sum("n")).first()[0] or 0
    most = Fraction(tolerance) * total
    found: dict[Dependency, int] = {}
    every = [(frozenset(columns) - {b}, b) for b in columns]
    open_columns = [b for (_, b), n in breaking_rows(counted, columns, every).items() if n <= most] if total else []
    for size in range(1, len(columns)):
        candidates = [
            (frozenset(a), b)
            for b in open_columns
            for a in combinations([c for c in columns if c != b], size)
            if not any(b == known and part <= frozenset(a) for part, known in found)
        ]
        if candidates:
            found |= {d: n for d, n in breaking_rows(counted, columns, candidates).items() if n <= most}
    named = [(", ".join(c for c in columns if c in a), b, n, n / total) for (a, b), n in found.items()]
    return rows.sparkSession.createDataFrame(named, "determinant string, dependent string, breaking_rows long, breaking_share double")
