"""Ledger operators: crosswalk, sums, full outer alignment and classification.

A ledger is a set of (employee, item, amount) lines. Both sides are summed
per group with partial (map-side) aggregation before any shuffle, so a hot
employee or item never concentrates raw lines in one task; only the summed
groups are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C
from reconcilia.operators import status as S

NOT_AVAILABLE = "Not Available"


def crosswalk_table(mapping: DataFrame, sheet: str = "deduction_xwalk") -> DataFrame:
    """Crosswalk rows with both names non-blank, trimmed: (source_name, item, row_no)."""
    return (mapping.filter(F.col("sheet") == sheet)
            .select(C.nonblank("source_name").alias("source_name"),
                    C.nonblank("target_name").alias("item"), "row_no")
            .filter(F.col("source_name").isNotNull() & F.col("item").isNotNull()))


def apply_crosswalk(lines: DataFrame, xwalk: DataFrame, description: str, code: str, mapped: bool = True) -> DataFrame:
    """Add ``item`` and ``matched_by`` to each line that maps and drop the others, or
    return just the others (``mapped`` false).

    Tried in order: the trimmed description exactly, the description ignoring
    case, the trimmed code exactly, the code ignoring case. The first step with
    a hit decides; among its hits the highest crosswalk row wins.
    """
    exact = xwalk.groupBy(F.col("source_name").alias("k")).agg(F.max_by("item", "row_no").alias("v"))
    folded = xwalk.groupBy(F.lower("source_name").alias("k")).agg(F.max_by("item", "row_no").alias("v"))
    d = C.strip(F.col(description))
    c = C.strip(F.col(code))
    probes = [("_x1", exact, d), ("_x2", folded, F.lower(d)), ("_x3", exact, c), ("_x4", folded, F.lower(c))]
    out = lines
    for name, table, key in probes:
        t = table.select(F.col("k").alias(name + "k"), F.col("v").alias(name))
        out = out.join(t, key == F.col(name + "k"), "left").drop(name + "k")
    item = F.coalesce(*[F.col(p[0]) for p in probes])
    matched_by = (F.when(F.col("_x1").isNotNull() | F.col("_x2").isNotNull(), F.lit("description"))
                  .when(F.col("_x3").isNotNull() | F.col("_x4").isNotNull(), F.lit("code")))
    return (out.withColumn("item", item).withColumn("matched_by", matched_by)
            .drop(*[p[0] for p in probes])
            .filter(F.col("item").isNotNull() if mapped else F.col("item").isNull()))


def amount_or_percent(amount: Column, percent: Column) -> Column:
    """The percent when the amount is zero and the percent is not, else the amount."""
    return F.when((amount == 0) & (percent != 0), percent).otherwise(amount)


def classify_ledger(joined: DataFrame, entity: str, tolerance: float | None = 0.01) -> DataFrame:
    """Give every aligned ledger pair a status.

    ``joined`` carries ``_in_s``/``_in_t`` markers and ``source_amount`` /
    ``target_amount`` (null on the absent side). An unpaired group is a missing
    value when the other side has the employee at all, else a missing employee.
    Rows per employee are bounded by the crosswalk size after summing, so the
    per-employee window stays small.
    """
    w = Window.partitionBy(entity)
    s_has = F.max(F.col("_in_s").isNotNull()).over(w)
    t_has = F.max(F.col("_in_t").isNotNull()).over(w)
    diff = F.abs(F.col("source_amount") - F.col("target_amount"))
    same = (diff < F.lit(tolerance)) if tolerance is not None else (diff == 0)
    status = (F.when(F.col("_in_s").isNotNull() & F.col("_in_t").isNotNull(),
                     F.when(same, F.lit(S.MATCH)).otherwise(F.lit(S.MISMATCH)))
              .when(F.col("_in_s").isNotNull(),
                    F.when(t_has, F.lit(S.VALUE_MISSING_TARGET)).otherwise(F.lit(S.ENTITY_MISSING_TARGET)))
              .otherwise(F.when(s_has, F.lit(S.VALUE_MISSING_SOURCE))
                         .otherwise(F.lit(S.ENTITY_MISSING_SOURCE))))
    return joined.withColumn("status", status)
