"""Numbering rows within a group, and the i-th-with-i-th multiset join.

Child records (deposit accounts, emergency contacts) carry no id of their own,
so records with equal keys are paired by position: the i-th source record of a
key with its i-th target record.

Numbering uses a two-level scheme instead of one window per key, so a key
holding a large share of all rows is never sorted in a single task: rows are
cut into buckets of the order column (``row_no // bucket``), each bucket is
numbered locally, and a per-key running count of bucket sizes (one small row
per bucket) gives each bucket its offset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 1 << 16


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def ordinal(df: DataFrame, keys: list[str], order: list[str], name: str = "occurrence",
            bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``name``: the 1-based position of each row among the rows with equal
    ``keys`` (nulls equal), in ``order``. The last order column must be unique
    per row (the export row number), which bounds each bucket's size."""
    *lead, unique = order
    bucket_cols = [F.col(c).alias(f"_b{i}") for i, c in enumerate(lead)]
    bucket_cols.append(F.floor(F.col(unique) / bucket_rows).alias("_bk"))
    bnames = [f"_b{i}" for i in range(len(lead))] + ["_bk"]
    rows = df.select("*", *bucket_cols)
    sizes = rows.groupBy(*keys, *bnames).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(*[F.col(b).asc_nulls_last() for b in bnames]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = Window.partitionBy(*keys, *bnames).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    numbered = rows.withColumn("_local", F.row_number().over(local))
    o = offsets.select(*[F.col(c).alias("_o_" + c) for c in keys + bnames], "_off")
    cond = reduce(lambda a, b: a & b,
                  [numbered[c].eqNullSafe(o["_o_" + c]) for c in keys + bnames])
    joined = numbered.join(o, cond, "inner")
    return joined.withColumn(name, (F.col("_off") + F.col("_local")).cast("int")) \
        .drop(*bnames, "_local", "_off", *["_o_" + c for c in keys + bnames])


def align_occurrences(source: DataFrame, target: DataFrame, keys: list[str],
                      occurrence: str = "occurrence") -> DataFrame:
    """Full outer join on (keys, occurrence) with null-safe key parts.

    Keys come from the side present. Each (key, occurrence) is unique per
    side, so the join has no hot keys.
    """
    s = source.select(*[F.col(c).alias("_s_" + c) for c in source.columns])
    t = target.select(*[F.col(c).alias("_t_" + c) for c in target.columns])
    cond = reduce(lambda a, b: a & b,
                  [s["_s_" + k].eqNullSafe(t["_t_" + k]) for k in keys + [occurrence]])
    j = s.join(t, cond, "full_outer")
    present = F.col("_s_" + occurrence).isNotNull()
    key_cols = [F.when(present, F.col("_s_" + k)).otherwise(F.col("_t_" + k)).alias(k)
                for k in keys + [occurrence]]
    rest_s = [F.col("_s_" + c).alias("s_" + c) for c in source.columns if c not in keys + [occurrence]]
    rest_t = [F.col("_t_" + c).alias("t_" + c) for c in target.columns if c not in keys + [occurrence]]
    return j.select(*key_cols, *rest_s, *rest_t,
                    present.alias("_in_s"), F.col("_t_" + occurrence).isNotNull().alias("_in_t"))
