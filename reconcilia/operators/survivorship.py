"""Survivorship: choosing one record per employee.

Every rule here is an aggregation (``min`` over a struct whose fields are the
sort keys), never a window: aggregation combines partially on the map side, so
an employee with a huge number of rows costs one small state per task instead
of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C


def first_per_key(df: DataFrame, key: str, order: str = "row_no", last: bool = False,
                  carry: bool = True) -> DataFrame:
    """One row per key: the lowest (or highest) ``order`` row, with ``rows``
    counting all rows of the key. Rows with a null key are dropped."""
    pick = F.max if last else F.min
    cols = [c for c in df.columns if c not in (key, order)]
    payload = F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols]) if carry \
        else F.struct(F.col(order).alias("_o"))
    agg = (df.filter(F.col(key).isNotNull()).groupBy(key)
           .agg(pick(payload).alias("_p"), F.count(F.lit(1)).cast("bigint").alias("rows")))
    out = agg.select(key, F.col("_p._o").alias(order), "rows",
                     *([F.col(f"_p.{c}").alias(c) for c in cols] if carry else []))
    return out


def first_nonblank(df: DataFrame, key: str, columns: dict[str, str], order: str = "row_no") -> DataFrame:
    """Per key, for each output name -> column: the trimmed value of the
    lowest-order row whose value is not blank."""
    aggs = [F.min_by(C.nonblank(c), F.when(~C.is_blank(c), F.col(order))).alias(name)
            for name, c in columns.items()]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def best_position(positions: DataFrame, key: str = "entity", carry: list[str] | None = None,
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """Each employee's best position record.

    Tier 1 is status ``active``, tier 2 ``terminated``, tier 3 anything else;
    only the best tier present competes. Active rows prefer a work location,
    then a license, then the latest start date. Terminated rows prefer a
    license, then the latest termination date, or the latest start date when
    the employee's terminated rows mix blank and filled termination dates.
    Others prefer a license, then the latest start date. Unparseable dates rank
    last; remaining ties go to the lowest row number.

    One aggregation computes the winner of every tier and both terminated
    variants at once; the choice among them is a projection.
    """
    status = F.lower(C.strip("position_status"))
    tier = F.when(status == "active", 1).when(status == "terminated", 2).otherwise(3)
    start = C.parse_date("position_start_date")
    term = C.parse_date("termination_date")
    has_loc = ~C.is_blank("work_location_description")
    has_lic = ~C.is_blank("license_certification_id")
    carried = carry or []

    def latest(d: Column) -> list[Column]:
        return [F.when(d.isNull(), 1).otherwise(0).alias("dn"),
                F.coalesce(-F.datediff(d, F.lit("1970-01-01").cast("date")), F.lit(0)).alias("dk")]

    def cand(t: int, loc: Column, d: Column) -> Column:
        payload = F.struct(loc.alias("a"), F.col("_lic").alias("b"), *latest(d),
                           F.col("row_no").alias("row_no"), *[F.col(c).alias(c) for c in carried])
        return F.min(F.when(F.col("_tier") == t, payload))

    rows = (positions.withColumn("_tier", tier)
            .withColumn("_loc", F.when(has_loc, 0).otherwise(1))
            .withColumn("_lic", F.when(has_lic, 0).otherwise(1))
            .withColumn("_start", start).withColumn("_term", term)
            .withColumn("_term_blank", C.is_blank("termination_date")))
    zero = F.lit(0)
    agg = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.min("_tier").alias("tier"),
        cand(1, F.col("_loc"), F.col("_start")).alias("c1"),
        cand(2, zero, F.col("_term")).alias("c2t"),
        cand(2, zero, F.col("_start")).alias("c2s"),
        cand(3, zero, F.col("_start")).alias("c3"),
        F.bool_or((F.col("_tier") == 2) & F.col("_term_blank")).alias("_t_blank"),
        F.bool_or((F.col("_tier") == 2) & ~F.col("_term_blank")).alias("_t_filled"),
        *[agg.alias(name) for name, agg in (extra or {}).items()])
    mixed = F.col("_t_blank") & F.col("_t_filled")
    chosen = (F.when(F.col("tier") == 1, F.col("c1"))
              .when((F.col("tier") == 2) & mixed, F.col("c2s"))
              .when(F.col("tier") == 2, F.col("c2t"))
              .otherwise(F.col("c3")))
    names = list((extra or {}).keys())
    return agg.select(key, F.col("tier").cast("int").alias("tier"), chosen.alias("_w"), *names) \
        .select(key, F.col("_w.row_no").alias("row_no"), "tier",
                *[F.col(f"_w.{c}").alias(c) for c in carried], *names)
