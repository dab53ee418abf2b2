"""How each audit's comparison profile judges the mapped fields.

A profile chooses a rule kind by words in the target field's name: dates are
compared as dates, phone numbers by their digits, and so on. Words can mislead
(``Eligible for Rehire`` contains ``hire`` and is read as a date), so each profile
takes overrides that name the rule kind of single fields.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.operators import status as S
from reconcilia.plans import census, payment

# Profiles, the comparisons that apply them, and what tells apart records of one employee.
PROFILES = {
    "census_ranked": (census.ranked_comparison, []),
    "census_first": (census.first_comparison, []),
    "payment": (payment.payment_comparison, ["record_key", "occurrence"]),
    "contact": (payment.contact_comparison, ["record_name", "record_phone", "record_relationship", "occurrence"]),
}


def compare_by_profile(spark: SparkSession, tables: str, overrides: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Every mapped field of records that both sides have, under all four profiles:
    the rule kind, both raw values, both normal forms (empty: no value) and whether
    the audit takes them as equal. ``overrides`` maps a profile to the rule kinds of
    single fields."""
    unknown = set(overrides or {}) - set(PROFILES)
    if unknown:
        raise ValueError(f"no such profile: {', '.join(sorted(unknown))}")
    frames = []
    for name, (compare, record) in PROFILES.items():
        cells = compare(spark, tables, (overrides or {}).get(name))
        # These flags are known before any value is parsed; the status is not.
        for present in {"in_s", "in_t", "s_col", "t_col"} & set(cells.columns):
            cells = cells.where(present)
        frames.append(cells.select(
            F.lit(name).alias("profile"), "entity", F.concat_ws("|", *[F.col(c).cast("string") for c in record]).alias("record"),
            "field", F.col("kind").alias("rule"), "source_value", "target_value", F.col("_sn").alias("source_norm"),
            F.col("_tn").alias("target_norm"), (F.col("status") == S.MATCH).alias("same")))
    return reduce(DataFrame.unionByName, frames)
