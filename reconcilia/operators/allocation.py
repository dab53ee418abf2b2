"""Direct-deposit allocation rules: how each account's share of a paycheck is
derived on the source side and inferred on the target side.

Per-employee facts (sums of partial percents, row counts) are computed with
one aggregation and joined back, rather than with a window per employee, so
an employee with an unusual number of rows does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C
from reconcilia.operators.occurrence import ordinal

def _hundred():
    return F.lit(100).cast(C.RATE)
# Order in which the target system expects account categories.
CATEGORY_RANK = {"partial_amt": 1, "partial_pct": 2, "full": 3, "other": 4}


def deposit_category(deposit_type) -> F.Column:
    t = F.lower(C.strip(deposit_type))
    return (F.when(t.contains("partial") & t.contains("%"), F.lit("partial_pct"))
            .when(t.contains("partial"), F.lit("partial_amt"))
            .when(t.contains("full"), F.lit("full"))
            .otherwise(F.lit("other")))


def derive_split(deposits: DataFrame) -> DataFrame:
    """Source accounts with category, distribution, percent, amount, method.

    Partial-percent accounts keep their percent; partial-amount accounts their
    amount; every full account gets the remainder ``max(0, 100 - P)`` where P
    sums the employee's partial percents (100 when there are none); other
    accounts use their percent when present, else their amount.
    """
    rows = deposits.withColumn("category", deposit_category(F.col("deposit_type"))) \
        .withColumn("_pct", C.clean_percent("deposit_percent")) \
        .withColumn("_amt", C.clean_number("deposit_amount"))
    per = rows.groupBy("entity").agg(
        F.sum(F.when(F.col("category") == "partial_pct", F.col("_pct"))).alias("_p"),
        F.bool_or(F.col("category") == "partial_pct").alias("_has_pct"))
    j = rows.join(per, "entity", "left")
    cat = F.col("category")
    remainder = F.when(F.col("_has_pct"), F.greatest(F.lit(0).cast(C.RATE),
                                                     _hundred() - F.coalesce(F.col("_p"), F.lit(0))))\
        .otherwise(_hundred())
    other_pct = ~C.is_blank("deposit_percent")
    other_amt = C.is_blank("deposit_percent") & ~C.is_blank("deposit_amount")
    distribution = (F.when(cat.isin("partial_pct", "full"), F.lit("percentage"))
                    .when(cat == "partial_amt", F.lit("amount"))
                    .when(other_pct, F.lit("percentage"))
                    .when(other_amt, F.lit("amount")))
    percent = (F.when(cat == "partial_pct", F.col("_pct"))
               .when(cat == "full", remainder)
               .when((cat == "other") & other_pct, F.col("_pct")))
    amount = (F.when(cat == "partial_amt", F.col("_amt"))
              .when((cat == "other") & other_amt, F.col("_amt")))
    return j.withColumn("distribution", distribution) \
        .withColumn("percent", percent.cast(C.AMOUNT)) \
        .withColumn("amount", amount.cast(C.AMOUNT)) \
        .withColumn("method", F.lit("Direct Deposit")) \
        .drop("_p", "_has_pct", "_pct", "_amt")


def rank_priority(split: DataFrame) -> DataFrame:
    """Priority 1..n per employee: by category rank, then the old priority as a
    number (blank or text last), then row order."""
    rank = F.create_map(*[x for k, v in CATEGORY_RANK.items() for x in (F.lit(k), F.lit(v))])
    old = C.clean_number("priority_no")
    rows = split.withColumn("_cat_rank", F.try_element_at(rank, F.col("category"))) \
        .withColumn("_old", F.when(old.isNotNull(), old)) \
        .withColumn("_old_missing", old.isNull())
    ranked = ordinal(rows, ["entity"], ["_cat_rank", "_old_missing", "_old", "row_no"], name="priority")
    return ranked.drop("_cat_rank", "_old", "_old_missing")


def _lacks_value(amount, percent) -> F.Column:
    def empty(c):
        return C.is_blank(c) | C.strip(c).isin("$", "%")
    return empty(amount) & empty(percent)


def infer_remainder(payments: DataFrame) -> DataFrame:
    """Target accounts with distribution, percent, amount and ``inferred``.

    When an employee has two or more accounts and exactly one has neither an
    amount nor a percent, that one receives the remainder: ``Percentage`` with
    ``max(0, 100 - S)``, where S sums the other accounts' percents (100 when
    S <= 0).
    """
    rows = payments.withColumn("_lacks", _lacks_value(F.col("paycheck_amount"), F.col("paycheck_percentage"))) \
        .withColumn("_pct", C.clean_percent("paycheck_percentage"))
    per = rows.groupBy("entity").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_lacks")).alias("_k"),
        F.sum(F.when(~F.col("_lacks"), F.col("_pct"))).alias("_s"))
    j = rows.join(per, "entity", "left")
    inferred = (F.col("_n") >= 2) & (F.col("_k") == 1) & F.col("_lacks")
    s = F.coalesce(F.col("_s"), F.lit(0))
    fill = F.when(s <= 0, _hundred()).otherwise(F.greatest(F.lit(0).cast(C.RATE), _hundred() - s))
    return j.withColumn("inferred", inferred) \
        .withColumn("distribution", F.when(inferred, F.lit("Percentage")).otherwise(C.strip("paycheck_distribution"))) \
        .withColumn("percent", F.when(inferred, fill).otherwise(F.col("_pct")).cast(C.AMOUNT)) \
        .withColumn("amount", C.clean_number("paycheck_amount").cast(C.AMOUNT)) \
        .drop("_lacks", "_pct", "_n", "_k", "_s")


def default_priority(payments: DataFrame) -> DataFrame:
    """An employee's only account gets priority ``1`` when its priority is blank."""
    per = payments.groupBy("entity").agg(F.count(F.lit(1)).alias("_n"))
    j = payments.join(per, "entity", "left")
    blank = C.is_blank("priority")
    defaulted = (F.col("_n") == 1) & blank
    return j.withColumn("defaulted", defaulted) \
        .withColumn("priority_clean", F.when(defaulted, F.lit("1")).when(~blank, C.strip("priority"))) \
        .drop("_n")
