"""Deduction audit: which deductions differ between the two systems, and how.

Source deduction lines are mapped to target deduction names through the
crosswalk, valued (amount, or percent when the amount is zero), summed per
employee, item, code and description, and aligned full outer with the target
deductions summed per employee and item. Every pair gets a status; the matrix
and totals summarize them.

Plan shape: the crosswalk is broadcast (checked size); both ledgers are
summed with partial aggregation before their shuffle; one full outer join on
(entity, item); one small window per employee over the joined groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C
from reconcilia.operators import ledger as L
from reconcilia.operators import status as S
from reconcilia.operators import summary
from reconcilia.plans.configuration import bind_roles
from reconcilia.sources.delimited import scan_delimited
from reconcilia.sources.tables import read_export, read_mapping, require_columns

DETAIL_COLUMNS = ["entity", "item", "source_item", "target_item", "source_code",
                  "source_amount", "target_amount", "status"]

SOURCE_REQUIRED = ["associate_id", "deduction_code", "deduction_amount"]
TARGET_REQUIRED = ["employee_id", "deduction_name", "amount"]


def ledger_entity(c) -> F.Column:
    """Deduction ledgers compare employee ids ignoring case."""
    return F.lower(C.clean_key(c))


# ---------------------------------------------------------------- building blocks

def valued_lines(src: DataFrame) -> DataFrame:
    """Each source line with its parsed amount, percent and effective value."""
    amount = C.money_or_zero("deduction_amount")
    percent = C.money_or_zero("deduction_pct") if "deduction_pct" in src.columns \
        else F.lit(0).cast(C.PARSE)
    return (src.withColumn("_amount", amount).withColumn("_percent", percent)
            .withColumn("_value", L.amount_or_percent(F.col("_amount"), F.col("_percent"))))


def mapped_lines(src: DataFrame, mapping: DataFrame) -> DataFrame:
    """Source lines that map through the crosswalk, with item and value."""
    if "deduction_description" not in src.columns:
        src = src.withColumn("deduction_description", F.lit(None).cast("string"))
    lines = valued_lines(src)
    return L.apply_crosswalk(lines, L.crosswalk_table(mapping), "deduction_description",
                             "deduction_code")


def source_groups(src: DataFrame, mapping: DataFrame, rollup: bool = False) -> DataFrame:
    """Summed source ledger: (entity, item, code, description, lines, total, ...).

    Without rollup a group is (entity, item, code, description); with rollup it
    is (entity, item) and the code and description shown come from the group.
    """
    lines = (mapped_lines(src, mapping)
             .withColumn("entity", ledger_entity("associate_id"))
             .filter(F.col("entity").isNotNull())
             .withColumn("item", F.lower("item"))
             .withColumn("code", C.strip("deduction_code"))
             .withColumn("description", F.coalesce(C.nonblank("deduction_description"), F.lit("")))
             .withColumn("shown", F.coalesce(C.nonblank("deduction_description"), F.col("code"))))
    if rollup:
        return (lines.groupBy("entity", "item")
                .agg(F.min("code").alias("code"),
                     F.min_by("shown", "row_no").alias("shown"),
                     F.count(F.lit(1)).alias("lines"),
                     F.sum("_value").alias("total")))
    return (lines.groupBy("entity", "item", "code", "description")
            .agg(F.min_by("shown", "row_no").alias("shown"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("_value").alias("total")))


def target_groups(tgt: DataFrame) -> DataFrame:
    """Summed target ledger: (entity, item, name, total)."""
    return (tgt.select(ledger_entity("employee_id").alias("entity"),
                       F.lower(C.strip("deduction_name")).alias("item"),
                       C.strip("deduction_name").alias("name"),
                       C.money_or_zero("amount").alias("amount"), "row_no")
            .filter(F.col("entity").isNotNull())
            .groupBy("entity", "item")
            .agg(F.min_by("name", "row_no").alias("name"), F.sum("amount").alias("total")))


def align(src_groups: DataFrame, tgt_groups: DataFrame) -> DataFrame:
    """Full outer join of the two summed ledgers on (entity, item)."""
    s = src_groups.select("entity", "item", F.col("code").alias("source_code"),
                          F.col("shown").alias("source_item"),
                          F.col("total").alias("source_amount"), F.lit(True).alias("_in_s"))
    t = tgt_groups.select("entity", "item", F.col("name").alias("target_item"),
                          F.col("total").alias("target_amount"), F.lit(True).alias("_in_t"))
    return s.join(t, ["entity", "item"], "full_outer")


def classify(joined: DataFrame) -> DataFrame:
    """Statuses and the report form of missing sides."""
    out = L.classify_ledger(joined, "entity")
    in_s, in_t = F.col("_in_s").isNotNull(), F.col("_in_t").isNotNull()
    zero = F.lit(0).cast(C.AMOUNT)
    return out.select(
        "entity", "item",
        F.when(in_s, F.col("source_item")).otherwise(F.lit(L.NOT_AVAILABLE)).alias("source_item"),
        F.when(in_t, F.col("target_item")).otherwise(F.lit(L.NOT_AVAILABLE)).alias("target_item"),
        F.when(in_s, F.col("source_code")).otherwise(F.lit("")).alias("source_code"),
        F.coalesce(F.col("source_amount").cast(C.AMOUNT), zero).alias("source_amount"),
        F.coalesce(F.col("target_amount").cast(C.AMOUNT), zero).alias("target_amount"),
        "status")


def audit_frames(src: DataFrame, tgt: DataFrame, mapping: DataFrame, rollup: bool = False) -> DataFrame:
    """The deduction audit detail from already loaded exports."""
    require_columns(src, SOURCE_REQUIRED, "source deductions")
    require_columns(tgt, TARGET_REQUIRED, "target deductions")
    require_columns(mapping, ["sheet", "row_no", "target_name", "source_name"], "crosswalk")
    if L.crosswalk_table(mapping).isEmpty():
        raise ValueError("crosswalk: no row names both a source and a target deduction")
    return classify(align(source_groups(src, mapping, rollup), target_groups(tgt)))


def audit_files(spark: SparkSession, source: str, target: str, mapping: DataFrame, rollup: bool = False) -> DataFrame:
    """The deduction audit of two delimited text exports. Their columns are found by
    their headers, so exports may name and order them in their own way."""
    src, tgt = (bind_roles(scan_delimited(spark, path), table, path)
                for path, table in ((source, "src_deductions"), (target, "tgt_deductions")))
    return audit_frames(src, tgt, mapping, rollup)


def _load(spark: SparkSession, tables: str):
    return (read_export(spark, tables, "src_deductions"), read_export(spark, tables, "tgt_deductions"),
            read_mapping(spark, tables))


# ---------------------------------------------------------------- queries

def deduction_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every (employee, item, source code, description) pair with a status."""
    return audit_frames(*_load(spark, tables))


def deduction_audit_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Deduction audit with all source codes of one item summed first."""
    return audit_frames(*_load(spark, tables), rollup=True)


def crosswalk_deduction_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Each mapped source line's target deduction name and how it matched."""
    src, _, mapping = _load(spark, tables)
    return mapped_lines(src, mapping).select("row_no", "item", "matched_by")


def deduction_amount_or_percent(spark: SparkSession, tables: str) -> DataFrame:
    """Each source line's parsed amount, percent and effective value."""
    src = read_export(spark, tables, "src_deductions")
    lines = valued_lines(src)
    return lines.select("row_no", F.col("_amount").cast(C.AMOUNT).alias("amount"),
                        F.col("_percent").cast(C.AMOUNT).alias("percent"),
                        F.col("_value").cast(C.AMOUNT).alias("value"),
                        ((F.col("_amount") == 0) & (F.col("_percent") != 0)).alias("used_percent"))


def sum_deduction_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Mapped source lines summed per employee, item, code and description."""
    src, _, mapping = _load(spark, tables)
    g = source_groups(src, mapping)
    return g.select("entity", "item", "code", "description", F.col("lines").cast("bigint"),
                    F.col("total").cast(C.AMOUNT).alias("total"))


def mark_deduction_entity_presence(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each employee has mapped source lines and target rows at all."""
    src, tgt, mapping = _load(spark, tables)
    s = (mapped_lines(src, mapping).select(ledger_entity("associate_id").alias("entity"))
         .withColumn("s", F.lit(True)).withColumn("t", F.lit(False)))
    t = (tgt.select(ledger_entity("employee_id").alias("entity"))
         .withColumn("s", F.lit(False)).withColumn("t", F.lit(True)))
    return (s.unionByName(t).filter(F.col("entity").isNotNull())
            .groupBy("entity").agg(F.bool_or("s").alias("in_source"), F.bool_or("t").alias("in_target")))


def align_deduction_ledgers(spark: SparkSession, tables: str) -> DataFrame:
    """The joined ledger pairs before classification."""
    src, tgt, mapping = _load(spark, tables)
    j = align(source_groups(src, mapping), target_groups(tgt))
    return j.select("entity", "item", "source_code", "source_item", "target_item",
                    F.col("source_amount").cast(C.AMOUNT), F.col("target_amount").cast(C.AMOUNT))


def deduction_status_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Per item: a zero-filled count per status and the total."""
    return summary.status_matrix(deduction_audit(spark, tables), "item", S.LEDGER_STATUSES)


def deduction_status_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Seven rows: the total and one count per status."""
    return summary.status_totals(deduction_audit(spark, tables), S.LEDGER_STATUSES)


def deduction_exceptions(spark: SparkSession, tables: str) -> DataFrame:
    """Only the audit rows that need attention (status other than MATCH)."""
    return deduction_audit(spark, tables).filter(F.col("status") != S.MATCH)


def preview_deduction_report(spark: SparkSession, tables: str, n: int = 50) -> DataFrame:
    """The first ``n`` rows of the report in canonical order, ranked 1..n.

    ``orderBy().limit()`` plans as a top-k: each task keeps its best ``n`` rows
    and only those reach the final merge.
    """
    keys = [F.col(c).asc_nulls_first() for c in ["entity", "item", "source_code", "source_item"]]
    top = deduction_audit(spark, tables).orderBy(*keys).limit(n)
    from pyspark.sql import Window
    w = Window.orderBy(*keys)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *DETAIL_COLUMNS)


def deduction_variance_by_item(spark: SparkSession, tables: str) -> DataFrame:
    """Money at stake per item: compared pairs, totals and missing amounts."""
    d = deduction_audit(spark, tables)
    st = F.col("status")
    compared = st.isin(S.MATCH, S.MISMATCH)
    zero = F.lit(0).cast(C.AMOUNT)

    def total(cond, c):
        return F.coalesce(F.sum(F.when(cond, F.col(c))), zero).cast(C.AMOUNT)

    agg = d.groupBy("item").agg(
        F.count_if(compared).cast("bigint").alias("compared"),
        F.count_if(st == S.MISMATCH).cast("bigint").alias("mismatched"),
        total(compared, "source_amount").alias("source_total"),
        total(compared, "target_amount").alias("target_total"),
        total(st.isin(S.VALUE_MISSING_TARGET, S.ENTITY_MISSING_TARGET), "source_amount")
        .alias("missing_target_total"),
        total(st.isin(S.VALUE_MISSING_SOURCE, S.ENTITY_MISSING_SOURCE), "target_amount")
        .alias("missing_source_total"))
    return agg.select("item", "compared", "mismatched", "source_total", "target_total",
                      (F.col("source_total") - F.col("target_total")).cast(C.AMOUNT).alias("net_difference"),
                      "missing_target_total", "missing_source_total")


def approx_deduction_difference_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median and 90th percentile of |source - target| per item, approximately.

    ``percentile_approx`` merges fixed-size quantile summaries (partial
    aggregation), so a hot item costs no more memory than a cold one; with the
    default accuracy the rank error is far below 1% and small groups are exact.
    """
    d = (deduction_audit(spark, tables).filter(F.col("status").isin(S.MATCH, S.MISMATCH))
         .select("item", F.abs(F.col("source_amount") - F.col("target_amount")).cast("double").alias("d")))
    q = F.percentile_approx("d", [0.5, 0.9], 10000)
    return (d.groupBy("item").agg(F.count(F.lit(1)).cast("bigint").alias("pairs"), q.alias("q"))
            .select("item", "pairs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def unmapped_deduction_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Source deductions that the crosswalk lacks and the audit therefore drops.

    One row per code and description, with the lines, employees and money involved,
    and the target deduction they probably belong to: the one that most of these
    employees have in the target for the same amount without a source counterpart.
    """
    src, tgt, mapping = _load(spark, tables)
    return unmapped_groups(src, mapping, audit_frames(src, tgt, mapping))


def unmapped_groups(src: DataFrame, mapping: DataFrame, audit: DataFrame) -> DataFrame:
    """See :func:`unmapped_deduction_codes`; ``audit`` is the deduction audit's detail."""
    written = lambda c: F.coalesce(F.lower(C.nonblank(c)), F.lit(""))
    lines = L.apply_crosswalk(valued_lines(src), L.crosswalk_table(mapping), "deduction_description", "deduction_code", mapped=False)
    lines = lines.select(C.clean_key("associate_id").alias("entity"), written("deduction_code").alias("code"),
                         written("deduction_description").alias("description"), "_value").filter(F.col("entity").isNotNull())
    group = ["code", "description"]
    owed = lines.groupBy(*group, "entity").agg(F.count("*").alias("lines"), F.sum("_value").alias("total"))
    groups = owed.groupBy(*group).agg(F.sum("lines").alias("lines"), F.count("*").alias("employees"), F.sum("total").cast(C.AMOUNT).alias("total"))

    # Amounts less than a cent apart lie in the same or in neighbouring cents.
    cent = lambda c: F.floor(F.col(c) * 100)
    extra = (audit.filter(F.col("status").isin(S.VALUE_MISSING_SOURCE, S.ENTITY_MISSING_SOURCE) & (F.col("target_amount") != 0) & (F.col("item") != ""))
             .select(F.col("entity").alias("_entity"), "item", "target_amount", F.explode(F.array(*[cent("target_amount") + i for i in (-1, 0, 1)])).alias("_cent")))
    near = (F.lower("entity") == F.col("_entity")) & (cent("total") == F.col("_cent")) & (F.abs(F.col("total") - F.col("target_amount")) < F.lit(0.01).cast(C.AMOUNT))
    votes = owed.join(extra, near).groupBy(*group, "item").agg(F.count_distinct("entity").alias("supporters"))
    best = votes.groupBy(*group).agg(F.min(F.struct((-F.col("supporters")).alias("votes"), "item")).alias("best"))
    return groups.join(best, group, "left").select(
        *group, "lines", "employees", "total", F.col("best.item").alias("suggested_item"),
        F.coalesce(-F.col("best.votes"), F.lit(0)).cast("bigint").alias("supporters"))
