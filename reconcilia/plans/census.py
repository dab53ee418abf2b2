"""Census audits: compare each employee's demographic, job and pay fields.

Two survivorship profiles exist. The *ranked* audit picks each employee's
best source position (status tier, location, license, dates) and compares
with rule-specific normal forms; the *first* audit takes the first record per
employee on both sides and a second rule profile.

Plan shape: each side is reduced to one row per employee by one aggregation
(survivor row plus first non-blank context values, all partial-aggregated);
the two are joined full outer on the employee (one row per key per side, so
no skew); the join's wide rows are expanded to one row per employee and field
with ``inline`` only after the join, so the shuffle moves employees, not
employees x fields. Field rules are chosen on the driver from the mapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C
from reconcilia.operators import mapping as M
from reconcilia.operators import rules as R
from reconcilia.operators import status as S
from reconcilia.operators import summary
from reconcilia.operators.survivorship import best_position, first_nonblank, first_per_key
from reconcilia.plans.cleansing import LEAKED_STATUS_WORDS
from reconcilia.sources.tables import read_export, read_headers, read_mapping, require_columns

SRC, TGT = "src_positions", "tgt_census"


def _inputs(spark: SparkSession, tables: str):
    pos = read_export(spark, tables, SRC).withColumn("entity", C.clean_key("associate_id"))
    cen = read_export(spark, tables, TGT).withColumn("entity", C.clean_key("employee_id"))
    return pos, cen


def _prefixed(df: DataFrame, prefix: str, keep=("entity",)) -> DataFrame:
    """Pack one side's carried columns into a single struct named by ``prefix``
    (its fields are reached as ``s_.<column>``), keeping the join narrow."""
    packed = F.struct(*[F.col(c) for c in df.columns if c not in keep]).alias(prefix)
    return df.select(*[F.col(c) for c in keep if c in df.columns], packed)


# ---------------------------------------------------------------- survivorship queries

def best_position_record(spark: SparkSession, tables: str) -> DataFrame:
    """Each employee's best source position: chosen row and its status tier."""
    pos, _ = _inputs(spark, tables)
    return best_position(pos)


def dedupe_target_census(spark: SparkSession, tables: str) -> DataFrame:
    """One target census row per employee: the first in export order."""
    _, cen = _inputs(spark, tables)
    return first_per_key(cen.select("entity", "row_no"), "entity", carry=False) \
        .select("entity", "row_no", "rows")


def align_census_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Full outer alignment of employees by cleaned id with row counts."""
    pos, cen = _inputs(spark, tables)
    s = pos.groupBy("entity").agg(F.count(F.lit(1)).alias("source_rows"))
    t = cen.groupBy("entity").agg(F.count(F.lit(1)).alias("target_rows"))
    s, t = s.filter(F.col("entity").isNotNull()), t.filter(F.col("entity").isNotNull())
    j = s.join(t, "entity", "full_outer")
    return j.select("entity", F.col("source_rows").isNotNull().alias("in_source"),
                    F.col("target_rows").isNotNull().alias("in_target"),
                    F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
                    F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"))


CONTEXT_TARGET = {"ctx_t_status": "employment_status", "ctx_t_pay_type": "pay_type"}
CONTEXT_SOURCE = {"ctx_s_status": "position_status", "ctx_s_pay_type": "regular_pay_rate_description"}


def attach_census_context(spark: SparkSession, tables: str) -> DataFrame:
    """Employment status and pay type per employee under both preference orders."""
    pos, cen = _inputs(spark, tables)
    s = first_nonblank(pos, "entity", CONTEXT_SOURCE)
    t = first_nonblank(cen, "entity", CONTEXT_TARGET)
    j = s.join(t, "entity", "full_outer")
    return j.select("entity", F.coalesce("ctx_t_status", "ctx_s_status").alias("status_first"),
                    F.coalesce("ctx_t_pay_type", "ctx_s_pay_type").alias("pay_type_first"),
                    F.col("ctx_t_status").alias("status_ranked"),
                    F.coalesce("ctx_s_pay_type", "ctx_t_pay_type").alias("pay_type_ranked"))


# ---------------------------------------------------------------- aligned sides

def _ctx_aggs(columns: dict[str, str]) -> list[Column]:
    return [F.min_by(C.nonblank(c), F.when(~C.is_blank(c), F.col("row_no"))).alias(name)
            for name, c in columns.items()]


def ranked_sides(pos: DataFrame, cen: DataFrame, s_cols: list[str], t_cols: list[str]) -> DataFrame:
    """Best source position and first target row per employee, full outer
    joined, with the context values of both sides."""
    ctx = dict(zip(CONTEXT_SOURCE, _ctx_aggs(CONTEXT_SOURCE)))
    s = best_position(pos, carry=s_cols, extra=ctx)
    s = _prefixed(s, "s_", keep=("entity", "ctx_s_status", "ctx_s_pay_type"))
    t = _first_with_context(cen, t_cols, CONTEXT_TARGET)
    t = _prefixed(t, "t_", keep=("entity", "ctx_t_status", "ctx_t_pay_type"))
    return s.withColumn("_in_s", F.lit(True)).join(t.withColumn("_in_t", F.lit(True)), "entity", "full_outer")


def _first_with_context(df: DataFrame, cols: list[str], ctx: dict[str, str]) -> DataFrame:
    """First row per employee (carrying ``cols``) plus first non-blank context
    values, in one aggregation."""
    payload = F.struct(F.col("row_no").alias("_o"), *[F.col(c).alias(c) for c in cols])
    agg = (df.filter(F.col("entity").isNotNull()).groupBy("entity")
           .agg(F.min(payload).alias("_p"), *_ctx_aggs(ctx)))
    return agg.select("entity", F.col("_p._o").alias("row_no"),
                      *[F.col(f"_p.{c}").alias(c) for c in cols], *ctx.keys())


def first_sides(pos: DataFrame, cen: DataFrame, s_cols: list[str], t_cols: list[str]) -> DataFrame:
    s = _prefixed(_first_with_context(pos, s_cols, CONTEXT_SOURCE), "s_",
                  keep=("entity", "ctx_s_status", "ctx_s_pay_type"))
    t = _prefixed(_first_with_context(cen, t_cols, CONTEXT_TARGET), "t_",
                  keep=("entity", "ctx_t_status", "ctx_t_pay_type"))
    return s.withColumn("_in_s", F.lit(True)).join(t.withColumn("_in_t", F.lit(True)), "entity", "full_outer")


# ---------------------------------------------------------------- field binding

def ranked_fields(spark: SparkSession, tables: str) -> list[tuple[str, str | None, str | None]]:
    """(field, source column, target column) of the cleaned census mapping, in
    row order; a column is None when no header matches the mapped name."""
    mapping = read_mapping(spark, tables)
    headers = read_headers(spark, tables)
    if not M.key_row(mapping, "census").collect():
        raise ValueError("census mapping has no 'Employee ID' key row")
    s_lookup = M.header_lookup(headers, SRC)
    t_lookup = M.header_lookup(headers, TGT)
    rows = M.clean_mapping(mapping, ("census",)).collect()
    out = []
    for r in sorted(rows, key=lambda r: r["row_no"]):
        out.append((r["target_name"], s_lookup.get(M.normalize_name(r["source_name"])),
                    t_lookup.get(M.normalize_name(r["target_name"]))))
    return out


def resolved_fields(spark: SparkSession, tables: str, sheet: str, source_table: str,
                    target_table: str):
    """(field, resolved source column or None, target column or None, row_no)."""
    mapping = read_mapping(spark, tables)
    headers = read_headers(spark, tables)
    resolved = M.resolve_labels(M.clean_mapping(mapping, (sheet,)), headers, {sheet: source_table})
    t_lookup = M.header_lookup(headers, target_table)
    rows = resolved.collect()
    return [(r["target_name"], r["resolved_column"], t_lookup.get(M.normalize_name(r["target_name"])),
             r["row_no"]) for r in sorted(rows, key=lambda r: r["row_no"])]


def _val(prefix: str, column: str | None) -> Column:
    return F.col(prefix)[column] if column else F.lit(None).cast("string")


# ---------------------------------------------------------------- audits

def _field_cells(fields, extra=None) -> Column:
    """Expand the joined wide row to one struct per mapped field: name, rule
    kind, raw values and column presence."""
    cells = []
    for i, spec in enumerate(fields):
        field, scol, tcol = spec[:3]
        parts = [F.lit(field).alias("field"), F.lit(i).alias("field_no"),
                 _val("s_", scol).alias("source_value"), _val("t_", tcol).alias("target_value"),
                 F.lit(scol is not None).alias("s_col"), F.lit(tcol is not None).alias("t_col")]
        for name, fn in (extra or {}).items():
            parts.append(F.lit(fn(field)).alias(name))
        cells.append(F.struct(*parts))
    return F.inline(F.array(*cells))


def _scrubs_leaks(field: str) -> bool:
    f = field.lower()
    return not (f == "status" or "employment status" in f)


def ranked_comparison(spark: SparkSession, tables: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """Ranked-survivorship census comparison: one row per employee and mapped field,
    with its rule kind, both normal forms and a status. ``overrides`` names the rule
    kind of single fields outright.

    Stages: join the two survivor rows; expand to cells; prepare each side's
    value once; derive normal forms by rule kind; run the status chain.
    """
    fields = ranked_fields(spark, tables)
    pos, cen = _inputs(spark, tables)
    require_columns(pos, ["associate_id"], "source positions")
    require_columns(cen, ["employee_id"], "target census")
    s_cols = sorted({s for _, s, _ in fields if s})
    t_cols = sorted({t for _, _, t in fields if t})
    j = ranked_sides(pos, cen, s_cols, t_cols)
    extra = {"kind": R.chosen_kind(R.ranked_kind, R.RANKED_FORMS, overrides), "scrub": _scrubs_leaks,
             "is_status": lambda f: "employment status" in f.lower(),
             "is_reason": lambda f: "termination reason" in f.lower(),
             "waive_hourly": R.is_annual_salary_field, "waive_salaried": R.is_hourly_rate_field}
    cells = j.select("entity", F.col("ctx_t_status").alias("employment_status"),
                     F.coalesce("ctx_s_pay_type", "ctx_t_pay_type").alias("pay_type"),
                     F.col("_in_s").isNotNull().alias("in_s"), F.col("_in_t").isNotNull().alias("in_t"),
                     _field_cells(fields, extra))
    sv, tv = F.col("source_value"), F.col("target_value")
    t_clean = F.when(~F.col("scrub") | tv.isNull() | ~F.lower(C.strip(tv)).isin(LEAKED_STATUS_WORDS), tv)
    prepared = cells.select(
        "*", *R.prepare(sv, "s_"), *R.prepare(t_clean, "t_"),
        F.when(F.col("is_reason"), F.coalesce(C.fold_reason(sv), F.lit(""))).alias("_sr"),
        F.when(F.col("is_reason"), F.coalesce(C.fold_reason(t_clean), F.lit(""))).alias("_trr"),
        C.pay_type_bucket(F.col("pay_type")).alias("_bucket"))
    ps, pt = R.Prepared("s_"), R.Prepared("t_")
    kind = F.col("kind")
    staged = prepared.select(
        "*", F.coalesce(R.by_kind(kind, ps, R.RANKED_FORMS), F.lit("")).alias("_sn"),
        F.coalesce(R.by_kind(kind, pt, R.RANKED_FORMS), F.lit("")).alias("_tn"))
    sn, tn = F.col("_sn"), F.col("_tn")
    waived = ((F.col("waive_hourly") & (F.col("_bucket") == "hourly"))
              | (F.col("waive_salaried") & (F.col("_bucket") == "salaried")))
    status = (F.when(~F.col("in_s"), F.lit(S.ENTITY_MISSING_SOURCE))
              .when(~F.col("in_t"), F.lit(S.ENTITY_MISSING_TARGET))
              .when(~F.col("s_col"), F.lit(S.COLUMN_MISSING_SOURCE))
              .when(~F.col("t_col"), F.lit(S.COLUMN_MISSING_TARGET))
              .when(F.col("is_status") & ps.fold.isNotNull(), R.employment_status_status(ps.fold, pt.fold))
              .when(F.col("is_reason") & R.termination_ranked_match(F.col("_sr"), F.col("_trr")),
                    F.lit(S.MATCH))
              .when(sn == tn, F.lit(S.MATCH))
              .when(tn == "", F.when(F.coalesce(waived, F.lit(False)), F.lit(S.MATCH))
                    .otherwise(F.lit(S.VALUE_MISSING_TARGET)))
              .when(sn == "", F.lit(S.VALUE_MISSING_SOURCE))
              .otherwise(F.lit(S.MISMATCH)))
    return staged.withColumn("status", status)


def census_audit_ranked(spark: SparkSession, tables: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """The census audit with ranked survivorship."""
    return ranked_comparison(spark, tables, overrides).select(
        "entity", "employment_status", "pay_type", "field", "target_value", "source_value", "status")


def first_comparison(spark: SparkSession, tables: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """First-record census comparison with the second rule profile (expand, prepare,
    then one CASE per rule kind); columns and ``overrides`` as in the ranked one."""
    fields = [(f, s, t) for f, s, t, _ in resolved_fields(spark, tables, "census", SRC, TGT) if s]
    pos, cen = _inputs(spark, tables)
    require_columns(pos, ["associate_id"], "source positions")
    require_columns(cen, ["employee_id"], "target census")
    s_cols = sorted({s for _, s, _ in fields if s})
    t_cols = sorted({t for _, _, t in fields if t})
    j = first_sides(pos, cen, s_cols, t_cols)
    extra = {"kind": R.chosen_kind(R.first_kind, [*R.FIRST_FORMS, "reason", "numeric"], overrides),
             "waive_hourly": lambda f: "annual salary" in R._field_words(f),
             "waive_salaried": lambda f: (("hourly" in R._field_words(f) and "rate" in R._field_words(f))
                                          or R.is_weekly_hours_field(f))}
    cells = j.select("entity", F.coalesce("ctx_t_status", "ctx_s_status").alias("employment_status"),
                     C.pay_type_canonical(F.coalesce("ctx_t_pay_type", "ctx_s_pay_type")).alias("_canon"),
                     F.col("_in_s").isNotNull().alias("in_s"), F.col("_in_t").isNotNull().alias("in_t"),
                     _field_cells(fields, extra))
    sv, tv, kind = F.col("source_value"), F.col("target_value"), F.col("kind")
    prepared = cells.select("*", *R.prepare(sv, "s_"), *R.prepare(tv, "t_"))
    ps, pt = R.Prepared("s_"), R.Prepared("t_")
    staged = prepared.select(
        "*", F.coalesce(R.by_kind(kind, ps, R.FIRST_FORMS), F.lit("")).alias("_sn"),
        F.coalesce(R.by_kind(kind, pt, R.FIRST_FORMS), F.lit("")).alias("_tn"),
        F.when(kind == "numeric", R.prepared_strict_match(ps, pt)).alias("_num"),
        F.when(kind == "reason", F.coalesce(C.fold_reason(ps.raw), F.lit(""))).alias("_sr"),
        F.when(kind == "reason", F.coalesce(C.fold_reason(pt.raw), F.lit(""))).alias("_trr"))
    same = (F.when(kind == "reason", R.termination_first_match(F.col("_sr"), F.col("_trr")))
            .when(kind == "numeric", F.col("_num"))
            .otherwise(F.col("_sn") == F.col("_tn")))
    waived = ((F.col("waive_hourly") & (F.col("_canon") == "hourly"))
              | (F.col("waive_salaried") & (F.col("_canon") == "salaried")))
    status = (F.when(~F.col("in_s"), F.lit(S.ENTITY_MISSING_SOURCE))
              .when(~F.col("in_t"), F.lit(S.ENTITY_MISSING_TARGET))
              .when(~F.col("t_col"), F.lit(S.COLUMN_MISSING_TARGET))
              .when(F.coalesce(waived, F.lit(False)), F.lit(S.MATCH))
              .when(same, F.lit(S.MATCH))
              .when(pt.blank, F.lit(S.VALUE_MISSING_TARGET))
              .when(ps.blank, F.lit(S.VALUE_MISSING_SOURCE))
              .otherwise(F.lit(S.MISMATCH)))
    return staged.withColumn("status", status)


def census_audit_first(spark: SparkSession, tables: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """The census audit with first-record survivorship."""
    return first_comparison(spark, tables, overrides).select(
        "entity", "field", "employment_status", "target_value", "source_value", "status")


def census_field_matrix(detail: DataFrame) -> DataFrame:
    """Field x status counts of a census audit."""
    return summary.status_matrix(detail, "field", S.FIELD_STATUSES + S.EMPLOYMENT_STATUSES)


# ---------------------------------------------------------------- expansion and classification

def expand_census_fields(spark: SparkSession, tables: str) -> DataFrame:
    """One row per employee and mapped field with both raw values and flags."""
    fields = resolved_fields(spark, tables, "census", SRC, TGT)
    pos, cen = _inputs(spark, tables)
    s_cols = sorted({s for _, s, _, _ in fields if s})
    t_cols = sorted({t for _, _, t, _ in fields if t})
    j = first_sides(pos, cen, s_cols, t_cols)
    in_s, in_t = F.col("_in_s").isNotNull(), F.col("_in_t").isNotNull()
    cells = [F.struct(F.lit(f).alias("field"), _val("s_", s).alias("source_value"),
                      _val("t_", t).alias("target_value"), in_s.alias("in_source"),
                      in_t.alias("in_target"), F.lit(s is not None).alias("source_column_present"),
                      F.lit(t is not None).alias("target_column_present"))
             for f, s, t, _ in fields]
    return j.select("entity", F.inline(F.array(*cells)))


def classify_census_cells(spark: SparkSession, tables: str) -> DataFrame:
    """General status chain over expanded census cells, comparing folded text."""
    e = expand_census_fields(spark, tables)
    s = F.coalesce(C.fold("source_value"), F.lit(""))
    t = F.coalesce(C.fold("target_value"), F.lit(""))
    st = R.general_status(F.col("in_source"), F.col("in_target"), F.col("source_column_present"),
                          F.col("target_column_present"), s == t, source_blank=(s == ""),
                          target_blank=(t == ""))
    return e.select("entity", "field", "source_value", "target_value", st.alias("status"))


# ---------------------------------------------------------------- single-rule reports

def _both_first(spark: SparkSession, tables: str, s_cols: list[str], t_cols: list[str]) -> DataFrame:
    pos, cen = _inputs(spark, tables)
    return first_sides(pos, cen, s_cols, t_cols).filter(
        F.col("_in_s").isNotNull() & F.col("_in_t").isNotNull())


def compare_employment_status(spark: SparkSession, tables: str) -> DataFrame:
    """Employment status per employee with the active/leave/terminated rules."""
    pos, cen = _inputs(spark, tables)
    s = best_position(pos, carry=["position_status"]).select("entity", F.col("position_status").alias("sv"))
    t = _first_with_context(cen, ["employment_status"], {}).select(
        "entity", F.col("employment_status").alias("tv"))
    j = s.withColumn("_in_s", F.lit(True)).join(t.withColumn("_in_t", F.lit(True)), "entity", "full_outer")
    st = (F.when(F.col("_in_s").isNull(), F.lit(S.ENTITY_MISSING_SOURCE))
          .when(F.col("_in_t").isNull(), F.lit(S.ENTITY_MISSING_TARGET))
          .otherwise(R.employment_status_status(C.fold("sv"), C.fold("tv"))))
    return j.select("entity", F.col("sv").alias("source_value"), F.col("tv").alias("target_value"),
                    st.alias("status"))


def compare_termination_reason(spark: SparkSession, tables: str) -> DataFrame:
    """Whether termination reasons agree under both census audits' rules."""
    pos, cen = _inputs(spark, tables)
    s = best_position(pos, carry=["termination_reason_description"])
    t = _first_with_context(cen, ["termination_reason"], {})
    j = s.join(t, "entity", "inner").select(
        "entity", F.coalesce(C.fold_reason("termination_reason_description"), F.lit("")).alias("source_reason"),
        F.coalesce(C.fold_reason("termination_reason"), F.lit("")).alias("target_reason"))
    sr, tr = F.col("source_reason"), F.col("target_reason")
    return j.select("entity", "source_reason", "target_reason",
                    R.termination_ranked_match(sr, tr).alias("ranked_match"),
                    R.termination_first_match(sr, tr).alias("first_match"))


NUMERIC_FIELDS = [("annual_salary", "annual_salary"), ("hourly_pay_rate", "regular_pay_rate_amount"),
                  ("working_hours_per_week", "standard_hours")]


def compare_numeric_fuzzy(spark: SparkSession, tables: str) -> DataFrame:
    """Salary, rate and hours compared strictly and with a one-cent tolerance."""
    j = _both_first(spark, tables, [s for _, s in NUMERIC_FIELDS], [t for t, _ in NUMERIC_FIELDS])
    cells = []
    for t, s in NUMERIC_FIELDS:
        sv, tv = F.col("s_")[s], F.col("t_")[t]
        cells.append(F.struct(F.lit(t).alias("field"), C.clean_number(sv).alias("source_number"),
                              C.clean_number(tv).alias("target_number"),
                              R.numeric_match_strict(sv, tv).alias("match_strict"),
                              R.numeric_match_cent(sv, tv).alias("match_cent")))
    return j.select("entity", F.inline(F.array(*cells)))


WAIVER_FIELDS = [("annual_salary", "annual_salary"), ("Hourly Pay Rate", "hourly_pay_rate"),
                 ("Working Hours per Week", "working_hours_per_week")]


def waive_by_pay_type(spark: SparkSession, tables: str) -> DataFrame:
    """Pay fields waived per employee because they do not fit the pay type."""
    j = _both_first(spark, tables, [], [c for _, c in WAIVER_FIELDS])
    bucket = C.pay_type_bucket(F.coalesce("ctx_s_pay_type", "ctx_t_pay_type"))
    canonical = C.pay_type_canonical(F.coalesce("ctx_t_pay_type", "ctx_s_pay_type"))
    cells = [F.struct(F.lit(f).alias("field"),
                      R.waived_ranked(f, bucket, C.is_blank(F.col("t_")[c])).alias("waived_ranked"),
                      R.waived_first(f, canonical).alias("waived_first"))
             for f, c in WAIVER_FIELDS]
    return j.select("entity", F.inline(F.array(*cells)))


# ---------------------------------------------------------------- coverage

def census_coverage_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Nine metrics on how employee populations and mapped fields overlap."""
    n_fields = len(M.clean_mapping(read_mapping(spark, tables), ("census",)).collect())
    pos, cen = _inputs(spark, tables)
    rows = (pos.select("entity", F.lit(1).alias("s"), F.lit(0).alias("t"))
            .unionByName(cen.select("entity", F.lit(0).alias("s"), F.lit(1).alias("t"))))
    per = rows.groupBy("entity").agg(F.sum("s").alias("s"), F.sum("t").alias("t"))
    known = F.col("entity").isNotNull()
    both = F.count_if(known & (F.col("s") > 0) & (F.col("t") > 0))
    s_only = F.count_if(known & (F.col("s") > 0) & (F.col("t") == 0))
    t_only = F.count_if(known & (F.col("s") == 0) & (F.col("t") > 0))
    one = per.agg(
        F.count_if(known & (F.col("s") > 0)).cast("bigint").alias("source_entities"),
        F.count_if(known & (F.col("t") > 0)).cast("bigint").alias("target_entities"),
        both.cast("bigint").alias("both"), s_only.cast("bigint").alias("source_only"),
        t_only.cast("bigint").alias("target_only"),
        F.coalesce(F.sum(F.when(~known, F.col("s"))), F.lit(0)).cast("bigint").alias("source_blank_keys"),
        F.coalesce(F.sum(F.when(~known, F.col("t"))), F.lit(0)).cast("bigint").alias("target_blank_keys"),
        F.lit(n_fields).cast("bigint").alias("fields"),
        ((both + s_only + t_only) * F.lit(n_fields)).cast("bigint").alias("comparisons"))
    names = ["source_entities", "target_entities", "both", "source_only", "target_only",
             "source_blank_keys", "target_blank_keys", "fields", "comparisons"]
    return one.unpivot([], names, "metric", "value")
