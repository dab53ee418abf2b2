"""Tax withholding audits.

The target exports withholding as long (employee, field key, value) rows; the
source keeps one wide tax-setup row per employee. The long side is pivoted
with one conditional aggregation per listed key (partial aggregation, no
discovery job for pivot values), aligned with the source by employee, and
every mapped key is compared under a rule its name selects.

Two audits exist: the *exceptions* audit keeps every source row, canonicalizes
untyped values and lists only mismatches; the *typed* audit takes the last
source row per employee, the first target value per key, and compares each key
as amount, integer, boolean, filing status or string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C
from reconcilia.operators import mapping as M
from reconcilia.operators import status as S
from reconcilia.operators.survivorship import first_per_key
from reconcilia.plans.cleansing import (ACTIVE_EXCEPTIONS, canonical_from_parts, dollars_guess,
                                        withholding_number)
from reconcilia.sources.codes import codes_from_text
from reconcilia.sources.tables import read_export, read_headers, read_mapping

# Target withholding keys the pivots publish, federal then state.
WITHHOLDING_KEYS = [
    "FIT_FILING_STATUS", "FIT_ADDL_WITHHOLDING_PER_PAY_PERIOD", "FIT_EXEMPT", "FIT_MULTIPLE_JOBS",
    "FIT_DEPENDENTS_CREDIT", "FIT_OTHER_INCOME", "FIT_DEDUCTIONS", "FIT_TOTAL_ALLOWANCES",
    "SIT_FILING_STATUS", "SIT_ADDL_WITHHOLDING", "SIT_EXEMPT", "SIT_TOTAL_ALLOWANCES",
    "SIT_NON_RESIDENT_CERTIFICATE",
]

KEY, VALUE = "withholding_field_key", "withholding_field_value"


def _target(spark, tables) -> DataFrame:
    t = read_export(spark, tables, "tgt_withholding")
    return t.withColumn("entity", C.clean_key("employee_id")).filter(F.col("entity").isNotNull())


def _source(spark, tables) -> DataFrame:
    s = read_export(spark, tables, "src_tax_setup")
    return s.withColumn("entity", C.clean_key("associate_id")).filter(F.col("entity").isNotNull())


# ---------------------------------------------------------------- pivots

def pivot_last_nonblank(long: DataFrame, keys: list[str]) -> DataFrame:
    """One row per employee; per key the value of its highest-row_no non-blank
    entry, so a later blank never hides an earlier value."""
    nb = ~C.is_blank(VALUE)
    aggs = [F.max_by(F.col(VALUE), F.when((F.col(KEY) == k) & nb, F.col("row_no"))).alias(k) for k in keys]
    return long.groupBy("entity").agg(*aggs)


def pivot_first(long: DataFrame, keys: list[str]) -> DataFrame:
    """One row per employee; per key the value of its lowest-row_no entry as
    written (empty included), plus the names of the employee's first row."""
    aggs = [F.min_by(F.col(VALUE), F.when(F.col(KEY) == k, F.col("row_no"))).alias(k) for k in keys]
    return long.groupBy("entity").agg(
        *aggs, F.min_by("employee_first_name", "row_no").alias("first_name"),
        F.min_by("employee_last_name", "row_no").alias("last_name"))


def pivot_withholding_last_nonblank(spark: SparkSession, tables: str) -> DataFrame:
    return pivot_last_nonblank(_target(spark, tables), WITHHOLDING_KEYS)


def pivot_withholding_first(spark: SparkSession, tables: str) -> DataFrame:
    return pivot_first(_target(spark, tables), WITHHOLDING_KEYS)


# ---------------------------------------------------------------- alignment

def withholding_left_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Every source row with whether the target has the employee and how many
    distinct keys it holds."""
    per = _target(spark, tables).groupBy("entity").agg(F.count_distinct(KEY).alias("target_keys"))
    s = _source(spark, tables).select("row_no", "entity")
    j = s.join(per, "entity", "left")
    return j.select("row_no", "entity", F.col("target_keys").isNotNull().alias("target_present"),
                    F.coalesce("target_keys", F.lit(0)).cast("bigint").alias("target_keys"))


def withholding_missing_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Source employees with no target withholding row at all."""
    cols = ["employee_status", "state", "first_name", "last_name"]
    last = first_per_key(_source(spark, tables).select("entity", "row_no", *cols), "entity", last=True)
    present = _target(spark, tables).select("entity").distinct()
    return last.join(present, "entity", "left_anti").select("entity", *cols)


# ---------------------------------------------------------------- dictionaries

def filing_codes(mapping: DataFrame) -> DataFrame:
    """(code, label) from the filing-status dictionary text kept in the
    mapping sheets: the sheet's lines in row order, joined by newlines."""
    lines = mapping.filter((F.col("sheet") == "filing_code_text") & F.col("target_name").isNotNull())
    text = lines.agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("row_no", "target_name"))),
                                              lambda s: s["target_name"]), "\n").alias("text"))
    return codes_from_text(text, F.col("text"))


def extract_filing_codes(spark: SparkSession, tables: str) -> DataFrame:
    return filing_codes(read_mapping(spark, tables))


def decode_filing_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Target filing-status values decoded through the code dictionary."""
    t = read_export(spark, tables, "tgt_withholding")
    rows = t.filter(F.upper(F.col(KEY)).contains("FILING_STATUS") & ~C.is_blank(VALUE)) \
        .select("row_no", C.strip(VALUE).alias("code"))
    codes = filing_codes(read_mapping(spark, tables)).withColumnRenamed("code", "_c")
    j = rows.join(codes, F.col("code") == F.col("_c"), "left")
    return j.select("row_no", "code", "label", F.col("label").isNotNull().alias("known"),
                    F.coalesce("label", "code").alias("decoded"))


def withholding_mapping(mapping: DataFrame) -> DataFrame:
    return M.clean_mapping(mapping, ("withholding",))


def field_labels(mapping: DataFrame) -> DataFrame:
    """(scope, key, label, row_no) of the field-label sheet."""
    return mapping.filter(F.col("sheet") == "field_labels").select(
        F.upper(C.strip("scope")).alias("scope"), C.strip("target_name").alias("key"),
        F.col("source_name").alias("label"), "row_no")


def label_table(labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (scope, key) and per key (any scope): the lowest-row_no label."""
    by_scope = labels.groupBy("scope", "key").agg(F.min_by("label", "row_no").alias("label"))
    by_key = labels.groupBy("key").agg(F.min_by("label", "row_no").alias("any_label"))
    return by_scope, by_key


def _attach_labels(df: DataFrame, labels: DataFrame, state: Column, key: Column) -> DataFrame:
    """Add ``field_label``: the state's label, else FED's, else any scope's,
    else the key title-cased with spaces."""
    by_scope, by_key = label_table(labels)
    st = by_scope.select(F.col("scope").alias("_ss"), F.col("key").alias("_sk"), F.col("label").alias("_sl"))
    fed = by_scope.filter(F.col("scope") == "FED").select(F.col("key").alias("_fk"), F.col("label").alias("_fl"))
    anyl = by_key.select(F.col("key").alias("_ak"), F.col("any_label").alias("_al"))
    out = df.withColumn("_state", state).withColumn("_key", key)
    out = out.join(st, (F.col("_state") == F.col("_ss")) & (F.col("_key") == F.col("_sk")), "left")
    out = out.join(fed, F.col("_key") == F.col("_fk"), "left")
    out = out.join(anyl, F.col("_key") == F.col("_ak"), "left")
    title = F.initcap(F.regexp_replace(F.col("_key"), "_", " "))
    return out.withColumn("field_label", F.coalesce("_sl", "_fl", "_al", title)) \
        .drop("_state", "_key", "_ss", "_sk", "_sl", "_fk", "_fl", "_ak", "_al")


def label_withholding_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Display label of every mapped withholding key for each source state."""
    mapping = read_mapping(spark, tables)
    keys = sorted({r["target_name"] for r in withholding_mapping(mapping).collect()})
    states = (_source(spark, tables).select(F.upper(C.nonblank("state")).alias("state"))
              .filter(F.col("state").isNotNull()).distinct())
    grid = states.select("state", F.explode(F.array(*[F.lit(k) for k in keys])).alias("field_key"))
    out = _attach_labels(grid, field_labels(mapping), F.col("state"), F.col("field_key"))
    return out.select("state", "field_key", F.col("field_label").alias("label"))


# ---------------------------------------------------------------- mapped fields

def _bind_fields(spark: SparkSession, tables: str) -> list[tuple[str, str | None, str, int]]:
    """(key, source column or None, source label, row_no) of the cleaned
    withholding mapping."""
    mapping = read_mapping(spark, tables)
    lookup = M.header_lookup(read_headers(spark, tables), "src_tax_setup")
    rows = withholding_mapping(mapping).collect()
    return [(r["target_name"], lookup.get(M.normalize_name(r["source_name"])), r["source_name"], r["row_no"])
            for r in sorted(rows, key=lambda r: r["row_no"])]


def _present_keys(spark: SparkSession, tables: str, keys: list[str]) -> set[str]:
    """Which of ``keys`` occur in the target export (bounded by the mapping)."""
    t = read_export(spark, tables, "tgt_withholding")
    rows = t.filter(F.col(KEY).isin(keys)).select(KEY).distinct().collect()
    return {r[KEY] for r in rows}


def _source_last(spark, tables, columns: list[str]) -> DataFrame:
    cols = sorted(set(columns) | {"employee_status", "state", "first_name", "last_name"})
    return first_per_key(_source(spark, tables).select("entity", "row_no", *cols), "entity", last=True)


def compare_blank_as_default(spark: SparkSession, tables: str) -> DataFrame:
    """A blank side takes the other side's default value 0, 0.00 or No."""
    fields = _bind_fields(spark, tables)
    present = _present_keys(spark, tables, [k for k, _, _, _ in fields])
    fields = [(k, s) for k, s, _, _ in fields if s and k in present]
    src = _source_last(spark, tables, [s for _, s in fields])
    tgt = pivot_last_nonblank(_target(spark, tables), sorted({k for k, _ in fields}))
    j = src.select("entity", F.struct(*[F.col(s) for s in sorted({s for _, s in fields})]).alias("s")) \
        .join(tgt.select("entity", F.struct(*[F.col(k) for k in sorted({k for k, _ in fields})]).alias("t")),
              "entity", "inner")
    cells = F.array(*[F.struct(F.lit(k).alias("field_key"), F.lit(s).alias("source_column"),
                               C.nonblank(F.col("s")[s]).alias("sv"), C.nonblank(F.col("t")[k]).alias("tv"))
                      for k, s in fields])
    e = j.select("entity", F.inline(cells))
    defaults = ["0", "0.00", "No"]
    sv, tv = F.col("sv"), F.col("tv")
    return e.select("entity", "field_key", "source_column",
                    F.when(sv.isNull() & tv.isin(defaults), tv).otherwise(sv).alias("defaulted_source"),
                    F.when(tv.isNull() & sv.isin(defaults), sv).otherwise(tv).alias("defaulted_target"))


FILING_PAIRS = [("federal_filing_status", "FIT_FILING_STATUS"), ("state_filing_status", "SIT_FILING_STATUS")]


def _decoded(value: Column, codes: DataFrame, df: DataFrame, name: str) -> DataFrame:
    c = codes.select(F.col("code").alias(f"_c_{name}"), F.col("label").alias(f"_l_{name}"))
    return df.join(c, C.strip(value) == F.col(f"_c_{name}"), "left")


def compare_filing_status(spark: SparkSession, tables: str) -> DataFrame:
    """Source filing-status text against decoded target codes, allowing one to
    contain the other."""
    src = _source_last(spark, tables, [s for s, _ in FILING_PAIRS])
    tgt = pivot_last_nonblank(_target(spark, tables), [k for _, k in FILING_PAIRS])
    codes = filing_codes(read_mapping(spark, tables))
    j = src.join(tgt, "entity", "inner")
    for _, k in FILING_PAIRS:
        j = _decoded(F.col(k), codes, j, k)
    cells = []
    for s, k in FILING_PAIRS:
        decoded = F.coalesce(F.col(f"_l_{k}"), F.col(k))
        cells.append(F.struct(F.lit(k).alias("field_key"),
                              F.coalesce(C.strip_punctuation_ascii(C.nonblank(s)), F.lit("")).alias("source_norm"),
                              F.coalesce(C.strip_punctuation_ascii(C.nonblank(decoded)), F.lit("")).alias("target_norm")))
    e = j.select("entity", F.inline(F.array(*cells))).filter((F.col("source_norm") != "") | (F.col("target_norm") != ""))
    return e.select("entity", "field_key", "source_norm", "target_norm",
                    filing_match(F.col("source_norm"), F.col("target_norm")).alias("match"))


def filing_match(a: Column, b: Column) -> Column:
    """Both empty, or both non-empty and equal or one containing the other."""
    return ((a == "") & (b == "")) | ((a != "") & (b != "") & ((a == b) | a.contains(b) | b.contains(a)))


# ---------------------------------------------------------------- typed rules

# Key words that select a typed rule, tried in order after the filing status.
AMOUNT_WORDS = ["OTHER_INCOME", "ADDL", "WITHHOLDING", "CREDIT", "DEDUCTION", "OVERRIDE"]
BOOLEAN_WORDS = ["EXEMPT", "FLAG", "HIGHER", "RESIDENT", "CERTIFICATE", "MULTIPLE_JOBS"]
INTEGER_WORDS = ["ALLOWANCE", "NUMBER", "TOTAL", "COUNT"]


def typed_rule(key: str, source_label: str) -> str:
    """The typed rule of a withholding key."""
    k = key.upper()
    if k in ("FIT_FILING_STATUS", "SIT_FILING_STATUS"):
        return "filing_status"
    if "$" in (source_label or "") or any(w in k for w in AMOUNT_WORDS):
        return "amount"
    if any(w in k for w in BOOLEAN_WORDS):
        return "boolean"
    if any(w in k for w in INTEGER_WORDS):
        return "integer"
    return "string"


def _fmt2(d: Column) -> Column:
    return d.cast("decimal(38,2)").cast("string")


def parsed_value(value: Column) -> dict[str, Column]:
    """What the typed rules read from a value: whether it is blank, its boolean, its
    number and its plain text."""
    return {"blank": C.is_blank(value), "flag": C.parse_bool(value), "number": withholding_number(value),
            "text": F.coalesce(C.strip_punctuation_ascii(value), F.lit(""))}


def typed_compare(rule: str, s: Column, t: Column, label: Column) -> tuple[Column, Column, Column]:
    """(source_norm, target_norm, same) of two raw values under a typed rule; see
    :func:`compare_parsed`."""
    return compare_parsed(rule, parsed_value(s), parsed_value(t), label.isNotNull(), F.coalesce(C.strip_punctuation_ascii(label), F.lit("")))


def compare_parsed(rule: str, s: dict[str, Column], t: dict[str, Column], known: Column, label: Column) -> tuple[Column, Column, Column]:
    """(source_norm, target_norm, same) of two parsed values under a typed rule.
    ``label`` is the plain text of the decoded target filing label, ``known`` whether
    the code has one.

    Where a value that is not blank is no amount, integer or boolean although its
    rule asks for one, both values are compared as booleans if both are, else as
    numbers, else as text.
    """
    sn, tn, same = _compare_as(rule, s, t, known, label)
    if rule not in ("amount", "integer", "boolean"):
        return sn, tn, same
    read = "flag" if rule == "boolean" else "number"
    other_type = (~s["blank"] & s[read].isNull()) | (~t["blank"] & t[read].isNull())
    a, b = (F.when(s["flag"].isNotNull() & t["flag"].isNotNull(), v["flag"].cast("string"))
            .when(s["number"].isNotNull() & t["number"].isNotNull(), F.regexp_replace(v["number"].cast("string"), r"\.?0+$", ""))
            .otherwise(v["text"]) for v in (s, t))
    return (F.when(other_type, a).otherwise(sn), F.when(other_type, b).otherwise(tn),
            F.when(other_type, a == b).otherwise(same))


def _compare_as(rule: str, s: dict[str, Column], t: dict[str, Column], known: Column, label: Column) -> tuple[Column, Column, Column]:
    zero = F.lit(0).cast(C.RATE)
    if rule == "amount":
        a = F.coalesce(s["number"], zero)
        b = F.coalesce(t["number"], zero) / 100
        sn, tn = _fmt2(F.round(a, 2)), _fmt2(F.round(b, 2))
        return sn, tn, sn == tn
    if rule == "integer":
        a = F.coalesce(s["number"], zero).cast("long")
        b = F.coalesce(t["number"], zero).cast("long")
        return a.cast("string"), b.cast("string"), a == b
    if rule == "boolean":
        show = lambda x: F.when(x, F.lit("true")).when(~x, F.lit("false")).otherwise(F.lit(""))
        return show(s["flag"]), show(t["flag"]), s["flag"].eqNullSafe(t["flag"])
    if rule == "filing_status":
        return s["text"], label, (known | t["blank"]) & filing_match(s["text"], label)
    return s["text"], t["text"], s["text"] == t["text"]


def _typed_frame(spark: SparkSession, tables: str) -> DataFrame:
    """Typed withholding cells: one row per employee on either side and mapped
    key, with both raw values, normal forms, the rule and presence flags."""
    fields = _bind_fields(spark, tables)
    keys = sorted({k for k, _, _, _ in fields})
    present = _present_keys(spark, tables, keys)
    s_cols = sorted({s for _, s, _, _ in fields if s})
    src = _source_last(spark, tables, s_cols)
    tgt = pivot_first(_target(spark, tables), keys)
    codes = filing_codes(read_mapping(spark, tables))
    s = src.select("entity", F.struct(*[F.col(c) for c in s_cols + ["employee_status", "state"]]).alias("s"),
                   F.lit(True).alias("_in_s"))
    t = tgt.select("entity", F.struct(*[F.col(k) for k in keys]).alias("t"), F.lit(True).alias("_in_t"))
    j = s.join(t, "entity", "full_outer")
    cells = []
    for key, scol, label, row_no in fields:
        rule = typed_rule(key, label)
        sv = F.col("s")[scol] if scol else F.lit(None).cast("string")
        tv = F.col("t")[key]
        cells.append(F.struct(F.lit(key).alias("field"), F.lit(row_no).alias("map_row"),
                              F.lit(scol).cast("string").alias("source_column"), F.lit(rule).alias("rule"),
                              sv.alias("source_value"), tv.alias("target_value"),
                              F.lit(scol is not None).alias("s_col"), F.lit(key in present).alias("t_col")))
    e = j.select("entity", F.col("_in_s").isNotNull().alias("in_s"), F.col("_in_t").isNotNull().alias("in_t"),
                 F.col("s.employee_status").alias("employment_status"),
                 F.upper(C.strip(F.col("s.state"))).alias("state"), F.inline(F.array(*cells)))
    is_filing = F.col("rule") == "filing_status"
    e = e.join(codes.select(F.col("code").alias("_code"), F.col("label").alias("_label")),
               is_filing & (C.strip("target_value") == F.col("_code")), "left")
    # values are parsed once, in a step of their own, or the rules below would repeat it
    parsed = {side: parsed_value(F.col(value)) for side, value in (("_s", "source_value"), ("_t", "target_value"))}
    e = e.select("*", *[c.alias(f"{side}_{name}") for side, parts in parsed.items() for name, c in parts.items()],
                 F.coalesce(C.strip_punctuation_ascii("_label"), F.lit("")).alias("_label_text"))
    sv, tv = ({name: F.col(f"{side}_{name}") for name in parts} for side, parts in parsed.items())
    sn = tn = same = None
    for rule in ["amount", "integer", "boolean", "filing_status", "string"]:
        a, b, c = compare_parsed(rule, sv, tv, F.col("_label").isNotNull(), F.col("_label_text"))
        cond = F.col("rule") == rule
        sn = F.when(cond, a) if sn is None else sn.when(cond, a)
        tn = F.when(cond, b) if tn is None else tn.when(cond, b)
        same = F.when(cond, c) if same is None else same.when(cond, c)
    return e.select("*", sn.alias("_sn"), tn.alias("_tn"), same.alias("_same"), sv["blank"].alias("_sb"), tv["blank"].alias("_tb"))


def withholding_typed_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Typed withholding audit: every employee and mapped key with a status."""
    e = _typed_frame(spark, tables)
    has_values = F.col("in_s") & F.col("in_t") & F.col("s_col") & F.col("t_col")
    filing_blank_source = (F.col("rule") == "filing_status") & F.col("_sb") & ~F.col("_tb")
    status = (F.when(~F.col("in_s"), F.lit(S.ENTITY_MISSING_SOURCE))
              .when(~F.col("in_t"), F.lit(S.ENTITY_MISSING_TARGET))
              .when(~F.col("s_col"), F.lit(S.COLUMN_MISSING_SOURCE))
              .when(~F.col("t_col"), F.lit(S.COLUMN_MISSING_TARGET))
              .when(F.col("_same"), F.lit(S.MATCH))
              .when(filing_blank_source, F.lit(S.MISMATCH))
              .when(F.col("_tb") & ~F.col("_sb"), F.lit(S.VALUE_MISSING_TARGET))
              .when(F.col("_sb") & ~F.col("_tb"), F.lit(S.VALUE_MISSING_SOURCE))
              .otherwise(F.lit(S.MISMATCH)))
    labelled = _attach_labels(e, field_labels(read_mapping(spark, tables)), F.col("state"), F.col("field"))
    return labelled.select(
        "entity", "field", "field_label", "employment_status", "state", "source_column", "target_value",
        "source_value", F.when(has_values, F.col("_sn")).alias("source_norm"),
        F.when(has_values, F.col("_tn")).alias("target_norm"),
        F.when(has_values, F.col("rule")).alias("rule"), status.alias("status"))


def compare_typed_withholding(spark: SparkSession, tables: str) -> DataFrame:
    """The typed comparison of every mapped key for employees on both sides."""
    e = _typed_frame(spark, tables).filter(F.col("in_s") & F.col("in_t") & F.col("s_col") & F.col("t_col"))
    return e.select("entity", F.col("field").alias("field_key"), "source_column", "rule", "source_value",
                    "target_value", F.col("_sn").alias("source_norm"), F.col("_tn").alias("target_norm"),
                    F.col("_same").alias("same"))


# ---------------------------------------------------------------- exceptions audit

def _canonical_pair(key: Column, s: Column, t: Column, s_num: Column, t_num: Column) -> tuple[Column, Column]:
    """Untyped canonical forms of prepared values; numbers compare as numbers
    when both sides are numeric, and only the target is read as cents."""
    sc = canonical_from_parts(key, s, s_num, cents=False)
    tc = canonical_from_parts(key, t, t_num)
    both_num = s_num.isNotNull() & t_num.isNotNull()
    s_out = F.when(both_num, _plain(s_num)).otherwise(sc)
    t_out = F.when(both_num, _plain(dollars_guess(key, t_num))).otherwise(tc)
    return s_out, t_out


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, filtered after the projection
    that computes it. Generating the kept rows (a null array yields none)
    stops the optimizer from copying large normalization expressions into a
    filter pushed below that projection."""
    cols = df.columns
    return df.select(F.inline(F.when(condition, F.array(F.struct(*[F.col(c) for c in cols])))))


def _plain(d: Column) -> Column:
    s = d.cast("decimal(38,6)").cast("string")
    return F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")


def _exception_cells(spark: SparkSession, tables: str) -> DataFrame:
    fields = _bind_fields(spark, tables)
    fields = [(k, s, lab, r) for k, s, lab, r in fields if s]
    keys = sorted({k for k, _, _, _ in fields})
    s_cols = sorted({s for _, s, _, _ in fields})
    src = _source(spark, tables)
    tgt = pivot_last_nonblank(_target(spark, tables), keys)
    codes = filing_codes(read_mapping(spark, tables))
    status = F.lower(C.strip("employee_status"))
    s = src.select("entity", "row_no", F.coalesce(status.isin(ACTIVE_EXCEPTIONS), F.lit(False)).alias("is_active"),
                   F.struct(*[F.col(c) for c in s_cols]).alias("s"))
    t = tgt.select("entity", F.struct(*[F.col(k) for k in keys]).alias("t"))
    j = s.join(t, "entity", "left")
    cells = [F.struct(F.lit(k).alias("field"), F.lit(r).alias("map_row"), F.lit(c).alias("source_column"),
                      F.col("s")[c].alias("source_value"), F.col("t")[k].alias("target_value"))
             for k, c, _, r in fields]
    e = j.select("entity", "row_no", "is_active", F.inline(F.array(*cells)))
    is_filing = F.upper(F.col("field")).contains("FILING_STATUS")
    e = e.join(codes.select(F.col("code").alias("_code"), F.col("label").alias("_label")),
               is_filing & (C.strip("target_value") == F.col("_code")), "left")
    return e


def withholding_exceptions_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every source row's mismatching withholding fields (exception list).

    Values are canonicalized first (yes/no, dollars, whole numbers, trimmed
    text; numbers compare as numbers and only the target is read as cents),
    then a blank side takes the other side's default 0, 0.00 or No, then
    filing statuses match by containment and everything else by equality.
    Each step is its own projection over named columns.
    """
    e = _exception_cells(spark, tables)
    decoded = F.when(F.col("_label").isNotNull(), F.col("_label")).otherwise(F.col("target_value"))
    step1 = e.select("*", C.nonblank("source_value").alias("_sv"), C.nonblank(decoded).alias("_tv"))
    step1 = step1.select("*", withholding_number(F.col("_sv")).alias("_svn"),
                         withholding_number(F.col("_tv")).alias("_tvn"))
    pc, uc = _canonical_pair(F.col("field"), F.col("_sv"), F.col("_tv"), F.col("_svn"), F.col("_tvn"))
    step2 = step1.select("*", F.coalesce(pc, F.lit("")).alias("_pc"), F.coalesce(uc, F.lit("")).alias("_uc"))
    defaults = ["0", "0.00", "No"]
    p, u = F.col("_pc"), F.col("_uc")
    step3 = step2.select("*", F.when((p == "") & u.isin(defaults), u).otherwise(p).alias("source_norm"),
                         F.when((u == "") & p.isin(defaults), p).otherwise(u).alias("target_norm"))
    sn, tn = F.col("source_norm"), F.col("target_norm")
    is_filing = F.upper(F.col("field")).contains("FILING_STATUS")
    fs = F.coalesce(C.strip_punctuation_unicode(sn), F.lit(""))
    ft = F.coalesce(C.strip_punctuation_unicode(tn), F.lit(""))
    same = F.when(is_filing, filing_match(fs, ft)).otherwise(sn == tn)
    mism = keep_where(step3.withColumn("_same", same), ~F.col("_same"))
    labels = field_labels(read_mapping(spark, tables))
    by_key = labels.groupBy("key").agg(F.min_by("label", "row_no").alias("_lab"))
    out = mism.join(by_key, F.col("field") == F.col("key"), "left")
    return out.select("entity", "row_no", "is_active", "field",
                      F.coalesce("_lab", "field").alias("field_label"), "source_column", "source_value",
                      "target_value", "source_norm", "target_norm")


def withholding_mismatch_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Mismatch counts of the exceptions audit, overall and for active
    employees, plus employees on each side and missing from the target."""
    ex = withholding_exceptions_audit(spark, tables)
    src = _source(spark, tables).select("entity")
    tgt = _target(spark, tables).select("entity")
    m = ex.agg(F.count(F.lit(1)).alias("mismatch_rows"),
               F.count_if("is_active").alias("active_mismatch_rows"),
               F.count_distinct("entity").alias("entities_with_mismatch"),
               F.count_distinct(F.when(F.col("is_active"), F.col("entity"))).alias("active_entities_with_mismatch"))
    m = m.unpivot([], ["mismatch_rows", "active_mismatch_rows", "entities_with_mismatch",
                       "active_entities_with_mismatch"], "metric", "value")
    sides = (src.select("entity", F.lit(1).alias("s"), F.lit(0).alias("t"))
             .unionByName(tgt.select("entity", F.lit(0).alias("s"), F.lit(1).alias("t")))
             .groupBy("entity").agg(F.max("s").alias("s"), F.max("t").alias("t")))
    c = sides.agg(F.count_if(F.col("s") == 1).alias("source_entities"),
                  F.count_if(F.col("t") == 1).alias("target_entities"),
                  F.count_if((F.col("s") == 1) & (F.col("t") == 0)).alias("missing_in_target"),
                  F.count_if((F.col("s") == 0) & (F.col("t") == 1)).alias("missing_in_source"))
    c = c.unpivot([], ["source_entities", "target_entities", "missing_in_target", "missing_in_source"],
                  "metric", "value")
    return m.select("metric", F.col("value").cast("bigint")).unionByName(
        c.select("metric", F.col("value").cast("bigint")))
