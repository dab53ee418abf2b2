"""Payment and emergency-contact audits over child records.

The target keeps accounts and contacts in one sheet; a row belongs to the
payment section, the contact section, or both, by which columns it fills.
Records carry no id, so each is identified by a record key (bank details, or
the split for accounts without bank details; name, phone and relationship for
contacts) and paired i-th with i-th within a key.

Plan shape: per-employee allocation facts by aggregation + join; occurrence
numbering by bucketed ranking; one full outer join on (key, occurrence) where
every key is unique per side; expansion to fields after the join. The child
record exports are read as they are partitioned: their per-row work is light,
so spreading a small scan over more tasks costs more than it saves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C
from reconcilia.operators import allocation as A
from reconcilia.operators import mapping as M
from reconcilia.operators import rules as R
from reconcilia.operators import status as S
from reconcilia.operators.occurrence import align_occurrences, ordinal
from reconcilia.sources.tables import read_export, read_headers, read_mapping, require_columns

PAYMENT_COLUMNS = ["routing_number", "account_number", "account_type", "paycheck_distribution",
                   "paycheck_percentage", "paycheck_amount", "priority"]
CONTACT_COLUMNS = ["name", "relationship", "phone"]
SHARED = "tgt_deposit_contacts"


def _any_filled(cols: list[str]) -> Column:
    out = None
    for c in cols:
        x = ~C.is_blank(c)
        out = x if out is None else (out | x)
    return out


def in_section(section: str) -> Column:
    """Whether a row of the shared sheet fills a column of the section."""
    return _any_filled(PAYMENT_COLUMNS if section == "payment" else CONTACT_COLUMNS)


def target_section(tgt: DataFrame, section: str) -> DataFrame:
    return tgt.filter(in_section(section))


def _keyed(df: DataFrame, id_col: str) -> DataFrame:
    return df.withColumn("entity", C.clean_key(id_col)).filter(F.col("entity").isNotNull())


def split_target_sections(spark: SparkSession, tables: str) -> DataFrame:
    """(row_no, section) for every section membership of the shared sheet."""
    tgt = read_export(spark, tables, SHARED)
    sections = F.filter(F.array(F.when(_any_filled(PAYMENT_COLUMNS), F.lit("payment")),
                                F.when(_any_filled(CONTACT_COLUMNS), F.lit("contact"))),
                        lambda x: x.isNotNull())
    return tgt.select("row_no", F.explode(sections).alias("section"))


# ---------------------------------------------------------------- deposits

def _source_deposits(spark, tables) -> DataFrame:
    return _keyed(read_export(spark, tables, "src_deposits"), "associate_id")


def _target_payments(spark, tables) -> DataFrame:
    return _keyed(target_section(read_export(spark, tables, SHARED), "payment"), "employee_id")


def derive_deposit_split(spark: SparkSession, tables: str) -> DataFrame:
    d = A.derive_split(_source_deposits(spark, tables))
    return d.select("row_no", "entity", "category", "distribution",
                    F.col("percent").cast(C.AMOUNT), F.col("amount").cast(C.AMOUNT), "method")


def rank_deposit_priority(spark: SparkSession, tables: str) -> DataFrame:
    r = A.rank_priority(A.derive_split(_source_deposits(spark, tables)))
    return r.select("row_no", "entity", F.col("priority").cast("int"))


def infer_target_remainder(spark: SparkSession, tables: str) -> DataFrame:
    r = A.infer_remainder(_target_payments(spark, tables))
    return r.select("row_no", "entity", "distribution", "percent", "amount", "inferred")


def default_single_priority(spark: SparkSession, tables: str) -> DataFrame:
    r = A.default_priority(_target_payments(spark, tables))
    return r.select("row_no", "entity", F.col("priority_clean").alias("priority"), "defaulted")


def payment_key(df: DataFrame, dist: str, amount: Column, percent: Column) -> DataFrame:
    """Record key of an account: BANK (routing, account) when either is
    present, else NOBANK (distribution, amount, percent), the last two given as
    numbers. Each part is computed once into its own column before the key is
    assembled."""
    parts = df.select("*", C.routing_digits("routing_number").alias("_routing"),
                      C.digits("account_number").alias("_account"), C.fold(dist).alias("_dist_fold"),
                      amount.cast(C.AMOUNT).alias("_amt"),
                      percent.cast(C.AMOUNT).alias("_pct"))
    b = F.col("_routing").isNotNull() | F.col("_account").isNotNull()
    return parts.select(
        *df.columns, F.when(b, F.lit("BANK")).otherwise(F.lit("NOBANK")).alias("key_kind"),
        F.when(b, F.col("_routing")).alias("routing"), F.when(b, F.col("_account")).alias("account"),
        F.when(~b, C.distribution_from_fold(F.col("_dist_fold"))).alias("k_distribution"),
        F.when(~b, F.col("_amt")).alias("k_amount"), F.when(~b, F.col("_pct")).alias("k_percent"))


PAYMENT_KEY = ["entity", "key_kind", "routing", "account", "k_distribution", "k_amount", "k_percent"]


def payment_record_keys(spark: SparkSession, tables: str) -> DataFrame:
    s = payment_key(_source_deposits(spark, tables), "deposit_type", C.clean_number("deposit_amount"),
                    C.clean_percent("deposit_percent"))
    t = payment_key(_target_payments(spark, tables), "paycheck_distribution", C.clean_number("paycheck_amount"),
                    C.clean_percent("paycheck_percentage"))
    cols = ["row_no", "entity", "key_kind", "routing", "account", F.col("k_distribution").alias("distribution"),
            F.col("k_amount").alias("amount"), F.col("k_percent").alias("percent")]
    return s.select(F.lit("source").alias("side"), *cols).unionByName(
        t.select(F.lit("target").alias("side"), *cols))


# ---------------------------------------------------------------- contacts

def contact_key(df: DataFrame, name: str, phone: str, relationship: str) -> DataFrame:
    return (df.withColumn("k_name", C.clean_person_name(name))
            .withColumn("k_phone", C.phone_last10(phone))
            .withColumn("k_relationship", C.fold(relationship)))


CONTACT_KEY = ["entity", "k_name", "k_phone", "k_relationship"]


def _source_contacts(spark, tables) -> DataFrame:
    return contact_key(_keyed(read_export(spark, tables, "src_contacts"), "associate_id"),
                       "contact_name", "mobile_phone", "relationship_description")


def _target_contacts(spark, tables) -> DataFrame:
    t = _keyed(target_section(read_export(spark, tables, SHARED), "contact"), "employee_id")
    return contact_key(t, "name", "phone", "relationship")


def contact_record_keys(spark: SparkSession, tables: str) -> DataFrame:
    cols = ["row_no", "entity", F.col("k_name").alias("name"), F.col("k_phone").alias("phone"),
            F.col("k_relationship").alias("relationship")]
    return _source_contacts(spark, tables).select(F.lit("source").alias("side"), *cols).unionByName(
        _target_contacts(spark, tables).select(F.lit("target").alias("side"), *cols))


def align_contact_occurrences(spark: SparkSession, tables: str) -> DataFrame:
    s = ordinal(_source_contacts(spark, tables).select(*CONTACT_KEY, "row_no"), CONTACT_KEY, ["row_no"])
    t = ordinal(_target_contacts(spark, tables).select(*CONTACT_KEY, "row_no"), CONTACT_KEY, ["row_no"])
    j = align_occurrences(s, t, CONTACT_KEY)
    return j.select("entity", F.col("k_name").alias("name"), F.col("k_phone").alias("phone"),
                    F.col("k_relationship").alias("relationship"), "occurrence",
                    F.col("s_row_no").alias("source_row_no"), F.col("t_row_no").alias("target_row_no"))


# ---------------------------------------------------------------- comparison profile

# Rule kinds by words in the target field's name; the first that fits decides.
# Words joined by + must all occur.
PROFILES = {
    "payment": {"routing": ["routing"], "account_number": ["account number"], "distribution": ["distribution", "deposit type"],
                "account_type": ["account+type"], "number": ["percent", "amount", "priority"], "name": ["name"]},
    "contact": {"phone": ["phone", "mobile"], "name": ["name"]},
}


def profile_kind(field: str, profile: str) -> str:
    """The rule kind that a target field's name selects in an audit's profile."""
    name = field.lower()
    return next((kind for kind, words in PROFILES[profile].items() if any(all(w in name for w in x.split("+")) for x in words)), "text")


def _pay_number(c) -> Column:
    """Payment numbers: drop ``$ , %`` (no scaling) and parse."""
    s = C.strip(F.translate(C.col(c), "$,%", ""))
    return F.when(s.rlike(C.NUMBER_RE), s.try_cast(C.RATE))


def _account_type(p: R.Prepared) -> Column:
    s = C.strip(F.regexp_replace(F.lower(p.trim), r"^(ck|sv)[0-9]+ *- *", ""))
    return F.when(~p.blank, s)


# Normal forms of the payment/contact profile by rule kind, over prepared
# columns (see reconcilia.operators.rules.prepare).
PROFILE_FORMS = {
    "phone": lambda p: C.last10_from_digits(p.digits),
    "routing": lambda p: C.pad_nine(p.digits),
    "account_number": lambda p: p.digits,
    "name": lambda p: C.clean_person_name(p.raw),
    "distribution": lambda p: C.distribution_from_fold(p.fold),
    "account_type": _account_type,
    "number": lambda p: F.coalesce(p.num.cast("string"), p.fold),
    "text": lambda p: p.fold,
}


def _bind(spark: SparkSession, tables: str, sheet: str, source_table: str, overrides: dict[str, str]):
    """(field, source column or None, target column or None, source label) of a field
    sheet, with derived source fields overriding the mapping. A label that names no
    column is a constant: the source value of every record."""
    mapping = read_mapping(spark, tables)
    headers = read_headers(spark, tables)
    if not M.key_row(mapping, sheet).collect():
        raise ValueError(f"{sheet} mapping has no 'Employee ID' key row")
    resolved = M.resolve_labels(M.clean_mapping(mapping, (sheet,)), headers, {sheet: source_table})
    t_lookup = M.header_lookup(headers, SHARED)
    out = []
    for r in sorted(resolved.collect(), key=lambda r: r["row_no"]):
        field = r["target_name"]
        scol = overrides.get(field, r["resolved_column"])
        out.append((field, scol, t_lookup.get(M.normalize_name(field)), r["source_name"]))
    return out


def _presence(s: DataFrame, t: DataFrame) -> DataFrame:
    rows = s.select("entity", F.lit(True).alias("s"), F.lit(False).alias("t")).unionByName(
        t.select("entity", F.lit(False).alias("s"), F.lit(True).alias("t")))
    return rows.groupBy("entity").agg((F.bool_or("s") & F.bool_or("t")).alias("entity_present"))


def _field_audit(j: DataFrame, fields, key_out: list[Column], profile: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """Expand paired records to fields, prepare both values once, derive the
    normal forms by rule kind, and classify."""
    cells = []
    kind_of = R.chosen_kind(lambda field: profile_kind(field, profile), PROFILE_FORMS, overrides)
    for field, scol, tcol, label in fields:
        cells.append(F.struct(F.lit(field).alias("field"), F.lit(kind_of(field)).alias("kind"),
                              F.lit("percent" in field.lower()).alias("is_pct"),
                              (F.col("s_" + scol).cast("string") if scol else F.lit(label))
                              .alias("source_value"),
                              (F.col("t_" + tcol).cast("string") if tcol else F.lit(None).cast("string"))
                              .alias("target_value"),
                              F.lit(tcol is not None).alias("t_col")))
    expanded = j.select(*key_out, "entity_present", F.col("_in_s").alias("in_s"), F.col("_in_t").alias("in_t"),
                        F.inline(F.array(*cells)))
    prepared = expanded.select("*", *R.prepare(F.col("source_value"), "s_", _pay_number),
                               *R.prepare(F.col("target_value"), "t_", _pay_number))
    ps, pt = R.Prepared("s_"), R.Prepared("t_")
    kind = F.col("kind")
    staged = prepared.select("*", F.coalesce(R.by_kind(kind, ps, PROFILE_FORMS), F.lit("")).alias("_sn"),
                             F.coalesce(R.by_kind(kind, pt, PROFILE_FORMS), F.lit("")).alias("_tn"))
    a, b = ps.num, pt.num
    close = F.abs(a - b) < F.lit(0.01)
    scaled = (F.abs(a * 100 - b) < F.lit(0.01)) | (F.abs(a - b * 100) < F.lit(0.01))
    numeric_same = F.coalesce((kind == "number") & a.isNotNull() & b.isNotNull()
                              & (close | (F.col("is_pct") & scaled)), F.lit(False))
    same = (F.col("_sn") == F.col("_tn")) | numeric_same
    status = (F.when(~F.col("in_t"), F.lit(S.ENTITY_MISSING_TARGET))
              .when(~F.col("in_s"), F.lit(S.ENTITY_MISSING_SOURCE))
              .when(~F.col("t_col"), F.lit(S.COLUMN_MISSING_TARGET))
              .when(same, F.lit(S.MATCH))
              .when(F.col("_tn") == "", F.lit(S.VALUE_MISSING_TARGET))
              .when(F.col("_sn") == "", F.lit(S.VALUE_MISSING_SOURCE))
              .otherwise(F.lit(S.MISMATCH)))
    return staged.withColumn("status", status)


def contact_comparison(spark: SparkSession, tables: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """Emergency contacts paired per record key and occurrence, every mapped field
    with its rule kind, both normal forms and a status."""
    fields = _bind(spark, tables, "contact", "src_contacts", {})
    src = _source_contacts(spark, tables)
    tgt = _target_contacts(spark, tables)
    require_columns(src, ["associate_id"], "source contacts")
    require_columns(tgt, ["employee_id"], "target contacts")
    s_cols = sorted({s for _, s, _, _ in fields if s})
    t_cols = sorted({t for _, _, t, _ in fields if t})
    s = ordinal(src.select(*CONTACT_KEY, "row_no", *s_cols), CONTACT_KEY, ["row_no"])
    t = ordinal(tgt.select(*CONTACT_KEY, "row_no", *t_cols), CONTACT_KEY, ["row_no"])
    j = align_occurrences(s, t, CONTACT_KEY).join(_presence(src, tgt), "entity", "left")
    keys = [F.col("entity"), F.col("k_name").alias("record_name"), F.col("k_phone").alias("record_phone"),
            F.col("k_relationship").alias("record_relationship"), F.col("occurrence")]
    return _field_audit(j, fields, keys, "contact", overrides)


def contact_audit(spark: SparkSession, tables: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """The emergency contact audit."""
    out = contact_comparison(spark, tables, overrides)
    return out.select("entity", "record_name", "record_phone", "record_relationship", "occurrence", "field",
                      "target_value", "source_value", "status",
                      F.coalesce("entity_present", F.lit(False)).alias("entity_present"))


# Payment fields whose values are derived, and the columns that hold them on both sides.
DERIVED_PAYMENT_FIELDS = {"Paycheck Distribution": "distribution", "Paycheck Percentage": "percent_text",
                          "Paycheck Amount": "amount_text", "Priority": "priority_text"}


def _plain_number(c: str) -> Column:
    """A decimal as text without trailing zeros."""
    return F.regexp_replace(F.regexp_replace(F.col(c).cast("string"), r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def derived_accounts(deposits: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Source and target accounts with derived distribution, percent, amount and
    priority, and with record keys made from these, so that a full account meets
    the remainder that the target system pays into it."""
    src = A.rank_priority(A.derive_split(deposits)).withColumn("priority_text", F.col("priority").cast("string"))
    tgt = A.default_priority(A.infer_remainder(payments)).withColumn("priority_text", F.col("priority_clean"))
    return tuple(payment_key(df, "distribution", F.col("amount"), F.col("percent")).withColumns(
        {"percent_text": _plain_number("percent"), "amount_text": _plain_number("amount")}) for df in (src, tgt))


def _account_fields(spark: SparkSession, tables: str, keys: list[Column], overrides: dict[str, str] | None = None) -> DataFrame:
    """Deposit accounts paired per record key and occurrence, every mapped field
    classified."""
    fields = [(f, s, DERIVED_PAYMENT_FIELDS.get(f, t) if t else None, label)
              for f, s, t, label in _bind(spark, tables, "payment", "src_deposits", DERIVED_PAYMENT_FIELDS)]
    src, tgt = derived_accounts(_source_deposits(spark, tables), _target_payments(spark, tables))
    sides = [ordinal(df.select(*PAYMENT_KEY, "row_no", *sorted({f[i] for f in fields if f[i]})), PAYMENT_KEY, ["row_no"])
             for i, df in ((1, src), (2, tgt))]
    present = _presence(_source_deposits(spark, tables), _target_payments(spark, tables))
    j = align_occurrences(*sides, PAYMENT_KEY).join(present, "entity", "left")
    out = _field_audit(j, fields, keys, "payment", overrides)
    return out.withColumn("entity_present", F.coalesce("entity_present", F.lit(False)))


def payment_comparison(spark: SparkSession, tables: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """Deposit accounts with every mapped field classified; derived splits and
    priorities stand in for raw source columns, inferred remainders and default
    priorities for target ones. One text holds the whole record key."""
    record = F.concat_ws("|", "key_kind", "routing", "account", "k_distribution",
                         F.col("k_amount").cast("string"), F.col("k_percent").cast("string"))
    return _account_fields(spark, tables, [F.col("entity"), record.alias("record_key"), F.col("occurrence")], overrides)


def payment_audit(spark: SparkSession, tables: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """The direct-deposit audit."""
    out = payment_comparison(spark, tables, overrides)
    return out.select("entity", "record_key", "occurrence", F.lit("payment").alias("section"), "field",
                      "target_value", "source_value", "status", "entity_present")


def payment_audit_fixed(spark: SparkSession, tables: str) -> DataFrame:
    """The payment audit with every part of the record key in a column of its own;
    parts that a key does not use are null."""
    keys = ["entity", "routing", "account", F.col("k_distribution").alias("distribution"), F.col("k_amount").alias("amount"),
            F.col("k_percent").alias("percent"), "occurrence"]
    return _account_fields(spark, tables, keys).select(
        "entity", "routing", "account", "distribution", "amount", "percent", "occurrence", "field", "source_value", "target_value", "status", "entity_present")


def record_pairs(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """How many records the audit compares: per key as many as the side with more has."""
    sides = source.select(*keys, F.lit(1).alias("s"), F.lit(0).alias("t")).unionByName(target.select(*keys, F.lit(0).alias("s"), F.lit(1).alias("t")))
    per_key = sides.groupBy(*keys).agg(F.greatest(F.sum("s"), F.sum("t")).alias("records"))
    return per_key.agg(F.coalesce(F.sum("records"), F.lit(0)).alias("records"))
