"""Column-cleansing jobs: each rewrites whole export columns with the
normalizations the audits compare with, so a data team can inspect exactly
what each audit will see.

All are narrow projections (no shuffle): the scan reads only the id, the
cleansed column and ``row_no``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C
from reconcilia.sources.tables import EXPORT_COLUMNS, ID_COLUMN, read_export


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def per_table(spark: SparkSession, tables: str, specs: list[tuple[str, str]], build) -> DataFrame:
    """Union over (table, column) specs of ``table_name, row_no, *build(column)``."""
    frames = []
    for table, column in specs:
        df = read_export(spark, tables, table)
        frames.append(df.select(F.lit(table).alias("table_name"), "row_no", *build(F.col(column))))
    return _union(frames)


def per_cell(spark: SparkSession, tables: str, specs: list[tuple[str, list[str]]], build,
             nonblank_only: bool = True) -> DataFrame:
    """One row per table row and listed column: ``table_name, row_no,
    column_name, raw_value, *build(value)``; blank cells skipped."""
    frames = []
    for table, columns in specs:
        df = read_export(spark, tables, table)
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                          for c in columns])
        if nonblank_only:
            cells = F.filter(cells, lambda s: ~C.is_blank(s["raw_value"]))
        long = df.select(F.lit(table).alias("table_name"), "row_no", F.inline(cells))
        frames.append(long.select("table_name", "row_no", "column_name", "raw_value",
                                  *build(F.col("raw_value"))))
    return _union(frames)


# ---------------------------------------------------------------- keys

def clean_entity_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Every export row's raw employee id and its cleaned join key."""
    specs = [(t, ID_COLUMN[t]) for t in EXPORT_COLUMNS]
    return per_table(spark, tables, specs, lambda c: [c.alias("raw_id"), C.clean_key(c).alias("entity")])


# ---------------------------------------------------------------- census

CENSUS_PAIRS = {
    "ssn": [("src_positions", "tax_id_ssn"), ("tgt_census", "ssn")],
    "zip": [("src_positions", "primary_address_zip_postal_code"), ("tgt_census", "zip")],
    "initial": [("src_positions", "legal_middle_name"), ("tgt_census", "middle_initial")],
    "suffix": [("src_positions", "generation_suffix"), ("tgt_census", "suffix")],
    "gender": [("src_positions", "gender_sex_self_id"), ("tgt_census", "gender")],
    "veteran": [("src_positions", "veteran_status_description"), ("tgt_census", "veteran_status")],
    "title": [("src_positions", "job_title_description"), ("tgt_census", "job_title")],
    "pay_type": [("src_positions", "regular_pay_rate_description"), ("tgt_census", "pay_type")],
    "employment_type": [("src_positions", "worker_category_description"),
                        ("tgt_census", "employment_type")],
}

DATE_COLUMNS = [
    ("src_positions", ["position_start_date", "termination_date", "birth_date", "hire_date"]),
    ("tgt_census", ["date_of_birth", "hire_date", "termination_date"]),
]

NUMBER_COLUMNS = [
    ("src_positions", ["annual_salary", "regular_pay_rate_amount", "standard_hours"]),
    ("tgt_census", ["annual_salary", "hourly_pay_rate", "working_hours_per_week"]),
]


def clean_ssn(spark: SparkSession, tables: str) -> DataFrame:
    return per_table(spark, tables, CENSUS_PAIRS["ssn"],
                     lambda c: [C.ssn_nine(c).alias("ssn_nine"), C.ssn_plain(c).alias("ssn_plain")])


def clean_zip(spark: SparkSession, tables: str) -> DataFrame:
    return per_table(spark, tables, CENSUS_PAIRS["zip"],
                     lambda c: [C.zip5(c).alias("zip5"), C.zip_plain(c).alias("zip_plain")])


def clean_phone(spark: SparkSession, tables: str) -> DataFrame:
    specs = [("src_positions", "personal_contact_personal_mobile"), ("tgt_census", "phone"),
             ("src_contacts", "mobile_phone"), ("tgt_deposit_contacts", "phone")]
    return per_table(spark, tables, specs, lambda c: [
        C.phone_digits(c).alias("phone_digits"), C.phone_national(c).alias("phone_national"),
        C.phone_last10(c).alias("phone_last10")])


def clean_dates(spark: SparkSession, tables: str) -> DataFrame:
    def build(v: Column):
        parsed = C.parse_date(v)
        return [F.coalesce(F.date_format(parsed, "yyyy-MM-dd"), C.strip(v)).alias("clean"),
                parsed.isNotNull().alias("parsed")]
    return per_cell(spark, tables, DATE_COLUMNS, build)


def clean_numbers(spark: SparkSession, tables: str) -> DataFrame:
    return per_cell(spark, tables, NUMBER_COLUMNS, lambda v: [
        C.clean_number(v).alias("number"), C.clean_number_text(v).alias("text")])


def clean_initials(spark: SparkSession, tables: str) -> DataFrame:
    return per_table(spark, tables, CENSUS_PAIRS["initial"], lambda c: [C.clean_initial(c).alias("initial")])


def clean_suffixes(spark: SparkSession, tables: str) -> DataFrame:
    return per_table(spark, tables, CENSUS_PAIRS["suffix"], lambda c: [C.clean_suffix(c).alias("suffix")])


def clean_gender(spark: SparkSession, tables: str) -> DataFrame:
    return per_table(spark, tables, CENSUS_PAIRS["gender"], lambda c: [C.clean_gender(c).alias("gender")])


def clean_veteran_status(spark: SparkSession, tables: str) -> DataFrame:
    return per_table(spark, tables, CENSUS_PAIRS["veteran"],
                     lambda c: [C.clean_veteran_status(c).alias("status")])


def normalize_job_titles(spark: SparkSession, tables: str) -> DataFrame:
    return per_table(spark, tables, CENSUS_PAIRS["title"], lambda c: [C.normalize_job_title(c).alias("title")])


def clean_pay_type(spark: SparkSession, tables: str) -> DataFrame:
    return per_table(spark, tables, CENSUS_PAIRS["pay_type"], lambda c: [
        C.pay_type_compare(c).alias("compare_form"), C.pay_type_bucket(c).alias("bucket"),
        C.pay_type_canonical(c).alias("canonical")])


def clean_employment_type(spark: SparkSession, tables: str) -> DataFrame:
    return per_table(spark, tables, CENSUS_PAIRS["employment_type"],
                     lambda c: [C.clean_employment_type(c).alias("employment_type")])


def clean_employment_status(spark: SparkSession, tables: str) -> DataFrame:
    specs = [("src_positions", "position_status"), ("tgt_census", "employment_status"),
             ("src_tax_setup", "employee_status")]
    return per_table(spark, tables, specs, lambda c: [C.clean_employment_status(c).alias("status")])


def fold_text_fields(spark: SparkSession, tables: str) -> DataFrame:
    frames = []
    for table, title, reason in [("tgt_census", "job_title", "termination_reason"),
                                 ("src_positions", "job_title_description",
                                  "termination_reason_description")]:
        df = read_export(spark, tables, table)
        frames.append(df.select(F.lit(table).alias("table_name"), "row_no",
                                C.fold(title).alias("title"), C.fold_reason(reason).alias("reason")))
    return _union(frames)


# Employment-status words that sometimes leak into other target fields.
LEAKED_STATUS_WORDS = ["active", "terminated", "retired"]


def leaked_status_cells(census: DataFrame) -> DataFrame:
    """Target cells holding only an employment-status word in another field."""
    columns = [c for c in census.columns
               if c not in ("row_no", "employee_id") and c != "status" and "employment_status" not in c]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("original_value"))
                      for c in columns])
    leaks = F.filter(cells, lambda s: F.lower(C.strip(s["original_value"])).isin(LEAKED_STATUS_WORDS))
    return census.select("row_no", F.inline(leaks))


def scrub_leaked_status(spark: SparkSession, tables: str) -> DataFrame:
    return leaked_status_cells(read_export(spark, tables, "tgt_census"))


# ---------------------------------------------------------------- payment, contact

def clean_bank_digits(spark: SparkSession, tables: str) -> DataFrame:
    df = read_export(spark, tables, "src_deposits")
    return df.select("row_no", C.routing_digits("routing_number").alias("routing"),
                     C.digits("account_number").alias("account"))


def clean_percent(spark: SparkSession, tables: str) -> DataFrame:
    frames = []
    for table, column in [("src_deposits", "deposit_percent"), ("tgt_deposit_contacts", "paycheck_percentage")]:
        df = read_export(spark, tables, table).filter(~C.is_blank(column))
        frames.append(df.select(F.lit(table).alias("table_name"), "row_no",
                                F.col(column).alias("raw_value"), C.clean_percent(column).alias("percent")))
    return _union(frames)


def clean_distribution(spark: SparkSession, tables: str) -> DataFrame:
    specs = [("src_deposits", "deposit_type"), ("tgt_deposit_contacts", "paycheck_distribution")]
    return per_table(spark, tables, specs, lambda c: [C.clean_distribution(c).alias("distribution")])


def clean_account_type(spark: SparkSession, tables: str) -> DataFrame:
    specs = [("src_deposits", "account_type"), ("tgt_deposit_contacts", "account_type")]
    return per_table(spark, tables, specs, lambda c: [C.clean_account_type(c).alias("account_type")])


def clean_person_names(spark: SparkSession, tables: str) -> DataFrame:
    specs = [("src_contacts", "contact_name"), ("tgt_deposit_contacts", "name")]
    return per_table(spark, tables, specs, lambda c: [C.clean_person_name(c).alias("name")])


# ---------------------------------------------------------------- money, withholding values

def clean_money(spark: SparkSession, tables: str) -> DataFrame:
    df = read_export(spark, tables, "tgt_deductions")
    return df.select("row_no", C.ledger_money("amount").cast(C.AMOUNT).alias("ledger_amount"),
                     C.money_text_value("amount").alias("text"),
                     C.parse_money("amount").cast(C.AMOUNT).alias("strict_amount"))


def clean_booleans(spark: SparkSession, tables: str) -> DataFrame:
    df = read_export(spark, tables, "tgt_withholding")
    v = "withholding_field_value"
    return df.select("row_no", C.parse_bool(v).alias("bool_typed"),
                     C.parse_bool(v, on_off=True).alias("bool_exceptions"))


def strip_punctuation_values(spark: SparkSession, tables: str) -> DataFrame:
    df = read_export(spark, tables, "tgt_withholding")
    v = "withholding_field_value"
    return df.select("row_no", C.strip_punctuation_ascii(v).alias("ascii_form"),
                     C.strip_punctuation_unicode(v).alias("unicode_form"))


# Key words that mark a withholding key as holding a money amount in cents.
CENTS_KEY_WORDS = ["AMOUNT", "WITHHOLD", "ADD", "OVERRIDE", "VALUE"]
# Key words whose canonical form is written with two decimals.
TWO_DECIMAL_KEY_WORDS = CENTS_KEY_WORDS + ["PERCENT"]


def _key_has(key: Column, words: list[str]) -> Column:
    up = F.upper(key)
    return reduce(lambda a, b: a | b, [up.contains(w) for w in words])


def withholding_number(value: Column) -> Column:
    """The trimmed value without ``$`` and ``,`` as a decimal, when it is one."""
    s = C.strip(F.translate(value, "$,", ""))
    return F.when(s.rlike(C.NUMBER_RE), s.try_cast(C.RATE))


def dollars_guess(key: Column, number: Column) -> Column:
    """Divide by 100 only whole numbers of magnitude >= 100 on money keys."""
    whole = number == F.floor(number)
    cents = whole & (F.abs(number) >= 100) & _key_has(key, CENTS_KEY_WORDS)
    return F.when(cents, F.round(number / 100, 2)).otherwise(number).cast(C.RATE)


def cents_to_dollars(spark: SparkSession, tables: str) -> DataFrame:
    df = read_export(spark, tables, "tgt_withholding")
    n = withholding_number(F.col("withholding_field_value"))
    key = F.col("withholding_field_key")
    return (df.select("row_no", n.alias("value"), key.alias("_key"))
            .filter(F.col("value").isNotNull())
            .select("row_no", "value",
                    F.round(F.col("value") / 100, 2).cast("decimal(38,2)").alias("dollars_always"),
                    dollars_guess(F.col("_key"), F.col("value")).alias("dollars_guess")))


def _plain_decimal(d: Column) -> Column:
    """Decimal text without trailing zeros (and without a bare point)."""
    s = d.cast("string")
    return F.when(s.contains("."), F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")).otherwise(s)


def canonical_from_parts(key: Column, v: Column, number: Column, cents: bool = True) -> Column:
    """Canonical text from a trimmed value ``v`` and its parsed ``number``
    (both precomputed columns, so each is evaluated once)."""
    low = F.lower(v)
    guess = dollars_guess(key, number) if cents else number.cast(C.RATE)
    whole = guess == F.floor(guess)
    as_number = (F.when(_key_has(key, TWO_DECIMAL_KEY_WORDS), guess.cast("decimal(38,2)").cast("string"))
                 .when(whole, guess.cast("decimal(38,0)").cast("string"))
                 .otherwise(_plain_decimal(guess)))
    return (F.when(v.isNull() | (v == "") | low.isin(C.BLANK_WORDS), F.lit(None).cast("string"))
            .when(low.isin(C.TRUE_TOKENS + ["on"]), F.lit("Yes"))
            .when(low.isin(C.FALSE_TOKENS + ["off"]), F.lit("No"))
            .when(number.isNotNull(), as_number)
            .otherwise(v))


def canonical_withholding_value(key: Column, value: Column) -> Column:
    """Canonical text of a withholding value, typed by what it looks like."""
    return canonical_from_parts(key, C.strip(value), withholding_number(value))


def canonicalize_withholding_values(spark: SparkSession, tables: str) -> DataFrame:
    df = read_export(spark, tables, "tgt_withholding")
    v = F.col("withholding_field_value")
    parts = df.select("row_no", F.col("withholding_field_key").alias("_k"), C.strip(v).alias("_v"),
                      withholding_number(v).alias("_n"))
    return parts.select("row_no", canonical_from_parts(F.col("_k"), F.col("_v"), F.col("_n")).alias("canonical"))


# Status lists that count an employee as active in the two withholding audits.
ACTIVE_EXCEPTIONS = ["active", "a", "1", "true", "yes"]
ACTIVE_TYPED = ["active", "on leave"]


def flag_active_employees(spark: SparkSession, tables: str) -> DataFrame:
    df = read_export(spark, tables, "src_tax_setup")
    status = F.lower(C.strip("employee_status"))
    return df.select("row_no", C.clean_key("associate_id").alias("entity"),
                     F.coalesce(status.isin(ACTIVE_EXCEPTIONS), F.lit(False)).alias("active_exceptions"),
                     F.coalesce(status.isin(ACTIVE_TYPED), F.lit(False)).alias("active_typed"))
