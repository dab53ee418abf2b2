"""Reading the export tables of one migration.

Every export column is raw cell text, so each table is read with an explicit
all-string schema (never inferred) plus ``row_no``, the row's position in its
export, which first-wins, last-wins and i-th-with-i-th rules order by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Data columns of each export, in export order. All are nullable strings.
EXPORT_COLUMNS: dict[str, list[str]] = {
    "src_positions": [
        "associate_id", "position_id", "position_status", "position_start_date",
        "termination_date", "termination_reason_description", "work_location_description",
        "license_certification_id", "legal_first_name", "legal_middle_name", "legal_last_name",
        "generation_suffix", "gender_sex_self_id", "veteran_status_description",
        "job_title_description", "tax_id_ssn", "personal_contact_personal_mobile",
        "primary_address_zip_postal_code", "birth_date", "hire_date",
        "worker_category_description", "regular_pay_rate_description", "annual_salary",
        "regular_pay_rate_amount", "standard_hours", "home_department_description",
    ],
    "tgt_census": [
        "employee_id", "first_name", "middle_initial", "last_name", "suffix", "gender",
        "veteran_status", "job_title", "ssn", "phone", "zip", "date_of_birth", "hire_date",
        "employment_status", "employment_type", "termination_date", "termination_reason",
        "pay_type", "annual_salary", "hourly_pay_rate", "working_hours_per_week", "notes",
    ],
    "src_deductions": [
        "associate_id", "deduction_code", "deduction_description", "deduction_amount",
        "deduction_pct", "goal_amount",
    ],
    "tgt_deductions": ["employee_id", "deduction_name", "amount", "effective_date"],
    "src_pay_history": [
        "associate_id", "pay_date", "period_end_date", "regular_earnings", "overtime_earnings",
        "additional_earnings_bonus", "additional_hours_ot_hours",
        "voluntary_deduction_med_medical", "voluntary_deduction_den_dental",
        "voluntary_deduction_401k_401k", "memo_er_401k_match", "memo_er_hsa",
        "federal_income_tax", "social_security", "medicare", "net_pay",
    ],
    "tgt_pay_history": [
        "employee_id", "pay_check_date", "pay_period_start_date", "pay_period_end_date",
        "regular", "overtime", "bonus", "overtime_hours", "medical", "dental", "c_401k",
        "c_401k_er_match", "hsa_er", "federal_income_tax", "social_security", "medicare",
        "net_pay",
    ],
    "src_deposits": [
        "associate_id", "routing_number", "account_number", "account_type", "deposit_type",
        "deposit_percent", "deposit_amount", "priority_no", "bank_name",
    ],
    "src_contacts": [
        "associate_id", "contact_name", "mobile_phone", "relationship_description",
        "contact_email",
    ],
    "tgt_deposit_contacts": [
        "employee_id", "routing_number", "account_number", "account_type",
        "paycheck_distribution", "paycheck_percentage", "paycheck_amount", "priority", "name",
        "relationship", "phone",
    ],
    "src_tax_setup": [
        "associate_id", "employee_status", "state", "first_name", "last_name",
        "federal_filing_status", "federal_additional_withholding_usd", "federal_exempt",
        "multiple_jobs_checkbox", "dependents_credit_usd", "other_income_usd", "deductions_usd",
        "federal_allowances", "state_filing_status", "state_additional_withholding_usd",
        "state_exempt", "state_total_allowances", "nonresident_certificate", "reciprocity",
    ],
    "tgt_withholding": [
        "employee_id", "withholding_field_key", "withholding_field_value",
        "employee_first_name", "employee_last_name",
    ],
}

# The employee id column of each export (always its first column).
ID_COLUMN = {name: cols[0] for name, cols in EXPORT_COLUMNS.items()}

# Source/target pairs that the audits reconcile.
TABLE_PAIRS: list[tuple[str, str, str]] = [
    ("census", "src_positions", "tgt_census"),
    ("deductions", "src_deductions", "tgt_deductions"),
    ("pay_history", "src_pay_history", "tgt_pay_history"),
    ("payment", "src_deposits", "tgt_deposit_contacts"),
    ("contact", "src_contacts", "tgt_deposit_contacts"),
    ("withholding", "src_tax_setup", "tgt_withholding"),
]

MAPPING_SCHEMA = T.StructType([
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("scope", T.StringType()),
])

HEADERS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("header_position", T.IntegerType()),
])


def export_schema(name: str) -> T.StructType:
    """All-string schema of an export, plus ``row_no``."""
    fields = [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS[name]]
    fields.append(T.StructField("row_no", T.LongType()))
    return T.StructType(fields)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Columns without which an export cannot be audited.
REQUIRED_COLUMNS = {
    "src_positions": ["associate_id"],
    "tgt_census": ["employee_id"],
    "src_deductions": ["associate_id", "deduction_code", "deduction_amount"],
    "tgt_deductions": ["employee_id", "deduction_name", "amount"],
    "src_pay_history": ["associate_id", "pay_date"],
    "tgt_pay_history": ["employee_id", "pay_check_date"],
    "src_deposits": ["associate_id"],
    "src_contacts": ["associate_id"],
    "tgt_deposit_contacts": ["employee_id"],
    "src_tax_setup": ["associate_id"],
    "tgt_withholding": ["employee_id", "withholding_field_key"],
}


def read_export(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one export with its explicit all-string schema.

    The schema turns columns that the file lacks into nulls, so the required ones
    are looked up in the file's own schema first.

    Also applies the runtime settings the audits are tuned for (code
    generation limits only; results do not depend on them)."""
    from reconcilia.session import tune_session

    tune_session(spark)
    path = table_path(tables_dir, name)
    require_columns(spark.read.parquet(path), REQUIRED_COLUMNS[name], name)
    return spark.read.schema(export_schema(name)).parquet(path)


def file_stream(spark: SparkSession, name: str, folder: str, max_files: int | None = None) -> DataFrame:
    """An export that arrives as files; ``max_files`` limits how many of them one
    batch takes."""
    reader = spark.readStream.schema(export_schema(name))
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(folder)


def read_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the audit configuration sheets (a small table of fixed size)."""
    path = table_path(tables_dir, "mapping_sheets")
    require_columns(spark.read.parquet(path), ["sheet", "row_no", "target_name", "source_name"], "mapping sheets")
    return spark.read.schema(MAPPING_SCHEMA).parquet(path)


def read_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw header row of every export (a small table of fixed size)."""
    return spark.read.schema(HEADERS_SCHEMA).parquet(table_path(tables_dir, "export_headers"))


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail with a clear message when an input lacks a required column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: required column(s) missing: {', '.join(missing)}")
