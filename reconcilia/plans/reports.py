"""Cross-audit reports: where the problems are, per employee and per audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.operators import mapping as M
from reconcilia.operators import status as S
from reconcilia.operators import summary
from reconcilia.operators.report_order import numbered
from reconcilia.plans import census, deduction, payment, payroll, withholding
from reconcilia.plans.declared import withholding_declared_audit
from reconcilia.sources.tables import read_mapping


def employee_discrepancy_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Employees ranked by their non-matching rows across the deduction, prior
    payroll and contact audits (one aggregation over the three exception
    streams, so nothing is joined per audit)."""
    parts = [
        deduction.deduction_audit(spark, tables).select("entity", "status", F.lit("d").alias("a")),
        payroll.prior_payroll_audit(spark, tables).select("entity", "status", F.lit("p").alias("a")),
        payment.contact_audit(spark, tables).select("entity", "status", F.lit("c").alias("a")),
    ]
    issues = reduce(lambda x, y: x.unionByName(y), parts).filter(F.col("status") != S.MATCH)
    agg = issues.groupBy("entity").agg(
        F.count_if(F.col("a") == "d").cast("bigint").alias("deduction_issues"),
        F.count_if(F.col("a") == "p").cast("bigint").alias("payroll_issues"),
        F.count_if(F.col("a") == "c").cast("bigint").alias("contact_issues"),
        F.bool_or(F.col("status").startswith("ENTITY_MISSING")).alias("entity_missing"))
    return agg.select("entity", "deduction_issues", "payroll_issues", "contact_issues",
                      (F.col("deduction_issues") + F.col("payroll_issues") + F.col("contact_issues"))
                      .alias("total_issues"), "entity_missing")


def audit_details(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """The detail of all eight audits, each as (entity, field, status)."""
    return {
        "deduction": deduction.deduction_audit(spark, tables).select("entity", F.col("item").alias("field"), "status"),
        "prior_payroll": payroll.prior_payroll_audit(spark, tables).select("entity", F.col("item").alias("field"),
                                                                           "status"),
        "census_ranked": census.census_audit_ranked(spark, tables).select("entity", "field", "status"),
        "census_first": census.census_audit_first(spark, tables).select("entity", "field", "status"),
        "payment": payment.payment_audit(spark, tables).select("entity", "field", "status"),
        "contact": payment.contact_audit(spark, tables).select("entity", "field", "status"),
        "withholding_exceptions": withholding.withholding_exceptions_audit(spark, tables).select(
            "entity", "field", F.lit(S.MISMATCH).alias("status")),
        "withholding_typed": withholding.withholding_typed_audit(spark, tables).select("entity", "field", "status"),
    }


def full_migration_audit(spark: SparkSession, tables: str) -> DataFrame:
    """All eight audits of one migration summarized as rows and employees per
    audit, field and status."""
    frames = [d.withColumn("audit", F.lit(name)) for name, d in audit_details(spark, tables).items()]
    allrows = reduce(lambda x, y: x.unionByName(y), frames)
    return allrows.groupBy("audit", "field", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("entity").cast("bigint").alias("entities_estimate"))


# Field x status matrices and status totals of every audit's report.

def census_ranked_status_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Per census field: a zero-filled count per status of the ranked audit."""
    return summary.status_matrix(census.census_audit_ranked(spark, tables), "field",
                                 S.FIELD_STATUSES + S.EMPLOYMENT_STATUSES)


def census_first_status_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Per census field: a zero-filled count per status of the first-record audit."""
    return summary.status_matrix(census.census_audit_first(spark, tables), "field", S.FIELD_STATUSES)


def prior_payroll_status_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Per pay item: a zero-filled count per prior payroll status and the total."""
    return summary.status_matrix(payroll.prior_payroll_audit(spark, tables), "item", S.LEDGER_STATUSES)


def prior_payroll_status_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Seven rows: the prior payroll audit's total and one count per status."""
    return summary.status_totals(payroll.prior_payroll_audit(spark, tables), S.LEDGER_STATUSES)


def contact_status_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Per contact field: a zero-filled count per status."""
    return summary.status_matrix(payment.contact_audit(spark, tables), "field", S.FIELD_STATUSES)


def payment_status_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Per payment field: a zero-filled count per status."""
    return summary.status_matrix(payment.payment_audit(spark, tables), "field", S.FIELD_STATUSES)


def withholding_status_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Per withholding key: a zero-filled count per status of the typed audit."""
    return summary.status_matrix(withholding.withholding_typed_audit(spark, tables), "field", S.FIELD_STATUSES)


ORDERED_REPORTS = ["census", "contact", "withholding"]


def order_report(spark: SparkSession, tables: str) -> DataFrame:
    """The census, contact and withholding reports in the order people read them, rows
    numbered: by employee, record and the mapping's order of fields."""
    mapping = M.clean_mapping(read_mapping(spark, tables))
    place = lambda sheet: F.broadcast(mapping.where(F.col("sheet") == sheet).select(
        F.col("target_name").alias("field"), F.col("source_name").alias("_source"), F.col("row_no").alias("_place")))
    record = ["record_name", "record_phone", "record_relationship", "occurrence"]
    kinds = dict.fromkeys(record, "string") | {"occurrence": "int"}
    none = {c: F.lit(None).cast(kind) for c, kind in kinds.items()}
    reports = {
        "census": census.census_audit_ranked(spark, tables).withColumns(none).join(place("census"), "field"),
        "contact": payment.contact_audit(spark, tables).join(place("contact"), "field"),
        "withholding": withholding_declared_audit(spark, tables).withColumnRenamed("field_key", "field").withColumns(none)
        .join(place("withholding").withColumnRenamed("_source", "source_name"), ["field", "source_name"]),
    }
    shown = ["entity", "field", "source_value", "target_value", "status"]
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("report"), *shown, *record, "_place") for name, df in reports.items()])
    order = [F.col("entity"), *[F.asc_nulls_first(c) for c in record], F.col("_place")]
    return numbered(rows, "report", order).select("report", "position", *shown)
