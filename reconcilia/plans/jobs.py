"""Batch job entry points: run an audit over a table folder and write its
report (detail partitioned by status, field-status matrix, summary) to an
output folder, where it takes the place of any earlier report once it is whole.

Run from the command line::

    python -m reconcilia.plans.jobs deduction --tables /data/exports --out /reports/run1 \\
        --source-name Legacy --target-name NewHR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reconcilia.operators import status as S
from reconcilia.operators import summary
from reconcilia.operators.report_order import write_in_order
from reconcilia.session import build_session, saved, shared_dir, tune_session
from reconcilia.sources.report import publish_report, published_report, read_partitioned


def _with_labels(detail: DataFrame, source_name: str, target_name: str) -> DataFrame:
    return detail.withColumn("status_label", S.label_column(F.col("status"), source_name, target_name))


def run_audit(detail: DataFrame, out_dir: str, group: str, statuses: list[str], summary_df: DataFrame | None,
              source_name: str, target_name: str, more: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """Publish one audit's report, with the tables ``more`` beside it. The detail is persisted once so the three
    tables derived from it do not recompute the audit."""
    detail = detail.persist()
    try:
        tables = {"detail": _with_labels(detail, source_name, target_name),
                  "matrix": summary.status_matrix(detail, group, statuses),
                  "summary": summary_df if summary_df is not None else summary.status_totals(detail, statuses)}
        return publish_report(tables | (more or {}), out_dir, partition_by={"detail": "status"})
    finally:
        detail.unpersist()


def run_deduction_job(spark: SparkSession, tables: str, out_dir: str, source_name: str = "Source",
                      target_name: str = "Target", rollup: bool = False) -> dict[str, str]:
    from reconcilia.plans import deduction
    tune_session(spark)
    detail = (deduction.deduction_audit_rollup if rollup else deduction.deduction_audit)(spark, tables)
    return run_audit(detail, out_dir, "item", S.LEDGER_STATUSES, None, source_name, target_name)


def run_deduction_files_job(spark: SparkSession, source: str, target: str, mapping: DataFrame, out_dir: str,
                            source_name: str = "Source", target_name: str = "Target") -> dict[str, str]:
    """The deduction audit of two text exports, whose columns are found by their headers."""
    from reconcilia.plans import deduction
    tune_session(spark)
    detail = deduction.audit_files(spark, source, target, mapping)
    return run_audit(detail, out_dir, "item", S.LEDGER_STATUSES, None, source_name, target_name)


def run_prior_payroll_job(spark: SparkSession, tables: str, out_dir: str, source_name: str = "Source",
                          target_name: str = "Target") -> dict[str, str]:
    from reconcilia.plans import payroll
    tune_session(spark)
    return run_audit(payroll.prior_payroll_audit(spark, tables), out_dir, "item", S.LEDGER_STATUSES, None,
                     source_name, target_name)


def run_census_job(spark: SparkSession, tables: str, out_dir: str, profile: str = "ranked",
                   source_name: str = "Source", target_name: str = "Target") -> dict[str, str]:
    from reconcilia.plans import census
    tune_session(spark)
    detail = census.census_audit_ranked(spark, tables) if profile == "ranked" else census.census_audit_first(spark, tables)
    return run_audit(detail, out_dir, "field", S.FIELD_STATUSES + S.EMPLOYMENT_STATUSES,
                     census.census_coverage_summary(spark, tables), source_name, target_name)


def run_contact_job(spark: SparkSession, tables: str, out_dir: str, source_name: str = "Source",
                    target_name: str = "Target") -> dict[str, str]:
    from reconcilia.plans import payment
    from reconcilia.plans.coverage import audit_coverage_summary
    tune_session(spark)
    return run_audit(payment.contact_audit(spark, tables), out_dir, "field", S.FIELD_STATUSES,
                     audit_coverage_summary(spark, tables, ["contact"]),
                     source_name, target_name)


def run_payment_job(spark: SparkSession, tables: str, out_dir: str, source_name: str = "Source",
                    target_name: str = "Target") -> dict[str, str]:
    from reconcilia.plans import payment
    from reconcilia.plans.coverage import audit_coverage_summary
    tune_session(spark)
    return run_audit(payment.payment_audit_fixed(spark, tables), out_dir, "field", S.FIELD_STATUSES,
                     audit_coverage_summary(spark, tables, ["payment"]),
                     source_name, target_name)


def run_withholding_job(spark: SparkSession, tables: str, out_dir: str, source_name: str = "Source",
                        target_name: str = "Target") -> dict[str, str]:
    from reconcilia.plans import withholding
    tune_session(spark)
    return run_audit(withholding.withholding_typed_audit(spark, tables), out_dir, "field",
                     S.FIELD_STATUSES, withholding.withholding_mismatch_metrics(spark, tables),
                     source_name, target_name)


def run_declared_withholding_job(spark: SparkSession, tables: str, out_dir: str, source_name: str = "Source",
                                 target_name: str = "Target", rules: dict[str, str] | None = None) -> dict[str, str]:
    """The withholding audit with declared rules, and the employees that the target lacks."""
    from reconcilia.plans import withholding
    from reconcilia.plans.coverage import audit_coverage_summary
    from reconcilia.plans.declared import withholding_declared_audit
    tune_session(spark)
    return run_audit(withholding_declared_audit(spark, tables, rules), out_dir, "field_key", S.FIELD_STATUSES,
                     audit_coverage_summary(spark, tables, ["withholding"]), source_name, target_name,
                     {"missing_employees": withholding.withholding_missing_entities(spark, tables)})


def run_workbook_payroll_job(spark: SparkSession, folder: str, out_dir: str, source_name: str = "Source",
                             target_name: str = "Target") -> dict[str, str]:
    """The prior payroll audit of every workbook in a folder, with status counts per
    workbook and a list of the workbooks that could not be audited."""
    from reconcilia.plans import workbook_payroll as W
    tune_session(spark)
    sheets = saved(W.decoded_workbooks(W.workbook_files(spark, folder)), "workbooks")
    detail = saved(W.audit_workbooks(sheets), "workbook_payroll")
    return publish_report({
        "detail": _with_labels(detail, source_name, target_name),
        "matrix": summary.status_matrix(detail, ["workbook", "item"], S.LEDGER_STATUSES),
        "summary": detail.groupBy("workbook", "status").agg(F.count("*").alias("rows")),
        "rejected": W.rejected_workbooks(sheets)}, out_dir, partition_by={"detail": "status"})


def run_withholding_progress_job(spark: SparkSession, tables: str, out_dir: str, source_name: str = "Source",
                                 target_name: str = "Target") -> dict[str, str]:
    """Resolved, open and new withholding problems, and their numbers per field."""
    from reconcilia.plans.declared import withholding_progress
    tune_session(spark)
    detail = saved(withholding_progress(spark, tables), "withholding_progress")
    labels = {f"{c}_label": S.label_column(F.col(c), source_name, target_name) for c in ("status_before", "status_after")}
    return publish_report({"detail": detail.withColumns(labels),
                           "summary": detail.groupBy("field_key", "change").agg(F.count("*").alias("rows"))}, out_dir)


def run_ordered_reports(spark: SparkSession, tables: str, out_dir: str, source_name: str = "Source",
                        target_name: str = "Target") -> dict[str, str]:
    """The census, contact and withholding reports, each in reading order."""
    from reconcilia.plans.reports import ORDERED_REPORTS, order_report
    tune_session(spark)
    rows = _with_labels(order_report(spark, tables), source_name, target_name)
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ORDERED_REPORTS}
    for name, path in paths.items():
        write_in_order(rows.where(F.col("report") == name), ["position"], path)
    return paths


DEDUCTION_DETAIL_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()), T.StructField("item", T.StringType()),
    T.StructField("source_item", T.StringType()), T.StructField("target_item", T.StringType()),
    T.StructField("source_code", T.StringType()), T.StructField("source_amount", T.DecimalType(38, 4)),
    T.StructField("target_amount", T.DecimalType(38, 4)), T.StructField("status", T.StringType()),
])


def write_audit_report(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduction audit report and return its detail read back from
    the written dataset (status restored from the partition folders). The
    default folder is fixed under the cluster's shared folder, so a rerun
    replaces the previous report."""
    out_dir = out_dir or f"{shared_dir(spark)}/reports/deduction_audit"
    run_deduction_job(spark, tables, out_dir)
    return read_partitioned(spark, published_report(spark, out_dir)["detail"], DEDUCTION_DETAIL_SCHEMA)


JOBS = {"deduction": run_deduction_job, "prior_payroll": run_prior_payroll_job, "census": run_census_job,
        "contact": run_contact_job, "payment": run_payment_job, "withholding": run_withholding_job,
        "declared_withholding": run_declared_withholding_job, "workbook_payroll": run_workbook_payroll_job,
        "withholding_progress": run_withholding_progress_job, "ordered": run_ordered_reports}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one reconciliation audit and write its report.")
    parser.add_argument("audit", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding the export tables")
    parser.add_argument("--out", required=True, help="report folder (replaced on rerun)")
    parser.add_argument("--source-name", default="Source")
    parser.add_argument("--target-name", default="Target")
    args = parser.parse_args(argv)
    spark = build_session()
    paths = JOBS[args.audit](spark, args.tables, args.out, source_name=args.source_name,
                             target_name=args.target_name)
    for name, path in paths.items():
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
