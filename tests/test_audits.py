"""Audit-level laws and brute-force checks on the small and odd tables."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reconcilia.operators import status as S
from reconcilia.plans import census, deduction, payment, reports, withholding

FIELD_STATUSES = set(S.FIELD_STATUSES + S.EMPLOYMENT_STATUSES)


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_census_ranked_has_one_row_per_employee_and_field(spark, tables):
    detail = census.census_audit_ranked(spark, tables)
    n_fields = len(census.ranked_fields(spark, tables))
    entities = census.align_census_entities(spark, tables).count()
    assert detail.count() == entities * n_fields
    assert detail.select("entity", "field").distinct().count() == detail.count()
    assert {r.status for r in detail.select("status").distinct().collect()} <= FIELD_STATUSES
    matrix = census.census_field_matrix(detail)
    assert matrix.agg(F.sum("total")).collect()[0][0] == detail.count()


def test_census_first_statuses(spark, tables):
    detail = census.census_audit_first(spark, tables)
    assert detail.select("entity", "field").distinct().count() == detail.count()
    statuses = {r.status for r in detail.select("status").distinct().collect()}
    assert statuses <= set(S.FIELD_STATUSES)
    assert S.COLUMN_MISSING_SOURCE not in statuses


def test_coverage_summary_laws(spark, tables):
    m = {r.metric: r.value for r in census.census_coverage_summary(spark, tables).collect()}
    assert len(m) == 9
    assert m["source_entities"] == m["both"] + m["source_only"]
    assert m["target_entities"] == m["both"] + m["target_only"]
    assert m["comparisons"] == m["fields"] * (m["both"] + m["source_only"] + m["target_only"])


def test_contact_records_each_field_once(spark, tables):
    detail = payment.contact_audit(spark, tables)
    keys_ = ["entity", "record_name", "record_phone", "record_relationship", "occurrence", "field"]
    per = detail.groupBy(*keys_).count()
    assert per.filter(F.col("count") > 1).count() == 0
    pairs = payment.align_contact_occurrences(spark, tables)
    n_fields = detail.select("field").distinct().count()
    assert detail.count() == pairs.count() * n_fields


def test_payment_audit_statuses(spark, tables):
    detail = payment.payment_audit(spark, tables)
    assert {r.status for r in detail.select("status").distinct().collect()} <= set(S.FIELD_STATUSES)


def test_rollup_has_one_row_per_item(spark, tables):
    r = deduction.deduction_audit_rollup(spark, tables)
    assert r.select("entity", "item").distinct().count() == r.count()


def test_exceptions_and_matches_make_the_whole_audit(spark, tables):
    full = deduction.deduction_audit(spark, tables)
    ex = deduction.deduction_exceptions(spark, tables)
    assert ex.count() + full.filter(F.col("status") == S.MATCH).count() == full.count()


def nearest_rank(values, p):
    ordered = sorted(values)
    return ordered[max(1, math.ceil(p * len(ordered))) - 1]


def test_approx_quantiles_against_brute_force(spark, tables):
    detail = deduction.deduction_audit(spark, tables).filter(F.col("status").isin(S.MATCH, S.MISMATCH))
    diffs = {}
    for r in detail.select("item", F.abs(F.col("source_amount") - F.col("target_amount")).alias("d")).collect():
        diffs.setdefault(r.item, []).append(float(r.d))
    for r in deduction.approx_deduction_difference_quantiles(spark, tables).collect():
        vals = sorted(diffs[r.item])
        assert r.pairs == len(vals)
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = max(1, math.ceil(p * len(vals)))
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got) < 1e-9]
            assert ranks, (r.item, p, got)
            assert min(abs(k - exact_rank) for k in ranks) <= max(0, 0.01 * len(vals)), (r.item, p)


def test_scorecard_totals(spark, small_dir):
    sc = reports.employee_discrepancy_scorecard(spark, small_dir)
    bad = sc.filter(F.col("total_issues") != F.col("deduction_issues") + F.col("payroll_issues")
                    + F.col("contact_issues"))
    assert bad.count() == 0
    assert sc.filter(F.col("total_issues") == 0).count() == 0


def test_typed_withholding_statuses(spark, tables):
    detail = withholding.withholding_typed_audit(spark, tables)
    assert {r.status for r in detail.select("status").distinct().collect()} <= set(S.FIELD_STATUSES)
    ex = withholding.withholding_exceptions_audit(spark, tables)
    assert ex.filter(F.col("source_norm") == F.col("target_norm")).filter(
        ~F.upper("field").contains("FILING_STATUS")).count() == 0
