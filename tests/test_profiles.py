"""Comparison profiles: which rule a field gets, and overriding it."""

from collections import Counter

import pytest

from reconcilia.operators import rules as R
from reconcilia.plans import census
from reconcilia.plans.profiles import compare_by_profile


def test_override_names_the_rule_of_one_field():
    field = "Eligible for Rehire"
    assert R.ranked_kind(field) == "date"
    kind = R.chosen_kind(R.ranked_kind, R.RANKED_FORMS, {field: "text"})
    assert (kind(field), kind("Hire Date")) == ("text", "date")
    with pytest.raises(ValueError, match="colour"):
        R.chosen_kind(R.ranked_kind, R.RANKED_FORMS, {field: "colour"})


def test_profiles_agree_with_the_audits(spark, small_dir):
    rows = compare_by_profile(spark, small_dir).where("profile = 'census_ranked'").collect()
    audit = {(r["entity"], r["field"]): r["status"] for r in census.census_audit_ranked(spark, small_dir).collect()}
    absent = {"ENTITY_MISSING_SOURCE", "ENTITY_MISSING_TARGET", "COLUMN_MISSING_SOURCE", "COLUMN_MISSING_TARGET"}
    assert {(r["entity"], r["field"]): r["same"] for r in rows} == {k: s == "MATCH" for k, s in audit.items() if s not in absent}


def test_override_changes_only_its_field(spark, small_dir):
    plain = census.census_audit_ranked(spark, small_dir)
    field = next(r["field"] for r in plain.select("field").distinct().collect() if R.ranked_kind(r["field"]) == "ssn")
    as_text = census.census_audit_ranked(spark, small_dir, {field: "text"})
    count = lambda df, same: Counter(map(tuple, df.where(f"(field = '{field}') = {same}").select("entity", "field", "status").collect()))
    assert count(plain, False) == count(as_text, False)
    assert count(plain, True) != count(as_text, True)
    with pytest.raises(ValueError, match="profile"):
        compare_by_profile(spark, small_dir, {"none": {}})
