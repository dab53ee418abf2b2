"""Statuses of the payment and contact audits, written out by hand. All employees,
accounts and phone numbers are made up for the tests."""

from decimal import Decimal

import pytest

from reconcilia.plans import payment
from reconcilia.sources.tables import EXPORT_COLUMNS, HEADERS_SCHEMA, MAPPING_SCHEMA, export_schema

DEPOSITS = [  # id, routing, account, type, deposit type, percent, amount, old priority, bank
    ("1", "11000015.0", "77-1", "CK1 - Checking", "Partial %", "0.2", None, "2", "First"),
    ("1", "011000015", "78", "SV1 - Savings", "Full", None, None, "1", "First"),
    ("2", "11000015", "90", "CK1 - Checking", "Flat Dollar", None, "$50.00", None, "Second"),
    ("3", None, " ", "Checking", "Full", None, None, None, None),
    ("4", "11000015", "1", "Checking", "Full", None, None, None, "Gone"),
]
ACCOUNTS = [  # id, routing, account, type, distribution, percent, amount, priority
    ("1", "011000015", "771", "checking", "Percentage", "20%", None, "1"),
    ("1.0", "11000015", "78", "Checking", None, None, None, "2"),
    ("2", "11000015", "90", "Checking", "Flat Amount", None, "50.001", None),
    ("3", None, None, "Checking", "Percentage", "100", None, "9"),
    ("5", "11000015", "5", None, "Percentage", "100", None, None),
]
CONTACTS = [("1", "Doe,, Jordan Lee", "+1 (555) 010-0001", "Parent ", "x"), ("2", "Sam Poe", "555 010 0002", "Friend", None), ("3", "A B", None, None, None)]
PEOPLE = [("1", "jordan doe", "parent", "555-010-0001"), ("2", "Sam Poe", "friend", "5550100002"), ("2", "Sam Poe", "friend", "5550100002")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("exports"))
    width = len(EXPORT_COLUMNS["tgt_deposit_contacts"])
    shared = [(*r, *[None] * (width - len(r))) for r in ACCOUNTS] + [(r[0], *[None] * 7, *r[1:]) for r in PEOPLE]
    for name, rows in (("src_deposits", DEPOSITS), ("src_contacts", CONTACTS), ("tgt_deposit_contacts", shared)):
        spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], export_schema(name)).write.parquet(f"{folder}/{name}.parquet")
    sheets = [("payment", "Employee ID", "associate_id"), ("payment", "Account Type", "account_type"), ("payment", "Paycheck Distribution", "deposit_type"),
              ("payment", "Paycheck Percentage", "deposit_percent"), ("payment", "Paycheck Amount", "deposit_amount"), ("payment", "Priority", "priority_no"),
              ("payment", "Bank Name", "bank_name"), ("contact", "Employee ID", "associate_id"), ("contact", "Name", "contact_name"),
              ("contact", "Phone", "mobile_phone"), ("contact", "Relationship", "Friend"), ("contact", "Email", "contact_email")]
    spark.createDataFrame([(s, i, t, n, None) for i, (s, t, n) in enumerate(sheets)], MAPPING_SCHEMA).write.parquet(f"{folder}/mapping_sheets.parquet")
    headers = [(t, c, c.replace("_", " ") if t.startswith("tgt") else c, i) for t in ("src_deposits", "src_contacts", "tgt_deposit_contacts") for i, c in enumerate(EXPORT_COLUMNS[t])]
    spark.createDataFrame(headers, HEADERS_SCHEMA).write.parquet(f"{folder}/export_headers.parquet")
    return folder


def test_account_statuses(spark, tables):
    rows = payment.payment_audit_fixed(spark, tables).collect()
    found = {(r["entity"], r["account"], r["field"]): (r["source_value"], r["target_value"], r["status"]) for r in rows}
    assert len(found) == len(rows) == 6 * 6
    fields = ["Account Type", "Paycheck Distribution", "Paycheck Percentage", "Paycheck Amount", "Priority", "Bank Name"]
    expected = {
        ("1", "771"): [("CK1 - Checking", "checking", "MATCH"), ("percentage", "Percentage", "MATCH"), ("20", "20", "MATCH"), (None, None, "MATCH"), ("1", "1", "MATCH")],
        ("1", "78"): [("SV1 - Savings", "Checking", "MISMATCH"), ("percentage", "Percentage", "MATCH"), ("80", "80", "MATCH"), (None, None, "MATCH"), ("2", "2", "MATCH")],
        ("2", "90"): [("CK1 - Checking", "Checking", "MATCH"), ("amount", "Flat Amount", "MATCH"), (None, None, "MATCH"), ("50", "50.001", "MATCH"), ("1", "1", "MATCH")],
        ("3", None): [("Checking", "Checking", "MATCH"), ("percentage", "Percentage", "MATCH"), ("100", "100", "MATCH"), (None, None, "MATCH"), ("1", "9", "MISMATCH")],
        ("4", "1"): [("Checking", None, "ENTITY_MISSING_TARGET")],
        ("5", "5"): [(None, None, "ENTITY_MISSING_SOURCE"), (None, "Percentage", "ENTITY_MISSING_SOURCE"), (None, "100", "ENTITY_MISSING_SOURCE")],
    }
    for key, values in expected.items():
        assert [found[(*key, f)] for f in fields[: len(values)]] == values, key
    assert found["1", "771", "Bank Name"] == ("First", None, "COLUMN_MISSING_TARGET")
    assert {r["entity"] for r in rows if r["entity_present"]} == {"1", "2", "3"}
    third = next(r for r in rows if r["entity"] == "3")
    assert (third["routing"], third["distribution"], third["amount"], third["percent"], third["occurrence"]) == (None, "percentage", None, Decimal(100), 1)


def test_contact_statuses_and_constants(spark, tables):
    rows = payment.contact_audit(spark, tables).collect()
    found = {(r["entity"], r["occurrence"], r["field"]): (r["source_value"], r["status"]) for r in rows}
    assert found["1", 1, "Name"] == ("Doe,, Jordan Lee", "MATCH") and found["1", 1, "Phone"][1] == "MATCH"
    assert found["1", 1, "Email"] == ("x", "COLUMN_MISSING_TARGET")
    # "Friend" names no column, so it is every record's value.
    assert found["1", 1, "Relationship"] == ("Friend", "MISMATCH") and found["2", 1, "Relationship"] == ("Friend", "MATCH")
    assert found["2", 2, "Relationship"] == ("Friend", "ENTITY_MISSING_SOURCE") and found["3", 1, "Name"] == ("A B", "ENTITY_MISSING_TARGET")


def test_rule_kinds():
    kinds = {f: payment.profile_kind(f, "payment") for f in ("Routing Number", "Account Number", "Account Type", "Paycheck Amount", "Bank Name", "Start Date", "Zip")}
    assert list(kinds.values()) == ["routing", "account_number", "account_type", "number", "name", "text", "text"]
    assert payment.profile_kind("Account Number", "contact") == "text"


def test_compared_records_are_the_audits_rows(spark, tables, odd_dir):
    for folder in (tables, odd_dir):
        src, tgt = payment.derived_accounts(payment._source_deposits(spark, folder), payment._target_payments(spark, folder))
        pairs = payment.record_pairs(src, tgt, payment.PAYMENT_KEY).first()["records"]
        rows = payment.payment_audit_fixed(spark, folder)
        assert rows.count() == pairs * rows.select("field").distinct().count()
