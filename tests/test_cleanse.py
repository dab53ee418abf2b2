"""Column cleansing rules on hand-written cells, including odd ones."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C


def run(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v")).alias("out")).collect()]


CASES = [
    (C.clean_key, ["1001.0", "00123", " 123 ", "123 ", "1001.5", "nan", "  ", None, "A1"],
     ["1001", "00123", "123", "123", "1001.5", None, None, None, "A1"]),
    (C.routing_digits, ["21000021.0", "1234567890", "", None], ["021000021", "1234567890", None, None]),
    (C.ssn_nine, ["123456", "000-12-3456", "123456789.0", "1234567890"],
     ["000123456", "000123456", "123456789", "234567890"]),
    (C.ssn_plain, ["123456", "000-12-3456", "000000000"], ["123456", "123456", "0"]),
    (C.zip5, ["2134", "02134-5678"], ["02134", "02134"]),
    (C.zip_plain, ["2134", "02134-5678"], ["2134", "21345678"]),
    (C.phone_digits, ["+1 (410) 555-0100"], ["14105550100"]),
    (C.phone_national, ["+1 (410) 555-0100", "4105550100"], ["4105550100", "4105550100"]),
    (C.phone_last10, ["+1 (410) 555-0100", "555-0100"], ["4105550100", "5550100"]),
    (C.clean_date, ["1/5/2024", "2024-01-05 08:30:00", "TBD", "2/30/2024", "00/00/0000", "5-Jan-2024",
                    "Jan 5, 2024", "20240105", "2024/1/5", "1-5-2024", "06-FEB-2026", "nan"],
     ["2024-01-05", "2024-01-05", "TBD", "2/30/2024", "00/00/0000", "2024-01-05", "2024-01-05",
      "2024-01-05", "2024-01-05", "2024-01-05", "2026-02-06", None]),
    (C.clean_person_name, ["Doe, Jordan Lee", "Jordan L. Doe", "O'Neil, Sam", "Cher", "  ", None],
     ["jordan doe", "jordan doe", "sam neil", "cher", None, None]),
    (C.clean_initial, ["B.", "Bea", " .j", "É", None], ["b", "b", "j", None, None]),
    (C.clean_suffix, ["Jr.", "JR", " jr ", "III"], ["jr", "jr", "jr", "iii"]),
    (C.clean_gender, ["Woman", "Man ", "F", "Prefer not to say"], ["female", "male", "f", "prefer not to say"]),
    (C.clean_veteran_status, ["I am NOT a protected veteran", "Protected Veteran", "Declined"],
     ["not a protected veteran", "protected veteran", "declined"]),
    (C.normalize_job_title, ["Admin", "admin assistant", " Management ", "DSP  Owner"],
     ["administrator", "admin assistant", "manager", "owner"]),
    (C.pay_type_compare, ["Salary", "hour", "Hourly Rate"], ["salaried", "hourly", "hourly rate"]),
    (C.pay_type_bucket, ["Hourly Rate", "Salary", "Commission"], ["hourly", "salaried", None]),
    (C.pay_type_canonical, ["Salaried Exempt", "Per Hour", "Commission"], ["salaried", "hourly", "commission"]),
    (C.clean_employment_type, ["Full-Time", " FULL  TIME"], ["full time", "full time"]),
    (C.clean_employment_status, ["On Leave", "Leave of Absence", " ACTIVE", "Activated"],
     ["active", "leave of absence", "active", "active"]),
    (C.clean_distribution, ["Flat Dollar", "Partial", "Partial %", "Full", "Remainder"],
     ["amount", "amount", "percentage", "percentage", "remainder"]),
    (C.clean_account_type, ["CK1 - Checking", "SAVINGS", "sv2-Savings"], ["checking", "savings", "savings"]),
    (C.strip_punctuation_ascii, ["Married, filing-jointly", "Éxempt"], ["married filing jointly", "xempt"]),
    (C.strip_punctuation_unicode, ["Married, filing-jointly", "Éxempt", "a_b"],
     ["married filing jointly", "éxempt", "a b"]),
    (C.fold_reason, ["“Personal”", "'Quit'", "  No   Reason "], ["personal", "quit", "no reason"]),
]


@pytest.mark.parametrize("fn,values,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_cleansing_rule(spark, fn, values, expected):
    assert run(spark, fn, values) == expected


def test_money_modes(spark):
    values = ["($1,234.50)", "5%", "", "see note", "N/A", None]
    ledger = run(spark, C.ledger_money, values)
    strict = run(spark, C.parse_money, values)
    assert [float(x) if x is not None else None for x in ledger] == [-1234.5, 5.0, 0.0, None, None, 0.0]
    assert [float(x) if x is not None else None for x in strict] == [-1234.5, 5.0, None, None, None, None]


def test_percent_scaling(spark):
    got = run(spark, C.clean_percent, ["20%", "0.2", "1", "1%", "0", "abc"])
    assert got == [Decimal("20"), Decimal("20"), Decimal("100"), Decimal("1"), Decimal("0"), None]


def test_booleans(spark):
    values = ["Yes", " t ", "0", "off", "1.0", "yes please", None]
    assert run(spark, C.parse_bool, values) == [True, True, False, None, None, None, None]
    assert run(spark, lambda c: C.parse_bool(c, on_off=True), values) == [True, True, False, False, None, None,
                                                                          None]


def test_collapse_removes_every_kind_of_white_space(spark):
    assert set(run(spark, C.collapse, [f"{w}A{w}{w}b{w}" for w in C.WHITE_SPACE])) == {"A b"}
