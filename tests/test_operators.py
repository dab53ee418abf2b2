"""Operators on small hand-built frames: survivorship, numbering, pairing,
allocation and pivots, including repeated keys and blanks."""

from decimal import Decimal

from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C
from reconcilia.operators import allocation as A
from reconcilia.operators.occurrence import align_occurrences, ordinal
from reconcilia.operators.survivorship import best_position, first_nonblank, first_per_key
from reconcilia.plans.withholding import pivot_first, pivot_last_nonblank

POS_SCHEMA = ("entity string, row_no long, position_status string, position_start_date string, "
              "termination_date string, work_location_description string, license_certification_id string")


def test_best_position_active_prefers_location(spark):
    rows = [("1", 0, "Active", "2023-01-01", None, None, None),
            ("1", 1, "active ", "2020-01-01", None, "HQ", None),
            ("1", 2, "Terminated", "2024-01-01", "2024-06-01", "HQ", "L1")]
    got = best_position(spark.createDataFrame(rows, POS_SCHEMA)).collect()
    assert [(r.entity, r.row_no, r.tier) for r in got] == [("1", 1, 1)]


def test_best_position_terminated_mixed_dates_uses_start(spark):
    rows = [("2", 0, "Terminated", "2020-01-01", "2024-01-01", None, None),
            ("2", 1, "Terminated", "2022-01-01", "", None, None),
            ("3", 2, "Terminated", "2020-01-01", "2024-01-01", None, None),
            ("3", 3, "Terminated", "2022-01-01", "2023-01-01", None, None),
            ("4", 4, "Leave", "TBD", None, None, None),
            ("4", 5, "Leave", "2021-01-01", None, None, None)]
    got = {r.entity: (r.row_no, r.tier) for r in best_position(spark.createDataFrame(rows, POS_SCHEMA)).collect()}
    assert got == {"2": (1, 2), "3": (2, 2), "4": (5, 3)}


def test_first_and_last_per_key_count_repeats(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("a", 1, "y"), ("b", 2, "z"), (None, 0, "w")],
                               "k string, row_no long, v string")
    first = {r.k: (r.row_no, r.rows, r.v) for r in first_per_key(df, "k").collect()}
    last = {r.k: (r.row_no, r.rows) for r in first_per_key(df, "k", last=True, carry=False).collect()}
    assert first == {"a": (1, 3, "y"), "b": (2, 1, "z")}
    assert last == {"a": (3, 3), "b": (2, 1)}


def test_first_nonblank_skips_blanks(spark):
    df = spark.createDataFrame([("a", 0, " "), ("a", 1, "nan"), ("a", 2, " Active "), ("a", 3, "Leave")],
                               "k string, row_no long, s string")
    assert first_nonblank(df, "k", {"status": "s"}).collect()[0].status == "Active"


def test_ordinal_spans_buckets_for_a_hot_key(spark):
    # one key holding most rows, numbered with tiny buckets so it spans many
    rows = [("hot", i) for i in range(0, 400, 3)] + [("cold", 7), ("cold", 2), (None, 5), (None, 1)]
    df = spark.createDataFrame(rows, "k string, row_no long")
    got = ordinal(df, ["k"], ["row_no"], bucket_rows=8).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append((r.row_no, r.occurrence))
    for k, pairs in by_key.items():
        pairs.sort()
        assert [o for _, o in pairs] == list(range(1, len(pairs) + 1)), k
    assert len(got) == len(rows)


def test_align_occurrences_pairs_ith_with_ith(spark):
    s = spark.createDataFrame([("e", None, 1), ("e", None, 2), ("e", None, 3), ("f", "x", 4)],
                              "entity string, name string, row_no long")
    t = spark.createDataFrame([("e", None, 10), ("e", None, 11), ("g", "y", 12)],
                              "entity string, name string, row_no long")
    keys = ["entity", "name"]
    j = align_occurrences(ordinal(s, keys, ["row_no"]), ordinal(t, keys, ["row_no"]), keys).collect()
    pairs = sorted((r.entity, r.occurrence, r.s_row_no, r.t_row_no) for r in j)
    assert pairs == [("e", 1, 1, 10), ("e", 2, 2, 11), ("e", 3, 3, None), ("f", 1, 4, None), ("g", 1, None, 12)]


DEP_SCHEMA = ("entity string, row_no long, deposit_type string, deposit_percent string, "
              "deposit_amount string, priority_no string")


def test_deposit_split_and_priority(spark):
    rows = [("1", 0, "Full", None, None, "3"), ("1", 1, "Partial %", "0.2", None, None),
            ("1", 2, "Partial", None, "50", "1"), ("2", 3, "Full", None, None, None),
            ("2", 4, "Full", None, None, None)]
    split = A.derive_split(spark.createDataFrame(rows, DEP_SCHEMA))
    got = {r.row_no: (r.category, r.distribution, r.percent, r.amount, r.priority)
           for r in A.rank_priority(split).collect()}
    assert got[0] == ("full", "percentage", Decimal("80.0000"), None, 3)
    assert got[1] == ("partial_pct", "percentage", Decimal("20.0000"), None, 2)
    assert got[2] == ("partial_amt", "amount", None, Decimal("50.0000"), 1)
    assert sorted([got[3][4], got[4][4]]) == [1, 2]
    assert got[3][2] == Decimal("100.0000")


TGT_SCHEMA = "entity string, row_no long, paycheck_distribution string, paycheck_percentage string, " \
             "paycheck_amount string, priority string"


def test_target_remainder_and_default_priority(spark):
    rows = [("1", 0, "Percentage", "30", None, "1"), ("1", 1, None, None, "%", None),
            ("2", 2, "Percentage", "20%", None, "1"), ("2", 3, None, "", None, "2"),
            ("3", 4, "Full", "100", None, " ")]
    out = A.default_priority(A.infer_remainder(spark.createDataFrame(rows, TGT_SCHEMA)))
    got = {r.row_no: (r.distribution, r.percent, r.inferred, r.priority_clean, r.defaulted) for r in out.collect()}
    assert got[1][:3] == ("Percentage", Decimal("70.0000"), True)
    assert got[3][:3] == ("Percentage", Decimal("80.0000"), True)
    assert got[0][2] is False
    assert got[4][3:] == ("1", True)
    assert got[1][3:] == (None, False)


LONG_SCHEMA = ("entity string, withholding_field_key string, withholding_field_value string, "
               "employee_first_name string, employee_last_name string, row_no long")


def test_pivots_first_and_last_nonblank(spark):
    rows = [("e", "FIT_EXEMPT", "", "Ann", "Lee", 5), ("e", "FIT_EXEMPT", "Yes", "Ann", "Lee", 7),
            ("e", "FIT_EXEMPT", " ", "Ann", "Lee", 9), ("e", "FIT_EXEMPT", "No", "Ann", "Lee", 3),
            ("e", "OTHER", "x", "Anne", "Lee", 1)]
    df = spark.createDataFrame(rows, LONG_SCHEMA)
    last = pivot_last_nonblank(df, ["FIT_EXEMPT", "SIT_EXEMPT"]).collect()[0]
    first = pivot_first(df, ["FIT_EXEMPT", "SIT_EXEMPT"]).collect()[0]
    assert (last.FIT_EXEMPT, last.SIT_EXEMPT) == ("Yes", None)
    assert (first.FIT_EXEMPT, first.SIT_EXEMPT, first.first_name) == ("No", None, "Anne")


def test_blank_detection(spark):
    df = spark.createDataFrame([(v,) for v in [None, "", "  ", "NaN", "null", "None", "N/A", "0"]], "v string")
    got = [r[0] for r in df.select(C.is_blank("v")).collect()]
    assert got == [True, True, True, True, True, True, False, False]
