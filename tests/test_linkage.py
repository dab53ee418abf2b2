"""Suggested deduction names and matched employees against plain versions. All rows,
names and numbers are made up for the tests."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from reconcilia.functions import cleanse as C
from reconcilia.plans import deduction, identity
from reconcilia.sources.tables import MAPPING_SCHEMA


def test_matched_ids_equal_all_pairs(spark):
    rng = random.Random(3)
    def side(first):
        rows = [(f"{'0' * rng.randint(0, 2)}{rng.randint(first, first + 60)}", rng.choice(identity.AGREEMENTS[1:]), rng.choice(["dummy", "dummy", *map(str, range(9))])) for _ in range(60)]
        return rows + [(e, "same_id", e.lstrip("0")) for e in {r[0] for r in rows}]
    source, target = side(0), side(30)
    only = [{r[0] for r in source} - {r[0] for r in target}, {r[0] for r in target} - {r[0] for r in source}]
    agree = defaultdict(set)
    for a, kind, v in source:
        for b, other, w in target:
            if a in only[0] and b in only[1] and (kind, v) == (other, w):
                agree[a, b].add(kind)
    left, right = Counter(a for a, _ in agree), Counter(b for _, b in agree)
    want = sorted((a, b, *(k in kinds for k in identity.AGREEMENTS), left[a] > 1 or right[b] > 1) for (a, b), kinds in agree.items())
    frames = [spark.createDataFrame(sorted(set(rows)), "entity string, kind string, value string") for rows in (source, target)]
    for block in (2048, 7):
        assert sorted(map(tuple, identity.match_ids(*frames, block=block).collect())) == want
    assert len(want) > 50


def test_blank_values_never_agree(spark):
    rows = [("1", None, "Ann", None, "2000-01-02"), ("007", "000-12-3456", " ANN  Lee", "Doe", "1/2/2000"), (None, "123456789", "A", "B", "1/1/2000"), ("N/A ", " ", "nan", "Doe", "x")]
    df = spark.createDataFrame(rows, "id string, ssn string, first string, last string, birth string")
    found = identity.identifying_values(df, "id", "ssn", ["first", "last", "birth"]).collect()
    assert sorted((r["entity"], r["kind"]) for r in found if r["entity"] in ("1", "007")) == [
        ("007", "same_id"), ("007", "same_person"), ("007", "same_ssn"), ("1", "same_id")]
    assert not any(r["kind"] != "same_id" for r in found if r["entity"] not in ("1", "007"))


LINES = [  # id, code, description, amount, percent
    ("1", "GYM", "Gym", "20.00", ""), ("1", "gym ", " GYM", "5", ""), ("2", "GYM", "gym", "25.004", ""), ("3", "GYM", "gym", "25", ""), ("4", "GYM", "gym", "25", ""),
    ("5", "", "null", "0", "3%"), ("6", "UNI", None, "1", ""), (None, "UNI", None, "1", ""), ("1", "MED", "Medical", "9", "")]
TARGET = [("1", "Fitness", "25"), ("2", "Fitness", "25.00"), ("3", "Club", "25.01"), ("4", "Club", "24.995"), ("5", "Union", "3"), ("6", "Union", "0"), ("1", "medical", "9"), ("2", "Zoo", "25")]


def test_unmapped_codes(spark):
    src = spark.createDataFrame([(*r, i) for i, r in enumerate(LINES)], "associate_id string, deduction_code string, deduction_description string, deduction_amount string, deduction_pct string, row_no long")
    tgt = spark.createDataFrame([(*r, i) for i, r in enumerate(TARGET)], "employee_id string, deduction_name string, amount string, row_no long")
    mapping = spark.createDataFrame([("deduction_xwalk", 0, "Medical", "MED", None)], MAPPING_SCHEMA)
    found = deduction.unmapped_groups(src, mapping, deduction.audit_frames(src, tgt, mapping)).collect()
    assert sorted(map(tuple, found)) == [
        ("", "", 1, 1, Decimal("3.0000"), "union", 1),
        ("gym", "gym", 5, 4, Decimal("100.0040"), "fitness", 2),
        ("uni", "", 1, 1, Decimal("1.0000"), None, 0)]


def test_lines_add_up(spark, odd_dir):
    from reconcilia.sources.tables import read_export

    found = deduction.unmapped_deduction_codes(spark, odd_dir).collect()
    src = read_export(spark, odd_dir, "src_deductions").where(C.clean_key("associate_id").isNotNull()).select("row_no")
    mapped = deduction.crosswalk_deduction_codes(spark, odd_dir).select("row_no").join(src.distinct(), "row_no")
    assert sum(r["lines"] for r in found) == src.count() - mapped.count()


@pytest.mark.parametrize("raw, clean", [("5-Oct-2024Tue", "2024-10-05"), ("Jan 5,2024", "Jan 5,2024"), ("Jan 5, 2024 noon", "2024-01-05"), ("5-Oct-20245", "5-Oct-20245")])
def test_dates_end_where_they_are_complete(spark, raw, clean):
    from pyspark.sql import functions as F

    assert spark.range(1).select(C.clean_date(F.lit(raw))).first()[0] == clean


@pytest.mark.parametrize("raw", ["Doe,, Jordan", ",Doe, Jordan", "Doe, Jordan ,"])
def test_empty_pieces_of_names(spark, raw):
    from pyspark.sql import functions as F

    assert spark.range(1).select(C.clean_person_name(F.lit(raw))).first()[0] == "jordan doe"
