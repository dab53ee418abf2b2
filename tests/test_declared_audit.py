"""The withholding audit with declared rules, coverage summaries and report order.
All employees and values are made up for the tests."""

import random

import pytest

from reconcilia.operators.report_order import numbered, write_in_order
from reconcilia.plans import coverage

CODES = [("1", "Single"), ("2", "Married filing jointly")]
# Rule, source value, target value, status when both sides have the employee.
CASES = [
    ("filing", "Married", "2", "MATCH"), ("filing", "Single!", "1", "MATCH"), ("filing", "Single", "9", "MISMATCH"), ("filing", " ", "1", "MISMATCH"), ("filing", "Single", "", "VALUE_MISSING_TARGET"), ("filing", None, "N/A", "MISMATCH"), ("filing", None, "nan", "MATCH"),
    ("boolean", "Yes", "true", "MATCH"), ("boolean", "no", "1", "MISMATCH"), ("boolean", None, "0", "VALUE_MISSING_SOURCE"), ("boolean", "Y", None, "VALUE_MISSING_TARGET"), ("boolean", "maybe", "Maybe ", "MATCH"), ("boolean", "2", "2.0", "MATCH"), ("boolean", "2", "yes", "MISMATCH"),
    ("integer", "2.9", "2", "MATCH"), ("integer", "", "0", "MATCH"), ("integer", "3", "", "VALUE_MISSING_TARGET"), ("integer", "yes", "1", "MATCH"), ("integer", "two", "2", "MISMATCH"), ("integer", "-1.5", "-1", "MATCH"),
    ("cents", "$25.00", "2500", "MATCH"), ("cents", "1,000", "100000", "MATCH"), ("cents", "25", "25", "MISMATCH"), ("cents", "0.005", "1", "MATCH"), ("cents", None, "0", "MATCH"), ("cents", None, "5", "VALUE_MISSING_SOURCE"), ("cents", "yes", "Y", "MATCH"), ("cents", "none", None, "MATCH"),
]


def test_numbers_equal_a_plain_sort_and_files_are_in_order(spark, tmp_path):
    from pyspark.sql import functions as F

    rng = random.Random(1)
    rows = [(rng.choice("ab"), rng.choice([None, "10", "2", "é"]), i) for i in rng.sample(range(3000), 3000)]
    df = numbered(spark.createDataFrame(rows, "g string, k string, i long").repartition(7), "g", [F.asc_nulls_first("k"), F.col("i")])
    for g in "ab":
        want = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[2]))
        assert [tuple(r)[1:3] for r in df.where(F.col("g") == g).orderBy("position").select("g", "k", "i").collect()] == [r[1:] for r in want]
    write_in_order(df.where("g = 'a'"), ["position"], str(tmp_path / "out"))
    files = sorted((tmp_path / "out").glob("part-*"))
    positions = [r["position"] for f in files for r in spark.read.parquet(str(f)).collect()]
    assert positions == list(range(1, len(positions) + 1))
