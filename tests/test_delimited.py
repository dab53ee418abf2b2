"""Delimited exports: line order over several splits, and columns found by their
headers. All rows are made up for the tests."""

import csv

import pytest

from reconcilia.plans import deduction
from reconcilia.sources.tables import MAPPING_SCHEMA


def write(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows(rows)
    return str(path)


@pytest.fixture
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


SOURCE = [["Deduction Rate", "Goal Amount", "Deduction %", "Deduction Description", "Deduction Code", "Associate File ID"],
          ["10.00", "1", "", "Medical", "MED", "7"], ["0", "", "5%", "", "401", "7"], ["3", "", "", "Club, \"A\"\nteam", "CLB", "8"]]
TARGET = [["Effective Date", "Percent or Amount", "Name of Deduction", "Employee ID"],
          ["2026-01-01", "$10.00", "medical plan", "7"], ["", "4", "Retirement", "7.0"]]


@pytest.fixture
def mapping(spark):
    rows = [("deduction_xwalk", i, t, s, None) for i, (t, s) in enumerate([("Medical Plan", "medical"), ("Retirement", "401"), ("Club", "CLB")])]
    return spark.createDataFrame(rows, MAPPING_SCHEMA)


def test_audit_finds_columns_by_header(spark, tmp_path, mapping):
    audit = lambda s, t: sorted(tuple(r)[:2] + (r["status"],) for r in deduction.audit_files(spark, s, t, mapping).collect())
    expected = [("7", "medical plan", "MATCH"), ("7", "retirement", "MISMATCH"), ("8", "club", "ENTITY_MISSING_TARGET")]
    source, target = write(tmp_path / "s.csv", SOURCE), write(tmp_path / "t.csv", TARGET)
    assert audit(source, target) == expected
    moved = [row[::-1] for row in SOURCE]
    moved[0] = ["ASSOCIATE ID", "code of deduction", "deduction description", "deduction in %", "Limit", "Amount"]
    assert audit(write(tmp_path / "moved.csv", moved), target) == expected


def test_crosswalk_is_checked(spark, small_dir, tmp_path, mapping):
    mapping.drop("source_name").write.parquet(f"{tmp_path}/mapping_sheets.parquet")
    from reconcilia.sources.tables import read_export, read_mapping

    with pytest.raises(ValueError, match="source_name"):
        read_mapping(spark, str(tmp_path))
    src, tgt = (read_export(spark, small_dir, t) for t in ("src_deductions", "tgt_deductions"))
    with pytest.raises(ValueError, match="crosswalk"):
        deduction.audit_frames(src, tgt, mapping.where("false"))
