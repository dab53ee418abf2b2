"""Inputs that look complete but are not: missing columns, odd names and dates."""

import pytest
from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C
from reconcilia.sources.tables import read_export


def test_export_without_its_id_column_fails(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/src_deductions.parquet").withColumnRenamed("associate_id", "worker")
    lines.write.parquet(str(tmp_path / "src_deductions.parquet"))
    with pytest.raises(ValueError, match="src_deductions.*associate_id"):
        read_export(spark, str(tmp_path), "src_deductions")


def test_reading_an_export_does_not_shuffle(spark, small_dir):
    plan = read_export(spark, small_dir, "src_positions")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


@pytest.mark.parametrize("raw,name", [("Lee Smith,", "smith"), ("-, Ana Maria", "ana"), ("Smith, Ana Maria", "ana smith"), ("Ana M. Smith", "ana smith")])
def test_person_names(spark, raw, name):
    assert spark.range(1).select(C.clean_person_name(F.lit(raw))).first()[0] == name


@pytest.mark.parametrize("raw,date", [("Jan 5, 20245", None), ("5-Jan-2024T10:00", "2024-01-05"), ("5-OCT-2024", "2024-10-05"), ("Jan 5, 2024 10:00", "2024-01-05")])
def test_dates_end_where_they_should(spark, raw, date):
    found = spark.range(1).select(C.parse_date(F.lit(raw)).cast("string")).first()[0]
    assert found == date
