"""Each employee's last non-blank target withholding values, kept current
while the long export streams in.

The streaming aggregation keeps, per employee and key, the value with the
highest ``row_no`` among non-blank entries, so recency follows the export's
row numbers, not arrival order, and a blank never clears a value. Changed
employees are upserted into a changelog table; the published table is the
newest row per employee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C
from reconcilia.plans.withholding import WITHHOLDING_KEYS, pivot_last_nonblank
from reconcilia.sources.tables import export_schema, file_stream
from reconcilia.streaming.changelog import changelog_writer, current


def _pivot(df: DataFrame) -> DataFrame:
    keyed = df.withColumn("entity", C.clean_key("employee_id")).filter(F.col("entity").isNotNull())
    return pivot_last_nonblank(keyed, WITHHOLDING_KEYS)


def start(spark: SparkSession, source_dir: str, work_dir: str, max_files: int | None = None, available_now: bool = True):
    stream = file_stream(spark, "tgt_withholding", source_dir, max_files)
    writer = (_pivot(stream).writeStream.outputMode("update")
              .foreachBatch(changelog_writer(f"{work_dir}/pivot"))
              .option("checkpointLocation", f"{work_dir}/_checkpoints/pivot"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def publish(spark: SparkSession, work_dir: str, result_dir: str | None = None) -> DataFrame:
    schema = _pivot(spark.createDataFrame([], export_schema("tgt_withholding"))).schema
    out = current(spark, f"{work_dir}/pivot", ["entity"], schema)
    if result_dir:
        out.write.mode("overwrite").parquet(result_dir)
        return spark.read.parquet(result_dir)
    return out


def run_to_completion(spark: SparkSession, source_dir: str, work_dir: str, max_files: int | None = None) -> DataFrame:
    start(spark, source_dir, work_dir, max_files=max_files).awaitTermination()
    return publish(spark, work_dir, f"{work_dir}/result")
