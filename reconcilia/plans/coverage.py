"""How well both sides of the payment, contact and withholding audits overlap.

Every row of the exports is tagged with its audit and side and counted per
employee in one aggregation; all metrics follow from these counts. How many
records an audit compares follows from the counts per record key, without
pairing them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C
from reconcilia.operators import mapping as M
from reconcilia.plans import payment
from reconcilia.sources.tables import read_export, read_mapping

AUDITS = ["payment", "contact", "withholding"]
METRICS = ["source_entities", "target_entities", "both", "source_only", "target_only", "source_records", "target_records",
           "source_blank_keys", "target_blank_keys", "fields", "comparisons"]


def _tagged(df: DataFrame, id_column: str, side: str, audits) -> DataFrame:
    return df.select(F.explode(audits).alias("audit"), C.clean_key(id_column).alias("entity"), *[F.lit(int(s == side)).alias(s) for s in ("s", "t")])


def entity_metrics(tagged: DataFrame) -> DataFrame:
    """One row per audit of the rows (``audit``, ``entity``, ``s``, ``t``): the metrics on
    employees and records."""
    per = tagged.groupBy("audit", "entity").agg(F.sum("s").alias("s"), F.sum("t").alias("t"))
    known, s, t = F.col("entity").isNotNull(), F.col("s"), F.col("t")
    total = lambda condition, n: F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
    return per.groupBy("audit").agg(
        F.count_if(known & (s > 0)).alias("source_entities"), F.count_if(known & (t > 0)).alias("target_entities"),
        F.count_if(known & (s > 0) & (t > 0)).alias("both"), F.count_if(known & (t == 0)).alias("source_only"), F.count_if(known & (s == 0)).alias("target_only"),
        total(known, s).alias("source_records"), total(known, t).alias("target_records"),
        total(~known, s).alias("source_blank_keys"), total(~known, t).alias("target_blank_keys"))


def audit_coverage_summary(spark: SparkSession, tables: str, audits: list[str] = AUDITS) -> DataFrame:
    """(audit, metric, value) of the given audits, eleven metrics each."""
    shared = read_export(spark, tables, payment.SHARED)
    one = lambda audit: F.array(F.lit(audit))
    sections = F.array_compact(F.array(*[F.when(payment.in_section(section), F.lit(section)) for section in ("payment", "contact")]))
    tagged = reduce(DataFrame.unionByName, [
        _tagged(read_export(spark, tables, "src_deposits"), "associate_id", "s", one("payment")),
        _tagged(read_export(spark, tables, "src_contacts"), "associate_id", "s", one("contact")),
        _tagged(shared, "employee_id", "t", sections),
        _tagged(read_export(spark, tables, "src_tax_setup"), "associate_id", "s", one("withholding")),
        _tagged(read_export(spark, tables, "tgt_withholding"), "employee_id", "t", one("withholding"))])
    tagged = tagged.where(F.col("audit").isin(audits))

    fields = M.clean_mapping(read_mapping(spark, tables), tuple(AUDITS)).groupBy(F.col("sheet").alias("audit")).agg(F.count("*").alias("fields"))
    pairs = []
    if "payment" in audits:
        pairs.append(payment.record_pairs(*payment.derived_accounts(payment._source_deposits(spark, tables), payment._target_payments(spark, tables)), payment.PAYMENT_KEY).withColumn("audit", F.lit("payment")))
    if "contact" in audits:
        pairs.append(payment.record_pairs(payment._source_contacts(spark, tables), payment._target_contacts(spark, tables), payment.CONTACT_KEY).withColumn("audit", F.lit("contact")))
    every = spark.createDataFrame([(a,) for a in audits], "audit string")
    joined = every.join(entity_metrics(tagged), "audit", "left").join(fields, "audit", "left").fillna(0)
    joined = joined.join(reduce(DataFrame.unionByName, pairs), "audit", "left") if pairs else joined.withColumn("records", F.lit(None).cast("long"))
    compared = F.coalesce("records", F.col("both") + F.col("source_only") + F.col("target_only"))
    return (joined.withColumn("comparisons", F.col("fields") * compared)
            .select("audit", *[F.col(m).cast("bigint").alias(m) for m in METRICS]).unpivot("audit", METRICS, "metric", "value"))
