"""A corpus pipeline for language-model training, one operator per stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before kept and the folder of tables, and returns documents with the
same columns; the last returns their token counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reconcilia.llm.byte_pairs import token_digests
from reconcilia.llm.near_duplicates import drop_near_duplicates
from reconcilia.llm.personal_data import mask_personal_data
from reconcilia.llm.quality_rules import reject_low_quality
from reconcilia.llm.source_mix import mixed_documents
from reconcilia.session import saved


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return reject_low_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take documents, some repeatedly, by their sources' target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the texts and decode them again."""
    return token_digests(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality_rules", quality),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("source_mix", mix),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``tables``. Every stage
    but the last is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables), name)
    return STAGES[-1][1](spark, docs, tables)
