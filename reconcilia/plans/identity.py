"""Employees that stand under different ids in the two systems.

An id that lost its leading zeros or was typed anew makes one person appear as
missing on both sides. Here such ids are linked by what else agrees: the id
without leading zeros, the social security number, or name and birth date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C
from reconcilia.sources.tables import read_export

AGREEMENTS = ["same_id", "same_ssn", "same_person"]
BLOCK = 2048


def identifying_values(census: DataFrame, id_column: str, ssn: str, person: list[str]) -> DataFrame:
    """(entity, kind, value) of everything that identifies an employee. ``person`` names
    the columns of first name, last name and birth date, which count together."""
    first, last, birth = person
    whole = F.struct(C.fold(first), C.fold(last), C.clean_date(birth))
    blank = reduce(lambda a, b: a | b, [C.is_blank(c) for c in person])
    entity = C.clean_key(id_column)
    values = [F.regexp_replace(entity, "^0+", ""), C.ssn_nine(ssn), F.when(~blank, F.to_json(whole))]
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in zip(AGREEMENTS, values)])
    return census.select(entity.alias("entity"), F.inline(kinds)).where("entity is not null and value is not null").distinct()


def match_ids(source: DataFrame, target: DataFrame, block: int = BLOCK) -> DataFrame:
    """Ids of ``source`` and ``target`` (each ``entity``, ``kind``, ``value``) that exist on
    one side only and agree in a value, one row per pair.

    A value that very many employees share, such as a dummy number, is dealt into
    blocks of both sides that meet in tasks of their own.
    """
    only = lambda side, other: side.join(other.select("entity").distinct(), "entity", "left_anti")
    source, target = only(source, target), only(target, source)
    value = ["kind", "value"]
    sizes = (source.groupBy(*value).agg(F.ceil(F.count("*") / block).alias("source_blocks"))
             .join(target.groupBy(*value).agg(F.ceil(F.count("*") / block).alias("target_blocks")), value))
    own = lambda n: F.pmod(F.xxhash64("entity"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    s = source.join(sizes, value).select(*value, F.col("entity").alias("source_entity"), own("source_blocks").alias("i"), every("target_blocks").alias("j"))
    t = target.join(sizes, value).select(*value, F.col("entity").alias("target_entity"), own("target_blocks").alias("j"), every("source_blocks").alias("i"))
    pair = ["source_entity", "target_entity"]
    pairs = s.join(t, [*value, "i", "j"]).groupBy(*pair).agg(*[F.bool_or(F.col("kind") == kind).alias(kind) for kind in AGREEMENTS])
    for entity in pair:
        often = pairs.groupBy(entity).agg((F.count("*") > 1).alias(f"{entity}_again")).where(f"{entity}_again")
        pairs = pairs.join(often, entity, "left")
    again = F.coalesce("source_entity_again", "target_entity_again", F.lit(False))
    return pairs.select(*pair, *AGREEMENTS, again.alias("ambiguous"))


def match_missing_employees(spark: SparkSession, tables: str) -> DataFrame:
    """Employees missing in each census who are probably the same person."""
    source = identifying_values(read_export(spark, tables, "src_positions"), "associate_id", "tax_id_ssn",
                                ["legal_first_name", "legal_last_name", "birth_date"])
    target = identifying_values(read_export(spark, tables, "tgt_census"), "employee_id", "ssn", ["first_name", "last_name", "date_of_birth"])
    return match_ids(source, target)
