"""Export headers and field mappings.

Mapping sheets name raw export headers; ``export_headers`` tells which column
each raw header stands for. Both tables are configuration of fixed size, so
they are resolved with small joins here and then collected (size-checked) to
generate the projections of the audits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C

KEY_FIELD = "employee id"


def light_header(c) -> Column:
    """Trim, newline to space, trim again."""
    return C.strip(F.regexp_replace(C.strip(c), r"\n", " "))


def full_header(c) -> Column:
    """CR, LF and no-break space to spaces, curly quotes straightened, white
    space collapsed, trimmed, ``*`` removed, outer double then single quotes
    stripped."""
    s = F.regexp_replace(C.col(c), "[\\r\\n\\u00a0]", " ")
    s = F.translate(s, "\u2018\u2019\u201c\u201d", "''\"\"")
    s = C.strip(F.regexp_replace(s, r"(?U)\s+", " "))
    s = F.regexp_replace(s, r"\*", "")
    s = F.regexp_replace(s, r'^"+|"+$', "")
    s = F.regexp_replace(s, r"^'+|'+$", "")
    return s


def normalized_headers(headers: DataFrame) -> DataFrame:
    """Each header in light and full form, flagging collisions within a table."""
    w = Window.partitionBy("table_name", F.lower("full_name"))
    return (headers.select("table_name", "column_name", "header_position",
                           F.col("header").alias("raw_name"),
                           light_header("header").alias("light_name"),
                           full_header("header").alias("full_name"))
            .withColumn("collides", F.count(F.lit(1)).over(w) > 1))


def clean_mapping(mapping: DataFrame, sheets=("census", "payment", "contact", "withholding")) -> DataFrame:
    """Trim names, drop blank pairs, drop the key row of field sheets and keep
    the first row per target field (per identical pair for withholding)."""
    m = (mapping.filter(F.col("sheet").isin(*sheets))
         .select("sheet", "row_no", C.nonblank("target_name").alias("target_name"),
                 C.nonblank("source_name").alias("source_name"))
         .filter(F.col("target_name").isNotNull() & F.col("source_name").isNotNull()))
    field_sheet = F.col("sheet") != "withholding"
    m = m.filter(~(field_sheet & (F.lower("target_name") == KEY_FIELD)))
    first = F.min("row_no").over(Window.partitionBy(
        "sheet", "target_name", F.when(~field_sheet, F.col("source_name"))))
    return m.withColumn("_first", first).filter(F.col("row_no") == F.col("_first")).drop("_first")


def key_row(mapping: DataFrame, sheet: str) -> DataFrame:
    """The mapping row that names the employee id columns of a field sheet."""
    return (mapping.filter((F.col("sheet") == sheet)
                           & (F.lower(C.strip("target_name")) == KEY_FIELD)))


def _label_parts(label: Column) -> tuple[Column, Column]:
    """Label parts split on parentheses, the word 'or', '/', ',' and ';', and
    parts split on a spaced dash; all trimmed, blanks dropped."""
    parts = F.split(label, r"[(),/;]|\bor\b")
    dash = F.split(label, r" - ")
    clean = lambda arr: F.filter(F.transform(arr, lambda p: C.strip(p)), lambda p: p != "")
    return clean(parts), clean(dash)


def resolve_labels(cleaned: DataFrame, headers: DataFrame, sheet_tables: dict[str, str]) -> DataFrame:
    """Resolve each mapping row's source label to a source column.

    Rules, first with a hit wins and within a rule the first header in column
    order: equal; equal to a part; equal to a dash part; containment either
    way. Compared after full normalization, ignoring case. The join is on the
    table name only, between two configuration tables of fixed size.
    """
    table_of = F.create_map(*[x for s, t in sheet_tables.items() for x in (F.lit(s), F.lit(t))])
    m = (cleaned.filter(F.col("sheet").isin(*sheet_tables))
         .withColumn("table_name", F.try_element_at(table_of, F.col("sheet")))
         .withColumn("_label", F.lower(full_header("source_name"))))
    parts, dash = _label_parts(F.col("_label"))
    m = m.withColumn("_parts", parts).withColumn("_dash", dash)
    h = headers.select("table_name", "column_name", "header_position",
                                         F.lower(full_header("header")).alias("_h"))
    pairs = m.join(h, "table_name", "left")
    hh, lab = F.col("_h"), F.col("_label")
    rule = (F.when(hh == lab, 1)
            .when(F.array_contains(F.col("_parts"), hh), 2)
            .when(F.array_contains(F.col("_dash"), hh), 3)
            .when(hh.contains(lab) | lab.contains(hh), 4))
    ranked = pairs.withColumn("_rule", rule)
    best = F.min_by(F.col("column_name"), F.when(F.col("_rule").isNotNull(),
                                                  F.struct(F.col("_rule"), F.col("header_position"))))
    return (ranked.groupBy("sheet", "row_no", "target_name", "source_name")
            .agg(best.alias("resolved_column")))


def header_lookup(headers: DataFrame, table: str) -> dict[str, str]:
    """Lower-cased full-form header -> column name, first in column order."""
    rows = (headers.filter(F.col("table_name") == table)
            .select(F.lower(full_header("header")).alias("h"), "column_name",
                    "header_position").collect())
    out: dict[str, str] = {}
    for r in sorted(rows, key=lambda r: r["header_position"]):
        out.setdefault(r["h"], r["column_name"])
    return out


def normalize_name(name: str) -> str:
    """Driver-side twin of :func:`full_header` for binding mapping names."""
    import re

    s = re.sub(r"[\r\n\u00a0]", " ", name or "")
    s = s.translate(str.maketrans({"\u2018": "'", "\u2019": "'", "\u201c": '"', "\u201d": '"'}))
    s = re.sub(r"\s+", " ", s).strip().replace("*", "")
    s = re.sub(r'^"+|"+$', "", s)
    s = re.sub(r"^'+|'+$", "", s)
    return s.lower()
