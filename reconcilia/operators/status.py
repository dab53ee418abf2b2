"""Status codes and their display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH = "MATCH"
MISMATCH = "MISMATCH"
VALUE_MISSING_TARGET = "VALUE_MISSING_TARGET"
VALUE_MISSING_SOURCE = "VALUE_MISSING_SOURCE"
ENTITY_MISSING_TARGET = "ENTITY_MISSING_TARGET"
ENTITY_MISSING_SOURCE = "ENTITY_MISSING_SOURCE"
COLUMN_MISSING_TARGET = "COLUMN_MISSING_TARGET"
COLUMN_MISSING_SOURCE = "COLUMN_MISSING_SOURCE"
ACTIVE_IN_TARGET = "ACTIVE_IN_TARGET"
TERMINATED_IN_TARGET = "TERMINATED_IN_TARGET"
ACTIVE_IN_SOURCE = "ACTIVE_IN_SOURCE"
TERMINATED_IN_SOURCE = "TERMINATED_IN_SOURCE"

# The statuses a ledger audit (deduction, prior payroll) can give.
LEDGER_STATUSES = [MATCH, MISMATCH, VALUE_MISSING_TARGET, VALUE_MISSING_SOURCE,
                   ENTITY_MISSING_TARGET, ENTITY_MISSING_SOURCE]

# The statuses a field audit (census, payment, contact, withholding) can give.
FIELD_STATUSES = LEDGER_STATUSES + [COLUMN_MISSING_TARGET, COLUMN_MISSING_SOURCE]

# Extra employment-status outcomes of the ranked census audit.
EMPLOYMENT_STATUSES = [ACTIVE_IN_TARGET, TERMINATED_IN_TARGET, ACTIVE_IN_SOURCE,
                       TERMINATED_IN_SOURCE]


def status_labels(source_name: str = "Source", target_name: str = "Target") -> dict[str, str]:
    """Display labels of every status, naming the two systems."""
    s, t = source_name, target_name
    return {
        MATCH: "Data Match",
        MISMATCH: "Data Mismatch",
        VALUE_MISSING_TARGET: f"Value missing in {t} ({s} has value)",
        VALUE_MISSING_SOURCE: f"Value missing in {s} ({t} has value)",
        ENTITY_MISSING_TARGET: f"Employee ID Not Found in {t}",
        ENTITY_MISSING_SOURCE: f"Employee ID Not Found in {s}",
        COLUMN_MISSING_TARGET: f"Column Missing in {t} Sheet",
        COLUMN_MISSING_SOURCE: f"Column Missing in {s} Sheet",
        ACTIVE_IN_TARGET: f"Active in {t}",
        TERMINATED_IN_TARGET: f"Terminated in {t}",
        ACTIVE_IN_SOURCE: f"Active in {s}",
        TERMINATED_IN_SOURCE: f"Terminated in {s}",
    }


def label_column(status: Column, source_name: str, target_name: str) -> Column:
    """Map a status code column to its display label."""
    pairs = []
    for code, label in status_labels(source_name, target_name).items():
        pairs += [F.lit(code), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), status), status)
