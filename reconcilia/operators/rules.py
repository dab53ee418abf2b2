"""Comparison rules: how two cleansed values are judged equal, and the status
chains that turn aligned cells into statuses.

A field's rule is chosen once, on the driver, from its name; the chosen rule is
a native expression, so comparison never leaves generated code.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from reconcilia.functions import cleanse as C
from reconcilia.operators import status as S

# Source termination reasons that a target reason of 'other' stands for in the
# ranked census audit.
OTHER_TERMINATION_REASONS = [
    "quit without notice", "no reason given", "misconduct", "abandoned job",
    "advancement (better job with higher pay)", "no-show (never started employment)",
    "performance", "personal", "scheduling conflicts (schedules don't work)", "attendance",
]

TERMINATED_WORDS = ["deceased", "terminated", "retired"]


def _any_contains(c: Column, words: list[str]) -> Column:
    out = None
    for w in words:
        out = c.contains(w) if out is None else (out | c.contains(w))
    return out


def employment_status_status(source: Column, target: Column) -> Column:
    """Status of an employment status pair (folded values, blank as null),
    with the active/leave and terminated/retired/deceased equivalences."""
    s, t = source, target
    same = ((s == t) | (t.startswith("active") & s.contains("leave"))
            | (t.startswith("terminated") & _any_contains(s, TERMINATED_WORDS)))
    return (F.when(s.isNull() & t.isNull(), F.lit(S.MATCH))
            .when(s.isNull(), F.lit(S.VALUE_MISSING_SOURCE))
            .when(same, F.lit(S.MATCH))
            .when(t.startswith("active"), F.lit(S.ACTIVE_IN_TARGET))
            .when(t.startswith("terminated"), F.lit(S.TERMINATED_IN_TARGET))
            .when(t.isNull(), F.when(_any_contains(s, TERMINATED_WORDS), F.lit(S.TERMINATED_IN_SOURCE))
                  .otherwise(F.lit(S.ACTIVE_IN_SOURCE)))
            .otherwise(F.lit(S.MISMATCH)))


def termination_ranked_match(source: Column, target: Column) -> Column:
    """Folded reasons ('' when blank) agree: equal, or target 'other' and the
    source is one of the reasons 'other' stands for."""
    return (source == target) | ((target == "other") & source.isin(OTHER_TERMINATION_REASONS))


def termination_first_match(source: Column, target: Column) -> Column:
    """Folded reasons ('' when blank): 'other' matches anything; involuntary
    and voluntary must agree; otherwise equality."""
    s, t = source, target
    inv = s.contains("involuntary") | t.contains("involuntary")
    vol = s.contains("voluntary") | t.contains("voluntary")
    return (F.when(((s == "") & (t == "")) | (t == "other"), F.lit(True))
            .when(inv, s.contains("involuntary") & t.contains("involuntary"))
            .when(vol, s.contains("voluntary") & t.contains("voluntary"))
            .otherwise(s == t))


def numeric_match_strict(source_raw: Column, target_raw: Column) -> Column:
    """Both blank; or both numbers within 1e-9; or neither a number and equal
    folded texts."""
    a, b = C.clean_number(source_raw), C.clean_number(target_raw)
    both_blank = C.is_blank(source_raw) & C.is_blank(target_raw)
    return (F.when(both_blank, F.lit(True))
            .when(a.isNotNull() & b.isNotNull(), F.abs(a - b) <= F.lit(1e-9).cast(C.RATE))
            .when(a.isNull() & b.isNull() & ~C.is_blank(source_raw) & ~C.is_blank(target_raw),
                  C.fold(source_raw) == C.fold(target_raw))
            .otherwise(F.lit(False)))


def numeric_match_cent(source_raw: Column, target_raw: Column) -> Column:
    """Both blank; or both numbers equal or under one cent apart; or equal
    folded texts."""
    a, b = C.clean_number(source_raw), C.clean_number(target_raw)
    both_blank = C.is_blank(source_raw) & C.is_blank(target_raw)
    return (F.when(both_blank, F.lit(True))
            .when(C.is_blank(source_raw) | C.is_blank(target_raw), F.lit(False))
            .when(a.isNotNull() & b.isNotNull(), (a == b) | (F.abs(a - b) < F.lit(0.01)))
            .otherwise(C.fold(source_raw) == C.fold(target_raw)))


# ---------------------------------------------------------------- pay-type waivers

def _field_words(field: str) -> str:
    return " ".join(field.replace("_", " ").lower().split())


def is_annual_salary_field(field: str) -> bool:
    return "annual salary" in _field_words(field)


def is_hourly_rate_field(field: str) -> bool:
    f = _field_words(field)
    return "hourly pay rate" in f or "hourly rate" in f


def is_weekly_hours_field(field: str) -> bool:
    f = _field_words(field)
    return "hours per week" in f or "working hours" in f


def waived_ranked(field: str, bucket: Column, target_blank: Column) -> Column:
    """Ranked audit: annual salary is waived for hourly staff and the hourly
    rate for salaried staff, only when the target value is blank."""
    if is_annual_salary_field(field):
        return F.coalesce((bucket == "hourly") & target_blank, F.lit(False))
    if is_hourly_rate_field(field):
        return F.coalesce((bucket == "salaried") & target_blank, F.lit(False))
    return F.lit(False)


def waived_first(field: str, canonical: Column) -> Column:
    """First-record audit: annual salary is waived for hourly staff; hourly rate
    and weekly hours for salaried staff, regardless of values."""
    f = _field_words(field)
    if "annual salary" in f:
        return F.coalesce(canonical == "hourly", F.lit(False))
    if ("hourly" in f and "rate" in f) or is_weekly_hours_field(field):
        return F.coalesce(canonical == "salaried", F.lit(False))
    return F.lit(False)


# ---------------------------------------------------------------- profiles
#
# A field audit first expands to one row per cell, then *prepares* each side's
# value once (trimmed, blank flag, folded text, digits, number) into named
# columns; every normal form below is a small expression over those columns,
# selected by the field's rule kind with one CASE. Generated code therefore
# grows with the number of rule kinds, not with the number of mapped fields.
# Digits and numbers are parsed only for the rule kinds that read them.

DIGIT_KINDS = ["ssn", "phone", "zip", "routing", "account_number"]
NUMBER_KINDS = ["number", "numeric"]


def prepare(value: Column, prefix: str, number=C.clean_number, kind: str = "kind") -> list[Column]:
    """The shared intermediate forms of one side's value, as named columns; the
    column ``kind`` holds the cell's rule kind."""
    return [value.alias(prefix + "raw"), C.is_blank(value).alias(prefix + "blank"),
            C.strip(value).alias(prefix + "trim"), C.fold(value).alias(prefix + "fold"),
            F.when(F.col(kind).isin(DIGIT_KINDS), C.digits(value)).alias(prefix + "digits"),
            F.when(F.col(kind).isin(NUMBER_KINDS), number(value)).alias(prefix + "num")]


class Prepared:
    """Accessor for one side's prepared columns."""

    def __init__(self, prefix: str):
        self.prefix = prefix

    def __getattr__(self, name: str) -> Column:
        return F.col(self.prefix + name)


def _initial(p: Prepared) -> Column:
    letter = F.regexp_extract(p.raw, r"([A-Za-z])", 1)
    return F.when(~p.blank & (letter != ""), F.lower(letter))


def _date(p: Prepared) -> Column:
    return F.when(~p.blank, F.coalesce(F.date_format(C.parse_date(p.trim), "yyyy-MM-dd"), p.trim))


def _number(p: Prepared) -> Column:
    return F.coalesce(p.num.cast("string"), F.when(~p.blank, p.fold))


# Normal forms of the ranked census profile, by rule kind.
RANKED_FORMS = {
    "pay_type": lambda p: C.pay_compare_from_fold(p.fold),
    "initial": _initial,
    "gender": lambda p: C.gender_from_fold(p.fold),
    "veteran": lambda p: C.veteran_from_fold(p.fold),
    "title": lambda p: C.job_title_from_fold(p.fold),
    "ssn": lambda p: C.nine_from_digits(p.digits),
    "phone": lambda p: p.digits,
    "zip": lambda p: F.lpad(p.digits, 5, "0"),
    "date": _date,
    "number": _number,
    "text": lambda p: p.fold,
}

# Kind of a ranked field: the first keyword found in its lower-cased name.
RANKED_KEYWORDS = [
    ("pay_type", ["pay type"]),
    ("initial", ["middle initial"]),
    ("gender", ["gender"]),
    ("veteran", ["veteran"]),
    ("title", ["job title", "position title"]),
    ("ssn", ["ssn", "tax id"]),
    ("phone", ["phone"]),
    ("zip", ["zip", "postal"]),
    ("date", ["date", "dob", "birth", "doh", "hire"]),
    ("number", ["salary", "rate", "hours", "amount"]),
]


def ranked_kind(field: str) -> str:
    f = field.lower()
    for kind, words in RANKED_KEYWORDS:
        if any(w in f for w in words):
            return kind
    return "text"


# Normal forms of the first-record census profile; 'reason' and 'numeric' are
# judged by their own match rules instead of form equality.
FIRST_FORMS = {
    "status": lambda p: C.employment_status_from_fold(p.fold),
    "pay_type": lambda p: C.pay_canonical_from_fold(p.fold),
    "employment_type": lambda p: F.when(~p.blank, F.lower(C.collapse(F.translate(p.raw, "-", " ")))),
    "initial": _initial,
    "suffix": lambda p: C.clean_suffix(p.raw),
    "ssn": lambda p: C.strip_leading_zeros(p.digits),
    "phone": lambda p: C.national_from_digits(p.digits),
    "zip": lambda p: C.strip_leading_zeros(p.digits),
    "date": _date,
    "text": lambda p: p.fold,
}


def first_kind(field: str) -> str:
    f = field.lower()
    if "termination reason" in f:
        return "reason"
    checks = [
        ("status", "employment status" in f),
        ("pay_type", "pay type" in f),
        ("employment_type", "employment type" in f),
        ("initial", "middle" in f and "initial" in f),
        ("suffix", "suffix" in f),
        ("ssn", "ssn" in f),
        ("phone", "phone" in f),
        ("zip", "zip" in f),
        ("date", any(w in f for w in ["date", "dob", "birth", "effective", "doh", "hire", "termination"])),
        ("numeric", any(w in f for w in ["salary", "rate", "hours", "amount", "percent", "digits"])),
    ]
    for kind, hit in checks:
        if hit:
            return kind
    return "text"


def chosen_kind(by_name: Callable[[str], str], kinds: Collection[str], overrides: dict[str, str] | None) -> Callable[[str], str]:
    """The rule kind of a field: the one that ``overrides`` names, else the one that
    its name selects."""
    unknown = set((overrides or {}).values()) - set(kinds)
    if unknown:
        raise ValueError(f"no such rule kind in this profile: {', '.join(sorted(unknown))}; there are {', '.join(kinds)}")
    return lambda field: (overrides or {}).get(field) or by_name(field)


def by_kind(kind: Column, p: Prepared, forms: dict) -> Column:
    """One CASE over rule kinds applied to prepared columns."""
    out = None
    for name, fn in forms.items():
        out = F.when(kind == name, fn(p)) if out is None else out.when(kind == name, fn(p))
    return out


def prepared_strict_match(s: Prepared, t: Prepared) -> Column:
    """Strict numeric rule over prepared columns."""
    return (F.when(s.blank & t.blank, F.lit(True))
            .when(s.num.isNotNull() & t.num.isNotNull(), F.abs(s.num - t.num) <= F.lit(1e-9).cast(C.RATE))
            .when(s.num.isNull() & t.num.isNull() & ~s.blank & ~t.blank, s.fold == t.fold)
            .otherwise(F.lit(False)))


def general_status(in_source: Column, in_target: Column, src_col: Column, tgt_col: Column,
                   same: Column, source_blank: Column, target_blank: Column) -> Column:
    """The general status chain of field audits."""
    return (F.when(~in_source, F.lit(S.ENTITY_MISSING_SOURCE))
            .when(~in_target, F.lit(S.ENTITY_MISSING_TARGET))
            .when(~src_col, F.lit(S.COLUMN_MISSING_SOURCE))
            .when(~tgt_col, F.lit(S.COLUMN_MISSING_TARGET))
            .when(same, F.lit(S.MATCH))
            .when(target_blank, F.lit(S.VALUE_MISSING_TARGET))
            .when(source_blank, F.lit(S.VALUE_MISSING_SOURCE))
            .otherwise(F.lit(S.MISMATCH)))
