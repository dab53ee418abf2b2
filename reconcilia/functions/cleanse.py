"""Column expressions that cleanse raw export cells.

Every function takes a column (or column name) of raw text and returns a
native Spark expression, so cleansing stays inside whole-stage code generation.
Unless stated otherwise, a blank cell gives null.

A cell is *blank* when it is null, empty after trimming, or one of the words
``nan``, ``none``, ``null`` in any case.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal types: amounts are reported with four places; parsing keeps more so
# sums stay exact.
AMOUNT = T.DecimalType(38, 4)
PARSE = T.DecimalType(38, 10)
RATE = T.DecimalType(38, 6)

# Cell texts that mean "no value", and every way to write them.
BLANK_WORDS = ["nan", "none", "null"]
BLANK_TEXTS = ["", *sorted({"".join(letters) for w in BLANK_WORDS for letters in product(*zip(w, w.upper()))})]

# A decimal number as written in exports: sign, digits, optional fraction.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A plain decimal number: sign, digits, optional point followed by digits.
PLAIN_NUMBER_RE = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- blanks, text

# Characters with the Unicode White_Space property (no-break spaces included).
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def strip(c) -> Column:
    """Trim white space (Unicode aware, so no-break spaces too) from both ends.

    ``btrim`` with an explicit character set, which is much cheaper than a
    regular expression on every cell."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def is_blank(c) -> Column:
    """True for null, empty after trimming, or nan/none/null in any case.

    One look-up of the trimmed text, since this runs on nearly every cell. Parsers
    below do without it where a blank cell cannot pass for a value anyway."""
    return F.coalesce(strip(c).isin(BLANK_TEXTS), F.lit(True))


def nonblank(c) -> Column:
    """The trimmed value, or null when the cell is blank."""
    return F.when(~is_blank(c), strip(c))


def collapse(c) -> Column:
    """Collapse white space runs to one space and trim: only plain spaces are left at
    the ends, which are much cheaper to remove than all white space."""
    return F.trim(F.regexp_replace(col(c), r"(?U)\s+", " "))


def fold(c) -> Column:
    """Collapse white space, trim and lower-case; blank gives null."""
    return F.when(~is_blank(c), F.lower(collapse(c)))


def fold_reason(c) -> Column:
    """Fold a termination reason: straighten curly quotes, fold, then remove one
    pair of matching outer quotes and trim again."""
    straight = F.translate(col(c), "\u2018\u2019\u201c\u201d", "''\"\"")
    folded = F.lower(collapse(straight))
    quoted = folded.rlike(r'^".*"$') | folded.rlike(r"^'.*'$")
    inner = strip(folded.substr(F.lit(2), F.length(folded) - 2))
    return F.when(~is_blank(c), F.when(quoted & (F.length(folded) >= 2), inner).otherwise(folded))


def clean_key(c) -> Column:
    """Employee id join key: no-break spaces to spaces, trimmed, ``123.00`` to
    ``123``. Case and leading zeros are kept; blank gives null."""
    s = strip(F.regexp_replace(col(c), "\u00a0", " "))
    return F.when(~is_blank(s), F.regexp_replace(s, r"^([0-9]+)\.0+$", "$1"))


def strip_punctuation_ascii(c) -> Column:
    """Lower-case; runs of anything but a-z and 0-9 become one space."""
    s = F.trim(F.regexp_replace(F.lower(col(c)), r"[^a-z0-9]+", " "))
    return F.when(s != "", s)


def strip_punctuation_unicode(c) -> Column:
    """Lower-case; runs of anything but Unicode letters and digits become one
    space (underscore counts as a separator)."""
    s = F.trim(F.regexp_replace(F.lower(col(c)), r"[^\p{L}\p{N}]+", " "))
    return F.when(s != "", s)


# ---------------------------------------------------------------- numbers

def _number(text: Column, pattern: str = NUMBER_RE, dtype=PARSE) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def money_text(c) -> Column:
    """Trimmed cell without ``$ , %``, with ``(x)`` rewritten as ``-x``."""
    s = strip(F.translate(col(c), "$,%", ""))
    inner = strip(F.regexp_extract(s, r"^\((.*)\)$", 1))
    return F.when(s.rlike(r"^\(.*\)$"), F.concat(F.lit("-"), inner)).otherwise(s)


def parse_money(c) -> Column:
    """Money as a decimal: null for blank or non-numeric text."""
    return _number(money_text(c))


def ledger_money(c) -> Column:
    """Ledger mode: blank gives 0, numbers parse, other text gives null."""
    return F.when(is_blank(c), F.lit(0).cast(PARSE)).otherwise(_number(money_text(c)))


def money_or_zero(c) -> Column:
    """Ledger amount where blank and text both count as 0."""
    return F.coalesce(parse_money(c), F.lit(0).cast(PARSE))


def money_text_value(c) -> Column:
    """The trimmed original when it is non-blank and not a number."""
    return F.when(~is_blank(c) & parse_money(c).isNull(), strip(c))


def clean_number(c) -> Column:
    """Census number: drop ``$`` and ``,``; a plain decimal number or null."""
    s = strip(F.translate(col(c), "$,", ""))
    return _number(s, PLAIN_NUMBER_RE, RATE)


def clean_number_text(c) -> Column:
    """Folded text of a non-blank census value that is not a number."""
    return F.when(~is_blank(c) & clean_number(c).isNull(), fold(c))


def clean_percent(c) -> Column:
    """Deposit percentage: ``20%`` is 20; without a sign, a magnitude in (0, 1]
    is a fraction and is multiplied by 100 (so ``1`` is 100)."""
    s = strip(F.translate(col(c), "$,", ""))
    signed = s.contains("%")
    before = strip(F.substring_index(s, "%", 1))
    value = _number(F.when(signed, before).otherwise(s), NUMBER_RE, RATE)
    scaled = F.when(signed, value).when((F.abs(value) > 0) & (F.abs(value) <= 1), value * 100) \
        .otherwise(value)
    return scaled.cast(RATE)


# ---------------------------------------------------------------- digits

def digits(c) -> Column:
    """Trim, drop one trailing ``.0``, keep only 0-9; null when none remain."""
    d = F.regexp_replace(F.regexp_replace(strip(c), r"\.0$", ""), r"[^0-9]", "")
    return F.when(d != "", d)


def pad_nine(d: Column) -> Column:
    """Digits left-padded with zeros to 9 when shorter, else unchanged."""
    return F.when(F.length(d) < 9, F.lpad(d, 9, "0")).otherwise(d)


def routing_digits(c) -> Column:
    """Routing number digits, left-padded with zeros to 9 when shorter."""
    return pad_nine(digits(c))


def nine_from_digits(d: Column) -> Column:
    return F.when(F.length(d) < 9, F.lpad(d, 9, "0")).otherwise(F.substring(d, -9, 9))


def ssn_nine(c) -> Column:
    return nine_from_digits(digits(c))


def strip_leading_zeros(d: Column) -> Column:
    s = F.regexp_replace(d, r"^0+", "")
    return F.when(d.isNotNull(), F.when(s == "", F.lit("0")).otherwise(s))


def ssn_plain(c) -> Column:
    return strip_leading_zeros(digits(c))


def zip5(c) -> Column:
    """Left-pad to 5 digits, then keep the first 5."""
    return F.lpad(digits(c), 5, "0")


def zip_plain(c) -> Column:
    return strip_leading_zeros(digits(c))


def phone_digits(c) -> Column:
    return digits(c)


def national_from_digits(d: Column) -> Column:
    national = F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)
    return strip_leading_zeros(national)


def phone_national(c) -> Column:
    return national_from_digits(digits(c))


def last10_from_digits(d: Column) -> Column:
    return F.when(F.length(d) > 10, F.substring(d, -10, 10)).otherwise(d)


def phone_last10(c) -> Column:
    return last10_from_digits(digits(c))


# ---------------------------------------------------------------- dates

# Date layouts in the order they are tried. Each entry: shape of the date
# part, which prefix of the value holds it, and the Spark datetime pattern.
# Anything after the first space or 'T' that follows a numeric date is
# ignored; month names are English and matched in any case.
DATE_LAYOUTS = {
    "yyyy-M-d": (r"^\d{4}-\d{1,2}-\d{1,2}$", "numeric", "y-M-d"),
    "M/d/yyyy": (r"^\d{1,2}/\d{1,2}/\d{4}$", "numeric", "M/d/y"),
    "M-d-yyyy": (r"^\d{1,2}-\d{1,2}-\d{4}$", "numeric", "M-d-y"),
    "yyyy/M/d": (r"^\d{4}/\d{1,2}/\d{1,2}$", "numeric", "y/M/d"),
    "yyyyMMdd": (r"^\d{8}$", "numeric", "yyyyMMdd"),
    "d-MMM-yyyy": (r"^\d{1,2}-[A-Za-z]{3}-\d{4}$", "word", "d-MMM-y"),
    "MMM d, yyyy": (r"^[A-Za-z]{3} \d{1,2} \d{4}$", "spaced", "MMM d y"),
}

# The layouts the pay registers use.
PAY_DATE_LAYOUTS = ["yyyy-M-d", "M/d/yyyy", "d-MMM-yyyy"]


def parse_date(c, layouts=None) -> Column:
    """A valid calendar date read with the first layout whose shape matches;
    null when none matches or the date does not exist (``2/30/2024``)."""
    s = strip(c)
    prefixes = {
        "numeric": F.regexp_replace(s, r"[ T].*$", ""),
        "word": F.initcap(F.lower(F.regexp_extract(s, r"^([0-9]{1,2}-[A-Za-z]{3}-[0-9]{4})(?=$|[ T])", 1))),
        "spaced": F.initcap(F.lower(F.regexp_replace(
            F.regexp_extract(s, r"^([A-Za-z]{3} [0-9]{1,2}, [0-9]{4})(?=$|[ T])", 1), ", ", " "))),
    }
    tries = []
    for name in (layouts or list(DATE_LAYOUTS)):
        shape, prefix, pattern = DATE_LAYOUTS[name]
        text = prefixes[prefix]
        tries.append(F.when(text.rlike(shape), F.try_to_date(text, pattern)))
    return F.coalesce(*tries)


def clean_date(c, layouts=None) -> Column:
    """ISO ``yyyy-MM-dd`` text of a parseable date, else the trimmed value."""
    parsed = parse_date(c, layouts)
    return F.when(~is_blank(c), F.coalesce(F.date_format(parsed, "yyyy-MM-dd"), strip(c)))


# ---------------------------------------------------------------- categorical

def clean_initial(c) -> Column:
    """First ASCII letter anywhere in the value, lower-cased."""
    letter = F.regexp_extract(col(c), r"([A-Za-z])", 1)
    return F.when(~is_blank(c) & (letter != ""), F.lower(letter))


def clean_suffix(c) -> Column:
    s = F.regexp_replace(F.lower(col(c)), r"[^a-z0-9]", "")
    return F.when(~is_blank(c) & (s != ""), s)


def gender_from_fold(f: Column) -> Column:
    return (F.when(f.contains("female") | f.contains("woman"), F.lit("female"))
            .when(f.contains("male") | f.contains("man"), F.lit("male"))
            .otherwise(f))


def clean_gender(c) -> Column:
    return gender_from_fold(fold(c))


def veteran_from_fold(f: Column) -> Column:
    return (F.when(f.contains("not a protected veteran"), F.lit("not a protected veteran"))
            .when(f.contains("protected veteran") & ~f.contains("not"), F.lit("protected veteran"))
            .otherwise(f))


def clean_veteran_status(c) -> Column:
    return veteran_from_fold(fold(c))


# Whole-value job title synonyms: written form -> canonical form.
JOB_TITLE_SYNONYMS = {"admin": "administrator", "management": "manager", "dsp owner": "owner"}


def job_title_from_fold(f: Column) -> Column:
    pairs = []
    for k, v in JOB_TITLE_SYNONYMS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), f), f)


def normalize_job_title(c) -> Column:
    return job_title_from_fold(fold(c))


def pay_compare_from_fold(f: Column) -> Column:
    return (F.when(f.isin("salary", "salaried"), F.lit("salaried"))
            .when(f.isin("hour", "hourly"), F.lit("hourly")).otherwise(f))


def pay_type_compare(c) -> Column:
    return pay_compare_from_fold(fold(c))


def pay_bucket_from_fold(f: Column) -> Column:
    return (F.when(f.contains("hour"), F.lit("hourly"))
            .when(f.contains("salary") | f.contains("salaried"), F.lit("salaried")))


def pay_type_bucket(c) -> Column:
    return pay_bucket_from_fold(fold(c))


def pay_canonical_from_fold(f: Column) -> Column:
    return (F.when(f.contains("hour"), F.lit("hourly"))
            .when(f.contains("salar"), F.lit("salaried")).otherwise(f))


def pay_type_canonical(c) -> Column:
    return pay_canonical_from_fold(fold(c))


def clean_employment_type(c) -> Column:
    return fold(F.translate(col(c), "-", " "))


def employment_status_from_fold(f: Column) -> Column:
    return F.when(f.contains("on leave") | (f == "activated"), F.lit("active")).otherwise(f)


def clean_employment_status(c) -> Column:
    return employment_status_from_fold(fold(c))


def clean_distribution(c) -> Column:
    return distribution_from_fold(fold(c))


def distribution_from_fold(f: Column) -> Column:
    return (F.when((f.contains("flat") & f.contains("dollar")) | f.contains("amount"), F.lit("amount"))
            .when(f.contains("%") | f.contains("percent") | f.contains("age"), F.lit("percentage"))
            .when(f.contains("partial"), F.lit("amount"))
            .when(f.contains("full"), F.lit("percentage"))
            .otherwise(f))


def clean_account_type(c) -> Column:
    s = F.lower(strip(c))
    s = strip(F.regexp_replace(s, r"^(ck|sv)[0-9]+ *- *", ""))
    return F.when(~is_blank(c), s)


def clean_person_name(c) -> Column:
    """``Last, First Middle`` or ``First Middle Last`` to ``first last``; empty
    pieces between commas do not count."""
    def tokens(text):
        return F.filter(F.split(F.regexp_replace(text, r"[^a-z0-9\s]", " "), r"\s+"), lambda t: t != "")

    raw = F.lower(col(c))
    pieces = F.filter(F.split(raw, ","), lambda p: strip(p) != "")
    last = F.try_element_at(tokens(F.get(pieces, F.lit(0))), F.lit(-1))
    first = F.try_element_at(tokens(F.get(pieces, F.lit(1))), F.lit(1))
    words = tokens(raw)
    plain_name = F.when(F.size(words) >= 2, F.concat_ws(" ", F.element_at(words, 1), F.element_at(words, -1))).otherwise(F.try_element_at(words, F.lit(1)))
    name = F.when(raw.contains(","), F.concat_ws(" ", first, last)).otherwise(plain_name)
    return F.when(~is_blank(c) & (name != ""), name)


# ---------------------------------------------------------------- booleans

TRUE_TOKENS = ["yes", "y", "true", "t", "1"]
FALSE_TOKENS = ["no", "n", "false", "f", "0"]


def parse_bool(c, on_off: bool = False) -> Column:
    """True/false from yes/no style tokens; anything else is unknown (null)."""
    v = F.lower(strip(c))
    yes = TRUE_TOKENS + (["on"] if on_off else [])
    no = FALSE_TOKENS + (["off"] if on_off else [])
    return F.when(v.isin(yes), F.lit(True)).when(v.isin(no), F.lit(False))
