"""Column -> Column helpers.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation; the single exception is ``strip_accents``, a vectorised
pandas helper meant for already-aggregated rows.
"""

from __future__ import annotations

import unicodedata
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- numbers

_WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)\s*$"


def whole_number(c: str | Column) -> Column:
    """Lenient whole-number parse of JSON text.

    A JSON number, or a string of optionally signed digits with surrounding
    white space, becomes INT; anything else (text, empty, null, out of range)
    becomes null instead of failing the job.
    """
    digits = F.regexp_extract(col_(c), _WHOLE_NUMBER, 1)
    return F.when(digits != "", digits.try_cast("int"))


def percentage(part: str | Column, total: str | Column) -> Column:
    """100 * part / total as an exact decimal rounded half-up to DECIMAL(5,2)."""
    ratio = F.try_divide(col_(part).cast("decimal(20,0)") * F.lit(100), col_(total).cast("decimal(20,0)"))
    return F.round(ratio, 2).cast("decimal(5,2)")


# ---------------------------------------------------------------- text

def full_name(forename: str | Column, surname: str | Column) -> Column:
    """Forename, one space, surname; null when either part is null."""
    return F.concat(col_(forename), F.lit(" "), col_(surname))


def split_part(c: str | Column, sep: str, index: int) -> Column:
    """0-based element of ``c`` split on the literal ``sep``; null when absent."""
    return F.get(F.split(col_(c), _regex_literal(sep)), index)


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)


# Load-unit classes of a routing barcode, first fitting rule wins:
# (class, required prefix or None, required length or None); anything else is "O".
LOAD_UNIT_RULES = (
    ("X", None, 32),
    ("C", "81", 10),
    ("T", "45", None),
    ("P", "5", 10),
)
LOAD_UNIT_DEFAULT = "O"


def classify_load_unit(barcode: str | Column) -> Column:
    """Classify a routing barcode by the first rule of ``LOAD_UNIT_RULES`` that fits."""
    b = col_(barcode)
    expr = None
    for klass, prefix, length in LOAD_UNIT_RULES:
        cond = F.lit(True)
        if prefix is not None:
            cond = cond & b.startswith(prefix)
        if length is not None:
            cond = cond & (F.length(b) == length)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(klass)) if expr is None else expr.when(cond, F.lit(klass))
    return expr.otherwise(F.lit(LOAD_UNIT_DEFAULT))


def derive_slot_ref(slot: str | Column, plate: str | Column) -> Column:
    """Fill a missing transport slot reference from a 14-character truck plate.

    When the slot is null and the plate, untrimmed, has exactly 14 characters,
    the slot becomes 'SBS-' plus the last 7 characters of the trimmed plate.
    """
    s, p = col_(slot), col_(plate)
    fill = F.concat(F.lit("SBS-"), F.substring(F.trim(p), -7, 7))
    return F.when(s.isNull() & (F.length(p) == 14), fill).otherwise(s)


# Letters with strokes and ligatures, which have no separate accent to remove.
_BASE_LETTERS = str.maketrans({"ø": "o", "đ": "d", "ħ": "h", "ł": "l", "æ": "ae", "œ": "oe"})


@F.pandas_udf(StringType())
def strip_accents(s: pd.Series) -> pd.Series:
    """Lower-case and remove combining accents (é -> e, ö -> o).

    Vectorised over Arrow batches; meant for small, already-grouped inputs
    such as one row per collation class.
    """

    def fold(v):
        if v is None:
            return None
        decomposed = unicodedata.normalize("NFKD", v)
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold().translate(_BASE_LETTERS)

    return s.map(fold, na_action="ignore")


# ---------------------------------------------------------------- time

def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Both times are truncated to the minute before subtracting, so 00:00:59 to
    00:01:01 is one minute; the result is negative when ``end`` is earlier.
    """
    return F.timestamp_diff(
        "MINUTE",
        F.date_trunc("minute", col_(start).cast("timestamp")),
        F.date_trunc("minute", col_(end).cast("timestamp")),
    )


def hour_band(minutes: str | Column) -> Column:
    """Whole hours in ``minutes``, truncated toward zero (-61 -> -1, 59 -> 0)."""
    m = col_(minutes)
    return F.when(m >= 0, F.floor(m / 60)).otherwise(-F.floor(-m / 60)).cast("bigint")


def ts_literal(value: datetime) -> Column:
    """A TIMESTAMP literal read in the session time zone (independent of the Python process zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def ntz(value: datetime) -> Column:
    """A zone-less timestamp literal, for comparisons with TIMESTAMP_NTZ columns."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def day_offset(as_of: datetime, days_back: int, hour: int = 6) -> datetime:
    """``as_of``'s calendar date minus ``days_back`` days, at ``hour`` o'clock."""
    midnight = datetime(as_of.year, as_of.month, as_of.day)
    return midnight - timedelta(days=days_back) + timedelta(hours=hour)


def business_day(ts: str | Column, start_hour: int = 6) -> Column:
    """The business day of a timestamp when days run from ``start_hour`` to ``start_hour``."""
    return F.to_date(col_(ts) - F.make_dt_interval(F.lit(0), F.lit(start_hour)))


def whole_days_since(ts: str | Column, as_of: datetime) -> Column:
    """Whole days elapsed from ``ts`` to ``as_of`` (fractions dropped toward zero)."""
    seconds = F.unix_timestamp(ntz(as_of).cast("timestamp")) - F.unix_timestamp(col_(ts).cast("timestamp"))
    return F.when(seconds >= 0, F.floor(seconds / 86400)).otherwise(-F.floor(-seconds / 86400)).cast("bigint")


def add_months_keep_end(d: str | Column, months: int) -> Column:
    """Add calendar months; a month-end input stays a month end (28 Feb -> 31 Aug)."""
    c = col_(d)
    shifted = F.add_months(c, months)
    return F.when(F.last_day(c) == F.to_date(c), F.last_day(shifted)).otherwise(shifted)
