"""Typing of raw upload text: numbers, dates and timestamps.

Uploaded files arrive as text. These column functions turn that text into
typed values with built-in Spark expressions only, so every cast stays inside
whole-stage code generation. Every function is total: text that does not fit
gives null, never an error, which keeps ANSI mode on without failing a load.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sixteen date formats an upload can declare: the orders d-M-y, M-d-y,
# y-d-M and y-M-d, each with '/' or '-' and with a two- or four-digit year.
DATE_FORMATS = (
    "dd/MM/yyyy", "dd-MM-yyyy", "dd/MM/yy", "dd-MM-yy",
    "MM/dd/yyyy", "MM-dd-yyyy", "MM/dd/yy", "MM-dd-yy",
    "yyyy/dd/MM", "yyyy-dd-MM", "yy/dd/MM", "yy-dd-MM",
    "yyyy/MM/dd", "yyyy-MM-dd", "yy/MM/dd", "yy-MM-dd",
)

# Optional minus, digits, then optionally one '.' or ',' and more digits.
NUMBER_PATTERN = r"^-?[0-9]+([.,][0-9]+)?$"
# Optional minus and digits only.
INTEGER_PATTERN = r"^-?[0-9]+$"
# A time of day after the date: HH:mm:ss with an optional fraction.
TIME_PATTERN = r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(\.([0-9]{1,6}))?"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text without surrounding spaces; blank text becomes null."""
    t = F.trim(as_column(c))
    return F.when(t != "", t)


def is_integer_text(c: Column | str) -> Column:
    return trimmed(c).rlike(INTEGER_PATTERN)


def is_number_text(c: Column | str) -> Column:
    return trimmed(c).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """Decimal text with a point or a comma as the mark, as a double."""
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_PATTERN), F.translate(t, ",", ".").cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Integer text ('07' is 7) as a bigint; overflow gives null."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))




def parse_date(c: Column | str, fmt: Column | str) -> Column:
    """Parse date text in a format given per row (a column or its name) or for all rows.

    The text must have the format's exact digit layout and name a real
    calendar day; two-digit years mean 20yy. Instead of one parser per
    format, the day, month and year digits are cut out at the positions the
    format names and read by one constant ISO parser, which keeps the
    expression small enough for code generation when it is used per column.
    """
    t = trimmed(c)
    f = F.lit(fmt) if isinstance(fmt, str) and fmt in DATE_FORMATS else as_column(fmt)
    same_layout = F.translate(t, "012345678", "999999999") == F.translate(f, "dMy", "999")
    year_len = F.when(F.instr(f, "yyyy") > 0, F.lit(4)).otherwise(F.lit(2))
    year = t.substr(F.instr(f, "yy"), year_len)
    year4 = F.when(year_len == 2, F.concat(F.lit("20"), year)).otherwise(year)
    iso = F.concat_ws("-", year4, t.substr(F.instr(f, "MM"), F.lit(2)), t.substr(F.instr(f, "dd"), F.lit(2)))
    cheap = f.isin(*DATE_FORMATS) & (F.length(t) == F.length(f))
    return F.when(cheap & same_layout, F.try_to_date(iso, "yyyy-MM-dd"))


def parse_timestamp(c: Column | str, fmt: Column | str) -> Column:
    """Parse '<date> HH:mm:ss[.fraction]' as a timestamp without time zone.

    The date part follows ``parse_date``; whole seconds parse as well as
    fractions of up to six digits. The result does not depend on the
    session time zone.
    """
    t = trimmed(c)
    # One match tells whether the text fits; its parts then stand at known places around its only space.
    ok = t.rlike(r"^\S+ " + TIME_PATTERN + "$")
    day = parse_date(F.substring_index(t, " ", 1), fmt)
    clock = F.substring_index(t, " ", -1)
    hours, minutes, seconds = (F.substring(clock, at, 2).try_cast("int") for at in (1, 4, 7))
    micros = F.rpad(F.substring(clock, 10, 6), 6, "0").try_cast("int")
    offset = F.make_dt_interval(F.lit(0), hours, minutes,
                                (seconds * 1_000_000 + micros).cast("decimal(18,0)") / 1_000_000)
    return F.when(ok & day.isNotNull(), day.cast("timestamp_ntz") + offset)
