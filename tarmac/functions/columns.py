"""Column expressions used by every analysis.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent, with
# surrounding spaces allowed. Used to gate casts, since a cast to double also
# accepts forms such as "12d" or "NaN" that are not numbers in a flight line.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# One to four digits: a scheduled time that may lack its leading zeros.
SHORT_TIME_PATTERN = r"^[0-9]{1,4}$"

# A time from 0000 to 2359 that may lack its leading zeros.
CLOCK_PATTERN = r"^(([01]?[0-9]|2[0-3])?[0-5])?[0-9]$"

# The scheduled time that separates morning first legs from afternoon
# second legs; a leg at exactly this time is in neither.
NOON = "1200"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def operated(cancelled: Column | str = "cancelled") -> Column:
    """True for flights that operated: the cancelled flag is exactly 0.

    A NULL or unexpected flag is not operated (the predicate is NULL or false).
    """
    return _col(cancelled) == 0


def padded_time(t: Column | str) -> Column:
    """Scheduled time with one to four digits left-padded to four with zeros.

    NULL stays NULL; any other text is returned unchanged.
    """
    t = _col(t)
    return F.when(t.rlike(SHORT_TIME_PATTERN), F.lpad(t, 4, "0")).otherwise(t)


def minute_of_day(t: Column | str) -> Column:
    """Minutes from midnight of a scheduled time of one to four digits; NULL unless a clock can show it."""
    number = _col(t).try_cast("int")
    return F.when(_col(t).rlike(CLOCK_PATTERN), number - 40 * F.floor(number / 100).cast("int"))


def is_morning(t: Column | str) -> Column:
    """Padded time strictly before noon; NULL or non-digit text is never morning."""
    p = padded_time(t)
    return F.coalesce(p.rlike(SHORT_TIME_PATTERN) & (p < F.lit(NOON)), F.lit(False))


def is_afternoon(t: Column | str) -> Column:
    """Padded time strictly after noon; NULL or non-digit text is never afternoon."""
    p = padded_time(t)
    return F.coalesce(p.rlike(SHORT_TIME_PATTERN) & (p > F.lit(NOON)), F.lit(False))


def leg_delay(dep: Column | str = "dep_delay", arr: Column | str = "arr_delay", fill_unknown: bool = False) -> Column:
    """Departure plus arrival delay of one leg.

    With ``fill_unknown`` an unknown delay counts as on time (0); otherwise the
    sum is NULL when either part is unknown.
    """
    dep, arr = _col(dep), _col(arr)
    if fill_unknown:
        return F.coalesce(dep, F.lit(0.0)) + F.coalesce(arr, F.lit(0.0))
    return dep + arr


def flight_label(carrier: Column | str = "carrier", number: Column | str = "flight_num") -> Column:
    """Carrier directly followed by flight number, e.g. ``CB20``; NULL if either is NULL."""
    return F.concat(_col(carrier), _col(number))


def route_label(x: Column | str, y: Column | str, z: Column | str) -> Column:
    """Two-leg route ``X-Y-Z``; NULL if any airport is NULL."""
    return F.concat(_col(x), F.lit("-"), _col(y), F.lit("-"), _col(z))


def whole_minutes(x: Column | str) -> Column:
    """Truncate toward zero to a whole number: -2.7 gives -2, 2.7 gives 2."""
    return _col(x).cast("long")


def is_number(text: Column | str) -> Column:
    """True if the text reads as a decimal number (surrounding spaces allowed)."""
    return F.coalesce(_col(text).rlike(NUMBER_PATTERN), F.lit(False))


def to_number(text: Column | str) -> Column:
    """Text to double, NULL unless it reads as a decimal number."""
    t = _col(text)
    return F.when(is_number(t), F.trim(t).cast("double"))


def is_whole_number(text: Column | str) -> Column:
    """True if the text is a number whose value is a whole number in int range."""
    v = to_number(text)
    return F.coalesce(
        (v == F.floor(v)) & (v >= F.lit(-2147483648.0)) & (v <= F.lit(2147483647.0)),
        F.lit(False),
    )


def is_blank(text: Column | str) -> Column:
    """Empty or white-space-only text."""
    return F.trim(_col(text)) == F.lit("")


def optional_time(text: Column | str) -> Column:
    """Time field: blank gives NULL, one to four digits are padded, other text kept."""
    t = _col(text)
    return F.when(~is_blank(t), padded_time(t))


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Calendar date of year, month and day; NULL if they form no date."""
    text = F.concat_ws("-", _col(year).cast("string"), _col(month).cast("string"), _col(day).cast("string"))
    return F.try_to_date(text, "y-M-d")


def two_decimals(x: Column | str) -> Column:
    """Number with exactly two decimals and no grouping, e.g. ``-2.00``; NULL stays NULL.

    Whole numbers, which most delays are, take a short way, since formatting is slow.
    The last guard matters: formatting a NULL would print a truncated ``null``.
    """
    v = _col(x).cast("double")
    whole = v.try_cast("int")
    return (
        F.when((v == whole) & (whole != 0), F.concat(whole.cast("string"), F.lit(".00")))
        .when(v == 0, F.concat(v.cast("string"), F.lit("0")))  # zero may have a sign
        .when(v.isNotNull(), F.format_string("%.2f", v))
    )


def exact_decimals(x: Column | str) -> Column:
    """Number with two decimals, or with as many as its value needs."""
    v = _col(x).cast("double")
    short = two_decimals(v)
    return F.when(short.cast("double") == v, short).otherwise(v.cast("string"))


def encode_line(df_cols: dict[str, Column] | None = None) -> Column:
    """Thirteen-field comma-separated flight line of a typed flight.

    Integers are written plainly, text as stored, delays and the cancelled
    flag with two decimals, and NULL as an empty field.
    """
    c = df_cols or {}

    def pick(name: str) -> Column:
        return c.get(name, F.col(name))

    fields = [
        pick("year").cast("string"),
        pick("month").cast("string"),
        pick("day").cast("string"),
        pick("weekday").cast("string"),
        pick("carrier"),
        pick("flight_num"),
        pick("origin"),
        pick("dest"),
        pick("dep_time"),
        two_decimals(pick("dep_delay")),
        pick("arr_time"),
        two_decimals(pick("arr_delay")),
        two_decimals(pick("cancelled")),
    ]
    return F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])
