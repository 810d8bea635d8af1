"""Column expressions used across the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZIP_LABEL = "Zip Code: "
SNAPSHOT_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN turned into NULL, so means and sorts ignore it."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def zip_from_region(c: Column | str) -> Column:
    """The ZIP text shown for a region label: every literal 'Zip Code: ' removed."""
    return F.replace(col_of(c), F.lit(ZIP_LABEL), F.lit(""))


def snapshot_date_of(path: Column | str) -> Column:
    """The yyyy-mm-dd date carried in a snapshot file's path, as a date."""
    return F.try_to_date(F.regexp_extract(col_of(path), SNAPSHOT_DATE_PATTERN, 1), "yyyy-MM-dd")


def percent_change(start: Column | str, end: Column | str) -> Column:
    """(end - start) / start * 100; NULL when either is NULL or the base is 0."""
    start, end = col_of(start), col_of(end)
    return F.when(start == 0, F.lit(None).cast("double")).otherwise((end - start) / start * F.lit(100.0))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round half to even on x * 10^digits, the way NumPy rounds floats.

    ``F.round`` rounds half up and ``F.bround`` works on the decimal text,
    both of which disagree with binary-float rounding on values such as
    0.85.  Adding 0.0 turns -0.0 into 0.0.
    """
    c = col_of(c)
    scale = float(10 ** digits)
    if digits == 0:
        return F.rint(c) + F.lit(0.0)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def utc_iso_text(ts: Column | str) -> Column:
    """A timestamp as ISO-8601 UTC text with six fraction digits and +00:00.

    The session time zone does not matter: the value is shifted to UTC first.
    """
    shifted = F.to_utc_timestamp(col_of(ts), F.current_timezone())
    return F.concat(F.date_format(shifted, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def plain_decimal_text(c: Column | str) -> Column:
    """A double as the shortest plain decimal text that reads back to it.

    Whole values keep '.0'; exponent notation such as 1.25E7 is spelled out
    in full by moving the point among its digits, so no digit is lost.  NULL
    stays NULL.
    """
    s = col_of(c).cast("string")
    sign, lead, rest, power = (F.regexp_extract(s, r"^(-?)(\d)\.(\d+?)0*E(-?\d+)$", k) for k in range(1, 5))
    power = F.coalesce(power.try_cast("int"), F.lit(0))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), lead, rest)
    behind = F.substring(rest, power + 1, F.length(rest))
    large = F.concat(lead, F.rpad(rest, power, F.lit("0")), F.lit("."),
                     F.when(behind == "", F.lit("0")).otherwise(behind))
    small = F.regexp_replace(small, r"(?<=[1-9])0+$", "")
    return F.when(s.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(s)


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or only white space, any Unicode space counting."""
    return F.regexp_like(col_of(c), F.lit(r"^[\s\p{Z}\x{85}\x{1C}-\x{1F}]*$"))


def is_true(c: Column) -> Column:
    """A predicate where NULL counts as false."""
    return F.coalesce(c, F.lit(False))
