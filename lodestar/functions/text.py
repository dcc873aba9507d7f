"""Text parsing and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers: an optional minus sign followed by ASCII digits only.
WHOLE_NUMBER = r"^-?[0-9]+$"
# Plain decimal numbers: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Accepted order-time layouts: date, 'T' or one space, time, optional fraction
# of up to 6 digits, then nothing, 'Z' or '+00:00'.
ORDER_TIME = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
              r"(\.[0-9]{1,6})?(Z|\+00:00)?$")


# ASCII white space, which trimming removes at both ends.
SPACES = " \t\n\x0b\f\r"


def trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(SPACES))


def parse_whole(c: Column) -> Column:
    """Trimmed text read as a whole number, or null when it is not one."""
    t = trimmed(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def is_whole(c: Column) -> Column:
    return F.coalesce(trimmed(c).rlike(WHOLE_NUMBER), F.lit(False))


def parse_order_time(c: Column) -> Column:
    """Parse an order time text in one of the accepted layouts as a UTC instant.

    Any other text (empty, invalid month or day, other layouts) gives null."""
    body = F.regexp_replace(F.regexp_replace(c, r"(Z|\+00:00)$", ""), "T", " ")
    return F.when(c.rlike(ORDER_TIME), F.concat(body, F.lit("Z")).try_cast("timestamp"))


def batch_time(batch_id: Column) -> Column:
    """UTC minute encoded in a batch id 'batch-YYYYMMDDTHHMM'."""
    return F.try_to_timestamp(F.concat(F.substring(batch_id, 7, 13), F.lit("Z")), F.lit("yyyyMMdd'T'HHmmX"))


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def batch_id_of(ts: Column) -> Column:
    """Batch id of a slot start time, in UTC."""
    minute = F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 60)
    return F.concat(F.lit("batch-"), F.date_format(utc_date(ts), "yyyyMMdd"), F.lit("T"),
                    F.format_string("%02d%02d", F.floor(minute / 60), minute % 60))


def significant4(x: Column) -> Column:
    """Number with 4 significant digits in general notation with thousands
    separators (0.7154, 1,235, 1.235e+04), like Python's '{:,.4g}'.  Values within
    1e-300 of 0, whose powers of ten a double cannot hold, count as 0."""
    x = F.when(F.abs(x) < 1e-300, F.lit(0.0)).otherwise(x)
    ax = F.abs(x)
    # exponent of the value after rounding to 4 significant digits
    e0 = F.floor(F.log10(ax))
    rounded = F.round(x / F.pow(F.lit(10.0), e0 - 3), 0) * F.pow(F.lit(10.0), e0 - 3)
    e = F.when(x == 0, F.lit(0)).otherwise(F.floor(F.log10(F.abs(rounded)))).cast("int")
    # fixed notation: 3 - e decimals (e in -4..3), trailing zeros stripped
    fixed = None
    for ee in range(-4, 4):
        f = F.format_number(x, 3 - ee)
        if 3 - ee > 0:
            f = F.regexp_replace(F.regexp_replace(f, r"0+$", ""), r"\.$", "")
        fixed = F.when(e == ee, f) if fixed is None else fixed.when(e == ee, f)
    mant = x / F.pow(F.lit(10.0), e.cast("double"))
    mant_txt = F.regexp_replace(F.regexp_replace(F.format_string("%.3f", mant), r"0+$", ""),
                                r"\.$", "")
    exp_txt = F.concat(F.when(e < 0, F.lit("e-")).otherwise(F.lit("e+")),
                       F.format_string("%02d", F.abs(e)))
    sci = F.concat(mant_txt, exp_txt)
    special = F.when(F.isnan(x), F.lit("nan")).when(ax == float("inf"), F.when(x > 0, F.lit("inf")).otherwise(F.lit("-inf")))
    return F.coalesce(special, F.when(x == 0, F.lit("0")).when((e < -4) | (e >= 4), sci).otherwise(fixed))
