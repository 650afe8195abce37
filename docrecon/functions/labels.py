"""Display labels, routed file names and UTC time text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docrecon.functions.text import base_name

REVIEW_PREFIX = "DUPLICATE_"
ARCHIVE_PREFIX = "OVERRIDE_"


def utc_wall_clock(ts: Column) -> Column:
    """The UTC clock at an instant, as a timestamp without time zone.

    It is built from the instant's microseconds, so clock changes in the session's time zone do
    not touch it.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(zero, zero, zero, seconds)


def utc_text(ts: Column, length: int = len("yyyy-MM-dd HH:mm:ss")) -> Column:
    """An instant as text in UTC, whatever the session time zone, cut to ``length`` characters."""
    return F.substring(utc_wall_clock(ts).cast("string"), 1, length)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return utc_wall_clock(ts).cast("date")


def short_key(surrogate_key: Column) -> Column:
    """First 12 characters of the content key followed by ``...``."""
    return F.concat(F.substring(surrogate_key, 1, 12), F.lit("..."))


def file_label(path: Column, processed_time: Column) -> Column:
    """``<base name> (<yyyy-MM-dd HH:mm:ss UTC>)``."""
    return F.concat(base_name(path), F.lit(" ("), utc_text(processed_time), F.lit(")"))


def review_name(path: Column) -> Column:
    """Name a flagged document takes in the review zone."""
    return F.concat(F.lit(REVIEW_PREFIX), base_name(path))


def archive_name(path: Column) -> Column:
    """Review name with its leading review prefix swapped, once, for the archive prefix."""
    return F.regexp_replace(review_name(path), f"^{REVIEW_PREFIX}", ARCHIVE_PREFIX)
