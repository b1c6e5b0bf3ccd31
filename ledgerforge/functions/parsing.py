"""Parsing of raw transaction text.

Trimming removes ASCII spaces only (Spark's ``trim``); tabs and no-break
spaces stay and therefore make distinct ids.  Amounts and dates use Spark's
own lenient casts through ``try_cast``, which give NULL instead of failing on
unparsable text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerforge.schemas import AMOUNT_PATTERN, AMOUNT_TYPE


def parse_amount(raw: Column) -> Column:
    """Trimmed text as decimal(18,2), rounded half up; NULL if unparsable or too large."""
    return F.trim(raw).try_cast(AMOUNT_TYPE)


def parse_date(raw: Column) -> Column:
    """Trimmed text as a date (yyyy, yyyy-m[m], yyyy-m[m]-d[d] plus optional time); else NULL."""
    return F.trim(raw).try_cast("date")


def amount_text_is_plain(raw: Column) -> Column:
    """The untrimmed amount text is digits with at most two decimals."""
    return raw.rlike(AMOUNT_PATTERN)


def empty_as_null(column: Column) -> Column:
    """An empty field reads as NULL, as Spark's CSV reader does."""
    return F.nullif(column, F.lit(""))


def path_of_uri(uri: Column) -> Column:
    """The path that a file's URI stands for; a plus sign in a path is itself."""
    return F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), r"^file:(//)?", "")
