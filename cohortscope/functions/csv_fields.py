"""Parsing the ';'-separated survey lines that schools upload as CSV files.

Everything is a Catalyst expression over the raw ``line`` column, so parsing
runs in generated code next to the scan, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortscope.sources.schemas import ANSWER_COLUMNS

# The header line of an upload file: the survey columns in file order.
HEADER_FIELDS = ["student_ref", "wave", "submitted_at"] + [name for name, _ in ANSWER_COLUMNS]
HEADER_LINE = ";".join(HEADER_FIELDS)
FIELD_COUNT = len(HEADER_FIELDS)
INTEGER_FIELDS = {"wave"} | {name for name, dtype in ANSWER_COLUMNS if dtype.typeName() == "integer"}

_TIMESTAMP_FORM = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def strip_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def split_fields(text: Column) -> Column:
    """All ';'-separated fields, empty trailing fields included."""
    return F.split(text, ";", -1)


def field_text(raw: Column) -> Column:
    """Trim the field, remove one pair of enclosing double quotes, and map empty text to NULL."""
    trimmed = F.trim(raw)
    unquoted = F.regexp_replace(trimmed, '^"(.*)"\\z', "$1")
    return F.nullif(unquoted, F.lit(""))


def field_integer(text: Column) -> Column:
    """An integer field: ASCII digits with an optional leading minus, else NULL."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def field_timestamp_utc(text: Column) -> Column:
    """A ``YYYY-MM-DD HH:MM:SS`` field read as UTC; NULL when not of that form or not a real time."""
    parts = [F.regexp_extract(text, _TIMESTAMP_FORM, i).try_cast("int") for i in range(1, 7)]
    stamp = F.try_make_timestamp(parts[0], parts[1], parts[2], parts[3], parts[4], parts[5], F.lit("UTC"))
    return F.when(text.rlike(_TIMESTAMP_FORM), stamp)
