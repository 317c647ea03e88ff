"""Normalisation rules for survey answers.

Coded text answers are trimmed, matched case-insensitively against the
documented values and rewritten in the documented spelling; anything else,
empty text included, becomes NULL.  Integer answers outside their documented
range become NULL.  The rules are plain Catalyst expressions so they run
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Documented spellings of the coded text answers, per column.
YES_NO = ("yes", "no")
CODED_VALUES = {
    "channel": ("web", "app", "paper"),
    "sex": ("F", "M"),
    "address": ("U", "R"),
    "famsize": ("LE3", "GT3"),
    "Pstatus": ("T", "A"),
    "Mjob": ("teacher", "health", "services", "at_home", "other"),
    "Fjob": ("teacher", "health", "services", "at_home", "other"),
    "reason": ("home", "reputation", "course", "other"),
    "guardian": ("mother", "father", "other"),
    "schoolsup": YES_NO,
    "famsup": YES_NO,
    "paid": YES_NO,
    "activities": YES_NO,
    "higher": YES_NO,
    "internet": YES_NO,
    "romantic": YES_NO,
}

# Valid inclusive ranges of the integer answers.
INTEGER_RANGES = {
    "age": (15, 22),
    "Medu": (0, 4),
    "Fedu": (0, 4),
    "traveltime": (1, 4),
    "studytime": (1, 4),
    "failures": (0, 3),
    "famrel": (1, 5),
    "freetime": (1, 5),
    "goout": (1, 5),
    "Dalc": (1, 5),
    "Walc": (1, 5),
    "health": (1, 5),
    "absences": (0, 300),
}

# Answer columns checked by the cleaning rules (comment is kept unchanged).
CLEANED_ANSWERS = [
    "sex", "age", "address", "famsize", "Pstatus", "Medu", "Fedu", "Mjob", "Fjob", "reason",
    "guardian", "traveltime", "studytime", "failures", "schoolsup", "famsup", "paid",
    "activities", "higher", "internet", "romantic", "famrel", "freetime", "goout", "Dalc",
    "Walc", "health", "absences",
]


def normalise_code(column: Column | str, allowed) -> Column:
    """Trim, match case-insensitively against ``allowed``, return the documented spelling.

    A lookup in a literal map (lower-case spelling -> documented spelling);
    anything not in the map is NULL.
    """
    key = F.lower(F.trim(F.col(column) if isinstance(column, str) else column))
    spellings = F.create_map(*[F.lit(x) for value in allowed for x in (value.lower(), value)])
    return F.try_element_at(spellings, key)


def in_range(column: Column | str, low: int, high: int) -> Column:
    """The integer when it lies in ``low..high``, else NULL."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.between(low, high), col)


def clean_school_code(column: Column | str = "school_code") -> Column:
    """A school code trimmed and upper-cased (as in the school register)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.upper(F.trim(col))


def clean_answer(name: str, column: Column | None = None) -> Column:
    """The cleaned value of one answer column (coded text or ranged integer)."""
    col = F.col(name) if column is None else column
    if name in CODED_VALUES:
        return normalise_code(col, CODED_VALUES[name])
    if name in INTEGER_RANGES:
        low, high = INTEGER_RANGES[name]
        return in_range(col, low, high)
    return col


def cleaned_answers(columns=None) -> list[Column]:
    """Cleaned expressions for the answer columns, aliased to their names."""
    names = CLEANED_ANSWERS if columns is None else columns
    return [clean_answer(name).alias(name) for name in names]


def school_year_of_wave(wave: Column | str = "wave") -> Column:
    """School year of a survey wave: waves 1-3 are 2024/25, 4-6 are 2025/26."""
    col = F.col(wave) if isinstance(wave, str) else wave
    return (F.when(col.between(1, 3), F.lit("2024/25"))
            .when(col.between(4, 6), F.lit("2025/26")))


def grade_band(grade: Column | str) -> Column:
    """Five-level band of a 0..20 grade: 4 = A (16-20), 3 = B, 2 = C, 1 = D, 0 = F (0-9)."""
    g = F.col(grade) if isinstance(grade, str) else grade
    return (F.when(g >= 16, 4).when(g >= 14, 3).when(g >= 12, 2).when(g >= 10, 1)
            .when(g >= 0, 0).cast("int"))


def all_not_null(columns) -> Column:
    """True when every one of ``columns`` is non-NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
