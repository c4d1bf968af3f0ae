"""Normalisation of free-text labels typed at clinics and written by devices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c: str | Column) -> Column:
    """Trimmed and upper-cased text; null stays null."""
    return F.upper(F.trim(_col(c)))


def collapse_blanks(c: str | Column) -> Column:
    """Trimmed, inner runs of blanks collapsed to one, upper-cased."""
    return F.upper(F.regexp_replace(F.trim(_col(c)), r"\s+", " "))


def normalise_sex(c: str | Column) -> Column:
    """F, M or X after trimming and upper-casing; anything else is null."""
    v = upper_trim(c)
    return F.when(v.isin("F", "M", "X"), v)


def normalise_diabetes_type(c: str | Column) -> Column:
    """T1, T2 or LADA from labels such as 'Type 1', 'type 1 ', 'T2'; else null."""
    v = F.regexp_replace(upper_trim(c), r"\s", "")
    return (
        F.when(v.isin("T1", "TYPE1"), F.lit("T1"))
        .when(v.isin("T2", "TYPE2"), F.lit("T2"))
        .when(v == "LADA", F.lit("LADA"))
    )
