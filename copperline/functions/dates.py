"""Day-first dates as the register prints them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from copperline.functions.text import ident, strip_blanks_sql

# Day and month of one or two digits, year of four other than 0000.
DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
BLANK_ONLY = r"^[ \t]*\z"


def is_blank_sql(expr: str) -> str:
    return f"coalesce({expr} RLIKE r'{BLANK_ONLY}', true)"


def day_first_date_sql(expr: str) -> str:
    t = strip_blanks_sql(expr)
    return f"CASE WHEN coalesce({t} RLIKE r'{DAY_FIRST}', false) THEN try_to_date({t}, 'd/M/yyyy') END"


def is_blank(name: str) -> Column:
    """True for null, empty or blank-only (spaces and tabs) text."""
    return F.expr(is_blank_sql(ident(name)))


def day_first_date(name: str) -> Column:
    """Parse ``d/m/yyyy`` or ``dd/mm/yyyy`` (blanks around allowed) into a date.

    Null for blank text and for text that is not a real calendar date, such as
    ``31/02/2024``, ``00/00/0000`` or ISO dates. The shape is checked first so
    the strict parser only sees day-first text; ``try_to_date`` then rejects
    impossible days without raising.
    """
    return F.expr(day_first_date_sql(ident(name)))


def day_first_text(name: str) -> Column:
    """Render a date as zero-padded ``dd/MM/yyyy``; null stays null."""
    return F.date_format(F.col(name), "dd/MM/yyyy")
