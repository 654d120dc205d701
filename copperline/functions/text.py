"""Text helpers.

Builders here and in the sibling modules take column names (or SQL
expressions) and return one ``F.expr`` column: a single call into Spark per
expression, which keeps building large plans cheap, and the expression
still runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blanks are spaces and tabs only; other white space is data.
BLANKS_SQL = "' \\t'"
OUTSIDE_LATIN1 = r"[^\x00-\xFF]"


def ident(name: str) -> str:
    """Quote a column name for use inside a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def strip_blanks_sql(expr: str) -> str:
    return f"btrim({expr}, {BLANKS_SQL})"


def strip_blanks(name: str) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.expr(strip_blanks_sql(ident(name)))


def outside_latin1_sql(expr: str) -> str:
    return f"({expr} RLIKE r'{OUTSIDE_LATIN1}')"


def outside_latin1(name: str) -> Column:
    """True when the text holds a character that ISO-8859-1 cannot encode
    (code point above 255); null for null text."""
    return F.expr(outside_latin1_sql(ident(name)))
