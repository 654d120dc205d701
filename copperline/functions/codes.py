"""Exchange codes: parsing, province prefix and search validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from copperline import model
from copperline.functions.text import ident, strip_blanks_sql

# Optional blanks, an optional sign, ASCII digits, optional blanks.
WELL_FORMED_CODE = r"^[ \t]*[+-]?[0-9]+[ \t]*\z"


def well_formed_code_sql(expr: str) -> str:
    return f"coalesce({expr} RLIKE r'{WELL_FORMED_CODE}', false)"


def parse_code_sql(expr: str) -> str:
    return f"CASE WHEN {well_formed_code_sql(expr)} THEN try_cast({strip_blanks_sql(expr)} AS BIGINT) END"


def floor_div_sql(expr: str, divisor: int) -> str:
    """Integer division rounding toward minus infinity, exact for every
    ``bigint`` (``div`` truncates toward zero, so step down on a negative
    remainder)."""
    return f"(({expr}) div {divisor} - CASE WHEN ({expr}) % {divisor} < 0 THEN 1 ELSE 0 END)"


def province_of_sql(expr: str) -> str:
    return f"CAST({floor_div_sql(expr, model.PROVINCE_DIVISOR)} AS BIGINT)"


def well_formed_code(name: str) -> Column:
    """True when the text is an integer written with ASCII digits (null text
    is not well formed)."""
    return F.expr(well_formed_code_sql(ident(name)))


def parse_code(name: str) -> Column:
    """The code as ``bigint``; null when the text is not well formed or does
    not fit in a signed 64-bit integer. Leading zeros and a sign are accepted."""
    return F.expr(parse_code_sql(ident(name)))


def province_of(name: str) -> Column:
    """Province prefix of an exchange code: ``floor(code / 100000)``, so
    510001 gives 5, 99999 gives 0 and -1 gives -1."""
    return F.expr(province_of_sql(ident(name)))


def code_validity(name: str) -> tuple[Column, Column]:
    """Search validation of typed text, as ``(miga_code, validity)``.

    ``INVALID_FORMAT`` unless the text is well formed; ``INVALID_CODE`` when it
    overflows 64 bits or its province prefix lies outside 1..53; else
    ``VALID``. ``miga_code`` is null unless the number parsed.
    """
    text = ident(name)
    code = parse_code_sql(text)
    validity = (
        f"CASE WHEN NOT {well_formed_code_sql(text)} THEN '{model.INVALID_FORMAT}' "
        f"WHEN ({code}) IS NULL THEN '{model.INVALID_CODE}' "
        f"WHEN {floor_div_sql(code, model.PROVINCE_DIVISOR)} "
        f"BETWEEN {model.MIN_SEARCH_PREFIX} AND {model.MAX_SEARCH_PREFIX} THEN '{model.VALID}' "
        f"ELSE '{model.INVALID_CODE}' END"
    )
    return F.expr(code), F.expr(validity)
