"""Lifecycle status of an exchange on a date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from copperline import model
from copperline.functions.text import ident


def _as_date(as_of) -> _dt.date:
    if as_of is None:
        return model.DEFAULT_AS_OF
    if isinstance(as_of, str):
        return _dt.date.fromisoformat(as_of)
    return as_of


def as_of_sql(as_of=None) -> str:
    """A SQL date literal for ``as_of`` (a date, an ISO date text, or None
    for :data:`model.DEFAULT_AS_OF`)."""
    return f"DATE '{_as_date(as_of).isoformat()}'"


def as_of_column(as_of=None) -> Column:
    return F.lit(_as_date(as_of))


def lifecycle_status_sql(closure: str, warranty: str, as_of_expr: str) -> str:
    return (f"CASE WHEN {closure} <= {as_of_expr} THEN '{model.CLOSED}' "
            f"WHEN {warranty} <= {as_of_expr} THEN '{model.WARRANTY_ENDED}' "
            f"ELSE '{model.SCHEDULED}' END")


def lifecycle_status(closure: str = "closure_date", warranty: str = "warranty_end", as_of=None,
                     as_of_expr: str | None = None) -> Column:
    """``CERRADA`` if the closure date is on or before ``as_of``; else
    ``FIN GARANTÍA`` if the guarantee ended on or before it; else
    ``FECHA PROGRAMADA``. A null date never passes its test, so a row with no
    dates is scheduled, and status never moves backwards as ``as_of`` grows.
    ``as_of_expr`` (a SQL expression, e.g. a per-row date) overrides ``as_of``."""
    return F.expr(lifecycle_status_sql(ident(closure), ident(warranty), as_of_expr or as_of_sql(as_of)))


def status_position(name: str = "status") -> Column:
    """Position of a status along the lifecycle, from 1."""
    labels = ", ".join(f"'{s}'" for s in model.LIFECYCLE)
    return F.expr(f"CAST(array_position(array({labels}), {ident(name)}) AS BIGINT)")
