"""Date helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    """First day of the date's month, as a date (never a timestamp)."""
    return F.trunc(_col(c), "month")


def in_window(c, start: str | None, end: str | None) -> Column:
    """Inclusive date window from 'YYYY-MM-DD' text bounds; None leaves a side open.

    A malformed bound, such as '2024' or '2024-1', raises an error.
    """
    for bound in (start, end):
        if bound is not None and not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(bound)):
            raise ValueError(f"not a date in the form YYYY-MM-DD: {bound!r}")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (_col(c) >= F.to_date(F.lit(start)))
    if end is not None:
        cond = cond & (_col(c) <= F.to_date(F.lit(end)))
    return cond


def year_window(c, year: int) -> Column:
    """Rows dated in one calendar year, as a range on the raw column (prunable)."""
    return in_window(c, f"{year:04d}-01-01", f"{year:04d}-12-31")
