"""Calendar buckets for reports: days, Monday-based weeks and months (UTC)."""

from __future__ import annotations

import datetime as dt


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def previous_week(as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """[Monday, next Monday) of the calendar week before the one containing ``as_of``."""
    d = as_date(as_of)
    monday = d - dt.timedelta(days=d.weekday())
    return monday - dt.timedelta(days=7), monday


def previous_month(as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """[first day, first day of the next month) of the month before ``as_of``'s."""
    d = as_date(as_of)
    first = d.replace(day=1)
    prev = (first - dt.timedelta(days=1)).replace(day=1)
    return prev, first


def weeks_overlapping(lo: dt.date, hi: dt.date) -> list[dt.date]:
    """Mondays of the weeks overlapping [lo, hi)."""
    monday = lo - dt.timedelta(days=lo.weekday())
    out = []
    while monday < hi:
        out.append(monday)
        monday += dt.timedelta(days=7)
    return out


def month_starts(year: int) -> list[dt.date]:
    return [dt.date(year, m, 1) for m in range(1, 13)]
