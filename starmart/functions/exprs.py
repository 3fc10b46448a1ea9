"""Column expressions used across the library.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and are evaluated on the executors.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Identifiers
# ---------------------------------------------------------------------------


def padded_id(prefix: str, n: ColumnOrName, width: int) -> Column:
    """``prefix-`` followed by ``n`` zero-padded to at least ``width`` digits, never truncated; NULL stays NULL."""
    v = _col(n).cast("long")
    return F.when(v.isNotNull(), F.format_string(f"{prefix}-%0{width}d", v))


def padded_number(n: ColumnOrName, width: int) -> Column:
    """``n`` as text, zero-padded to at least ``width`` digits, never truncated; NULL stays NULL."""
    v = _col(n).cast("long")
    return F.when(v.isNotNull(), F.format_string(f"%0{width}d", v))


def pick(values: list[str] | tuple[str, ...], index: ColumnOrName) -> Column:
    """Entry of ``values`` at 0-based position ``index mod len(values)``."""
    return F.element_at(
        F.array(*[F.lit(v) for v in values]),
        (F.pmod(_col(index), F.lit(len(values))) + 1).cast("int"),
    )


def md5_bucket(text: ColumnOrName, buckets: int) -> Column:
    """Repeatable pseudo-random pick in ``[0, buckets)``.

    The value is the first 15 hexadecimal digits of the MD5 digest of the
    UTF-8 text, read as an integer, modulo ``buckets``.  Fifteen digits fit a
    positive ``bigint``, so the result never needs ``abs``.
    """
    head = F.conv(F.substring(F.md5(_col(text)), 1, 15), 16, 10).cast("long")
    return F.pmod(head, F.lit(buckets))


# ---------------------------------------------------------------------------
# Calendar
# ---------------------------------------------------------------------------


def iso_day_of_week(d: ColumnOrName) -> Column:
    """ISO weekday number: Monday 1 to Sunday 7, independent of locale settings."""
    return (F.weekday(_col(d)) + 1).cast("int")


def day_name(d: ColumnOrName) -> Column:
    """Three-letter English day name (Mon ... Sun)."""
    return F.date_format(_col(d), "EEE")


def month_name(d: ColumnOrName) -> Column:
    """Three-letter English month name with one capital (Jan ... Dec)."""
    return F.date_format(_col(d), "MMM")


def is_weekend(d: ColumnOrName) -> Column:
    """True on Saturday and Sunday."""
    return iso_day_of_week(d).isin(6, 7)


def month_start(d: ColumnOrName) -> Column:
    """First day of the month of a date or zone-free timestamp, as a date."""
    return F.trunc(_col(d), "month")


def month_start_ntz(ts: ColumnOrName) -> Column:
    """First instant (00:00:00) of the month of a zone-free timestamp, without any zone shift."""
    return F.trunc(_col(ts), "month").cast("timestamp_ntz")


def hour_start_ntz(ts: ColumnOrName) -> Column:
    """Zone-free timestamp truncated to the hour."""
    t = _col(ts)
    return F.timestamp_add(
        "HOUR", F.hour(t), t.cast("date").cast("timestamp_ntz")
    )


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value.isoformat()).cast("date")


def days_since(ts: ColumnOrName, origin: dt.datetime | str) -> Column:
    """Fractional days from ``origin`` to a zone-free timestamp, to the microsecond."""
    micros = F.timestamp_diff("MICROSECOND", ntz_literal(origin), _col(ts))
    return micros.cast("double") / F.lit(86_400_000_000.0)


def within_dates(d: ColumnOrName, start: dt.date | str, end: dt.date | str) -> Column:
    """Filter on the closed range ``[start, end]``; a plain range, so it reaches the Parquet scan."""
    return _col(d).between(date_literal(start), date_literal(end))


def in_date_range(d: ColumnOrName, start: dt.date | str, end: dt.date | str) -> Column:
    """Whether a date lies in the closed range ``[start, end]``, as a value: false for a NULL date."""
    return F.coalesce(within_dates(d, start, end), F.lit(False))


def year_range(d: ColumnOrName, year: int) -> Column:
    """True when a date lies in calendar ``year``; written as a range so it reaches the Parquet scan."""
    c = _col(d)
    return (c >= date_literal(dt.date(year, 1, 1))) & (c < date_literal(dt.date(year + 1, 1, 1)))


def exact_mean(c: ColumnOrName) -> Column:
    """Mean of a whole-number or decimal column as a double, from its exact sum.

    Equal values have exactly that value as their mean, however many there are,
    so a constant stays constant across groups.
    """
    return (F.sum(_col(c)).cast("decimal(28,12)") / F.count(_col(c))).cast("double")


# ---------------------------------------------------------------------------
# Exact decimal arithmetic
# ---------------------------------------------------------------------------

_D38 = "decimal(38,0)"


def money_round(x: ColumnOrName) -> Column:
    """Round an exact decimal to cents, halves away from zero."""
    return F.round(_col(x), 2)


def _floor_div(t: Column, m: Column) -> Column:
    """Exact floor of ``t / m`` for non-negative whole decimals ``t`` and positive ``m``.

    Decimal division rounds its quotient to a fixed scale, so the floor can be
    off by one next to a whole number; two exact integer checks correct it.
    """
    q0 = F.floor(t / m).cast(_D38)
    q1 = q0 - F.when(q0 * m > t, F.lit(1)).otherwise(F.lit(0)).cast(_D38)
    return q1 + F.when((q1 + 1) * m <= t, F.lit(1)).otherwise(F.lit(0)).cast(_D38)


def ratio_round(
    num: ColumnOrName,
    den: ColumnOrName,
    *,
    scale: int = 2,
    unit_scale: int = 0,
    times: int = 1,
    precision: int = 12,
) -> Column:
    """``times * num / den`` rounded to ``scale`` places, halves away from zero, exactly.

    ``num`` and ``den`` are whole counts, or decimals with ``unit_scale``
    places (2 for money).  Both are scaled to whole numbers and the rounding is
    done in integer arithmetic, so no intermediate rounding can move a value
    across a half.  NULL when ``den`` is 0 or either side is NULL.
    """
    unit = Decimal(10) ** unit_scale
    n = (_col(num) * F.lit(unit)).cast(_D38)
    d = (_col(den) * F.lit(unit)).cast(_D38)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    an, ad = F.abs(n), F.abs(d)
    factor = F.lit(Decimal(2 * times) * Decimal(10) ** scale).cast(_D38)
    t = an * factor + ad
    m = ad * F.lit(2).cast(_D38)
    q = _floor_div(t, m)
    result = (q * sign).cast(_D38) / F.lit(Decimal(10) ** scale)
    return F.when(d == 0, F.lit(None)).otherwise(result.cast(f"decimal({precision},{scale})"))


def percent_round(num: ColumnOrName, den: ColumnOrName, *, unit_scale: int = 0) -> Column:
    """``100 * num / den`` rounded to two places, halves away from zero; NULL when ``den`` is 0."""
    return ratio_round(num, den, scale=2, unit_scale=unit_scale, times=100)


def safe_pct_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """``100 * (current - previous) / previous`` as a double; NULL when ``previous`` is NULL or 0."""
    cur, prev = _col(current), _col(previous)
    return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * (cur - prev).cast("double") / prev.cast("double")
    )


# ---------------------------------------------------------------------------
# Statistics
# ---------------------------------------------------------------------------


def both_present(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    """``x`` and ``y`` masked to NULL wherever either side is NULL, so aggregates see the same rows."""
    cx, cy = _col(x).cast("double"), _col(y).cast("double")
    keep = cx.isNotNull() & cy.isNotNull()
    return F.when(keep, cx), F.when(keep, cy)


def safe_corr(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Pearson correlation that is NULL, never an error, for fewer than two rows or a constant side."""
    cx, cy = both_present(x, y)
    return F.try_divide(F.covar_pop(cx, cy), F.stddev_pop(cx) * F.stddev_pop(cy))


def safe_slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Least-squares slope of ``y`` on ``x``; NULL when ``x`` has no variance."""
    cx, cy = both_present(x, y)
    return F.regr_slope(cy, cx)
