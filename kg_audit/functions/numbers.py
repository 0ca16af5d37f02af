"""Exact number formatting as Column expressions.

Shares and percentages are rounded from the integer counts, never from a
double, so a tie such as 1 of 16 at one decimal always rounds up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Integer division of two long columns, truncating (exact for non-negative values)."""
    return F.call_function("div", a, b)


def share(n: Column, total: Column) -> Column:
    """``n / total`` as a double, null when the total is zero or null."""
    return F.try_divide(n.cast("double"), total.cast("double"))


def _fixed_point(scaled: Column, digits: int) -> Column:
    """Render a non-negative integer holding ``value * 10^digits`` with ``digits`` decimals."""
    if digits == 0:
        return scaled.cast("string")
    unit = F.lit(10**digits)
    whole = int_div(scaled, unit).cast("string")
    frac = F.lpad(F.pmod(scaled, unit).cast("string"), digits, "0")
    return F.concat(whole, F.lit("."), frac)


def percent_text(n: Column, total: Column, digits: int) -> Column:
    """``100 * n / total`` with exactly ``digits`` decimals, halves rounded up, then ``%``.

    Computed as ``(200 * 10^digits * n + total) div (2 * total)`` on longs; a
    zero or null total gives null.
    """
    n = n.cast("long")
    total = total.cast("long")
    scaled = int_div(F.lit(200 * 10**digits) * n + total, F.lit(2) * total)
    text = F.concat(_fixed_point(scaled, digits), F.lit("%"))
    return F.when(total > 0, text)


_UNITS = [(10**3, "K"), (10**6, "M"), (10**9, "B"), (10**12, "T")]


def compact_number(n: Column) -> Column:
    """Short form of a count: digits below 1000, else K, M, B or T with up to two decimals.

    ``n / unit`` is rounded half up to hundredths from the integers; trailing
    zeros and a trailing point are removed. When rounding reaches 1000 the next
    unit is used, so 999,999 gives ``1M``.
    """
    n = n.cast("long")

    def hundredths(unit: int) -> Column:
        return int_div(F.lit(200) * n + F.lit(unit), F.lit(2 * unit))

    def render(unit: int, letter: str) -> Column:
        text = _fixed_point(hundredths(unit), 2)
        text = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
        return F.concat(text, F.lit(letter))

    # Each unit covers counts below the next unit whose rounded value stays below 1000;
    # a count that rounds up to 1000 falls through to the next unit.
    expr = F.when(n < 1000, n.cast("string"))
    for i, (unit, letter) in enumerate(_UNITS[:-1]):
        next_unit = _UNITS[i + 1][0]
        expr = expr.when((n < next_unit) & (hundredths(unit) < F.lit(100_000)), render(unit, letter))
    unit, letter = _UNITS[-1]
    return expr.otherwise(render(unit, letter))


def group_digits(n: Column) -> Column:
    """Decimal digits with a comma between every group of three from the right."""
    return F.format_number(n.cast("long"), 0)


def percent_text_sql(n: str, total: str, digits: int) -> str:
    """Reference SQL (DuckDB dialect) of ``percent_text`` for two integer expressions."""
    scaled = f"((200 * {10**digits} * ({n})::BIGINT + ({total})::BIGINT) // (2 * ({total})::BIGINT))"
    if digits == 0:
        text = f"({scaled})::VARCHAR"
    else:
        text = f"(({scaled}) // {10**digits})::VARCHAR || '.' || lpad((({scaled}) % {10**digits})::VARCHAR, {digits}, '0')"
    return f"(CASE WHEN ({total}) > 0 THEN {text} || '%' END)"


def share_sql(n: str, total: str) -> str:
    """Reference SQL of ``share``: a double ratio, null for a zero total."""
    return f"(CASE WHEN ({total}) <> 0 THEN ({n})::DOUBLE / ({total})::DOUBLE END)"


def compact_number_sql(n: str) -> str:
    """Reference SQL (DuckDB dialect) of ``compact_number`` for an integer expression."""

    def hundredths(unit: int) -> str:
        return f"((200 * ({n})::BIGINT + {unit}) // {2 * unit})"

    def render(unit: int, letter: str) -> str:
        h = hundredths(unit)
        text = f"(({h}) // 100)::VARCHAR || '.' || lpad((({h}) % 100)::VARCHAR, 2, '0')"
        return f"regexp_replace(regexp_replace({text}, '0+$', ''), '[.]$', '') || '{letter}'"

    parts = [f"WHEN ({n}) < 1000 THEN ({n})::VARCHAR"]
    for i, (unit, letter) in enumerate(_UNITS[:-1]):
        parts.append(f"WHEN ({n}) < {_UNITS[i + 1][0]} AND {hundredths(unit)} < 100000 THEN {render(unit, letter)}")
    unit, letter = _UNITS[-1]
    return "(CASE " + " ".join(parts) + f" ELSE {render(unit, letter)} END)"
