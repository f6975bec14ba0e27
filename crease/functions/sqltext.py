"""Helpers for writing the plain-SQL statements of the models.

Each model module carries a DuckDB statement that states what the model
returns in the plainest shape (unions and joins, no rewrites).  Tests run that
statement over the same raw tables and compare it with the Spark result.
These helpers only spell common expressions so the statements stay short.
"""

from __future__ import annotations


def text(x: str) -> str:
    """Text column: trimmed of plain spaces, empty becomes NULL."""
    return f"nullif(trim(cast({x} as varchar), ' '), '')"


def text_of_double(x: str) -> str:
    """A double printed as text, whole values without a decimal part."""
    return (f"nullif(trim(case when {x} = floor({x}) then cast(cast({x} as bigint) as varchar) "
            f"else cast({x} as varchar) end, ' '), '')")


def bigint_of_double(x: str) -> str:
    return f"cast(round({x}) as bigint)"


def date_of_text(x: str) -> str:
    s = (f"regexp_replace(trim({x}, ' '), "
         f"'[ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?$', '')")
    return (f"cast(coalesce(try_strptime({s}, '%Y-%m-%d'), try_strptime({s}, '%d-%b-%Y'), "
            f"try_strptime({s}, '%m/%d/%Y')) as date)")


def ratio(n: str, d: str, k: int = 1) -> str:
    """n * k / d rounded half up to two places (non-negative inputs)."""
    return f"(cast((200 * {k} * ({n}) + ({d})) // nullif(2 * ({d}), 0) as double) / 100)"


def flag(cond: str) -> str:
    return f"(case when {cond} then 1 else 0 end)"


def with_ctes(*ctes: str, final: str) -> str:
    return ("WITH " + ",\n".join(ctes) + "\n" if ctes else "") + final
