"""Column expressions shared by every model.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never leave the JVM.  The rules here are the
data contract of the scorecard models: how text is cleaned, how numbers are
cast, how flags and rate columns are computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer sums can reach 19 digits; decimal(20,0) holds any bigint exactly.
_EXACT = "decimal(20,0)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def z(c: Column | str) -> Column:
    """A missing count is zero."""
    return F.coalesce(col(c), F.lit(0))


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0; a NULL condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def ladder(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """A chained CASE: the first matching rule wins, otherwise ``default``."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if default is None:
        return out.otherwise(F.lit(None).cast("string"))
    return out.otherwise(F.lit(default))


def ratio(n: Column | str, d: Column | str, k: int = 1) -> Column:
    """``n * k / d`` rounded half up to two places; NULL for a zero or NULL ``d``.

    The hundredths come from one whole-number division, so that nothing is
    rounded on the way: 23 * 100 / 160 = 14.375 is 14.38, and 100 / 20001 is 0.0.
    A half goes away from zero.
    """
    num, den = col(n).cast(_EXACT) * F.lit(k).cast(_EXACT), col(d).cast(_EXACT)
    size = F.nullif(F.abs(den), F.lit(0).cast(_EXACT))
    hundredths = F.call_function("div", F.abs(num) * 200 + size, size * 2)
    return F.when((num < 0) == (den < 0), hundredths).otherwise(-hundredths) / F.lit(100.0)


def ilike_any(c: Column | str, word: str) -> Column:
    """Case-insensitive ``contains``."""
    return col(c).ilike(f"%{word}%")


def md5_hex(c: Column) -> Column:
    """Lower-case hexadecimal MD5 of the text; NULL stays NULL."""
    return F.md5(c.cast("string"))


def year_of(c: Column | str) -> Column:
    return F.year(col(c)).cast("bigint")


# SQL-text forms of the same rules, for projections built in one call.

def sql_z(c: str) -> str:
    return f"coalesce({c}, 0)"


def sql_flag(cond: str) -> str:
    """1 when the condition holds, else 0; a NULL condition gives 0."""
    return f"cast(CASE WHEN {cond} THEN 1 ELSE 0 END AS bigint)"


def sql_ladder(rules: Sequence[tuple[str, str]], default: str | None) -> str:
    """A searched CASE over SQL conditions: the first match wins."""
    body = " ".join(f"WHEN {cond} THEN '{label}'" for cond, label in rules)
    tail = "NULL" if default is None else f"'{default}'"
    return f"CASE {body} ELSE {tail} END"


def sql_ratio(n: str, d: str, k: int = 1) -> str:
    """``n * k / d`` rounded half up to two places, as :func:`ratio` does it."""
    num, den = f"(cast({n} AS {_EXACT}) * {k})", f"cast({d} AS {_EXACT})"
    size = f"nullif(abs({den}), 0)"
    hundredths = f"((abs({num}) * 200 + {size}) div ({size} * 2))"
    return f"(CASE WHEN ({num} < 0) = ({den} < 0) THEN {hundredths} ELSE -{hundredths} END / 100.0D)"


def sql_ilike(c: str, word: str) -> str:
    """Case-insensitive ``contains``."""
    return f"{c} ILIKE '%{word}%'"


# ---------------------------------------------------------------------------
# Cleaning and casting raw values (staging)
#
# These rules are written as Spark SQL text and turned into one Column each
# (``F.expr``): a staging projection has dozens of them, and building the same
# trees call by call from Python costs more than the query plan itself.
# ---------------------------------------------------------------------------

def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _fail_sql(message: str, dtype: str) -> str:
    return f"cast(raise_error('{message}') as {dtype})"


def _trimmed_sql(c: str) -> str:
    """Text trimmed of plain spaces (no-break spaces and tabs stay), empty as NULL."""
    return f"nullif(trim(cast({c} as string)), '')"


def clean_text_sql(name: str, dtype: T.DataType) -> str:
    c = quoted(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        d = f"cast({c} as double)"
        text = (f"CASE WHEN {d} = floor({d}) AND abs({d}) < 9.2E18 "
                f"THEN cast(cast(floor({d}) as bigint) as string) ELSE cast({d} as string) END")
        return f"nullif(trim({text}), '')"
    return _trimmed_sql(c)


def to_bigint_sql(name: str, dtype: T.DataType) -> str:
    c = quoted(name)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.BooleanType)):
        return f"cast({c} as bigint)"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        d = f"cast({c} as double)"
        return (f"CASE WHEN isnan({d}) OR abs({d}) >= 9.2E18 "
                f"THEN {_fail_sql(f'cannot cast a non-finite number in {name} to bigint', 'bigint')} "
                f"ELSE cast(round({d}, 0) as bigint) END")
    if isinstance(dtype, T.DecimalType):
        return f"cast(round({c}, 0) as bigint)"
    t = _trimmed_sql(c)
    parsed = f"try_cast({t} as decimal(38,0))"
    return (f"CASE WHEN {t} IS NOT NULL AND {parsed} IS NULL "
            f"THEN {_fail_sql(f'value in {name} is not a number', 'bigint')} "
            f"ELSE cast({parsed} as bigint) END")


def to_double_sql(name: str, dtype: T.DataType) -> str:
    c = quoted(name)
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        return f"cast({c} as double)"
    t = _trimmed_sql(c)
    return (f"CASE WHEN {t} IS NOT NULL AND try_cast({t} as double) IS NULL "
            f"THEN {_fail_sql(f'value in {name} is not a number', 'double')} "
            f"ELSE try_cast({t} as double) END")


def to_boolean_sql(name: str, dtype: T.DataType) -> str:
    c = quoted(name)
    if isinstance(dtype, T.BooleanType):
        return c
    if isinstance(dtype, T.NumericType):
        return f"cast({c} as boolean)"
    t = _trimmed_sql(c)
    return (f"CASE WHEN {t} IS NOT NULL AND try_cast({t} as boolean) IS NULL "
            f"THEN {_fail_sql(f'value in {name} is not a boolean', 'boolean')} "
            f"ELSE try_cast({t} as boolean) END")


# Date layouts accepted in text, tried in order; a time part is removed first.
DATE_LAYOUTS = ("yyyy-M-d", "d-MMM-yyyy", "M/d/yyyy")
_TIME_PART = "[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?$"


def parse_date_sql(name: str, dtype: T.DataType) -> str:
    c = quoted(name)
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return f"to_date({c})"
    s = f"regexp_replace(trim(cast({c} as string)), '{_TIME_PART}', '')"
    return "coalesce(" + ", ".join(f"try_to_date({s}, '{fmt}')" for fmt in DATE_LAYOUTS) + ")"


def clean_text(name: str, dtype: T.DataType) -> Column:
    """Value as text, trimmed of plain spaces only, an empty result NULL.

    Whole-valued doubles print as integers (``1900036.0`` gives ``'1900036'``),
    so numeric IDs that arrived as doubles still join and hash as text.
    """
    return F.expr(clean_text_sql(name, dtype))


def to_bigint(name: str, dtype: T.DataType) -> Column:
    """Strict cast to bigint, doubles rounded half away from zero.

    A value that is present but not a number raises an error whatever the
    session's ANSI setting is; blank text becomes NULL.
    """
    return F.expr(to_bigint_sql(name, dtype))


def to_double(name: str, dtype: T.DataType) -> Column:
    """Strict cast to double; text that is not a number raises."""
    return F.expr(to_double_sql(name, dtype))


def to_boolean(name: str, dtype: T.DataType) -> Column:
    """Strict cast to boolean; text other than a boolean spelling raises."""
    return F.expr(to_boolean_sql(name, dtype))


def parse_date(name: str, dtype: T.DataType) -> Column:
    """Parse a date from text in one of ``DATE_LAYOUTS``; anything else is NULL.

    A bare year, an impossible date and placeholder text such as ``tbc``
    become NULL rather than an error.
    """
    return F.expr(parse_date_sql(name, dtype))


def list_items(c: Column | str) -> Column:
    """Read a list written as text, such as ``'[1600012, 1600009]'``.

    Brackets are removed, the text is split on commas, items are trimmed and
    empty items dropped.  A NULL list gives an empty array.
    """
    body = F.regexp_replace(F.coalesce(col(c), F.lit("")), r"[\[\]]", "")
    items = F.transform(F.split(body, ","), lambda x: F.trim(x))
    return F.filter(items, lambda x: x != F.lit(""))
