"""Column expressions shared by every model.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. "Safe" means a value that cannot be read becomes NULL
instead of failing the job, which matters because ANSI mode turns a plain
``cast`` of junk text into a runtime error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that the CSV loader turns into NULL: the default missing-value markers
# of the pandas CSV reader (version 2.x), matched exactly.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Patterns that text must match before it is cast; \z is the very end, unlike $.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# Ids written as 32 lower-case hexadecimal digits, as most store ids are.
HEX_ID_PATTERN = r"^[0-9a-f]{32}\z"
# Stands before any other id, so that its bytes are more than the 16 of a hexadecimal one.
OTHER_ID_PREFIX = "." * 17

MONEY = "decimal(38,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_text_literal(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_if_na_sql(name: str) -> str:
    """SQL for :func:`null_if_na` over a column by name, cast to string.

    One parsed expression instead of one literal per token keeps plan
    construction cheap when many columns are read.
    """
    text = f"CAST(`{name}` AS STRING)"
    tokens = ", ".join(sql_text_literal(t) for t in NA_TOKENS)
    return f"CASE WHEN {text} IN ({tokens}) THEN NULL ELSE {text} END AS `{name}`"


def _if_like(text: str, pattern: str, value: str) -> str:
    return f"CASE WHEN {text} RLIKE {sql_text_literal(pattern)} THEN {value} END"


# The parsers take SQL text, usually a column name, and return SQL text, so
# that stored views and DataFrames share one definition.


def safe_int(text: str) -> str:
    """Text made of an optional sign and digits as bigint; anything else NULL."""
    return _if_like(text, INT_PATTERN, f"TRY_CAST({text} AS BIGINT)")


def safe_rounded_int(text: str) -> str:
    """Text that reads as a finite decimal number, rounded half away from zero.

    ``225.0`` gives 225 and ``16.5`` gives 17. The first digit after the point
    decides, so the value is rounded once, however many digits it has.
    """
    whole = f"TRY_CAST(concat('0', regexp_extract({text}, '^[+-]?([0-9]*)', 1)) AS DECIMAL(38,0))"
    up = f"CAST(regexp_extract({text}, '[.]([0-9])', 1) >= '5' AS INT)"
    sign = f"CASE WHEN startswith({text}, '-') THEN -1 ELSE 1 END"
    return _if_like(text, NUMBER_PATTERN, f"TRY_CAST({sign} * ({whole} + {up}) AS BIGINT)")


def safe_decimal(text: str) -> str:
    """Text of a plain decimal number as decimal(38,9); anything else NULL."""
    return _if_like(text, DECIMAL_PATTERN, money(text))


def money(number: str) -> str:
    """A number (such as a JSON double) as decimal(38,9)."""
    return f"TRY_CAST({number} AS {MONEY})"


def safe_timestamp(text: str) -> str:
    """ISO date-time text as an instant; zone-less text means UTC.

    The pattern rejects trailing text and partial values that ``TRY_CAST``
    would otherwise accept (such as a bare year or a bare time), and the cast
    rejects impossible calendar days.
    """
    return _if_like(text, TIMESTAMP_PATTERN, f"TRY_CAST({text} AS TIMESTAMP)")


def safe_date(text: str) -> str:
    """Exactly ``YYYY-MM-DD`` naming a real calendar day, else NULL."""
    return _if_like(text, DATE_PATTERN, f"TRY_CAST({text} AS DATE)")


def packed_id(text: Column | str) -> Column:
    """Text as bytes for grouping and joining, equal exactly where the texts are.

    Ids of 32 hexadecimal digits take 16 bytes, which halves what a shuffle of them
    moves. Any other text keeps all its bytes. :func:`unpacked_id` gives the text back.
    """
    text = _col(text)
    other = F.concat(F.lit(OTHER_ID_PREFIX), text).cast("binary")
    return F.when(text.rlike(HEX_ID_PATTERN), F.unhex(text)).otherwise(other)


def unpacked_id(packed: Column | str) -> Column:
    """The text that :func:`packed_id` packed."""
    packed = _col(packed)
    other = F.substring(packed, len(OTHER_ID_PREFIX) + 1, 2**31 - 1).cast("string")
    return F.when(F.octet_length(packed) == 16, F.lower(F.hex(packed))).otherwise(other)


def with_packed_ids(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: packed_id(name) for name in names})


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant (the session time zone is UTC)."""
    return F.to_date(_col(ts))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or instant."""
    return F.trunc(F.to_date(_col(d)), "month")


def surrogate_key(*parts: Column | str) -> Column:
    """Parts joined by ``|``, dates as ``YYYY-MM-DD``; NULL if any part is NULL."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(_col(p).cast("string"))
    return F.concat(*pieces)


def ratio(a: Column | str, b: Column | str) -> Column:
    """a / b as double, NULL when b is zero or either side is NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def money_per(a: Column | str, count: Column | str) -> Column:
    """Money divided by a bigint count, rounded half away from zero to 9 places.

    ``decimal(38,9) / bigint`` keeps 9 places, rounded half up; NULL for a zero
    count.
    """
    return F.try_divide(_col(a), _col(count)).cast(MONEY)


def money_quotient(a: Column | str, b: Column | str) -> Column:
    """Money divided by money, rounded half away from zero to 9 places.

    Between two ``decimal(38,9)`` values Spark keeps only 6 places, so both
    sides are narrowed to 20 integer digits, which leaves room for 9.
    """
    a, b = _col(a).cast("decimal(29,9)"), _col(b).cast("decimal(29,9)")
    return F.try_divide(a, b).cast(MONEY)


def money_or_zero(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0).cast(MONEY)).cast(MONEY)


def if_in(c: Column | str, values: Iterable[str], then: Column, otherwise: Column) -> Column:
    """``then`` when c is one of values; a NULL c takes ``otherwise``."""
    return F.when(_col(c).isin(list(values)), then).otherwise(otherwise)


def not_in_or_null(c: Column | str, values: Iterable[str]) -> Column:
    """True when c is not NULL and not exactly one of values (SQL ``NOT IN``)."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(list(values))


def latest_non_null(value: Column | str, order: Column | str) -> Column:
    """Aggregate: the value of the newest row whose value is not NULL.

    Rows rank by ``order`` with NULL last, ties going to the greater value.
    Only one struct per group is kept, so the state is bounded.
    """
    value, order = _col(value), _col(order)
    return F.max(F.when(value.isNotNull(), F.struct(order.alias("o"), value.alias("v"))))["v"]


def count_where(cond: Column) -> Column:
    """Aggregate: rows where cond is true, 0 over no rows."""
    return F.count(F.when(cond, F.lit(1)))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two instants in hours, as double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / 3.6e9


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two instants in days, as double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / 8.64e10
