"""Number coercion for delivered text and non-finite handling.

Patterns match the raw text with optional surrounding white space, and the cast
itself trims white space (tabs included), so each column's expression stays
small enough for generated code even when 32 columns are parsed in one stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Infinity spellings, any case.
POSITIVE_INFINITY = r"(?i)^\s*[+]?(inf|infinity)\s*$"
NEGATIVE_INFINITY = r"(?i)^\s*-(inf|infinity)\s*$"


def parse_text_number(c: Column) -> Column:
    """Text to double: plain decimals and infinities parse; everything else is null.

    Forms such as ``1d``, ``1f``, ``1_0``, ``nan``, ``NA`` or empty text are not numbers.
    """
    return (
        F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))
        .when(c.rlike(POSITIVE_INFINITY), F.lit(float("inf")))
        .when(c.rlike(NEGATIVE_INFINITY), F.lit(float("-inf")))
    )


def parse_finite_text_number(c: Column) -> Column:
    """Text to a finite double, or null (infinities and overflow included)."""
    return F.when(c.rlike(PLAIN_DECIMAL), finite_or_null(c.try_cast("double")))


def parse_number(c: Column | str, data_type: DataType | None = None) -> Column:
    """Coerce a column to double: text through :func:`parse_text_number`, numbers as they are."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, StringType):
        return parse_text_number(col)
    return col.cast("double")


def finite_number(c: Column | str, data_type: DataType | None = None) -> Column:
    """Coerce to double and null out NaN and infinities, in one compact expression."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, StringType):
        return parse_finite_text_number(col)
    return finite_or_null(col.cast("double"))


def finite_or_null(c: Column | str) -> Column:
    """NaN, +inf and -inf become null; other values pass unchanged. Spark orders NaN above infinity."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.abs(col) < F.lit(float("inf")), col)


def is_missing_or_nan(c: Column | str) -> Column:
    """True where a double is null or NaN (infinity counts as present)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)
