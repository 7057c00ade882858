"""Column expressions that turn text lines of numbers into dense double vectors.

Everything here is a native Spark expression, so parsing runs inside the JVM
next to the scan and never crosses into Python.

Parse rules
-----------
* Leading and trailing ASCII whitespace (space, tab, CR, LF, VT, FF) is stripped.
  A line that is empty afterwards is ``blank``; a null line is ``null``.
* The rest is split on runs of spaces and tabs.  Every token must be a plain
  decimal number (optional sign, digits with an optional fraction or a bare
  fraction, optional exponent) and must round to a finite double.  Otherwise
  the line is ``invalid``.  ``NaN``, ``Infinity``, decimal commas, non-ASCII
  digits or minus signs, byte-order marks and no-break spaces are all invalid;
  ``+1``, ``.5``, ``1.`` and ``1E5`` are valid.
* An ``ok`` line yields its values in line order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One number token: optional sign, then digits with an optional fraction or a
# bare fraction, then an optional exponent.  The whole token must match; ``$`` would
# also match before a line end inside the token.
NUMBER_TOKEN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# ASCII whitespace stripped from both ends of a line: space, tab, LF, VT, FF, CR.
_EDGE_WHITESPACE = r"\A[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"

# Separators between values inside a line: runs of spaces and tabs.
_SEPARATORS = r"[ \t]+"

STATUS_OK = "ok"
STATUS_BLANK = "blank"
STATUS_INVALID = "invalid"
STATUS_NULL = "null"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ascii_whitespace(col: Column | str) -> Column:
    """Remove ASCII whitespace from both ends of a string column."""
    return F.regexp_replace(_as_col(col), _EDGE_WHITESPACE, "")


def is_blank_line(col: Column | str) -> Column:
    """True for a non-null line that holds only ASCII whitespace."""
    return strip_ascii_whitespace(col) == F.lit("")


def token_values(stripped: Column) -> Column:
    """The values of a stripped line; a token that is not a plain number gives null.

    Casting a matched token cannot fail, and overflow becomes an infinity that
    the finiteness test rejects.
    """
    tokens = F.split(stripped, _SEPARATORS)
    return F.transform(
        tokens,
        lambda t: F.when(t.rlike(NUMBER_TOKEN), t.try_cast("double")),
    )


def all_finite(values: Column) -> Column:
    """True when an array holds no null, NaN or infinite element."""
    return F.forall(
        values,
        lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))),
    )


def parse_status(line: Column, stripped: Column, values: Column) -> Column:
    """``ok``, ``blank``, ``invalid`` or ``null`` from a line, its stripped text and values."""
    return (
        F.when(line.isNull(), F.lit(STATUS_NULL))
        .when(stripped == F.lit(""), F.lit(STATUS_BLANK))
        .when(all_finite(values), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_INVALID))
    )


def parse_line(col: Column | str) -> Column:
    """Parse a text column into ``struct<status: string, features: array<double>>``.

    ``features`` is null unless ``status`` is ``ok``.  As one expression the
    token values are evaluated more than once; ``vectorlab.sources.lines.with_parsed``
    computes them once per row and is the faster choice for whole tables.
    """
    line = _as_col(col)
    stripped = strip_ascii_whitespace(line)
    values = token_values(stripped)
    status = parse_status(line, stripped, values)
    features = F.when(status == F.lit(STATUS_OK), values)
    return F.struct(status.alias("status"), features.alias("features"))
