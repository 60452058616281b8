"""Column expressions that check and parse the line formats.

All checks are JVM-side regular expressions and array functions, so parsing
runs inside whole-stage code generation (or Spark's interpreted lambda
evaluation for the array checks) and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a point
# followed by digits), optional exponent, nothing else.
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# A ranking value: as DECIMAL, but only a minus sign is allowed.
RANK_DECIMAL = r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# A grade: optional minus, digits only.
INTEGER = r"-?[0-9]+"
# A ranking feature token: key of letters or digits, a colon, a value.
RANK_TOKEN = r"[A-Za-z0-9]+:" + RANK_DECIMAL

DENSE_WIDTH = 29
RANK_FEATURES = 137


def _full(pattern: str) -> str:
    # \z, unlike $, does not match before a final line break.
    return rf"\A(?:{pattern})\z"


def dense_fields(line: Column) -> Column:
    """The comma-separated fields of a numeric CSV line, one trailing CR dropped."""
    return F.split(F.regexp_replace(line, "\r\\z", ""), ",", -1)


def dense_reason(fields: Column, width: int = DENSE_WIDTH) -> Column:
    """First failing check of a numeric CSV line: 'width', 'label', 'value' or null."""
    def value_ok(v: Column) -> Column:
        return v.rlike(_full(DECIMAL)) | (v == "") | (F.lower(v) == "nan")

    rest = F.slice(fields, 2, width - 1)
    return (
        F.when(F.size(fields) != width, F.lit("width"))
        .when(~F.get(fields, 0).rlike(_full(DECIMAL)), F.lit("label"))
        .when(~F.forall(rest, value_ok), F.lit("value"))
    )


def dense_value(field: Column) -> Column:
    """A checked numeric field as the nearest float32; null when empty or nan."""
    return F.when((field == "") | (F.lower(field) == "nan"), F.lit(None).cast("float")).otherwise(
        field.try_cast("float")
    )


def dense_values(fields: Column) -> Column:
    """All fields of a checked numeric line as an array of float32 values."""
    return F.transform(fields, dense_value)


def rank_tokens(line: Column) -> Column:
    """Tokens of a ranking line: spaces, CR and LF stripped on the right, split on single spaces."""
    return F.split(F.regexp_replace(line, "[ \r\n]+\\z", ""), " ", -1)


def rank_reason(tokens: Column, n_features: int = RANK_FEATURES) -> Column:
    """First failing check of a ranking line: 'label', 'width', 'token' or null."""
    rest = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(1)))
    return (
        F.when(~F.get(tokens, 0).rlike(_full(INTEGER)), F.lit("label"))
        .when(F.size(tokens) - 1 != n_features, F.lit("width"))
        .when(~F.forall(rest, lambda t: t.rlike(_full(RANK_TOKEN))), F.lit("token"))
    )


def rank_label(tokens: Column) -> Column:
    return F.get(tokens, 0).try_cast("int")


def rank_features(tokens: Column) -> Column:
    """Values of a checked ranking line by position, read as double then narrowed to float32."""
    return F.transform(
        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(1))),
        lambda t: F.substring_index(t, ":", -1).try_cast("double").cast("float"),
    )
