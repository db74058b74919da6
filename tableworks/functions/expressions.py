"""Scalar expressions used by the pipelines, all built from JVM-side Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Anything else, such as 'NaN', 'Infinity', '12,5' or
# Java's '1d' suffix, is not a number here.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def parse_number(text: Column) -> Column:
    """Text to double after trimming spaces; null unless it is a finite decimal number."""
    trimmed = F.trim(text)
    value = F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_integer(text: Column, dtype: str = "bigint") -> Column:
    """Whole number (optional sign, surrounding spaces allowed) or null, also on overflow."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast(dtype))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Decimal text rounded half up to ``scale`` places; null when malformed or too big."""
    trimmed = F.trim(text)
    wide = F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("decimal(38,18)"))
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")


def alpha_or_number(text: Column) -> Column:
    """'Number' when upper- and lower-case forms are equal (digits, punctuation and ''),
    otherwise 'Alphabet'; a null gives 'Alphabet'. Comparison is binary."""
    return F.when(F.upper(text) == F.lower(text), F.lit("Number")).otherwise(F.lit("Alphabet"))


def last_non_null(value: Column, order: Column) -> Column:
    """The non-null ``value`` with the greatest ``order``, ties to the larger value.

    The maximum of ``struct(order, value)`` over non-null values: a total order, so
    the result does not depend on row order or partitioning.
    """
    return F.max(F.when(value.isNotNull(), F.struct(order.alias("o"), value.alias("v"))))["v"]


def to_local_time(ts: Column, zone: str = "America/Los_Angeles") -> Column:
    """UTC wall-clock time (``timestamp_ntz``) to wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)


def blank_to_null(text: Column) -> Column:
    """Exactly empty strings become null; whitespace is kept."""
    return F.when(text != F.lit(""), text)


def text_or_na(text: Column) -> Column:
    """Empty or missing text becomes 'NA'."""
    return F.coalesce(blank_to_null(text), F.lit("NA"))


def approx_distinct(col: Column, lg_k: int = 14) -> Column:
    """Approximate number of distinct values, from a DataSketches HLL sketch.

    The sketch keeps exact coupons while a group is small and switches to HLL
    registers (2^lg_k of them) as it grows, so small groups are counted exactly and
    large ones within about 1.04 / sqrt(2^lg_k) standard error; partial sketches merge
    map-side, so no group's values are ever gathered in one place.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))
