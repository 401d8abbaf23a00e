"""Column expressions that read one order-log line.

An order-log line is ``id|item|item|...``. The rules follow the Java
``String.split`` behaviour the counting jobs were written against:

* one final ``\\r`` is dropped (files written with CRLF endings);
* on a file's first line one leading U+FEFF byte-order mark is dropped;
* the text is split on ``|`` and trailing empty fields vanish, inner empty
  fields stay (``''`` is an item);
* field 0 is the basket id and is never an item;
* nothing is trimmed: case, white space and Unicode form are significant.

Everything here is a plain Spark expression, so it runs inside whole-stage
codegen and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM_PATTERN = r"\A\uFEFF"  # Java regex for one leading U+FEFF


def clean_line(value: Column, line_no: Column | None = None) -> Column:
    """Drop one final CR and, on line 1 (or always when no line number is
    known), one leading byte-order mark."""
    text = F.regexp_replace(value, r"\r\z", "")
    bom_dropped = F.regexp_replace(text, BOM_PATTERN, "")
    if line_no is None:
        return bom_dropped
    return F.when(line_no == 1, bom_dropped).otherwise(text)


def basket_id_of(text: Column) -> Column:
    """The text before the first ``|``; the whole text if there is none."""
    return F.substring_index(text, "|", 1)


def items_of(text: Column) -> Column:
    """The items of a cleaned line, in line order, repeats kept."""
    after_id = F.regexp_extract(text, r"(?s)\A[^|]*\|(.*)\z", 1)
    rest = F.regexp_replace(after_id, r"\|+\z", "")
    return F.when(rest == "", F.array().cast("array<string>")).otherwise(F.split(rest, r"\|", -1))


def has_repeat(items: Column) -> Column:
    """True when some value occurs twice in the array (exact equality)."""
    return F.size(items) != F.size(F.array_distinct(items))


def is_blank(text: Column) -> Column:
    """Empty or only spaces and tabs."""
    return F.regexp_like(text, F.lit(r"^[ \t]*\z"))
