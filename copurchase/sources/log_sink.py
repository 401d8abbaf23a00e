"""Writing baskets as order-log text: ``id|item|item...``, no trailing ``|``.

A basket can be written when no item holds ``|``, ``\\n`` or ``\\r``, the
characters that would change how the line reads back. Unwritable baskets are
returned separately instead of being written wrongly or failing the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def writable_basket(items: Column) -> Column:
    """True when every item survives the order-log format."""
    return ~F.exists(items, lambda x: F.regexp_like(x, F.lit(r"[|\n\r]")))


def log_line(basket_id: Column, items: Column) -> Column:
    """``id|item|...``; a basket without items is just the id. Empty items at the
    end leave no trailing ``|``; readers drop them anyway."""
    return F.regexp_replace(F.concat_ws("|", basket_id.cast("string"), items), r"\|+\z", "")


def split_writable_baskets(baskets: DataFrame, items_col: str = "items") -> tuple[DataFrame, DataFrame]:
    """Baskets that can be written and those that cannot."""
    ok = writable_basket(F.col(items_col))
    return baskets.where(ok), baskets.where(~ok)


def write_log_lines(lines: DataFrame, folder: str, mode: str) -> None:
    """Write a ``value`` column as text files under ``folder``.

    ``overwrite`` replaces the folder; ``append`` adds new part files next to
    the existing ones and leaves those untouched."""
    lines.select("value").write.mode(mode).option("lineSep", "\n").text(folder)
