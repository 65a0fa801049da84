"""Tables that hold equal rows once, with the number of times that each row counts.

Joins with dimensions whose keys repeat multiply rows without telling the copies apart.  Such a table grows
with the square of what shares a key; held once with their number, its rows grow with the input, and
sums and counts over them stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Column with the number of times that a row counts; in a table without it every row counts once.
COPIES = "_copies"


def copies(df: DataFrame) -> Column:
    return F.col(COPIES) if COPIES in df.columns else F.lit(1)


def counted(df: DataFrame, *columns: str | Column, name: str = COPIES) -> DataFrame:
    """The distinct values of ``columns`` with the number of rows that have them, as column ``name``."""
    return df.groupBy(*columns).agg(F.sum(copies(df)).alias(name))


def repeated(df: DataFrame) -> DataFrame:
    """The table with every row as often as it counts."""
    if COPIES not in df.columns:
        return df
    again = F.explode(F.array_repeat(F.lit(True), F.col(COPIES).cast("int")))
    return df.select(*[c for c in df.columns if c != COPIES], again.alias("_again")).drop("_again")


def number(w: Column, where: Column | None = None) -> Column:
    """How many rows there are (or fulfil ``where``) if each counts ``w`` times; 0 for none."""
    return F.coalesce(F.sum(w if where is None else F.when(where, w)), F.lit(0)).cast("bigint")


def total(c: str | Column, w: Column) -> Column:
    """Sum of a column whose rows count ``w`` times."""
    return F.sum((F.col(c) if isinstance(c, str) else c) * w)


def mean(c: str | Column, w: Column | None = None) -> Column:
    """Exact-sum mean as a double, rows counting ``w`` times (default: once); NULL when there is no value."""
    c = F.col(c) if isinstance(c, str) else c
    w = F.lit(1) if w is None else w
    return F.try_divide(total(c, w).cast("double"), F.sum(F.when(c.isNotNull(), w)).cast("double"))
