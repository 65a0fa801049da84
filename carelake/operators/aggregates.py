"""Grouped statistics that stay exact and distributed under skew.

``F.percentile`` keeps every distinct value of a group in one task's memory,
which fails when one group (a DRG code, a state) holds a large share of all
rows.  ``group_percentiles`` reads the values twice instead: mergeable sketches
first narrow each percentile to a band of values, and only values in a band are then
counted one by one, while all others are just counted between the bands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.copies import COPIES, copies, repeated
from carelake.operators.ordering import broadcast_groups, null_safe_join
from carelake.sources.shared import stored

#: Precision of the sketches that narrow percentiles to bands of values.
SKETCH_ACCURACY = 10_000


def group_percentiles(df: DataFrame, keys: Sequence[str], percentiles: dict[str, tuple[str, float]],
                      accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact continuous percentiles (linear interpolation) per group: name -> (column, share).

    Returns one row per group that has a non-NULL value in any of the columns,
    with the group keys and one double column per entry of ``percentiles``.  ``accuracy`` sets the width of
    the bands (a share of 4 / accuracy of a group's rows each), not the result.
    """
    keys = list(keys)
    columns = list(dict.fromkeys(c for c, _ in percentiles.values()))
    series, v = [*keys, "_c"], F.col("_v")
    own = [COPIES] if COPIES in df.columns else []
    values = df.select(*keys, *own, F.explode(F.array(*[
        F.struct(F.lit(i).alias("_c"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(columns)])).alias("_x"))
    values = values.select(*keys, *own, "_x.*").where(v.isNotNull())

    # A sketch places a value within 1 / accuracy of its true share; twice that leaves room for merged ones.
    shares = sorted({float(share) for _, share in percentiles.values()})
    ends = [min(1.0, max(0.0, share + side * 2 / accuracy)) for share in shares for side in (-1, 1)]
    bands = stored(repeated(values).groupBy(*series).agg(F.percentile_approx(v, ends, accuracy).alias("_ends")), "percentile-bands")
    placed = null_safe_join(values, broadcast_groups(bands), series)
    bounds = [(f"_ends[{2 * i}]", f"_ends[{2 * i + 1}]") for i in range(len(shares))]
    inside = F.expr(" OR ".join(f"_v BETWEEN {low} AND {high}" for low, high in bounds))
    gap = F.expr(" + ".join(f"int({high} < _v)" for _, high in bounds))

    # One row for each value in a band and one for all values between two bands.
    runs = placed.groupBy(*series, F.when(inside, v).alias("_value"), F.when(~inside, gap).alias("_gap")).agg(
        F.sum(copies(values)).alias("_n"), F.min(v).alias("_low"), F.max(v).alias("_high"))
    group = Window.partitionBy(*series)
    upto = F.sum("_n").over(group.orderBy("_low").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = runs.select("*", (upto - F.col("_n")).alias("_before"), F.sum("_n").over(group).alias("_size"))
    found, wanted = [], []
    for i, (name, (column, share)) in enumerate(percentiles.items()):
        own, place = f"_c = {columns.index(column)}", f"double({float(share)!r}) * (_size - 1)"
        for part, at in (("lo", f"floor({place})"), ("hi", f"ceil({place})")):
            found.append(F.expr(f"""max(CASE
                WHEN NOT ({own} AND {at} >= _before AND {at} < _before + _n) THEN NULL
                WHEN {at} = _before OR _low = _high THEN _low
                WHEN {at} = _before + _n - 1 THEN _high
                ELSE double(raise_error('a percentile lies outside its band')) END)""").alias(f"_{part}{i}"))
        found.append(F.expr(f"max(CASE WHEN {own} THEN {place} - floor({place}) END)").alias(f"_part{i}"))
        wanted.append(F.expr(f"_lo{i} + _part{i} * (_hi{i} - _lo{i})").alias(name))
    return runs.groupBy(*keys).agg(*found).select(*keys, *wanted)


def aggregate_with_percentiles(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                               percentiles: dict[str, tuple[str, float]]) -> DataFrame:
    """``groupBy(keys).agg(*aggs)`` plus exact percentiles ``name -> (column, share)``, joined on the (NULL-safe) keys."""
    return null_safe_join(df.groupBy(*keys).agg(*aggs), group_percentiles(df, keys, percentiles), list(keys), "left")


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over non-NULL pairs; NULL (never an error) when undefined."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    x, y = x.cast("double"), y.cast("double")
    den = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(den > 0, F.regr_sxy(y, x) / den)


def keep_best(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` struct is smallest (first in that order).

    ``min_by`` is a declarative aggregate, so Spark combines map-side before the
    shuffle and a key repeated by a third of all rows is reduced per task.
    """
    cols = df.columns
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    grouped = df.groupBy(*[k.alias(f"_key{i}") for i, k in enumerate(key_cols)]).agg(
        F.min_by(F.struct(*cols), F.struct(*order)).alias("_best"))
    return grouped.select(*[F.col(f"_best.{c}").alias(c) for c in cols])


def sized_broadcast(df: DataFrame, size_bytes: int | None, max_bytes: int) -> DataFrame:
    """``F.broadcast(df)`` when its stored size is known and at most ``max_bytes``, else ``df``.

    The size is that of the table's files as written, so the bound is proven
    before any executor receives a copy.  A larger or unknown side is left to
    the shuffle join (AQE may still convert it at run time from measured sizes).
    """
    return F.broadcast(df) if size_bytes is not None and size_bytes <= max_bytes else df


def first_in(*cols: Column, descending: Sequence[bool] | None = None) -> list[Column]:
    """Struct fields ordering rows like ORDER BY with NULLS LAST, for ``keep_best``.

    Each column contributes (is NULL, value); a descending numeric column is negated.
    """
    out: list[Column] = []
    descending = descending or [False] * len(cols)
    for c, desc in zip(cols, descending):
        out += [c.isNull(), -c if desc else c]
    return out
