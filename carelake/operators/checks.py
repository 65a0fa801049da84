"""Data-quality checks as DataFrame operations.

A check names a rule on one column of one table.  ``failing_rows`` returns the
violating rows themselves; ``run_checks`` evaluates a list of checks on one
table with a single aggregate of ``count_if`` terms (one scan), adds one
grouped pass per uniqueness check and one anti join per relationship, and
returns one result row per check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.copies import copies, number


@dataclass(frozen=True)
class Check:
    """One rule: ``kind`` is not_null, unique, accepted_values, accepted_range, row_count,
    relationship or expression (a boolean Column that is true on violating rows).

    With ``where`` the rule holds for the rows on which that boolean Column is true; all others
    neither fail nor count.
    """

    kind: str
    column: str | None = None
    values: tuple = ()
    lo: float | None = None
    hi: float | None = None
    parent: str | None = None
    parent_key: str | None = None
    severity: str = "error"
    name: str | None = None
    condition: Column | None = field(default=None, compare=False)
    where: Column | None = field(default=None, compare=False)

    @property
    def check_type(self) -> str:
        return {
            "not_null": "expect_column_values_to_not_be_null",
            "unique": "expect_column_values_to_be_unique",
            "accepted_values": "expect_column_values_to_be_in_set",
            "accepted_range": "expect_column_values_to_be_between",
            "row_count": "expect_table_row_count_to_be_between",
            "relationship": "expect_column_values_to_exist_in_parent",
            "expression": "expect_no_rows_matching",
        }[self.kind]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each repeated non-NULL value with its count."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(number(copies(df)).alias("occurrences")) \
        .where(F.col("occurrences") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Values outside the set; NULL passes."""
    return df.where(~F.col(column).isin(*values))


def check_accepted_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Values outside the inclusive bounds; NULL passes."""
    return df.where(~F.col(column).between(lo, hi))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL child values with no parent row, with the number of child rows carrying each."""
    keys = parent.select(F.col(key).alias("_parent_key")).distinct()
    counted = child.where(F.col(column).isNotNull()).groupBy(column).agg(number(copies(child)).alias("child_rows"))
    return counted.join(keys, counted[column] == keys["_parent_key"], "left_anti")


def check_row_count(df: DataFrame, lo: int, hi: int) -> DataFrame:
    n = number(copies(df))
    return df.agg(n.alias("row_count"), n.between(lo, hi).alias("success"))


def in_scope(df: DataFrame, check: Check) -> DataFrame:
    """The rows that a check is about."""
    return df if check.where is None else df.where(check.where)


def scope_size(check: Check, w: Column) -> Column:
    """Aggregate that counts the rows that a check is about; each counts ``w`` times."""
    return number(w, check.where)


def violation(check: Check) -> Column:
    """True on the rows that break a rule about single rows."""
    broken = _broken(check)
    return broken if check.where is None else F.coalesce(check.where, F.lit(False)) & broken


def _broken(check: Check) -> Column:
    c = F.col(check.column) if check.column else None
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted_values":
        return F.coalesce(~c.isin(*check.values), F.lit(False))
    if check.kind == "accepted_range":
        return F.coalesce(~c.between(check.lo, check.hi), F.lit(False))
    if check.kind == "expression":
        return F.coalesce(check.condition, F.lit(False))
    raise ValueError(check.kind)


def run_checks(df: DataFrame, checks: Sequence[Check], parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """One result row per check: index, check_type, column_name, success, unexpected_count,
    element_count and severity."""
    parents, w = parents or {}, copies(df)
    simple = [(i, c) for i, c in enumerate(checks) if c.kind in ("not_null", "accepted_values", "accepted_range",
                                                                    "expression", "row_count")]
    parts = []
    if simple:
        aggs = []
        for i, c in simple:
            size = scope_size(c, w)
            aggs += [size.alias(f"_n{i}"), (size if c.kind == "row_count" else number(w, violation(c))).alias(f"_u{i}")]
        one = df.agg(*aggs)
        rows = []
        for i, c in simple:
            u = F.col(f"_u{i}")
            ok = u.between(c.lo, c.hi) if c.kind == "row_count" else (u == 0)
            rows.append(F.struct(
                F.lit(i).alias("check_index"), F.lit(c.name or c.check_type).alias("check_type"),
                F.lit(c.column).cast("string").alias("column_name"), ok.alias("success"),
                u.cast("bigint").alias("unexpected_count"), F.col(f"_n{i}").cast("bigint").alias("element_count"),
                F.lit(c.severity).alias("severity")))
        parts.append(one.select(F.inline(F.array(*rows))))
    for i, c in enumerate(checks):
        if c.kind == "unique":
            g = in_scope(df, c).groupBy(c.column).agg(number(w).alias("_cnt"))
            dup = F.col(c.column).isNotNull() & (F.col("_cnt") > 1)
            u = F.coalesce(F.sum(F.when(dup, F.col("_cnt"))), F.lit(0))
            parts.append(g.agg(u.alias("_u"), F.coalesce(F.sum("_cnt"), F.lit(0)).alias("_n")).select(
                F.lit(i).alias("check_index"), F.lit(c.name or c.check_type).alias("check_type"),
                F.lit(c.column).alias("column_name"), (F.col("_u") == 0).alias("success"),
                F.col("_u").cast("bigint").alias("unexpected_count"), F.col("_n").cast("bigint").alias("element_count"),
                F.lit(c.severity).alias("severity")))
        elif c.kind == "relationship":
            bad = check_relationship(in_scope(df, c), c.column, parents[c.parent], c.parent_key)
            u = bad.agg(F.coalesce(F.sum("child_rows"), F.lit(0)).alias("_u"))
            n = df.agg(scope_size(c, w).alias("_n"))
            parts.append(_relationship_result(i, c, u, n))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_checks_over_time(df: DataFrame, checks: Sequence[Check], since: str, times: DataFrame) -> DataFrame:
    """What ``run_checks`` gives at each of ``times`` (column run_time), in one pass over the rows.

    ``since`` is the time from which a row exists.  Failing rows are counted by that time and added up over the
    times, of which there are few; for a uniqueness check each key adds rows from the time it repeats.
    """
    w = copies(df)
    counted = [scope_size(c, w).alias(f"_n{i}") for i, c in enumerate(checks)] + [
        number(w, violation(c)).alias(f"_u{i}") for i, c in enumerate(checks) if c.kind not in ("unique", "row_count")]
    names = [f"_n{i}" for i in range(len(checks))] + [f"_u{i}" for i, c in enumerate(checks) if c.kind != "row_count"]
    changes = df.groupBy(F.col(since).alias("run_time")).agg(*counted)
    for i, c in enumerate(checks):
        if c.kind == "unique":
            seen = F.sum("_k").over(Window.partitionBy(c.column).orderBy("run_time"))
            repeated = F.when(seen > 1, seen).otherwise(0) - F.when(seen - F.col("_k") > 1, seen - F.col("_k")).otherwise(0)
            keys = in_scope(df, c).where(F.col(c.column).isNotNull()).groupBy(c.column, F.col(since).alias("run_time")).agg(
                number(w).alias("_k")).withColumn("_more", repeated)
            changes = changes.unionByName(keys.groupBy("run_time").agg(F.sum("_more").alias(f"_u{i}")), allowMissingColumns=True)
    changes = changes.unionByName(times.select("run_time"), allowMissingColumns=True)
    upto = Window.orderBy("run_time")
    totals = changes.groupBy("run_time").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]).select(
        "run_time", *[F.sum(n).over(upto).alias(n) for n in names])
    rows = []
    for i, c in enumerate(checks):
        u = F.col(f"_n{i}" if c.kind == "row_count" else f"_u{i}")
        ok = u.between(c.lo, c.hi) if c.kind == "row_count" else u == 0
        rows.append(F.struct(
            F.lit(i).alias("check_index"), F.lit(c.name or c.check_type).alias("check_type"),
            F.lit(c.column).cast("string").alias("column_name"), ok.alias("success"), u.alias("unexpected_count"),
            F.col(f"_n{i}").alias("element_count"), F.lit(c.severity).alias("severity")))
    return totals.join(F.broadcast(times), "run_time", "left_semi").select("run_time", F.inline(F.array(*rows)))


def _relationship_result(i: int, c: Check, u: DataFrame, n: DataFrame) -> DataFrame:
    """Combine two one-row aggregates into one result row without a join."""
    stacked = u.select(F.col("_u").cast("bigint").alias("_u"), F.lit(None).cast("bigint").alias("_n")) \
        .unionByName(n.select(F.lit(None).cast("bigint").alias("_u"), F.col("_n").cast("bigint").alias("_n")))
    merged = stacked.agg(F.max("_u").alias("_u"), F.max("_n").alias("_n"))
    return merged.select(
        F.lit(i).alias("check_index"), F.lit(c.name or c.check_type).alias("check_type"),
        F.lit(c.column).alias("column_name"), (F.col("_u") == 0).alias("success"),
        F.col("_u").alias("unexpected_count"), F.col("_n").alias("element_count"),
        F.lit(c.severity).alias("severity"))
