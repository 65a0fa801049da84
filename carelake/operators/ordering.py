"""Global ordering without a single-partition window.

``Window.orderBy`` with no partition key moves every row into one task.  The
helpers here give the same numbers with the work spread over all executors, in
one way for every table size:

1. range-partition the rows on the sort key and sort inside each partition;
2. number the rows inside each partition and write that as a table, so the numbering is
   fixed even if a task is re-run;
3. keep running counts and sums inside each partition;
4. total each partition, prefix-sum the totals (one row per partition, so the
   table is bounded by the partition count) and broadcast those offsets back.

``add_numberings`` takes any number of orders at once: every row goes into the same
written table once for each order, with the order's number in front of its sort key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.sources.shared import stored

Order = Sequence[tuple[str, bool]]  # (column, ascending)

# A table of groups with at most this many rows is broadcast; a larger one is joined with a shuffle.
BROADCAST_GROUPS = 100_000


def broadcast_groups(groups: DataFrame) -> DataFrame:
    """``groups`` marked for broadcast if a count shows that it is small."""
    return F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups


def sort_columns(order: Order) -> list[Column]:
    """Sort expressions in which NULL counts as the highest value."""
    return [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_first() for c, asc in order]


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_positions(df: DataFrame, order: Order, name: str = "_pos") -> DataFrame:
    """Add ``name``, the 1-based position of each row in the given order, and ``_total``, the number of rows.

    Rows equal on every order column are numbered in an arbitrary but fixed way.
    """
    local = _numbered(df, sort_columns(order), "positions")
    totals = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_pn"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_off"),
        F.sum("_pn").over(Window.partitionBy()).alias("_total"),
    )
    # One row per partition: the broadcast is bounded by the partition count.
    out = local.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.col("_lpos"))
    return out.drop("_pid", "_lpos", "_off")


def _numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` spread in order over partitions and written, with partition (_pid) and place in it (_lpos, from 1)."""
    return stored(
        df.repartitionByRange(_partitions(df), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        # The low 33 bits of monotonically_increasing_id are the record number in the partition.
        .withColumn("_lpos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33) + 1),
        name)


def ntile_of(position: Column, total: Column, buckets: int) -> Column:
    """NTILE bucket of a 1-based position: sizes differ by at most one, earlier larger."""
    q = F.floor(total / buckets)
    m = total - q * buckets
    big = m * (q + 1)
    return F.when(
        position <= big, F.floor((position - 1) / (q + 1)) + 1
    ).otherwise(m + F.floor((position - 1 - big) / F.greatest(q, F.lit(1))) + 1).cast("int")


def add_row_numbers(df: DataFrame, order: Order, row_number: str | None = None,
                    ntiles: dict[str, int] | None = None) -> DataFrame:
    """Global ROW_NUMBER (long) and NTILE columns over a total order (ties broken by later columns)."""
    pos = with_positions(df, order, name="_pos")
    if row_number:
        pos = pos.withColumn(row_number, F.col("_pos"))
    for name, b in (ntiles or {}).items():
        pos = pos.withColumn(name, ntile_of(F.col("_pos"), F.col("_total"), b))
    return pos.drop("_pos", "_total")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps the left key columns."""
    r = right
    renamed = {k: f"_rk_{k}" for k in keys}
    for k, v in renamed.items():
        r = r.withColumnRenamed(k, v)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else (cond & c)
    return left.join(r, cond, how).drop(*renamed.values())


@dataclass(frozen=True)
class Numbering:
    """Columns that one order of all rows, or of the rows of each ``group``, gives.

    Rows stand in order of the number ``key`` and then of the table's ids.  Rows with equal keys share ``rank``,
    ``dense_rank`` and ``running_sum`` (name and summed column), as in SQL's default window frame; a NULL key counts as the
    highest value.  ``ntiles`` maps names to numbers of buckets; ``previous`` and ``following`` (name and column) look at the
    rows next to each.
    """

    key: str
    ascending: bool = True
    group: str | None = None
    row_number: str | None = None
    rank: str | None = None
    dense_rank: str | None = None
    ntiles: Mapping[str, int] = field(default_factory=dict)
    running_sum: tuple[str, str] | None = None
    previous: tuple[str, str] | None = None
    following: tuple[str, str] | None = None

    def row(self, number: int) -> Column:
        """What the row has in the table of all orders."""
        near = self.previous or self.following
        key = F.col(self.key).cast("double")
        return F.struct(
            F.lit(number).alias("_order"), (F.col(self.group).cast("string") if self.group else F.lit(None).cast("string")).alias("_group"),
            (key.isNull() == F.lit(self.ascending)).alias("_last"), (key if self.ascending else -key).alias("_key"),
            (F.col(self.running_sum[1]) if self.running_sum else F.lit(None).cast("long")).alias("_value"),
            (F.col(near[1]) if near else F.lit(None).cast("double")).alias("_near"))

    def columns(self, df: DataFrame) -> dict[str, Column]:
        """The wanted columns of ``df``, from what ``_placed`` knows of a row."""
        place = F.col("_pos") - F.col("_start._pos")
        found = {self.row_number: place, self.rank: F.col("_ties._first") - F.col("_start._pos"),
                 self.dense_rank: F.col("_dense") - F.col("_start._dense")}
        found |= {name: ntile_of(place, F.col("_size"), buckets) for name, buckets in self.ntiles.items()}
        if self.running_sum:
            seen = F.col("_ties._upto._seen") > F.col("_start._seen")
            total = F.when(seen, F.col("_ties._upto._sum") - F.col("_start._sum"))
            found[self.running_sum[0]] = total.cast(df.select(F.sum(self.running_sum[1])).schema[0].dataType)
        for wanted, side in ((self.previous, "_before"), (self.following, "_after")):
            if wanted:
                found[wanted[0]] = F.when(_same(side, ["_order", "_group"]), F.col(f"{side}._near"))
        return {name: column for name, column in found.items() if name}


def _same(other: str, names: Sequence[str]) -> Column:
    """Whether the row ``other`` is there and has the same values."""
    return reduce(Column.__and__, [F.col(other).isNotNull(), *[F.col(n).eqNullSafe(F.col(f"{other}.{n}")) for n in names]])


def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Rows of all orders with position, running counts and sums, neighbours, and where their group and ties start."""
    local = _numbered(rows, order, "orders")
    tie = ["_order", "_group", "_last", "_key"]
    place = Window.partitionBy("_pid").orderBy("_lpos")
    me = F.struct(*tie, "_near")
    local = local.withColumns({"_before": F.lag(me).over(place), "_after": F.lead(me).over(place)})
    local = local.withColumns({
        "_dense": F.sum(F.when(_same("_before", tie), 0).otherwise(1)).over(place),
        "_sum": F.coalesce(F.sum("_value").over(place), F.lit(0)), "_seen": F.count("_value").over(place)})

    # One row per partition: a window over them and their broadcast are bounded by the partition count.
    ends = local.groupBy("_pid").agg(
        F.min_by(me, "_lpos").alias("_head"), F.max_by(me, "_lpos").alias("_tail"), F.count(F.lit(1)).alias("_pos"),
        F.max("_dense").alias("_dense"), F.coalesce(F.sum("_value"), F.lit(0)).alias("_sum"), F.count("_value").alias("_seen"))
    ordered = Window.orderBy("_pid")
    ends = ends.withColumns({"_earlier": F.lag("_tail").over(ordered), "_later": F.lead("_head").over(ordered)})
    goes_on = reduce(Column.__and__, [F.col("_earlier").isNotNull(),
                                      *[F.col(f"_head.{n}").eqNullSafe(F.col(f"_earlier.{n}")) for n in tie]])
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.withColumn("_on", goes_on.cast("long")).select(
        "_pid", "_earlier", "_later", F.sum("_on").over(ordered).alias("_joined"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off{c}") for c in ("_pos", "_dense", "_sum", "_seen")])
    all_rows = local.join(F.broadcast(offsets), "_pid").select(
        *rows.columns, F.coalesce("_before", "_earlier").alias("_before"), F.coalesce("_after", "_later").alias("_after"),
        (F.col("_lpos") + F.col("_off_pos")).alias("_pos"),
        (F.col("_dense") + F.col("_off_dense") - F.col("_joined")).alias("_dense"),
        *[(F.col(c) + F.col(f"_off{c}")).alias(c) for c in ("_sum", "_seen")])

    own = F.col("_value").isNotNull().cast("long")
    earlier = F.struct((F.col("_pos") - 1).alias("_pos"), (F.col("_dense") - 1).alias("_dense"),
                       (F.col("_sum") - F.coalesce("_value", F.lit(0))).alias("_sum"), (F.col("_seen") - own).alias("_seen"))
    groups = all_rows.groupBy("_order", "_group").agg(
        F.min_by(earlier, "_pos").alias("_start"), F.count(F.lit(1)).alias("_size"))
    ties = all_rows.groupBy(*tie).agg(F.struct(
        F.min("_pos").alias("_first"), F.max_by(F.struct("_sum", "_seen"), "_pos").alias("_upto")).alias("_ties"))
    return null_safe_join(null_safe_join(all_rows, ties, tie), broadcast_groups(groups), ["_order", "_group"])


def add_numberings(df: DataFrame, ids: Sequence[str], numberings: Sequence[Numbering]) -> DataFrame:
    """``df``, whose rows ``ids`` tell apart, with the columns of all ``numberings``.

    Only one table is written, however many orders there are.  Equal keys and large groups are spread over
    many tasks.  Keys are compared as doubles; all summed columns need one type, and all neighbours' columns too.
    """
    rows = df.select(*ids, F.inline(F.array(*[n.row(i) for i, n in enumerate(numberings)])))
    placed = _placed(rows, [F.col(c) for c in ("_order", "_group", "_last", "_key")] + sort_columns([(c, True) for c in ids]))
    found = [F.max(F.when(F.col("_order") == i, column)).alias(name)
             for i, n in enumerate(numberings) for name, column in n.columns(df).items()]
    return null_safe_join(df, placed.groupBy(*ids).agg(*found), ids)
