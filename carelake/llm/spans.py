"""Spans of characters found in texts: kinds by number, positions in code points, the end exclusive."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,kind:int,end:int>"


def listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of each span, by start and then by order of kinds, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def counted(spans: Column, kind: int) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


class Cover:
    """Tells in a few steps which ranges meet any of many spans (start, .., end)."""

    def __init__(self, spans: Iterable[tuple]) -> None:
        ordered = sorted((span[0], span[-1]) for span in spans)
        self.starts = [start for start, _ in ordered]
        self.reach = list(accumulate((end for _, end in ordered), max))

    def overlaps(self, start: int, end: int) -> bool:
        """Whether a span shares a character with the range."""
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start

    def contains(self, start: int, end: int) -> bool:
        """Whether the range lies inside a span."""
        before = bisect_right(self.starts, start)
        return before > 0 and self.reach[before - 1] >= end
