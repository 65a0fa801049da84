"""Mixing document sources to target weights by temperature, realised as budgeted block permutations.

A source with share p of all tokens gets weight p ** exponent, normalised.  Exponent 1
keeps the natural shares, 0 makes all sources equal.  The smallest exponent that obeys the
limits is found by bisection.  Each source is then read in passes; a pass is a permutation of
its stripes and of the documents in each stripe, cut where the source's token budget
ends.  Running token sums deal every source evenly to the blocks of the mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import identified, stored

MAX_REPETITION = 2.0
STRIPE_TOKENS = 1 << 20
BLOCK_TOKENS = 1 << 22
#: Halvings of the exponent's range, and how many of them one pass over the source totals decides.
HALVINGS, AT_ONCE = 20, 5


def token_count(text: Column) -> Column:
    """Words between white space, one at least, so that every document has a place in the budget."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")


def _entropy(total: float, logs: float, exponent: float) -> float:
    """Entropy of weights w / total, where w = tokens ** exponent and logs is the sum of w * log(tokens)."""
    return math.log(total) - exponent * logs / total


def mixing_exponent(totals: DataFrame, max_repetition: float = MAX_REPETITION, max_entropy: float | None = None,
                    budget: int | None = None) -> float:
    """Smallest exponent from 0 to 1 that keeps both limits; 1 if none does.

    ``totals`` has the tokens of each source.  Without a ``budget`` the mix is as long as it takes to
    use every document at least once.  ``max_entropy`` is in nats.
    """
    low, high = 0.0, 1.0
    for _ in range(HALVINGS // AT_ONCE):
        steps = 2**AT_ONCE
        tried = [low + (high - low) * i / steps for i in range(steps)]
        power = F.pow("tokens", F.col("exponent"))
        found = totals.withColumn("exponent", F.explode(F.array(*map(F.lit, tried)))).groupBy("exponent").agg(
            F.sum(power).alias("all"), F.sum(power * F.log("tokens")).alias("logs"),
            F.max(power / F.col("tokens")).alias("most"), F.min(power / F.col("tokens")).alias("least")).collect()
        good = [x["exponent"] for x in found
                if (budget * x["most"] / x["all"] if budget else x["most"] / x["least"]) <= max_repetition
                and (max_entropy is None or _entropy(x["all"], x["logs"], x["exponent"]) <= max_entropy)]
        high = min(good, default=high)
        low = max((x for x in tried if x < high), default=low)
        if high <= 0:
            break
    return high


def mixing_schedule(documents: DataFrame, max_repetition: float = MAX_REPETITION, max_entropy: float | None = None,
                    budget: int | None = None, stripe_tokens: int = STRIPE_TOKENS, block_tokens: int = BLOCK_TOKENS,
                    seed: int = 0) -> DataFrame:
    """Where each document stands in the mix: one row for each time it is used.

    ``documents`` has doc_id, source and text.  Returns doc_id, text_key (hash of the text),
    source, tokens, repeat (from 0), block (from 0) and slot (order within a block).  A null
    source is a source of its own; texts without words count one token; rows that repeat id, text and
    source are placed together.  With a ``budget`` in tokens, sources stop where theirs
    is used up; without one, every document is used at least once.
    """
    slim = identified(documents).groupBy("__doc", "__text", "source").agg(
        F.first("doc_id").alias("doc_id"), F.sum(token_count(F.col("text"))).alias("tokens"))
    slim = stored(slim.withColumn("key", F.xxhash64(F.lit(seed), "__doc", "__text")), "sized")
    totals = stored(slim.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    exponent = mixing_exponent(totals, max_repetition, max_entropy, budget)
    power = F.pow("tokens", F.lit(exponent))
    sums = totals.agg(F.sum(power).alias("all"), F.min(power / F.col("tokens")).alias("least")).first()
    length = budget or (sums["all"] / sums["least"] if sums["all"] else 1.0)
    share = F.lit(length / (sums["all"] or 1.0)) * power
    # Rounding must not cut the last document of a source that is used whole.
    quota = F.when(F.abs(share - F.col("tokens")) < 0.5, F.col("tokens").cast("double")).otherwise(share)
    plan = totals.select(
        F.col("source").alias("of"), F.col("tokens").alias("total"), quota.alias("quota"),
        F.ceil(F.col("tokens") / stripe_tokens).alias("stripes"), F.ceil(quota / F.col("tokens")).alias("passes"))

    placed = slim.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", F.col("__text").alias("text_key"), "source", "tokens", "key", "total", "quota",
        F.pmod("key", "stripes").alias("stripe"),
        F.explode(F.sequence(F.lit(0), F.col("passes").cast("int") - 1)).alias("repeat"))
    stripe = ["source", "repeat", "stripe"]
    turn = F.xxhash64(F.lit(seed), "repeat", "stripe")
    starts = placed.groupBy(stripe).agg(F.sum("tokens").alias("size")).withColumn(
        "before", F.sum("size").over(Window.partitionBy("source", "repeat").orderBy(turn, "stripe")
                                     .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    starts = starts.select(F.col("source").alias("of"), F.col("repeat").alias("in"), F.col("stripe").alias("at"), "before")
    slot = F.xxhash64("key", "repeat")
    inside = F.sum("tokens").over(Window.partitionBy(stripe).orderBy(slot, "key")
                                  .rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    start = F.col("repeat") * F.col("total") + F.col("before") + F.col("inside")
    blocks = max(1, round(length / block_tokens))
    return (placed.withColumn("inside", inside)
            .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("repeat") == F.col("in"))
                  & (F.col("stripe") == F.col("at")))
            .withColumn("start", start).where("start < quota")
            .select("doc_id", "text_key", "source", "tokens", "repeat",
                    F.floor(F.col("start") / F.col("quota") * blocks).alias("block"), slot.alias("slot")))


def mix_sources(documents: DataFrame, **options: object) -> DataFrame:
    """``documents`` as the mix uses them, with columns repeat, block and slot added (see ``mixing_schedule``).

    Sorted by block and slot, the rows are the training order.
    """
    plan = mixing_schedule(documents, **options)
    plan = plan.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("__doc"), F.col("text_key").alias("__text"),
                       F.col("source").alias("__source"), F.struct("repeat", "block", "slot").alias("__use"))
    kept = [F.col(c) for c in documents.columns if c not in ("repeat", "block", "slot")]
    texts = identified(documents).withColumn("__source", F.col("source"))
    same = ((texts["__doc"] == plan["__doc"]) & (texts["__text"] == plan["__text"])
            & texts["__source"].eqNullSafe(plan["__source"]))
    return texts.join(plan, same).select(*kept, "__use.repeat", "__use.block", "__use.slot")
