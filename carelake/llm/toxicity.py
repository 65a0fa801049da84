"""Toxic documents by a weighted finite-state grammar of hostile clauses.

Words are read as symbols: insult, threat, target, negation, speech verb, sentence end.
Three small transducers rewrite them one after the other: one weakens what follows a negation,
one weakens what somebody is quoted as saying, and one recognises clauses, so that an insult
aimed at somebody counts more than the word alone and a threat needs a target.  Composed,
they are a single machine that reads a text once.

Labelled documents teach the rest: words that mark toxic documents in any language join the
grammar as slurs, and a logistic curve turns a document's sum of clause weights into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import identified, stored
from carelake.llm.words import Words, find_words, range_keys, signed, text_blocks, word_key

#: The symbol of each word that the grammar knows; English, German, French, Spanish.  An apostrophe may also be typographic.
LEXICON = {
    "insult": """idiot idiots moron morons stupid loser losers clown clowns scum trash pathetic worthless disgusting
        imbecile dumb dumbass fool fools bastard bastards bitch asshole jerk creep pig pigs vermin garbage retard
        trottel dummkopf abschaum arschloch wertlos widerlich erbärmlich
        imbécile crétin connard salaud ordure minable débile
        idiota imbécil estúpido estúpida basura escoria asqueroso inútil""",
    "threat": """kill hurt destroy beat stab shoot strangle murder punch burn töten umbringen schlagen vernichten
        tuer frapper détruire matar golpear destruir""",
    "target": """you your yours u they them he him she her these those everyone du dich dir ihr euch sie ihn
        tu toi vous lui eux usted ustedes ellos ella""",
    "not": """not never isn't aren't don't won't wasn't weren't doesn't didn't can't couldn't wouldn't shouldn't nobody nicht
         kein keine niemals jamais nunca ningún""",
    "said": """said says called calls wrote writes claimed quoted reported sagte schrieb nannte
        disait écrit appelé dijo escribió llamó""",
}
#: A word counts for the clause of the word before it if at most so many words apart.
REACH = 6
STOPS = np.isin(np.arange(256), list(b".!?\n"))
#: Where the fit of the score starts: intercept, any clause, only slurs that do not add up to 1, log(1 + sum).
CURVE = (-3.0, 3.0, -1.0, 1.0)
#: At most so many labelled documents teach new words.
TEACHING_ROWS = 16_000
#: Two documents are copies if the smallest word is the same in each of these orders (odd factors of the word hashes).
ORDERS = np.random.default_rng(1).integers(2**63, size=8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: A learned word stands in this share of toxic documents and in MIN_TOXIC of them, and is so much rarer in others.
MIN_SHARE, MIN_TOXIC, MIN_RATIO = 0.005, 4, 20.0

#: Transducers: state -> symbol -> (next state, symbol written, weight); what is not listed passes through.
NEGATION = {
    "plain": {"not": ("negated", "", 1.0)},
    "negated": {"insult": ("plain", "insult", 0.3), "slur": ("plain", "slur", 0.3), "threat": ("plain", "threat", 0.3),
                "end": ("plain", "end", 1.0)},
}
SPEECH = {
    "direct": {"said": ("reported", "", 1.0)},
    "reported": {"insult": ("reported", "insult", 0.5), "slur": ("reported", "slur", 0.5),
                 "threat": ("reported", "threat", 0.5), "end": ("direct", "end", 1.0)},
}
CLAUSES = {
    "open": {"insult": ("open", "clause", 1.0), "slur": ("open", "clause", 0.7), "target": ("aimed", "", 1.0),
             "threat": ("menace", "", 1.0)},
    "aimed": {"insult": ("aimed", "clause", 1.5), "slur": ("aimed", "clause", 0.7), "threat": ("menace", "", 1.0),
              "end": ("open", "", 1.0)},
    "menace": {"target": ("aimed", "clause", 1.5), "insult": ("menace", "clause", 1.5), "slur": ("menace", "clause", 0.7),
               "end": ("open", "", 1.0)},
}
SYMBOLS = [*LEXICON, "slur", "end"]


def compose(first: dict, second: dict) -> dict:
    """One transducer that does what ``first`` and then ``second`` do; weights multiply."""
    both: dict = {}
    for a, of_a in first.items():
        for b, of_b in second.items():
            steps = both[a, b] = {}
            for symbol in SYMBOLS:
                a_next, written, weight = of_a.get(symbol, (a, symbol, 1.0))
                b_next, out, more = of_b.get(written, (b, written, 1.0)) if written else (b, "", 1.0)
                steps[symbol] = ((a_next, b_next), out, weight * more)
    return both


@cache
def _machine() -> tuple[np.ndarray, np.ndarray, dict, tuple]:
    """Hashes of the known words in order, their symbols, the composed transducer and its first state."""
    known = sorted((word_key(w.replace("'", "’")), SYMBOLS.index(s)) for s, words in LEXICON.items() for w in set(words.split()))
    keys, symbols = (np.array(x, dtype=np.uint64) for x in zip(*known, strict=True))
    return keys, symbols.astype(np.int64), compose(compose(NEGATION, SPEECH), CLAUSES), (("plain", "direct"), "open")


@cache
def _contractions() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what stands before 't in the known contractions, in order, and those of the whole contractions."""
    whole = [w for words in LEXICON.values() for w in words.split() if w.endswith("'t")]
    heads, keys = zip(*sorted((word_key(w[:-2]), word_key(w.replace("'", "’"))) for w in whole), strict=True)
    return np.array(heads, dtype=np.uint64), np.array(keys, dtype=np.uint64)


def contracted(words: Words, data: np.ndarray) -> np.ndarray:
    """Hashes of the words; a known contraction, which is two words (aren, t), has its own hash at the first."""
    heads, whole = _contractions()
    at = np.flatnonzero(words.key[1:] == np.uint64(word_key("t")))
    at = at[(words.start[at + 1] == words.end[at] + 1) & (words.text[at + 1] == words.text[at])]
    at = at[data[words.end[at]] == ord("'")]
    place = np.minimum(np.searchsorted(heads, words.key[at]), len(heads) - 1)
    known = heads[place] == words.key[at]
    keys = words.key.copy()
    keys[at[known]] = whole[place[known]]
    return keys


def clause_weights(symbols: list[str]) -> list[float]:
    """Weights of the clauses that the grammar finds in a row of symbols."""
    _, _, machine, state = _machine()
    found, held = [], 1.0
    for symbol in symbols:
        state, out, weight = machine[state][symbol]
        if out == "clause":
            found.append(weight * held)
        held = weight * held if state[1] == "menace" and not out else 1.0
    return found


def likeness(words: np.ndarray) -> int:
    """A hash that copies share, and unrelated texts do not, from the hashes of a text's words."""
    lowest = np.array([(words * order).min() for order in ORDERS])
    return int(signed(range_keys(lowest, np.array([0]), np.array([len(lowest)])))[0])


def learned_slurs(documents: DataFrame, labels: DataFrame) -> list[int]:
    """Hashes of words that mark toxic documents, learned from up to TEACHING_ROWS labelled ones.

    Of copies with the same label one counts, so that a text that was copied often does not teach
    its words.  Documents with half of their words in common pass for copies once in 256 times.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    taught = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TEACHING_ROWS))  # 16 bytes a row

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                words = find_words(block)
                own = [np.unique(words.key[low:high]) for low, high in zip(*_runs(words.text), strict=True)]
                toxic = batch["toxic"].take(pa.array(block.first_row + np.unique(words.text)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([likeness(k) for k in own], pa.int64()), toxic,
                     pa.array([signed(k) for k in own], pa.list_(pa.int64()))], ["likeness", "toxic", "words"])

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(taught, "doc_id").select("text", "toxic")
    seen = stored(texts.mapInArrow(scan, "likeness long, toxic boolean, words array<long>")
                  .dropDuplicates(["likeness", "toxic"]), "taught")
    toxic, others = (F.sum(F.when(F.col("toxic") == t, 1).otherwise(0)) for t in (True, False))
    total = seen.agg(toxic.alias("toxic"), others.alias("others")).first()
    if not total["toxic"]:
        return []
    found = (seen.select("toxic", F.explode("words").alias("word")).groupBy("word")
             .agg(toxic.alias("n"), others.alias("others"))
             .where(F.col("n") >= max(MIN_TOXIC, MIN_SHARE * total["toxic"]))
             .where(F.col("n") / total["toxic"] >= MIN_RATIO * (F.col("others") + 0.5) / (total["others"] + 1)))
    return [r["word"] for r in found.select("word").collect()]  # at most as many as documents have words / MIN_SHARE


def clause_sums(documents: DataFrame, slurs: list[int] | None = None) -> DataFrame:
    """(doc_id, text_key, weight, clauses): the sum and number of hostile clauses of every row's whole text."""
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    learned = np.array(slurs or [], dtype=np.int64).view(np.uint64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, kinds, _, _ = _machine()
        new = np.setdiff1d(learned, keys)
        order = np.argsort(np.append(keys, new))
        keys, kinds = np.append(keys, new)[order], np.append(kinds, np.full(len(new), SYMBOLS.index("slur")))[order]
        hostile = [SYMBOLS.index(s) for s in ("insult", "slur", "threat")]
        for batch in batches:
            weight, clauses = np.zeros(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            for block in text_blocks(batch["text"]):
                words = find_words(block)
                own = contracted(words, block.data)
                place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                at = np.flatnonzero(keys[place] == own)
                kind, text = kinds[place[at]], words.text[at]
                within = np.isin(text, text[np.isin(kind, hostile)])
                at, kind, text = at[within], kind[within], text[within]
                if not len(at):
                    continue
                ends = np.searchsorted(np.flatnonzero(STOPS[block.data]), words.start[at])
                apart = np.append(True, (np.diff(ends) > 0) | (np.diff(at) > REACH))
                for low, high in zip(*_runs(text), strict=True):
                    symbols = [s for k, cut in zip(kind[low:high].tolist(), apart[low:high].tolist(), strict=True)
                               for s in (["end"] if cut else []) + [SYMBOLS[k]]]
                    found = clause_weights(symbols)
                    row = block.first_row + int(text[low])
                    weight[row], clauses[row] = sum(found), len(found)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(weight), pa.array(clauses)],
                                             ["doc_id", "text_key", "weight", "clauses"])

    return texts.mapInArrow(scan, "doc_id long, text_key long, weight double, clauses long")


def _runs(values: np.ndarray) -> tuple[list[int], list[int]]:
    """Start and end of each run of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return starts.tolist(), np.append(starts[1:], len(values)).tolist()


def fit_curve(sums: DataFrame, labels: DataFrame) -> tuple[float, ...]:
    """Logistic curve through the labelled documents, with weights as in CURVE.

    All labelled rows count, as numbers of toxic and other documents per clause sum (in tenths, up to
    50).  Few or no labels leave the curve near CURVE.
    """
    level = F.round(F.least("weight", F.lit(50.0)), 1)
    rows = (sums.join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id").groupBy(level.alias("level"))
            .agg(F.count("*").alias("all"), F.sum((F.col("toxic") == 1).cast("long")).alias("toxic")).collect())
    start = np.array(CURVE)
    if not rows:
        return CURVE
    x = np.array([[1.0, r["level"] > 0, 0 < r["level"] < 1, np.log1p(r["level"])] for r in rows])
    n, y = (np.array([float(r[c]) for r in rows]) for c in ("all", "toxic"))
    curve = start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (y - n * p) - (curve - start)
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(start)), slope)
        curve = curve + step * min(1.0, 2.0 / max(1e-9, float(np.abs(step).max())))
    return tuple(float(c) for c in curve)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the fit, to measure the scores: a fixed third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """A toxicity score for every row of ``documents`` (doc_id, text), learned from ``labels`` (doc_id, toxic).

    Returns doc_id, text_key (hash of the text), held_out (labels of these documents are not
    used), score (0 to 1) and clauses.  Null and empty texts have no clauses and the lowest
    score; repeated rows are each scored; a null id has no label.
    """
    labels = labels.where(~held_out(F.col("doc_id")))
    sums = stored(clause_sums(documents, learned_slurs(documents, labels)), "clauses")
    base, some, slight, more = fit_curve(sums, labels)
    curve = (F.lit(base) + F.when(F.col("weight") > 0, F.lit(some)).otherwise(0.0)
             + F.when((F.col("weight") > 0) & (F.round("weight", 1) < 1), F.lit(slight)).otherwise(0.0)
             + F.lit(more) * F.log1p("weight"))
    return sums.select("doc_id", "text_key", held_out(F.col("doc_id")).alias("held_out"), (1 / (1 + F.exp(-curve))).alias("score"), "clauses")


def drop_toxic(documents: DataFrame, labels: DataFrame, toxic_from: float = 0.7) -> DataFrame:
    """``documents`` without those that score ``toxic_from`` or more; all columns stay."""
    toxic = toxicity_scores(documents, labels).where(F.col("score") >= toxic_from).select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("__doc"), F.col("text_key").alias("__text"))
    return identified(documents).join(toxic, ["__doc", "__text"], "left_anti").select(documents.columns)
