"""Fill-in-the-middle examples: a text is cut in two places and its middle moves to the end.

Every byte of a text gets a class: it goes on with a character, begins one, begins a word or
begins a line.  A wavelet matrix over these classes counts any of them before any position in a few steps, whatever
the length of the text.  Such counts, added up, give the number of lines, words or characters up to a
position; bisection on them finds where the n-th begins, which is where the text is cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.words import Block, text_blocks

CONTINUES, CHARACTER, WORD, LINE = range(4)
#: The classes that begin a unit.  A line ends with its newline, a word with the white space after it.
UNITS = {"character": (CHARACTER, WORD, LINE), "word": (WORD, LINE), "line": (LINE,)}
SPACES = np.isin(np.arange(256), list(b" \t\n\r"))
ONE = np.uint64(1)
CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("units", "prefix", "middle")])


class WaveletMatrix:
    """Counts of each symbol before any position of a row of small numbers."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.planes: list[tuple[np.ndarray, np.ndarray, int]] = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 * 8 + 8, dtype=np.uint8)
            packed[: -(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            words = packed.view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
            self.planes.append((words, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.bits = bits

    def rank(self, symbol: int, position: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each position."""
        low, high = np.zeros(1, dtype=np.int64), position
        for depth, (words, before, zeros) in enumerate(self.planes):
            ones = [before[p >> 6] + np.bitwise_count(words[p >> 6] & ((ONE << (p & 63).astype(np.uint64)) - ONE))
                    for p in (low, high)]
            if symbol >> (self.bits - 1 - depth) & 1:
                low, high = zeros + ones[0], zeros + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return high - low


def byte_classes(block: Block) -> np.ndarray:
    """The class of every byte; a text's first byte begins a line."""
    data = block.data
    classes = np.where(data & 0xC0 == 0x80, CONTINUES, CHARACTER).astype(np.uint8)
    space = SPACES[data]
    classes[1:][space[:-1] & ~space[1:]] = WORD
    classes[1:][data[:-1] == 10] = LINE
    classes[block.bounds[:-1][np.diff(block.bounds) > 0]] = LINE
    return classes


def find_cuts(block: Block, first: np.ndarray, second: np.ndarray, unit: str) -> tuple[np.ndarray, ...]:
    """Per text: its number of units, and the characters before the first cut and between the cuts.

    ``first`` and ``second`` are any whole numbers; modulo the number of units plus one they say after how
    many units to cut.
    """
    matrix = WaveletMatrix(byte_classes(block), 2)

    def begun(position: np.ndarray, unit: str) -> np.ndarray:
        return sum(matrix.rank(symbol, position) for symbol in UNITS[unit])

    start, end = block.bounds[:-1], block.bounds[1:]
    before = begun(start, unit)
    n = begun(end, unit) - before
    places = [first % (n + 1), second % (n + 1)]
    chars = [begun(start, "character")]
    for wanted in (np.minimum(*places), np.maximum(*places)):
        low, high = start, end
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = begun(middle, unit) - before <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        chars.append(begun(low, "character"))
    return n, chars[1] - chars[0], chars[2] - chars[1]


@F.arrow_udf(CUTS)
def _cuts(text: pa.Array, first: pa.Array, second: pa.Array, unit: pa.Array) -> pa.Array:
    found = [np.zeros((3, 0), dtype=np.int64)]
    first, second = first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)
    for block in text_blocks(text):
        rows = slice(block.first_row, block.first_row + len(block.bounds) - 1)
        found.append(np.array(find_cuts(block, first[rows], second[rows], unit[0].as_py())))
    return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], CUTS.names)


def infilled(documents: DataFrame, unit: str = "line", rate: int = 100, suffix_first: int = 50, seed: int = 7,
             marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> DataFrame:
    """``documents`` (doc_id, text, any other columns) with each text as a fill-in-the-middle example.

    Adds, or replaces, output, form, units, prefix_chars and middle_chars.  ``rate`` percent of the texts are cut
    between units; of these ``suffix_first`` percent take the form spm (suffix, prefix, middle) and the others psm.
    ``marks`` stand before prefix, suffix and middle.  All choices follow from seed and doc_id alone, so rows with
    equal ids are cut alike; a null id counts as an empty one.  Empty texts and those that hold a mark
    stay as they are, in the form plain and without numbers of characters; a null text gives a null output.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.col("text")
    plain = text.isNull() | (text == "") | (draws[2] % 100 >= rate)
    for mark in marks:
        plain = plain | F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    cut = documents.withColumns({"form": form, "__cuts": _cuts(text, draws[0], draws[1], F.lit(unit))})
    lengths = {name: F.when(F.col("form") != "plain", F.col(f"__cuts.{part}"))
               for name, part in (("prefix_chars", "prefix"), ("middle_chars", "middle"))}
    cut = cut.withColumns({"units": F.col("__cuts.units"), **lengths}).drop("__cuts")
    before, within = F.col("prefix_chars").cast("int"), F.col("middle_chars").cast("int")
    prefix, middle = F.substring(text, F.lit(1), before), F.substring(text, before + 1, within)
    suffix = F.substring(text, before + within + 1, F.length(text))
    p, s, m = (F.lit(mark) for mark in marks)
    return cut.withColumn("output", F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
                          .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(text))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that an example was made from."""
    p, s, m = (F.lit(mark) for mark in marks)

    def between(mark: Column, following: Column) -> Column:
        return F.split_part(F.split_part(output, mark, F.lit(2)), following, F.lit(1))

    middle = F.split_part(output, m, F.lit(2))
    return (F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
            .when(form == "spm", F.concat(between(p, m), middle, between(s, p))).otherwise(output))
