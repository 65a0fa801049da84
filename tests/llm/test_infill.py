"""Fill-in-the-middle examples against a plain version with regular expressions."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from carelake.llm import jobs
from carelake.llm.infill import infilled, restored

PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "word": r"(?:^|(?<=\n))[ \t\r]+|[^ \t\r\n]+[ \t\r]*\n?|\n", "character": r"(?s)."}


def expected(doc_id, text, unit):
    units = re.findall(PATTERNS[unit], text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    a, b, _, form = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[x]) for x in (slice(low), slice(low, high), slice(high, None)))
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), len(prefix), len(middle), output


def made_up_texts():
    pick = random.Random(11)
    texts = ["".join(pick.choices("ab é漢😀 \n.", k=pick.randrange(1, 90))) for _ in range(300)]
    return [*texts, "\n\n\n", " ", "one line", "x" * 70_000 + "\n" + "é" * 70_000, "< P><S< M"]


def test_examples_match_the_plain_version(spark):
    rows = list(enumerate(made_up_texts()))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for unit in ("line", "character"):
        found = {r.doc_id: r for r in infilled(table, unit=unit).withColumn(
            "again", restored(F.col("output"), F.col("form"))).collect()}
        for i, text in rows:
            r = found[i]
            assert (r.units, r.prefix_chars, r.middle_chars, r.output) == expected(i, text, unit)
            assert r.again == text


def test_words_keep_the_space_after_them(spark):
    rows = [(i, "  One two\n three  four\n\nfive") for i in range(60)]
    found = infilled(spark.createDataFrame(rows, "doc_id long, text string"), unit="word").collect()
    assert {r.units for r in found} == {8}
    places = {0, 2, 6, 10, 11, 18, 23, 24, 28}
    assert {r.prefix_chars for r in found} | {r.prefix_chars + r.middle_chars for r in found} == places


def test_texts_that_stay_as_they_are(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "has <S> in it\n", 5), (None, "a\nb\n", 5), (4, "a\nb\n", 5), (4, "a\nb\n", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, output long")
    found = infilled(table)
    assert found.columns == ["doc_id", "text", "output", "form", "units", "prefix_chars", "middle_chars"]
    rows = found.collect()
    assert [(r.doc_id, r.output, r.form, r.prefix_chars) for r in rows[:3]] == [
        (1, None, "plain", None), (2, "", "plain", None), (3, "has <S> in it\n", "plain", None)]
    assert rows[3].form != "plain" and rows[3].units == 2
    assert rows[4] == rows[5]
    assert infilled(table, rate=0).where("form <> 'plain'").count() == 0
    assert infilled(table.limit(0)).count() == 0


def test_columns_of_the_job(spark, scratch):
    rows = [(1, "first\nsecond\nthird"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in jobs.infill_examples(spark, scratch).collect()}
    n, prefix, middle, output = expected(1, rows[0][1], "line")
    text, plain, nothing = (hashlib.sha256(x.encode()).hexdigest() for x in (output, rows[0][1], ""))
    assert tuple(found[1])[1:2] + tuple(found[1])[3:] == (n, prefix, middle, text, plain)
    assert tuple(found[2]) == (2, 0, "plain", None, None, nothing, nothing)
