"""License statements in documents, found by ordered signature rules.

A rule is a regular expression with a keyword that any match contains, a label and a
priority; it knows a license by its name or by the words of its text.  Texts without a keyword never meet the rule's expression.  Where detections
overlap, the rules are taken in order of priority, and a detection that lies inside one
already taken is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.llm.spans import Cover
from carelake.llm.words import find_words, text_blocks, word_key

#: Phrases that are a statement by themselves, whatever stands between their words, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
PHRASE_SCORE = 0.5

#: Label, keyword and name of each license; a blank in a name is any white space or hyphen.
NAMES = """
mit | mit | mit license
mit-0 | mit no attribution | mit no attribution
apache-2.0 | apache | apache(?: software)? license,?(?: version| v)? ?2(?:\\.0)?
apache-1.1 | apache | apache(?: software)? license,?(?: version| v)? ?1\\.1
apache | apache | apache(?: software)? license
gpl-2.0 | gpl | gplv2
gpl-3.0 | gpl | gplv3
gpl-2.0 | general public license | (?:gnu )?general public license,?(?: version| v)? ?2(?:\\.0)?
gpl-3.0 | general public license | (?:gnu )?general public license,?(?: version| v)? ?3(?:\\.0)?
lgpl-2.1 | lesser general public license | (?:gnu )?lesser general public license,?(?: version| v)? ?2\\.1
lgpl-3.0 | lesser general public license | (?:gnu )?lesser general public license,?(?: version| v)? ?3(?:\\.0)?
lgpl | lesser general public license | (?:gnu )?lesser general public license
agpl-3.0 | affero | (?:gnu )?affero general public license(?:,?(?: version| v)? ?3(?:\\.0)?)?
gfdl | free documentation license | (?:gnu )?free documentation license
bsd-2-clause | bsd | (?:simplified bsd|bsd 2 clause|2 clause bsd)(?: license)?
bsd-3-clause | bsd | (?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)(?: license)?
bsd-4-clause | bsd | (?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?
bsd | bsd | bsd license
0bsd | zero clause bsd | zero clause bsd(?: license)?
mpl-1.1 | mozilla | mozilla public license,?(?: version| v)? ?1\\.1
mpl-2.0 | mozilla | mozilla public license,?(?: version| v)? ?2(?:\\.0)?
epl-1.0 | eclipse | eclipse public license,?(?: version| v|\\s-)? ?1(?:\\.0)?
epl-2.0 | eclipse | eclipse public license,?(?: version| v|\\s-)? ?2(?:\\.0)?
cddl-1.0 | common development | common development and distribution license
isc | isc | isc license
zlib | zlib | zlib license
unlicense | unlicense | the unlicense
wtfpl | do what the | do what the f\\S+ you want to public license
artistic-2.0 | artistic | artistic license(?:,?(?: version| v)? ?2(?:\\.0)?)?
bsl-1.0 | boost | boost software license
eupl-1.2 | european union public | european union public licen[cs]e
ms-pl | microsoft public | microsoft public license
python-2.0 | python software | python software foundation license
postgresql | postgresql | postgresql licen[cs]e
openssl | openssl | openssl license
ofl-1.1 | open font | (?:sil )?open font license
odbl-1.0 | open database | open (?:data commons open )?database license
odc-by-1.0 | open data commons attribution | open data commons attribution license
cc0-1.0 | cc0 | cc0(?: 1\\.0)?(?: universal)?
public-domain | public domain | (?:in|to|into) the public domain
proprietary | proprietary | proprietary and confidential
copyright | copyright | copyright (?:\\(c\\)|©)? ?[12][0-9]{3}
"""
CC_TERMS = {"by": "attribution", "by-sa": "attribution sharealike", "by-nd": "attribution noderivatives",
            "by-nc": "attribution noncommercial", "by-nc-sa": "attribution noncommercial sharealike",
            "by-nc-nd": "attribution noncommercial noderivatives"}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: How a license is named, with priority and score (in percent), from the most to the least certain.
FORMS = (
    ("spdx-license-identifier: ?{label}", 95),
    ("(?:licen[sc]ed|released|distributed|published|available|provided|covered) (?:under|by) "
     "(?:the )?(?:terms of )?(?:the )?{name}", 85),
    ("(?:subject to|see|under) (?:the )?(?:terms of )?(?:the )?{name}", 75),
    ("{name}", 60),
)


#: Label, keyword and words of license texts, which often stand without the license's name.  Between words there may be
#: punctuation, line ends and comment marks; at '...' also other words.
TEXTS = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit-0 | furnished | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files ... furnished to do so the software is provided
bsl-1.0 | hereby | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
bsd-2-clause | redistributions | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met ... redistributions in binary form must reproduce
bsd-3-clause | neither | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met ... redistributions in binary form must reproduce ... neither the name of
bsd-4-clause | advertising | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met ... redistributions in binary form must reproduce ... all advertising materials mentioning features ... neither the name of
isc | hereby | permission to use copy modify (?:and )?(?:or )?distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | hereby | permission to use copy modify (?:and )?(?:or )?distribute this software for any purpose with or without fee is hereby granted the software is provided
zlib | misrepresented | the origin of this software must not be misrepresented
unlicense | unencumbered | this is free and unencumbered software released into the public domain
gpl-2.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2
gpl-3.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3
lgpl-2.1 | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-3.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3
agpl-3.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
cc0-1.0 | waived | to the extent possible under law ... waived all copyright and related or neighboring rights
wtfpl | verbatim | everyone is permitted to copy and distribute verbatim or modified copies ... you just do what the
"""
TEXT_SCORE = 90
BETWEEN_WORDS, OTHER_WORDS = "[^a-z0-9]{1,40}", r"\b[\s\S]{1,2000}?\b"


class Rule(NamedTuple):
    """``keyword`` stands in every text that ``pattern`` matches."""

    priority: int
    label: str
    keyword: str
    pattern: re.Pattern


def _pattern(text: str) -> re.Pattern:
    return re.compile(rf"(?<![^\W_]){text}(?![^\W_])".replace(" ", r"[\s-]+").replace(r"[\s-]+?", r"[\s-]*"))


def _text_pattern(text: str) -> re.Pattern:
    parts = [part.replace(" ", BETWEEN_WORDS) for part in text.split(" ... ")]
    return re.compile(rf"(?<![^\W_]){OTHER_WORDS.join(parts)}(?![^\W_])")


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, highest priority first; where equal, longer names first."""
    names = [tuple(part.strip() for part in line.split(" | ")) for line in NAMES.strip().splitlines()]
    for terms, words in CC_TERMS.items():
        short = terms.replace("-", " ")
        for version in CC_VERSIONS:
            number = re.escape(version)
            names += [(f"cc-{terms}-{version}", "cc", f"cc {short} {number}"),
                      (f"cc-{terms}-{version}", "creative commons", f"creative commons {words} {number}"),
                      (f"cc-{terms}-{version}", "creativecommons.org", f"creativecommons\\.org/licenses/{terms}/{number}")]
    found = [Rule(percent, label, keyword if "{name}" in form else label,
                  _pattern(form.format(label=re.escape(label).replace(r"\-", "-"), name=f"(?:{name})")))
             for label, keyword, name in names for form, percent in FORMS]
    found += [Rule(TEXT_SCORE, label, keyword, _text_pattern(text))
              for label, keyword, text in (line.split(" | ") for line in TEXTS.strip().splitlines())]
    return tuple(sorted(found, key=lambda r: (-r.priority, -len(r.pattern.pattern))))


def find_licenses(text: str) -> list[tuple[int, int, str, int]]:
    """(start, end, label, priority) of the license statements in a lower-case text, none inside another."""
    present: dict[str, bool] = {}
    taken: list[tuple[int, int, str, int]] = []
    for rule in rules():
        if rule.keyword not in present:
            present[rule.keyword] = re.search(re.escape(rule.keyword).replace(r"\ ", r"[\s-]+"), text) is not None \
                if " " in rule.keyword else rule.keyword in text
        if present[rule.keyword]:
            found = [match.span() for match in rule.pattern.finditer(text)]  # none of them inside another
            if found:
                cover = Cover(span[:2] for span in taken)
                taken += [(*span, rule.label, rule.priority) for span in found if not cover.contains(*span)]
    return sorted(taken)


#: Every keyword has one of these in it; most texts have none.
GATES = (b"licen", b"copyright", b"public", b"proprietary", b"creative", b"gpl", b"bsd", b"cc", b"attribution",
         b"hereby", b"redistribut", b"misrepresented", b"unencumbered", b"waived", b"verbatim")


def license_statements(documents: DataFrame) -> DataFrame:
    """License statements in every row's whole text (doc_id, text); one result row each.

    Returns doc_id, n_words, n_base (places of PHRASES), first_word and last_word (where the first and the last of
    them start, in words from 0; null without any), base_labels and labels (distinct,
    sorted), spans (start, end, label, in characters) and score (that of the surest
    statement; 0 without any).  Null and empty texts have no words; repeated rows are
    each reported.
    """
    phrases = [([word_key(w) for w in phrase.split()], label) for phrase, label in PHRASES.items()]
    schema = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
              "labels array<string>, spans array<struct<start:int,end:int,label:string>>, score double")

    target = to_arrow_schema(StructType.fromDDL(schema))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [dict.fromkeys(("n_words", "n_base"), 0) | {"base_labels": [], "labels": [], "spans": [], "score": 0.0}
                    for _ in range(batch.num_rows)]
            for block in text_blocks(batch["text"]):
                words = find_words(block)
                counts = np.bincount(words.text, minlength=len(block.bounds) - 1)
                firsts = np.cumsum(counts) - counts
                for i, count in enumerate(counts.tolist()):
                    rows[block.first_row + i]["n_words"] = count
                for keys, label in phrases:
                    size = len(keys)
                    at = np.flatnonzero(words.key == np.uint64(keys[0]))
                    at = at[at + size <= len(words.key)]
                    for i, key in enumerate(keys):
                        at = at[(words.key[at + i] == np.uint64(key)) & (words.text[at + i] == words.text[at])]
                    for text, place in zip(words.text[at].tolist(), (at - firsts[words.text[at]]).tolist(), strict=True):
                        row = rows[block.first_row + text]
                        row["n_base"] += 1
                        row["first_word"] = min(place, row.get("first_word", place))
                        row["last_word"] = max(place, row.get("last_word", place))
                        row["base_labels"] = sorted({*row["base_labels"], label})
                        row["score"] = PHRASE_SCORE
                data = block.data.tobytes()
                for i, (low, high) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True)):
                    row, text = rows[block.first_row + i], data[low:high].lower()
                    if any(gate in text for gate in GATES):
                        found = find_licenses(text.decode())
                        row["spans"] = [{"start": a, "end": b, "label": c} for a, b, c, _ in found]
                        row["score"] = max([row["score"], *(p / 100 for _, _, _, p in found)])
                    row["labels"] = sorted({*row["base_labels"], *(s["label"] for s in row["spans"])})
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                rows[i]["doc_id"] = doc_id
            yield pa.RecordBatch.from_pylist(rows, schema=target)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
