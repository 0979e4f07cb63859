"""License detection with ordered signature rules.

A document is read as lower-cased words. Every license has hand-written patterns
for its names and for the opening of its text; notices (an SPDX line, "licensed
under ...") combine with each name. A rule runs only where a word begins with its keyword.
Where detections overlap, the rule with the higher priority wins and detections
inside its words are dropped.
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

from emporium.llm.textbytes import LOWER, byte_set, owners, runs, text_slices

# Words are runs of digits, letters and anything outside ASCII.
TERM_BYTES = byte_set((ord("0"), ord("9")), (ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))

# Phrases that count wherever their words stand in a row, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# License names as they read in words: label, how a word that must occur begins ("gpl" also stands for "gplv3"), pattern.
NAMES = [
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "zero", "zero clause bsd"),
    ("afl-3.0", "academic", "academic free(?: license)?(?: v?3 0)?"),
    ("agpl-1.0", "affero", "affero general public license"),
    ("agpl-3.0", "agpl", "agpl(?: v?3(?: 0)?)?(?: only| or later)?"),
    ("agpl-3.0", "affero", "gnu affero general public license"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? v?1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)?(?: version)? v?2(?: 0)?"),
    ("apple-psl-2.0", "apple", "apple public source(?: license)?"),
    ("artistic-1.0", "artistic", "artistic(?: license)? 1 0"),
    ("artistic-2.0", "artistic", "artistic(?: license)? 2 0"),
    ("blueoak-1.0.0", "blue", "blue oak model(?: license)?"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-2-clause", "freebsd", "freebsd"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("bsl-1.0", "boost", "boost software(?: license)?(?: 1 0)?"),
    ("busl-1.1", "business", "business source(?: license)?(?: 1 1)?"),
    ("cc-by-2.0", "cc", "cc by 2 0"),
    ("cc-by-3.0", "cc", "cc by 3 0"),
    ("cc-by-4.0", "cc", "cc by 4 0"),
    ("cc-by-4.0", "creative", "creative commons attribution(?: 4 0)?(?: international)?"),
    ("cc-by-nc-4.0", "cc", "cc by nc(?: 4 0)?"),
    ("cc-by-nc-4.0", "noncommercial", "creative commons attribution noncommercial(?: 4 0)?(?: international)?"),
    ("cc-by-nc-nd-4.0", "cc", "cc by nc nd(?: 4 0)?"),
    ("cc-by-nc-sa-4.0", "cc", "cc by nc sa(?: 4 0)?"),
    ("cc-by-nd-4.0", "cc", "cc by nd(?: 4 0)?"),
    ("cc-by-sa-3.0", "cc", "cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc", "cc by sa 4 0"),
    ("cc-by-sa-4.0", "sharealike", "creative commons attribution sharealike(?: 4 0)?(?: international)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cddl-1.0", "cddl", "cddl(?: 1 0)?"),
    ("cddl-1.0", "development", "common development and distribution(?: license)?"),
    ("cecill-2.1", "cecill", "cecill(?: 2 1)?"),
    ("cpl-1.0", "common", "common public(?: license)?(?: 1 0)?"),
    ("ecl-2.0", "educational", "educational community(?: license)?"),
    ("epl-1.0", "eclipse", "eclipse public(?: license)?(?: v)? ?1 0"),
    ("epl-2.0", "eclipse", "eclipse public(?: license)?(?: v)? ?2 0"),
    ("eupl-1.2", "eupl", "eupl(?: 1 2)?"),
    ("eupl-1.2", "european", "european union public(?: licen[cs]e)?"),
    ("gfdl-1.3", "documentation", "gnu free documentation(?: license)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl(?: version)? ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl-2.0", "public", "(?:gnu )?general public license(?: version| v)? ?v?2"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "public", "(?:gnu )?general public license(?: version| v)? ?v?3"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("ipl-1.0", "ibm", "ibm public(?: license)?"),
    ("isc", "isc", "isc"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version)? ?v?2 1(?: only| or later)?"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license(?: version| v)? ?v?2 1"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public license(?: version| v)? ?v?3"),
    ("lppl-1.3c", "latex", "latex project public(?: license)?"),
    ("mit", "mit", "(?:the )?mit"),
    ("mit", "expat", "expat"),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("mpl-1.1", "mozilla", "mozilla public(?: license)?(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public(?: license)?(?: version| v)? ?2 0"),
    ("mpl-2.0", "mpl", "mpl(?: v)? ?2 0"),
    ("ms-pl", "microsoft", "microsoft public(?: license)?"),
    ("ms-rl", "microsoft", "microsoft reciprocal(?: license)?"),
    ("mulanpsl-2.0", "mulan", "mulan permissive software(?: license)?"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("odbl-1.0", "odbl", "odbl(?: 1 0)?"),
    ("odbl-1.0", "database", "open database(?: license)?"),
    ("ofl-1.1", "font", "sil open font(?: license)?(?: 1 1)?"),
    ("openssl", "openssl", "openssl"),
    ("osl-3.0", "software", "open software(?: license)? 3 0"),
    ("php-3.01", "php", "php(?: license)?(?: version)? 3 01"),
    ("postgresql", "postgresql", "postgresql"),
    ("psf-2.0", "python", "python software foundation(?: license)?"),
    ("sspl-1.0", "server", "server side public(?: license)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("upl-1.0", "universal", "universal permissive(?: license)?"),
    ("vim", "vim", "vim"),
    ("w3c", "w3c", "w3c(?: software)?(?: notice and)?"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("zpl-2.1", "zope", "zope public(?: license)?"),
]
# How a name is used, surest first: words of which one must occur, priority, confidence, pattern around the name.
NOTICES = [
    (("spdx",), 1, 1.0, "spdx license identifier {}"),
    (("under",), 2, 0.95, "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?{}"),
    (("license", "licence"), 3, 0.8, "{} licen[cs]e"),
    (("license", "licence"), 4, 0.6, "licen[cs]e(?: type| name| is)? {}"),
]
# Openings of license texts and general notices: label, a word that must occur (a rare one, as the gate uses it), priority,
# confidence, pattern.
TEXTS = [
    ("mit", "permission", 1, 1.0, "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", 1, 1.0, "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", 1, 1.0, "redistribution and use in source and binary forms with or without modification"),
    ("gpl", "redistribute", 1, 1.0, "this program is free software you can redistribute it and or modify it"),
    ("lgpl", "redistribute", 1, 1.0, "this library is free software you can redistribute it and or modify it"),
    ("apache-2.0", "compliance", 1, 1.0, "you may not use this file except in compliance with the license"),
    ("mpl-2.0", "mozilla", 1, 1.0, "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "unencumbered", 1, 1.0, "this is free and unencumbered software released into the public domain"),
    ("public-domain", "domain", 2, 0.9, "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("apache", "apache", 5, 0.7, "apache(?: software)? license"),
    ("gpl", "license", 5, 0.7, "(?:gnu )?general public license"),
    ("lgpl", "lesser", 5, 0.7, "(?:gnu )?lesser general public license"),
    ("all-rights-reserved", "reserved", 6, 0.5, "all rights reserved"),
]
# A document without any of these words is not searched. Every notice, text and phrase has one that it cannot match without.
GATE = {word for words, *_ in NOTICES for word in words} | {word for _, word, *_ in TEXTS} | {phrase.split(" ")[-1] for phrase in PHRASES}


class Signature(NamedTuple):
    label: str
    keyword: bytes
    priority: int
    confidence: float
    pattern: re.Pattern


@cache
def signatures() -> list[Signature]:
    """All rules, highest priority first: every name in every notice, and the license texts."""
    compiled = lambda words: re.compile(b" (?:" + words.encode() + b")(?= )")
    rules = [
        Signature(label, keyword.encode(), priority, sure, compiled(notice.format(f"(?:{name})")))
        for _, priority, sure, notice in NOTICES
        for label, keyword, name in NAMES
    ]
    rules += [Signature(label, keyword.encode(), priority, sure, compiled(text)) for label, keyword, priority, sure, text in TEXTS]
    return sorted(rules, key=lambda r: r.priority)


class Detection(NamedTuple):
    first_word: int
    end_word: int
    label: str
    confidence: float


def detect(words: list[bytes]) -> list[Detection]:
    """Detections in a document's words, without those inside the words of a higher-ranked one."""
    text = b" " + b" ".join(words) + b" "
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    present = {keyword for keyword in {rule.keyword for rule in signatures()} if b" " + keyword in text}
    # For each word, the furthest end of a kept detection that covers it: one that starts there and ends no later lies inside.
    kept, covered = [], [0] * len(words)
    for rule in signatures():
        if rule.keyword not in present:
            continue
        for found in rule.pattern.finditer(text):
            first, end = np.searchsorted(starts, (found.start(), found.end())).tolist()
            if covered[first] < end:
                covered[first:end] = [max(end, reach) for reach in covered[first:end]]
                kept.append(Detection(first, end, rule.label, rule.confidence))
    return kept


def places(words: list[bytes]) -> dict[str, list[int]]:
    """For each of the ``PHRASES``, the word at which each of its occurrences starts."""
    text = b" " + b" ".join(words) + b" "
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    found = {}
    for phrase in PHRASES:
        if at := [m.start() for m in re.finditer(b"(?= " + phrase.encode() + b" )", text)]:
            found[phrase] = np.searchsorted(starts, at).tolist()
    return found


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, n_words, n_base, first_word, last_word, base_labels, labels, score, detections.

    ``n_base`` counts the places of the fixed ``PHRASES``; ``first_word`` and
    ``last_word`` are their first and last start (null: none). ``labels`` adds what the
    signature rules found, ``score`` is the surest detection's confidence (0: none) and
    ``detections`` lists them with their words. Labels are sorted and joined by commas.

    A null or empty text has no words and no labels. Repeated rows stay; an empty
    table gives an empty result. Other columns are ignored.
    """
    gate = re.compile(b"|".join(sorted((w.encode() for w in GATE), key=len)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                lower = LOWER[data]
                inside = TERM_BYTES[lower]
                start, end = runs(inside, offsets)
                first = np.searchsorted(start, offsets)
                raw = lower.tobytes()
                hits = np.fromiter((m.start() for m in gate.finditer(raw)), dtype=np.int64)
                found: list[dict] = [{} for _ in range(rows.num_rows)]
                for doc in np.unique(owners(hits, offsets)).tolist():
                    span = slice(first[doc], first[doc + 1])
                    words = [raw[a:b] for a, b in zip(start[span].tolist(), end[span].tolist())]
                    found[doc] = _report(words)
                blank = {"n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "", "score": 0.0, "detections": []}
                reports = [blank | f for f in found]
                columns = {name: [r[name] for r in reports] for name in blank}
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.diff(first), pa.int64())] + [pa.array(v, _ARROW[n]) for n, v in columns.items()],
                    names=["id", "n_words", *columns],
                )

    kind = documents.schema[id_col].dataType.simpleString()
    schema = (
        f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, detections array<struct<first_word:long,end_word:long,label:string,confidence:double>>"
    )
    columns = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


_ARROW = {
    "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(),
    "score": pa.float64(),
    "detections": pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("label", pa.string()), ("confidence", pa.float64())])),
}


def _report(words: list[bytes]) -> dict:
    base, detections = places(words), detect(words)
    at = [place for found in base.values() for place in found]
    base_labels = {PHRASES[phrase] for phrase in base}
    return {
        "n_base": len(at),
        "first_word": min(at, default=None),
        "last_word": max(at, default=None),
        "base_labels": ",".join(sorted(base_labels)),
        "labels": ",".join(sorted(base_labels | {d.label for d in detections})),
        "score": max((d.confidence for d in detections), default=0.0),
        "detections": [d._asdict() for d in detections],
    }
