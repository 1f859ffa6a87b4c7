"""License notices in documents, found by winnowed fingerprints and confirmed by banded alignment.

Templates are reduced to fingerprints: of every few consecutive three-word runs, the one with the
smallest code. An inverted index leads from a fingerprint to its places in the templates, so each
shared run suggests where a notice starts. The template's words are then aligned with the text
there, within a band that leaves room for inserted and missing words. A few words may differ, but
not those that tell one license from its neighbours, such as its version or "Lesser".

The index is small and travels with the code; texts are scanned whole, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.words import PUNCTUATION, Splitter, Words, blocks
from martkit.sources.tables import read_table

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} General Public License "
    "as published by the Free Software Foundation"
)
_GNU_VERSION = _GNU_NOTICE + ", either version {version} of the License, or (at your option) any later version"
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
    "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
    "furnished to do so"
)
_AS_IS = "The software is provided \"as is\", without warranty of any kind, express or implied"
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission."
)
_PERMISSION = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
#: Licenses of Creative Commons: their short names, and the words that stand for them.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Licenses and wordings that declare them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", f"{_MIT_GRANT}, subject to the following conditions: The above copyright notice and this permission notice shall be included "
            "in all copies or substantial portions of the Software."),
    ("MIT-0", f"{_MIT_GRANT}. {_AS_IS}"),
    ("BSD", _BSD_CLAUSES.partition(":")[0]),
    ("BSD-2-Clause", _BSD_CLAUSES),
    ("BSD-3-Clause", f"{_BSD_CLAUSES} {_BSD_NAMES}"),
    ("ISC", f"{_PERMISSION}, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", f"{_PERMISSION}. {_AS_IS.partition(',')[0]}"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
                  "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *((f"GPL-{v}.0", f"This work is licensed under the GNU General Public License, version {v}") for v in (2, 3)),
    *((f"LGPL-{v}", f"This work is licensed under the GNU Lesser General Public License, version {v}") for v in ("2.1", "3")),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    *((f"{short}-notice", _GNU_NOTICE.format(name=name)) for short, name in (("GPL", ""), ("LGPL", "Lesser"), ("AGPL", "Affero"))),
    *((f"GPL-{v}.0-or-later", _GNU_VERSION.format(name="", version=v)) for v in (2, 3)),
    *((f"LGPL-{v}-or-later", _GNU_VERSION.format(name="Lesser", version=v)) for v in ("2.1", "3")),
    ("AGPL-3.0-or-later", _GNU_VERSION.format(name="Affero", version="3")),
    *((f"CC-{short}-{v}", f"Licensed under {wording} {v}")
      for short, name in _CREATIVE_COMMONS.items() for v in ("3.0", "4.0") for wording in (f"CC {short}", f"a Creative Commons {name}")),
)
#: Words that tell neighbouring licenses apart. A notice has the same ones as its template, in the same order.
DECIDING_WORDS = "lesser library affero later sa nc nd sharealike noncommercial noderivatives noderivs"
#: Numbers that decide too, where a template holds any.
VERSION_NUMBERS = range(100)
RUN_WORDS = 3
#: Consecutive runs of which one is kept: any ``RUN_WORDS + WINDOW - 1`` shared words share a fingerprint.
WINDOW = 2
#: Words that may be inserted or missing before an alignment leaves its band.
BAND = 8
#: Smallest share of a template's words that counts as the notice.
MIN_COVERAGE = 0.8

MATCHES = "array<struct<license: string, coverage: double, first_word: bigint, n_words: bigint>>"


def align(template: list[int], words: list[int], start: int) -> tuple[int, int, int]:
    """Best alignment of ``template`` with ``words`` near ``start``: words matched, first and last (exclusive) place."""
    width = 2 * BAND + 1
    row = [(0, 0, 0)] * width
    for i, word in enumerate(template):
        new: list[tuple[int, int, int]] = []
        for j in range(width):
            at = start - BAND + i + j
            best = row[j]
            if 0 <= at < len(words) and words[at] == word:
                best = (best[0] + 1, best[1] if best[0] else -at, at + 1)
            if j + 1 < width:
                best = max(best, row[j + 1], key=lambda x: x[:2])
            if j:
                best = max(best, new[j - 1], key=lambda x: x[:2])
            new.append(best)
        row = new
    matched, first, end = max(row, key=lambda x: (x[0], x[1] - x[2]))
    return matched, -first, end


def license_matches(text: Column, templates: Iterable[tuple[str, str]] = TEMPLATES, min_coverage: float = MIN_COVERAGE) -> Column:
    """The notices in a text: license, share of the template's words found, and the span in words.

    Words are runs of letters and digits, with A-Z read as a-z. Where notices overlap, the one with
    more matched words stands, then the better covered one. Texts without any, empty and NULL ones
    included, have an empty list.
    """
    split = Splitter(PUNCTUATION, fold_case=True)

    def words_of(wording: str) -> Words:
        return next(split(data, offsets) for *_, data, offsets in blocks(pa.array([wording])))

    qualifiers = set(words_of(DECIDING_WORDS).code.tolist())
    numbers = set(words_of(" ".join(map(str, VERSION_NUMBERS))).code.tolist())
    names, sequences, deciding, index = [], [], [], {}
    for name, wording in templates:
        words = words_of(wording)
        codes, full = words.ngrams(RUN_WORDS)
        codes = codes[full]
        for k in range(max(1, len(codes) - WINDOW + 1) if len(codes) else 0):
            place = k + int(np.argmin(codes[k : k + WINDOW]))
            index.setdefault(int(codes[place]), set()).add((len(names), place))
        names.append(name)
        sequences.append(words.code.tolist())
        deciding.append(qualifiers if numbers.isdisjoint(sequences[-1]) else qualifiers | numbers)
    fingerprints = np.array(sorted(index), np.uint64)
    vocabularies = [set(sequence) for sequence in sequences]

    def notice(number: int, words: list[int], start: int) -> tuple | None:
        """The template near ``start``: words matched, coverage, first word (negative), end and license."""
        template, decides = sequences[number], deciding[number]
        # No alignment matches more words than the text there shares with the template.
        near = words[max(0, start - BAND) : start + len(template) + BAND]
        if sum(word in vocabularies[number] for word in near) < min_coverage * len(template):
            return None
        matched, first, end = align(template, words, start)
        same = [w for w in words[first:end] if w in decides] == [w for w in template if w in decides]
        return (matched, matched / len(template), -first, end, names[number]) if same and matched >= min_coverage * len(template) else None

    def notices(words: list[int], hits: list[tuple[int, int]]) -> list[dict]:
        places = {(number, (place - at) // BAND): place - at for place, code in reversed(hits) for number, at in index[code]}
        found = [x for (number, _), start in places.items() if (x := notice(number, words, start))]
        kept: list[dict] = []
        for _, coverage, first, end, name in sorted(found, reverse=True):
            if all(end <= x["first_word"] or -first >= x["first_word"] + x["n_words"] for x in kept):
                kept.append({"license": name, "coverage": coverage, "first_word": -first, "n_words": end + first})
        return sorted(kept, key=lambda x: x["first_word"])

    @F.arrow_udf(MATCHES)
    def matches(values: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(values))]
        for i, j, data, offsets in blocks(values):
            words = split(data, offsets)
            codes, full = words.ngrams(RUN_WORDS)
            at = np.minimum(np.searchsorted(fingerprints, codes), max(0, len(fingerprints) - 1))
            hit = np.flatnonzero(full & (fingerprints[at] == codes)) if len(fingerprints) else np.empty(0, np.int64)
            opening = np.searchsorted(words.text, np.arange(j - i + 1))
            for text_ in np.unique(words.text[hit]):
                own = hit[words.text[hit] == text_]
                first = opening[text_]
                out[i + text_] = notices(words.code[first : opening[text_ + 1]].tolist(), [(int(k - first), int(codes[k])) for k in own])
        span = [("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]
        return pa.array(out, pa.list_(pa.struct(span)))

    return matches(text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each license notice in a document, with its coverage and span."""
    found = read_table(spark, data_dir, "documents").select("doc_id", license_matches(F.col("text")).alias("matches"))
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")
