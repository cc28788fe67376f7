"""License scans by patience alignment.

A license template is aligned with the parts of a text where it could stand.
Words unique to both sides are anchors; their longest increasing subsequence is
kept, and the gaps between anchors are aligned the same way.  The share of the
template's words that find their place is its coverage.

Only places that can reach the wanted coverage are aligned: to cover a share c
of n words, a text must hold at least one of any n - c * n + 1 of them, so the
template's longest words lead to every possible place.

Missing and empty texts hold no license.  A text can hold several licenses, and
one license several times; each place is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstats.llm.tokenizer_files import text_slices
from sensorstats.sources.tables import read_table

#: Licenses and their notices, as their authors publish them or as works usually state them.
TEMPLATES = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
    "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
    "in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
    "your option) any later version."),
    ("LGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
    "your option) any later version."),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
    "your option) any later version."),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
    "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
    "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for "
    "any purpose, commercial or non-commercial, and by any means."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND", "Licensed under CC BY-ND 4.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("all rights reserved", "All rights reserved."),
    ("CC0", "Licensed under CC0 1.0."),
)
#: Names that source files put behind "SPDX-License-Identifier:".
SPDX_NAMES = {
    "MIT": ("MIT",),
    "Apache-2.0": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "GPL": ("GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"),
    "MPL": ("MPL-2.0",),
    "EPL": ("EPL-2.0",),
    "ISC": ("ISC",),
    "Unlicense": ("Unlicense",),
    "CC0": ("CC0-1.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
}
TEMPLATES += tuple((name, f"SPDX-License-Identifier: {spdx}") for name, known in SPDX_NAMES.items() for spdx in known)
#: Notices below this many words must be found whole, since each word tells licenses apart.
SHORT = 15
_WORD = re.compile(r"\w+(?:[.-]\w+)*")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def increasing(values: Sequence[int]) -> list[int]:
    """Positions of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [i]
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(template: Sequence[str], text: Sequence[str]) -> list[tuple[int, int]]:
    """Matched word positions (template, text), increasing on both sides."""
    matched, gaps = [], [(0, len(template), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and template[a] == text[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and template[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a == b or c == d:
            continue
        ours, theirs = Counter(template[a:b]), Counter(text[c:d])
        place = {w: c + i for i, w in enumerate(text[c:d]) if theirs[w] == 1}
        anchors = [(i, place[template[i]]) for i in range(a, b) if ours[template[i]] == 1 and template[i] in place]
        anchors = [anchors[k] for k in increasing([y for _, y in anchors])]
        if anchors:
            matched += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(x + 1, y, u + 1, v) for (x, u), (y, v) in zip(edges, edges[1:], strict=False)]
    return sorted(matched)


class LicenseScanner:
    """Finds templates in texts; ``coverage`` is the least share of a template's words."""

    def __init__(self, templates: Sequence[tuple[str, str]], coverage: float = 0.8) -> None:
        self._templates = [(name, words_of(text)) for name, text in templates]
        self._needed = [len(w) if len(w) < SHORT else ceil(coverage * len(w)) for _, w in self._templates]
        self._leads: dict[str, list[int]] = {}
        for k, (_, words) in enumerate(self._templates):
            longest = sorted(words, key=lambda w: (-len(w), w))
            for word in set(longest[: len(words) - self._needed[k] + 1]):
                self._leads.setdefault(word, []).append(k)

    def scan(self, text: str) -> list[dict]:
        """The licenses of a text with coverage, first and last word position, in text order."""
        words = words_of(text)
        if self._leads.keys().isdisjoint(words):
            return []
        places: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            for k in self._leads.get(word, ()):
                places.setdefault(k, []).append(i)
        found = []
        for k, leads in places.items():
            (name, template), after = self._templates[k], 0
            reach = len(template) + len(template) // 4
            for lead in leads:
                if lead < after:
                    continue
                start = max(after, lead - reach)
                matched = self._tightest(align(template, words[start : lead + reach]), reach)
                if len(matched) >= self._needed[k]:
                    first, after = start + matched[0][1], start + matched[-1][1] + 1
                    share = len(matched) / len(template)
                    one = {"license": name, "coverage": share, "first_word": first, "last_word": after - 1}
                    found.append((len(matched), one))
        return self._best(found)

    @staticmethod
    def _tightest(matched: list[tuple[int, int]], reach: int) -> list[tuple[int, int]]:
        """The longest part of an alignment that spans no more than ``reach`` words of text."""
        best, start = [], 0
        for end in range(len(matched)):
            while matched[end][1] - matched[start][1] >= reach:
                start += 1
            if end - start + 1 > len(best):
                best = matched[start : end + 1]
        return best

    @staticmethod
    def _best(found: list[tuple[int, dict]]) -> list[dict]:
        """Where related licenses match the same words, the one with most matches, then the one with fewest words missing.

        A notice of the Lesser GPL holds all words of the GPL's and one more, which tells them apart.
        """
        kept: list[dict] = []
        for _, one in sorted(found, key=lambda x: (-x[0], -x[1]["coverage"], x[1]["license"])):
            if all(one["last_word"] < k["first_word"] or one["first_word"] > k["last_word"] for k in kept):
                kept.append(one)
        return sorted(kept, key=lambda x: x["first_word"])


_FOUND = "array<struct<license:string,coverage:double,first_word:int,last_word:int>>"


def scanned_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] | None = None, coverage: float = 0.8) -> DataFrame:
    """doc_id and ``licenses``, the licenses found in each document's text."""
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates or TEMPLATES, coverage)
        for rows, texts in text_slices(batches):
            found = pa.array([scanner.scan(t) for t in texts], kind)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), found], ["doc_id", "licenses"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, licenses {_FOUND}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses every document states, with the one covered best."""
    found = scanned_licenses(read_table(spark, data_dir, "documents"))
    ranked = F.sort_array(F.transform("licenses", lambda x: F.struct(-x["coverage"], x["first_word"], x["license"].alias("license"))))
    return found.select(
        "doc_id", F.size("licenses").cast("long").alias("n_licenses"), F.get(ranked, F.lit(0))["license"].alias("license"),
        F.array_max(F.transform("licenses", lambda x: x["coverage"])).alias("coverage"), "licenses",
    )
