"""Find licence notices by their likeness to known notices.

Lines, paragraphs and any run of words in a text are compared with licence
templates (short notices, file headers and full texts) by the Dice coefficient
over word bigrams.  Two sets can only be alike if they share enough, so most
templates are ruled out by one look at the whole text.
"""

from __future__ import annotations

import re
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU_HEADER = (
    "This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} General Public License "
    "as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
    "This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} General Public License for more details."
)


def gnu_headers(what: str, name: str, version: str) -> list[str]:
    """The header for source files, and its first sentence alone."""
    header = _GNU_HEADER.format(what=what, name=name, version=version)
    return [header, header[: header.index(" This ", 1)]]


# Licence notices and file headers as people write them, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License");',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU GPL version 3 or later.", *gnu_headers("program", "", "3")],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", *gnu_headers("program", "", "2")],
    "LGPL-2.1": gnu_headers("library", "Lesser", "2.1"),
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3.", *gnu_headers("library", "Lesser", "3")],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.", *gnu_headers("program", "Affero", "3")],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "proprietary": ["All rights reserved."],
}

_WORD = re.compile(r"\w+(?:\.\w+)*")


def word_bigrams(text: str) -> frozenset[tuple[str, str]]:
    """Pairs of neighbouring lower-cased words, with the text's ends as words."""
    words = ["", *_WORD.findall(text.lower()), ""]
    return frozenset(zip(words, words[1:]))


def known_templates() -> dict[str, list[str]]:
    """``NOTICES`` and the full texts that the package holds."""
    known = {name: list(texts) for name, texts in NOTICES.items()}
    for file in sorted(files("tillroll.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        known.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return known


def best_run(pairs: list[tuple[str, str]], order: range, template: frozenset, least: float) -> tuple[float, int, int]:
    """(gain, last pair, next pair to look at) of the run from ``order``'s start in which shared pairs most outweigh others.

    A run reaches ``least`` if 2 - least for each shared pair, less ``least`` for
    each other or repeated one, adds up to ``least`` times the template's size.
    """
    seen, total, most, last = set(), 0.0, 0.0, order.start
    for i in order:
        pair = pairs[i]
        if pair in template and pair not in seen:
            seen.add(pair)
            total += 2 - least
            if total > most:
                most, last = total, i
        else:
            total -= least
            if total <= 0:
                return most, last, i if pair in template else i + order.step
    return most, last, order.stop


def alike_runs(words: list[str], template: frozenset, least: float):
    """(first word, word after the last) of runs of words that may be alike to ``template``."""
    pairs, at = list(zip(words, words[1:])), 0
    # The template's two ends may be shared as well.
    needed = least * len(template) - 2 * (2 - least)
    while at < len(pairs):
        if pairs[at] not in template:
            at += 1
            continue
        gain, last, after = best_run(pairs, range(at, len(pairs)), template, least)
        if gain >= needed:
            # Shared pairs by chance may stand before the run, so its start is found from its end.
            yield best_run(pairs, range(last, at - 1, -1), template, least)[1], last + 2
            after = last + 1
        at = after


def find_notices(text: str, templates: list[tuple[str, frozenset]], least: float) -> list[tuple[str, float, int, int]]:
    """(licence, similarity, first line, last line) of each notice; of those that overlap, the one that shares most."""
    words = _WORD.findall(text.lower())
    pairs = set(zip(words, words[1:]))
    # The text's ends count as words in a template, which adds two pairs to those inside.
    templates = [(name, t) for name, t in templates if len(pairs & t) + 2 >= least / (2 - least) * len(t)]
    if not templates:
        return []
    words, line_of, units, start = [], [], [], None
    for i, line in enumerate([*text.split("\n"), ""]):
        at = len(words)
        words += _WORD.findall(line.lower())
        line_of += [i] * (len(words) - at)
        if line.strip():
            start = at if start is None else start
            units.append((at, len(words)))
        elif start is not None:
            units.append((start, at))
            start = None
    found = set()
    for name, template in templates:
        shortest = least / (2 - least) * len(template)
        for a, b in {*alike_runs(words, template, least), *units}:
            if a < b and b - a + 1 >= shortest:
                bigrams = word_bigrams(" ".join(words[a:b]))
                shared = len(bigrams & template)
                if (dice := 2 * shared / (len(bigrams) + len(template))) >= least:
                    found.add((shared, dice, a, b, name))
    taken = []
    for _, dice, a, b, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
        if all(b <= c or d <= a for c, d, *_ in taken):
            taken.append((a, b, name, dice))
    return [(name, dice, line_of[a], line_of[b - 1]) for a, b, name, dice in sorted(taken)]


def licence_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """(doc_id, licence, similarity, first_line, last_line) of each notice in ``docs`` (doc_id, text).

    ``notices`` are templates by licence, by default all known ones.  Lines
    count from 0.  A NULL or empty text has no notice.
    """
    templates = [(name, word_bigrams(text)) for name, texts in (notices or known_templates()).items() for text in texts]

    @F.pandas_udf("array<struct<licence:string,similarity:double,first_line:int,last_line:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        names = ("licence", "similarity", "first_line", "last_line")
        return pd.Series([[dict(zip(names, hit)) for hit in find_notices(text or "", templates, least)] for text in texts])

    return docs.select("doc_id", F.explode(scan("text")).alias("hit")).select("doc_id", "hit.*")
