"""License notices and full license texts in texts.

Winnowed fingerprints find candidates.  Short notices are measured by banded alignment, full
texts by their longest common word sequence.  Words that tell similar licenses apart must match.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cargolens.llm.contamination import winnow
from cargolens.llm.tables import with_fields
from cargolens.llm.words import ALPHANUMERIC, Words, find_words, grams, slices
from cargolens.session import ship_package

GRAM = 3
SPAN = 2  # of so many consecutive grams one is a fingerprint: four shared words in a row suffice
BAND = 8  # words that may be added or missing along a notice
LONG_WORDS = 60  # from so many words on a template is a full text, in which whole paragraphs may be added
LEAST_PRINTS = 0.1  # share of a full text's fingerprints that makes it a candidate
TEXT_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "license_texts")


class Template(NamedTuple):
    """A notice by license identifier, and the phrases without which a text is not this notice."""

    name: str
    text: str
    needs: tuple[str, ...] = ()


# What tells a full text from those that share most of its words.
TEXT_NEEDS = {
    "BSD-3-Clause": ("endorse or promote products",),
    "BSD-4-Clause": ("advertising materials mentioning",),
    "CC-BY-SA-4.0": ("Attribution-ShareAlike 4.0 International",),
    "EPL-1.0": ("Eclipse Public License - v 1.0",),
    "GPL-3.0": ("GNU General Public License Version 3",),
    "ISC": ("appear in all copies",),
    "MIT": ("this permission notice shall be included",),
}

# Openings and standard notices.
NOTICES = [
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
                           "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", ("Apache License, Version 2.0",)),
    Template("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
                    "(the \"Software\"), to deal in the Software without restriction"),
    Template("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                                             "the following conditions are met"),
    Template("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("Mozilla Public License, v. 2.0",)),
    Template("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    Template("Unlicense", "This is free and unencumbered software released into the public domain"),
    Template("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007", ("GNU Affero General Public License Version 3",)),
    Template("EPL-2.0", "Eclipse Public License - v 2.0 The accompanying program is provided under the terms of this Eclipse Public License",
             ("Eclipse Public License - v 2.0",)),
    Template("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
             ("Eclipse Public License 2.0",)),
    Template("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0",
             ("Eclipse Public License v2.0",)),
    Template("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
             ("Eclipse Public License v1.0",)),
]

# Titles in short statements, with their article.
TITLES = [
    ("Apache-2.0", "the", ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0"]),
    ("MIT", "the", ["MIT License", "MIT Licence"]),
    ("ISC", "the", ["ISC License", "ISC Licence"]),
    ("BSD-2-Clause", "the", ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause License"]),
    ("BSD-3-Clause", "the", ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"]),
    ("MPL-1.1", "the", ["Mozilla Public License Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"]),
    ("MPL-2.0", "the", ["Mozilla Public License Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "MPL 2.0"]),
    ("EPL-1.0", "the", ["Eclipse Public License Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "EPL 1.0"]),
    ("EPL-2.0", "the", ["Eclipse Public License Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL 2.0"]),
    ("BSL-1.0", "the", ["Boost Software License, Version 1.0", "Boost Software License 1.0"]),
    ("OFL-1.1", "the", ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"]),
    ("CDDL-1.0", "the", ["Common Development and Distribution License Version 1.0", "Common Development and Distribution License 1.0", "CDDL 1.0"]),
    ("Artistic-2.0", "the", ["Artistic License 2.0"]),
    ("Zlib", "the", ["zlib License"]),
    ("Unlicense", "the", ["Unlicense"]),
    ("CC0-1.0", "", ["CC0 1.0", "Creative Commons Zero 1.0"]),
]
LEADS = ["Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under", "Under the terms of"]
GNU = [("GPL", "General", ["1", "2", "3"]), ("LGPL", "Library General", ["2"]), ("LGPL", "Lesser General", ["2.1", "3"]), ("AGPL", "Affero General", ["3"])]
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def license_templates() -> list[Template]:
    """Full texts, standard notices, and short statements of each license and version."""
    found = list(NOTICES)
    for file in sorted(os.listdir(TEXT_DIR)):
        name = file.removesuffix(".txt")
        with open(os.path.join(TEXT_DIR, file), encoding="utf-8") as text:
            found.append(Template(name, text.read(), TEXT_NEEDS.get(name, ())))
    titles = [(name, article, title) for name, article, known in TITLES for title in known]
    identifiers = {name for name, _, _ in titles}
    for short, kind, versions in GNU:
        for version in versions:
            name, title = f"{short}-{version if '.' in version else version + '.0'}", f"GNU {kind} Public License"
            forms = [f"{title}, version {version}", f"{title} v{version}", f"GNU {short} version {version}", f"GNU {short} v{version}",
                     f"{short} version {version}", f"{short} v{version}", f"{short}v{version}", f"GNU {short}v{version}", name]
            for form in forms:
                titles += [(name, "the", form), (f"{name}-or-later", "the", f"{form} or later"), (f"{name}-or-later", "the", f"{form} or any later version"),
                           (f"{name}-or-later", "the", f"{form} or (at your option) any later version")]
            needs = (title, f"version {version}")
            notice = f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation"
            for opening in ("This program is free software", "This library is free software"):
                found += [Template(f"{name}-or-later", f"{opening}: {notice}, either version {version} of the License, or (at your option) any later version",
                                   (*needs, "any later version")),
                          Template(name, f"{opening}: {notice}, version {version} of the License", needs)]
            identifiers |= {name, f"{name}-only", f"{name}-or-later"}
    for code, words in COMMONS.items():
        for version, region in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            name, title = f"CC-{code}-{version}", f"Creative Commons {words} {version}"
            address = f"creativecommons.org/licenses/{code}/{version}"
            titles += [(name, "", f"CC {code} {version}"), (name, "a", title), (name, "a", f"{title} {region} License")]
            found += [Template(name, address, (address,)),
                      Template(name, f"This work is licensed under a {title} {region} License. To view a copy of this license, visit http://{address}",
                               (f"{words} {version}", address)),
                      Template(name, f"{title} {region} Public License By exercising the Licensed Rights", (f"{title} {region} Public License",))]
            identifiers.add(name)
    found += [Template(name, f"{lead} {article} {title}", ("under", title)) for name, article, title in titles for lead in LEADS]
    return found + [Template(name.removesuffix("-only"), f"SPDX-License-Identifier: {name}", (f"Identifier: {name}",)) for name in sorted(identifiers)]


class TemplateIndex(NamedTuple):
    """Inverted index of the templates' fingerprints, sorted by hash."""

    names: list[str]
    words: list[np.ndarray]
    phrases: list[np.ndarray]
    needs: list[list[int]]  # phrases of each template
    prints: np.ndarray
    template: np.ndarray
    at: np.ndarray


def build_index(templates: list[Template]) -> TemplateIndex:
    words = find_words(pa.array([t.text for t in templates], pa.string()), ALPHANUMERIC)
    hashes, at = _prints(words)
    row = words.row()[at]
    order = np.lexsort((row, hashes))
    hashes, at, row = hashes[order], at[order], row[order]
    same = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]), [False]])
    once = ~(same[1:] | same[:-1]) | (np.diff(words.first)[row] < LONG_WORDS)  # repeats within a full text tell no place
    hashes, at, row = hashes[once], at[once], row[once]
    phrases = {p: i for i, p in enumerate(dict.fromkeys(p for t in templates for p in t.needs))}
    return TemplateIndex([t.name for t in templates], np.split(words.hash, words.first[1:-1]), [find_words(pa.array([p]), ALPHANUMERIC).hash for p in phrases],
                         [[phrases[p] for p in t.needs] for t in templates], hashes, row, at - words.first[row])


def _prints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    hashes, _ = grams(words, GRAM)
    _, fits = grams(words, GRAM + SPAN - 1)
    at = winnow(hashes, fits, SPAN)
    return hashes[at], at


def holds(text: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the phrase occurs in the text word by word."""
    at = np.flatnonzero(text[:max(len(text) - len(phrase) + 1, 0)] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[text[at + k] == phrase[k]]
    return len(at) > 0


def common_words(notice: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest word sequence that both have in order, by bit-parallel dynamic programming."""
    places: dict[int, int] = {}
    for i, word in enumerate(notice.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(notice)) - 1
    missing = every
    for word in text.tolist():
        here = missing & places.get(word, 0)
        missing = ((missing + here) | (missing - here)) & every
    return len(notice) - missing.bit_count()


def stretches(text_at: np.ndarray, notice_at: np.ndarray, length: int) -> list[tuple]:
    """First and last shared word position, in text and notice, of each copy of a full text of ``length`` words, from shared fingerprints in text order."""
    steady = np.abs(np.diff(text_at - notice_at)) <= BAND
    near = np.concatenate([[False], steady]) | np.concatenate([steady, [False]])
    pairs = list(zip(text_at[near].tolist(), notice_at[near].tolist()))
    found, score, best, begin, top = [], 0, 0, 0, 0
    for k in range(1, len(pairs)):
        ahead, along = pairs[k][0] - pairs[k - 1][0], pairs[k][1] - pairs[k - 1][1]
        score += 2 * max(min(ahead, along), 0) - max(ahead, abs(along))
        if score <= 0 or along < -length / 2:  # unrelated text, or the next copy
            if best:
                found.append((pairs[begin], pairs[top]))
            score, best, begin, top = 0, 0, k, k
        elif score > best:
            best, top = score, k
    return found + [(pairs[begin], pairs[top])] if best else found


def find_full_texts(known: TemplateIndex, words: Words, prints: np.ndarray, at: np.ndarray, least_coverage: float):
    """``(row, matched words, start, end, template)`` of each full text."""
    low, high = np.searchsorted(known.prints, prints), np.searchsorted(known.prints, prints, "right")
    n = high - low
    entry = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
    template, place, notice_at = known.template[entry], np.repeat(at, n), known.at[entry]
    row = words.row()[place]
    order = np.lexsort((place, template, row))
    row, template, place, notice_at = row[order], template[order], place[order], notice_at[order]
    edges = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(template) != 0), [True]])) if len(row) else np.zeros(1, int)
    sizes = np.bincount(known.template, minlength=len(known.words))
    for a, b in zip(edges[:-1], edges[1:]):
        t, r = int(template[a]), int(row[a])
        if b - a < LEAST_PRINTS * sizes[t]:
            continue
        notice, done = known.words[t], int(words.first[r])
        for (start, i), (end, j) in stretches(place[a:b], notice_at[a:b], len(notice)):
            while i > 0 and start > done and words.hash[start - 1] == notice[i - 1]:
                start, i = start - 1, i - 1
            while j < len(notice) and end < words.first[r + 1] and words.hash[end] == notice[j]:
                end, j = end + 1, j + 1
            own = words.hash[start:end]
            if all(holds(own, known.phrases[p]) for p in known.needs[t]) and (matches := common_words(notice, own)) >= least_coverage * len(notice):
                yield r, matches, start, end, t
                done = end


def align(notice: np.ndarray, text: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Best local alignment of two word sequences near the diagonal ``text = notice + shift``.

    A match scores 2, a replaced, added or missing word -1.  Returns the matched words and the
    aligned span ``[start, end)`` of the text.
    """
    width = 2 * band + 1
    none = (0, 0, -1, -1)  # score, matches, start, end
    before, best = [none] * (width + 1), none
    for i, word in enumerate(notice):
        row = [none] * (width + 1)
        for k in range(width):
            j = i + shift + k - band
            if not 0 <= j < len(text):
                continue
            score, matches, start, _ = before[k]
            if text[j] == word:
                cell = (score + 2, matches + 1, start if score > 0 else j, j + 1)
            else:
                cell = (score - 1, matches, start, j + 1)
            for other in (before[k + 1], row[k - 1] if k else none):
                if other[0] - 1 > cell[0]:
                    cell = (other[0] - 1, *other[1:])
            row[k] = cell if cell[0] > 0 else none
            if row[k][0] > best[0]:
                best = row[k]
        before = row
    return best[1:]


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", templates: list[Template] | None = None,
                  least_coverage: float = 0.8) -> DataFrame:
    """One row per document with its ``licenses``: name, coverage and character span of each notice, in text order.

    ``coverage`` is the share of the template's words that the text has in order; notices below
    ``least_coverage`` or without the phrases that tell them from similar ones are left out, and
    where notices overlap the one with most words stays.
    A document without notices, or without text, has an empty list.
    """
    ship_package(docs.sparkSession)
    short, long = [], []
    for template in templates or license_templates():
        (long if len(template.text.split()) >= LONG_WORDS else short).append(template)
    index = docs.sparkSession.sparkContext.broadcast((build_index(short), build_index(long)))  # a few MB

    def run(batches):
        known, full = index.value
        names, sizes = known.names + full.names, [len(w) for w in known.words + full.words]
        for part in slices(batches, "text"):
            column = part.column("text")
            words = find_words(column, ALPHANUMERIC)
            prints, at = _prints(words)
            low, high = np.searchsorted(known.prints, prints), np.searchsorted(known.prints, prints, "right")
            rows, found = words.row(), [[] for _ in range(part.num_rows)]
            for row, *hit, template in find_full_texts(full, words, prints, at, least_coverage):
                found[row].append((*hit, len(known.names) + template))
            held: dict[tuple[int, int], bool] = {}  # whether a row has a phrase
            seen: dict[tuple[int, int], tuple[int, int]] = {}  # where the last notice lay, and its end
            for h in np.flatnonzero(high > low):
                row, position = int(rows[at[h]]), int(at[h] - words.first[rows[at[h]]])
                for k in range(low[h], high[h]):
                    template, shift = int(known.template[k]), position - int(known.at[k])
                    notice, base = known.words[template], int(words.first[row])
                    last, done = seen.get((row, template), (-1 << 40, 0))
                    if shift - last < min(BAND, len(notice)):  # the same notice again
                        continue
                    for phrase in known.needs[template]:
                        if (row, phrase) not in held:
                            held[row, phrase] = holds(words.hash[base:int(words.first[row + 1])], known.phrases[phrase])
                    if not all(held[row, phrase] for phrase in known.needs[template]):
                        continue
                    begin = max(done, shift - BAND)
                    own = words.hash[base + begin:min(base + shift + len(notice) + BAND, int(words.first[row + 1]))]
                    matches, start, end = align(notice, own, shift - begin)
                    fits = matches >= least_coverage * len(notice) and all(holds(own[start:end], known.phrases[p]) for p in known.needs[template])
                    seen[row, template] = shift, max(done, begin + end) if fits else done
                    if fits:
                        found[row].append((matches, base + begin + start, base + begin + end, template))
            lists = [_apart(column[i].as_py(), words, hits, names, sizes) if hits else [] for i, hits in enumerate(found)]
            kind = pa.list_(pa.struct([("name", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(lists, kind)], ["id", "licenses"])

    rows = docs.selectExpr(f"`{doc_id}` as id", f"`{text}` as text")
    fields = with_fields(rows.select("id").schema, "licenses array<struct<name: string, coverage: double, start: int, end: int>>")
    return rows.mapInArrow(run, fields).withColumnRenamed("id", doc_id)


def _apart(text: str, words: Words, hits: list, names: list[str], sizes: list[int]) -> list[dict]:
    """Hits that don't overlap a better one, with character spans."""
    kept: list = []
    reach: list[tuple[int, int]] = []
    for hit in sorted(hits, key=lambda h: (-h[0], sizes[h[3]], h[1], h[3])):
        if all(hit[2] <= a or hit[1] >= b for a, b in reach):
            kept.append(hit)
            reach.append((hit[1], hit[2]))
    data = text.encode()
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
    later = lambda t, b: "-or-later" if "GPL-" in names[t] and names[t][-1].isdigit() and data[words.end[b - 1]:words.end[b - 1] + 1] == b"+" else ""
    return [{"name": names[t] + later(t, b), "coverage": m / sizes[t], "start": int(chars[words.start[a]]), "end": int(chars[words.end[b - 1]])}
            for m, a, b, t in sorted(kept, key=lambda h: h[1])]
