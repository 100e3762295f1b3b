"""Find licence notices: passages compared with templates by their word pairs.

Texts are folded to lower-case words. A passage, which may begin and end inside
a line, matches a template if the Dice coefficient of their word pairs is high
enough and it has the phrases that tell the licence from others. The coefficient
bounds how long a passage may be; and a passage has a known phrase, or one of a
few pairs, of its template, so most templates are never compared. Where several
templates match the same words, the one that explains most of them counts.
"""

from __future__ import annotations

import functools
import heapq
import math
import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tablelab.llm.batches import map_texts

LEAST = 0.8
#: Stretches of a text whose best passages are remembered at a time.
REMEMBERED = 10_000


def _short(name: str, *titles: str) -> list[tuple[str, str]]:
    """Notices of one sentence."""
    return [(name, f"{begin} {title}.") for title in titles for begin in ("Licensed under", "Released under", "Licensed under the terms of")]


def _called(name: str, *titles: str) -> list[tuple[str, str]]:
    """Mentions that name a licence by themselves: its titles, its identifier in a source file and in a package's description."""
    return [(name, f"{{{title}}}") for title in (*titles, f"SPDX-License-Identifier: {name}", f"License: {name}")]


def _gnu(name: str, title: str, versions: tuple[str, ...]) -> list[tuple[str, str]]:
    """Notices of a GNU licence: without a version, and for each version short, with later ones allowed, and alone."""
    free = f"This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {title} License}}"
    made = _short(name, f"the {{GNU {title} License}}") + _called(name, f"GNU {title} License")
    for version in versions:
        full = version if "." in version else f"{version}.0"
        made += _called(f"{name}-{full}", f"GNU {title} License, version {version}", f"GNU {title} License v{version}", f"{name} v{version}",
                        f"License: {name}v{version}", f"{name}v{version} license", f"the {name}v{version}")
        made += _short(f"{name}-{full}", f"the {{GNU {title} License}}, {{version {version}}}", f"the {{GNU {title} License}} {{v{version}}}")
        made += [(f"{name}-{full}", f"{free} as published by the Free Software Foundation, either {{version {version}}} of the License, or (at your option) any later version."),
                 (f"{name}-{full}", f"{free} {{version {version}}} as published by the Free Software Foundation.")]
    return made


def _creative_commons() -> list[tuple[str, str]]:
    made = []
    for short, long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        made += _short(f"CC-{short}", f"a Creative {{Commons {long} License}}")
        for version, region in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")):
            title = long if version == "4.0" else long.replace("NoDerivatives", "NoDerivs")
            made += _called(f"CC-{short}-{version}", f"CC {short} {version}", f"Creative Commons {title} {version}")
            made += _short(f"CC-{short}-{version}", f"{{CC {short} {version}}}", f"a Creative {{Commons {title} {version}}} {region} License")
    return made


#: Sentences that several notices share.
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
    conditions are met"""
BSD_CONDITIONS = """Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
ECLIPSE = "This program and the accompanying materials are made available under the terms of the {Eclipse Public License}"

#: Licence names and the notices they are known by. A passage must have the phrases in braces, whatever else differs.
TEMPLATES = (
    *_short("MIT", "the {MIT License}"),
    *_called("MIT", "MIT License"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software."""),
    *_short("Apache-2.0", "the {Apache} License, Version {2.0}", "the {Apache} License {2.0}", "the {Apache} {2.0} License"),
    *_called("Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    ("Apache-2.0", """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    *_gnu("GPL", "General Public", ("1", "2", "3")),
    *_gnu("LGPL", "Lesser General Public", ("2", "2.1", "3")),
    *_gnu("LGPL", "Library General Public", ("2",)),
    *_gnu("AGPL", "Affero General Public", ("3",)),
    *_short("BSD", "the {BSD} License"),
    *_called("BSD", "BSD License"),
    ("BSD", BSD),
    *_called("BSD-2-Clause", "2-clause BSD License", "BSD 2-Clause License", "Simplified BSD License", "FreeBSD License"),
    ("BSD-2-Clause", f"{BSD}: 1. {BSD_CONDITIONS}"),
    *_called("BSD-3-Clause", "3-clause BSD License", "BSD 3-Clause License", "New BSD License", "Modified BSD License", "Revised BSD License"),
    ("BSD-3-Clause", f"""{BSD}: 1. {BSD_CONDITIONS} 3. {{Neither the name}} of the copyright holder nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written permission."""),
    *_short("ISC", "the {ISC License}"),
    *_called("ISC", "ISC License"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""),
    *_short("MPL-2.0", "the {Mozilla Public License}, version {2.0}", "the {Mozilla Public License} {2.0}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}."),
    *_called("MPL-2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    *_called("EPL", "Eclipse Public License"),
    *_called("EPL-1.0", "Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, Version 1.0"),
    ("EPL-1.0", f"{ECLIPSE} {{v1.0}} which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    *_called("EPL-2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License, Version 2.0"),
    ("EPL-2.0", f"{ECLIPSE} {{2.0}} which is available at https://www.eclipse.org/legal/epl-2.0/"),
    *_called("BSL-1.0", "Boost Software License"),
    ("BSL-1.0", """Distributed under the {Boost Software License}, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
        http://www.boost.org/LICENSE_1_0.txt)"""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit
        the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so"""),
    *_short("Unlicense", "the {Unlicense}"),
    *_called("Unlicense"),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means."""),
    *_creative_commons(),
    *_short("CC0-1.0", "{CC0 1.0}"),
    *_called("CC0-1.0", "CC0 1.0"),
    ("CC0-1.0", "This work is dedicated to the public domain under {CC0 1.0}."),
    ("all-rights-reserved", "{All rights reserved}."),
)

MARKS = {ord(c): " " for c in "\t\v\f\r!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”’„…–—"}


def fold(text: str) -> str:
    return text.lower().translate(MARKS)


def pairs(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:]))


@dataclass(frozen=True)
class Match:
    licence: str
    dice: float
    line: int


class Template:
    """A notice made ready for one least Dice coefficient."""

    def __init__(self, name: str, text: str, least: float):
        self.name, self.least = name, least
        self.known = Counter(pairs(fold(text).split()))
        self.size = self.known.total()
        self.phrases = [f" {' '.join(fold(p).split())} " for p in re.findall(r"\{(.*?)\}", text, re.DOTALL)]
        #: Fewest pairs that a passage shares, and most that it has.
        self.fewest = max(1, math.ceil(least / (2 - least) * self.size - 1e-9))
        self.longest = math.floor((2 - least) / least * self.size + 1e-9)

    def signs(self) -> list[str]:
        """Phrases of which every passage that matches has at least one."""
        if self.phrases:
            return [max(self.phrases, key=len)]
        # It has at least the fewest pairs, so it has one of the others' longest.
        return [f" {a} {b} " for a, b in sorted(self.known, key=lambda p: (-len(p[0]) - len(p[1]), p))[:self.size - self.fewest + 1]]

    def best_from(self, k: int, hits: list[int], words: list[str], limit: int) -> tuple[int, float, int] | None:
        """The best passage from the shared pair ``hits[k]`` on that ends before pair ``limit``: shared pairs less others, Dice coefficient, number of pairs."""
        start, shared, found, best = hits[k], 0, Counter(), None
        for end in hits[k:k + self.longest]:
            length = end - start + 1
            if length > self.longest or end >= limit:
                break
            pair = words[end], words[end + 1]
            found[pair] += 1
            shared += found[pair] <= self.known[pair]
            rank = 2 * shared - length, 2 * shared / (length + self.size), length
            if rank[1] >= self.least and (best is None or rank[:2] > best[:2]):
                passage = f" {' '.join(words[start:end + 2])} " if self.phrases else ""
                if all(p in passage for p in self.phrases):
                    best = rank
        return best


class Scanner:
    """Templates made ready for one least Dice coefficient."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = LEAST):
        self.templates = [Template(name, text, least) for name, text in templates]
        self.signs = ahocorasick.Automaton()
        signs: dict[str, set[int]] = {}
        self.holders: dict[tuple[str, str], list[int]] = {}
        for number, template in enumerate(self.templates):
            for sign in template.signs():
                signs.setdefault(sign, set()).add(number)
            for pair in template.known:
                self.holders.setdefault(pair, []).append(number)
        for sign, numbers in signs.items():
            self.signs.add_word(sign, numbers)
        self.signs.make_automaton()

    def scan(self, text: str | None) -> list[Match]:
        """The best passage for every licence named in the text, best first. No word pair counts for two passages."""
        folded = fold(text or "")
        words = folded.split()
        maybe = set().union(*(numbers for _, numbers in self.signs.iter(f" {' '.join(words)} ")))
        if not maybe:
            return []
        hits: dict[int, list[int]] = {number: [] for number in maybe}
        for at, pair in enumerate(pairs(words)):
            for number in self.holders.get(pair, ()):
                if number in maybe:
                    hits[number].append(at)
        queue: list[tuple] = []
        joined, begins = " ".join(words), [0, *accumulate(len(w) + 1 for w in words)]
        known: dict[tuple[int, str], tuple[int, float, int] | None] = {}

        def add(number: int, k: int, limit: int) -> None:
            template, places = self.templates[number], hits[number]
            start = places[k]
            if k + template.fewest > len(places) or places[k + template.fewest - 1] - start >= template.longest:
                return
            # Long texts often repeat a notice, and the best passage depends on the words within reach alone.
            reach = number, joined[begins[start]:begins[min(start + template.longest, limit, len(words) - 1) + 1]]
            if reach not in known:
                if len(known) >= REMEMBERED:
                    known.clear()
                known[reach] = template.best_from(k, places, words, limit)
            if found := known[reach]:
                gain, dice, length = found
                heapq.heappush(queue, (-gain, -dice, template.name, start, start + length - 1, number, k))

        for number, places in hits.items():
            for k in range(len(places)):
                add(number, k, len(words))
        starts, ends, best = [], [], {}  # passages taken, in order, and the first words of the best ones
        while queue:
            _, dice, name, start, end, number, k = heapq.heappop(queue)
            after = bisect_right(starts, start)
            if after and ends[after - 1] >= start:
                continue
            if after < len(starts) and starts[after] <= end:
                add(number, k, starts[after])
                continue
            starts.insert(after, start)
            ends.insert(after, end)
            best[name] = min(best.get(name, (dice, start)), (dice, start))
        lines = list(accumulate(len(line.split()) for line in folded.split("\n")))
        return [Match(name, -dice, bisect_right(lines, start) + 1) for name, (dice, start) in sorted(best.items(), key=lambda m: (m[1][0], m[0]))]


@functools.lru_cache(maxsize=4)
def scanner(templates: tuple[tuple[str, str], ...], least: float) -> Scanner:
    return Scanner(templates, least)


def licence_scan(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = LEAST) -> DataFrame:
    """The licences that every document names.

    Returns doc_id; licence, dice and line of the best match, null without one;
    and licences, all that were found, best first. A passage may begin and
    end inside a line, or go over several; line is where it begins. Null and empty texts name none. Equal matches go by name.
    """
    def scan(texts: pa.Array) -> list[pa.Array]:
        found = [scanner(templates, least).scan(t) for t in texts.to_pylist()]
        first = [f[0] if f else None for f in found]
        return [pa.array([m and m.licence for m in first], pa.string()), pa.array([m and m.dice for m in first], pa.float64()),
                pa.array([m and m.line for m in first], pa.int64()), pa.array([[m.licence for m in f] for f in found], pa.list_(pa.string()))]

    return map_texts(docs, "licence string, dice double, line long, licences array<string>", scan)
