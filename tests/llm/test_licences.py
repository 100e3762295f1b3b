"""Licence notices inside lines, in texts of one line, and of licences with similar wording."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tablelab.llm.licences import BSD, BSD_CONDITIONS, TEMPLATES, Scanner, fold, pairs

FREE = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; "
        "either version {} of the License, or (at your option) any later version.")
PROSE = "The river rose again in the night, and by morning the lower road was under water. " * 20


@pytest.fixture(scope="module")
def scanner() -> Scanner:
    return Scanner()


# The texts are made up for the test.
@pytest.mark.parametrize("text,licences", [
    ("Copyright 2024 Acme Corp. All rights reserved.", {"all-rights-reserved"}),
    ("This library is released under the MIT License, see LICENSE.", {"MIT"}),
    ("Parts are licensed under the Apache License, Version 2.0, others are released under the MIT License.", {"Apache-2.0", "MIT"}),
    (FREE.format("program", "General Public", "2"), {"GPL-2.0"}),
    (FREE.format("program", "General Public", "3"), {"GPL-3.0"}),
    (FREE.format("program", "Affero General Public", "3"), {"AGPL-3.0"}),
    (FREE.format("library", "Lesser General Public", "2.1"), {"LGPL-2.1"}),
    (FREE.format("program", "General Public", "2") + " " + FREE.format("program", "General Public", "2"), {"GPL-2.0"}),
    (FREE.format("program", "General Public", "2") + " " + FREE.format("library", "Lesser General Public", "3"), {"GPL-2.0", "LGPL-3.0"}),
    ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
    ("This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this "
     "software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.", {"Unlicense"}),
    ("Licensed under CC BY-ND 4.0.", {"CC-BY-ND-4.0"}),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", {"CC-BY-NC-SA-4.0"}),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", {"CC-BY-3.0"}),
    ("SPDX-License-Identifier: MIT", {"MIT"}),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", {"GPL-2.0"}),
    ("MIT License", {"MIT"}),
    ("License: GPLv3", {"GPL-3.0"}),
    ("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", {"Apache-2.0"}),
    ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", {"GPL-3.0"}),
    ("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", {"LGPL-2.1"}),
    ("Licensed under the 3-clause BSD License.", {"BSD-3-Clause"}),
    ("This code is under the BSD license.", {"BSD"}),
    (f"{BSD}: 1. {BSD_CONDITIONS}", {"BSD-2-Clause"}),
    (f"{BSD}: * {BSD_CONDITIONS} * Neither the name of Acme nor the names of its contributors may be used to endorse or promote products derived from this "
     "software without specific prior written permission.", {"BSD-3-Clause"}),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
     "https://www.eclipse.org/legal/epl-2.0/", {"EPL-2.0"}),
    ("Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)", {"BSL-1.0"}),
    ("This project is licensed under the terms of the Harbour Board license.", set()),
    ("All members keep their rights, and seats stay reserved.", set()),
])
def test_notices_anywhere_in_a_text(scanner, text, licences):
    for placed, line in ((text, 1), (PROSE + text + " " + PROSE, 1), (PROSE + "\n" + text.replace(" ", "\n", 3) + " " + PROSE, None)):
        found = scanner.scan(placed)
        assert {m.licence for m in found} == licences
        assert line is None or all(m.line == line for m in found)


def test_line_of_a_notice(scanner):
    assert [(m.licence, m.dice, m.line) for m in scanner.scan("One\n\nTwo, released under the MIT\nLicense.")] == [("MIT", 1.0, 3)]


def all_passages(scanner: Scanner, text: str) -> set[str]:
    """Every passage beside every template: the one that explains most is taken, then the next that does not touch it, and so on."""
    words = fold(text).split()
    every = pairs(words)
    found = []
    for template in scanner.templates:
        for start in range(len(every)):
            for end in range(start, min(start + template.longest, len(every))):
                if every[start] in template.known and every[end] in template.known:
                    shared, length = (Counter(every[start:end + 1]) & template.known).total(), end - start + 1
                    dice = 2 * shared / (length + template.size)
                    passage = f" {' '.join(words[start:end + 2])} "
                    if dice >= template.least and all(p in passage for p in template.phrases):
                        found.append((length - 2 * shared, -dice, template.name, start, end))
    taken: list[tuple] = []
    for passage in sorted(found):
        if all(passage[4] < t[3] or passage[3] > t[4] for t in taken):
            taken.append(passage)
    return {(t[2], -min(d for _, d, name, *_ in taken if name == t[2])) for t in taken}


@pytest.mark.parametrize("seed", range(4))
def test_matches_are_those_of_all_passages(seed):
    """Random texts out of pieces of notices, with words lost, repeated and put in."""
    made = random.Random(seed)
    scanner = Scanner(tuple(made.sample([t for t in TEMPLATES if len(t[1]) < 300], 30)))
    for _ in range(40):
        words = []
        for _ in range(made.randrange(1, 5)):
            notice = made.choice(scanner.templates)
            piece = fold(next(text for name, text in TEMPLATES if name == notice.name)).split()
            words += [w for w in piece[made.randrange(3):] for _ in range(made.choice((1,) * 18 + (0, 2)))] + made.choices(["the", "license", "river", "2", "0"], k=made.randrange(4))
        text = " ".join(words)
        assert {(m.licence, m.dice) for m in scanner.scan(text)} == all_passages(scanner, text)
