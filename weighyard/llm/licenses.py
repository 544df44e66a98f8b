"""License detection by ordered signature rules.

A text is reduced to lower-case words. One pass of a multi-string search finds which keywords occur,
and only the rules of those keywords run their regular expression. Detections are then taken in order
of priority; one that lies inside a detection already taken is suppressed, so "apache license version
2.0" is reported once and not also as "apache license".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Everything in ASCII but digits and letters separates words; other characters belong to words.
_WORDS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

#: The plain phrases that are counted at every place, whatever the other rules say.
BASE = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


class Rule(NamedTuple):
    label: str
    priority: int  # higher first; also the confidence in percent
    keyword: str
    pattern: str


# label | priority | keyword | pattern over words parted by single spaces
_SIGNATURES = """
mit | 95 | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | 80 | mit | (?:released|licensed|distributed|available|provided) under (?:the )?(?:terms of the )?mit(?: license)?
mit | 70 | mit | mit licen[sc]ed?
mit | 65 | expat | expat licen[sc]e
mit-0 | 85 | mit | mit no attribution(?: license)?
x11 | 80 | x11 | x11 licen[sc]e
isc | 95 | isc | isc licen[sc]e
isc | 95 | copy modify | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | 90 | bsd | (?:zero clause bsd|bsd zero clause|0bsd)(?: license)?
apache-1.0 | 90 | apache | apache (?:software )?licen[sc]e(?: version)? 1 0
apache-1.1 | 90 | apache | apache (?:software )?licen[sc]e(?: version)? 1 1
apache-2.0 | 95 | apache | licensed under the apache license version 2 0(?: the license)?(?: you may not use this file except in compliance with the license)?
apache-2.0 | 90 | apache | apache (?:software )?licen[sc]e(?: version| v)? ?2(?: 0)?
apache-2.0 | 85 | apache | apache 2(?: 0)? licen[sc]ed?
apache-2.0 | 90 | www apache org | (?:https? )?www apache org licenses license 2 0
apache | 70 | apache | (?:released|licensed|distributed) under (?:the )?apache licen[sc]e
bsd-2-clause | 90 | bsd | (?:simplified|freebsd|2 clause|two clause) bsd(?: licen[sc]e)?
bsd-2-clause | 90 | bsd | bsd (?:2|two) clause(?: licen[sc]e)?
bsd-3-clause | 90 | bsd | (?:new|revised|modified|3 clause|three clause) bsd(?: licen[sc]e)?
bsd-3-clause | 90 | bsd | bsd (?:3|three) clause(?: licen[sc]e)?
bsd-3-clause | 85 | endorse or promote | neither the name of .{1,120}? may be used to endorse or promote products derived from this software
bsd-4-clause | 90 | bsd | (?:original|old|4 clause|four clause) bsd(?: licen[sc]e)?
bsd-4-clause | 85 | advertising materials | all advertising materials mentioning features or use of this software must display
bsd | 80 | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd | 60 | bsd | bsd (?:style )?licen[sc]ed?
mpl-1.0 | 90 | mozilla | mozilla public licen[sc]e(?: version| v)? ?1 0
mpl-1.1 | 90 | mozilla | mozilla public licen[sc]e(?: version| v)? ?1 1
mpl-2.0 | 95 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 | 90 | mozilla | mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?
mpl | 65 | mozilla | mozilla public licen[sc]e
epl-1.0 | 90 | eclipse | eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?
epl-2.0 | 90 | eclipse | eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?
epl | 65 | eclipse | eclipse public licen[sc]e
edl-1.0 | 85 | eclipse | eclipse distribution licen[sc]e
cpl-1.0 | 80 | common public | common public licen[sc]e(?: version)?(?: 1 0)?
cpal-1.0 | 85 | common public | common public attribution licen[sc]e(?: version)?(?: 1 0)?
ipl-1.0 | 80 | ibm public | ibm public licen[sc]e(?: version)?(?: 1 0)?
cddl-1.0 | 90 | common development | common development and distribution licen[sc]e(?: cddl)?(?: version| v)? ?1 0
cddl-1.1 | 90 | common development | common development and distribution licen[sc]e(?: cddl)?(?: version| v)? ?1 1
cddl | 70 | common development | common development and distribution licen[sc]e
artistic-1.0 | 85 | artistic | artistic licen[sc]e(?: version)? 1(?: 0)?
artistic-2.0 | 85 | artistic | artistic licen[sc]e(?: version)? 2(?: 0)?
artistic | 65 | artistic | artistic licen[sc]e
perl | 75 | as perl itself | under the same terms as perl itself
ruby | 75 | ruby | ruby licen[sc]e
python-2.0 | 85 | python | python (?:software foundation )?licen[sc]e(?: agreement)?(?: version)?(?: 2)?
php-3.01 | 85 | php | php licen[sc]e(?: version)? 3 01
php | 65 | php | php licen[sc]e
zlib | 85 | zlib | (?:zlib|zlib libpng) licen[sc]e
zlib | 90 | misrepresented | the origin of this software must not be misrepresented
libpng | 80 | libpng | libpng licen[sc]e
bsl-1.0 | 90 | boost | boost software licen[sc]e(?: version)?(?: 1 0)?
busl-1.1 | 90 | business source | business source licen[sc]e(?: version)?(?: 1 1)?
sspl-1.0 | 90 | side public | server side public licen[sc]e(?: version| v)?(?: ?1)?
elastic-2.0 | 85 | elastic | elastic licen[sc]e(?: version)?(?: 2 0)?
commons-clause | 80 | commons clause | commons clause(?: licen[sc]e condition)?
polyform | 80 | polyform | polyform (?:noncommercial|small business|shield|strict|perimeter|free trial)(?: licen[sc]e)?
unlicense | 95 | unencumbered | this is free and unencumbered software released into the public domain
unlicense | 80 | unlicense | (?:the )?unlicense
wtfpl | 90 | wtfpl | wtfpl
wtfpl | 90 | want to public | do what the f\\w+ you want to public licen[sc]e
public-domain | 70 | public domain | (?:released|dedicated|placed|is|are) (?:in|into|to) the public domain
ofl-1.1 | 90 | open font | (?:sil )?open font licen[sc]e(?: version)?(?: 1 1)?
eupl-1.1 | 90 | european union public | european union public licen[sc]e(?: version| v)? ?1 1
eupl-1.2 | 90 | european union public | european union public licen[sc]e(?: version| v)? ?1 2
eupl | 65 | european union public | european union public licen[sc]e
cecill | 80 | cecill | cecill(?: [abc])?(?: licen[sc]e)?
ms-pl | 85 | microsoft | microsoft public licen[sc]e
ms-rl | 85 | microsoft | microsoft reciprocal licen[sc]e
apsl-2.0 | 85 | apple public | apple public source licen[sc]e(?: version)?(?: 2 0)?
osl-3.0 | 85 | open software license | open software license(?: version| v)? ?3(?: 0)?
afl-3.0 | 85 | academic free | academic free licen[sc]e(?: version| v)? ?3(?: 0)?
afl | 65 | academic free | academic free licen[sc]e
ecl-2.0 | 85 | educational community | educational community licen[sc]e(?: version)?(?: 2 0)?
ncsa | 85 | ncsa | (?:university of illinois )?ncsa open source licen[sc]e
postgresql | 85 | postgresql | postgresql licen[sc]e
openssl | 85 | openssl | openssl licen[sc]e
sleepycat | 80 | sleepycat | sleepycat licen[sc]e
w3c | 80 | w3c | w3c software (?:notice and )?licen[sc]e
unicode | 80 | unicode | unicode (?:licen[sc]e|terms of use)
lppl-1.3c | 85 | latex project | latex project public licen[sc]e(?: version)?(?: 1 3c?)?
qpl-1.0 | 80 | q public | q public licen[sc]e(?: version)?(?: 1 0)?
vim | 75 | vim | vim licen[sc]e
ofl | 60 | font license | font license
odbl-1.0 | 90 | open database | open database licen[sc]e(?: odbl)?(?: v ?1 0)?
odc-by-1.0 | 90 | open data commons | open data commons attribution licen[sc]e(?: v ?1 0)?
pddl-1.0 | 90 | public domain dedication | (?:open data commons )?public domain dedication and licen[sc]e
cdla-permissive-2.0 | 85 | community data | community data licen[sc]e agreement permissive(?: version)?(?: 2 0)?
cdla-sharing-1.0 | 85 | community data | community data licen[sc]e agreement sharing(?: version)?(?: 1 0)?
openrail | 85 | responsible ai | (?:open )?responsible ai licen[sc]e
openrail-m | 85 | openrail | (?:creativeml |bigscience )?openrail m(?: licen[sc]e)?
llama-community | 80 | llama | llama (?:[234](?: \\d)? )?community licen[sc]e
cc0-1.0 | 90 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | 90 | no rights reserved | no rights reserved
all-rights-reserved | 50 | rights reserved | all rights reserved
proprietary | 60 | proprietary | proprietary and confidential
mit | 90 | substantial portions | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit | 75 | mit style | mit style licen[sc]e
x11 | 85 | x consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
isc | 78 | author disclaims | the software is provided as is and the author disclaims all warranties with regard to this software
0bsd | 96 | copy modify | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is
hpnd | 85 | copy modify and distribute | permission to use copy modify and distribute this software and its documentation for any purpose .{0,60}?without fee is hereby granted
apache-2.0 | 82 | license apache | licen[sc]e apache(?: v)? ?2(?: 0)?
apache-2.0 | 72 | apache 2 0 | apache 2 0(?! [0-9])
apache-2.0 | 90 | contributor license agreements | licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0 | 88 | distributed on an as is | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-2.0 | 88 | irrevocable copyright license | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-1.1 | 88 | apache software foundation | this product includes software developed by the apache software foundation
bsd-2-clause | 92 | bsd 2 clause | bsd 2 clause
bsd-3-clause | 92 | bsd 3 clause | bsd 3 clause(?: clear| lbnl)?
bsd-3-clause | 85 | endorse or promote | the names? of (?:the |its |any )?(?:author|authors|contributors|copyright holders?) may not be used to endorse or promote products
bsd-4-clause | 85 | university of california | this product includes software developed by the university of california
bsd | 80 | retain the above copyright | redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsd | 80 | reproduce the above copyright | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
bsd | 70 | bsd | (?:released|licensed|distributed|available|provided) under (?:the )?(?:terms of the )?bsd
mpl-1.1 | 80 | mpl 1 1 | mpl 1 1
mpl-2.0 | 80 | mpl | mpl ?v? ?2 0
mpl-2.0 | 85 | mozilla org mpl | (?:https? )?(?:www )?mozilla org mpl 2 0
mpl-1.1 | 88 | mozilla public | the contents of this file are subject to the mozilla public license version 1 1
epl-1.0 | 80 | epl | (?:under (?:the )?epl ?v? ?1 0|epl ?v1(?: 0|0)?)
epl-2.0 | 80 | epl | (?:under (?:the )?epl ?v? ?2 0|epl ?v2(?: 0|0)?)
epl-2.0 | 92 | eclipse org legal | (?:https? )?(?:www )?eclipse org legal epl 2 0
epl-1.0 | 92 | eclipse org legal | (?:https? )?(?:www )?eclipse org legal epl v10(?: html)?
epl | 80 | eclipse public | this program and the accompanying materials are made available under the terms of the eclipse public license
cddl-1.0 | 80 | cddl | cddl ?v? ?1 0
cddl-1.1 | 80 | cddl | cddl ?v? ?1 1
cpl-1.0 | 78 | cpl 1 0 | cpl 1 0
artistic-2.0 | 80 | artistic 2 0 | artistic 2 0
artistic-1.0 | 80 | artistic 1 0 | artistic 1 0(?: perl)?
artistic | 78 | artistic control | the copyright holder maintains some semblance of artistic control over the development of the package
perl | 78 | perl | (?:free software )?you can redistribute it and or modify it under the same terms as perl
python-2.0 | 80 | psf | psf (?:licen[sc]e|2 0)
php-3.01 | 80 | php 3 01 | php 3 01
zlib | 88 | express or implied | this software is provided as is without any express or implied warranty in no event will the authors be held liable
zlib | 88 | plainly marked | altered source versions must be plainly marked as such
bsl-1.0 | 80 | bsl 1 0 | bsl 1 0
bsl-1.0 | 92 | boost org | (?:https? )?(?:www )?boost org license 1 0 txt
bsl-1.0 | 90 | person or organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
busl-1.1 | 85 | sl 1 1 | (?:busl|bsl) 1 1
busl-1.1 | 85 | change license | additional use grant .{0,400}?change date .{0,100}?change license
sspl-1.0 | 85 | sspl | sspl(?: ?v? ?1(?: 0)?)?
elastic-2.0 | 80 | elastic 2 0 | elastic 2 0
elastic-2.0 | 85 | hosted or managed | you may not provide the software to third parties as a hosted or managed service
commons-clause | 88 | right to sell | the grant of rights under the license will not include and the license does not grant to you the right to sell the software
unlicense | 88 | anyone is free | anyone is free to copy modify publish use compile sell or distribute this software
unlicense | 85 | unlicense org | (?:https? )?unlicense org
public-domain | 72 | public domain | (?:hereby )?(?:place|release|dedicate|put)s? (?:this|it|the) (?:\\w+ ){0,3}(?:in|into|to) the public domain
public-domain | 72 | copyright and related | waive[sd]? all copyright and related (?:or neighboring )?rights
ofl-1.1 | 85 | ofl | (?:sil )?ofl ?v? ?1 1
ofl-1.1 | 88 | font software | permission is hereby granted free of charge to any person obtaining a copy of the font software
ofl-1.1 | 85 | scripts sil org | (?:https? )?scripts sil org ofl
eupl-1.1 | 80 | eupl | eupl ?v? ?1 1
eupl-1.2 | 80 | eupl | eupl ?v? ?1 2
cecill | 82 | cecill | cecill (?:1 0|1 1|2 0|2 1|b|c)
ms-pl | 80 | ms pl | ms pl
ms-rl | 80 | ms rl | ms rl
apsl-2.0 | 80 | apsl 2 0 | apsl 2 0
ncsa | 78 | illinois ncsa | university of illinois ncsa
postgresql | 88 | written agreement | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
openssl | 85 | openssl project | this product includes software developed by the openssl project
lppl-1.3c | 80 | lppl | lppl ?1 3c?
lppl-1.3c | 85 | latex project | (?:distributed|redistributed) and or modified under the conditions of the latex project public license
odbl-1.0 | 80 | odbl | odbl(?: ?v? ?1 0)?
cc0-1.0 | 92 | publicdomain zero | (?:https? )?creativecommons org publicdomain zero 1 0
cc0-1.0 | 85 | waived all copyright | has waived all copyright and related or neighboring rights
gpl | 78 | general public | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl | 72 | gnu gpl | gnu gpl
gpl | 75 | received a copy | you should have received a copy of the gnu general public license
gpl | 70 | gpl | (?:released|licensed|distributed|available) under (?:the )?(?:terms of the )?(?:gnu )?gpl
gpl-2 | 85 | gplv2 | gplv2
gpl-2-or-later | 90 | gpl | gpl ?v? ?2(?: 0)? or later
gpl-3 | 85 | gplv3 | gplv3
gpl-3-or-later | 90 | gpl | gpl ?v? ?3(?: 0)? or later
lgpl | 75 | lesser general | you should have received a copy of the gnu lesser general public license
lgpl | 70 | lgpl | (?:gnu )?lgpl
lgpl-2.1-or-later | 90 | lgpl | lgpl ?v? ?2 1 or later
lgpl-3-or-later | 90 | lgpl | lgpl ?v? ?3(?: 0)? or later
agpl | 70 | agpl | (?:gnu )?agpl
agpl-3-or-later | 90 | agpl | agpl ?v? ?3(?: 0)? or later
gfdl | 85 | free documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
cc-by-4.0 | 92 | creativecommons org | (?:https? )?creativecommons org licenses by 4 0
cc-by-3.0 | 92 | creativecommons org | (?:https? )?creativecommons org licenses by 3 0
cc-by-sa-4.0 | 92 | creativecommons org | (?:https? )?creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | 92 | creativecommons org | (?:https? )?creativecommons org licenses by sa 3 0
cc-by-nd-4.0 | 92 | creativecommons org | (?:https? )?creativecommons org licenses by nd 4 0
cc-by-nc-4.0 | 92 | creativecommons org | (?:https? )?creativecommons org licenses by nc 4 0
cc-by-nc-sa-4.0 | 92 | creativecommons org | (?:https? )?creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-4.0 | 92 | creativecommons org | (?:https? )?creativecommons org licenses by nc nd 4 0
proprietary | 65 | strictly prohibited | unauthori[sz]ed copying of this file via any medium is strictly prohibited
"""

_GNU = {"gpl": "general public", "lgpl": "(?:lesser|library) general public", "agpl": "affero general public",
        "gfdl": "free documentation"}
_GNU_VERSIONS = {"gpl": ("1", "2", "3"), "lgpl": ("2", "2.1", "3"), "agpl": ("1", "3"), "gfdl": ("1.1", "1.2", "1.3")}
_CC_PARTS = {"by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
             "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
             "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"}


def _as_words(name: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", name))


def signature_rules() -> list[Rule]:
    """All rules: the written ones, the families with versions, and the identifier of each label after 'license'."""
    rules = [Rule(label, int(priority), keyword, pattern) for label, priority, keyword, pattern in
             (map(str.strip, line.split("|", 3)) for line in _SIGNATURES.strip().splitlines())]
    for label, words in BASE.items():
        rules.append(Rule(label, 55, words, words))
    for family, name in _GNU.items():
        keyword = "documentation" if family == "gfdl" else "general public"
        rules.append(Rule(family, 60, keyword, f"(?:gnu )?{name} licen[sc]e"))
        for version in _GNU_VERSIONS[family]:
            number = _as_words(version) + ("" if "." in version else "(?: 0)?")
            rules.append(Rule(f"{family}-{version}", 88, keyword,
                              f"(?:gnu )?{name} licen[sc]e(?: as published by the free software foundation)?"
                              f"(?: either)?(?: version| v)? ?{number}"))
            rules.append(Rule(f"{family}-{version}-or-later", 92, keyword,
                              f"(?:gnu )?{name} licen[sc]e(?: as published by the free software foundation)?"
                              f"(?: either)?(?: version| v)? ?{number}(?: of the license)? or (?:at your option )?any later version"))
            rules.append(Rule(f"{family}-{version}", 75, family, f"{family} ?v? ?{number}"))
    for part, words in _CC_PARTS.items():
        rules.append(Rule(f"cc-{part}", 70, "creative commons", f"creative commons {words}(?: licen[sc]e)?"))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            number = _as_words(version)
            rules.append(Rule(f"cc-{part}-{version}", 90, "creative commons",
                              f"creative commons {words} {number}(?: international| unported| generic)?(?: licen[sc]e)?"))
            rules.append(Rule(f"cc-{part}-{version}", 85, "cc by", f"cc {_as_words(part)} {number}"))
    for label in sorted({r.label for r in rules}):
        rules.append(Rule(label, 99, "spdx", f"spdx license identifier {_as_words(label)}"))
        rules.append(Rule(label, 82, f"e {_as_words(label)}", f"licen[sc]e {_as_words(label)}"))
    return rules


class _Scanner:
    """The rules compiled, behind one search for all their keywords."""

    def __init__(self, rules: list[Rule]):
        import ahocorasick

        self.rules = [(r, re.compile(rb"(?<= )(?:" + r.pattern.encode() + rb")(?= )")) for r in rules]
        by_keyword: dict[str, list[int]] = {}
        for i, rule in enumerate(rules):
            by_keyword.setdefault(rule.keyword, []).append(i)
        self.keywords = ahocorasick.Automaton()
        for keyword, own in by_keyword.items():
            self.keywords.add_word(keyword, tuple(own))
        self.keywords.make_automaton()

    def scan(self, text: str):
        """Word count, and detections (start word, end word, rule) before suppression."""
        words = text.encode().translate(_WORDS).split()
        line = b" " + b" ".join(words) + b" "
        gated = {i for _, own in self.keywords.iter(line.decode()) for i in own}
        found = []
        for i in sorted(gated):
            rule, pattern = self.rules[i]
            found += [(m.start(), m.end(), rule) for m in pattern.finditer(line)]
        if not found:
            return len(words), []
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)  # gap k stands before word k
        starts = np.searchsorted(gaps, [a for a, _, _ in found]) - 1
        ends = np.searchsorted(gaps, [b for _, b, _ in found])
        return len(words), [(int(a), int(b), rule) for a, b, (_, _, rule) in zip(starts, ends, found)]


def resolve(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Take detections by priority, then length, then place; drop those inside one already taken."""
    taken: list[tuple[int, int, Rule]] = []
    reach = []  # taken intervals by start, with the furthest end so far, for a binary search
    for level in sorted({-rule.priority for _, _, rule in found}):
        own = sorted((d for d in found if -d[2].priority == level), key=lambda d: (d[0], -d[1], d[2].label))
        starts = np.array([a for a, _, _ in reach], np.int64)
        ends = np.maximum.accumulate(np.array([b for _, b, _ in reach], np.int64)) if reach else starts
        furthest = -1
        for a, b, rule in own:
            at = np.searchsorted(starts, a, "right")
            if b <= furthest or at and ends[at - 1] >= b:
                continue
            furthest = b
            taken.append((a, b, rule))
        reach = sorted(taken, key=lambda d: d[:2])
    return reach


SCANNED = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
           "score double, detections array<struct<label: string, first_word: bigint, n_words: bigint, priority: int>>")


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """One row for each document: its words, the places of the plain phrases, and the detected licenses.

    n_base counts every place of the phrases in BASE, with first_word and last_word the smallest and
    largest first word (from 0; null without any). `detections` holds what is left after suppression,
    `labels` the distinct labels of those and of the plain phrases, sorted and joined by commas; score is
    the highest priority among them as a share of 100. A null or empty text has no words, empty labels
    and score 0. No other column of `docs` is read.
    """
    chosen = rules if rules is not None else signature_rules()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(chosen)
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                n_words, found = scanner.scan(value.as_py() or "")
                base = [(a, rule.label) for a, _, rule in found if BASE.get(rule.label) == rule.pattern]
                kept = resolve(found)
                own, labels = {label for _, label in base}, {rule.label for _, _, rule in kept}
                rows.append({
                    "n_words": n_words, "n_base": len(base), "first_word": min(base)[0] if base else None,
                    "last_word": max(base)[0] if base else None, "base_labels": ",".join(sorted(own)),
                    "labels": ",".join(sorted(own | labels)),
                    "score": max((rule.priority for _, _, rule in kept), default=0) / 100,
                    "detections": [{"label": rule.label, "first_word": a, "n_words": b - a, "priority": rule.priority}
                                   for a, b, rule in kept]})
            detection = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                                   ("priority", pa.int32())])
            schema = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                                ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                                ("score", pa.float64()), ("detections", pa.list_(detection))])
            scanned = pa.RecordBatch.from_pylist(rows, schema)
            yield pa.RecordBatch.from_arrays([batch.column(0), *scanned.columns], [key, *schema.names])

    return docs.selectExpr(f"`{key}`", f"`{text}` AS text").mapInArrow(scan, f"`{key}` {dict(docs.dtypes)[key]}, {SCANNED}")
