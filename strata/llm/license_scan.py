"""License scans with ordered signature rules.

Rules are regular expressions over the lower-case words of a text: characteristic sentences of
license texts and standard notices, written out one by one, and names of licenses in the ways
people refer to them. A rule is only tried on texts that hold one of its keywords. Where
detections overlap, the one with the higher priority wins, and one that lies within a detection
of equal priority is suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.utf8 import blocks, text_bytes

#: Fixed phrases and their labels. All their places are counted, whatever the other rules find.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Sentences that tell a license: label, priority, keyword, pattern. `~` stands for up to 160 words in between.
#: A whole text outranks its opening words, and both outrank a mere name.
SENTENCES = (
    ("mit", 6, "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit-0", 8, "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files ~to permit persons to whom the software is furnished to do so the software is provided as is"),
    ("json", 8, "good not evil", r"permission is hereby granted free of charge ~the software shall be used for good not evil"),
    ("x11", 8, "x consortium", r"permission is hereby granted free of charge ~except as contained in this notice the name of the x consortium"),
    ("isc", 6, "with or without fee", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", 5, "with or without fee", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("hpnd", 6, "without fee", r"permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("postgresql", 7, "written agreement", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd-2-clause", 5, "binary forms", r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-3-clause", 7, "endorse or promote", r"redistribution and use in source and binary forms ~(?:neither the names? of|the names? of) ~(?:may be used|may not be used|be used) to endorse or promote products"),
    ("bsd-4-clause", 8, "advertising materials", r"redistribution and use in source and binary forms ~all advertising materials mentioning features or use of this software must display"),
    ("bsd-3-clause-clear", 8, "no express or implied licenses", r"redistribution and use in source and binary forms ~no express or implied licenses to any party s patent rights"),
    ("apache-2", 6, "apache", r"licensed under the apache license version 2 0 the license you may not use this (?:file|work|software) except in compliance with the license"),
    ("apache-2", 5, "apache", r"apache license version 2 0 january 2004"),
    ("apache-1.1", 7, "apache software foundation", r"this product includes software developed by the apache software foundation"),
    ("gpl-1", 6, "general public", r"gnu general public license as published by the free software foundation (?:either )?version 1"),
    ("gpl-2", 6, "general public", r"gnu general public license as published by the free software foundation (?:either )?version 2"),
    ("gpl-2", 6, "general public", r"gnu general public license version 2 (?:only )?as published by the free software foundation"),
    ("gpl-3", 6, "general public", r"gnu general public license as published by the free software foundation (?:either )?version 3"),
    ("gpl-2", 5, "june 1991", r"gnu general public license version 2 june 1991"),
    ("gpl-3", 5, "june 2007", r"gnu general public license version 3 29 june 2007"),
    ("gpl", 4, "general public", r"the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl", 4, "copyleft license", r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-2", 6, "library general public", r"gnu library general public license as published by the free software foundation (?:either )?version 2"),
    ("lgpl-2.1", 6, "lesser general public", r"gnu lesser general public license as published by the free software foundation (?:either )?version 2 1"),
    ("lgpl-3", 6, "lesser general public", r"gnu lesser general public license as published by the free software foundation (?:either )?version 3"),
    ("lgpl-2.1", 5, "february 1999", r"gnu lesser general public license version 2 1 february 1999"),
    ("agpl-3", 6, "affero", r"gnu affero general public license as published by the free software foundation (?:either )?version 3"),
    ("agpl-3", 5, "november 2007", r"gnu affero general public license version 3 19 november 2007"),
    ("gfdl", 6, "free documentation", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2", 6, "mozilla", r"this source code form is subject to the terms of the mozilla public license v(?:ersion)? 2 0"),
    ("mpl-1.1", 6, "mozilla", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-1", 6, "mozilla", r"the contents of this file are subject to the mozilla public license version 1 0"),
    ("epl-1", 6, "eclipse", r"made available under the terms of the eclipse public license v(?:ersion)? ?1 0"),
    ("epl-2", 6, "eclipse", r"made available under the terms of the eclipse public license (?:v(?:ersion)? )?2 0"),
    ("cpl-1", 6, "common public", r"made available under the terms of the common public license v(?:ersion)? ?1 0"),
    ("cddl-1", 6, "common development", r"subject to the terms of the common development and distribution license"),
    ("zlib", 6, "misrepresented", r"the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", 5, "express or implied warranty", r"this software is provided as is without any express or implied warranty in no event will the authors? be held liable for any damages"),
    ("bsl-1", 6, "hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("bsl-1", 6, "boost", r"distributed under the boost software license version 1 0"),
    ("unlicense", 6, "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", 6, "want to", r"do what the fuck you want to public license"),
    ("wtfpl", 5, "want to", r"you just do what the fuck you want to"),
    ("beerware", 6, "beer", r"as long as you retain this notice you can do whatever you want with this stuff ~buy me a beer"),
    ("cc0", 6, "waiving", r"has dedicated the work to the public domain by waiving all of his or her rights to the work"),
    ("cc0", 6, "cc0", r"to the extent possible under law ~has waived all copyright and related or neighboring rights"),
    ("cc0", 6, "waived all copyright", r"to the extent possible under law ~has waived all copyright and related or neighboring rights"),
    ("public-domain", 4, "public domain", r"(?:placed|released|dedicated|put) (?:in|into|to) the public domain"),
    ("public-domain", 4, "public domain", r"this (?:file|code|software|work|text) is in the public domain"),
    ("artistic-1", 6, "semblance", r"the copyright holder maintains some semblance of artistic control"),
    ("perl", 6, "perl", r"you can redistribute it and or modify it under the same terms as perl itself"),
    ("python-2", 6, "python software foundation", r"this license agreement is between the python software foundation psf and the individual or organization"),
    ("openssl", 6, "openssl", r"this product includes software developed by the openssl project"),
    ("ofl-1.1", 6, "font software", r"this font software is licensed under the sil open font license version 1 1"),
    ("ofl-1.1", 5, "font software", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("odbl-1", 6, "open database", r"made available under the open database license"),
    ("ms-pl", 6, "microsoft", r"(?:governed by|licensed under|subject to) the microsoft public license"),
    ("ms-rl", 6, "microsoft", r"(?:governed by|licensed under|subject to) the microsoft reciprocal license"),
    ("ncsa", 7, "with the software without restriction", r"obtaining a copy of this software and associated documentation files the software to deal with the software without restriction ~redistributions of source code must retain"),
    ("eupl-1.2", 6, "eupl", r"licensed under the eupl version 1 2"),
    ("eupl-1.1", 6, "eupl", r"licensed under the eupl version 1 1"),
    ("upl-1", 6, "larger works", r"the software and the larger work ~the universal permissive license"),
    ("proprietary", 4, "proprietary", r"(?:confidential and proprietary|proprietary and confidential)(?: (?:information|software|material))?"),
    ("proprietary", 4, "strictly prohibited", r"unauthorized (?:copying|reproduction|distribution|use) of this (?:file|software|document) ~is strictly prohibited"),
    ("all-rights-reserved", 2, "rights reserved", r"all rights reserved"),
)
#: Label, keywords of which a text must hold one, and the license's names.
LICENSES = (
    ("mit", "mit|expat", r"mit(?: x11)?|expat"),
    ("apache-2", "apache", r"apache(?: software)?(?: public)?(?: license)?(?: version| v)? ?v?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache", "apache", r"apache(?: software| public)?"),
    ("gpl-1", "general public|gpl", r"(?:gnu )?(?:general public license|gpl)(?: version| v)? ?v?1(?: 0)?"),
    ("gpl-2", "general public|gpl", r"(?:gnu )?(?:general public license|gpl)(?: version| v)? ?v?2(?: 0)?"),
    ("gpl-3", "general public|gpl", r"(?:gnu )?(?:general public license|gpl)(?: version| v)? ?v?3(?: 0)?"),
    ("gpl", "general public|gpl", r"(?:gnu )?(?:general public license|gpl)"),
    ("lgpl-2.1", "lesser general|lgpl", r"(?:gnu )?(?:lesser general public license|lgpl)(?: version| v)? ?v?2 1"),
    ("lgpl-3", "lesser general|lgpl", r"(?:gnu )?(?:lesser general public license|lgpl)(?: version| v)? ?v?3(?: 0)?"),
    ("lgpl", "lesser general|lgpl", r"(?:gnu )?(?:lesser general public license|lgpl)"),
    ("agpl-3", "affero|agpl", r"(?:gnu )?(?:affero general public license|agpl)(?: version| v)? ?v?3(?: 0)?"),
    ("agpl", "affero|agpl", r"(?:gnu )?(?:affero general public license|agpl)"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation license(?: version 1 [123])?"),
    ("mpl-1.1", "mozilla|mpl", r"(?:mozilla public license|mpl)(?: version| v)? 1 1"),
    ("mpl-2", "mozilla|mpl", r"(?:mozilla public license|mpl)(?: version| v)? 2(?: 0)?"),
    ("mpl", "mozilla|mpl", r"(?:mozilla public license|mpl)"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd)"),
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("bsd", "bsd", r"bsd(?: style)?"),
    ("isc", "isc", r"isc"),
    ("zlib", "zlib", r"(?:zlib|zlib libpng)"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("epl-1", "eclipse|epl", r"(?:eclipse public license|epl)(?: version| v)? 1 0"),
    ("epl-2", "eclipse|epl", r"(?:eclipse public license|epl)(?: version| v)? 2 0"),
    ("cddl-1", "distribution license|cddl", r"(?:common development and distribution license|cddl)(?: version)? 1 0"),
    ("artistic-2", "artistic", r"artistic license 2(?: 0)?"),
    ("bsl-1", "boost", r"boost(?: software)? license(?: version)?(?: 1 0)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("eupl-1.2", "european union|eupl", r"(?:european union public licen[cs]e|eupl)(?: version| v)? ?v?1 2"),
    ("odbl-1", "open database", r"open database license"),
    ("psf-2", "python", r"python software foundation license"),
    ("postgresql", "postgresql", r"postgresql"),
    ("cc0", "cc0|cc zero", r"(?:creative commons )?(?:cc0|cc zero)(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by|creative commons", r"(?:cc by|creative commons attribution)(?! (?:nc|sa|nd|non|share|no)\b)(?: \d \d)?"),
    ("cc-by-sa", "cc by sa|creative commons", r"(?:cc by sa|creative commons attribution share ?alike)(?: \d \d)?"),
    ("cc-by-nd", "cc by nd|creative commons", r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: \d \d)?"),
    ("cc-by-nc", "cc by nc|creative commons", r"(?:cc by nc|creative commons attribution non ?commercial)(?! (?:sa|nd|share|no)\b)(?: \d \d)?"),
    ("cc-by-nc-sa", "cc by nc sa|creative commons", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: \d \d)?"),
    ("cc-by-nc-nd", "cc by nc nd|creative commons", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: \d \d)?"),
)
_TERMS = r"(?: (?:the|a|an))?(?: terms(?: and conditions)? of(?: the| a| an)?)?"
_LICENSE = r"(?:(?: international| unported| generic)?(?: public)? licen[sc]e)?"
#: Ways to refer to a license by name: pattern around it, priority, confidence.
REFERENCES = (
    (r"spdx license identifier {name}", 5, 0.99),
    (r"(?:licen[sc]ed|released|distributed|available|published|provided|covered)(?: to you)? under" + _TERMS + r" {name}" + _LICENSE, 4, 0.95),
    (r"(?:subject to|governed by|terms of|conditions of)" + _TERMS + r" {name}" + _LICENSE, 3, 0.9),
    (r"under" + _TERMS + r" {name}" + _LICENSE, 2, 0.85),
    (r"licen[sc]e {name}", 2, 0.8),
    (r"{name}(?: international| unported| generic)? licen[sc]e", 1, 0.75),
)
SENTENCE_CONFIDENCE = 0.97
PHRASE_CONFIDENCE = 0.95


class Rule(NamedTuple):
    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern
    priority: int
    confidence: float


class Detection(NamedTuple):
    """A label found at words start..stop (stop excluded)."""

    start: int
    stop: int
    label: str
    priority: int
    confidence: float


@lru_cache(maxsize=1)
def signature_rules() -> tuple[Rule, ...]:
    """The rules, highest priority first."""
    rule = lambda label, keywords, pattern, priority, confidence: Rule(
        label, tuple(keywords.encode().split(b"|")), re.compile(rb"(?<= )" + pattern.encode() + rb"(?= )"), priority, confidence
    )
    rules = [rule(label, keyword, pattern.replace("~", r"(?:[^ ]+ ){0,160}?"), priority, SENTENCE_CONFIDENCE) for label, priority, keyword, pattern in SENTENCES]
    rules += [rule(label, keywords, form.replace("{name}", f"(?:{name})"), priority, confidence) for form, priority, confidence in REFERENCES for label, keywords, name in LICENSES]
    return tuple(sorted(rules, key=lambda rule: -rule.priority))


@lru_cache(maxsize=1)
def keywords() -> tuple[bytes, ...]:
    """All keywords of the rules."""
    return tuple(sorted({k for rule in signature_rules() for k in rule.keywords}))


def resolve(found: list[Detection]) -> list[Detection]:
    """Detections that are left once better ones have suppressed those within or across them.

    Taken level by level of priority: whatever overlaps a detection kept before goes, then whatever
    lies within another one of its level. Both are looked up among starts in order.
    """
    kept: list[Detection] = []
    for _, level in groupby(sorted(found, key=lambda d: (-d.priority, d.start, -d.stop, d.label)), lambda d: d.priority):
        starts, reach = [k.start for k in kept], list(accumulate((k.stop for k in kept), max))
        last, new = -1, []
        for one in level:
            before = bisect_left(starts, one.stop)
            if (before == 0 or reach[before - 1] <= one.start) and one.stop > last:
                new.append(one)
                last = one.stop
        kept = sorted(kept + new)
    return kept


def word_numbers(words: bytes) -> np.ndarray:
    """The places of the spaces between words: a word behind the n-th space (from 0) has the number n."""
    return np.flatnonzero(np.frombuffer(words, np.uint8) == 32)


def detect(words: bytes, rules: tuple[Rule, ...]) -> list[Detection]:
    """License references in lower-case words that are joined, begun and ended by single spaces."""
    present = {k for k in keywords() if k in words}
    if not present:
        return []
    spaces, found = word_numbers(words), []
    for rule in rules:
        if not present.isdisjoint(rule.keywords):
            spans = np.array([m.span() for m in rule.pattern.finditer(words)]).reshape(-1, 2)
            first, last = np.searchsorted(spaces, spans[:, 0]) - 1, np.searchsorted(spaces, spans[:, 1])
            found += [Detection(a, b, rule.label, rule.priority, rule.confidence) for a, b in zip(first.tolist(), last.tolist())]
    return resolve(found)


def phrase_places(words: bytes, phrases: dict[str, str]) -> list[Detection]:
    """Every place of every phrase, overlapping ones included."""
    spaces, found = word_numbers(words), []
    for phrase, label in phrases.items():
        wanted, at, places = f" {phrase} ".encode(), -1, []
        while (at := words.find(wanted, at + 1)) >= 0:
            places.append(at)
        length = phrase.count(" ") + 1
        found += [Detection(start, start + length, label, 0, PHRASE_CONFIDENCE) for start in np.searchsorted(spaces, places).tolist()]
    return found


_IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_OUTPUT = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"


def _scan(phrases: dict[str, str]) -> Callable:
    # Texts without the longest word of any phrase or keyword need no closer look.
    telling = tuple({max(k.split(), key=len) for k in (*(p.encode() for p in phrases), *keywords())})
    apart = re.compile(rb"[^0-9a-z\x80-\xff]+")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = signature_rules()
        for block in blocks(batches):
            data, offsets = text_bytes(block.column("text"))
            data = _LOWER[data]
            inside = _IN_WORD[data]
            first = inside.copy()
            first[1:] &= ~inside[:-1]
            heads = offsets[:-1][offsets[:-1] < offsets[1:]]
            first[heads] = inside[heads]
            n_words = np.diff(np.searchsorted(np.flatnonzero(first), offsets))
            raw, rows = data.tobytes(), []
            for a, b in zip(offsets[:-1], offsets[1:]):
                text, base, more = raw[a:b], [], []
                if any(t in text for t in telling):
                    words = b" " + apart.sub(b" ", text).strip(b" ") + b" "
                    base, more = phrase_places(words, phrases), detect(words, rules)
                starts, labels = [d.start for d in base], sorted({d.label for d in base})
                doubt = np.prod([1 - d.confidence for d in {d.label: d for d in [*more, *base]}.values()])
                rows.append((len(base), min(starts, default=None), max(starts, default=None), ",".join(labels), ",".join(sorted({*labels, *(d.label for d in more)})), float(1 - doubt)))
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(n_words, pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["id", *(c.split()[0] for c in _OUTPUT.split(", "))])

    return run


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License references of each text, one row per document.

    A-Z are lower-cased; words are runs of digits, letters a-z and characters beyond ASCII.
    `n_base`, `first_word`, `last_word` and `base_labels` are about `phrases` alone: their number
    of places, first and last start (words count from 0, NULL without a place) and labels.
    `labels` has those of the signature rules too. Labels are distinct, sorted and joined by
    commas. `score` is the confidence that the text refers to a license, 0 without a detection.
    NULL counts as the empty text.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(_scan(PHRASES if phrases is None else phrases), f"id {kind}, {_OUTPUT}").withColumnRenamed("id", id_column)
