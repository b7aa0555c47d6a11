import random
import re

from strata.llm import license_scan
from strata.llm.license_scan import PHRASES, Detection


def expected(text: str) -> tuple:
    """Places of the fixed phrases, found word by word."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_equal_a_search_word_by_word(documents, odd_rows):
    texts = [
        "Under the MIT license", "under  the\nMIT-license; CC BY-NC and cc by nc by nc", "Apache License, Version 2.0 under the mit licenses", "x" * 300_000 + " under the mit license",
        "cc by nccc by nc", "under the mit licenseé", "CC BY NC CC BY NC",
    ]
    rows = odd_rows + [(50 + i, t, "web") for i, t in enumerate(texts)]
    found = license_scan.scan_licenses(documents(rows)).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((i, *expected(t)) for i, t, _ in rows), key=str)


def test_rules_add_labels(documents):
    cases = {
        "Licensed under the GNU General Public License, version 3": "gpl-3",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "released under CC BY-SA 4.0": "cc-by-sa",
        "This text is about the mit campus and a driving license test": "",
        "Released under the MIT license": "mit",
    }
    found = license_scan.scan_licenses(documents([(i, t, "web") for i, t in enumerate(cases)])).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == list(cases.values())
    assert all((r["score"] > 0.5) == bool(r["labels"]) and 0 <= r["score"] <= 1 for r in found)


def test_better_detections_suppress_those_within_and_across():
    long, inner, across, apart = (Detection(0, 8, "a", 3, 0.9), Detection(2, 5, "b", 2, 0.8), Detection(6, 10, "c", 1, 0.7), Detection(10, 12, "d", 1, 0.7))
    assert license_scan.resolve([apart, across, inner, long]) == [long, apart]


#: The opening words or notices of well-known licenses, as their publishers word them.
NOTICES = {
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": "gpl-2",
    "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License": "lgpl-3",
    "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License": "agpl-3",
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction': "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:": "bsd-2-clause",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.': "apache-2",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    "The code is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": "cc-by-nc-sa",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "Distributed under the Boost Software License, Version 1.0.": "bsl-1",
    "The software is under the BSD license.": "bsd",
    "released under the GPL": "gpl",
    "Copyright 2020. All rights reserved.": "all-rights-reserved",
}


def test_standard_notices_are_found(documents):
    found = license_scan.scan_licenses(documents([(i, text, "web") for i, text in enumerate(NOTICES)])).orderBy("doc_id").collect()
    assert {text: r["labels"] for text, r in zip(NOTICES, found)} == NOTICES


def test_resolution_equals_a_comparison_with_all_kept_detections():
    rng = random.Random(4)
    for _ in range(300):
        found = []
        for _ in range(rng.randrange(25)):
            start = rng.randrange(40)
            found.append(Detection(start, start + rng.randrange(1, 12), rng.choice("ab"), rng.randrange(1, 4), 0.9))
        kept = []
        for one in sorted(found, key=lambda d: (-d.priority, d.start - d.stop, d.start, d.label)):
            within = any(k.start <= one.start and one.stop <= k.stop for k in kept)
            across = any(one.start < k.stop and k.start < one.stop and k.priority > one.priority for k in kept)
            if not within and not across:
                kept.append(one)
        assert license_scan.resolve(found) == sorted(kept)


def test_a_long_text_full_of_names(documents):
    text = "under the MIT license or the GPL license, " * 25_000
    row = license_scan.scan_licenses(documents([(1, text, "web")])).first()
    assert (row["n_words"], row["n_base"], row["last_word"], row["labels"]) == (200_000, 25_000, 199_992, "gpl,mit")
