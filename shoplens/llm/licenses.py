"""Find license notices in documents, also where their wording differs a little.

Templates are indexed by winnowed fingerprints: of each few neighbouring word n-grams the
one with the smallest hash.  Shared fingerprints pick the templates and places to look at,
and a banded alignment around them tells which part of the template is there, and where.  The words that tell licenses apart must all match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.packs import cut
from shoplens.llm.tokens import Words, windows, word_hashes

GRAM = 3
WINDOW = 2  # n-grams of which the smallest hash counts: any four equal words share a fingerprint
BAND = 4  # words that may be missing or added
LEAST_COVER = 0.75

#: Names of licenses as notices give them, by SPDX identifier.
NAMES = (
    *((f"{short}-{version}", f"GNU {kind}General Public License, version {version.removesuffix('.0')}")
      for short, kind, versions in (("GPL", "", ("1.0", "2.0", "3.0")), ("LGPL", "Library ", ("2.0",)), ("LGPL", "Lesser ", ("2.1", "3.0")),
                                    ("AGPL", "Affero ", ("3.0",))) for version in versions),
    *((f"CC-{short}-{version}", f"Creative Commons {kind} {version}{' International' if version == '4.0' else ''}")
      for short, kind in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")) for version in ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("Apache-1.1", "Apache License, Version 1.1"), ("Apache-2.0", "Apache License, Version 2.0"), ("MIT", "MIT"),
    ("MPL-1.1", "Mozilla Public License, version 1.1"), ("MPL-2.0", "Mozilla Public License, version 2.0"), ("ISC", "ISC"),
    ("EPL-1.0", "Eclipse Public License 1.0"), ("EPL-2.0", "Eclipse Public License 2.0"), ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"), ("CC0-1.0", "CC0 1.0 Universal"), ("Zlib", "zlib"),
    ("Artistic-2.0", "Artistic License 2.0"), ("Unlicense", "Unlicense"),
)
#: Words that tell licenses apart, each with other spellings of it.
TELLING = (
    "1 v1", "2 v2", "3 v3", "4 v4", "5", "nc noncommercial commercial", "sa sharealike alike", "nd noderivatives noderivs derivatives derivs",
    "lesser", "affero", "gnu", "gpl", "lgpl", "agpl", "apache", "mit", "mozilla mpl", "isc", "eclipse epl", "boost bsl", "bsd", "cc0", "zlib",
    "artistic", "unlicense",
)

#: First sentence of the BSD licenses, and their clauses.
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission.")

#: Wording of common notices, by SPDX identifier; a license may have several.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause OR BSD-3-Clause", _BSD[0]),  # all that some notices quote, and both begin with it
    *((license, " ".join([_BSD[0], *(mark.format(n) + clause for n, clause in enumerate(_BSD[1:last], 1))]))
      for license, last in (("BSD-2-Clause", 3), ("BSD-3-Clause", 4)) for mark in ("", "{}. ")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
             "damages arising from the use of this software."),
    *((license, f"This program and the accompanying materials are made available under the terms of the {name}")
      for license, name in NAMES if license.startswith("EPL")),
    *((license, f"This program is free software: you can redistribute it and/or modify it under the terms of the {name.split(',')[0]} as published by "
                f"the Free Software Foundation, either {name.split(', ')[1]} of the License, or (at your option) any later version.")
      for license, name in NAMES if "GNU" in name),
    *((license, f"This work is licensed under a {name} License.") for license, name in NAMES if "Commons" in name),
    *((license, f"This work is licensed under the {name}.") for license, name in NAMES if "GNU" in name),
    *((license, f"Licensed under the {name}{'' if 'License' in name else ' License'}.") for license, name in NAMES),
    *((license, f"{name} License") for license, name in NAMES if "Commons" in name),
    *((license, f"Licensed under {license.replace('-', ' ')}.") for license, _ in NAMES),
    *((license, f"SPDX-License-Identifier: {license}") for license, _ in NAMES),
)

_FOUND = "doc_id long, license string, first int, end int, n_matched int, cover double"


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes of word n-grams, and where they start; a window never reaches over two texts."""
    hashes, starts = windows(words, GRAM)
    if len(hashes) < WINDOW:
        return hashes, starts
    text, chosen = words.text[starts], np.zeros(len(hashes), bool)
    views = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    whole = text[:len(views)] == text[WINDOW - 1:]
    chosen[(np.arange(len(views)) + views.argmin(axis=1))[whole]] = True
    chosen |= np.bincount(text)[text] < WINDOW  # a text with fewer n-grams keeps them all
    return hashes[chosen], starts[chosen]


def telling_words() -> dict[int, int]:
    """Hash of every spelling of a telling word, and the number of the word."""
    words = word_hashes(pa.array(TELLING, pa.string()), lower=True, plain=True)
    return dict(zip(words.hashes.tolist(), words.text.tolist(), strict=True))


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Best local alignment near one diagonal: equal words, and the first word and end of the place.

    ``shift`` is the place in ``words`` of the template's start.  An equal word scores 1; one
    exchanged, missing or added costs a half.
    """
    best, above = (0.0, 0, 0, 0), {}
    for i, word in enumerate(template.tolist()):
        row: dict[int, tuple[float, int, int]] = {}
        for j in range(max(0, i + shift - band), min(len(words), i + shift + band + 1)):
            score, same, first = above.get(j - 1, (0.0, 0, j))
            equal = int(words[j]) == word
            score, same = (score + 1, same + 1) if equal else (score - 0.5, same)
            for other in (above.get(j), row.get(j - 1)):
                if other and other[0] - 0.5 > score:
                    score, same, first = other[0] - 0.5, other[1], other[2]
            if score > 0:
                row[j] = score, same, first
                if score > best[0]:
                    best = score, same, first, j + 1
        above = row
    return best[1], best[2], best[3]


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least_cover: float = LEAST_COVER) -> DataFrame:
    """Places in documents that hold ``least_cover`` of a template's words, in order.

    Returns doc_id, license, first and end (words of the text), n_matched and cover.  Words
    are compared without case (A-Z) and ASCII punctuation.  The place must have the template's
    telling words, such as versions, and no others.  Of places that overlap the one with most
    equal words counts, less half of those missing or added, then the first template.  Null, empty and other texts
    without a notice have no row.
    """
    names = [name for name, _ in templates]
    known = word_hashes(pa.array([text for _, text in templates], pa.string()), lower=True, plain=True)

    def found(batches):
        hashes, starts = fingerprints(known)
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        owner, telling = known.text, telling_words()
        told = lambda part: [telling[word] for word in part.tolist() if word in telling]
        needed = [told(known.hashes[begin:end]) for begin, end in zip(known.begins, known.ends, strict=True)]
        for table in cut(batches, "text"):
            words, ids, out = word_hashes(table["text"], lower=True, plain=True), table["doc_id"].to_pylist(), []
            seen, places = fingerprints(words)
            low, high = np.searchsorted(hashes, seen, "left"), np.searchsorted(hashes, seen, "right")
            tries = {(int(np.searchsorted(words.ends, place, "right")), int(owner[starts[at]]), int(place - starts[at] + known.begins[owner[starts[at]]]))
                     for hit in np.flatnonzero(high > low) for place in (places[hit],) for at in range(low[hit], high[hit])}
            results = []
            for text, template, place in sorted(tries):
                begin, end = int(words.begins[text]), int(words.ends[text])
                wanted = known.hashes[known.begins[template]:known.ends[template]]
                around = max(begin, place - BAND)
                nearby = words.hashes[around:min(end, place + len(wanted) + BAND)]
                if not set(needed[template]) <= set(told(nearby)):
                    continue
                same, first, last = align(wanted, nearby, place - around)
                if same >= least_cover * len(wanted) and told(nearby[first:last]) == needed[template]:
                    wrong = len(wanted) + last - first - 2 * same
                    results.append((text, wrong / 2 - same, template, same, around - begin + first, around - begin + last, same / len(wanted)))
            taken: dict[int, list[tuple[int, int]]] = {}
            for text, _, template, same, first, last, cover in sorted(results):
                if all(last <= a or first >= b for a, b in taken.get(text, ())):
                    taken.setdefault(text, []).append((first, last))
                    out.append((ids[text], names[template], first, last, same, cover))
            columns = list(zip(*out, strict=True)) or [[]] * 6
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "license", "first", "end", "n_matched", "cover"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(found, _FOUND)
