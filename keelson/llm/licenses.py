"""Find license notices in texts.

A notice may stand anywhere in a text and may differ from its template in some words. For each
template, windows a little longer than it slide over the text. Windows that share a MinHash band with the
template retrieve it; there are as many bands as it takes to find a notice that is just similar enough with
the probability ``guarantee``. The share of the template's shingles that the window really contains
then decides, also between related licenses at one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from math import ceil, log
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from keelson.llm.shingles import ODD, SHIFT


def _gnu(work: str, name: str, version: str) -> str:
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms of "
            f"the GNU {name} as published by the Free Software Foundation, either version {version} of "
            "the License, or (at your option) any later version.")


GNU = (("GPL-2.0", "program", "General Public License", "2"),
       ("GPL-3.0", "program", "General Public License", "3"),
       ("LGPL-2.0", "library", "Library General Public License", "2"),
       ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
       ("LGPL-3.0", "program", "Lesser General Public License", "3"),
       ("AGPL-3.0", "program", "Affero General Public License", "3"))
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                    ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
BSD = ("Redistribution and use in source and binary forms, with or without modification, are "
       "permitted provided that the following conditions are met")
BSD_2 = (f"{BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of "
         "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
         "above copyright notice, this list of conditions and the following disclaimer in the "
         "documentation and/or other materials provided with the distribution.")
#: License notices as they are written into files and pages, by SPDX identifier or plain name.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed "
                   "under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied."),
    *((spdx, f"licensed under the GNU {name}, version {version}.") for spdx, _, name, version in GNU),
    *((spdx, _gnu(work, name, version)) for spdx, work, name, version in GNU),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License version 2 as published by the Free Software Foundation."),
    ("BSD", BSD),
    ("BSD-2-Clause", BSD_2),
    ("BSD-3-Clause", f"{BSD_2} 3. Neither the name of the copyright holder nor the names of its "
                     "contributors may be used to endorse or promote products derived from this "
                     "software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
                "\"License\"); you may not use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely, subject to the following "
             "restrictions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related "
                "and neighboring rights to this software to the public domain worldwide."),
    *((f"CC-{short}-{version}", text) for short, name in CREATIVE_COMMONS
      for version, area in (("3.0", "Unported"), ("4.0", "International"))
      for text in (f"Licensed under CC {short} {version}.",
                   f"This work is licensed under a Creative Commons {name} {version} {area} License.")),
    ("all rights reserved", "All rights reserved."),
)
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() and c < 128 or c > 127 else 32
                for c in range(256))
ROWS = 2
FACTOR = np.uint32(0x9E3779B1)
#: Windows that are looked at together, and words of texts that are read together.
BLOCK, TOGETHER = 1 << 14, 1 << 18


class Template(NamedTuple):
    """A notice with its distinct shingles, the windows that look for it and its band keys."""
    name: str
    width: int
    step: int
    window: int
    shingles: np.ndarray
    bands: np.ndarray


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of ``text``: runs of letters and digits, without case for A-Z."""
    words = text.encode().translate(LETTERS).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingled(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, in order."""
    n = len(words) - width + 1
    if n < 1:
        return words[:0]
    found = words[:n]
    for k in range(1, width):
        found = (found ^ (found >> SHIFT)) * ODD + words[k:n + k]
    return found ^ (found >> SHIFT)


@lru_cache(maxsize=64)
def factors(count: int) -> np.ndarray:
    return np.array([[xxh3_64_intdigest(bytes([k, 7])) | 1] for k in range(count)], np.uint64)


def reordered(shingles: np.ndarray, count: int) -> np.ndarray:
    """``count`` rows of 32-bit hashes of the shingles, each in an order of its own."""
    return (shingles * factors(count) >> np.uint64(32)).astype(np.uint32)


def band_keys(least: np.ndarray) -> np.ndarray:
    return least[::ROWS] * FACTOR + least[1::ROWS]


@lru_cache(maxsize=4)
def prepare(notices: tuple[tuple[str, str], ...], width: int, contained: float,
            guarantee: float) -> list[Template]:
    """Windows and bands for each notice, in order of shingle width, step and window.

    A window holds any place of the notice whole. If the notice has n shingles of which k must be
    there, its Jaccard similarity to the window is at least k / (window + n - k), and one band of
    ``ROWS`` rows misses it with probability 1 - similarity ** ROWS.
    """
    out = []
    for name, text in notices:
        words = word_hashes(text)
        shingles = np.unique(shingled(words, own := min(width, len(words))))
        n = len(shingles)
        needed, step = ceil(contained * n), 1 << max(1, n // 5).bit_length() - 1
        window = ceil((len(words) - own + step) / step) * step
        alike = needed / (window + n - needed)
        count = 1 if alike == 1 else ceil(log(1 - guarantee) / log(1 - alike ** ROWS))
        bands = band_keys(reordered(shingles, count * ROWS).min(axis=1))
        out.append(Template(name, own, step, window, shingles, bands))
    return sorted(out, key=attrgetter("width", "step", "window"))


def retrieve(shingles: np.ndarray, templates: list[Template]) -> Iterator[tuple[Template, int]]:
    """Each of ``templates``, of one width, with the starts of the windows that share a band with it.

    The least hashes of 2, 4, 8 ... neighbours are found once for all templates.
    """
    rows = ROWS * max(len(t.bands) for t in templates)
    reach, top = max(t.window for t in templates), max(t.step for t in templates)
    for start in range(0, len(shingles), BLOCK):
        block = shingles[start:start + BLOCK + reach]
        size, step = min(len(block), BLOCK), 1
        level = np.full((rows, (ceil((size + reach) / top) + 1) * top), ~np.uint32(0))
        level[:, :len(block)] = reordered(block, rows)
        for wanted, alike in groupby(templates, attrgetter("step")):
            while step < wanted:
                level, step = np.minimum(level[:, ::2], level[:, 1::2]), 2 * step
            alike = list(alike)
            used = level[:ROWS * max(len(t.bands) for t in alike)]
            least, parts = used[:, :ceil(size / step)].copy(), 1
            for window, members in groupby(alike, attrgetter("window")):
                for parts in range(parts, window // step):
                    np.minimum(least, used[:, parts:parts + least.shape[1]], out=least)
                parts = window // step
                keys = band_keys(least)
                for t in members:
                    hit = (keys[:len(t.bands)] == t.bands[:, None]).any(axis=0)
                    for at in np.flatnonzero(hit).tolist():
                        yield t, start + at * step


def decide(places: list[tuple], n_words: int) -> dict[str, float]:
    """The notices of a text by name, with the largest share of shingles found.

    Of different licenses at one place, the one with most shingles there counts.
    """
    found: dict[str, float] = {}
    names = {name: k for k, name in enumerate(sorted({p[2] for p in places}), 1)}
    taken = np.zeros(n_words, np.int32)
    for _, share, name, start, end in sorted(places):
        part = taken[start:end]
        if 2 * np.count_nonzero((part > 0) & (part != names[name])) <= end - start:
            part[part == 0] = names[name]
            found[name] = max(found.get(name, 0), -share)
    return found


def _in_texts(texts: list[np.ndarray], templates: list[Template], contained: float) -> Iterator[dict[str, float]]:
    """The notices in each of ``texts`` (word hashes). The texts are read as one; no notice goes over an end."""
    ends = np.cumsum([0, *map(len, texts)])
    words, places = np.concatenate(texts), {}
    for width, members in groupby(templates, attrgetter("width")):
        shingles = shingled(words, width)
        for t, at in retrieve(shingles, list(members)):
            k = int(np.searchsorted(ends, at, "right")) - 1
            while k < len(texts) and ends[k] < at + t.window:
                first = max(at, int(ends[k]))
                here = shingles[first:max(first, min(at + t.window, int(ends[k + 1]) - width + 1))]
                there = np.isin(t.shingles, here)
                if there.mean() >= contained:
                    inside = first - int(ends[k]) + np.flatnonzero(np.isin(here, t.shingles))
                    places.setdefault(k, []).append((-int(there.sum()), -float(there.mean()), t.name,
                                                     int(inside[0]), int(inside[-1]) + width))
                k += 1
    for k, text in enumerate(texts):
        yield decide(places[k], len(text)) if k in places else {}


def find_notices(texts: Iterable[str | None], templates: list[Template],
                 contained: float) -> Iterator[dict[str, float]]:
    """For each text the names of its notices, with the largest share of shingles found."""
    held, size = [], 0
    for text in texts:
        held.append(word_hashes(text or ""))
        size += len(held[-1])
        if size >= TOGETHER:
            yield from _in_texts(held, templates, contained)
            held, size = [], 0
    if held:
        yield from _in_texts(held, templates, contained)


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, width: int = 5,
                  contained: float = 0.8, guarantee: float = 0.999) -> DataFrame:
    """License notices in ``docs`` (``doc_id``, ``text``): one row for each document and license.

    Returns ``doc_id``, ``license`` and ``containment``, the share of the notice's ``width``-word
    shingles found together, at least ``contained``. Shorter notices are one shingle. Null and empty
    texts, and those without a notice, give no row. Repeated rows give their rows as often as they
    come. Extra columns are ignored; an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        templates = prepare(notices, width, contained, guarantee)
        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            rows = [(at, name, share) for at, found in enumerate(find_notices(texts, templates, contained))
                    for name, share in sorted(found.items())]
            at, names, shares = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(names, pa.string()),
                 pa.array(shares, pa.float64())], names=["doc_id", "license", "containment"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, license string, containment double")
