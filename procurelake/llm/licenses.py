"""Licence texts and notices inside documents.

Each document is read through overlapping windows. MinHash values of a window retrieve the
templates it may hold; the share of a template's shingles found around the window decides.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.words import MinHash, WordHashes, shingles

CONTAINMENT = 0.8
# Least probability that a window holding CONTAINMENT of a template retrieves it. It is an
# average over templates: one whose MinHash values happen to be high is missed more often.
RETRIEVAL = 0.99999
_SEGMENT = 1 << 15
_FILTER_SLOTS = 1 << 18

_DISCLAIMER = (
    'The software is provided "as is", without warranty of any kind, express or implied, including but not limited to '
    "the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the "
    "authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, "
    "tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in the software."
)
# Wording of public licences: the grants of short licences and the notices of longer ones.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software. " + _DISCLAIMER,
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
}


def bands_for(level: int, containment: float, retrieval: float) -> int:
    """Bands of one MinHash value that retrieve a held template with probability ``retrieval``.

    Templates of size class ``level`` have up to ``2 ** level`` shingles, and over half of that;
    they are looked for in windows of twice ``2 ** level`` shingles.
    """
    size = 1 << level
    held = [(n, math.ceil(containment * n)) for n in range(size // 2 + 1, size + 1)]
    least = min(common / (2 * size + n - common) for n, common in held)
    return math.ceil(math.log(1 - retrieval) / math.log(1 - least))


class TemplateIndex:
    """Templates by size class and MinHash value."""

    def __init__(self, templates: Mapping[str, Sequence[str]], containment: float, retrieval: float) -> None:
        self.containment = containment
        self.names: list[str] = []
        self.sets: list[np.ndarray] = []
        hashes = WordHashes()
        for name, texts in templates.items():
            for text in texts:
                found = np.unique(shingles(hashes.of(text.encode())))
                if len(found):
                    self.names.append(name)
                    self.sets.append(found)
        levels = [(len(found) - 1).bit_length() for found in self.sets]
        self.bands = {level: bands_for(level, containment, retrieval) for level in sorted(set(levels))}
        self.minhash = MinHash(max(self.bands.values(), default=1), seed=5)
        self.by_value: dict[int, dict[tuple[int, int], list[int]]] = {level: {} for level in self.bands}
        # Most values belong to no template; a table of bits tells so without a search.
        self.known = {level: np.zeros(_FILTER_SLOTS, bool) for level in self.bands}
        for number, (level, found) in enumerate(zip(levels, self.sets, strict=True)):
            values = self.minhash.of(found)[: self.bands[level]]
            self.known[level][self._slots(values[:, None])] = True
            for band, value in enumerate(values.tolist()):
                self.by_value[level].setdefault((band, value), []).append(number)

    @staticmethod
    def _slots(values: np.ndarray) -> np.ndarray:
        """The filter slot of each value, whose row is its band."""
        return (values + np.arange(len(values), dtype=np.uint32)[:, None] * np.uint32(40503)) & np.uint32(_FILTER_SLOTS - 1)

    def search(self, found: np.ndarray) -> dict[str, tuple[float, int]]:
        """Per licence in a text's shingles the containment and first shingle of its best passage.

        Where passages of several licences overlap, as those of two versions do, the template
        held best counts, and of these the longest."""
        places: set[tuple[int, int, int]] = set()
        top = max(self.bands, default=-1)
        for start in range(0, len(found), _SEGMENT):
            part = found[start : start + _SEGMENT + (2 << max(top, 0))]
            lows, size = self.minhash.permuted(part), 1
            for level in range(top + 1):
                if level:  # the least value per block of twice the size
                    if lows.shape[1] % 2:
                        lows = np.concatenate([lows, lows[:, -1:]], axis=1)
                    lows, size = np.minimum(lows[:, ::2], lows[:, 1::2]), size * 2
                if level not in self.bands:
                    continue
                blocks = lows[: self.bands[level]]
                windows = np.minimum(blocks[:, :-1], blocks[:, 1:]) if blocks.shape[1] > 1 else blocks
                band, window = np.nonzero(self.known[level][self._slots(windows)])
                likely = {
                    (at, template)
                    for key, value, at in zip(band.tolist(), windows[band, window].tolist(), window.tolist(), strict=True)
                    for template in self.by_value[level].get((key, value), ())
                }
                for at, template in likely:
                    first = max(0, at * size - size // 2)
                    places.add((template, start + first, min(start + (at + 2) * size + size // 2, start + len(part))))
        return self._passages(found, places)

    def _passages(self, found: np.ndarray, places: set[tuple[int, int, int]]) -> dict[str, tuple[float, int]]:
        """The licences held at ``places`` (template, first and last shingle), best passages first.

        Each shingle belongs to one passage. A place is looked at again after its best passage
        is taken, so licences that stand close together, or repeat, are all seen."""
        free = np.ones(len(found), bool)

        def best_at(template: int, first: int, last: int) -> tuple | None:
            wanted, near = self.sets[template], found[first:last]
            hits = np.isin(near, wanted) & free[first:last]
            held = len(np.unique(near[hits])) / len(wanted)
            if held < self.containment:
                return None
            # The stretch of the template's length with most of its shingles, without loose ends.
            size = min(len(wanted), len(near))
            sums = np.concatenate([[0], np.cumsum(hits)])
            inside = sums[size:] - sums[:-size]
            at = int(np.argmax(inside))
            score = np.concatenate([[0], np.cumsum(np.where(hits[at : at + size], 1, -1))])
            end = int(np.argmax(score - np.minimum.accumulate(score)))
            begin = end - int(np.argmin(score[end::-1]))
            share = int(inside[at]) / len(wanted)
            return -share, -held, -len(wanted), first + at + begin, first + at + end, (template, first, last)

        queue = [match for place in places if (match := best_at(*place))]
        heapq.heapify(queue)
        best: dict[str, tuple[float, int]] = {}
        while queue:
            match = heapq.heappop(queue)
            _, held, _, begin, end, place = match
            now = best_at(*place)
            if now == match:
                best.setdefault(self.names[place[0]], (-held, begin))
                free[begin:end] = False
                now = best_at(*place)
            if now:
                heapq.heappush(queue, now)
        return best


def find_licenses(
    docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, containment: float = CONTAINMENT,
    retrieval: float = RETRIEVAL, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Which licences the texts of ``docs`` state, one row per text and licence.

    A licence is found where at least ``containment`` of the five-word shingles of one of its
    templates stand together. Returns ``doc_id``, ``license``, ``containment`` and ``word`` (the
    number of the first word of the passage, from 0). A template of fewer than five
    words is one shingle and only found as a whole text. Null and empty texts state none.
    Rows that repeat a document repeat its licences. Other columns are ignored.
    """
    index = TemplateIndex(templates, containment, retrieval)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = [
                (doc_id, name, held, at)
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                for name, (held, at) in sorted(index.search(shingles(hashes.of(text))).items())
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "containment", "word"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInPandas(search, "doc_id long, license string, containment double, word long")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in the whole ``documents`` table under ``root``."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
