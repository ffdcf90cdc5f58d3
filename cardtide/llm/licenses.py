"""Licence statements in texts, by likeness to licence templates.

Template and passage are compared by the Dice coefficient of their word pairs.  The
coefficient can only reach the threshold when the sizes are near enough and enough
pairs are shared; a template is compared with a text only where both hold.  Licences
quote each other, so of overlapping passages the one that explains most words counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardtide.llm.words import shingles, split_words, text_slices

DICE = 0.8



def _gnu(name: str, kind: str, version: str, heading: str) -> list[tuple[str, str]]:
    """Notices of a GNU licence, and the heading of its full text."""
    license = f"GNU {kind}General Public License"
    terms = f"is free software: you can redistribute it and/or modify it under the terms of the {license}"
    return [
        (name, f"This work is licensed under the {license}, version {version}."),
        (name, f"This program {terms} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."),
        (name, f"This program {terms} version {version} as published by the Free Software Foundation."),
        (name, f"{license} {heading} Free Software Foundation, Inc."),
    ]


def _creative_commons() -> list[tuple[str, str]]:
    """Notices of the Creative Commons licences with and without a version, and how their full texts begin."""
    kinds = {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }
    out = []
    for short, long in kinds.items():
        for version, scope in (("4.0", " 4.0 International"), ("3.0", " 3.0 Unported"), ("2.5", " 2.5 Generic"), ("2.0", " 2.0 Generic"), ("", "")):
            name = f"CC-{short}-{version}".rstrip("-")
            out.append((name, f"This work is licensed under a Creative Commons {long}{scope} License."))
            out.append((name, f"Licensed under CC {short} {version}".rstrip() + "."))
        full = f"Creative Commons {long} 4.0 International Public License"
        out.append((
            f"CC-{short}-4.0",
            f"{full} By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this {full}",
        ))
    return out


BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)

# Licence name and text: notices and file headers by which works are licensed, short licences in full, and how
# the full texts of long ones begin.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
        "this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    (
        "BSD-3-Clause",
        f"{BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    *_gnu("GPL-2.0", "", "2", "Version 2, June 1991 Copyright (C) 1989, 1991"),
    *_gnu("GPL-3.0", "", "3", "Version 3, 29 June 2007 Copyright (C) 2007"),
    *_gnu("LGPL-2.1", "Lesser ", "2.1", "Version 2.1, February 1999 Copyright (C) 1991, 1999"),
    *_gnu("LGPL-3.0", "Lesser ", "3", "Version 3, 29 June 2007 Copyright (C) 2007"),
    *_gnu("AGPL-3.0", "Affero ", "3", "Version 3, 19 November 2007 Copyright (C) 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    *_creative_commons(),
]


def _pairs(texts: list[str]) -> list[np.ndarray]:
    """Word pairs of each text, as hashes."""
    out = []
    for lo, hi, data, offsets in text_slices(pa.array(texts, pa.large_string())):
        pairs, text = shingles(split_words(data, offsets), 2)
        out += np.split(pairs, np.searchsorted(text, np.arange(1, hi - lo)))
    return out


def best_passage(places: np.ndarray, pairs: np.ndarray, template: dict[int, int], threshold: float) -> tuple[float, int, int]:
    """Greatest Dice coefficient of a passage with a template, and the passage's first and last pair.

    ``places`` are where the template's pairs occur in the text.  The best passage
    begins and ends with one of them; its length is bounded by the template's.
    """
    size = sum(template.values())
    longest = size * (2 - threshold) / threshold
    best = (0.0, 0, 0)
    for i, begin in enumerate(places):
        shared, left = 0, dict(template)
        for place, pair in zip(places[i:], pairs[i:], strict=True):
            length = place - begin + 1
            if length > longest:
                break
            if left[pair] > 0:
                left[pair] -= 1
                shared += 1
                best = max(best, (2 * shared / (length + size), -int(begin), -int(place)))
    return best[0], -best[1], -best[2]


def statements(here: np.ndarray, pairs: np.ndarray, counted: list[tuple], threshold: float) -> list[dict]:
    """Passages like a template that do not overlap, from the places ``here`` of known ``pairs``.

    The passage with the most shared pairs, less those that only it or its template has,
    comes first; the text before and after it is then searched in the same way.
    """
    spans, parts = [], [(here, pairs)]
    while parts:
        here, pairs = parts.pop()
        best = None
        for name, values, template, least in counted:
            if len(here) < least:
                continue
            own = np.isin(pairs, values)
            if own.sum() < least:
                continue
            dice, begin, end = best_passage(here[own], pairs[own].tolist(), template, threshold)
            worth = (end - begin + 1 + sum(template.values())) * (1.5 * dice - 1)
            if dice >= threshold and (best is None or (worth, dice) > best[:2]):
                best = (worth, dice, name, begin, end)
        if best:
            _, dice, name, begin, end = best
            spans.append({"license": name, "dice": dice, "first_word": begin, "last_word": end + 1})
            parts += [(here[side], pairs[side]) for side in (here < begin, here > end)]
    return sorted(spans, key=lambda s: (-s["dice"], s["first_word"] - s["last_word"], s["license"], s["first_word"]))


def _scan(templates: list[tuple[str, str]], threshold: float):
    counted = []
    for (name, _), pairs in zip(templates, _pairs([text for _, text in templates]), strict=True):
        values, counts = np.unique(pairs, return_counts=True)
        # With fewer shared pairs no passage of any length reaches the threshold.
        least = threshold * len(pairs) / (2 - threshold)
        counted.append((name, values, dict(zip(values.tolist(), counts.tolist(), strict=True)), least))
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(values for _, values, _, _ in counted)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = []
            for lo, hi, data, offsets in text_slices(batch.column("text")):
                split = split_words(data, offsets)
                pairs, text = shingles(split, 2)
                first = np.searchsorted(text, np.arange(hi - lo))
                at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                hits = np.flatnonzero(known[at] == pairs) if len(known) else at[:0]
                bounds = np.searchsorted(text[hits], np.arange(hi - lo + 1))
                for row in range(hi - lo):
                    here = hits[bounds[row] : bounds[row + 1]]
                    found.append(statements(here - first[row], pairs[here], counted, threshold))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, FOUND_ARROW)], names=["id", "licenses"])

    return run


FOUND_ARROW = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: list[tuple[str, str]] = TEMPLATES,
    threshold: float = DICE,
) -> DataFrame:
    """One row per document: ``id`` and ``licenses``, the licence statements found, the best first.

    Each has ``license``, ``dice``, and the ``first_word`` and ``last_word`` of the passage.
    Passages do not overlap.  Texts that are null or have no words have none.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = T.ArrayType(T.StructType().add("license", "string").add("dice", "double").add("first_word", "long").add("last_word", "long"))
    return rows.mapInArrow(_scan(templates, threshold), T.StructType([rows.schema["id"], T.StructField("licenses", found)]))


def document_licenses(spark, tables_dir: str) -> DataFrame:
    """Licence statements of every document: doc_id, license (the best match, null if none), dice and licenses."""
    found = find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    best = F.get("licenses", F.lit(0))
    return found.select(F.col("id").alias("doc_id"), best["license"].alias("license"), best["dice"].alias("dice"), "licenses")
