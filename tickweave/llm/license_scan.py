"""Licence notices inside documents.

Templates are cut into runs of three words, and the smallest hash of every two
neighbouring runs is kept as a fingerprint (winnowing). An inverted index of these
picks template and place; a banded alignment of the words there then says how
much of the template is present, and where.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickweave.llm.tables import read_table, texts
from tickweave.llm.text_arrays import WHITE, Words, shingle_hashes, span_hashes, text_slices, words

# Notices by which documents state their terms.
TEMPLATES = {
    "agpl-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-4.0": "Licensed under CC BY 4.0.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-nc-nd-4.0": "Licensed under CC BY-NC-ND 4.0.",
    "cc-by-nc-sa-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "cc-by-nd-4.0": "Licensed under CC BY-ND 4.0.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "gpl-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "lgpl-header": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "mit": "Released under the MIT License.",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# Words that tell licences of the same wording apart, beside the numbers of their versions.
TELLING = ("affero", "lesser", "nc", "nd", "not", "sa")
RUN, BAND = 3, 4
_PARTED = WHITE.copy()
_PARTED[[c for c in range(33, 127) if not chr(c).isalnum()]] = True


def _read(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    found = words(data, offsets, _PARTED)
    hashes = span_hashes(data, found.start, found.end)
    return found, hashes, *shingle_hashes(hashes, found.first, RUN)


def _word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _read(data, np.array([0, len(data)]))[1]


class Templates:
    """Word hashes of the templates and the inverted index of their fingerprints."""

    def __init__(self, templates: Mapping[str, str]):
        self.names, self.words, self.index = [], [], defaultdict(list)
        for name, text in sorted(templates.items()):
            data = np.frombuffer(text.encode(), np.uint8)
            _, hashes, runs, _ = _read(data, np.array([0, len(data)]))
            if len(hashes) < RUN:
                raise ValueError(f"template {name} has fewer than {RUN} words")
            for at in {i + int(np.argmin(runs[i : i + 2])) for i in range(max(1, len(runs) - 1))}:
                self.index[int(runs[at])].append((len(self.names), at))
            self.names.append(name)
            self.words.append(hashes)
        self.known = np.array(sorted(self.index), np.uint64)
        self.telling = _word_hashes(" ".join([*TELLING, *map(str, range(10))]))
        self.told = [set(w[np.isin(w, self.telling)].tolist()) for w in self.words]
        self.denial = _word_hashes("not")[0]

    def named(self, template: int, text: np.ndarray, first: int, last: int) -> bool:
        """Whether words ``first`` to ``last`` hold the template's telling words and no others, and no "not" stands before them."""
        own = text[first : last + 1]
        denied = first > 0 and text[first - 1] == self.denial
        return not denied and set(own[np.isin(own, self.telling)].tolist()) == self.told[template]

    def places(self, runs: np.ndarray) -> dict[int, list[int]]:
        """Per template, where it would start in a text, candidates within the band taken together."""
        slot = np.minimum(np.searchsorted(self.known, runs), len(self.known) - 1)
        found = defaultdict(set)
        for at in np.flatnonzero(self.known[slot] == runs).tolist():
            for template, place in self.index[int(runs[at])]:
                found[template].add(at - place)
        merged = {}
        for template, starts in found.items():
            merged[template] = []
            for start in sorted(starts):
                if not merged[template] or start - merged[template][-1] > BAND:
                    merged[template].append(start)
        return merged


def align(template: np.ndarray, text: np.ndarray, start: int) -> tuple[int, int, int]:
    """The most template words that occur in order near ``start``, and the first and last of them in the text.

    Word i of the template may only match text words within ``2 * BAND`` of
    ``start + i``, so the work follows the template's length.
    """
    best: dict[int, tuple[int, int, int]] = {}  # last text word used -> matches, first word, minus the last word; more is better
    for i, word in enumerate(template):
        low = max(0, start + i - 2 * BAND)
        for at in reversed(low + np.flatnonzero(text[low : max(low, start + i + 2 * BAND + 1)] == word)):
            n, first, _ = max((v for k, v in best.items() if k < at), default=(0, int(at), 0))
            best[int(at)] = max(best.get(int(at), (0, 0, 0)), (n + 1, first, -int(at)))
        best = {k: v for k, v in best.items() if k >= low - 2 * BAND}
    n, first, last = max(best.values(), default=(0, 0, 0))
    return n, first, -last


def license_notices(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, coverage: float = 0.8) -> DataFrame:
    """Find ``templates`` (name to text, at least three words each) in documents.

    Returns a row per notice: ``doc_id``, ``license``, ``coverage`` (share of the
    template's words present in order), and ``start`` and ``end`` in bytes of the
    UTF-8 text. Punctuation and the case of A-Z don't matter. Words that tell licences
    apart (version digits, "Lesser", "NC", "not" and the like) must be those of the
    template, so a version without a template is not reported under another's name. Where notices
    overlap, the one with the most matched words is reported, then the one
    covered best, then the first by name.

    Null and empty texts hold no notice. Repeated rows give repeated results, and
    a row without an id gives rows with a null ``doc_id``. An empty table gives an
    empty result.
    """
    known = Templates(templates)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            spans, hashes, runs, first_run = _read(part.data, part.offsets)
            rows = []
            for i, doc_id in enumerate(part.rows.column("doc_id").to_pylist()):
                base, own = spans.first[i], hashes[spans.first[i] : spans.first[i + 1]]
                notices = []
                for template, starts in known.places(runs[first_run[i] : first_run[i + 1]]).items():
                    for start in starts:
                        n, first, last = align(known.words[template], own, start)
                        share = n / len(known.words[template])
                        if share >= coverage and known.named(template, own, first, last):
                            notices.append((-n, -share, known.names[template], first, last))
                taken: list[tuple[int, int]] = []
                for _, share, name, first, last in sorted(notices):
                    if all(last < a or first > b for a, b in taken):
                        taken.append((first, last))
                        rows.append((doc_id, name, -share, spans.start[base + first] - part.offsets[i], spans.end[base + last] - part.offsets[i]))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            names = ("doc_id", "license", "coverage", "start", "end")
            yield pa.record_batch({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})

    return texts(docs).mapInArrow(scan, "doc_id long, license string, coverage double, start long, end long")


def licenses_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents of a table folder."""
    return license_notices(read_table(spark, tables_dir, "documents"))
