"""Near duplicates, shared passages, benchmark passages and licences against brute force and planted rows."""

from __future__ import annotations

import random
import re

import numpy as np

from tickweave.llm import decontamination
from tickweave.llm.chunk_dedup import chunk_ends, repeated_passages, without_passages
from tickweave.llm.decontamination import benchmark_passages
from tickweave.llm.license_scan import license_notices
from tickweave.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, component string, bucket string, start string"  # names that clash with inner ones
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _table(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)


def _prose(rng, n):
    """Invented words, so texts have nothing in common by chance."""
    return ["".join(rng.choices("abcdeilmnorstuäé", k=rng.randint(2, 9))) for _ in range(n)]


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _components(rows, above, below):
    sets, root = {i: _shingles(t) for i, t in rows if i is not None}, {}
    for i in sorted(sets):
        root[i] = i
        for j in [j for j in root if j != i]:
            same = len(sets[i] & sets[j])
            if sets[i] and below * same >= above * len(sets[i] | sets[j]):
                old, new = sorted((root[i], root[j]))[::-1]
                root = {k: new if r == old else r for k, r in root.items()}
    return {(i, len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, "  \n"), (4, "a b c"), (5, "A  B c"), (6, "a b c d"), (7, "x y z v w"), (8, "long " * 50_000)]
    for base in range(12):
        text = _prose(rng, rng.choice([8, 30, 80, 400]))
        for copy in range(rng.randint(1, 12)):
            edited = list(text)
            for _ in range(rng.randint(0, max(1, len(text) // 40))):
                edited[rng.randrange(len(edited))] = "".join(_prose(rng, 1))
            rows.append((1000 - 20 * base + copy, " ".join(edited)))
    rows += [rows[-1], rows[3]]
    for ratio in ((80, 100), (85, 100)):
        got = near_duplicates(_table(spark, rows), ratio).collect()
        assert len(got) == len(rows)
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == _components(rows, *ratio)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_duplicates(_table(spark, [])).collect() == []
    odd = near_duplicates(_table(spark, [(None, "a b c"), (None, None), (4, "a b c")])).collect()
    assert {(r.doc_id, r.component_id) for r in odd} == {(4, 4), (None, 4), (None, None)}


def test_near_copies_in_a_large_family_match_brute_force(spark):
    """Texts on one template, too far from each other to be linked, with near copies among them."""
    rng = random.Random(11)
    template, rows = _prose(rng, 104), []
    for i in range(600):
        text = list(template)
        for at in rng.sample(range(0, 100, 4), 2):
            text[at : at + 3] = _prose(rng, 3)
        copy = list(text)
        for at in rng.sample(range(104), 2):
            copy[at : at + 1] = _prose(rng, 1)
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(copy))]
    got = near_duplicates(_table(spark, rows)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == _components(rows, 80, 100)


def test_chunks_cover_texts_and_resist_shifts():
    rng = random.Random(6)
    text = " ".join(_prose(rng, 2000)).encode()
    ends = {shift: chunk_ends(np.frombuffer(b"x" * shift + text, np.uint8)) for shift in (0, 1, 7, 50)}
    for shift, own in ends.items():
        assert own == sorted(set(own)) and own[-1] == len(text) + shift
        for a, b in zip([0, *own], own):
            (b"x" * shift + text)[a:b].decode()  # never inside a character
        assert len({e - shift for e in own} & set(ends[0])) > 0.95 * len(ends[0])
    assert chunk_ends(np.zeros(0, np.uint8)) == []
    assert max(np.diff([0, *chunk_ends(np.full(5000, 97, np.uint8))])) <= 256


def test_shared_passages_are_found_and_cut(spark):
    rng = random.Random(7)
    shared = " ".join(_prose(rng, 60))
    own = {i: " ".join(_prose(rng, 80)) for i in range(1, 9)}
    rows = [(i, f"{t} {shared} {t[::-1]}" if i in (3, 5, 8) else t) for i, t in own.items()] + [(9, None), (10, ""), (None, shared)]
    rows.append(rows[2])
    found = repeated_passages(_table(spark, rows))
    got = found.collect()
    assert {r.doc_id for r in got} == {5, 8} and {r.first_doc_id for r in got} == {3}
    for r in got:
        piece = dict(rows)[r.doc_id].encode()[r.start : r.end]
        assert len(piece) >= 100 and piece in dict(rows)[3].encode()
    left = {r.doc_id: r.text for r in without_passages(_table(spark, rows), found).collect()}
    assert left[3] == dict(rows)[3] and shared not in left[5] and own[5][:300] in left[5]
    assert repeated_passages(_table(spark, [])).collect() == []


def test_every_shared_passage_of_260_bytes_is_found(spark):
    rng = random.Random(12)
    rows = []
    for i in range(3000):
        shared = " ".join(_prose(rng, rng.randint(51, 60)))
        while len(shared.encode()) < 260:
            shared += " " + _prose(rng, 1)[0]
        rows += [(k, " ".join([*_prose(rng, 20), text, *_prose(rng, 20)])) for k, text in ((i, shared), (10_000 + i, shared.upper() if i % 2 and shared.isascii() else shared))]
    found = {(r.doc_id, r.first_doc_id) for r in repeated_passages(_table(spark, rows)).collect()}
    assert found == {(10_000 + i, i) for i in range(3000)}


def test_benchmark_passages_match_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    items = [(i, " ".join(_prose(rng, rng.randint(6, 60)))) for i in range(40)] + [(90, None), (None, "a b c d e f"), (91, "too short")]
    rows = [(200, None), (201, ""), (202, "too short"), (None, items[0][1])]
    for i in range(120):
        words = _prose(rng, 100)
        if i % 3:
            passage = items[i % 40][1].split()
            for _ in range(rng.randint(0, 3)):
                passage[rng.randrange(len(passage))] = "changed"
            words[50:50] = [w.upper() for w in passage] if i % 2 else passage
        rows.append((i, " ".join(words)))
    expected = set()
    for i, text in rows:
        words = (text or "").lower().split()
        for item, passage in items[:40]:
            goal = [tuple(passage.split()[k : k + 5]) for k in range(len(passage.split()) - 4)]
            own = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
            windows = (own[s : s + len(goal)] for s in range(max(1, len(own) - len(goal) + 1)))
            if any(len(set(w) & set(goal)) >= 0.8 * len(set(w) | set(goal)) for w in windows):
                expected.add((i, item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_passages(_table(spark, rows), benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected and len(expected) > 20
    assert benchmark_passages(_table(spark, []), benchmark).collect() == []
    assert benchmark_passages(_table(spark, rows), benchmark.limit(0)).collect() == []
    monkeypatch.setattr(decontamination, "PASS_ITEMS", 9)  # several groups of items find the same
    assert sorted(benchmark_passages(_table(spark, rows), benchmark).collect(), key=str) == sorted(got.collect(), key=str)


def test_a_crowded_bitmap_passes_over_unrelated_texts_only():
    """40,000 items of 45 words each: unrelated texts are left out, and no text with an item is."""
    rng = np.random.default_rng(4)
    items = rng.integers(0, 1 << 63, (40_000, 41)).astype(np.uint64)
    bits = np.zeros(1 << decontamination.BITMAP_BITS - 3, np.uint8)
    known = decontamination.ItemFilter(bits, [41])
    known.add(items.ravel())
    other = rng.integers(0, 1 << 63, (300, 500)).astype(np.uint64)
    assert not any(known.may_hold_item(text, 0.8) for text in other)
    other[:, 100:141] = items[:300]
    other[:, [110, 120, 130, 140]] = 5  # 37 of 41 shingles are left, just enough for a similarity of 0.8
    assert all(known.may_hold_item(text, 0.8) for text in other)


def test_license_notices(spark):
    text = "é text\nReleased under the MIT license!\nand LICENSED under the very Apache License, version 2.0 here"
    rows = [(1, text), (2, None), (3, ""), (4, "the licence of a text is under the version"), (None, "All rights reserved.")]
    got = {(r.doc_id, r.license, text.encode()[r.start : r.end].decode() if r.doc_id else "") for r in license_notices(_table(spark, rows)).collect()}
    assert got == {
        (1, "mit", "Released under the MIT license"), (1, "apache-2.0", "LICENSED under the very Apache License, version 2.0"),
        (None, "all-rights-reserved", ""),
    }
    assert license_notices(_table(spark, [])).collect() == []


def test_different_words_of_one_weak_checksum_stay_apart(spark):
    """Two words whose sums of powers modulo 2**64 are equal, the Thue-Morse sequence and its opposite."""
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    words = ("".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits))
    rows = near_duplicates(_table(spark, list(enumerate(words)))).collect()
    assert all(r.kept for r in rows) and len(rows) == 2


def test_licences_of_the_same_wording_keep_their_own_names(spark):
    notices = {
        "This work is licensed under the GNU General Public License, version 2.": "gpl-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
        "This work is licensed under the GNU General Public License, version 1.": None,
        "This work is licensed under the GNU Lesser General Public License, version 3.": "lgpl-3.0",
        "This work is not licensed under the GNU General Public License, version 3.": None,
        "It is not licensed under CC BY 4.0.": None,
        "Licensed under CC BY-ND 4.0.": "cc-by-nd-4.0",
        "Licensed under CC BY 4.0.": "cc-by-4.0",
        "See section 3. Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
    }
    rows = list(enumerate(f"Some words first. {n} More words after." for n in notices))
    got = {r.doc_id: r.license for r in license_notices(_table(spark, rows)).collect()}
    assert got == {i: name for i, name in enumerate(notices.values()) if name}
