"""Repetition rules, periodic runs and hard negatives against brute-force versions."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tickweave.llm.hard_negatives import hard_negatives
from tickweave.llm.periodic_runs import CYCLE, CommonLengths, periodic_runs
from tickweave.llm.repetition import repetition_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, period string, kept string, start string"  # names that clash with results


def _table(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)


def _texts(seed: int, n: int) -> list[tuple[int | None, str | None]]:
    """Made-up texts of few different words, half of them with a part that comes round again."""
    rng = random.Random(seed)
    rows = [(9001, None), (9001, None), (9002, ""), (9003, " \n\t"), (None, "a b " * 9), (9004, "é# ü\n\n\né# ü\né# ü \nx\r\nx\r\n")]
    for i in range(n):
        pool = [f"w{k}" for k in range(rng.choice([1, 2, 4, 40]))]
        words = rng.choices(pool, k=rng.randint(1, rng.choice([15, 60, 300])))
        if rng.random() < 0.5:
            at, period = rng.randrange(len(words)), rng.randint(1, max(1, len(words) // 3))
            words = [w if k < at else words[at + (k - at) % period] for k, w in enumerate(words)] + rng.choices(pool, k=5)
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    return rows


def _runs(text: str | None) -> tuple:
    """All periodic runs, found by comparing every word with the one each period later."""
    w, found = WORD.findall(text or ""), {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            begin = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            if i + q - begin >= max(12, 2 * q) and i > begin:
                found.setdefault((begin, i + q), q)
            i += 1
    runs = sorted((s, e - s, q) for (s, e), q in found.items())
    runs.sort(key=lambda r: (r[0], r[2]))
    kept = [x for k, x in enumerate(w) if not any(s + q <= k < s + n for s, n, q in runs)]
    best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
    listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
    milli = 1000 * best[1] // best[2] if runs else None
    return len(runs), *best, milli, sha256(listed.encode()).hexdigest(), sha256(" ".join(kept).encode()).hexdigest()


def _by_id(rows):
    return sorted(rows, key=lambda r: (str(r[0]), str(r)))


def test_periodic_runs_match_brute_force(spark):
    rows = _texts(1, 600)
    expected = _by_id([(i, *_runs(t)) for i, t in rows])
    assert sum(r[1] > 0 for r in expected) > 100
    assert _by_id([tuple(r) for r in periodic_runs(_table(spark, rows)).collect()]) == expected
    assert periodic_runs(_table(spark, [])).collect() == []


def test_periodic_runs_of_long_texts(spark):
    rows = [(1, "same " * 100_000), (2, " ".join(f"w{i % 7001}" for i in range(50_000))), (3, " ".join(map(str, range(200_000))))]
    got = {r.doc_id: r for r in periodic_runs(_table(spark, rows)).collect()}
    assert got[1][1:6] == (1, 0, 100_000, 1, 100_000_000)
    assert got[2][1:6] == (1, 0, 50_000, 7001, 50_000_000 // 7001)
    assert got[3].n_runs == 0


def test_common_lengths():
    rng = np.random.default_rng(3)
    items = np.append(np.tile(rng.integers(0, 3, 40), 12), -1)
    common = CommonLengths(items)
    i, j = rng.integers(0, len(items), (2, 4000))
    i, j = i[i != j], j[i != j]
    whole = [next(k for k in range(len(items) + 1) if max(a, b) + k >= len(items) or items[a + k] != items[b + k]) for a, b in zip(i, j)]
    assert common.of(i, j).tolist() == whole and max(whole) > 3 * CYCLE


def _repetition(text: str | None) -> tuple:
    text = text or ""
    w, lines, again, windows = WORD.findall(text), set(), 0, {}
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in lines
            lines.add(line)
    for i in range(len(w) - 4):
        windows.setdefault(tuple(w[i : i + 5]), []).append(i)
    repeated = len({i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)})
    failed = len(w) < 10 or 100 * repeated > 20 * len(w)
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), again, repeated, failed


def test_repetition_rules_match_brute_force(spark):
    rows = _texts(2, 600) + [(9100, "word " * 200_000), (9101, "#*|" * 300_000)]
    rows += [(10_000 + i, " ".join(random.Random(i).choices([f"v{k}" for k in range(300)], k=200))) for i in range(50)]
    got = repetition_rules(_table(spark, rows)).collect()
    assert _by_id([tuple(r)[:7] for r in got]) == _by_id([(i, *_repetition(t)) for i, t in rows])
    assert all(r.kept != r.base_failed for r in got if r.doc_id and r.doc_id >= 10_000)
    assert not any(r.kept for r in got if r.base_failed)
    assert repetition_rules(_table(spark, [])).collect() == []


def test_repetition_limits(spark):
    """Two words in turn, no line and no window of five repeated: only the limit on short windows sees it."""
    text = " ".join(f"spam spam n{i}" for i in range(20))
    (loose,), (strict,) = (repetition_rules(_table(spark, [(1, text)]), {2: limit}).collect() for limit in (0.9, 0.5))
    assert not loose.base_failed and loose.kept and not strict.kept and 0.5 < strict.repeated_share < 0.9
    lines = "\n".join(["one line of seven words stands here", *(f"{i} {i + 1} {i + 2} {i + 3}" for i in range(9))] * 2)
    assert repetition_rules(_table(spark, [(1, lines)])).first().line_share == 0.5


def _negatives(rows, anchors) -> list[tuple]:
    clean = {}
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            whole = [int(np.floor(256 * float(np.float32(x)))) for x in v]
            clean[i] = min(clean.get(i, (label, whole)), (label, whole))
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for a in (i for i in clean if anchors(i)):
        label, v = clean[a]
        scored = sorted((-dot(v, w), i, other) for i, (other, w) in clean.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit[:5], 1)]
    return out


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tickweave.llm.hard_negatives.ROWS", 150)
    monkeypatch.setattr("tickweave.llm.hard_negatives.ANCHORS", 30)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.2, (6, 12))
    rows = [(i, int(rng.integers(0, 4)), (centres[i % 6] + rng.normal(0, 0.1, 12)).round(2).tolist()) for i in range(500)]
    rows += [(500 + i, 1, rows[0][2]) for i in range(20)]  # ties
    rows += [
        (600, None, rows[1][2]), (601, 1, None), (602, 1, [None] * 12), (603, 1, [float("nan")] * 12), (604, 2, [float("inf")] * 12),
        (None, 1, rows[1][2]), (605, 2, []), (606, 2, rows[3][2][:5]), (610, 3, [0.0] * 12), rows[10], (20, 3, rows[21][2]), (700, 9, rows[0][2]),
    ]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, label int, embedding array<float>, score string, rank int")
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert sorted(got) == sorted(_negatives(rows, lambda i: i % 10 == 0)) and len(got) > 300
    assert hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_hard_negatives_of_huge_components(spark):
    rows = [(1, 1, [1e30, 0.0]), (2, 1, [1e30, 1e30]), (3, 2, [1e30, -1e30]), (4, 2, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = hard_negatives(table, F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 1 << 52, 1 << 52)]
