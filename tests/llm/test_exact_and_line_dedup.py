"""Exact and line deduplication against plain Python versions on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tickweave.llm.exact_dedup import exact_duplicates
from tickweave.llm.line_dedup import lines_without_repeats

SCHEMA = "doc_id long, text string, kept int, text_sha256 string"  # names that clash with results

# Made up for the tests: equal texts, ties, blanks, nulls, repeated rows and a very long text.
ROWS = [
    (5, "one two\nthree"), (3, "onetwo three"), (9, "one  two\n\nthree"), (4, "Onetwothree"),
    (7, ""), (2, None), (8, " \t\n"), (11, "é\x0bé"), (12, "éé"), (13, " éé"),
    (20, "same line of text\nother"), (21, "SAME line of text  \nmore\nSame Line Of Text"), (21, "SAME line of text  \nmore\nSame Line Of Text"),
    (22, "short\nshort\nsame line of text"), (23, "short\n"), (24, "ab cdéfghi\nx"), (25, "AB CDéfghi\ny\n"),
    (26, "ab cdÉfghi\n\nz"), (30, "word and line\n" * 20_000 + "end"), (31, "word and line"),
    (None, "onetwothree"), (None, "same line of text\nother"),
]


def _table(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)


def _strip(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_duplicates_match_plain_python(spark):
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[_strip(t)].append((i is None, -len(t or ""), i or 0, i))
    expected = sorted(
        (str(i), str(keep := min(groups[_strip(t)])[3]), len(groups[_strip(t)]), i == keep, hashlib.sha256(_strip(t).encode()).hexdigest())
        for i, t in ROWS
    )
    for name, digest in (("content", F.md5), ("one hash for all", lambda c: F.lit("x")), ("length", lambda c: F.length(c).cast("string"))):
        got = sorted((str(r[0]), str(r[1]), *r[2:]) for r in exact_duplicates(_table(spark, ROWS), digest).collect())
        assert got == expected, name


def test_exact_duplicates_of_an_empty_table(spark):
    assert exact_duplicates(_table(spark, [])).collect() == []


def _key(line):
    return line.strip(" \t\n\x0b\f\r").translate({c: c + 32 for c in range(65, 91)})


def test_lines_match_plain_python(spark):
    holders = defaultdict(set)
    for i, t in ROWS:
        for line in (t or "").split("\n"):
            if i is not None:
                holders[_key(line)].add(i)
    for least in (2, 3):
        expected = []
        for i, t in ROWS:
            lines = (t or "").split("\n")
            keep = [x for x in lines if i is None or len(_key(x)) < 10 or len(holders[_key(x)]) < least or min(holders[_key(x)]) == i]
            expected.append((str(i), "\n".join(keep), len(lines), len(lines) - len(keep)))
        got = [(str(r[0]), *r[1:]) for r in lines_without_repeats(_table(spark, ROWS), least).collect()]
        assert sorted(got) == sorted(expected)


def test_lines_of_an_empty_table(spark):
    assert lines_without_repeats(_table(spark, [])).collect() == []
