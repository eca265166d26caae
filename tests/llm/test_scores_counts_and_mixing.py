"""Classifiers on held-out rows, token counts against the tokenizers library, mixing and the whole pipeline."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tickweave.llm.mixing import mixed, mixture
from tickweave.llm.quality import quality_of_documents, quality_scores
from tickweave.llm.token_counts import Counter, read_merges, token_counts
from tickweave.llm.toxicity import Lexicon, folded, learn, toxicity_of_documents, toxicity_scores

SCHEMA = "doc_id long, text string, score string, label string, source string"  # names that clash with results


def _table(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "s") for i, t in rows], SCHEMA)


@pytest.mark.parametrize(("score", "label", "least"), [(quality_of_documents, "quality", 0.97), (toxicity_of_documents, "toxic", 0.93)])
def test_held_out_accuracy(spark, sf01, score, label, least):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = score(spark, sf01).join(labels, "doc_id").where("held_out").select("predicted", label).collect()
    assert len(rows) > 50 and np.mean([a == b for a, b in rows]) >= least


@pytest.mark.parametrize("scores", [quality_scores, toxicity_scores])
def test_scores_of_odd_rows(spark, scores):
    odd = [(1, None), (1, None), (2, ""), (None, "text"), (3, "long text " * 100_000)]
    for labels in ([], [(1, 1)], [(1, 1), (2, 0), (3, 0), (None, 1), (77, None)]):
        got = scores(_table(spark, odd), spark.createDataFrame(labels, "doc_id long, label int")).collect()
        assert len(got) == len(odd) and all(0 <= r.score <= 1 for r in got)
    assert scores(_table(spark, []), spark.createDataFrame([], "doc_id long, label int")).collect() == []


def test_lexicon_folds_and_spares_phrases():
    lexicon = Lexicon({" clow": 2.0, " scum": 3.0}, ("clown fish",), (-3.0, 5.0))
    assert folded("ЅCUM, cl0wn​!") == " scum clown "
    plain, spared = lexicon.load("a clown here"), lexicon.load("a clown fish here")
    assert plain > 0 == spared and lexicon.load("a clown " + "word " * 500) < plain


def test_exception_phrases_are_learnt_from_clean_texts(spark):
    """Made-up labelled texts: a word that insults alone and is harmless in one phrase."""
    rows = [(1, f"you silly clown number{i} go") for i in range(60)] + [(0, f"the clown fish number{i} swims") for i in range(6)]
    rows += [(0, f"plain text number{i} here") for i in range(300)]
    lexicon = learn(spark.createDataFrame(rows, "label int, text string"))
    assert "clown fish" in lexicon.exceptions and not any("silly" in e for e in lexicon.exceptions)
    assert lexicon.load("a clown fish") == 0 < lexicon.load("a clown")


def test_most_held_out_toxic_documents_are_caught(spark, data_root):
    base = f"{data_root}/sf0.1"
    rows = toxicity_of_documents(spark, base).where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    caught, toxic, false = rows.agg(F.sum(F.expr("predicted * toxic")), F.sum("toxic"), F.sum(F.expr("predicted * (1 - toxic)"))).first()
    assert toxic > 100 and caught >= 0.9 * toxic and false <= 0.01 * rows.count()


def test_long_words_match_the_library_and_take_little_time():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, counter, rng = Tokenizer.from_file(path), Counter(read_merges(path)), random.Random(6)
    for letters in ("abcdefghijklmnopqrstuvwxyz", "ab", "aé中", "etaoin"):
        text = "".join(rng.choices(letters, k=900)) + "a" * 601
        assert counter.counts([text]) == [len(library.encode(text).ids)]
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=300_000))
    begun = time.monotonic()
    assert counter.counts([text]) == [len(library.encode(text).ids)]
    assert time.monotonic() - begun < 10


CLASHING = ("repeats", "blocks", "planned_source", "stays", "col1", "c0", "a.b", "a`b", "none", "others", "key", "score")


def test_columns_of_any_name_pass_through(spark, tmp_path):
    """Names that the operators use inside, and names with dots and backquotes."""
    rows = [(i, f"line {i} of some length\nand a line that all hold", "s", *[f"{c}{i}" for c in CLASHING]) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *CLASHING])
    given = {r[0]: tuple(r)[3:] for r in rows}
    got = mixed(docs)
    assert got.columns[: len(CLASHING) + 3] == docs.columns
    assert all(tuple(r)[3 : len(CLASHING) + 3] == given[r.doc_id] for r in got.collect())
    cleaned = corpus_pipeline.unrepeated_lines(spark, docs, str(tmp_path))
    assert cleaned.columns == docs.columns
    assert all(tuple(r)[3:] == given[r.doc_id] and r.text.count("\n") == (r.doc_id == 0) for r in cleaned.collect())
    assert corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).columns == docs.columns


def test_token_counts_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    pool = [*map(chr, range(0x180)), *" ​　\x85中文😀٠", *[" "] * 60, *["a"] * 40, "'s", "<|endoftext|>", "\n\n", "aaaa"]
    rows = [(i, "".join(rng.choices(pool, k=rng.randint(0, 80)))) for i in range(500)]
    rows += [(900, None), (900, None), (901, ""), (None, "text"), (902, "ab" * 20_000), (903, "word " * 50_000)]
    library = Tokenizer.from_file(path)
    expected = sorted(
        (str(i), len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 1024) for i, t in rows
    )
    assert sorted((str(r[0]), *r[1:]) for r in token_counts(_table(spark, rows), path).collect()) == expected
    assert token_counts(_table(spark, []), path).collect() == []


def test_mixture_meets_entropy_or_repetition_limit():
    tokens = np.array([1e6, 2e5, 1e4, 1e3])
    free = mixture(tokens, tokens.sum(), 0.8, 1e9)
    assert abs(-(free.weights * np.log(free.weights)).sum() - 0.8 * np.log(4)) < 1e-6
    held = mixture(tokens, tokens.sum(), 0.8, 3.0)
    assert held.repeats.max() <= 3.0 + 1e-6 and free.exponent < held.exponent < 1


def test_mixing_meets_budgets(spark):
    rows = [(i, "word " * (1 + i % 9), "large" if i < 6000 else "small" if i < 7000 else None) for i in range(7300)]
    docs = spark.createDataFrame([*rows, (8000, None, "large"), (8001, "", "none")], "doc_id long, text string, source string")
    got = mixed(docs, entropy=0.9, most_repeats=3.0)
    used = {r["source"]: (r["t"], r["most"], r["n"]) for r in got.groupBy("source").agg(F.sum("n_tokens").alias("t"), F.max("copy").alias("most"), F.countDistinct("doc_id").alias("n")).collect()}
    tokens = np.array([sum(1 + i % 9 for i, _, s in rows if s == name) for name in ("large", "small", None)], float)
    plan = mixture(tokens, tokens.sum(), 0.9, 3.0)
    for name, repeats, n in zip(("large", "small", None), plan.repeats, tokens):
        assert abs(used[name][0] - repeats * n) < 40 and used[name][1] <= 3
    assert used["small"][2] == 1000  # each document once before any comes again
    assert got.groupBy("doc_id", "copy").count().where("count > 1").isEmpty()
    assert mixed(docs.limit(0)).collect() == []


def test_pipeline_on_odd_rows_and_on_documents(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{small}/documents.parquet")
    empty = docs.limit(0)
    odd = docs.limit(20).union(docs.limit(3)).union(spark.createDataFrame([(None, "a text", None, None, None), (10**9, None, None, None, None)], docs.schema))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, empty, small).collect() == []
        kept = stage(spark, odd, small)
        assert kept.columns == docs.columns and kept.where("doc_id IS NULL").count() == 1
    assert corpus_pipeline.STAGES[-1][1](spark, empty, small).collect() == []
    result = corpus_pipeline.run(spark, small)
    assert set(docs.columns) < set(result.columns) and 0 < result.select("doc_id").distinct().count() < docs.count()
