"""Toxicity by a weighted lexicon, matched in one pass per text.

Texts are folded first: letters that look alike, accents and digits that stand
for letters become plain letters, everything else a space. An Aho-Corasick
automaton then finds the lexicon's word beginnings and the exception phrases in
which they are harmless. The weights found, over the text's length, give the
score. Lexicon, weights and the score's scale are learnt from labelled documents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm.quality import held_out
from tickweave.llm.tables import read_table, stored, texts
from tickweave.llm.text_arrays import shingle_hashes, span_hashes, text_slices, words

# Letters of other scripts that look like Latin ones, and digits and signs used for letters.
LOOK_ALIKES = dict(zip("абвгеіјкмнорѕтухѵԁԛԝαβεικνορτυχωı", "abbreijkmhopstyxvdqwabeikvoptuxwi", strict=True))
SUBSTITUTES = dict(zip("013457@$", "oieastas", strict=True))
SHORTEST, LONGEST = 4, 8


class _Folding(dict):
    """What each character becomes, worked out when it is first met."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        plain = unicodedata.normalize("NFKD", char.lower())[:1].lower()
        plain = LOOK_ALIKES.get(plain, SUBSTITUTES.get(plain, plain))
        if unicodedata.category(char) in ("Mn", "Me", "Cf"):
            plain = ""
        elif not plain.isalpha():
            plain = " "
        self[code] = plain
        return plain


_FOLDING = _Folding()


def folded(text: str) -> str:
    """The text as words of plain lower-case letters with one space around each."""
    return f" {' '.join(text.translate(_FOLDING).split())} "


def beginnings(text: str) -> set[str]:
    """Candidate patterns of a folded text: whole words under four letters, else beginnings of four to eight."""
    found = set()
    for word in set(text.split()):
        if len(word) < SHORTEST:
            found.add(f" {word} ")
        found.update(f" {word[:k]}" for k in range(SHORTEST, min(len(word), LONGEST) + 1))
    return found


@dataclass
class Lexicon:
    """Pattern weights, exception phrases and the scale (intercept, slope) of the score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    scale: tuple[float, float] = (0.0, 0.0)
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def automaton(self):
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for pattern, weight in self.weights.items():
                self._automaton.add_word(pattern, (len(pattern), weight))
            for phrase in map(folded, self.exceptions):
                self._automaton.add_word(phrase, (len(phrase), None))
            self._automaton.make_automaton()
        return self._automaton

    def load(self, text: str) -> float:
        """Weight of all matches over the root of the text's length in words."""
        if not self.weights:
            return 0.0
        plain, best, spared = folded(text), {}, []
        for end, (length, weight) in self.automaton().iter(plain):
            start = end - length + 1
            if weight is None:
                spared.append((start, end))
            else:  # the strongest pattern counts for each word
                best[start] = max(weight, best.get(start, 0.0))
        total = sum(w for at, w in best.items() if not any(a <= at < b for a, b in spared))
        return total / np.sqrt(plain.count(" ") + 10)

    def score(self, load: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] + self.scale[1] * np.log1p(load), -500, 500)))


def _scale(load: np.ndarray, label: np.ndarray, count: np.ndarray) -> tuple[float, float]:
    """Ridge logistic regression of the label on the logarithm of the load, by Newton's method."""
    x = np.column_stack([np.ones(len(load)), np.log1p(load)])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        slope = x.T @ (count * (label - p)) - 0.01 * beta
        curve = (x * (count * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Texts of at most ``per_label`` documents of each label, chosen by a hash of their ids.

    Copies would make the rare words of one text look typical, so of texts that
    share their smallest shingle only one is taken. The sampled ids are bounded
    by ``per_label`` and therefore safe to broadcast; texts are not shuffled.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id")))
    ids = known.where("label = 0").orderBy(order).limit(per_label).union(known.where("label = 1").orderBy(order).limit(per_label))

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = words(part.data, part.offsets)
            hashes, first = shingle_hashes(span_hashes(part.data, found.start, found.end), found.first, 5)
            smallest = [int(hashes[a:b].min()) >> 1 if b > a else 0 for a, b in zip(first, first[1:])]
            yield pa.record_batch({"label": part.rows.column("label"), "text": part.rows.column("text"), "sketch": pa.array(smallest, pa.int64())})

    chosen = texts(docs).join(F.broadcast(ids), "doc_id").select("label", "text")
    return chosen.mapInArrow(sketch, "label int, text string, sketch long").dropDuplicates(["label", "sketch"]).select("label", "text")


def harmless_phrases(sample: DataFrame, lexicon: Lexicon, least: int = 3) -> list[str]:
    """Two-word phrases that hold a match in at least ``least`` clean texts and in no toxic one."""

    def phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = []
            for plain in map(folded, part.texts()):
                own = set()
                for end, (length, _) in lexicon.automaton().iter(plain) if lexicon.weights else ():
                    start = end - length + 1
                    stop = plain.index(" ", start + 1)
                    before, after = plain.rfind(" ", 0, start), plain.find(" ", stop + 1)
                    own.update([plain[before : stop + 1]] * (before >= 0) + [plain[start : after + 1]] * (after >= 0))
                found.append(sorted(own))
            yield pa.record_batch({"label": part.rows.column("label"), "phrases": pa.array(found, pa.list_(pa.string()))})

    counts = (
        sample.mapInArrow(phrases, "label int, phrases array<string>").select("label", F.explode("phrases").alias("phrase"))
        .groupBy("phrase").agg(F.max("label").alias("toxic"), F.count("*").alias("n"))
    )
    return sorted(r["phrase"].strip() for r in counts.where((F.col("toxic") == 0) & (F.col("n") >= least)).collect())


def learn(sample: DataFrame, exceptions: Sequence[str] = (), significance: float = 20.0, most: int = 20_000) -> Lexicon:
    """Learn a lexicon and its exception phrases from texts with a label (1 toxic).

    A pattern enters when toxic texts hold it more often than clean ones with a
    log-likelihood ratio of at least ``significance``; its weight is the log odds
    ratio. The ``most`` strongest patterns are kept.
    """

    def patterns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [sorted(beginnings(folded(t))) for t in part.texts()]
            yield pa.record_batch({"label": part.rows.column("label"), "patterns": pa.array(found, pa.list_(pa.string()))})

    size = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, tuple(exceptions), (float(np.log((toxic + 0.5) / (clean + 0.5))), 0.0))
    counts = (
        sample.mapInArrow(patterns, "label int, patterns array<string>")
        .select("label", F.explode("patterns").alias("pattern"))
        .groupBy("pattern")
        .agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
    )
    share, n = toxic / (toxic + clean), F.col("a") + F.col("b")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    ratio = 2 * (part(F.col("a"), n * share) + part(F.col("b"), n * (1 - share)))
    odds = F.log((F.col("a") + 0.5) / (toxic + 1.0)) - F.log((F.col("b") + 0.5) / (clean + 1.0))
    strong = counts.select("pattern", odds.alias("weight"), ratio.alias("ratio")).where((F.col("weight") > 1) & (F.col("ratio") >= significance))
    found = {r["pattern"]: r["weight"] for r in strong.orderBy(F.desc("ratio"), "pattern").limit(most).collect()}
    # A beginning that a shorter one already covers as well adds nothing.
    kept = {p: w for p, w in found.items() if found.get(p[:-1], 0.0) < 0.9 * w}
    lexicon = Lexicon(kept, (*exceptions, *harmless_phrases(sample, Lexicon(kept))))

    def loads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            value = [round(lexicon.load(t), 2) for t in part.texts()]
            yield pa.record_batch({"label": part.rows.column("label"), "load": pa.array(value, pa.float64())})

    seen = sample.mapInArrow(loads, "label int, load double").groupBy("label", "load").agg(F.count("*").alias("n")).collect()
    lexicon.scale = _scale(*(np.array([r[c] for r in seen], float) for c in ("load", "label", "n")))
    return lexicon


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, exceptions: Sequence[str] = (), per_label: int = 8_000
) -> DataFrame:
    """Score every whole text for toxicity.

    ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 clean); the lexicon is
    learnt from at most ``per_label`` documents of each label that aren't held
    out, and no column but ``text`` is an input of a score. Matches inside an
    exception phrase don't count: those learnt from clean texts and those given as
    ``exceptions``. Returns one row per input row:
    ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is more toxic) and
    ``predicted`` (1 if the score reaches ``threshold``).

    Null and empty texts have no match and get the lowest score. Repeated rows
    get equal scores; rows without an id are scored, not learnt from. Without
    labels of both classes every text gets the same score. An empty table gives
    an empty result.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label"))
    lexicon = learn(stored(labelled_sample(docs, known, per_label), "toxicity-sample"), exceptions)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values = lexicon.score(np.array([lexicon.load(t) for t in part.texts()]))
            yield pa.record_batch({"doc_id": part.rows.column("doc_id"), "score": pa.array(values)})

    scored = texts(docs).mapInArrow(score, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of the documents of a table folder, learnt from its labels."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity_scores(read_table(spark, tables_dir, "documents"), labels)
