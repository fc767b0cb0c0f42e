"""Score documents for toxicity, also where toxic words are disguised.

Disguised words are read as the output of a **noisy channel** that swaps letters for look-alikes,
repeats them, or puts spaces and punctuation between them. The readings of a word form a lattice
of characters, and Viterbi decoding under a character language model restores the likeliest ones
before the text is scored.

The scorer learns from labelled documents which words and word beginnings mark toxic ones (in
inflected languages the beginning carries the meaning), and turns what it finds in a document
into a probability by logistic regression. The language model counts the words of all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardroom.llm.regression import logistic
from cardroom.sources.tables import read_table
from cardroom.storage import materialize

TRAIN_DOCUMENTS = 20_000
LOOK_ALIKES = {"0": "o", "1": "il", "!": "il", "|": "il", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s",
               "7": "t", "+": "t", "8": "b", "9": "g", "6": "g", "2": "z", "(": "c", "€": "e", "£": "l"}
SWAP_COST = 1.0
DROP_COST = 1.5
READINGS = 4  # kept for each pair of last letters, and for each word
LONGEST = 40  # characters decoded together; longer tokens are read in pieces that overlap by half
CACHED_WORDS = 100_000
_EDGE = re.compile(r"^[^\w@$!|€£(+]+|\W+$")
_REPEATED = re.compile(r"(.)\1\1+")
_BETWEEN = re.compile(r"[^\w@$!|€£(+]+|_+"), re.compile(r"[\W_]+")  # with and without look-alikes in words
_LETTER = re.compile(r"[a-z]")


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller parts, so that a worker never holds the words of many texts at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def letter_counts(docs: DataFrame) -> DataFrame:
    """How often each run of three letters occurs in the words of all documents: gram, n.

    Letters outside a-z count as one letter, so there are fewer than 30**3 different runs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: Counter[str] = Counter()
        for texts in _slices(batches):
            words: Counter[str] = Counter()
            for text in texts.column(0):
                words.update(text.as_py().lower().split())
            for word, n in words.items():
                if word.isalpha():
                    spelled = "^^" + re.sub("[^a-z]", "~", word) + "$"
                    for i in range(len(spelled) - 2):
                        grams[spelled[i:i + 3]] += n
        yield pa.RecordBatch.from_arrays([pa.array(grams.keys(), pa.string()), pa.array(grams.values(), pa.int64())], ["gram", "n"])

    partial = docs.select("text").where("text IS NOT NULL").mapInArrow(count, "gram string, n long")
    return partial.groupBy("gram").agg(F.sum("n").alias("n"))


@dataclass
class Restorer:
    """Decodes disguised words with costs (negative log probabilities) of three-letter runs."""

    costs: dict[str, float]
    unseen: float
    _known: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def from_counts(cls, counts: dict[str, int]) -> Restorer:
        contexts: Counter[str] = Counter()
        for gram, n in counts.items():
            contexts[gram[:2]] += n
        return cls({g: -log((n + 0.1) / (contexts[g[:2]] + 3)) for g, n in counts.items()}, 8.0)

    def readings(self, word: str, breaks: bool = False) -> list[str]:
        """The likeliest undisguised forms of a lower-case word, best first.

        With `breaks` a new word may begin after every character; the forms then hold spaces.
        """
        states = {"^^": [(0.0, "")]}
        for char, run in groupby(word):
            length = len(list(run))
            letters = char if char.isalpha() else LOOK_ALIKES.get(char, "")
            options = [(c * n, SWAP_COST * (c != char)) for c in letters for n in ((1, 2) if length > 1 else (1,))]
            if not char.isalnum():
                options.append(("", DROP_COST * (char in LOOK_ALIKES)))
            if not options:
                return []
            if breaks:
                options += [(f"{c} {c}", 2 * SWAP_COST * (c != char)) for c in letters if length > 1]
                options += [(f"{added} ", cost) for added, cost in options]
            reached: dict[str, list[tuple[float, str]]] = {}
            for last, best in states.items():
                for added, cost in options:
                    state = last
                    for c in added:
                        if c == " ":
                            cost += self.costs.get(state + "$", self.unseen) if state != "^^" else 0.0
                            state = "^^"
                            continue
                        known = c if "a" <= c <= "z" else "~"
                        cost += self.costs.get(state + known, self.unseen)
                        state = state[1] + known
                    reached.setdefault(state, []).extend((total + cost, so_far + added) for total, so_far in best)
            states = {state: sorted(found)[:READINGS] for state, found in reached.items()}
        ends = [(total + (self.costs.get(state + "$", self.unseen) if state != "^^" else 0.0), out) for state, best in states.items() for total, out in best]
        return [out for _, out in sorted(ends)[:READINGS]]

    def forms(self, word: str) -> tuple[list[str], list[str]]:
        """The words that a token most likely says, and those of all its readings.

        Plain letters say themselves. Other tokens are restored as a whole, and so is each part
        between punctuation; what has no letter from a to z says nothing. In a token of letters
        set apart by spaces, words may begin and end anywhere.
        """
        bare = word if word.isalpha() else _EDGE.sub("", word)
        if bare.isalpha() and not _REPEATED.search(bare):
            return [bare], [bare]
        found = self._known.get(bare)
        if found is None:
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            best, others = {}, {}
            short = _REPEATED.sub(r"\1\1", bare.replace(" ", ""))
            parts = [part for between in _BETWEEN for part in between.split(short)]
            for part in dict.fromkeys([short, *(part for part in parts if len(part) > 1)]):
                if part.isalpha() and part != short:
                    best[part] = None
                if not _LETTER.search(part) or part.isalpha() and not _REPEATED.search(bare) and " " not in bare:
                    continue
                for at in range(0, max(1, len(part) - LONGEST // 2), LONGEST // 2):
                    piece = part[at:at + LONGEST]
                    for breaks in (False, True) if " " in bare else (False,):
                        read = self.readings(piece, breaks)
                        best.update(dict.fromkeys(" ".join(read[:1]).split()))
                        others.update(dict.fromkeys(" ".join(read).split()))
            found = self._known[bare] = [*best], [*(best | others)]
        return found


def _single(word: str) -> str:
    """The one character that a short token holds between punctuation, else a space."""
    bare = _EDGE.sub("", word)
    return bare if len(bare) == 1 else " "


def tokens(text: str) -> set[str]:
    """The distinct lower-case tokens of a text, and each run of single letters as one token with spaces."""
    words = text.lower().split()
    found = set(words)
    spaced = "".join([w if len(w) == 1 else " " if len(w) > 3 or w.isalpha() else _single(w) for w in words])
    found.update(" ".join(run) for run in spaced.split() if len(run) > 2)
    return found


def marks(form: str) -> list[str]:
    """A word, and its beginnings of three to six letters."""
    return [form, *(f"{form[:n]}-" for n in range(3, min(6, len(form)) + 1))]


@dataclass
class ToxicityModel:
    """Weights of marks, and of a document's strongest mark and number of marked words."""

    restorer: Restorer
    weights: dict[str, float]
    fit: tuple[float, ...] = (0.0, 0.0, 0.0)
    _known: dict[str, float] = field(default_factory=dict)

    def weight(self, token: str) -> float:
        found = self._known.get(token)
        if found is None:
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            found = max((self.weights.get(m, 0.0) for form in self.restorer.forms(token)[1] for m in marks(form)), default=0.0)
            self._known[token] = found
        return found

    def evidence(self, text: str | None) -> tuple[float, float, float]:
        found = [w for w in map(self.weight, tokens(text or "")) if w]
        return 1.0, max(found, default=0.0), log(1 + len(found))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.fit, self.evidence(text)))))


def train(docs: DataFrame, labels: DataFrame, train_documents: int = TRAIN_DOCUMENTS) -> ToxicityModel:
    """Learn from at most train_documents labelled documents, taken by the hash of doc_id.

    docs: doc_id, text; labels: doc_id and toxic (0 or 1; rows with a null are ignored). A mark
    is kept when toxic documents have it so much more often that, of all marks, fewer than one
    would do so by chance; a word's beginning is kept only when no single longer mark explains
    half of its documents. Without labels every document scores one half.
    """
    restorer = Restorer.from_counts({r["gram"]: r["n"] for r in letter_counts(docs).collect()})
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(train_documents)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _slices(batches, 200):
            found: Counter[tuple[str, int]] = Counter()
            for text, toxic in zip(*(c.to_pylist() for c in texts.columns)):
                forms: Iterable[str] = {f for token in tokens(text or "") for f in restorer.forms(token)[0]}
                found.update((m, toxic) for m in {m for form in forms for m in marks(form)} | {""})
            yield pa.RecordBatch.from_arrays(
                [pa.array([m for m, _ in found], pa.string()), pa.array([t for _, t in found], pa.int32()),
                 pa.array(found.values(), pa.int64())], ["mark", "toxic", "n"])

    counts = materialize(labelled.mapInArrow(marked, "mark string, toxic int, n long").groupBy("mark").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("t"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("c")))
    totals = counts.where("mark = ''").first()  # every document has the empty mark
    if totals is None:
        return ToxicityModel(restorer, {})
    share = (totals["t"] + 0.5) / (totals["t"] + totals["c"] + 1)
    by_chance = F.col("t") * F.log(F.col("t") / ((F.col("t") + F.col("c")) * share)) + F.when(
        F.col("c") > 0, F.col("c") * F.log(F.col("c") / ((F.col("t") + F.col("c")) * (1 - share)))).otherwise(0.0)
    strong = counts.where(f"mark <> '' AND t > 2 AND t > 4 * c * {share / (1 - share)}").where(by_chance > log(counts.count()))
    found = {r["mark"]: (r["t"], r["c"]) for r in strong.collect()}
    longer = Counter()  # of each beginning, the most documents that one longer mark explains
    for mark, (t, _) in found.items():
        for start in marks(mark.rstrip("-"))[1:]:
            longer[start] = max(longer[start], t if start != mark else 0)
    weights = {m: log((t + 0.5) / (totals["t"] + 1)) - log((c + 0.5) / (totals["c"] + 1))
               for m, (t, c) in found.items() if longer[m] < 0.5 * t}
    model = ToxicityModel(restorer, weights)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _slices(batches, 200):
            rows = [(*model.evidence(text), float(toxic)) for text, toxic in zip(*(c.to_pylist() for c in texts.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64()) for c in zip(*rows)] or [pa.array([], pa.float64())] * 4,
                                             ["one", "strongest", "marked", "toxic"])

    seen = np.array(labelled.mapInArrow(weighed, "one double, strongest double, marked double, toxic double").collect())
    model.fit = logistic(seen[:, :3], seen[:, 3])
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """docs with the probability that each text is toxic; a null text counts as empty.

    An input column of the same name is replaced.
    """
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((model.score(text.as_py()) for text in texts), pa.float64())

    scored.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(column, F.arrow_udf(scored, "double")("text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
