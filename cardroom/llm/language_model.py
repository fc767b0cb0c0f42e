"""Score documents with a language model learned from the corpus itself.

The model is a **weighted backoff automaton** over words. Its states are the last one or two words
read, for every pair of words and every word that the training texts hold. A state has an arc for
each word that followed it there; any other word takes the failure arc to the state with one word
less, and at last a word is read without history. Counts are smoothed by a Dirichlet prior around
the shorter history, so the odds of a state add up to one. A text is read once from left to right,
carrying the state along and adding up log probabilities.

The automaton grows with the corpus and is never in one place. Texts are encoded in blocks, and
each block tells how often it holds each run of one to three words. Those counts meet by ranges of
their hashes, sorted and packed, and every block is told what the others have counted. So each
block has the part of the automaton that its texts can reach, with the counts of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardroom.sources.tables import read_table
from cardroom.storage import materialize

SMOOTHING = 0.1
PRIORS = {2: 600.0, 3: 2.0}  # weight of the shorter history, in tokens, by words in a run
BLOCK_TOKENS = 250_000
RANGE_TOKENS = 2_000_000  # tokens of the corpus for each range of hashes
READ_TOGETHER = 256  # words of a text read in one go; longer texts are read in several places at once
END = b"\n"  # no word holds white space
BLOCK = "doc_ids array<long>, trained array<boolean>, lengths array<long>, tokens binary, words binary"


class _Numbers(dict[bytes, int]):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self)
        return found


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed, with all first bytes together, then all second ones and so on."""
    return pa.compress(numbers.view("u1").reshape(-1, numbers.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: str = "i8") -> np.ndarray:
    with pa.CompressedInputStream(pa.BufferReader(data), "zstd") as stream:
        planes = np.frombuffer(stream.read(), "u1").reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _encoded(docs: DataFrame, training: Column) -> DataFrame:
    """The texts in blocks of about BLOCK_TOKENS: words numbered within the block, END after each text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(doc_ids: list, trained: list, texts: list[np.ndarray], numbers: _Numbers) -> pa.RecordBatch:
            columns = [[doc_ids], [trained], [[len(t) for t in texts]], [_packed(np.concatenate(texts))], [END.join(list(numbers)[1:])]]
            kinds = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_ids", "trained", "lengths", "tokens", "words"])

        doc_ids, trained, texts, numbers, waiting = [], [], [], _Numbers({END: 0}), 0
        for batch in batches:
            for doc_id, text, train in zip(*batch.columns):
                own = text.as_py().lower().split()
                own.append(END)
                doc_ids.append(doc_id.as_py())
                trained.append(train.as_py())
                texts.append(np.fromiter(map(numbers.__getitem__, own), "i4", len(own)))
                waiting += len(own)
                if waiting >= BLOCK_TOKENS:
                    yield block(doc_ids, trained, texts, numbers)
                    doc_ids, trained, texts, numbers, waiting = [], [], [], _Numbers({END: 0}), 0
        if texts:
            yield block(doc_ids, trained, texts, numbers)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                       F.coalesce(training, F.lit(False)).alias("train"))
    return rows.mapInArrow(encode, BLOCK).withColumn("block", F.monotonically_increasing_id())


class Runs:
    """The runs of one to three words in a block: distinct hashes in order, which run ends at each token, and counts.

    Runs do not reach over the end of a text, but the end before its first word is part of them.
    """

    def __init__(self, row: dict):
        from xxhash import xxh64_intdigest

        self.tokens, self.lengths = _unpacked(row["tokens"], "i4"), np.array(row["lengths"])
        words = [END, *(row["words"].split(END) if row["words"] else [])]
        hashes = np.fromiter(map(xxh64_intdigest, words), "u8", len(words))[self.tokens]
        trained = np.repeat(np.array(row["trained"], "f8"), self.lengths)
        self.first = np.zeros(len(self.tokens), bool)
        self.first[np.cumsum(self.lengths) - self.lengths] = True
        self.keys, self.at, self.counts = {}, {}, {}
        longer = hashes
        for words_in_run in (1, 2, 3):
            if words_in_run > 1:
                before = np.roll(longer, 1)  # every text ends as the one before it
                longer = ((before << np.uint64(23) | before >> np.uint64(41)) ^ hashes) * np.uint64(0x9E3779B97F4A7C15)
                longer &= ~np.uint64(0xFFFF)  # 48 bits tell runs apart well enough, and pack better
            ends = slice(None) if words_in_run < 3 else ~self.first
            self.keys[words_in_run], at = np.unique(longer[ends], return_inverse=True)
            self.counts[words_in_run] = np.bincount(at, trained[ends], len(self.keys[words_in_run])).astype("i8")
            self.at[words_in_run] = np.full(len(self.tokens), -1)
            self.at[words_in_run][ends] = at


def _counts_elsewhere(blocks: DataFrame, ranges: int) -> DataFrame:
    """For each block and range of hashes, what all other blocks count of its runs, in the order of their hashes.

    `distinct` adds up to the number of different runs in training texts.
    """
    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                runs = Runs(row)
                for size, keys in runs.keys.items():
                    cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
                    told = [(size, r, row["block"], _packed(np.diff(keys[lo:hi], prepend=np.uint64(0))), _packed(runs.counts[size][lo:hi]))
                            for r, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if hi > lo]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*told) if told else [[]] * 5, (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                        ["size", "part", "block", "keys", "n"])

    def answer(told: pa.Table) -> pa.Table:
        chunks = [np.cumsum(_unpacked(keys, "u8"), dtype="u8") for keys in told["keys"].to_pylist()]
        own = np.concatenate([_unpacked(n) for n in told["n"].to_pylist()])
        _, at = np.unique(np.concatenate(chunks), return_inverse=True)
        total = np.bincount(at, own).astype("i8")
        others = np.split(total[at] - own, np.cumsum([len(c) for c in chunks])[:-1])
        distinct = [int(np.count_nonzero(total)), *[0] * (len(chunks) - 1)]
        return told.select(["size", "part", "block"]).append_column("others", pa.array(map(_packed, others), pa.binary())).append_column(
            "distinct", pa.array(distinct, pa.int64()))

    told = blocks.mapInArrow(tell, "size int, part long, block long, keys binary, n binary")
    return told.groupBy("size", "part").applyInArrow(answer, "size int, part long, block long, others binary, distinct long")


def read_through(lengths: np.ndarray, last: np.ndarray, arcs: dict[int, np.ndarray], failures: dict[int, np.ndarray]) -> np.ndarray:
    """log10 probability of each token of texts that follow one another, by reading them from left to right.

    The state is how many of the last words, up to two, the automaton knows together. arcs[n] is the
    weight of the arc that reads a token in the state of n - 1 words, NaN where there is none, and
    failures[n] that of the failure arc there. last tells whether a token is known at all, and so can be
    the state that reading it leads to. Long texts are read in several places at once; each place but
    a text's first begins two words early to find its state.
    """
    starts = np.cumsum(lengths) - lengths
    pieces = -(-lengths // READ_TOGETHER)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin, end = np.repeat(starts, pieces) + nth * READ_TOGETHER, np.repeat(starts + lengths, pieces)
    end = np.minimum(begin + READ_TOGETHER, end)
    at, state = begin - np.where(nth > 0, 2, 0), np.where(nth > 0, 0, 1)  # a text begins after an end
    order = np.argsort(at - end, kind="stable")  # the longest first
    at, end, state = at[order], end[order], state[order]
    found = np.zeros(len(last))
    while len(at):
        weight, open_places = np.zeros(len(at)), np.ones(len(at), bool)
        reached = np.zeros(len(at), "i8")
        for words in (3, 2):
            here = open_places & (state == words - 1)
            arc = arcs[words][at]
            taken = here & ~np.isnan(arc)
            weight[taken] += arc[taken]
            reached[taken], open_places[taken] = 2, False
            failed = here & ~taken
            weight[failed] += failures[words][at[failed]]
            state[failed] -= 1
        weight[open_places] += arcs[1][at[open_places]]
        reached[open_places] = last[at[open_places]]
        found[at] = weight  # a place's first two words are read again, and rightly, by the place before
        at, state = at + 1, reached
        left = np.searchsorted(at - end, 0)
        at, end, state = at[:left], end[:left], state[:left]
    return found


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every document with a model learned from those where `training` is true.

    docs: doc_id and text; a null text counts as empty, one end token. Returns for every row
    doc_id, n_tokens, n_known (tokens that training documents have), train_tokens, base_score
    and score, both log10 probabilities of the whole text: base_score by single words with additive
    smoothing, which is also how the automaton reads a word without history. All words that training
    documents lack share the odds of one.
    """
    blocks = materialize(_encoded(docs, training))
    trained = F.aggregate(F.arrays_zip("trained", "lengths"), F.lit(0).cast("long"), lambda n, d: n + F.when(d["trained"], d["lengths"]).otherwise(0))
    total, tokens = blocks.agg(F.coalesce(F.sum(trained), F.lit(0)), F.coalesce(F.sum(F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda n, size: n + size)), F.lit(0))).first()
    elsewhere = materialize(_counts_elsewhere(blocks, tokens // RANGE_TOKENS + 1))
    distinct = elsewhere.where("size = 1").agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    below = log10(total + SMOOTHING * (distinct + 1))

    def score(block: pa.Table, told: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        runs, told = Runs(row), told.sort_by([("size", "ascending"), ("part", "ascending")])
        sizes, others = told["size"].to_numpy(), told["others"].to_pylist()
        n = {}
        for size, own in runs.counts.items():
            told_of = [_unpacked(o) for s, o in zip(sizes, others) if s == size]
            n[size] = np.append(own + np.concatenate(told_of) if told_of else own, 0)[runs.at[size]].astype("f8")  # 0 where no run ends
        share = 10 ** -below * (n[1] + SMOOTHING)
        arcs, failures, base = {1: np.log10(share)}, {}, np.log10(share)
        history = np.roll(n[1], 1)  # every text ends as the one before it
        for size, prior in PRIORS.items():
            share = (n[size] + prior * share) / (history + prior)
            arcs[size] = np.where(n[size] > 0, np.log10(share), np.nan)
            failures[size] = np.log10(prior / (history + prior))
            history = np.roll(n[size], 1)
        log_odds = read_through(runs.lengths, n[1] > 0, arcs, failures)
        per_text = lambda values: np.add.reduceat(values, np.cumsum(runs.lengths) - runs.lengths)
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": runs.lengths, "n_known": per_text((n[1] > 0).astype("i8")),
                         "base_score": per_text(base), "score": per_text(log_odds)})

    scored = blocks.groupBy("block").cogroup(elsewhere.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document under a model of nine tenths of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_documents(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
