"""The backoff automaton against a plain model of dictionaries and loops."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from cardroom.llm import language_model

WORDS = [a + b for a in ("ba", "du", "ki", "lo", "mer", "sta") for b in ("n", "ra", "st", "vo", "xi")]


class PlainModel:
    """Counts of runs of one to three words, and a state that is carried from word to word."""

    def __init__(self, texts: list[list[str]]):
        self.n = Counter()
        for words in texts:
            read = ["END", *words, "END"]
            self.n.update((w,) for w in read[1:])
            self.n.update(tuple(read[i:i + size]) for size in (2, 3) for i in range(len(read) - size + 1))
        self.total = sum(n for run, n in self.n.items() if len(run) == 1)
        self.below = self.total + 0.1 * (sum(len(run) == 1 for run in self.n) + 1)

    def odds(self, history: tuple[str, ...], word: str) -> float:
        if not history:
            return (self.n[word,] + 0.1) / self.below
        prior = language_model.PRIORS[len(history) + 1]
        return (self.n[(*history, word)] + prior * self.odds(history[1:], word)) / (self.n[history] + prior)

    def score(self, words: list[str]) -> float:
        state, total = ("END",), 0.0
        for word in [*words, "END"]:
            while state and not self.n[(*state, word)]:  # the failure arc
                prior = language_model.PRIORS[len(state) + 1]
                total += log10(prior / (self.n[state] + prior))
                state = state[1:]
            total += log10(self.odds(state, word))
            state = (*state, word)[-2:]
            while state and not self.n[state]:
                state = state[1:]
        return total


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in which each word is mostly followed by one of two; every tenth is held out."""
    rng = random.Random(6)
    follow = {w: rng.sample(WORDS, 2) for w in WORDS}
    rows = []
    for i in range(120):
        own = [rng.choice(WORDS)]
        for _ in range(rng.choice((0, 1, 2, 60, 400))):
            own.append(rng.choice(follow[own[-1]] if own[-1] in follow and rng.random() < 0.9 else [*WORDS, f"new{i}"]))
        rows.append((i, "\t".join(own) if i % 3 else " \n".join(own).upper()))
    return rows + [(200, None), (201, ""), (210, "never seen before"), (220, "\u00c4 \u00e4\u2003x " * 3), (7, rows[7][1]), (None, "ban dura"), (230, "again " * 30_000)]


@pytest.mark.parametrize("block", [300, 1_000_000])
def test_scores_equal_a_plain_model(spark, rows, monkeypatch, block):
    """However the texts are dealt into blocks and the counts into ranges."""
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", block)
    monkeypatch.setattr(language_model, "RANGE_TOKENS", 20 * block)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, score string").repartition(3)
    words = [[w.decode() for w in (text or "").encode().lower().split()] for _, text in rows]
    trained = [own for (doc_id, _), own in zip(rows, words) if doc_id is not None and doc_id % 10]
    model, got = PlainModel(trained), language_model.score_documents(docs, docs["doc_id"] % 10 != 0).collect()
    want = sorted((str(doc_id), len(own) + 1, sum(model.n[w,] > 0 for w in [*own, "END"]), sum(log10(model.odds((), w)) for w in [*own, "END"]),
                   model.score(own)) for (doc_id, _), own in zip(rows, words))
    found = sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in got)
    assert [f[:3] for f in found] == [w[:3] for w in want] and {r["train_tokens"] for r in got} == {model.total}
    assert np.array([f[3:] for f in found]) == pytest.approx(np.array([w[3:] for w in want]))
    held = [r for r in got if r["doc_id"] in range(0, 200, 10)]
    assert sum(r["score"] for r in held) > 0.7 * sum(r["base_score"] for r in held)


def test_odds_of_a_state_add_up_to_one(rows):
    model = PlainModel([(text or "").lower().split() for _, text in rows])
    known = [run[0] for run in model.n if len(run) == 1]
    for history in ((), ("END",), (known[3],), next(run for run in model.n if len(run) == 2)):
        rest = 0.1 / model.below  # all unknown words together
        for size in range(1, len(history) + 1):
            rest *= language_model.PRIORS[size + 1] / (model.n[history[-size:]] + language_model.PRIORS[size + 1])
        assert sum(model.odds(history, w) for w in known) + rest == pytest.approx(1)


def test_without_training_texts_all_words_share_the_odds(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {(r["n_tokens"], r["n_known"], r["train_tokens"], r["score"]) for r in language_model.score_documents(docs, docs["doc_id"] < 0).collect()} == {
        (3, 0, 0, 0.0), (1, 0, 0, 0.0)}
    assert language_model.score_documents(docs.limit(0), docs["doc_id"] > 0).count() == 0
