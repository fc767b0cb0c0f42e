"""Merkle witnesses against trees built plainly on the driver."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from cardroom.llm import merkle


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over nodes and, for each, its siblings level by level."""
    siblings, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for k in run:
                for m in members[k]:
                    siblings[m] += [nodes[j] for j in run if j != k]
        nodes, members = [digest(*(nodes[k] for k in run)) for run in runs], [sum((members[k] for k in run), []) for run in runs]
    return nodes[0], siblings


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows in groups of 1, 2, 7, 8, 9 and 29, with nulls, repeated rows and a long text."""
    sizes = {None: 7, "": 1, "de": 8, "en": 29, "fr": 9, "ök": 2}
    rows = [(i * 3 - 40, f"text {i} é", lang, None if i % 4 else "src", None if i % 5 == 0 else i, "clash")
            for lang, n in sizes.items() for i in range(n)]
    rows += [(900, None, "es", None, None, "x")] * 3 + [(None, "no id", "es", "s", 1, "x"), (901, "long " * 200_000, "es", "s", 5, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, root string")


def plain_manifest(rows) -> list[tuple]:
    sized = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for r in rows:
        groups[r["lang"]].append(((r["doc_id"] is not None, r["doc_id"] or 0), digest(*(
            sized(r[c]) for c in ("doc_id", "source", "lang", "n_chars", "text"))), r["doc_id"]))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [plain_tree([leaf for _, leaf, _ in sorted(groups[lang], key=lambda x: x[:2])]) for lang in order]
    root, upper = plain_tree([top for top, _ in trees])
    return sorted(((doc_id, leaf, top, root, digest(*own, *above)) for lang, (top, siblings), above in zip(order, trees, upper)
                   for (_, leaf, doc_id), own in zip(sorted(groups[lang], key=lambda x: x[:2]), siblings)), key=str)


@pytest.mark.parametrize("height", [2, 12])
def test_witnesses_equal_plain_trees(docs, monkeypatch, height):
    """Small blocks make their roots climb through several trees."""
    monkeypatch.setattr(merkle, "HEIGHT", height)
    made = merkle.document_manifest(docs).withColumns(
        {"proof": merkle.witness_digest("witness"), "folded": merkle.folded("leaf", "witness")}).collect()
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in made), key=str) == plain_manifest(docs.collect())
    assert all(r["folded"] == r["root"] for r in made)


def test_changed_rows_do_not_fold_to_the_root(docs):
    claimed = merkle.document_digest(docs["n_chars"] + 1)
    checked = merkle.document_manifest(docs.select("*", docs["n_chars"].alias("n")), claimed=claimed, n=docs["n_chars"])
    for r in checked.withColumn("folded", merkle.folded("claimed", "witness")).collect():
        assert (r["folded"] == r["root"]) == (r["n"] is None)


def test_one_row_is_its_own_root(docs):
    row = merkle.document_manifest(docs.where("doc_id = 901")).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["witness"] == []


def test_no_rows_give_an_empty_manifest(docs):
    assert merkle.document_manifest(docs.limit(0)).count() == 0
