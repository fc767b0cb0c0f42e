"""Vector codes against plain arithmetic on small made-up vectors."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from cardroom.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, entries: int, rounds: int = 4, parts: int = 4):
    """Codes and errors by vec_id, and all numbers of the codebooks, by loops over single numbers."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    width = len(rows[0][1]) // parts
    cut = [[[math.floor(float(np.float32(x)) * 1024) for x in r[1][p * width:(p + 1) * width]] for p in range(parts)] for r in rows]
    books = [[own[p] for own in cut[:entries]] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(own[p], entry)), k) for k, entry in enumerate(books[p]))
                 for p in range(parts)] for own in cut]

    for _ in range(rounds):
        near = assign()
        for p in range(parts):
            members = defaultdict(list)
            for own, found in zip(cut, near):
                members[found[p][1]].append(own[p])
            for k, held in members.items():
                books[p][k] = [sum(column) // len(held) for column in zip(*held)]
    codes = {r[0]: ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found)) for r, found in zip(rows, assign())}
    return codes, [x for book in books for entry in book for x in entry]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 5, 0.3) for _ in range(8)], None if i % 4 == 0 else i % 3, "clash") for i in range(120)]
    rows += [(500 + i, list(rows[7][1]), 1, "copy") for i in range(40)]
    return rows + [(-3, None, 1, "x"), (-2, [0.5, None, *[0.0] * 6], 1, "x"), (-1, [math.nan, *[0.0] * 7], None, "x"),
                   (-4, [math.inf, *[0.0] * 7], 2, "x"), (700, [-1000.0, 1000.0, *[-0.0] * 6], 9, "far")]


def test_codes_equal_plain_arithmetic(spark, rows):
    got = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=16).collect()
    codes, numbers = plain_codes(rows, 16)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == codes
    assert {r["codebooks_sha256"] for r in got} == {sha256(",".join(map(str, numbers)).encode()).hexdigest()}
    by_label = defaultdict(int)
    for r in got:
        by_label[r["label"]] += r["error"]
    assert None in by_label and all(r["label_error"] == by_label[r["label"]] for r in got)


def test_nearest_prefers_the_first_of_equal_entries_at_any_magnitude():
    for size in (1, 1 << 20):
        numbers = np.array([[0, size], [size, size], [-size, -size]])
        book = np.array([[size, 0], [0, 0], [0, 2 * size], [-size, -size], [-size, -size]])
        entry, error = vector_codes.nearest(numbers, book)
        assert entry.tolist() == [1, 0, 3] and error.tolist() == [size * size, size * size, 0]


def test_odd_lengths_and_empty_tables(spark):
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    mixed = vector_codes.compress(frame([(1, [0.5] * 6, 1, ""), (2, [0.5] * 6 + [0.0], 1, ""), (3, [], 1, "")])).collect()
    assert {r["vec_id"]: r["error"] for r in mixed} == {1: 0, 2: 0, 3: 0}
    assert [r["code"] for r in vector_codes.compress(frame([(1, [], None, "")])).collect()] == ["00000000"]
    assert vector_codes.compress(frame([])).count() == 0
    assert vector_codes.compress(frame([(1, None, 1, "")])).count() == 0
