"""Find licence statements in documents and name their families.

A **trained paragraph classifier**, logistic regression over sparse runs of one to three words,
tells ordinary text, each licence family, and statements of some other licence apart. It is
trained here on the notices below, shortened and with words changed, on made-up licence names as
the unknown class, and on paragraphs of the corpus as ordinary text; part of these is held back to
calibrate its probabilities. A family is reported only when a comparison with its notices
confirms it, otherwise the statement counts as unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardroom.sources.tables import read_table

# The notices by which works state their licence, by family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "mit": ["Released under the MIT License.", "This project is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "bsd": ["Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "public-domain": ["This work is released into the public domain.", "Dedicated to the public domain under CC0 1.0 Universal."],
    "proprietary": ["All rights reserved.", "Copyright, all rights reserved. No part may be reproduced without permission."],
}
# Statements of other licences, or in other words than the notices above.
OTHER_STATEMENTS = [
    "CC BY-SA 4.0", "CC-BY-SA 3.0", "Creative Commons Attribution-ShareAlike 4.0 International", "GPLv3 or later", "GPLv2", "LGPL-2.1", "AGPLv3",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "MIT-Lizenz", "Lizenziert unter der Apache-Lizenz", "Alle Rechte vorbehalten", "Licencia Creative Commons", "Todos los derechos reservados",
    "Licence Creative Commons", "Tous droits réservés", "Licenza Creative Commons", "CC0 1.0 Universal"]
ORDINARY, UNKNOWN = "none", "unknown"
PARAGRAPH_SAMPLE = 2_000
VARIANTS = 40
CONFIRMED_SHARE = 0.6
NEAR_CHARS = 240
_WORD = re.compile(r"[^\W_]+")
_CUE = re.compile(r"licen[cs]e|rights\s+reserved|public\s+domain|permission\s+is|redistribut|\bcc0?\s+by|dedicated\s+to", re.I)


def word_runs(text: str) -> set[str]:
    words = _WORD.findall(text.lower())
    return {" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


@dataclass
class LicenseModel:
    classes: list[str]
    weights: dict[str, np.ndarray]
    bias: np.ndarray

    def probabilities(self, text: str) -> np.ndarray:
        words = [w if w in self.weights else "" for w in _WORD.findall(text.lower())]  # a run weighs only if its words do
        runs = {" ".join(words[i:i + n]) for i, w in enumerate(words) if w for n in (1, 2, 3) if i + n <= len(words)}
        found = [self.weights[r] for r in runs if r in self.weights]
        logits = self.bias + (np.sum(found, axis=0) if found else 0)
        e = np.exp(logits - logits.max())
        return e / e.sum()

    def family(self, paragraph: str) -> tuple[str, float] | None:
        """The licence a paragraph states and its probability; None for ordinary text."""
        p = self.probabilities(paragraph)
        if p[self.classes.index(ORDINARY)] >= 0.5:
            return None
        best = self.classes[int(p.argmax())]
        if best in NOTICES:
            own = word_runs(paragraph)
            alike = max(len(own & known) / len(known) for known in map(word_runs, NOTICES[best]))
            if alike >= CONFIRMED_SHARE:
                return best, float(p.max())
        return UNKNOWN, float(1 - p[self.classes.index(ORDINARY)])


def statements(text: str) -> Iterator[tuple[int, str]]:
    """All paragraphs (number, text) that hold a word; a long one in pieces that overlap by half.

    What is near a common phrase of licences is also given by itself, so that it is seen whole.
    """
    cued = _CUE.search(text)
    for number, paragraph in enumerate(text.split("\n")):
        done = -1
        for cue in _CUE.finditer(paragraph) if cued else ():
            if cue.start() > done:
                done = cue.start() + NEAR_CHARS
                yield number, paragraph[max(0, cue.start() - NEAR_CHARS // 4):done]
        if paragraph and not paragraph.isspace():
            for at in range(0, max(1, len(paragraph) - NEAR_CHARS // 2), NEAR_CHARS // 2):
                yield number, paragraph[at:at + NEAR_CHARS]


def train(docs: DataFrame, seed: int = 0) -> LicenseModel:
    """Fit the classifier; ordinary text comes from at most PARAGRAPH_SAMPLE documents."""
    rng = np.random.default_rng(seed)
    made_up = ["zeta", "northwind", "orchard", "blue river", "quantum", "harbour", "meridian", "cobalt"]  # no real licences
    rows: list[tuple[set[str], str]] = []
    for family, notices in NOTICES.items():
        for notice in notices:
            words = notice.split()
            for n in range(VARIANTS):
                kept = [w for w in words if n == 0 or rng.random() > 0.1]
                rows.append((word_runs(" ".join(kept)), family))
    for name in made_up:
        for form in ("Licensed under the {} License, version {}.", "This work is licensed under the terms of the {} licence {}.", "Released under the {} License {}."):
            rows += [(word_runs(form.format(name, v)), UNKNOWN) for v in range(1, 6)]
    rows += [(word_runs(statement), UNKNOWN) for statement in OTHER_STATEMENTS for _ in range(VARIANTS // 4)]
    sample = docs.where("text IS NOT NULL").select("doc_id", F.substring("text", 1, 2000).alias("text")).orderBy(F.xxhash64("doc_id")).limit(PARAGRAPH_SAMPLE)
    plain = [p for r in sample.collect() for p in r["text"].split("\n") if p and not _CUE.search(p)]
    rows += [(word_runs(p[:400]), ORDINARY) for p in plain[:PARAGRAPH_SAMPLE]] + [(set(), ORDINARY)]

    classes = [ORDINARY, UNKNOWN, *NOTICES]
    stated = sorted(set().union(*(runs for runs, c in rows if c != ORDINARY)))
    at = {run: i for i, run in enumerate(stated)}
    x, y = np.zeros((len(rows), len(stated)), "f4"), np.zeros((len(rows), len(classes)), "f4")
    for i, (runs, family) in enumerate(rows):
        x[i, [at[r] for r in runs if r in at]] = 1
        y[i, classes.index(family)] = 1
    held = rng.random(len(rows)) < 0.2
    weights, bias = np.zeros((len(stated), len(classes)), "f4"), np.zeros(len(classes), "f4")

    def predicted(rows_x: np.ndarray, scale: float = 1.0) -> np.ndarray:
        logits = scale * (rows_x @ weights + bias)
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    for _ in range(300):
        error = (predicted(x[~held]) - y[~held]) / (~held).sum()
        weights -= 2.0 * (x[~held].T @ error + 1e-4 * weights)
        bias -= 2.0 * error.sum(axis=0)
    scale = min(np.arange(0.5, 4.1, 0.25), key=lambda s: -np.log((predicted(x[held], s) * y[held]).sum(axis=1) + 1e-9).sum())
    return LicenseModel(classes, {run: scale * weights[i] for run, i in at.items()}, scale * bias)


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """The licence statements in documents: doc_id, paragraph (line number), license, probability.

    docs: doc_id and text. A document can have none or several; a null text has none, and a
    repeated row repeats its statements.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                best: dict[int, tuple[str, float]] = {}
                for number, paragraph in statements(text):
                    found = model.family(paragraph)
                    if found and (number not in best or (best[number][0] == UNKNOWN, -best[number][1]) > (found[0] == UNKNOWN, -found[1])):
                        best[number] = found
                rows += [(doc_id, number, *found) for number, found in best.items()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.string(), pa.float64()))],
                ["doc_id", "paragraph", "license", "probability"])

    return docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL").mapInArrow(
        scan, "doc_id long, paragraph int, license string, probability double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence statement in the documents."""
    docs = read_table(spark, tables_dir, "documents")
    return find_licenses(docs, train(docs))
