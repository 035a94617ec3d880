"""Finds licence statements in texts with a trained paragraph classifier.

A logistic regression over word n-grams tells licence families apart and from other text. Its sparse
weights become constants of a Spark expression that scores every paragraph in place. A prediction
counts if it is more certain than on almost all ordinary paragraphs and if the paragraph holds most of
one of the family's statements. Statements may be wrapped over neighbouring lines. SPDX lines name their
licence by an identifier, which is looked up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read
from vitrine.llm.secret_scan import let

# Usual short statements of each licence family and the beginnings of its full notices.
STATEMENTS = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "This file is distributed under the terms of the Apache License 2.0."],
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.",
             "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "bsd": ["Released under the BSD License.", "Redistribution and use in source and binary forms are permitted."],
    "cc-by": ["Licensed under CC BY 4.0.", "Licensed under the Creative Commons Attribution 4.0 License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "Licensed under Creative Commons Attribution NonCommercial 4.0."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "Licensed under Creative Commons Attribution ShareAlike 4.0."],
    "cc0": ["Released under CC0 1.0.", "Dedicated to the public domain under CC0 1.0 Universal."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "Distributed under the GNU GPL.",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "isc": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3.", "Distributed under the GNU LGPL.",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License 2.0."],
    "mit": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person."],
    "reserved": ["All rights reserved.", "No part of this text may be reproduced without permission."],
}
# Beginnings of SPDX identifiers, longer ones first where one begins another.
SPDX = {"apache-": "apache", "agpl-": "agpl", "lgpl-": "lgpl", "gpl-": "gpl", "mpl-": "mpl", "bsd-": "bsd", "isc": "isc", "mit": "mit",
        "cc0-": "cc0", "cc-by-nc-": "cc-by-nc", "cc-by-sa-": "cc-by-sa", "cc-by-": "cc-by"}
SPAN = 4  # lines over which a statement may be wrapped
OTHER = "other"
GAPS = r"[^a-z0-9]+"


class LicenceModel(NamedTuple):
    families: list[str]
    grams: list[str]
    weights: list[list[float]]  # for each gram and, at last, for any paragraph: one per family and for other text
    least: float


def word_grams(text: str) -> list[str]:
    words = [w for w in re.split(GAPS, text.lower()) if w]
    return list(dict.fromkeys([*words, *(f"{a} {b}" for a, b in zip(words, words[1:], strict=False))]))


def train(ordinary: Sequence[str], copies: int = 40, steps: int = 300, seed: int = 0) -> LicenceModel:
    """Fits the classifier on statements, partly hidden and among ordinary words, and on ordinary paragraphs.

    One half of ``ordinary`` is learnt from. Of the other, one in a thousand may look like a licence.
    """
    rng, families = np.random.default_rng(seed), sorted(STATEMENTS)
    grams = sorted({g for s in STATEMENTS.values() for t in s for g in word_grams(t)})
    place = {g: i for i, g in enumerate(grams)}
    texts, labels = [*ordinary[::2]], [len(families)] * len(ordinary[::2])
    for label, family in enumerate(families):
        for statement in STATEMENTS[family]:
            for i in range(copies):
                words = statement.split()
                kept = [w for w in words if i == 0 or rng.random() > 0.1]
                around = ordinary[rng.integers(len(ordinary))].split()[:20] if len(ordinary) and i % 2 else []
                texts.append(" ".join([*around, *kept]))
                labels.append(label)
    for gram in grams:  # single words of the statements are no licence
        if " " not in gram:
            texts.append(gram)
            labels.append(len(families))

    def table(paragraphs: Sequence[str]) -> np.ndarray:
        x = np.zeros((len(paragraphs), len(grams) + 1))
        x[:, -1] = 1
        for row, text in enumerate(paragraphs):
            x[row, [place[g] for g in word_grams(text) if g in place]] = 1
        return x

    def chances(x: np.ndarray) -> np.ndarray:
        z = np.exp(x @ w - (x @ w).max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    x, y = table(texts), np.eye(len(families) + 1)[labels]
    share = 1 / np.maximum(y.sum(0), 1) @ y.T  # each class weighs the same
    w = np.zeros((x.shape[1], y.shape[1]))
    for _ in range(steps):
        w += 4 * (x.T @ ((y - chances(x)) * share[:, None]) / y.shape[1] - 1e-4 * w)
    unseen = chances(table(ordinary[1::2]))[:, :-1].max(1) if len(ordinary) > 1 else np.zeros(1)
    return LicenceModel(families, grams, w.round(4).tolist(), max(0.5, float(np.quantile(unseen, 0.999))))


def constant(value, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def spdx_licence(line: Column) -> Column:
    """The licence family that an SPDX line names, or null."""
    name = F.regexp_extract(F.lower(line), r"spdx-license-identifier:[\s(]*([a-z0-9.+-]+)", 1)
    return F.when(F.lower(line).contains("spdx-license-identifier"),
                  let(name, lambda n: F.coalesce(*(F.when(n.startswith(k), F.lit(v)) for k, v in SPDX.items()))))


def known_grams(line: Column, model: LicenceModel) -> Column:
    """The n-grams of ``line`` that the model has weights for."""
    words = F.filter(F.split(F.lower(line), GAPS), lambda w: w != "")
    grams = let(words, lambda w: F.concat(w, F.zip_with(
        w, F.slice(w, F.lit(2), F.greatest(F.size(w) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))))
    return F.array_intersect(constant(model.grams, "array<string>"), grams)


def licence_of(known: Column, model: LicenceModel, least_held: float = 0.7) -> Column:
    """The licence family that a paragraph with these ``known`` n-grams states, or null."""
    other = len(model.families)
    weights = F.map_from_arrays(constant(model.grams, "array<string>"), constant(model.weights[:-1], "array<array<double>>"))
    statements = constant([[word_grams(t) for t in STATEMENTS[f]] for f in model.families], "array<array<array<string>>>")

    def classify(known: Column) -> Column:
        """``known``: the paragraph's n-grams that the model has weights for."""
        found = F.transform(known, lambda g: weights[g])
        scores = F.transform(constant(model.weights[-1], "array<double>"),
                             lambda bias, i: F.aggregate(found, bias, lambda a, x: a + x[i]))
        return let(scores, lambda s: let(F.array_max(F.slice(s, 1, other)), lambda top: let(
            F.array_position(s, top).cast("int"), lambda at: F.when(
                (F.exp(top) / F.aggregate(s, F.lit(0.0), lambda a, x: a + F.exp(x)) >= model.least)
                & F.exists(statements[at - 1], lambda t: F.size(F.array_intersect(t, known)) >= least_held * F.size(t)),
                constant(model.families, "array<string>")[at - 1]))))

    # A text that holds most of a statement has two of its words in order.
    return F.when((F.size(known) > 2) & F.exists(known, lambda g: g.contains(" ")), classify(known))


def licences_of_lines(lines: Column, model: LicenceModel) -> Column:
    """The licence family, or null, of each of ``lines``.

    A line counts if it states a licence by itself, or if it is the last from which the lines up to the next
    blank one, at most ``SPAN``, state one that none of them states alone.
    """
    def wrapped(known: Column, at: Column) -> Column:
        """Known n-grams of the lines from ``at`` on that belong together."""
        near = F.slice(known, at + 1, F.lit(SPAN))
        blank = F.array_position(F.transform(near, lambda k: k.isNull()), F.lit(True)).cast("int")
        return F.array_distinct(F.flatten(F.when(blank > 0, F.slice(near, F.lit(1), blank - 1)).otherwise(near)))

    known = F.transform(lines, lambda p: F.when(F.trim(p) != "", known_grams(p, model)))
    return let(known, lambda k: let(
        F.transform(k, lambda own, i: F.struct(licence_of(own, model).alias("own"), licence_of(wrapped(k, i), model).alias("joined"))),
        lambda found: F.transform(found, lambda x, i: F.coalesce(
            spdx_licence(lines[i]), x["own"],
            F.when(x["joined"].isNotNull()
                   & ~F.exists(F.slice(found, i + 2, F.lit(SPAN - 1)), lambda y: y["own"].eqNullSafe(x["joined"]))
                   & ~F.coalesce(F.get(found, i + 1)["joined"].eqNullSafe(x["joined"]), F.lit(False)), x["joined"])))))


def fit_licence_model(documents: DataFrame, paragraphs: int = 4_000, max_chars: int = 400) -> LicenceModel:
    """Trains on at most ``paragraphs`` ordinary paragraphs of up to ``max_chars``, chosen by hash."""
    lines = documents.select(F.explode(F.split("text", "\n")).alias("line")).where(F.length("line").between(1, max_chars))
    ordinary = lines.where(~F.lower("line").rlike("licen[cs]|copyright|rights|permi")).distinct()
    rows = ordinary.orderBy(F.xxhash64("line"), "line").limit(paragraphs).collect()
    return train([r["line"] for r in rows])


def find_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """``doc_id`` and ``licences``, the ``(paragraph, family)`` of each statement, for every row of ``documents``.

    Paragraphs are lines, counted from 0; see ``licences_of_lines`` for wrapped statements. Null and empty texts have none. Repeated rows each get their
    result; other columns are ignored.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    found = let(lines, lambda x: F.transform(licences_of_lines(x, model), lambda f, i: F.struct(i.alias("paragraph"), f.alias("family"))))
    return documents.select("doc_id", F.filter(found, lambda x: x["family"].isNotNull()).alias("licences"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of every document."""
    docs = read(spark, root, "documents")
    return find_licences(docs, fit_licence_model(docs))
