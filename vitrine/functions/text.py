"""Text helpers: trigram similarity, accent folding and word splitting, as column expressions."""

from __future__ import annotations

import regex

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are not a letter (any script, accented included) or a digit separate words.
NON_ALNUM = r"[^\p{L}\p{N}]+"

# Accented lower-case Latin letters and their unaccented forms, in pairs of equal position.
ACCENTED = "áàâãäåāéèêëēíìîïīóòôõöøōúùûüūçñýÿ"
UNACCENTED = "aaaaaaaeeeeeiiiiiooooooouuuuucnyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text, fold_accents: bool = False) -> Column:
    """Lower-cased words of a text; non-alphanumerics (``_`` and spaces included) split."""
    t = F.lower(_col(text))
    if fold_accents:
        t = F.translate(t, ACCENTED, UNACCENTED)
    return F.filter(F.split(t, NON_ALNUM), lambda w: F.length(w) > 0)


def trigrams(text) -> Column:
    """Set of trigrams of a text: each word padded with two leading and one
    trailing space, then every 3-character window. Null text gives null."""
    padded = F.transform(words(text), lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(padded, lambda p: F.transform(
        F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)))
    return F.array_distinct(F.flatten(grams))


def trigram_similarity(a: Column, b: Column) -> Column:
    """Shared trigrams over all distinct trigrams of both sets (0 when both are empty)."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(
        F.size(F.array_intersect(a, b)).cast("double") / union)


def query_trigrams(query: str) -> list[str]:
    """Trigram set of a literal query, computed once on the driver with the same
    rules as :func:`trigrams` (so the per-row plan only sees a constant array)."""
    grams: set[str] = set()
    for w in regex.split(r"[^\p{L}\p{N}]+", query.lower()):
        if w:
            p = "  " + w + " "
            grams.update(p[i:i + 3] for i in range(len(p) - 2))
    return sorted(grams)


def similarity(text, query: str) -> Column:
    """Trigram similarity of a text column to a literal query."""
    grams = query_trigrams(query)
    literal = F.array(*[F.lit(g) for g in grams]) if grams else F.array().cast("array<string>")
    return trigram_similarity(trigrams(text), literal)
