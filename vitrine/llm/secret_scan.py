"""Finds secrets in texts with a trigram inverted index in front of the regular expressions.

Each rule's expression yields a Boolean query over trigrams. An index lists the documents that hold
each of those trigrams, the queries intersect its lists, and only the candidates are searched. Rules
without a mandatory trigram are searched for in every document. All of it is Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read
from vitrine.llm.trigram_queries import needed


class Rule(NamedTuple):
    """A kind of secret: its expression, and the fewest characters that ``group`` of a match must have."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False

    @property
    def expression(self) -> str:
        return ("(?i)" if self.any_case else "") + self.pattern


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 8, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # A run of 32 or more is matched whole, as the repetition takes all it can.
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
)
SPANS = "array<struct<start: bigint, rank: int, kind: string, end: bigint>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def with_starts(parts: Column, start: Column) -> Column:
    """Adds to each ``(gap, size, ...)`` the position ``at`` where its gap begins, the first at ``start``."""
    none = F.array().cast("array<bigint>")
    starts = F.aggregate(parts, F.struct(start.alias("at"), none.alias("out")),
                         lambda a, x: F.struct((a["at"] + x["gap"] + x["size"]).alias("at"),
                                               F.concat(a["out"], F.array(a["at"])).alias("out")),
                         lambda a: a["out"])
    return F.zip_with(parts, starts, lambda p, at: F.struct(p["gap"], p["size"], p["checked"], at.alias("at")))


def rule_table(rules: Sequence[Rule]) -> Column:
    """The rules as a constant array, so that one expression serves them all."""
    return F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(r.kind).alias("kind"), F.lit(r.expression).alias("expression"),
                              F.lit(r.group).alias("group"), F.lit(max(r.least, 1)).alias("least"))
                     for i, r in enumerate(rules)])


def rule_spans(text: Column, rule: Column, block: int = 256) -> Column:
    """Where ``rule`` matches ``text``: code points, end exclusive.

    The gaps between matches and the matches themselves add up to the text, so the running total of
    their lengths gives every start. It is taken block by block, as adding to a long array copies it.
    """
    zero = F.lit(0).cast("long")
    zipped = F.arrays_zip(F.split(text, rule["expression"], -1).alias("gap"),
                          F.regexp_extract_all(text, rule["expression"], F.lit(0)).alias("match"),
                          F.regexp_extract_all(text, rule["expression"], rule["group"]).alias("checked"))
    # The text after the last match is a gap without a match; it counts as one of no length.
    parts = F.transform(zipped, lambda z: F.struct(
        F.length(z["gap"]).cast("long").alias("gap"), F.coalesce(F.length(z["match"]), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.length(z["checked"]), F.lit(-1)).alias("checked")))

    def length(block_parts: Column) -> Column:
        return F.aggregate(block_parts, zero, lambda a, x: a + x["gap"] + x["size"])

    def placed(all_parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(all_parts), F.lit(block)),
                             lambda i: F.slice(all_parts, i, F.lit(block)))
        sized = F.transform(blocks, lambda b: F.struct(length(b).alias("gap"), zero.alias("size"), b.alias("checked")))
        return F.flatten(F.transform(with_starts(sized, zero), lambda b: with_starts(b["checked"], b["at"])))

    def span(p: Column) -> Column:
        start = p["at"] + p["gap"]
        return F.struct(start.alias("start"), rule["rank"].alias("rank"), rule["kind"].alias("kind"),
                        (start + p["size"]).alias("end"))

    return F.transform(F.filter(let(parts, placed), lambda p: p["checked"] >= rule["least"]), span)


def spans_of(text: Column, kinds: Column, rules: Sequence[Rule]) -> Column:
    """Spans in ``text`` of the rules whose kind is in ``kinds``."""
    chosen = F.filter(rule_table(rules), lambda r: F.array_contains(kinds, r["kind"]))
    return F.flatten(F.transform(chosen, lambda r: rule_spans(text, r))).cast(SPANS)


def trigram_index(documents: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Posting lists: a row ``(trigram, doc_id, text_hash)`` for each of ``trigrams`` in a document."""
    held = let(F.lower("text"), lambda t: F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(t, g)))
    return documents.select("doc_id", "text_hash", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Documents whose posting lists satisfy a rule's trigram query, with the ``kinds`` to search for."""
    here = F.collect_set("trigram")

    def holds(rule: Rule) -> Column:
        clauses = [reduce(or_, [reduce(and_, [F.array_contains("here", g) for g in sorted(grams)])
                                for grams in sorted(clause, key=sorted)]) for clause in needed(rule.pattern)]
        return reduce(and_, clauses)

    kinds = F.array_compact(F.array(*[F.when(holds(r), F.lit(r.kind)) for r in rules]))
    return (index.groupBy("doc_id", "text_hash").agg(here.alias("here"))
            .select("doc_id", "text_hash", kinds.alias("kinds")).where(F.size("kinds") > 0))


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` of secrets for every row of ``documents``.

    ``spans`` is an array of ``(start, rank, kind, end)`` in text order, ties in the order of ``rules``;
    matches of one kind don't overlap. Null and empty texts have none. Repeated rows each get their
    spans. Other columns are ignored.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    indexed = [r for r in rules if needed(r.pattern)]
    hit = F.array_compact(F.array(F.lit(None).cast("string"), *[
        F.when(F.col("text").rlike(r.expression), F.lit(r.kind)) for r in rules if r not in indexed]))
    everywhere = docs.select("doc_id", "text_hash", F.when(F.size(hit) > 0, spans_of(F.col("text"), hit, rules))
                             .otherwise(F.array().cast(SPANS)).alias("spans"))
    if not indexed:
        return everywhere.withColumn("spans", F.array_sort("spans"))
    trigrams = sorted({g for r in indexed for clause in needed(r.pattern) for grams in clause for g in grams})
    chosen = candidates(trigram_index(docs, trigrams), indexed)
    texts = docs.alias("d").join(chosen.alias("c"), _same("d", "c")).select("d.*", "kinds")
    verified = (texts.select("doc_id", "text_hash", spans_of(F.col("text"), F.col("kinds"), rules).alias("more"))
                .where(F.size("more") > 0).groupBy("doc_id", "text_hash").agg(F.first("more").alias("more")))
    return (everywhere.alias("e").join(verified.alias("v"), _same("e", "v"), "left")
            .select("e.doc_id", "e.text_hash",
                    F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast(SPANS)))).alias("spans")))


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, a digest of their spans, and all spans."""
    found = find_secrets(read(spark, root, "documents"))
    basic = F.filter("spans", lambda s: s["rank"] < 3)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(r.kind) for r in RULES[:3]]
    return found.select("doc_id", *counts, F.sha2(span_list(basic), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def mask_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[secret]") -> DataFrame:
    """``documents`` with ``mask`` in place of every secret in ``text``; overlapping secrets share one mask."""
    found = find_secrets(documents, rules).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"), F.col("spans").alias("_spans"))
    step = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def advance(a: Column, s: Column) -> Column:
        clear = F.when(s["start"] >= a["at"], F.concat(
            F.substring("text", a["at"] + 1, s["start"] - a["at"]), F.lit(mask))).otherwise("")
        return F.struct(F.concat(a["out"], clear).alias("out"), F.greatest(a["at"], s["end"]).alias("at"))

    masked = F.aggregate("_spans", step, advance,
                         lambda a: F.concat(a["out"], F.substring("text", a["at"] + 1, F.length("text"))))
    same = documents["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(documents["text"]) == found["_text"])
    return (documents.join(found, same, "left")
            .withColumn("text", F.when(F.col("_spans").isNotNull(), masked).otherwise(F.col("text")))
            .drop("_id", "_text", "_spans"))
