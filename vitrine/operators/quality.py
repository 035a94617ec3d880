"""Constraint checks and reconciliation as batch jobs over whole tables.

Row rules, keys and references that a database enforces row by row become
aggregates, anti-joins and tagged frames here, so a whole table is checked in
one pass and bad rows can be reported or quarantined instead of aborting a load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ranking import distributed_rank
from vitrine.operators.curation import ORDER_STATUSES, PAYMENT_TYPES

STATE_PATTERN = r"^[A-Z]{2}\z"


def _fails(check: Column) -> Column:
    """A CHECK passes when it holds *or yields null*; it fails only when false."""
    return F.coalesce(~check, F.lit(False))


def row_rules(tables: Mapping[str, DataFrame]) -> dict[str, dict[str, Column]]:
    """The declared row rules per raw table as failure predicates."""
    return {
        "customers": {"zip_not_null": F.col("customer_zip_code_prefix").isNull(),
                      "state_pattern": _fails(F.col("customer_state").rlike(STATE_PATTERN))},
        "sellers": {"state_pattern": _fails(F.col("seller_state").rlike(STATE_PATTERN))},
        "geo_points": {"lat_range": _fails(F.col("geolocation_lat").between(-33.75, 5.27)),
                       "lng_range": _fails(F.col("geolocation_lng").between(-73.99, -34.73))},
        "order_headers": {"status_enum": _fails(F.col("order_status").isin(*ORDER_STATUSES))},
        "order_items": {"item_id_positive": _fails(F.col("order_item_id") > 0),
                        "price_nonnegative": _fails(F.col("price") >= 0),
                        "freight_nonnegative": _fails(F.col("freight_value") >= 0)},
        "order_payments": {"sequence_positive": _fails(F.col("payment_sequential") >= 1),
                           "type_enum": _fails(F.col("payment_type").isin(*PAYMENT_TYPES)),
                           "installments_positive": _fails(F.col("payment_installments") >= 1),
                           "value_positive": _fails(F.col("payment_value") > 0)},
        "order_reviews": {"score_range": _fails(F.col("review_score").between(1, 5))},
        "promotions": {"discount_range": _fails(F.col("discount_pct").between(0, 100))},
    }


def check_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Raw rows breaking each row rule, one pass per table, zero counts included."""
    out = None
    for table, rules in row_rules(tables).items():
        agg = tables[table].agg(*[F.count_if(pred).alias(name) for name, pred in rules.items()])
        stack = ", ".join(f"'{n}', `{n}`" for n in rules)
        part = agg.selectExpr(f"stack({len(rules)}, {stack}) as (rule, failed_rows)").select(
            F.lit(table).alias("table_name"), "rule", F.col("failed_rows").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def key_text(c: Column, is_timestamp: bool) -> Column:
    """Key part as text; timestamps as 'yyyy-MM-dd HH:mm:ss' plus '.ffffff' when fractional."""
    if not is_timestamp:
        return c.cast("string")
    micros = F.unix_micros(c) % 1_000_000
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), frac)


def check_unique(keys: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Every key value occurring in two or more rows; a key with a null part never collides."""
    out = None
    for table, df, cols in keys:
        types = dict(df.dtypes)
        non_null = F.lit(True)
        for c in cols:
            non_null = non_null & F.col(c).isNotNull()
        counts = df.where(non_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")) \
                   .where(F.col("occurrences") > 1)
        text = F.concat_ws("|", *[key_text(F.col(c), types[c].startswith("timestamp")) for c in cols])
        part = counts.select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_name"),
                             text.alias("key_value"), F.col("occurrences").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def check_foreign_keys(relations: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """PASS/FAIL and orphan child rows (repeats included) per (name, child, column, parent, column)."""
    out = None
    for name, child, ccol, parent, pcol in relations:
        keys = parent.select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        orphans = child.select(F.col(ccol).alias("_k")).join(keys, "_k", "left_anti")
        part = orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
            F.lit(name).alias("relation"), F.col("orphan_rows").cast("bigint"),
            F.when(F.col("orphan_rows") == 0, "PASS").otherwise("FAIL").alias("status"))
        out = part if out is None else out.unionByName(part)
    return out


def apply_delete_policy(products: DataFrame, items: DataFrame, promotions: DataFrame,
                        request: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Effect of deleting the products matching ``request``: items restrict the
    delete, promotions cascade with it.

    Returns (outcome per requested product, remaining products, remaining promotions).
    """
    asked = products.where(request).select("product_id").distinct()
    refs = items.join(asked, "product_id", "left_semi").groupBy("product_id").agg(F.count(F.lit(1)).alias("item_rows"))
    promos = promotions.join(asked, "product_id", "left_semi").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("promos"))
    outcome = (asked.join(refs, "product_id", "left").join(promos, "product_id", "left")
               .select("product_id",
                       F.when(F.coalesce("item_rows", F.lit(0)) > 0, "blocked").otherwise("deleted").alias("outcome"),
                       F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows"),
                       F.when(F.coalesce("item_rows", F.lit(0)) > 0, F.lit(0))
                       .otherwise(F.coalesce("promos", F.lit(0))).cast("bigint").alias("promotions_removed")))
    deleted = outcome.where(F.col("outcome") == "deleted").select("product_id")
    return (outcome, products.join(deleted, "product_id", "left_anti"),
            promotions.join(deleted, "product_id", "left_anti"))


def find_promotion_overlaps(promotions: DataFrame, block: int = 10_000) -> DataFrame:
    """Pairs of promotions on one product whose half-open periods share an instant.

    A null start or end is unbounded; empty and inverted periods overlap
    nothing; touching periods do not overlap. The promotions of a product are
    numbered by start. Those that start inside a promotion's period then have
    consecutive numbers: from its own to the number of starts before its end.
    So exactly the overlapping pairs are joined, each by its earlier promotion,
    however long the periods are. Numbers are written out ``block`` at a time.
    """
    start, end = F.unix_micros("period.start"), F.unix_micros("period.end")
    events = (promotions.where("product_id is not null and (period.start is null or period.end is null or period.end > period.start)")
              .select(F.monotonically_increasing_id().alias("row"), "product_id", "promotion_id", "period")
              .select("*", F.explode(F.array(
                  F.struct(F.coalesce(start, F.lit(-2**63)).alias("at"), F.lit(1).alias("starts")),
                  F.struct(F.coalesce(end, F.lit(2**63 - 1)).alias("at"), F.lit(0).alias("starts")))).alias("event"))
              .select("*", "event.*").drop("event"))
    # At equal times ends come first, as a period does not hold its end.
    counted = distributed_rank(events, [F.col(c) for c in ("at", "starts", "row")], ["product_id"], "starts")
    numbered = counted.groupBy("row", "product_id", "promotion_id", "period").agg(
        F.max(F.when(F.col("starts") == 1, F.col("_rank_lo"))).alias("number"),
        F.max(F.when(F.col("starts") == 0, F.col("_rank_lo"))).alias("following"))
    blocks = numbered.where(F.col("following") > F.col("number") + 1).withColumn(
        "block", F.explode(F.sequence(F.col("number") + 1, F.col("following") - 1, F.lit(block).cast("long"))))
    earlier = blocks.select("product_id", F.explode(F.sequence("block", F.least(F.col("block") + block, "following") - 1)).alias("number"),
                            F.col("promotion_id").alias("other"), F.col("period.end").alias("other_end"))
    return (numbered.join(earlier, ["product_id", "number"]).where(F.col("promotion_id") != F.col("other"))
            .select("product_id", F.least("promotion_id", "other").alias("promotion_id_a"),
                    F.greatest("promotion_id", "other").alias("promotion_id_b"), F.col("period.start").alias("overlap_start"),
                    F.least("period.end", "other_end").alias("overlap_end")))


def document_rule_failures(docs: DataFrame) -> Column:
    """Names of every validator rule an order document breaks, ascending."""
    items = F.col("items")
    rules = {
        "customer_id_present": F.col("customer.customer_id").isNull(),
        "item_values": F.coalesce(~F.forall(items, lambda x: x["price"].isNotNull() & x["freight_value"].isNotNull()
                                            & (x["price"] >= 0) & (x["freight_value"] >= 0)), F.lit(True)),
        "items_min_one": F.coalesce(F.size(items) < 1, F.lit(True)),
        "payment_total_nonnegative": F.coalesce(F.col("payment_total") < 0, F.lit(True)),
        "purchase_date_present": F.col("purchase_date").isNull(),
        "review_score_range": F.coalesce(~F.col("review_score").between(1, 5), F.lit(False)),
        "state_pattern": ~F.coalesce(F.col("customer.state").rlike(STATE_PATTERN), F.lit(False)),
        "status_enum": ~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False)),
    }
    return F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in sorted(rules.items())]))


def validate_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order documents into (valid, quarantined with ``failed_rules``)."""
    tagged = docs.withColumn("failed_rules", document_rule_failures(docs))
    bad = F.size("failed_rules") > 0
    return tagged.where(~bad).drop("failed_rules"), tagged.where(bad)


def reconcile_counts(source: DataFrame, target: DataFrame, by: str = "status") -> DataFrame:
    """Counts per value of ``by`` on both sides (missing = 0), difference and a match flag."""
    s = source.groupBy(F.col(by).alias("_sk")).agg(F.count(F.lit(1)).alias("source_count"))
    t = target.groupBy(F.col(by).alias("_tk")).agg(F.count(F.lit(1)).alias("target_count"))
    j = s.join(t, F.col("_sk").eqNullSafe(F.col("_tk")), "full_outer").select(
        F.coalesce("_sk", "_tk").alias(by), F.coalesce("source_count", F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce("target_count", F.lit(0)).cast("bigint").alias("target_count"))
    return j.withColumn("difference", F.abs(F.col("source_count") - F.col("target_count"))) \
            .withColumn("matches", F.col("difference") == 0)


def sync_coverage(source_ids: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Both totals and target / source x 100 (null when the source is empty)."""
    s = source_ids.agg(F.countDistinct(source_ids.columns[0])).scalar()
    t = target_ids.agg(F.count(F.lit(1))).scalar()
    return source_ids.sparkSession.range(1).select(
        s.cast("bigint").alias("source_total"), t.cast("bigint").alias("target_total"),
        (t * 100.0 / F.when(s > 0, s)).alias("coverage_pct"))


LETTERS = "abcdefghijklmnopqrstuvwxyz"


def repair_states(table: DataFrame, column: str) -> tuple[Column, Column, Column]:
    """For state codes in ``column``: which break the pattern, what replaces them, and whether that keeps it."""
    fixed = F.translate(F.trim(column), LETTERS, LETTERS.upper())
    return ~F.col(column).rlike(STATE_PATTERN), fixed, fixed.rlike(STATE_PATTERN)


def repair_categories(products: DataFrame, categories: DataFrame) -> tuple[DataFrame, tuple[Column, Column, Column]]:
    """``products`` with columns for the same three questions about their category names, and these columns."""
    names = categories.select("product_category_name").dropna().distinct()
    fixed = F.translate(F.trim("product_category_name"), LETTERS.upper(), LETTERS)
    tagged = (products.withColumn("_fixed", fixed)
              .join(names.select(F.col("product_category_name").alias("_known")), F.col("product_category_name") == F.col("_known"), "left")
              .join(names.select(F.col("product_category_name").alias("_valid")), F.col("_fixed") == F.col("_valid"), "left"))
    return tagged, (F.col("product_category_name").isNotNull() & F.col("_known").isNull(), F.col("_fixed"), F.col("_valid").isNotNull())


def retire_categories(categories: DataFrame, products: DataFrame, request: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deletes the categories matching ``request``; their products stay and lose their category.

    Returns (products cleared per deleted category, remaining categories, all products).
    """
    gone = categories.where(request).select("product_category_name").distinct()
    uses = products.groupBy("product_category_name").agg(F.count("*").alias("n"))
    cleared = gone.join(uses, "product_category_name", "left").select(
        "product_category_name", F.coalesce("n", F.lit(0)).alias("products_cleared"))
    marked = products.join(gone.withColumnRenamed("product_category_name", "_gone"),
                           F.col("product_category_name") == F.col("_gone"), "left")
    kept = marked.withColumn("product_category_name", F.when(F.col("_gone").isNull(), F.col("product_category_name"))).drop("_gone")
    return cleared, categories.where(~F.coalesce(request, F.lit(False))), kept


def one_document_per_key(candidates: DataFrame, key: str, rules: Mapping[str, Column]) -> DataFrame:
    """One of the candidates for each ``key``, a passing one where there is one, with ``failed_rules``.

    ``rules`` are failure predicates. ``failed_rules`` is empty if any candidate passes; otherwise it names
    every rule that any candidate breaks, ascending.
    """
    names = sorted(rules)
    tagged = candidates.select(*candidates.columns, *[rules[n].alias(f"_{n}") for n in names])
    fails = F.greatest(*[F.col(f"_{n}") for n in names], F.lit(False))
    rest = [c for c in candidates.columns if c != key]
    best = tagged.groupBy(key).agg(F.min(F.struct(fails.alias("_fails"), *rest)).alias("_best"), *[F.max(f"_{n}").alias(f"_{n}") for n in names])
    broken = F.array_compact(F.array(*[F.when(F.col(f"_{n}"), F.lit(n)) for n in names]))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in rest],
                       F.when(F.col("_best._fails"), broken).otherwise(F.array().cast("array<string>")).alias("failed_rules"))


def geolocation_rules() -> dict[str, Column]:
    """Failure predicates of geolocation documents; a missing value fails."""
    return {"zip_range": ~F.coalesce(F.col("zip_code_prefix").between(1000, 99999), F.lit(False)),
            "city_length": ~F.coalesce(F.length("city") <= 60, F.lit(False)),
            "state_pattern": ~F.coalesce(F.col("state").rlike(STATE_PATTERN), F.lit(False))}


def review_rules() -> dict[str, Column]:
    return {"score_range": ~F.coalesce(F.col("review_score").between(1, 5), F.lit(False))}


__all__ = ["check_rows", "check_unique", "check_foreign_keys", "apply_delete_policy", "find_promotion_overlaps",
           "validate_documents", "reconcile_counts", "sync_coverage", "repair_states", "repair_categories", "retire_categories",
           "one_document_per_key", "geolocation_rules", "review_rules"]
