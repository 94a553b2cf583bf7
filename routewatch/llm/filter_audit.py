"""What each of several document filters removes, in every order they could run.

A document fails a filter or passes it, whatever ran before, so the set of
filters that it fails decides its fate under every order.  The audit marks
these sets once, counts the documents of each set, and derives all orders from
the counts.

Copies of an earlier document are found by an existential self-join: a document
is marked when some row with the same hash and the same text has a smaller id.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, functions as F

from routewatch.llm.storage import row_key, stored

PART_ROWS = 1000
WORDS = r"[^\x20\x09-\x0D]+"


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """The filters that judge a text alone: too short, repetitive, shouting, or holding symbols."""
    upper = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * upper > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(docs: DataFrame, folder: str) -> DataFrame:
    """The rows whose text also stands under a smaller ``doc_id``.

    Only texts whose hash occurs under two ids are shuffled.  The smallest id
    stands for all copies of a text, so a row meets one other row, however many
    copies there are, and copies are dealt to parts of about ``PART_ROWS``.
    Texts must not be null; rows without an id are no copies.
    """
    hashed = docs.withColumn("hash", F.xxhash64("text"))
    several = (hashed.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                          F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
               .where("low < high").select("hash", "parts"))
    several = stored(several, f"{folder}/repeated-hashes")
    again = hashed.join(several, "hash").withColumn("part_number", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    first = (again.groupBy("hash", "text", "parts").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("part_number", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    earlier = ((F.col("one.hash") == F.col("other.hash")) & (F.col("one.text") == F.col("other.text"))
               & (F.col("one.part_number") == F.col("other.part_number"))
               & (F.col("other.doc_id") < F.col("one.doc_id")))
    return again.alias("one").join(first.alias("other"), earlier, "left_semi")


def failure_sets(docs: DataFrame, folder: str) -> DataFrame:
    """Per document the filters it fails: ``part``, ``doc_id``, ``failed`` (bit 0 for A to bit 4 for E), ``rows``.

    ``part`` is the language, empty where it is null.  A null text counts as
    empty.  Rows that repeat id, text and language share one result row, and
    ``rows`` counts them.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    judged = texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORDS), F.lit(0)))
    bits = sum(F.when(fails, 1 << at).otherwise(0)
               for at, fails in enumerate(text_failures(F.col("text"), F.col("words")).values()))
    own = judged.select("doc_id", "part", row_key().alias("key"), bits.alias("failed"), F.lit(1).alias("rows"))
    copies = later_copies(texts, folder).select("doc_id", "part", row_key().alias("key"), F.lit(16), F.lit(0))
    return (own.union(copies).groupBy("doc_id", "part", "key")
            .agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows")).drop("key"))


def interactions(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, filter order and step: documents kept, removed, and failing for nothing.

    ``removed`` are the documents that the step's filter takes out, ``redundant``
    those that fail it but were gone before, and ``unique_fails`` those that no
    other filter would take.  ``good_lost`` and ``toxic_lost`` split the removed
    by their labels; of a document's repeated labels, any 1 counts.  A null id has no labels.  ``shapley``
    is the filter's share of the work: what it removes, summed over all orders.
    Every part has a row for every order and step.
    """
    marks = labels.groupBy("doc_id").agg(*(
        F.max(F.coalesce((F.col(name) == 1).cast("int"), F.lit(0))).alias(name) for name in ("quality", "toxic")))
    sets = (failures.join(marks, "doc_id", "left").groupBy("part", "failed", "quality", "toxic")
            .agg(F.sum("rows").alias("rows")))
    orders = F.array(*(F.lit("".join(order)) for order in permutations("ABCDE")))
    steps = (sets.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(5)))))

    def bit(at: int) -> Column:
        return F.call_function("shiftleft", F.lit(1), F.ascii(F.substring("filter_order", at, 1)) - ord("A"))

    own = F.element_at(F.array(*(bit(at) for at in range(1, 6))), F.col("step"))
    before = sum(F.when(F.col("step") > at, bit(at)).otherwise(0) for at in range(1, 5))
    steps = steps.withColumns({"own": own, "before": before})
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0
    removed = fails & ~gone

    def count(which: Column, rows: Column = F.col("rows")) -> Column:
        return F.sum(F.when(which, rows).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        count(~fails & ~gone).alias("kept"),
        count(removed).alias("removed"),
        count(fails & gone).alias("redundant"),
        count(F.col("failed") == F.col("own")).alias("unique_fails"),
        count(removed & (F.col("quality") == 1)).alias("good_lost"),
        count(removed & (F.col("toxic") == 1)).alias("toxic_lost"),
        # Each of a document's failed filters comes first in the same number of the 120 orders.
        count(fails, F.col("rows") * F.floor(120 / F.bit_count("failed"))).alias("shapley"))


def audit(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Audit the five filters over all documents; an empty table gives no rows."""
    return interactions(failure_sets(docs, folder), labels)
