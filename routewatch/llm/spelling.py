"""Groups of spellings one edit apart, found through words in a reduced alphabet.

Letters are hashed to a few symbols.  Words within one edit of each other stay
within one edit when reduced, so the full one-edit neighbourhood of every
reduced word, joined with the reduced vocabulary, finds all pairs; the original
strings then decide.  A rare word's form is its most frequent neighbour, if that
one is much more frequent, and its root is where the chain of forms ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from routewatch.llm.storage import stored

RUNS = r"[a-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "01234567"
MIN_LENGTH = 6
MIN_COUNT = 5
FORM_RATIO = 5
SLIP_EVERY = 199


def without_slips(doc_id: Column, run: Column) -> Column:
    """The run, less one code point wherever the checksum of document and run is divisible by ``SLIP_EVERY``."""
    check = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    at = (check % F.length(run)).cast("int")
    return F.when(check % SLIP_EVERY == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))
                  ).otherwise(run)


def vocabulary(docs: DataFrame) -> DataFrame:
    """The frequent words of all texts with their number of occurrences ``n``.

    Words are runs of Latin letters of at least ``MIN_LENGTH`` code points; only
    A to Z are lower-cased.  Null texts have no words, repeated rows count each
    time, and a null id counts as an empty one.
    """
    low = F.translate("text", CAPITALS, CAPITALS.lower())
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(low, F.lit(RUNS), F.lit(0))).alias("run"))
    return (runs.select(without_slips(F.col("doc_id"), F.col("run")).alias("word")).where(F.length("word") >= MIN_LENGTH)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT))


def reduced(word: Column) -> Column:
    """The word with every letter hashed to one of ``SYMBOLS``."""
    letters = [chr(c) for c in (*range(0x61, 0x7B), *range(0xC0, 0x100))]
    hashed = "".join(SYMBOLS[(ord(c) * 0x9E3779B1 >> 16) % len(SYMBOLS)] for c in letters)
    return F.translate(word, "".join(letters), hashed)


def neighbourhood(word: Column) -> Column:
    """All strings within one inserted, deleted or replaced symbol of ``word``, itself included."""
    def head(at):
        return F.substring(word, F.lit(1), at)

    def tail(at):
        return F.substring(word, at + 1, F.length(word))

    places = F.sequence(F.lit(0), F.length(word) - 1)
    symbols = F.array(*map(F.lit, SYMBOLS))
    inserted = F.transform(F.sequence(F.lit(0), F.length(word)),
                           lambda at: F.transform(symbols, lambda s: F.concat(head(at), s, tail(at))))
    replaced = F.transform(places, lambda at: F.transform(symbols, lambda s: F.concat(head(at), s, tail(at + 1))))
    deleted = F.transform(places, lambda at: F.concat(head(at), tail(at + 1)))
    return F.array_distinct(F.concat(F.flatten(inserted), F.flatten(replaced), deleted))


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """Every pair of ``words`` exactly one edit apart, in both directions: ``word``, ``n``, ``near``, ``near_n``.

    Neighbourhoods are made once per reduced word and kept where the vocabulary
    has such a word.  ``words`` holds ``word`` and ``n``, each word once.
    """
    coded = stored(words.select("word", "n", reduced(F.col("word")).alias("code")), f"{folder}/codes")
    # Codes are few bytes but have large neighbourhoods, so their number of tasks must not follow their size.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    codes = coded.select("code").repartition(tasks, "code").distinct()
    close = (codes.select("code", F.explode(neighbourhood(F.col("code"))).alias("near_code"))
             .join(codes.withColumnRenamed("code", "near_code"), "near_code", "left_semi"))
    other = coded.select(*(F.col(c).alias(f"near_{c}") for c in coded.columns)).withColumnRenamed("near_word", "near")
    return (close.join(coded, "code").join(other, "near_code")
            .where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"))


def roots(forms: DataFrame, folder: str) -> DataFrame:
    """The end of each word's chain of forms, as ``word`` and ``root``.

    Every pass doubles the length of chain that is solved.  Forms are always more
    frequent than their words, so chains end and are short.
    """
    now, step, left = forms.select("word", F.col("form").alias("root")), 0, True
    while left:
        now = stored(now, f"{folder}/roots-{step}")
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        left = not now.join(onward, "root", "left_semi").isEmpty()
        now, step = now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), step + 1
    return now


def spelling_forms(words: DataFrame, folder: str) -> DataFrame:
    """Per word its ``form``, ``root``, ``n``, number of near words ``n_near`` and the form's ``form_n``.

    The form is the near word with the largest ``n`` (of equal ones the first in
    code-point order), if that is at least ``FORM_RATIO`` times the word's own.
    A word without form is its own root.  An empty vocabulary gives no rows.
    """
    words = stored(words, f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words, folder).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    follows = -F.col("best.n") >= FORM_RATIO * F.col("n")
    found = stored(found.select("word", F.when(follows, F.col("best.near")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(follows, -F.col("best.n")).alias("form_n")), f"{folder}/forms")
    ends = roots(found.where("form is not null"), folder)
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
