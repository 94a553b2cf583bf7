"""Destination names that probably mean the same place: typing errors, lost accents, stray spaces."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The characters with the Unicode property White_Space.
WHITE_SPACE = re.compile(r"[\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_form(text: str) -> str:
    """The text without accents, in lower case, with single spaces and none at its ends."""
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return WHITE_SPACE.sub(" ", bare.lower()).strip(" ")


@F.pandas_udf(StringType())
def _plain(texts: pd.Series) -> pd.Series:
    return texts.map(plain_form)


def similar_destinations(master: DataFrame) -> DataFrame:
    """Pairs of destination texts whose plain forms are equal or one character apart.

    Two forms within one edit of each other are equal after taking at most one
    character from each.  So every form is listed under itself and under each
    shorter form, and only names that meet there are compared.
    """
    names = master.groupBy("destination").agg(F.count(F.lit(1)).alias("records")).withColumn("plain", _plain("destination"))
    shorter = F.transform(F.sequence(F.lit(0), F.length("plain") - 1), lambda at: F.concat(
        F.substring("plain", F.lit(1), at), F.substring("plain", at + 2, F.length("plain"))))
    keys = F.when(F.col("plain") == "", F.array("plain")).otherwise(F.array_distinct(F.concat(F.array("plain"), shorter)))
    listed = names.withColumn("key", F.explode(keys))
    sides = [listed.select("key", *(F.col(c).alias(f"{c}_{side}") for c in names.columns)) for side in "ab"]
    pairs = (sides[0].join(sides[1], "key").where("destination_a < destination_b").drop("key").distinct()
             .withColumn("distance", F.levenshtein("plain_a", "plain_b", 1)))
    return pairs.where("distance >= 0").select("destination_a", "destination_b", "distance", "records_a", "records_b")
