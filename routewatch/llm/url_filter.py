"""URL filter: listed host and path rules first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path, fitted to a small table of labelled addresses.  All of it runs in
built-in functions and Spark's own machine-learning library.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 14
MIN_BLOCK_PROBABILITY = 0.5

# Invented sites for training: what a crawl for text should leave out, and what it should keep.
UNWANTED = """
casino casino-royal online-casino mega-casino-win poker-win win-cash big-win slots-win bets sports-bets best-bets
adult adult-cams xxx-tube porn sex-chat pills cheap-meds viagra-pills free-pills
spam spam-mail link-farm content-farm ads ads-server track click-track ad-tracker
free-money cheap-loans crack-keygen warez free-downloads
""".split()
WANTED = """
agriculture animals archaeology architecture art astronomy biology books botany bridges chemistry children cities
climate coins cooking crafts dance design dictionary drawing economics education encyclopedia energy engineering
family farming festivals film fishing food forest free-software furniture games gardening geography geology health
history horses hospital housing insects journal kitchen languages law lessons letters library literature maps
mathematics medicine mountains museum music mythology nature news ocean opera painting parks philosophy photography
physics plants poetry politics pottery public-radio railways recipes religion rivers sailing school science sculpture
society sports statistics stories teachers technology theatre town-hall trains translation travel university
village walking water weather wildlife winter-sports women writing youth
""".split()
PREFIXES = ("", "www.")
PATHS = ("/", "/en/12", "/de/345.html", "/fr/6/", "/es/78", "/about")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of an address; both empty without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), capitals, capitals.lower()), part(2)


def _with_features(rows: DataFrame) -> DataFrame:
    """Add hashed character n-grams of the columns ``host`` and ``path``.

    A host counts without its top-level domain, and its words, parted by
    points or hyphens, stand between spaces.
    """
    plain = {"host": F.regexp_replace(F.regexp_replace("host", r"\.[^.]*$", ""), "[.-]", " "), "path": F.col("path")}

    def grams(name: str, size: int) -> Column:
        text = F.concat(F.lit(f"{name} "), plain[name], F.lit(" "))
        return F.transform(F.sequence(F.lit(len(name) + 1), F.greatest(F.length(text) - size + 1, F.lit(len(name) + 1))),
                           lambda at: F.concat(F.lit(name[0]), F.substring(text, at, F.lit(size))))

    every = F.concat(*(grams(name, size) for name in ("host", "path") for size in GRAM_SIZES))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="__grams", outputCol="__features")
    return hashing.transform(rows.withColumn("__grams", every))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: each ``url`` with ``unwanted`` 1 or 0."""
    sites = F.array(*(F.struct(F.lit(site).alias("site"), F.lit(label).alias("unwanted"))
                      for label, sites in ((1, UNWANTED), (0, WANTED)) for site in sites))
    each = lambda values: F.explode(F.array(*map(F.lit, values)))
    return (spark.range(0, 1, 1, 1).select(F.explode(sites).alias("row"))
            .select("row.*", each(PREFIXES).alias("prefix")).select("*", each(PATHS).alias("path"))
            .select(F.concat(F.lit("http://"), "prefix", "site", F.lit(".com"), "path").alias("url"), "unwanted"))


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier to a small table of ``url`` and ``unwanted`` (1 or 0), which must hold both labels.

    Rows without a label are left out.
    """
    host, path = host_and_path(F.col("url"))
    table = labelled.where(F.col("unwanted").isNotNull()).select(
        host.alias("host"), path.alias("path"), F.col("unwanted").cast("double").alias("label"))
    return LogisticRegression(featuresCol="__features", regParam=0.01, maxIter=50, rawPredictionCol="__raw",
                              probabilityCol="__probability", predictionCol="__prediction").fit(_with_features(table))


def judge(pages: DataFrame, rules: list[Rule], model: LogisticRegressionModel, key: str = "page_id") -> DataFrame:
    """Host, path, fitting rule and verdict of every page's ``url``.

    Of the rules that fit, the one with the longest host and path decides;
    ``rules`` is a short list that becomes part of the plan.  Pages without a
    fitting rule are blocked when the classifier gives at least 0.5.  A null
    address, or one without ``://``, has an empty host and path and is judged
    by the classifier.  Repeated rows are kept.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(key, host.alias("host"), path.alias("path"))
    longest = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = lambda r: (((F.col("host") == r.host) | F.endswith(F.col("host"), F.lit(f".{r.host}")))
                      & F.startswith(F.col("path"), F.lit(r.path)))
    rule = F.coalesce(*(F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for r in longest), F.lit(None)) if longest else F.struct(
        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    scored = model.transform(_with_features(rows.withColumn("__rule", rule)))
    chance = vector_to_array("__probability")[1]
    return scored.select(key, "host", "path", F.col("__rule.rule").alias("rule"), F.coalesce(
        F.col("__rule.verdict"), F.when(chance >= MIN_BLOCK_PROBABILITY, "block").otherwise("allow")).alias("verdict"),
        chance.alias("unwanted_probability"))
