"""From raw documents to token ids: the corpus operators as one pipeline.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before it kept, and returns what it keeps itself.  ``run`` applies all stages
to the ``documents`` table of a folder and stores every stage's result, so a
lost executor never costs more than one stage.
"""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from routewatch.llm import decontaminate, line_dedup, pieces, quality, simhash
from routewatch.llm.storage import stored
from routewatch.session import run_dir


def with_length(docs: DataFrame) -> DataFrame:
    """Keep the character count true where a stage has changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the trained classifier.

    Null and empty texts fail; repeated rows are judged alike, each by itself.
    """
    return quality.good_documents(docs, quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds.

    No row goes, but a text may become empty; null texts stay null, and
    repeated rows are shortened alike.
    """
    return with_length(line_dedup.dedup_lines(docs, run_dir(spark, "line_dedup")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group.

    Texts without a word, null ones too, form such groups like any other; of
    repeated rows one stays.
    """
    return simhash.one_per_group(docs, run_dir(spark, "simhash"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark; null and empty texts hold none and stay."""
    return decontaminate.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The vocabulary pieces of each row, with its id, language and source; null and empty texts have none."""
    vocabulary = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(docs, vocabulary, tuple(c for c in ("doc_id", "lang", "source") if c in docs.columns))


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_repeated_passages),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage reads the stored result of the last."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
