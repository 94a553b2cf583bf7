"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, folder)`` and works on whole tables and texts.
``documents`` has ``doc_id`` and ``text``, ``labels`` a 0/1 ``quality`` by
document, ``pages`` a ``page_id``, ``url`` and ``html``, and ``benchmark`` the
test items that must not be trained on.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from routewatch.llm import (decontaminate, filter_audit, kernel_quality, line_dedup, ngram_model, personal_data, pieces,
                            quality, simhash, spelling, token_files, url_filter, warc)
from routewatch.llm.storage import stored
from routewatch.session import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures, quality probability and verdict of every document."""
    docs = table(spark, folder, "documents")
    model = quality.train(docs, table(spark, folder, "labels"))
    return quality.quality_rules(docs, model)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them.

    The last seventh, by a checksum of the id, is held out from training.
    """
    docs = table(spark, folder, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = ngram_model.train(docs.where(~held), run_dir(spark, "ngram_model"))
    return (ngram_model.score(docs, model)
            .select("doc_id", held.alias("held_out"), "n_tokens", "n_known",
                    F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = table(spark, folder, "documents")
    return (simhash.near_duplicates(docs, run_dir(spark, "simhash"))
            .select("doc_id", "fingerprint", "component_id"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return line_dedup.dedup_lines(table(spark, folder, "documents"), run_dir(spark, "line_dedup"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in documents, with the edits between item and text."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def piece_ids(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """The vocabulary pieces of every document, and the text decoded from them."""
    vocabulary = pieces.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.decode(pieces.encode(table(spark, folder, "documents"), vocabulary), vocabulary)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each page's payload record."""
    path = run_dir(spark, "warc")
    warc.write_pages(table(spark, folder, "pages"), f"{path}/archives")
    found = warc.captures(warc.read_records(spark, f"{path}/archives", payloads=False))
    return (warc.page_payloads(stored(found, f"{path}/captures"))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


URL_RULES = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/"),
             url_filter.Rule("block", "example.com", "/de/"), url_filter.Rule("allow", "org", "/fr/")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by rule or by the trained classifier."""
    return url_filter.judge(table(spark, folder, "pages"), URL_RULES, url_filter.train(url_filter.labelled_urls(spark)))


def token_id_files(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode all documents to binary token files, and report each document as read back from them."""
    name = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_tokens(table(spark, folder, "documents"), run_dir(spark, "token_files"), name)
    return token_files.read_tokens(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts, a digest of the pattern spans, and all spans."""
    docs = table(spark, folder, "documents")
    found = personal_data.find(docs, personal_data.train(docs))
    return found.select("doc_id", *(f"n_{k}" for k in personal_data.KINDS),
                        F.sha2(F.col("pattern_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove, per language, order and step, with the labelled documents lost."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"),
                              run_dir(spark, "filter_audit"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word of the documents with the more frequent spelling it is a variant of."""
    return spelling.spelling_forms(spelling.vocabulary(table(spark, folder, "documents")), run_dir(spark, "spelling"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, learnt from the labels of four fifths of them.

    The last fifth, by a checksum of the id, is held out from training.
    """
    def held(doc_id: str) -> Column:
        return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))

    measured = stored(kernel_quality.measure(table(spark, folder, "documents")), run_dir(spark, "document_statistics"))
    model = kernel_quality.train(measured, table(spark, folder, "labels").where(~held("doc_id")))
    return kernel_quality.quality_scores(measured, model).select(
        "doc_id", held("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
