"""The operators applied to whole tables: ``job(spark, tables_dir, **params) -> DataFrame``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Results have one row per document or page, with digests in
place of long texts, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm import bpe, centroids, divergence, exact, html, language, lines, mixing, quality, simhash, starter_urls, urls, warc
from nimbus.session import load_table, new_work_dir

#: Documents that score lower are taken to be of low quality.
LEAST_QUALITY = 0.3


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table, for a job with Python functions: the workers are told where this package is."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return load_table(spark, tables_dir, name)


def fold(key: str, folds: int) -> Column:
    """A fixed split of the rows into ``folds`` parts, from 0."""
    return F.crc32(F.col(key).cast("string")) % folds


def default_vocabulary() -> str:
    """The rank file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def score_quality(spark: SparkSession, tables_dir: str, sample_rows: int = 4000) -> DataFrame:
    """Score every document's quality. A fifth of the documents is held out of training, to judge the scores by."""
    documents = load(spark, tables_dir, "documents")
    labels = load(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    network = quality.fit(documents, labels, "text", "quality", "doc_id", sample_rows)
    return documents.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality.quality_score(network, "text").alias("score")
    ).withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def extract_pages(spark: SparkSession, tables_dir: str, template_pages: int = 5) -> DataFrame:
    """The main text of every page, without its site's template."""
    pages = load(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html.extract_main_text(pages, "url", "html", "text", template_pages).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars")
    )


def drop_repeated_lines(spark: SparkSession, tables_dir: str, shortest: int = 10) -> DataFrame:
    """Remove lines that recur across documents from all but the first document with them."""
    documents = load(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_recurring_lines(documents, "text", "doc_id", shortest).select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256")
    )


def mix_documents(spark: SparkSession, tables_dir: str, flatness: float = 0.7) -> DataFrame:
    """Interleave the sources so that small ones weigh more than their size, and all rows stay."""
    return mixing.mix_sources(load(spark, tables_dir, "documents"), "source", "doc_id", flatness=flatness)


def encode_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document as token ids, and decode the ids again."""
    coder = bpe.ByteBPE(bpe.read_ranks(spark, vocabulary or default_vocabulary()))
    encoded = load(spark, tables_dir, "documents").select("doc_id", coder.round_trip_column("text").alias("coded"))
    return encoded.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(spark: SparkSession, tables_dir: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Archive every page, repeated payloads as revisits, and report what the archives hold."""
    pages = warc.with_revisits(load(spark, tables_dir, "pages").select("page_id", "url", "html"), "page_id", "html", least_revisit_bytes)
    name = "urn:page:"
    path = new_work_dir(spark, "warc")
    warc.write_archives(
        pages.select(
            F.concat(F.lit(name), "page_id").alias("record_id"), "url", F.col("html").alias("payload"), F.concat(F.lit(name), "refers_to").alias("refers_to")
        ),
        path,
    )
    page = lambda column: F.substring(column, len(name) + 1, 20).cast("bigint")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )


def identify_languages(spark: SparkSession, tables_dir: str, sample_rows: int = 4000) -> DataFrame:
    """The language of every document. A third of the documents is held out of learning, to judge the result by."""
    documents = load(spark, tables_dir, "documents")
    model = language.fit(documents.where(fold("doc_id", 3) != 1), "text", "lang", "doc_id", sample_rows)
    found = documents.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), language.language_column(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def group_near_duplicates(spark: SparkSession, tables_dir: str, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Every document's SimHash and its group of near-duplicates."""
    groups = simhash.near_duplicate_groups(load(spark, tables_dir, "documents"), "text", "doc_id", shingle, radius)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def group_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts, and which of them stays."""
    return exact.duplicate_groups(load(spark, tables_dir, "documents"), "text", "doc_id")


def audit_sources(spark: SparkSession, tables_dir: str, least_documents: int = 10, top: int = 10) -> DataFrame:
    """How much the sources of each language differ in their words, and which words set a source apart."""
    return divergence.source_divergence(load(spark, tables_dir, "documents"), "text", "lang", "source", least_documents, top)


def cluster_embeddings(spark: SparkSession, tables_dir: str, size: int = 64, k: int = 8, rounds: int = 10) -> DataFrame:
    """The k-means cluster of every vector, and how far it is from the centroid."""
    return centroids.cluster_vectors(load(spark, tables_dir, "embeddings"), "embedding", "vec_id", size, k, rounds)


def judge_pages(
    spark: SparkSession,
    tables_dir: str,
    block: tuple[str, ...] = ("net/", "example.com/de/"),
    allow: tuple[str, ...] = ("example.net/en/", "org/fr/"),
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Whether each page's URL is to be blocked, by rules and by a classifier that learns from labelled URLs."""
    if labelled is None:
        labelled = spark.createDataFrame(starter_urls.labelled_urls(), "url string, label int")
    pages = load(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, "url", urls.fit(labelled), block, allow).select("page_id", "host", "path", "rule", "verdict", "score")
