"""A training corpus from raw documents, in five stages.

Low-quality documents go, then exact copies, then near-duplicates. What is left is mixed
from its sources to target weights, in the order in which it is to be trained on, and
encoded as token ids.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` writes each
result to the shared work folder and gives it to the next stage. The mix is the order of its files
and rows, and the encoded documents carry it as ``position``.

A document without a ``doc_id`` gets a negative one, made from its content. Of rows with the
same ``doc_id`` the one with the longest text stays.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm import bpe, exact, jobs, mixing, quality, simhash
from nimbus.session import new_work_dir


def with_own_ids(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``, and none without one, so that later joins on it neither lose nor multiply rows."""
    content = F.xxhash64("text", "lang", "source")
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", -1 - F.shiftrightunsigned(content, 1)))
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs
    longest = F.max_by(F.struct(*docs.columns), F.struct(F.coalesce(F.char_length("text"), F.lit(-1)), content))
    single = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(longest.alias("row")).select("row.*")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(single)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality network, trained on the labelled ones, rejects."""
    docs = with_own_ids(docs)
    labels = jobs.load(spark, tables_dir, "labels")
    network = quality.fit(docs, labels, "text", "quality", "doc_id")
    return docs.where(quality.quality_score(network, "text") >= jobs.LEAST_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    docs = with_own_ids(docs)
    return exact.keep_first_copies(docs, "text", "doc_id").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group whose SimHashes are linked by at most 3 differing bits."""
    docs = with_own_ids(docs)
    groups = simhash.near_duplicate_groups(docs, "text", "doc_id", shingle=3, radius=3)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in the order of the mix: read file by file, they come at the target weights."""
    docs = with_own_ids(docs)
    mix = mixing.mix_sources(docs, "source", "doc_id").select("doc_id", F.col("position").alias("_position"))
    return docs.join(mix, "doc_id").repartitionByRange("_position").sortWithinPartitions("_position").select(docs.columns)


def with_position(docs: DataFrame) -> DataFrame:
    """``docs`` with ``position``, by which they sort in the order in which they were written.

    Spark reads files in another order, so the number of the file and of the row in it are taken.
    Documents that don't come from files keep the order that they have.
    """
    try:
        row = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return docs.withColumn("position", F.monotonically_increasing_id())
    # A task numbers its files as part-<task>-...-c<file>; the names of single files have no number.
    number = lambda pattern: F.coalesce(F.regexp_extract("_file", pattern, 1).try_cast("bigint"), F.lit(0))
    file = number(r"^part-(\d+)") * 1000 + number(r"-c(\d+)\.")
    return row.withColumn("position", F.shiftleft(file, 33) + F.col("_row")).drop("_file", "_row")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document; ``exact`` says that decoding them gives the text again. ``position`` sorts them as mixed."""
    coder = bpe.ByteBPE(bpe.read_ranks(spark, jobs.default_vocabulary()))
    coded = with_position(docs).withColumn("_coded", coder.round_trip_column("text"))
    whole = F.col("_coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    ids = F.col("_coded.ids")
    return coded.select("position", "doc_id", "source", "lang", F.size(ids).alias("n_tokens"), whole.alias("exact"), ids.alias("token_ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the encoded corpus."""
    docs = jobs.load(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
