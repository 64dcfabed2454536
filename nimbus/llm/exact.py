"""Exact deduplication that stays even when one text fills much of the table.

Texts are equal if they are identical once ASCII white space is removed. Of equal texts,
the row with the longest original text stays, then the one with the smallest key.

Rows are combined in three steps, each of which groups by the digest and the full text, so
that texts whose digests collide stay apart:

1. within each task, before anything is shuffled;
2. per digest and salt, which spreads the tasks' results for a frequent text;
3. per digest, over one row per salt.

Nulls count as empty texts, which are equal to each other. An empty table gives an empty
result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16
#: A length times UNIT leaves room below for any 64-bit key, counted from OFFSET.
UNIT = "100000000000000000000BD"
OFFSET = "9223372036854775808BD"


def normalised(text: Column | str) -> Column:
    """The text without ASCII white space; null becomes empty."""
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return reduce(lambda c, space: F.replace(c, F.lit(space), F.lit("")), " \t\n\x0b\x0c\r", column)


def distinct_texts(df: DataFrame, text: str, key: str, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: ``digest``, ``check``, ``keep_id`` (the key that stays) and ``group_size``.

    ``digest`` is the SHA-256 of the normalised text, and ``check`` a second hash of it.
    """
    # Length and key in one number, the larger the better: Spark combines numbers in place, without sorting texts.
    rank = F.expr(f"cast(_length as decimal(10,0)) * {UNIT} + ({UNIT} - 1BD - {OFFSET} - cast(_key as decimal(19,0)))")
    rows = (
        df.select(F.col(key).cast("bigint").alias("_key"), F.coalesce(F.char_length(text), F.lit(0)).alias("_length"), normalised(text).alias("_text"))
        .select(
            F.sha2("_text", 256).alias("digest"),
            "_text",
            rank.alias("rank"),
            # One salt per task, so that a task's copies are combined before the shuffle.
            (F.spark_partition_id() % salts).alias("salt"),
        )
    )
    salted = rows.groupBy("digest", "_text", "salt").agg(F.max("rank").alias("rank"), F.count("*").alias("n"))
    merged = salted.groupBy("digest", "_text").agg(F.max("rank").alias("rank"), F.sum("n").alias("group_size"))
    key_of = F.expr(f"cast({UNIT} - 1BD - {OFFSET} - rank % {UNIT} as bigint)")
    return merged.select("digest", F.xxhash64("_text").alias("check"), key_of.alias("keep_id"), "group_size")


def duplicate_groups(df: DataFrame, text: str, key: str, salts: int = SALTS) -> DataFrame:
    """One row per row of ``df``: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text."""
    groups = distinct_texts(df, text, key, salts)
    rows = df.select(F.col(key), normalised(text).alias("_text")).select(key, F.sha2("_text", 256).alias("digest"), F.xxhash64("_text").alias("check"))
    return rows.join(groups, ["digest", "check"]).select(
        key, "keep_id", "group_size", (F.col(key) == F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def keep_first_copies(df: DataFrame, text: str, key: str, salts: int = SALTS) -> DataFrame:
    """The rows of ``df`` that stay, with all their columns."""
    kept = distinct_texts(df, text, key, salts).select(F.col("keep_id").alias(key))
    return df.join(kept, key, "left_semi")
