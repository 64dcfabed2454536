"""How much the sources of a language differ in their words.

Each document is split into terms by one translation of its bytes, which lowers A-Z and turns
every other ASCII character that isn't a letter into a space. A counter per document gives
the occurrences of its terms; tasks add these up, and Spark the sums of the tasks. A language
keeps the terms that enough of its documents hold.

With ``n`` occurrences of a kept term, of ``N`` in all and ``V`` kept terms, its share in a source or
language is ``1 + floor(10^9 * (n + 2) / (N + 2 V))``, so that no term has a share of zero. Two shares
``p`` and ``q`` differ by ``floor((p - q)^2 / (p + q))``. All of it is whole numbers, so results don't
depend on the order in which they are added up. Per source the audit lists

* part ``pair``: every other source of the language, with the differences added up over all kept terms;
* part ``term``: the terms that set the source most apart from its whole language.

Shares are compared in blocks of terms, in which a source has a row of a matrix. So nothing is
paired per term, and no block grows with the table.

Null texts, languages and sources count as empty ones. Repeated rows count each time. A source
without terms is compared all the same, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.session import new_work_dir

#: What each byte becomes: letters in lower case, and bytes of characters beyond ASCII as they are. The rest separates terms.
TRANSLATION = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Sums that a task holds before it hands them on.
HELD_SUMS = 200_000
#: Sources times terms that are compared at once.
BLOCK_CELLS = 1 << 18

COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("documents", pa.int64())])
FOUND = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def split_terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(TRANSLATION).split()


def count_terms(df: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """Occurrences ``n`` and ``documents`` of each ``term`` by ``lang`` and ``source``, as sums that remain to be added up."""

    def sums(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> pa.RecordBatch:
        rows = [(*group, term, n, documents[term]) for group, (occurrences, documents) in held.items() for term, n in occurrences.items()]
        return pa.record_batch([pa.array(column, kind.type) for column, kind in zip(zip(*rows), COUNTED)], schema=COUNTED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        size = 0
        for batch in batches:
            for content, *group in zip(*(column.to_pylist() for column in batch.columns)):
                found = Counter(split_terms(content))
                if not found:
                    continue
                occurrences, documents = held[tuple(group)]
                size -= len(occurrences)
                occurrences.update(found)
                documents.update(found.keys())
                size += len(occurrences)
                if size > HELD_SUMS:
                    yield sums(held)
                    held.clear()
                    size = 0
        if held:
            yield sums(held)

    filled = lambda column: F.coalesce(F.col(column), F.lit(""))
    return df.select(filled(text).cast("binary"), filled(lang), filled(source)).mapInArrow(count, "lang string, source string, term binary, n bigint, documents bigint")


def frequent_terms(counts: DataFrame, least_documents: int) -> DataFrame:
    """One row per ``lang`` and ``term`` found in enough documents, with its occurrences ``by_source``."""
    by_source = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return (
        by_source.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("by_source"))
        .where(F.col("documents") >= least_documents)
        .select("lang", F.col("term").cast("string").alias("term"), "by_source")
    )


def share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * (n + 2) / total)``, by long division in steps of 1000, which can't overflow."""
    result, rest = np.divmod(n + 2, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        result = result * 1000 + digits
    return result + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_sources(names: list[str], totals: np.ndarray, vocabulary: int, terms: list[str], n: np.ndarray, top: int) -> list[tuple[str, str, str, int]]:
    """(source, part, item, value) over a block of terms in ascending order; ``n`` has a row of occurrences per source."""
    if not terms:
        return [(a, "pair", b, 0) for a in names for b in names if a != b]
    shares = share(n, totals[:, None] + 2 * vocabulary)
    whole = share(n.sum(axis=0), totals.sum(keepdims=True) + 2 * vocabulary)
    found = []
    for i, name in enumerate(names):
        values = difference(shares[i], shares).sum(axis=1)
        found += [(name, "pair", other, int(value)) for other, value in zip(names, values) if other != name]
        above = np.flatnonzero((n[i] > 0) & (shares[i] > whole))
        apart = difference(shares[i, above], whole[above])
        found += [(name, "term", terms[above[k]], int(apart[k])) for k in np.argsort(-apart, kind="stable")[:top]]
    return found


def source_divergence(df: DataFrame, text: str, lang: str, source: str, least_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: the other sources by difference, and the ``top`` terms."""
    spark = df.sparkSession
    path = new_work_dir(spark, "divergence")
    frequent_terms(count_terms(df, text, lang, source), least_documents).write.parquet(path)
    kept = spark.read.schema("lang string, term string, by_source array<struct<source:string,n:bigint>>").parquet(path)
    rows = kept.select("lang", "term", F.inline("by_source"))

    groups = df.select(F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(source, F.lit("")).alias("source")).distinct()
    per_language = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
    most_cells = per_language.agg(F.max(F.col("sources") * F.col("terms"))).first()[0] or 0
    blocks = -(-most_cells // BLOCK_CELLS) or 1
    totals = rows.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        groups.join(totals, ["lang", "source"], "left")
        .join(per_language, "lang")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )

    def compare(key: tuple[pa.Scalar, ...], found: pa.Table, sources: pa.Table) -> pa.Table:
        names, terms = sources["source"].combine_chunks(), pc.unique(found["term"])
        terms = terms.take(pc.sort_indices(terms))
        n = np.zeros((len(names), len(terms)), np.int64)
        n[pc.index_in(found["source"], names), pc.index_in(found["term"], terms)] = found["n"]
        values = compare_sources(names.to_pylist(), sources["total"].to_numpy(), sources["terms"][0].as_py(), terms.to_pylist(), n, top)
        columns = list(zip(*values)) or [()] * 4
        return pa.table([pa.array([key[0].as_py()] * len(values), pa.string()), *(pa.array(c, kind.type) for c, kind in zip(columns, list(FOUND)[1:]))], schema=FOUND)

    in_blocks = rows.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
    compared = in_blocks.groupBy("lang", "block").cogroup(groups.groupBy("lang", "block")).applyInArrow(compare, "lang string, source string, part string, item string, value bigint")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        compared.groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(order))
        .where((F.col("part") == "pair") | (F.col("rank") <= top))
    )
