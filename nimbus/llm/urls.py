"""A filter for URLs: hand-written rules, and a classifier for all that they don't cover.

A rule is a host and the beginning of a path, as in ``example.org/forum/``. It covers the host and
its subdomains; of several rules that fit, the longest decides. Other URLs are judged by
logistic regression on hashed character n-grams of host and path, trained from a small table of
labelled URLs. So it recognises new hosts by how they are named.

The host is what follows the first ``://``, in lower case, with any user name and port. The path
ends at ``?`` or ``#``. Nulls and URLs without ``://`` have an empty host and path. Rows are judged one
by one, so that repeated ones get equal results, and an empty table gives an empty result.

Everything here is DataFrame operations and Spark ML.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = (3, 4, 5)
FEATURES = 1 << 16
ADDED = ["host", "path", "rule", "score", "verdict"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    part = lambda i: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def characters(host: Column, path: Column) -> Column:
    """The characters of host and path in order, each marked with the part that it comes from."""
    marked = lambda text, mark: F.transform(F.split(F.lower(text), ""), lambda character: F.concat(F.lit(mark), character))
    return F.concat(marked(F.concat(F.lit(" "), host, F.lit(" ")), "h"), marked(path, "p"))


def with_runs(df: DataFrame) -> DataFrame:
    """``df`` with all short runs of its ``characters`` as ``runs``."""
    for n in LENGTHS:
        df = NGram(n=n, inputCol="characters", outputCol=f"runs_{n}").transform(df)
    runs = [f"runs_{n}" for n in LENGTHS]
    return df.withColumn("runs", F.concat(*runs)).drop("characters", *runs)


def fit(labelled: DataFrame, url: str = "url", label: str = "label", strength: float = 0.01) -> PipelineModel:
    """Train on URLs labelled 1 (block) or 0. ``strength`` is that of the regularisation. Rows without a label are left out."""
    examples = labelled.select(characters(*host_and_path(F.col(url))).alias("characters"), F.col(label).cast("double").alias("label")).where("label is not null")
    hashed = HashingTF(inputCol="runs", outputCol="features", numFeatures=FEATURES, binary=True)
    return Pipeline(stages=[hashed, LogisticRegression(regParam=strength, standardization=False)]).fit(with_runs(examples))


def matching_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule that fits, or null."""

    def fits(rule: str) -> Column:
        rule_host, slash, rest = rule.partition("/")
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)

    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=lambda r: (-len(r), r))), F.lit(None).cast("string"))


def judge_urls(df: DataFrame, url: str, model: PipelineModel, block: Iterable[str] = (), allow: Iterable[str] = (), threshold: float = 0.5) -> DataFrame:
    """``df`` with ``host``, ``path``, the ``rule`` that decided or null, the classifier's ``score``, and ``verdict`` (``block`` or ``allow``).

    Columns of ``df`` with these names are replaced. If a rule is in both lists, it blocks.
    """
    block, allow = set(block), set(allow)
    host, path = host_and_path(F.col(url))
    rows = df.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"), characters(host, path).alias("characters"))
    scored = model.transform(with_runs(rows)).withColumn("rule", matching_rule(F.col("host"), F.col("path"), block | allow))
    score = vector_to_array("probability")[1]
    blocked = F.when(F.col("rule").isNull(), score >= threshold).otherwise(F.col("rule").isin(*block) if block else F.lit(False))
    kept = [F.col("row")[c].alias(c) for c in df.columns if c not in ADDED]
    return scored.select(*kept, "host", "path", "rule", score.alias("score"), F.when(blocked, "block").otherwise("allow").alias("verdict"))
