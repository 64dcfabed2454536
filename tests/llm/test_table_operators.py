"""Operators that compare rows with each other, against brute-force versions."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from nimbus.llm import exact, jobs, lines, mixing, simhash

SPACE = " \t\n\x0b\x0c\r"
LOWER = {i: i + 32 for i in range(65, 91)}
TEXTS = [
    "A line that repeats\nshort\nonly here, once", " a LINE that repeats \nshort", None, "", " \n ", "É line that repeats", "é line that repeats",
    "one two three four", "one two  three\nfour", "One two three four", "A line that repeats\nA line that repeats", "x" * 50_000, "x" * 50_000, "\n\n",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(100 - i, t, "n", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, position int")


def values(df):
    return {r["doc_id"]: (r["text"] or "") for r in df.select("doc_id", "text").collect()}


def expected_groups(texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups["".join(c for c in t if c not in SPACE)].append((-len(t), i))
    return {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}


def test_exact_groups(spark, documents, sf001):
    for table in (documents, spark.read.parquet(f"{sf001}/documents.parquet")):
        found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in exact.duplicate_groups(table, "text", "doc_id").collect()}
        assert found == expected_groups(values(table))
    kept = exact.keep_first_copies(documents, "text", "doc_id")
    assert kept.columns == documents.columns and kept.count() == len({g[0] for g in expected_groups(values(documents)).values()})
    assert exact.duplicate_groups(documents.limit(0), "text", "doc_id").count() == 0


def expected_lines(texts):
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for i, t in texts.items():
        for line in t.split("\n"):
            holders[key(line)].add(i)
    stays = lambda i, line: len(key(line)) < 10 or len(holders[key(line)]) < 2 or min(holders[key(line)]) == i
    kept = {i: [x for x in t.split("\n") if stays(i, x)] for i, t in texts.items()}
    return {i: ("\n".join(kept[i]), len(t.split("\n")), len(t.split("\n")) - len(kept[i])) for i, t in texts.items()}


@pytest.mark.parametrize("broadcast_bytes", [lines.BROADCAST_BYTES, 0])
def test_recurring_lines(spark, documents, sf001, broadcast_bytes):
    for table in (documents, spark.read.parquet(f"{sf001}/documents.parquet")):
        result = lines.drop_recurring_lines(table, "text", "doc_id", shard_keys=50, broadcast_bytes=broadcast_bytes)
        assert {r["doc_id"]: tuple(r["lines"]) for r in result.collect()} == expected_lines(values(table))
    assert lines.drop_recurring_lines(documents.limit(0), "text", "doc_id").count() == 0


def test_a_line_in_every_document_is_looked_up_in_many_parts(spark):
    probes = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, id % 7, 3) as shard")
    dealt, parts = lines._in_parts(probes, 500)
    sizes = dealt.groupBy("shard", "part").count().collect()
    assert sum(r["count"] for r in sizes) == 20_000 and max(r["count"] for r in sizes) <= 500
    assert {r["shard"]: r["parts"] for r in parts.collect()}[3] > 70
    table = spark.range(3000).selectExpr("id", "concat('The line of all documents\n', 'and the line of number ', id div 2) as text")
    result = lines.drop_recurring_lines(table, "text", "id", shard_keys=100, broadcast_bytes=0, probes_per_part=200)
    assert {r["id"]: r["lines"]["n_dropped"] for r in result.collect()} == {i: (i > 0) + i % 2 for i in range(3000)}


def test_perfect_hash_has_one_slot_per_key():
    a, b = np.random.default_rng(0).integers(0, 2**63, (2, 20_000)).astype(np.uint64)
    a[:50] = a[0]  # keys may share a half
    table = lines.PerfectHash.build(a, b)
    assert sorted(table.slots(a, b)) == list(range(20_000)) and table.words.nbytes * 8 < 20_000 * 4


def roots(values_, radius):
    label = list(range(len(values_)))
    near = np.bitwise_count(values_[:, None] ^ values_[None, :]) <= radius
    while True:
        lowest = [min(label[j] for j in np.flatnonzero(row)) for row in near]
        if lowest == label:
            return label
        label = lowest


@pytest.mark.parametrize("bucket_limit", [simhash.BUCKET_LIMIT, 4])
def test_links_join_what_all_pairs_would(spark, bucket_limit):
    rng = np.random.default_rng(2)
    made = {0}
    for centre in rng.integers(0, 2**63, 12):
        for flips in rng.integers(0, 5, 25):
            made.add(int(centre) ^ sum(1 << int(i) for i in rng.choice(64, flips, replace=False)))
    found = np.array(sorted(made), np.uint64)
    table = spark.createDataFrame([(int(v),) for v in found.view(np.int64)], "f long")
    edges = simhash.components(simhash.links(table, 3, bucket_limit)).collect()
    group = {r["node"]: r["root"] for r in edges}
    signed = found.view(np.int64).tolist()
    label = roots(found, 3)
    by_label, by_group = defaultdict(set), defaultdict(set)
    for v, x in zip(signed, label):
        by_label[x].add(v)
        by_group[group.get(v, v)].add(v)
    assert sorted(map(sorted, by_label.values())) == sorted(map(sorted, by_group.values()))


def test_large_buckets_are_split_without_losing_links(monkeypatch):
    monkeypatch.setattr(simhash, "DIRECT", 16)
    base, rng = 0x1234_5678_9ABC_DEF0, np.random.default_rng(4)
    found = np.unique(np.array([base ^ sum(1 << int(i) for i in rng.choice(64, k)) for k in rng.integers(0, 7, 300)], np.uint64))
    label, place = roots(found, 3), {int(v): i for i, v in enumerate(found)}
    joined = list(range(len(found)))
    for _ in found:
        for a, b in simhash.bucket_links(found, 3):
            joined[place[a]] = joined[place[b]] = min(joined[place[a]], joined[place[b]])
        if joined == label:
            break
    assert joined == label


def test_near_duplicate_groups_of_documents(spark, documents):
    rows = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(documents, "text", "doc_id").collect()}
    assert len(rows) == len(TEXTS)
    empty = [100 - i for i, t in enumerate(TEXTS) if not (t or "").split()]
    assert {rows[i] for i in empty} == {(0, min(empty))}
    same = [100 - i for i, t in enumerate(TEXTS) if (t or "").lower().split() == ["one", "two", "three", "four"]]
    assert {rows[i][1] for i in same} == {min(same)}
    assert simhash.near_duplicate_groups(documents.limit(0), "text", "doc_id").count() == 0


def test_mix_stays_within_a_block_of_the_targets(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id", "if(doc_id % 3 = 0, 'big', if(doc_id % 50 = 1, null, source)) as source")
    rows = sorted(mixing.mix_sources(table, "source", "doc_id", block_rows=4, cycle=60, range_rows=40).collect(), key=lambda r: r["position"])
    assert len(rows) == table.count() == len({r["position"] for r in rows})
    weight = {r["source"]: r["target_weight"] for r in rows}
    assert sum(weight.values()) == pytest.approx(1)
    blocks = {r["position"] // 4: r["source"] for r in rows if r["on_target"]}
    assert sorted(blocks) == list(range(len(blocks)))
    had = dict.fromkeys(weight, 0)
    for slot in range(len(blocks)):
        had[blocks[slot]] += 1
        assert all(abs(had[s] - w * (slot + 1)) < 1 for s, w in weight.items())
    given = mixing.mix_sources(table, "source", "doc_id", weights={"big": 3.0, None: 1.0}, cycle=100).select("source", "target_weight").distinct().collect()
    assert max(given, key=lambda r: r["target_weight"])["source"] == "big"
    assert mixing.mix_sources(table.limit(0), "source", "doc_id").count() == 0


@pytest.mark.parametrize("quotas", [[1], [3, 3, 3], [1, 97, 2], [50, 1, 1, 1, 7], list(range(1, 30))])
def test_schedule_takes_the_released_block_that_is_due_first(quotas):
    cycle, had, chosen = sum(quotas), [0] * len(quotas), []
    for slot in range(cycle):
        released = [i for i, q in enumerate(quotas) if had[i] < q and cycle * had[i] // q <= slot]
        chosen.append(min(released, key=lambda i: (-(-cycle * (had[i] + 1) // quotas[i]), i)))
        had[chosen[-1]] += 1
    assert mixing.schedule(quotas) == chosen


@pytest.mark.parametrize("n", [20, 1000])
def test_many_sources_keep_the_given_weights(spark, n):
    table = spark.range(n * 20).selectExpr("id", f"concat('s', id % {n}) as source")
    weights = {"s0": 0.5} | {f"s{i}": 0.5 / (n - 1) for i in range(1, n)}
    rows = mixing.mix_sources(table, "source", "id", weights, block_rows=1).collect()
    assert len({r["position"] for r in rows}) == n * 20
    given = {r["source"]: r["target_weight"] for r in rows}
    assert len(given) == n and all(abs(given[s] - w) <= 0.001 for s, w in weights.items())
    few = mixing.source_weights(spark.range(1200).selectExpr("id as source"), "source", {0: 0.5, 1: 0.5}, 1, 1000).collect()
    assert len(few) == 1200 and min(r["quota"] for r in few) == 1
    assert max(r["quota"] / r["cycle"] for r in few) == pytest.approx(0.5, abs=0.006)


def test_jobs_keep_every_row(spark, sf0001):
    n = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    for job in (jobs.drop_repeated_lines, jobs.encode_documents, jobs.group_near_duplicates, jobs.group_exact_duplicates, jobs.mix_documents):
        assert job(spark, sf0001).select("doc_id").distinct().count() == n
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").count()
    assert jobs.extract_pages(spark, sf0001).count() == jobs.archive_pages(spark, sf0001).count() == pages
