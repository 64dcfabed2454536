"""Source divergence and k-means against brute-force versions, and the URL filter on URLs that it hasn't seen."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from nimbus.llm import centroids, divergence, jobs, starter_urls, urls

LOWER = {i: i + 32 for i in range(65, 91)}


def expected_divergence(rows, least, top):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    found = []
    for lang in {group[0] for group in counts}:
        kept = [term for term, n in holders[lang].items() if n >= least]
        sources = {s: n for (of, s), n in counts.items() if of == lang}
        shares = lambda n: {t: 1 + 10**9 * (n[t] + 2) // (sum(n[k] for k in kept) + 2 * len(kept)) for t in kept}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        whole, own = shares(sum(sources.values(), Counter())), {s: shares(n) for s, n in sources.items()}
        for s, n in sources.items():
            pairs = [(o, sum(apart(own[s][t], own[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, apart(own[s][t], whole[t])) for t in kept if n[t] and own[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:most]
                found += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)]
    return sorted(found)


ODD_DOCUMENTS = [
    ("Straße straße, École! a1b  x", "de", "a"), ("STRASSE Straße\0straße", "de", "b"), (None, "de", "c"), ("a b", None, None), ("a a", "", ""),
    ("a b c", None, "x"), ("", None, "y"), ("word " * 5000 + "rare", "de", "a"), ("same", "en", "a"), ("same", "en", "a"), ("same", "en", "b"),
]


@pytest.mark.parametrize("cells, held", [(divergence.BLOCK_CELLS, divergence.HELD_SUMS), (8, 3)])
def test_source_divergence(spark, sf0001, monkeypatch, cells, held):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", cells)
    monkeypatch.setattr(divergence, "HELD_SUMS", held)
    made = spark.createDataFrame(ODD_DOCUMENTS, "text string, lang string, source string").withColumns({"n": jobs.F.lit("own"), "term": jobs.F.lit(0)})
    tables = [(made, 1, 1), (made, 2, 10)]
    if cells > 8:
        tables.append((spark.read.parquet(f"{sf0001}/documents.parquet"), 10, 10))
    for table, least, top in tables:
        found = divergence.source_divergence(table, "text", "lang", "source", least, top)
        rows = [tuple(r) for r in table.select("text", "lang", "source").collect()]
        assert sorted(map(tuple, found.select("lang", "source", "part", "item", "value", "rank").collect())) == expected_divergence(rows, least, top)
    assert divergence.source_divergence(made.limit(0), "text", "lang", "source").count() == 0


def test_shares_of_very_frequent_terms_are_exact():
    n, total = np.array([0, 3 * 10**14, 7 * 10**14]), np.array([10**15 + 6])
    assert divergence.share(n, total).tolist() == [1 + 10**9 * (int(x) + 2) // int(total[0]) for x in n]


def expected_clusters(vectors, k, rounds, seed):
    ids = sorted(vectors)
    grid = np.array([np.floor(np.array(vectors[i], float) * 1024) for i in ids]).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())[:k]
    centres = grid[first]
    distances = lambda: ((grid[:, None] - centres[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        nearest = distances().argmin(axis=1)
        for c in np.unique(nearest):
            centres[c] = grid[nearest == c].sum(axis=0) // (nearest == c).sum()
    squared = distances()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    inertia = Counter()
    for c, d in zip(squared.argmin(axis=1), squared.min(axis=1)):
        inertia[c] += int(d)
    return {i: (int(row.argmin()), int(row.min()), inertia[row.argmin()], sum(inertia.values()), digest[row.argmin()]) for i, row in zip(ids, squared)}


def clusters(df, **parameters):
    found = centroids.cluster_vectors(df, "embedding", "vec_id", **parameters)
    return {r[0]: tuple(r)[1:] for r in found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256").collect()}


def test_clusters_equal_plain_k_means(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    vectors = {r["vec_id"]: r["embedding"] for r in table.collect()}
    assert clusters(table, size=64) == expected_clusters(vectors, 8, 10, 3)

    rng = np.random.default_rng(1)
    points = {i: (rng.integers(0, 4, 2) / 4).tolist() for i in range(60)}  # many ties and equal vectors
    rows = [(i, p, "own") for i, p in points.items()]
    odd = [(100, None, ""), (101, [0.5], ""), (102, [0.5, None], ""), (103, [0.5, float("nan")], ""), (104, [float("inf"), 0.5], ""), (105, [], "")]
    made = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string").repartition(3)
    for k in (1, 5, 200):
        assert clusters(made, size=2, k=k, rounds=4) == expected_clusters(points, k, 4, 3)
    assert clusters(made.where("vec_id >= 100"), size=2) == {}
    huge = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (2, [-1e300, 0.0])], "vec_id long, embedding array<double>")
    assert centroids.cluster_vectors(huge, "embedding", "vec_id", size=2, k=2).count() == 3


def test_bounds_hold_and_spare_comparisons():
    rng = np.random.default_rng(5)
    centres = rng.integers(-3000, 3000, (6, 8))
    vectors = (centres[rng.integers(0, 6, 4000)] + rng.normal(0, 300, (4000, 8))).astype(np.int32)
    block = centroids.Block(vectors).assign(centroids.Move(centres, centres, np.zeros(6)))
    spared = []
    for step in (200, 60, 20, 5):
        moved = centres + rng.integers(-step, step, centres.shape)
        move = centroids.Move(centres, moved, block.reach(6).astype(float))
        assert (move.approach() <= move.drift().max() + 1e-9).all()
        distance = np.sqrt(((vectors[:, None].astype(float) - moved) ** 2).sum(axis=2))
        others = np.where(np.arange(6) == block.cluster[:, None], np.inf, distance).min(axis=1)
        assert (block.lower - move.approach()[block.cluster] <= others + 1e-6).all()
        spared.append((block.upper + move.drift()[block.cluster] < block.lower - move.approach()[block.cluster]).mean())
        block, centres = block.assign(move), moved
        assert (block.cluster == distance.argmin(axis=1)).all()
    assert spared[-1] > 0.9


# Made-up URLs that the starter table doesn't hold.
UNSEEN = {
    1: ["http://grand-casino-online.com/en/7", "https://sportsbets.org/", "http://cheap-pills-now.net/index.html", "https://adult-movies.net/de/3", "http://ads.clicktrack.com/x",
        "https://spam-mails.org/en/5", "http://free-prizes-win.com/fr/2"],
    0: ["https://www.thelibrary.net/en/7", "http://news.thenorth.org/", "https://botany.university.org/index.html", "http://www.historyofart.com/de/3", "https://blog.thecook.org/x",
        "http://docs.language.net/en/5", "https://www.weatherreport.com/fr/2"],
}


def test_url_filter(spark):
    model = urls.fit(spark.createDataFrame(starter_urls.labelled_urls(), "url string, label int"))
    unseen = spark.createDataFrame([(u, label) for label, group in UNSEEN.items() for u in group], "url string, label int")
    judged = urls.judge_urls(unseen, "url", model).collect()
    assert sum((r["verdict"] == "block") == (r["label"] == 1) for r in judged) >= 13

    rules = {"block": ["net/", "example.com/de/", "both.org/"], "allow": ["example.net/en/", "org/fr/", "both.org/"]}
    cases = [
        ("https://A.Example.NET/en/1?q=/de/", "a.example.net", "/en/1", "example.net/en/"), ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://notexample.com/de/", "notexample.com", "/de/", None), ("http://x.org/fr/://y.net/", "x.org", "/fr/://y.net/", "org/fr/"),
        ("http://x.net", "x.net", "", None), ("http://x.net#/", "x.net", "", None), ("//x.net/", "", "", None), ("", "", "", None), (None, "", "", None),
        ("http://İ.net/\n/a", "İ.net", "/\n/a", "net/"), ("http://both.org/", "both.org", "/", "both.org/"), ("http://" + "a" * 100_000, "a" * 100_000, "", None),
    ]
    rows = [(url, "own", i) for i, (url, *_) in enumerate(cases)]
    found = urls.judge_urls(spark.createDataFrame(rows, "url string, host string, characters int"), "url", model, **rules)
    assert sorted(found.columns) == ["characters", "host", "path", "rule", "score", "url", "verdict"]
    for row in found.collect():
        url, *expected = cases[row["characters"]]
        assert [row["host"], row["path"], row["rule"]] == expected
        assert row["verdict"] in ("allow", "block") and 0 <= row["score"] <= 1
        if row["rule"]:
            assert row["verdict"] == ("block" if row["rule"] in rules["block"] else "allow")
    assert found.limit(0).count() == 0
