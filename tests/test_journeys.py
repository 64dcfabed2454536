"""Channel removal effects against journeys followed one by one, with exact fractions."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from nimbus.operators import journeys

WEEK = datetime.timedelta(days=7)


def followed(touches, purchases, messages):
    channel = {m["message_id"]: m["channel"] for m in messages}
    events = defaultdict(set)
    for t in touches:
        if t["message_id"] in channel:
            events[t["user_id"]].add((t["touched_at"], 0, t["touch_id"], channel[t["message_id"]]))
    newest = {}
    for p in sorted(purchases, key=lambda p: p["updated_at"]):
        newest[p["purchase_id"]] = p
    for p in newest.values():
        if p["user_id"] is not None:
            events[p["user_id"]].add((p["purchased_at"], 1, 0, ""))
    paths = []
    for of_user in events.values():
        path = []
        for at, kind, _, name in sorted(of_user):
            if kind == 0:
                path.append((at, name))
            elif path:
                paths.append(([c for _, c in path], at - path[-1][0] <= WEEK))
                path = []
        if path:
            paths.append(([c for _, c in path], False))
    return paths, sorted(set(channel.values()))


def chance(paths, without=None):
    """Fractions of conversions, by eliminating one channel after the other from the steps."""
    steps = defaultdict(Counter)
    for path, converts in paths:
        for a, b in zip(["<", *path], [*path, "+" if converts else "-"]):
            steps[a][b] += 1
    share = {a: {("-" if b == without else b): Fraction(0) for b in nexts} for a, nexts in steps.items()}
    for a, nexts in steps.items():
        for b, n in nexts.items():
            share[a]["-" if b == without else b] += Fraction(n, sum(nexts.values()))
    for gone in [s for s in share if s != "<"]:
        own = share.pop(gone)
        again = own.pop(gone, 0)
        for nexts in share.values():
            through = nexts.pop(gone, 0)
            for b, n in own.items():
                nexts[b] = nexts.get(b, 0) + through * n / (1 - again)
    return share["<"].get("+", Fraction(0)) if share else Fraction(0)


@pytest.mark.parametrize("chunk", [journeys.CHUNK_MICROS, 50 * 86_400_000_000])
def test_removal_effects(spark, sf0001, monkeypatch, chunk):
    monkeypatch.setattr(journeys.step_counts, "__defaults__", (chunk,))
    tables = [spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("crm_touches", "purchases", "crm_messages")]
    paths, channels = followed(*(t.collect() for t in tables))
    converted, whole = sum(converts for _, converts in paths), chance(paths)
    effects = {c: 1 - chance(paths, c) / whole for c in channels}
    found = {r["channel"]: r for r in journeys.removal_effects(*tables).collect()}
    assert found.keys() == effects.keys() and converted > 0
    for c, effect in effects.items():
        assert found[c]["journeys"] == sum(c in path for path, _ in paths)
        assert found[c]["removal_effect"] == pytest.approx(float(effect), abs=1e-9)
        assert found[c]["credited"] == pytest.approx(float(converted * effect / sum(effects.values())))


def test_without_conversions_there_are_no_effects(spark, sf0001):
    touches, purchases, messages = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("crm_touches", "purchases", "crm_messages"))
    for some in (touches, touches.limit(0)):
        rows = journeys.removal_effects(some, purchases.limit(0), messages).collect()
        assert rows and all(r["removal_effect"] is None and r["credited"] is None for r in rows)
