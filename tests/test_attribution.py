"""Attribution against a brute-force version on small made-up tables with awkward rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from nimbus.operators import attribution as attr

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
DAY = timedelta(days=1)
TOUCH_SCHEMA = "touch_id bigint, message_id bigint, user_id bigint, kind string, touched_at timestamp, received_at timestamp"
PURCHASE_SCHEMA = (
    "purchase_id bigint, order_id bigint, user_id bigint, product_id bigint, quantity int, amount decimal(12,2), "
    "status string, purchased_at timestamp, updated_at timestamp"
)
MESSAGE_SCHEMA = "message_id bigint, channel string, title string, body string, product_ids array<bigint>, created_at timestamp"


def make_tables(seed: int = 3):
    """Made-up touches, purchases and messages: ties, window edges, repeats, a hot user."""
    rnd = random.Random(seed)
    messages = [
        (1, "push", "t", "b", [10, 11, 10], T0),
        (2, "sms", "t", "b", [11, None], T0),
        (3, "email", "t", "b", None, T0),
        (4, "inapp", "t", "b", [], T0),
        (5, "push", "t", "b", [12, 99], T0),
    ]
    touches, purchases = [], []
    tid = 100
    for _ in range(400):
        user = 1 if rnd.random() < 0.4 else rnd.randint(2, 12)  # user 1 is hot
        at = T0 + timedelta(seconds=rnd.randint(0, 40 * 86400))
        touches.append((tid, rnd.randint(1, 5), user, rnd.choice(["sent", "opened", "clicked"]), at, at + timedelta(minutes=5)))
        tid += 1
    # Equal touch times (tie to the smaller id) and a redelivered copy.
    touches.append((tid, 1, 2, "sent", T0 + 3 * DAY, T0 + 3 * DAY))
    touches.append((tid + 1, 2, 2, "sent", T0 + 3 * DAY, T0 + 3 * DAY))
    touches.append(touches[0])
    pid = 1000
    for _ in range(300):
        user = 1 if rnd.random() < 0.4 else rnd.choice([None, *range(2, 13)])
        at = T0 + timedelta(seconds=rnd.randint(0, 45 * 86400))
        upd = at + timedelta(minutes=1)
        purchases.append((pid, pid // 3, user, rnd.choice([10, 11, 12, 13]), rnd.randint(0, 3), 9.99, "paid", at, upd))
        if rnd.random() < 0.2:  # a newer version of the same line, and an exact repeat
            purchases.append((pid, pid // 3, user, rnd.choice([10, 11]), 1, 5.00, "refunded", at, upd + DAY))
            purchases.append(purchases[-1])
        pid += 1
    # Window edges: touched exactly at the purchase, exactly W before, just over W before.
    purchases.append((pid, 1, 2, 10, 1, 1.00, "paid", T0 + 3 * DAY, T0 + 3 * DAY))
    purchases.append((pid + 1, 1, 2, 11, 1, 1.00, "paid", T0 + 10 * DAY, T0 + 10 * DAY))
    purchases.append((pid + 2, 1, 2, 11, 1, 1.00, "paid", T0 + 10 * DAY + timedelta(microseconds=1), T0 + 11 * DAY))
    return touches, purchases, messages


def brute_force(touches, purchases, messages, w_days=7, model="last"):
    once = {t[0]: t for t in touches}
    latest = {}
    for p in purchases:
        if p[0] not in latest or p[8] > latest[p[0]][8]:
            latest[p[0]] = p
    promotes = {m[0]: {x for x in (m[4] or []) if x is not None} for m in messages}
    out = {}
    for p in latest.values():
        if p[2] is None:
            continue
        cands = [
            t for t in once.values()
            if t[2] == p[2] and t[4] <= p[7] <= t[4] + timedelta(days=w_days) and p[3] in promotes.get(t[1], set())
        ]
        if not cands:
            continue
        key = (lambda t: (-t[4].timestamp(), t[0])) if model == "last" else (lambda t: (t[4].timestamp(), t[0]))
        best = min(cands, key=key)
        out[p[0]] = (best[1], best[0])
    return out


@pytest.fixture(scope="module")
def tables(spark):
    touches, purchases, messages = make_tables()
    return (
        (touches, purchases, messages),
        (
            spark.createDataFrame(touches, TOUCH_SCHEMA),
            spark.createDataFrame([(*p[:5], Decimal(str(p[5])), *p[6:]) for p in purchases], PURCHASE_SCHEMA),
            spark.createDataFrame(messages, MESSAGE_SCHEMA),
        ),
    )


@pytest.mark.parametrize("model", ["last", "first"])
@pytest.mark.parametrize("w_days", [7, 1, 0.5])
def test_credit_matches_brute_force(tables, model, w_days):
    raw, dfs = tables
    got = {r.purchase_id: (r.message_id, r.touch_id) for r in attr.credit(*dfs, w_days, model).collect()}
    assert got == brute_force(*raw, w_days, model)


def test_window_sweep_matches_per_window_credit(tables):
    raw, dfs = tables
    sweep = {r.window_days: (r.lines, r.messages) for r in attr.window_sweep(*dfs, (1, 3, 7, 14)).collect()}
    for w in (1, 3, 7, 14):
        want = brute_force(*raw, w, "last")
        assert sweep[w] == (len(want), len({m for m, _ in want.values()}))


def test_purchasers_within_window_counts(tables):
    (touches, purchases, _), dfs = tables
    got = {r.purchase_id: r.touches for r in attr.purchasers_within_window(dfs[0], dfs[1], 7).collect()}
    once = {t[0]: t for t in touches}
    latest = {}
    for p in purchases:
        if p[0] not in latest or p[8] > latest[p[0]][8]:
            latest[p[0]] = p
    want = {}
    for p in latest.values():
        if p[2] is None:
            continue
        n = sum(1 for t in once.values() if t[2] == p[2] and t[4] <= p[7] <= t[4] + 7 * DAY)
        if n:
            want[p[0]] = n
    assert got == want


def test_funnel_buyers(tables):
    (touches, purchases, messages), dfs = tables
    got = {r.message_id: r.buyers for r in attr.funnel(*dfs, 7).collect()}
    once = {t[0]: t for t in touches}
    latest = {}
    for p in purchases:
        if p[0] not in latest or p[8] > latest[p[0]][8]:
            latest[p[0]] = p
    for m in messages:
        promoted = {x for x in (m[4] or []) if x is not None}
        buyers = {
            p[2]
            for p in latest.values()
            if p[2] is not None and p[3] in promoted
            and any(t[1] == m[0] and t[2] == p[2] and t[4] <= p[7] <= t[4] + 7 * DAY for t in once.values())
        }
        assert got[m[0]] == len(buyers), m[0]


def test_promoted_products_skip_nulls_and_repeats(tables):
    _, dfs = tables
    pairs = sorted(tuple(r) for r in attr.promoted_products(dfs[2]).collect())
    assert pairs == [(1, 10), (1, 11), (2, 11), (5, 12), (5, 99)]


def test_current_purchases_take_latest_version(tables):
    _, dfs = tables
    cur = attr.current_purchases(dfs[1])
    assert cur.count() == cur.select("purchase_id").distinct().count() == dfs[1].select("purchase_id").distinct().count()
    assert cur.where(F.col("status") == "refunded").count() > 0
