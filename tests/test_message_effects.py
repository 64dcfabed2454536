"""Products suggested for messages, against all pairs of messages and purchases."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest

from nimbus.operators.message_effects import suggested_products

START, WEEK = datetime.datetime(2026, 1, 1), datetime.timedelta(days=7)


def test_suggestions_with_a_very_active_user_and_purchases_on_the_edges(spark):
    rng = random.Random(4)
    touches, purchases = [], []
    for user in [1] * 40 + list(range(2, 14)) * 3:
        at = START + datetime.timedelta(hours=rng.randrange(24 * 60))
        touches.append((rng.randrange(6), user, at))
        for _ in range(rng.randrange(4)):
            after = rng.choice([datetime.timedelta(0), WEEK, WEEK + datetime.timedelta(microseconds=1), datetime.timedelta(hours=rng.randrange(-300, 300))])
            purchases.append((len(purchases), user, rng.randrange(8), at + after, START))
    purchases.append((len(purchases), None, 1, START, START))
    messages = [(m, [m, None]) for m in range(5)]

    reached = {}
    for message, user, at in touches:
        if message < 5:
            reached[message, user] = min(at, reached.get((message, user), at))
    bought = [(user, product, at) for _, user, product, at, _ in purchases if user is not None]
    buyers, active, usual = defaultdict(set), defaultdict(set), defaultdict(set)
    for user, product, at in bought:
        usual[product].add(user)
        for (message, receiver), since in reached.items():
            if receiver == user and since <= at <= since + WEEK:
                buyers[message, product].add(user)
                active[message].add(user)
    everyone = len({user for user, _, _ in bought})
    lift = {(m, p): len(b) * everyone / (len(active[m]) * len(usual[p])) for (m, p), b in buyers.items()}
    expected = {(m, p, len(active[m]), len(b), m == p): lift[m, p] for (m, p), b in buyers.items() if len(b) >= 2 and lift[m, p] >= 1}

    found = suggested_products(
        spark.createDataFrame(touches, "message_id bigint, user_id bigint, touched_at timestamp"),
        spark.createDataFrame(purchases, "purchase_id bigint, user_id bigint, product_id bigint, purchased_at timestamp, updated_at timestamp").selectExpr(
            "*", "purchase_id as order_id", "cast(1 as decimal(12,2)) as amount", "1 as quantity", "'paid' as status"
        ),
        spark.createDataFrame(messages, "message_id bigint, product_ids array<bigint>"),
        least_buyers=2,
        least_lift=1.0,
    ).collect()
    assert len(expected) > 5
    assert {(r["message_id"], r["product_id"], r["active"], r["buyers"], r["mapped"]): r["lift"] for r in found} == pytest.approx(expected)
