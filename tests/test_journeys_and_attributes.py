"""Channel credit, product steps, left carts, attributes and the column report on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from sessionlens.plans.journeys import attribute_channels, left_carts, product_steps
from sessionlens.sources.tables import RAW_SESSIONS


def raw(spark, rows):
    blank = dict.fromkeys(RAW_SESSIONS.names) | {"fullVisitorId": "01", "visitId": 1, "visitNumber": 1, "visitStartTime": 1_700_000_000,
                                                 "date": "20231114", "channelGrouping": "Direct"}
    return spark.createDataFrame([tuple((blank | row)[c] for c in RAW_SESSIONS.names) for row in rows], RAW_SESSIONS)


def hit(action, *products):
    return {"eCommerceAction": {"action_type": str(action)}, "product": [{"v2ProductName": p, "productPrice": "5"} for p in products]}


def test_channel_credit_matches_a_walk_over_each_visitor(spark):
    source = random.Random(3)
    rows = [(source.choice("ab"), source.randint(1, 3), dt.datetime(2024, 1, source.randint(1, 6), source.randint(0, 3)), None,
             source.choice([0, 0, 30, 70]), source.choice(["x", "y", "z", None])) for _ in range(200)]
    expected = {c: [0, 0, 0, 0, 0.0] for c in ("x", "y", "z", None)}
    for visitor in "ab":
        path = []
        for row in sorted((r for r in rows if r[0] == visitor), key=lambda r: (r[2], r[1], r[4], r[5] or "")):
            path.append(row[5])
            if row[4]:
                for channel in path:
                    expected[channel][0] += 1
                    expected[channel][4] += row[4] / len(path)
                for channel in set(path[:-1]):
                    expected[channel][1] += 1
                expected[path[0]][2] += row[4]
                expected[row[5]][3] += row[4]
                path = []
    sessions = spark.createDataFrame(rows, "fullVisitorId string, visitId long, start_time timestamp, session_date date, "
                                           "revenue_micros long, channel string")
    found = {row[0]: [*row[1:5], round(row[5], 6)] for row in attribute_channels(sessions).collect()}
    assert found == {c: [*v[:4], round(v[4], 6)] for c, v in expected.items()}


def test_product_steps_count_a_session_once(spark):
    hits = [hit(2, "Mug", "Pen"), hit(2, "Mug"), hit(3, "Mug"), hit(6, "Mug", "Mug")]
    found = {r["product"]: tuple(r)[1:] for r in product_steps(raw(spark, [{"hits": json.dumps(hits)}, {"hits": repr([hit(0, "Mug")])}, {}])).collect()}
    assert found == {"Mug": (2, 1, 1, 1, 1.0, 1.0, 10), "Pen": (1, 1, 0, 0, 0.0, None, 0)}


def test_left_carts_ignore_bought_ones(spark):
    cart, bought = json.dumps([hit(3, "Pen", "Mug"), hit(5)]), json.dumps([hit(6, "Mug")])
    rows = [("left", 0, cart), ("left", 0, cart), ("left", 50, None), ("bought", 0, cart), ("bought", 9, bought), ("again", 0, bought), ("again", 5, cart)]
    found = left_carts(raw(spark, [{"fullVisitorId": v, "visitStartTime": 1_700_000_000 + t, "hits": h} for v, t, h in rows])).collect()
    assert {(r.fullVisitorId, tuple(r.products), r.reached_checkout, r.later_visits) for r in found} == {
        ("left", ("Mug", "Pen"), True, 1), ("again", ("Mug", "Pen"), True, 0)}
