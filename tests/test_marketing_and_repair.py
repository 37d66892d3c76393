"""Campaigns, pages, repaired sessions and recommendations on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from sessionlens.plans.marketing import page_results, revenue_since
from sessionlens.plans.recommendations import visitor_interests
from sessionlens.plans.repair import repaired_sessions
from sessionlens.sources.tables import RAW_SESSIONS, read_table


def raw_rows(spark, hit_lists):
    return spark.createDataFrame([(f"v{i}", i, 1, 0, "20240101", "Direct", "x", None, None, None, None, None, hits)
                                  for i, hits in enumerate(hit_lists)], RAW_SESSIONS)


def test_revenue_since_matches_all_pairs(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 3, 1)
    moment = lambda: start + dt.timedelta(hours=rng.randint(0, 90))
    wanted = [(rng.choice("abc"), moment(), i) for i in range(40)] + [("nobody", start, 40)]
    bought = [(rng.choice("abcd"), moment(), rng.randint(1, 99)) for _ in range(120)]
    found = revenue_since(spark.createDataFrame(wanted, "fullVisitorId string, start_time timestamp, campaign int"),
                          spark.createDataFrame(bought, "fullVisitorId string, start_time timestamp, revenue_micros bigint")).collect()
    assert {row["campaign"]: row["revenue_after"] for row in found} == \
        {i: sum(r for w, at, r in bought if w == who and at >= since) for who, since, i in wanted}


def test_pages_with_odd_times_and_broken_lists(spark):
    def hit(page, time, kind="PAGE", action="0"):
        return {"type": kind, "time": time, "page": {"pagePath": page}, "eCommerceAction": {"action_type": action}}

    lists = [json.dumps([hit("/a", "0"), hit("/x", "500", "EVENT"), hit("/b", 4000), hit("/a", "oops"), hit("/b", "9000", action="6")]),
             repr([hit("/a", "9" * 18), hit("/b", "5"), hit(None, "6")]), json.dumps([hit("/a", "7")]), None, "[]", "[{'type'"]
    found = {row["page_path"]: tuple(row)[1:] for row in page_results(raw_rows(spark, lists)).collect()}
    assert found == {"/a": (4, 3, 3, 1, 1, 1 / 3, 1, 4.0), "/b": (3, 2, 0, 2, 0, None, 0, None)}


def test_exporting_rows_again_only_adds_copies(spark, odd_dir):
    raw = read_table(spark, odd_dir, "web_sessions")
    once = {tuple(row)[:2]: row.asDict() for row in repaired_sessions(raw).collect()}
    twice = {tuple(row)[:2]: row.asDict() for row in repaired_sessions(raw.unionByName(raw).repartition(5)).collect()}
    assert once.keys() == twice.keys() and len(once) > 0
    for key, row in once.items():
        assert twice[key] == row | {"copies": 2 * row["copies"] + row["parts"]}


def test_interests_need_a_shopper_action(spark):
    def hit(action, *names):
        return {"eCommerceAction": {"action_type": action}, "product": [{"v2ProductName": name} for name in names]}

    lists = [json.dumps([hit("2", "Mug", None), hit("1", "Pen"), hit("3", "Cap", "Mug")]), json.dumps([hit("5", "Pen")]), None]
    assert [tuple(row) for row in visitor_interests(raw_rows(spark, lists)).collect()] == [("v0", ["Cap", "Mug"])]
