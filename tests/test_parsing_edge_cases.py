"""Hand-built session rows (made up for the test) covering the parsing, placeholder and junk rules."""

from __future__ import annotations
from sessionlens.operators import sessions as S
from sessionlens.sources.tables import RAW_SESSIONS

RULES = [(1, "google", "google"), (2, "youtube", r"youtube|yt\.be"), (9, "direct", r"\(direct\)|direct")]


def _row(vid, device, geo, totals, traffic, hits="[]", date="20240105", visitor="0012345678901234567"):
    return (visitor, vid, 1, 1704456000 + vid, date, "Organic Search", "Not Socially Engaged", device, geo, totals,
            traffic, "[]", hits)


GOOD_DEVICE = '{"browser": "Chrome", "operatingSystem": "Windows", "deviceCategory": "desktop", "isMobile": false}'
GEO = '{"continent": "Europe", "country": "Germany", "city": "(not set)", "networkDomain": "isp.example"}'
TRAFFIC = "{'source': 'Google', 'medium': 'organic', 'campaign': '(not set)'}"


def _frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SESSIONS)


def test_python_literal_with_constants_inside_strings(spark):
    device = "{'browser': 'True Browser: True, None', 'operatingSystem': \"Men's OS\", 'deviceCategory': 'mobile'}"
    totals = "{'hits': '3', 'pageviews': '2', 'bounces': None, 'timeOnSite': '12a', 'newVisits': '1'}"
    flat = S.flatten_sessions(_frame(spark, [_row(1, device, GEO, totals, TRAFFIC)])).first()
    assert flat["browser"] == "True Browser: True, None"
    assert flat["operating_system"] == "Men's OS"
    assert flat["is_mobile"] is True
    assert flat["hits"] == 3 and flat["bounces"] is None and flat["time_on_site"] is None
    assert flat["city"] is None and flat["campaign"] is None
    assert not flat["bad_device"]


def test_bad_and_empty_text_gives_null_fields_and_row_survives(spark):
    rows = [_row(1, '{"browser": "Chr', GEO, '{"hits": "1"}', TRAFFIC),
            _row(2, "", GEO, "{}", TRAFFIC), _row(3, None, GEO, '{"hits": "1"}', TRAFFIC)]
    flat = {r["visitId"]: r for r in S.flatten_sessions(_frame(spark, rows)).collect()}
    assert flat[1]["browser"] is None and flat[1]["bad_device"]
    assert flat[2]["browser"] is None and not flat[2]["bad_device"]
    assert flat[3]["browser"] is None and not flat[3]["bad_device"]


def test_escaped_no_break_space_is_decoded(spark):
    device = "{'browser': 'Big\\xa0Browser', 'deviceCategory': 'desktop'}"
    flat = S.flatten_sessions(_frame(spark, [_row(1, device, GEO, '{"hits": "1"}', TRAFFIC)])).first()
    assert flat["browser"] == "Big Browser"


def test_junk_rules_bounds_and_nulls(spark):
    def totals(hits, pageviews, bounces=None, time=None, revenue=None):
        parts = {"hits": hits, "pageviews": pageviews, "bounces": bounces, "timeOnSite": time,
                 "transactionRevenue": revenue}
        return "{" + ", ".join(f'"{k}": "{v}"' for k, v in parts.items() if v is not None) + "}"
    google_geo = '{"country": "United States", "networkDomain": "google.com"}'
    rows = [_row(1, GOOD_DEVICE, GEO, totals(500, 3), TRAFFIC),
            _row(2, GOOD_DEVICE, GEO, totals(501, 3), TRAFFIC),
            _row(3, GOOD_DEVICE, google_geo, totals(2, 2, time=30), TRAFFIC),
            _row(4, GOOD_DEVICE, GEO, totals(2, 1, bounces=1, time=5, revenue=1000000), TRAFFIC),
            _row(5, GOOD_DEVICE, GEO, totals(2, 1, time=0, revenue=1000000), TRAFFIC),
            _row(6, GOOD_DEVICE, GEO, totals(2, 2, time=40, revenue=1000000), TRAFFIC)]
    flags = {r["visitId"]: r for r in S.junk_flags(S.default_counters(
        S.flatten_sessions(_frame(spark, rows)))).collect()}
    assert not flags[1]["is_junk"]
    assert flags[2]["junk_bot"]
    assert flags[3]["junk_internal"]
    assert flags[4]["junk_tracking_error"]
    assert flags[5]["junk_fake_whale"]
    assert not flags[6]["is_junk"]


def test_clean_defaults_source_family_and_invalid_date(spark):
    rows = [_row(1, GOOD_DEVICE, GEO, '{"hits": "2", "pageviews": "2", "timeOnSite": "9"}', TRAFFIC,
                 date="20230229"),
            _row(2, GOOD_DEVICE, GEO, '{"hits": "2", "pageviews": "2", "timeOnSite": "9"}',
                 "{'source': 'm.YouTube.example', 'medium': '(none)'}")]
    out = {r["visitId"]: r for r in S.clean_sessions(_frame(spark, rows), RULES).collect()}
    assert out[1]["session_date"] is None
    assert out[1]["source_family"] == "google" and out[1]["campaign"] == "no_campaign"
    assert out[2]["source_family"] == "youtube" and out[2]["medium"] == "none"
    assert out[1]["city"] == "unknown"
