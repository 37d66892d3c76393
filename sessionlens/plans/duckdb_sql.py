"""DuckDB SQL stating what the session jobs return, used to test the Spark jobs.

DuckDB has no Python-literal reader, so the text is split into tokens
(quoted strings, the constants True/False/None, everything else) and each
token is rewritten to JSON before ``json_extract_string``.  Queries that
build on clean sessions start from :data:`CLEAN_SESSIONS_SQL` as a CTE.
"""

from __future__ import annotations

# Whole-value placeholders for a missing value.
PLACEHOLDERS_SQL = ("'not available in demo dataset', '(not set)', 'unknown.unknown', "
                    "'(not provided)', '(none)'")

_TOKENS = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|True|False|None|[^'"TFN]+|[TFN]"""


def literal_to_json_sql(col: str) -> str:
    """DuckDB expression turning JSON or Python-literal text into JSON text."""
    token = (
        "CASE WHEN t = 'True' THEN 'true' WHEN t = 'False' THEN 'false' WHEN t = 'None' THEN 'null' "
        "WHEN t[1] = '''' THEN '\"' || regexp_replace(replace(replace(t[2:-2], '\"', '\\\"'), "
        "'\\''', ''''), '\\\\x([0-9a-fA-F]{2})', '\\\\u00\\1', 'g') || '\"' "
        "WHEN t[1] = '\"' THEN regexp_replace(t, '\\\\x([0-9a-fA-F]{2})', '\\\\u00\\1', 'g') "
        "ELSE t END"
    )
    pattern = _TOKENS.replace("'", "''")
    rewritten = f"array_to_string(list_transform(regexp_extract_all({col}, '{pattern}'), lambda t: {token}), '')"
    return f"(CASE WHEN contains({col}, '''') THEN {rewritten} ELSE {col} END)"


def _field(json_col: str, path: str) -> str:
    return f"(CASE WHEN json_valid({json_col}) THEN json_extract_string({json_col}, '$.{path}') END)"


def _txt(expr: str) -> str:
    return f"(CASE WHEN {expr} IN ({PLACEHOLDERS_SQL}) OR {expr} = '' THEN NULL ELSE {expr} END)"


def _num(expr: str) -> str:
    return (f"coalesce(try_cast(trim({expr}) AS BIGINT), "
            f"try_cast(trunc(try_cast(trim({expr}) AS DOUBLE)) AS BIGINT))")


def flat_sessions_sql(source: str = "web_sessions", keep: str = "") -> str:
    """Flat typed sessions from ``source`` (raw rows), passing ``keep`` columns through."""
    return f"""
SELECT {keep + ', ' if keep else ''}fullVisitorId, visitId, visitNumber,
       make_timestamp(visitStartTime * 1000000) AS start_time,
       CAST(try_strptime(date, '%Y%m%d') AS DATE) AS session_date,
       {_txt('channelGrouping')} AS channel,
       {_txt(_field('dj', 'browser'))} AS browser,
       {_txt(_field('dj', 'operatingSystem'))} AS operating_system,
       coalesce(try_cast({_field('dj', 'isMobile')} AS BOOLEAN),
                {_txt(_field('dj', 'deviceCategory'))} <> 'desktop') AS is_mobile,
       {_txt(_field('dj', 'deviceCategory'))} AS device_category,
       {_txt(_field('gj', 'continent'))} AS continent,
       {_txt(_field('gj', 'subContinent'))} AS sub_continent,
       {_txt(_field('gj', 'country'))} AS country,
       {_txt(_field('gj', 'region'))} AS region,
       {_txt(_field('gj', 'metro'))} AS metro,
       {_txt(_field('gj', 'city'))} AS city,
       {_txt(_field('gj', 'networkDomain'))} AS network_domain,
       {_num(_field('tj', 'hits'))} AS hits,
       {_num(_field('tj', 'pageviews'))} AS pageviews,
       {_num(_field('tj', 'bounces'))} AS bounces,
       {_num(_field('tj', 'newVisits'))} AS new_visits,
       {_num(_field('tj', 'timeOnSite'))} AS time_on_site,
       {_num(_field('tj', 'sessionQualityDim'))} AS session_quality,
       {_num(_field('tj', 'transactions'))} AS transactions,
       {_num(_field('tj', 'transactionRevenue'))} AS revenue_micros,
       {_num(_field('tj', 'totalTransactionRevenue'))} AS total_revenue_micros,
       {_txt(_field('sj', 'source'))} AS source,
       {_txt(_field('sj', 'medium'))} AS medium,
       {_txt(_field('sj', 'campaign'))} AS campaign
FROM (SELECT *, {literal_to_json_sql('device')} AS dj, {literal_to_json_sql('geoNetwork')} AS gj,
             {literal_to_json_sql('totals')} AS tj, {literal_to_json_sql('trafficSource')} AS sj
      FROM {source}) raw
"""


FLAT_SESSIONS_SQL = flat_sessions_sql()


def junk_flags_sql(flat_sql: str) -> str:
    """Junk rules on defaulted counters over ``flat_sql``; a null never matches."""
    return f"""
SELECT *,
  coalesce(contains(network_domain, 'google'), false) OR coalesce(city = 'Mountain View', false) AS junk_internal,
  coalesce(hits_d > 500 AND time_on_site_d = 0, false)
    OR coalesce(pageviews_d > 500 AND bounces_d = 1, false)
    OR coalesce(regexp_matches(browser, 'CT_JOB_ID|ecgiwap'), false) AS junk_bot,
  coalesce(bounces_d = 1 AND revenue_d > 0, false) AS junk_tracking_error,
  coalesce(pageviews_d <= 1 AND time_on_site_d = 0 AND revenue_d > 0, false) AS junk_fake_whale
FROM (SELECT *, coalesce(hits, 0) AS hits_d, coalesce(pageviews, 0) AS pageviews_d,
             coalesce(bounces, 0) AS bounces_d, coalesce(time_on_site, 0) AS time_on_site_d,
             coalesce(revenue_micros, 0) AS revenue_d
      FROM ({flat_sql}) flat) d
"""


JUNK_FLAGS_SQL = junk_flags_sql(FLAT_SESSIONS_SQL)

CLEAN_SESSIONS_SQL = f"""
SELECT fullVisitorId, visitId, visitNumber, start_time, session_date, channel,
       coalesce(browser, 'unknown') AS browser, coalesce(operating_system, 'unknown') AS operating_system,
       is_mobile, device_category, continent, sub_continent,
       coalesce(country, 'unknown') AS country, region, metro, coalesce(city, 'unknown') AS city,
       hits_d AS hits, coalesce(pageviews, 0) AS pageviews, coalesce(bounces, 0) AS bounces,
       coalesce(new_visits, 0) AS new_visits, coalesce(time_on_site, 0) AS time_on_site,
       session_quality, coalesce(transactions, 0) AS transactions, revenue_d AS revenue_micros,
       coalesce(source, 'unknown') AS source,
       coalesce((SELECT f.family FROM source_families f
                 WHERE regexp_matches(lower(coalesce(j.source, 'unknown')), f.pattern)
                 ORDER BY f.rule_order LIMIT 1), lower(coalesce(j.source, 'unknown'))) AS source_family,
       coalesce(medium, 'none') AS medium, coalesce(campaign, 'no_campaign') AS campaign
FROM ({JUNK_FLAGS_SQL}) j
WHERE NOT (junk_internal OR junk_bot OR junk_tracking_error OR junk_fake_whale)
"""


def with_clean(select_sql: str) -> str:
    """Prefix a query over ``clean`` with the clean-session CTE."""
    return f"WITH clean AS ({CLEAN_SESSIONS_SQL})\n{select_sql}"


def with_flat(select_sql: str) -> str:
    """Prefix a query over ``flat`` (all parsed rows, junk kept, counters nullable) and ``flagged``."""
    return f"WITH flagged AS ({JUNK_FLAGS_SQL}), flat AS (SELECT * FROM flagged)\n{select_sql}"


# Non-junk rows before default filling (placeholders null, counters nullable).
UNFILLED_SESSIONS_SQL = f"""
SELECT fullVisitorId, visitId, visitNumber, start_time, session_date, channel, browser, operating_system,
       is_mobile, device_category, continent, sub_continent, country, region, metro, city, hits, pageviews,
       bounces, new_visits, time_on_site, session_quality, transactions, revenue_micros, source,
       CASE WHEN source IS NOT NULL THEN coalesce((SELECT f.family FROM source_families f
                 WHERE regexp_matches(lower(j.source), f.pattern) ORDER BY f.rule_order LIMIT 1),
                 lower(j.source)) END AS source_family,
       medium, campaign
FROM ({JUNK_FLAGS_SQL}) j
WHERE NOT (junk_internal OR junk_bot OR junk_tracking_error OR junk_fake_whale)
"""


# Funnel sequences and flags per raw row (junk kept), with the flat session fields alongside.
_HIT_OBJECTS = ("coalesce(list_filter(CAST(CASE WHEN json_valid(hj) THEN json_extract(hj, '$[*]') END AS JSON[]), "
                "lambda h: json_type(h) = 'OBJECT'), CAST([] AS JSON[]))")

FUNNEL_SEQUENCES_SQL = f"""
SELECT *, list_filter(list_transform(hs, lambda h: json_extract_string(h, '$.page.pagePath')),
                      lambda x: x IS NOT NULL) AS pages,
       list_transform(hs, lambda h: coalesce(try_cast(trim(json_extract_string(h, '$.eCommerceAction.action_type'))
                                                       AS INT), 0)) AS actions,
       list_filter(list_transform(hs, lambda h: json_extract_string(h, '$.type')), lambda x: x IS NOT NULL) AS hit_types,
       list_filter(flatten(list_transform(hs, lambda h: coalesce(json_extract_string(h, '$.product[*].v2ProductName'),
                                                                 []))), lambda x: x IS NOT NULL) AS products,
       list_filter(flatten(list_transform(hs, lambda h: coalesce(json_extract_string(h, '$.product[*].v2ProductCategory'),
                                                                 []))), lambda x: x IS NOT NULL) AS categories,
       CASE WHEN json_valid(hj) THEN coalesce(json_array_length(hj), 0) ELSE 0 END::INT AS n_hits
FROM (SELECT *, {_HIT_OBJECTS} AS hs FROM (SELECT *, {literal_to_json_sql('hits')} AS hj FROM web_sessions) r0) r1
"""

FUNNEL_FLAGS_SQL = f"""
SELECT *, list_contains(actions, 2) AS has_action_2, list_contains(actions, 3) AS has_action_3,
       list_contains(actions, 5) AS has_action_5, list_contains(actions, 6) AS has_action_6,
       len(list_filter(pages, lambda p: contains(lower(p), 'basket') OR contains(lower(p), 'cart'))) > 0 AS has_cart_page,
       len(list_filter(pages, lambda p: contains(lower(p), 'checkout'))) > 0 AS has_checkout_page
FROM ({FUNNEL_SEQUENCES_SQL}) s
"""


_FUNNEL_KEEP = "has_action_2, has_action_3, has_action_5, has_action_6"

# Non-junk sessions with funnel flags, channel, device, date and revenue.
FUNNEL_ROWS_SQL = f"""
SELECT * FROM ({junk_flags_sql(flat_sessions_sql(f'({FUNNEL_FLAGS_SQL})', _FUNNEL_KEEP))}) j
WHERE NOT (junk_internal OR junk_bot OR junk_tracking_error OR junk_fake_whale)
"""
