"""Raw session export to typed, flat, clean sessions.

The chain is a single narrow stage (scan, project, filter): no shuffle, so it
scales with the number of input files.  Each step is a plain
``DataFrame -> DataFrame`` function and the whole job is
:func:`clean_sessions`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.parsing import is_blank_sql, numeric_text_sql, parse_nested_sql

# Whole-value placeholders that stand for a missing value in the export.
PLACEHOLDERS = (
    "not available in demo dataset",
    "(not set)",
    "unknown.unknown",
    "(not provided)",
    "(none)",
)

# Parsed shapes of the nested text columns (only the fields the jobs use).
DEVICE = "struct<browser:string,operatingSystem:string,deviceCategory:string,isMobile:boolean>"
GEO = ("struct<continent:string,subContinent:string,country:string,region:string,metro:string,"
       "city:string,networkDomain:string>")
TOTALS = ("struct<visits:string,hits:string,pageviews:string,bounces:string,newVisits:string,"
          "sessionQualityDim:string,timeOnSite:string,transactions:string,transactionRevenue:string,"
          "totalTransactionRevenue:string>")
TRAFFIC = ("struct<campaign:string,source:string,medium:string,keyword:string,referralPath:string,"
           "adContent:string,isTrueDirect:boolean>")
CUSTOM_DIMENSIONS = "array<struct<index:string,value:string>>"
PRODUCT = "struct<v2ProductName:string,v2ProductCategory:string,productPrice:string,productSKU:string>"
HITS = (f"array<struct<hitNumber:string,time:string,hour:string,type:string,page:struct<pagePath:string>,"
        f"eCommerceAction:struct<action_type:string,step:string>,product:array<{PRODUCT}>>>")

NESTED_COLUMNS = {
    "device": (DEVICE, "_device", ("browser", "operatingSystem", "deviceCategory", "isMobile")),
    "geoNetwork": (GEO, "_geo", ("continent", "subContinent", "country", "region", "metro", "city",
                                 "networkDomain")),
    "totals": (TOTALS, "_totals", ("visits", "hits", "pageviews", "bounces", "newVisits", "sessionQualityDim",
                                   "timeOnSite", "transactions", "transactionRevenue",
                                   "totalTransactionRevenue")),
    "trafficSource": (TRAFFIC, "_traffic", ("campaign", "source", "medium", "keyword", "referralPath",
                                            "adContent", "isTrueDirect")),
}

COUNTERS = ("hits", "pageviews", "bounces", "new_visits", "time_on_site", "transactions", "revenue_micros")

# Columns of the clean session table, in order, with their types.
CLEAN_COLUMNS = [
    ("fullVisitorId", "string"), ("visitId", "bigint"), ("visitNumber", "bigint"),
    ("start_time", "timestamp"), ("session_date", "date"), ("channel", "string"),
    ("browser", "string"), ("operating_system", "string"), ("is_mobile", "boolean"),
    ("device_category", "string"), ("continent", "string"), ("sub_continent", "string"),
    ("country", "string"), ("region", "string"), ("metro", "string"), ("city", "string"),
    ("hits", "bigint"), ("pageviews", "bigint"), ("bounces", "bigint"), ("new_visits", "bigint"),
    ("time_on_site", "bigint"), ("session_quality", "bigint"), ("transactions", "bigint"),
    ("revenue_micros", "bigint"), ("source", "string"), ("source_family", "string"),
    ("medium", "string"), ("campaign", "string"),
]

# Defaults for missing categorical values, applied after the junk filter.
FILL_DEFAULTS = {
    "campaign": "no_campaign", "medium": "none", "country": "unknown", "city": "unknown",
    "browser": "unknown", "operating_system": "unknown", "source": "unknown",
}


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_placeholder_sql(expr: str, placeholders=PLACEHOLDERS) -> str:
    """Null for placeholder values and empty strings, else the value."""
    listed = ", ".join(_sql_str(p) for p in placeholders)
    return f"CASE WHEN {expr} IN ({listed}) OR {expr} = '' THEN NULL ELSE {expr} END"


# Flat session fields: output name -> (parsed struct, field, kind).
_FLAT_FIELDS = [
    ("browser", "_device", "browser", "text"), ("operating_system", "_device", "operatingSystem", "text"),
    ("device_category", "_device", "deviceCategory", "text"),
    ("continent", "_geo", "continent", "text"), ("sub_continent", "_geo", "subContinent", "text"),
    ("country", "_geo", "country", "text"), ("region", "_geo", "region", "text"),
    ("metro", "_geo", "metro", "text"), ("city", "_geo", "city", "text"),
    ("network_domain", "_geo", "networkDomain", "text"),
    ("hits", "_totals", "hits", "number"), ("pageviews", "_totals", "pageviews", "number"),
    ("bounces", "_totals", "bounces", "number"), ("new_visits", "_totals", "newVisits", "number"),
    ("time_on_site", "_totals", "timeOnSite", "number"),
    ("session_quality", "_totals", "sessionQualityDim", "number"),
    ("transactions", "_totals", "transactions", "number"),
    ("revenue_micros", "_totals", "transactionRevenue", "number"),
    ("total_revenue_micros", "_totals", "totalTransactionRevenue", "number"),
    ("source", "_traffic", "source", "text"), ("medium", "_traffic", "medium", "text"),
    ("campaign", "_traffic", "campaign", "text"),
]


#: Raw columns that :func:`flatten_sessions` reads.
FLAT_INPUTS = ("fullVisitorId", "visitId", "visitNumber", "visitStartTime", "date", "channelGrouping", *NESTED_COLUMNS)


def flatten_sessions(raw: DataFrame, placeholders=PLACEHOLDERS, keep: tuple = ()) -> DataFrame:
    """Type the four object columns and project one flat row per raw row.

    Counters stay null where absent or non-numeric (see :func:`default_counters`).
    ``bad_<column>`` flags mark non-empty text that could not be parsed;
    ``keep`` passes raw columns through unchanged.
    """
    parsed = raw.selectExpr(
        "*", *[f"{parse_nested_sql(c, ddl)} AS {alias}" for c, (ddl, alias, _) in NESTED_COLUMNS.items()])
    exprs = [*keep, "fullVisitorId", "visitId", "visitNumber",
             "timestamp_seconds(visitStartTime) AS start_time",
             "try_to_date(date, 'yyyyMMdd') AS session_date",
             f"{null_placeholder_sql('channelGrouping', placeholders)} AS channel"]
    for out, struct, fld, kind in _FLAT_FIELDS:
        ref = f"{struct}.{fld}"
        value = null_placeholder_sql(ref, placeholders) if kind == "text" else numeric_text_sql(ref)
        exprs.append(f"{value} AS {out}")
    device_category = null_placeholder_sql("_device.deviceCategory", placeholders)
    exprs.append(f"coalesce(_device.isMobile, {device_category} <> 'desktop') AS is_mobile")
    for col, (_, alias, fields) in NESTED_COLUMNS.items():
        all_null = " AND ".join(f"{alias}.{f} IS NULL" for f in fields)
        exprs.append(f"({col} IS NOT NULL AND NOT {is_blank_sql(col)} AND {all_null}) AS bad_{col}")
    return evaluate_once(parsed.selectExpr(*exprs))


def evaluate_once(df: DataFrame) -> DataFrame:
    """Fix the parsed values so later filters read them instead of parsing again.

    Catalyst pushes a filter below a projection by inlining the projected
    expressions, which would run ``from_json`` once in the filter and again in
    the projection.  A one-row generator is a boundary filters on its output
    do not cross, so each text value is parsed once per row.
    """
    return df.selectExpr("inline(array(struct(*)))")


def default_counters(flat: DataFrame, counters=COUNTERS) -> DataFrame:
    """Absent or non-numeric counters count as 0."""
    return flat.withColumns({c: F.expr(f"coalesce({c}, 0L)") for c in counters})


@dataclass(frozen=True)
class JunkRules:
    """Thresholds and patterns that mark a session as junk (all configurable)."""

    internal_domain: str = "google"
    internal_city: str = "Mountain View"
    bot_max_hits: int = 500
    bot_max_pageviews: int = 500
    bot_browser_pattern: str = "CT_JOB_ID|ecgiwap"
    names: tuple = field(default=("internal", "bot", "tracking_error", "fake_whale"))


def junk_flags_sql(rules: "JunkRules") -> dict[str, str]:
    """SQL for each junk rule over defaulted counters; a null never matches."""
    return {
        "junk_internal": (f"coalesce(instr(network_domain, {_sql_str(rules.internal_domain)}) > 0, false) OR "
                          f"coalesce(city = {_sql_str(rules.internal_city)}, false)"),
        "junk_bot": (f"coalesce(hits > {rules.bot_max_hits} AND time_on_site = 0, false) OR "
                     f"coalesce(pageviews > {rules.bot_max_pageviews} AND bounces = 1, false) OR "
                     f"coalesce(browser rlike {_sql_str(rules.bot_browser_pattern)}, false)"),
        "junk_tracking_error": "coalesce(bounces = 1 AND revenue_micros > 0, false)",
        "junk_fake_whale": "coalesce(pageviews <= 1 AND time_on_site = 0 AND revenue_micros > 0, false)",
    }


def junk_flags(sessions: DataFrame, rules: JunkRules = JunkRules()) -> DataFrame:
    """Add one boolean column per junk rule plus ``is_junk``."""
    flags = junk_flags_sql(rules)
    any_rule = " OR ".join(f"({v})" for v in flags.values())
    return sessions.selectExpr("*", *[f"{v} AS {k}" for k, v in flags.items()], f"({any_rule}) AS is_junk")


def fill_defaults(sessions: DataFrame, defaults: dict = FILL_DEFAULTS) -> DataFrame:
    """Replace null categorical values by their documented defaults."""
    return sessions.withColumns({c: F.expr(f"coalesce({c}, {_sql_str(v)})") for c, v in defaults.items()})


def source_family_sql(rules: list[tuple[int, str, str]], source: str = "source") -> str:
    """``CASE`` over (rule_order, family, pattern): first pattern found in lower(source) wins, else lower(source)."""
    lowered = f"lower({source})"
    whens = " ".join(f"WHEN {lowered} rlike {_sql_str(p)} THEN {_sql_str(f)}"
                     for _, f, p in sorted(rules, key=lambda r: r[0]))
    return f"CASE {whens} ELSE {lowered} END" if whens else lowered


MAX_RULES = 10_000


def collect_source_rules(source_families: DataFrame) -> list[tuple[int, str, str]]:
    """Bring the small source-family rule table to the driver, with a size check."""
    rows = source_families.select("rule_order", "family", "pattern").limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"source family rule table has more than {MAX_RULES} rows")
    return [(r["rule_order"], r["family"], r["pattern"]) for r in rows]


def clean_sessions(raw: DataFrame, source_rules: list[tuple[int, str, str]],
                   junk_rules: JunkRules = JunkRules(), keep_flags: bool = False) -> DataFrame:
    """Flatten, null placeholders, default counters, drop junk, fill defaults, add source family."""
    return clean_flat_sessions(flatten_sessions(raw), source_rules, junk_rules, keep_flags)


def clean_flat_sessions(flat: DataFrame, source_rules: list[tuple[int, str, str]],
                        junk_rules: JunkRules = JunkRules(), keep_flags: bool = False) -> DataFrame:
    """:func:`clean_sessions` of rows that :func:`flatten_sessions` has parsed."""
    flagged = junk_flags(default_counters(flat), junk_rules)
    filled = fill_defaults(flagged.filter("NOT is_junk"))
    cols = [f"CAST({source_family_sql(source_rules) if c == 'source_family' else c} AS {t}) AS {c}"
            for c, t in CLEAN_COLUMNS]
    if keep_flags:
        cols += ["bad_device", "bad_geoNetwork", "bad_totals", "bad_trafficSource"]
    return filled.selectExpr(*cols)


def unfilled_sessions(raw: DataFrame, source_rules: list[tuple[int, str, str]],
                      junk_rules: JunkRules = JunkRules()) -> DataFrame:
    """Non-junk sessions before default filling: placeholders null, absent counters null."""
    marked = _junk_on_defaults(flatten_sessions(raw), junk_rules)
    family = f"CASE WHEN source IS NOT NULL THEN {source_family_sql(source_rules)} END"
    return marked.filter("NOT is_junk").selectExpr(
        *[f"CAST({family if c == 'source_family' else c} AS {t}) AS {c}" for c, t in CLEAN_COLUMNS])


def _junk_on_defaults(flat: DataFrame, junk_rules: JunkRules) -> DataFrame:
    """Evaluate junk rules on defaulted counters while keeping nullable counters."""
    raw_copies = [f"{c} AS _raw_{c}" for c in COUNTERS]
    flagged = junk_flags(default_counters(flat.selectExpr("*", *raw_copies)), junk_rules)
    return flagged.withColumns({c: F.col(f"_raw_{c}") for c in COUNTERS})
