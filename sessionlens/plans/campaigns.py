"""Audience hygiene, segment economics, experiment sizing and funnel business cases.

Segment-level tables are small (one row per audience or step), but they are
built from the full session and membership tables: memberships are
de-duplicated and joined to per-visitor aggregates (one shuffle on the
visitor id), and only the tiny assumption tables are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.functions.parsing import parse_nested_sql
from sessionlens.functions.stats import exact_percentiles
from sessionlens.operators import funnel as FN
from sessionlens.operators import sessions as S
from sessionlens.plans import duckdb_sql
from sessionlens.plans.common import clean, raw_sessions
from sessionlens.plans.segments import normalise_name
from sessionlens.session import new_output_path
from sessionlens.sources.sinks import export_csv
from sessionlens.sources.tables import read_table

MICROS_PER_DOLLAR = 1_000_000


def normalised_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience rows with ``segment``: trimmed, white space runs (no-break space too) as one space, lower case."""
    return read_table(spark, data_dir, "audience_lists").withColumn("segment", F.expr(normalise_name("audience")))


def audience_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised segment: rows, re-synced copies, visitors, visitors unknown to sessions, raw spellings.

    Also writes the clean membership table (one row per segment and visitor;
    rows without a segment go to a quarantine table).
    """
    members = normalised_memberships(spark, data_dir)
    known = raw_sessions(spark, data_dir).select("fullVisitorId").distinct().withColumn("_known", F.lit(True))
    flagged = members.join(known, "fullVisitorId", "left")
    copies = members.groupBy("segment", "fullVisitorId", "audience", "added_at", "list_source").agg(
        F.count(F.lit(1)).alias("_n")).groupBy("segment").agg(F.sum(F.col("_n") - 1).alias("resynced"))
    per_segment = flagged.groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("fullVisitorId").alias("visitors"),
        F.count_distinct(F.when(F.col("_known").isNull(), F.col("fullVisitorId"))).alias("unknown_visitors"),
        F.count_distinct("audience").alias("raw_variants"))
    out = per_segment.join(copies, per_segment["segment"].eqNullSafe(copies["segment"])).select(
        per_segment["segment"], F.col("rows").cast("bigint"), F.col("resynced").cast("bigint"),
        F.col("visitors").cast("bigint"), F.col("unknown_visitors").cast("bigint"),
        F.col("raw_variants").cast("bigint"))
    path = new_output_path(spark, "audience_members")
    members.filter("segment IS NOT NULL").select("segment", "fullVisitorId").distinct() \
        .write.mode("overwrite").parquet(path)
    members.filter("segment IS NULL").write.mode("overwrite").parquet(path + "_quarantine")
    return out


def segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (segment, visitor) pairs for non-null segments."""
    return normalised_memberships(spark, data_dir).filter("segment IS NOT NULL") \
        .select("segment", "fullVisitorId").distinct()


def _assumption_match(segments: DataFrame, assumptions: DataFrame) -> DataFrame:
    """First assumption row (by rule_order) whose keyword occurs in the segment name, else the fallback row."""
    cand = segments.select("segment").crossJoin(F.broadcast(assumptions)).filter(
        "keyword IS NULL OR instr(lower(segment), lower(keyword)) > 0")
    best = F.min_by(F.struct("gross_margin", "cac", "aov_fraction", "uplift", "keyword"),
                    F.struct(F.col("keyword").isNull().alias("fallback"), F.col("rule_order")))
    return cand.groupBy("segment").agg(best.alias("a")).select(
        "segment", F.col("a.gross_margin").alias("margin"), F.col("a.cac").alias("cac"),
        F.col("a.aov_fraction").alias("aov_fraction"), F.col("a.uplift").alias("uplift"))


def segment_aov_of(spark: SparkSession, data_dir: str) -> DataFrame:
    members = segment_members(spark, data_dir)
    sessions = clean(spark, data_dir)
    per_visitor = sessions.groupBy("fullVisitorId").agg(
        F.sum("revenue_micros").alias("rev"), F.sum("transactions").alias("tx"),
        F.max((F.col("revenue_micros") > 0).cast("int")).alias("bought"))
    per_segment = members.join(per_visitor, "fullVisitorId", "left").groupBy("segment").agg(
        F.count(F.lit(1)).alias("visitors"), F.coalesce(F.sum("rev"), F.lit(0)).alias("revenue_micros"),
        F.coalesce(F.sum("tx"), F.lit(0)).alias("transactions"),
        F.count_if(F.col("bought") == 1).alias("buyers"))
    # Members decide whether money is in micros, each counted once.
    orders = per_visitor.filter("tx > 0").join(members.select("fullVisitorId").distinct(), "fullVisitorId", "left_semi")
    median = exact_percentiles(orders.select((F.col("rev") / F.col("tx")).alias("order_value")), [], "order_value", [0.5])
    unit = median.selectExpr(
        f"CASE WHEN percentiles[0] > 10000 THEN {MICROS_PER_DOLLAR}D ELSE 1D END AS divisor")
    with_aov = per_segment.crossJoin(F.broadcast(unit)).withColumn(
        "raw_aov", F.expr("CASE WHEN transactions = 0 THEN NULL ELSE revenue_micros / divisor / transactions END"))
    assumptions = _assumption_match(with_aov, read_table(spark, data_dir, "segment_assumptions"))
    mean_aov = with_aov.agg(F.avg(F.when(F.col("raw_aov") > 0, F.col("raw_aov"))).alias("mean_aov"))
    return with_aov.join(assumptions, "segment").crossJoin(F.broadcast(mean_aov)).selectExpr(
        "segment", "CAST(visitors AS BIGINT) AS visitors", "CAST(revenue_micros AS BIGINT) AS revenue_micros",
        "CAST(transactions AS BIGINT) AS transactions", "CAST(buyers AS BIGINT) AS buyers",
        "CASE WHEN raw_aov > 0 THEN raw_aov ELSE aov_fraction * mean_aov END AS aov",
        "NOT coalesce(raw_aov > 0, false) AS imputed", "margin", "cac", "uplift")


def segment_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value per audience segment; segments without buyers get a share of the mean."""
    return segment_aov_of(spark, data_dir).select("segment", "visitors", "revenue_micros", "transactions", "aov",
                                                  "imputed")


ROMI_COLUMNS = ["segment", "N", "buyers", "p", "aov", "margin", "cac", "spend", "profit", "romi", "breakeven",
                "decision"]


def segment_romi_of(spark: SparkSession, data_dir: str) -> DataFrame:
    econ = segment_aov_of(spark, data_dir).selectExpr(
        "segment", "visitors AS N", "buyers", "buyers / visitors AS p", "aov", "margin", "cac", "uplift")
    econ = econ.selectExpr("*", "N * cac AS spend", "N * p * aov * margin - N * cac AS profit",
                           "CASE WHEN aov * margin = 0 THEN NULL ELSE cac / (aov * margin) END AS breakeven")
    return econ.selectExpr(
        "*", "CASE WHEN spend = 0 THEN 0D ELSE profit / spend END AS romi").selectExpr(
        "*", "CASE WHEN coalesce(p > breakeven, false) AND romi > 1 THEN 'scale aggressively' "
             "WHEN coalesce(p > breakeven, false) AND romi > 0 THEN 'scale carefully' ELSE 'do not scale' END AS decision")


def segment_romi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected profit, ROMI, break-even rate and scale decision per audience segment."""
    return segment_romi_of(spark, data_dir).select(*ROMI_COLUMNS)


PIVOT_MARGINS = (0.2, 0.3, 0.4, 0.5)
PIVOT_CACS = (5.0, 10.0, 15.0, 20.0)


def breakeven_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break-even response rate per segment for gross margins 0.2-0.5 and acquisition costs 5-20."""
    grid = spark.createDataFrame([(m, c) for m in PIVOT_MARGINS for c in PIVOT_CACS], "margin double, cac double")
    aov = segment_aov(spark, data_dir).select("segment", "aov")
    return aov.crossJoin(F.broadcast(grid)).selectExpr(
        "segment", "margin", "cac", "CASE WHEN aov IS NULL OR aov = 0 THEN NULL ELSE cac / (aov * margin) END"
                                    " AS breakeven_rate")


def pooled_sample_size_sql(p1: str, p2: str) -> str:
    pbar = f"(({p1}) + ({p2})) / 2"
    return (f"CAST(ceil(pow(1.96D * sqrt(2 * {pbar} * (1 - {pbar})) + 0.84D * sqrt({p1} * (1 - {p1}) + "
            f"{p2} * (1 - {p2})), 2) / pow({p2} - {p1}, 2)) AS BIGINT)")


def segment_ab_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """A/B sample size per group and days needed for each prospect segment with a planned uplift."""
    romi = segment_romi_of(spark, data_dir).filter("uplift IS NOT NULL")
    design = romi.selectExpr("segment", "N", "p AS p1", "p * (1 + uplift) AS p2", "uplift")
    return design.selectExpr(
        "segment", "N", "p1", "p2", "uplift",
        f"CASE WHEN p1 = 0 OR p2 >= 1 THEN NULL ELSE {pooled_sample_size_sql('p1', 'p2')} END AS n_per_group"
    ).selectExpr("*", "CAST(ceil(2 * n_per_group / (N / 30D)) AS BIGINT) AS days")


PLAN_COLUMNS = ["segment", "N", "p", "aov", "spend", "profit", "romi", "breakeven", "decision", "objective",
                "strategy", "avoid", "kpi", "priority"]


def campaign_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per audience segment: economics, decision and playbook; written as a table and exported as CSV."""
    romi = segment_romi(spark, data_dir)
    playbook = read_table(spark, data_dir, "segment_playbook").selectExpr(
        f"{normalise_name('segment_name')} AS segment", "objective", "strategy", "avoid", "kpi")
    plan = romi.join(F.broadcast(playbook), "segment", "left").withColumn(
        "priority", F.row_number().over(Window.orderBy(F.desc("profit"), F.asc("segment"))).cast("int"))
    path = new_output_path(spark, "campaign_plan")
    plan.select(*PLAN_COLUMNS).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    export_csv(written, path + "_csv")
    return written


FUNNEL_STEPS = ((1, "view", "has_action_2"), (2, "cart", "has_action_3"), (3, "checkout", "has_action_5"),
                (4, "purchase", "has_action_6"))


def funnel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-junk sessions with visitor, funnel flags, channel, device and date (junk rules as in cleaning)."""
    flat = S.flatten_sessions(raw_sessions(spark, data_dir, spread=True), keep=("hits AS hits_text",))
    flagged = S.junk_flags(S.default_counters(flat)).filter("NOT is_junk")
    parsed = flagged.selectExpr("fullVisitorId", "channel", "device_category", "session_date", "revenue_micros",
                                f"{parse_nested_sql('hits_text', S.HITS)} AS _hits")
    seq = parsed.selectExpr("fullVisitorId", "channel", "device_category", "session_date", "revenue_micros",
                            f"{FN.SEQUENCES_SQL['actions']} AS actions")
    return seq.selectExpr("fullVisitorId", "channel", "device_category", "session_date", "revenue_micros",
                          *[f"{FN.FLAGS_SQL[c]} AS {c}" for _, _, c in FUNNEL_STEPS])


def funnel_dropoff_of(rows: DataFrame) -> DataFrame:
    """Marginal and joint step counts, conversion and drop-off, overall and by channel and device."""
    marg = [F.count_if(F.col(c)).alias(f"m{i}") for i, _, c in FUNNEL_STEPS]
    joint, cond = [], None
    for i, _, c in FUNNEL_STEPS:
        cond = F.col(c) if cond is None else cond & F.col(c)
        joint.append(F.count_if(cond).alias(f"j{i}"))
    long = rows.selectExpr("'ALL' AS `ALL`", "channel", "device_category", *[c for _, _, c in FUNNEL_STEPS]) \
        .unpivot([c for _, _, c in FUNNEL_STEPS], ["ALL", "channel", "device_category"], "dimension", "value")
    agg = long.groupBy("dimension", "value").agg(*marg, *joint)
    stacked = ", ".join(f"{i}, '{name}', m{i}, j{i}, {f'm{i-1}' if i > 1 else 'NULL'}, {f'j{i-1}' if i > 1 else 'NULL'}"
                        for i, name, _ in FUNNEL_STEPS)
    steps = agg.selectExpr("dimension", "value",
                           f"stack({len(FUNNEL_STEPS)}, {stacked}) AS (step, step_name, marginal, joint, pm, pj)")
    return steps.selectExpr(
        "dimension", "value", "CAST(step AS INT) AS step", "step_name", "CAST(marginal AS BIGINT) AS marginal",
        "CAST(joint AS BIGINT) AS joint",
        "CASE WHEN pm > 0 THEN marginal / pm END AS conv_marginal", "CASE WHEN pj > 0 THEN joint / pj END AS conv_joint",
    ).selectExpr("*", "1 - conv_marginal AS dropoff_marginal", "1 - conv_joint AS dropoff_joint")


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel step counts and conversion from product view to purchase, overall, by channel and by device."""
    return funnel_dropoff_of(funnel_rows(spark, data_dir))


DURATIONS = (14, 28, 42, 56, 84)
Z_ALPHA, Z_POWER = 1.96, 0.841621


def funnel_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest detectable view-to-cart uplift for 2- to 12-week tests from observed rate and traffic."""
    rows = funnel_rows(spark, data_dir)
    base = rows.filter("has_action_2").agg(
        F.count(F.lit(1)).alias("V"), F.count_if("has_action_3").alias("VC"),
        (F.datediff(F.max("session_date"), F.min("session_date")) + 1).alias("days"))
    return detectable_uplift(base)


def detectable_uplift(base: DataFrame, durations=DURATIONS) -> DataFrame:
    """From (V view sessions, VC of them with a cart, days observed): per test length the smallest uplift.

    Uplifts are searched in 0.1-point steps; the first whose per-group sample
    size is below the traffic available per group wins.
    """
    grid = base.sparkSession.createDataFrame([(d,) for d in durations], "duration_days int")
    sized = base.crossJoin(grid).selectExpr(
        "duration_days", "CAST(duration_days / 7 AS INT) AS weeks", "try_divide(VC, V) AS p1",
        "CAST(round(duration_days * try_divide(V, days) / 2) AS BIGINT) AS per_group")
    n_of = (f"CAST(ceil(pow({Z_ALPHA}D + {Z_POWER}D, 2) * (p1 * (1 - p1) + (p1 + u / 100D) * (1 - (p1 + u / 100D)))"
            f" / pow(u / 100D, 2)) AS BIGINT)")
    cands = sized.selectExpr(
        "*", f"filter(transform(sequence(1, 1000), k -> named_struct('u', k / 10D, 'n', "
             f"{n_of.replace('u / 100D', '(k / 10D) / 100D')})), c -> p1 + c.u / 100D < 1 AND c.n < per_group) AS ok")
    return cands.selectExpr("duration_days", "weeks", "per_group", "p1",
                            "try_element_at(ok, 1).u AS min_uplift_points",
                            "try_element_at(ok, 1).n AS n_required")


FIX_UPLIFT = 0.026
PROFIT_COSTS, PROFIT_MARGINS, PROFIT_DECLINES = (500.0, 2000.0, 5000.0), (0.2, 0.3, 0.4), (0.0, 0.1, 0.2)


def funnel_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and ROMI of a funnel fix lifting view-to-cart, across costs, margins and downstream decline."""
    return fix_profit(funnel_rows(spark, data_dir))


def fix_profit(rows: DataFrame) -> DataFrame:
    """Profit grid of a view-to-cart fix from funnel rows (flags and revenue per non-junk session)."""
    spark = rows.sparkSession
    base = rows.agg(
        F.count_if("has_action_2").alias("V"),
        F.count_if(F.col("has_action_2") & F.col("has_action_3")).alias("VC"),
        F.count_if(F.col("has_action_2") & F.col("has_action_3") & F.col("has_action_6")).alias("VCP"),
        F.sum(F.when(F.col("revenue_micros") > 0, F.col("revenue_micros") / MICROS_PER_DOLLAR)).alias("rev"),
        F.count_if(F.col("revenue_micros") > 0).alias("buys"))
    grid = spark.createDataFrame([(c, m, d) for c in PROFIT_COSTS for m in PROFIT_MARGINS for d in PROFIT_DECLINES],
                                 "cost double, margin double, decline double")
    return base.crossJoin(grid).selectExpr(
        "cost", "margin", "decline",
        f"{FIX_UPLIFT}D * V * try_divide(VCP, VC) * (1 - decline) * try_divide(rev, buys) * margin - cost AS profit").selectExpr(
        "cost", "margin", "decline", "profit", "profit / cost AS romi")


# The same results stated in DuckDB SQL, used by the tests.
FUNNEL_DROPOFF_SQL = f"""
WITH r AS ({duckdb_sql.FUNNEL_ROWS_SQL}),
long AS (SELECT dimension, value, has_action_2, has_action_3, has_action_5, has_action_6
         FROM (SELECT 'ALL' AS "ALL", channel, device_category, has_action_2, has_action_3, has_action_5,
                      has_action_6 FROM r)
         UNPIVOT INCLUDE NULLS (value FOR dimension IN ("ALL", channel, device_category))),
c AS (SELECT dimension, value,
             count(*) FILTER (WHERE has_action_2) AS m1, count(*) FILTER (WHERE has_action_3) AS m2,
             count(*) FILTER (WHERE has_action_5) AS m3, count(*) FILTER (WHERE has_action_6) AS m4,
             count(*) FILTER (WHERE has_action_2) AS j1, count(*) FILTER (WHERE has_action_2 AND has_action_3) AS j2,
             count(*) FILTER (WHERE has_action_2 AND has_action_3 AND has_action_5) AS j3,
             count(*) FILTER (WHERE has_action_2 AND has_action_3 AND has_action_5 AND has_action_6) AS j4
      FROM long GROUP BY ALL),
s AS (SELECT dimension, value, 1 AS step, 'view' AS step_name, m1 AS marginal, j1 AS joint, NULL AS pm, NULL AS pj FROM c
      UNION ALL SELECT dimension, value, 2, 'cart', m2, j2, m1, j1 FROM c
      UNION ALL SELECT dimension, value, 3, 'checkout', m3, j3, m2, j2 FROM c
      UNION ALL SELECT dimension, value, 4, 'purchase', m4, j4, m3, j3 FROM c)
SELECT dimension, value, step, step_name, marginal, joint,
       CASE WHEN pm > 0 THEN marginal / pm END AS conv_marginal, CASE WHEN pj > 0 THEN joint / pj END AS conv_joint,
       1 - CASE WHEN pm > 0 THEN marginal / pm END AS dropoff_marginal,
       1 - CASE WHEN pj > 0 THEN joint / pj END AS dropoff_joint
FROM s
"""

FUNNEL_EXPERIMENT_SQL = f"""
WITH r AS ({duckdb_sql.FUNNEL_ROWS_SQL}),
b AS (SELECT count(*) AS V, count(*) FILTER (WHERE has_action_3) AS VC,
             max(session_date) - min(session_date) + 1 AS days FROM r WHERE has_action_2),
d AS (SELECT duration_days, (duration_days // 7)::INT AS weeks, VC / V AS p1,
             round(duration_days * (V / days) / 2)::BIGINT AS per_group
      FROM b, (VALUES {', '.join(f'({d})' for d in DURATIONS)}) t(duration_days)),
u AS (SELECT d.*, k / 10.0 AS u,
             ceil(({Z_ALPHA} + {Z_POWER}) ** 2 * (p1 * (1 - p1) + (p1 + k / 1000.0) * (1 - (p1 + k / 1000.0)))
                  / (k / 1000.0) ** 2)::BIGINT AS n
      FROM d, range(1, 1001) t(k) WHERE p1 + k / 1000.0 < 1)
SELECT duration_days, weeks, per_group, p1,
       min(u) FILTER (WHERE n < per_group) AS min_uplift_points, arg_min(n, u) FILTER (WHERE n < per_group) AS n_required
FROM d LEFT JOIN u USING (duration_days, weeks, per_group, p1) GROUP BY ALL
"""

FUNNEL_PROFIT_SQL = f"""
WITH r AS ({duckdb_sql.FUNNEL_ROWS_SQL}),
b AS (SELECT count(*) FILTER (WHERE has_action_2) AS V,
             count(*) FILTER (WHERE has_action_2 AND has_action_3 AND has_action_6)
               / count(*) FILTER (WHERE has_action_2 AND has_action_3) AS c,
             sum(revenue_d / {MICROS_PER_DOLLAR}) FILTER (WHERE revenue_d > 0) / count(*) FILTER (WHERE revenue_d > 0) AS aov
      FROM r),
g AS (SELECT * FROM (VALUES {', '.join(f'({c})' for c in PROFIT_COSTS)}) a(cost),
                    (VALUES {', '.join(f'({m})' for m in PROFIT_MARGINS)}) m(margin),
                    (VALUES {', '.join(f'({x})' for x in PROFIT_DECLINES)}) d(decline))
SELECT cost, margin, decline, {FIX_UPLIFT} * V * c * (1 - decline) * aov * margin - cost AS profit,
       ({FIX_UPLIFT} * V * c * (1 - decline) * aov * margin - cost) / cost AS romi
FROM b, g
"""

_SEGMENT_SQL = r"lower(trim(regexp_replace(audience, '[\s\x{00A0}]+', ' ', 'g')))"

AUDIENCE_AUDIT_SQL = f"""
WITH m AS (SELECT *, {_SEGMENT_SQL} AS segment FROM audience_lists),
known AS (SELECT DISTINCT fullVisitorId FROM web_sessions),
copies AS (SELECT segment, sum(n - 1) AS resynced
           FROM (SELECT segment, fullVisitorId, audience, added_at, list_source, count(*) AS n FROM m GROUP BY ALL)
           GROUP BY segment)
SELECT m.segment, count(*) AS rows, any_value(c.resynced) AS resynced, count(DISTINCT m.fullVisitorId) AS visitors,
       count(DISTINCT m.fullVisitorId) FILTER (WHERE k.fullVisitorId IS NULL) AS unknown_visitors,
       count(DISTINCT audience) AS raw_variants
FROM m LEFT JOIN known k ON k.fullVisitorId = m.fullVisitorId
JOIN copies c ON c.segment IS NOT DISTINCT FROM m.segment
GROUP BY m.segment
"""

_ECON_SQL = duckdb_sql.with_clean(f"""
, members AS (SELECT DISTINCT {_SEGMENT_SQL} AS segment, fullVisitorId FROM audience_lists
              WHERE {_SEGMENT_SQL} IS NOT NULL),
pv AS (SELECT fullVisitorId, sum(revenue_micros) AS rev, sum(transactions) AS tx,
              max(CASE WHEN revenue_micros > 0 THEN 1 ELSE 0 END) AS bought FROM clean GROUP BY 1),
seg AS (SELECT segment, count(*) AS visitors, coalesce(sum(rev), 0) AS revenue_micros,
               coalesce(sum(tx), 0) AS transactions, count(*) FILTER (WHERE bought = 1) AS buyers
        FROM members LEFT JOIN pv USING (fullVisitorId) GROUP BY segment),
unit AS (SELECT CASE WHEN quantile_cont(rev / tx, 0.5) > 10000 THEN 1000000.0 ELSE 1.0 END AS divisor
         FROM pv WHERE tx > 0 AND fullVisitorId IN (SELECT fullVisitorId FROM members)),
raw AS (SELECT seg.*, CASE WHEN transactions = 0 THEN NULL ELSE revenue_micros / divisor / transactions END AS raw_aov
        FROM seg, unit),
assume AS (SELECT s.segment, arg_min(a, (a.keyword IS NULL, a.rule_order)) AS a
           FROM raw s JOIN segment_assumptions a
             ON a.keyword IS NULL OR contains(lower(s.segment), lower(a.keyword))
           GROUP BY s.segment),
mean_aov AS (SELECT avg(raw_aov) FILTER (WHERE raw_aov > 0) AS mean_aov FROM raw),
econ AS (SELECT raw.segment, visitors, revenue_micros, transactions, buyers,
                CASE WHEN raw_aov > 0 THEN raw_aov ELSE (a).aov_fraction * mean_aov END AS aov,
                NOT coalesce(raw_aov > 0, false) AS imputed, (a).gross_margin AS margin, (a).cac AS cac,
                (a).uplift AS uplift
         FROM raw JOIN assume USING (segment), mean_aov),
romi AS (SELECT segment, visitors AS N, buyers, buyers / visitors AS p, aov, margin, cac, uplift,
                visitors * cac AS spend, visitors * (buyers / visitors) * aov * margin - visitors * cac AS profit,
                CASE WHEN aov * margin = 0 THEN NULL ELSE cac / (aov * margin) END AS breakeven FROM econ),
romi2 AS (SELECT *, CASE WHEN spend = 0 THEN 0.0 ELSE profit / spend END AS romi FROM romi),
romi3 AS (SELECT *, CASE WHEN coalesce(p > breakeven, false) AND romi > 1 THEN 'scale aggressively'
                         WHEN coalesce(p > breakeven, false) AND romi > 0 THEN 'scale carefully'
                         ELSE 'do not scale' END AS decision FROM romi2)
""")

SEGMENT_AOV_SQL = _ECON_SQL + "SELECT segment, visitors, revenue_micros, transactions, aov, imputed FROM econ"

SEGMENT_ROMI_SQL = _ECON_SQL + f"SELECT {', '.join(ROMI_COLUMNS)} FROM romi3"

BREAKEVEN_PIVOT_SQL = _ECON_SQL + f"""
SELECT segment, margin, cac, CASE WHEN aov IS NULL OR aov = 0 THEN NULL ELSE cac / (aov * margin) END AS breakeven_rate
FROM (SELECT segment, aov FROM econ), (VALUES {', '.join(f'({m})' for m in PIVOT_MARGINS)}) g(margin),
     (VALUES {', '.join(f'({c})' for c in PIVOT_CACS)}) h(cac)
"""

SEGMENT_AB_DESIGN_SQL = _ECON_SQL + """
, d AS (SELECT segment, N, p AS p1, p * (1 + uplift) AS p2, uplift FROM romi3 WHERE uplift IS NOT NULL),
s AS (SELECT *, CASE WHEN p1 = 0 OR p2 >= 1 THEN NULL ELSE
             ceil((1.96 * sqrt(2 * ((p1 + p2) / 2) * (1 - (p1 + p2) / 2)) + 0.84 * sqrt(p1 * (1 - p1) + p2 * (1 - p2))) ** 2
                  / (p2 - p1) ** 2)::BIGINT END AS n_per_group FROM d)
SELECT *, ceil(2 * n_per_group / (N / 30.0))::BIGINT AS days FROM s
"""

CAMPAIGN_PLAN_SQL = _ECON_SQL + f"""
, pb AS (SELECT lower(trim(regexp_replace(segment_name, '[\\s\\x{{00A0}}]+', ' ', 'g'))) AS segment, objective, strategy,
                avoid, kpi FROM segment_playbook)
SELECT r.segment, N, p, aov, spend, profit, romi, breakeven, decision, objective, strategy, avoid, kpi,
       row_number() OVER (ORDER BY profit DESC, r.segment)::INT AS priority
FROM romi3 r LEFT JOIN pb ON pb.segment = r.segment
"""
