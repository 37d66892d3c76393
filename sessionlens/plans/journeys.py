"""What visitors did on the way to a purchase: channel credit, product steps and carts left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.functions.parsing import numeric_text_sql, parse_nested_sql
from sessionlens.operators.funnel import ACTION_ADD, ACTION_CHECKOUT, ACTION_PURCHASE, ACTION_VIEW
from sessionlens.operators.sessions import HITS, evaluate_once
from sessionlens.plans.common import clean, raw_sessions
from sessionlens.session import materialize, new_output_path
from sessionlens.sources.sinks import export_csv

# One entry for each product that a hit lists, with the hit's action code (0 where missing).
PRODUCT_LISTINGS_SQL = """filter(flatten(transform(filter(coalesce(_hits, array()), h -> h IS NOT NULL), h ->
    transform(coalesce(h.product, array()), p -> named_struct('product', p.v2ProductName, 'price', p.productPrice,
        'action', coalesce(try_cast(trim(h.eCommerceAction.action_type) AS INT), 0))))), l -> l.product IS NOT NULL)"""


def attribute_channels(sessions: DataFrame) -> DataFrame:
    """Revenue credited to each channel by first touch, last touch and evenly over the path to the purchase.

    A path is a purchase and the visitor's sessions since their purchase before it.  Paths are numbered by the purchases
    before each session: counted within a visitor's day, plus those of earlier days, so that no task sorts a whole visitor.
    """
    place = F.struct("start_time", "visitId", "session_date", "revenue_micros", "channel")
    rows = sessions.select("fullVisitorId", F.to_date("start_time").alias("day"), "channel", place.alias("place"),
                           (F.col("revenue_micros") > 0).cast("long").alias("purchase"), "revenue_micros")
    day = Window.partitionBy("fullVisitorId", "day").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("fullVisitorId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("fullVisitorId", "day").agg(F.sum("purchase").alias("bought")).select(
        "fullVisitorId", "day", F.coalesce(F.sum("bought").over(earlier), F.lit(0)).alias("bought_earlier"))
    numbered = rows.withColumn("bought_today", F.coalesce(F.sum("purchase").over(day), F.lit(0))) \
        .join(before, ["fullVisitorId", "day"]).withColumn("path", F.col("bought_earlier") + F.col("bought_today"))
    touched = numbered.groupBy("fullVisitorId", "path", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.sum("purchase").alias("purchases"), F.min("place").alias("first_place"),
        F.sum(F.when(F.col("purchase") == 1, F.col("revenue_micros")).otherwise(0)).alias("last_touch"))
    path = Window.partitionBy("fullVisitorId", "path")  # one row for each channel
    credited = touched.select(
        "channel", "n", "purchases", "last_touch", F.sum("purchases").over(path).alias("bought"),
        F.sum("last_touch").over(path).alias("revenue"), F.sum("n").over(path).alias("length"),
        (F.col("first_place") == F.min("first_place").over(path)).alias("is_first"))
    return credited.groupBy("channel").agg(
        F.sum(F.expr("n * bought")).alias("touches"),
        F.count_if(F.expr("bought > 0 AND n > purchases")).alias("assisted_purchases"),
        F.sum(F.expr("CASE WHEN is_first THEN revenue ELSE 0L END")).alias("first_touch_micros"),
        F.sum("last_touch").alias("last_touch_micros"), F.sum(F.expr("revenue * (n / length)")).alias("linear_micros"))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue credited to the channels that led to it, for setting channel budgets."""
    return attribute_channels(clean(spark, data_dir))


def product_steps(raw: DataFrame) -> DataFrame:
    """Per product: sessions that listed, viewed, added and bought it, and the value ordered.

    Each session yields a product once for each step, so sessions are counted without a shuffle by session.
    """
    listed = evaluate_once(raw.selectExpr(f"{parse_nested_sql('hits', HITS)} AS _hits").selectExpr(f"{PRODUCT_LISTINGS_SQL} AS listings"))
    steps = {"listed": "true", "view": f"l.action = {ACTION_VIEW}", "cart": f"l.action = {ACTION_ADD}",
             "purchase": f"l.action = {ACTION_PURCHASE}"}
    once = [f"transform(array_distinct(transform(filter(listings, l -> {test}), l -> l.product)), "
            f"p -> named_struct('product', p, 'step', '{step}', 'price', 0L))" for step, test in steps.items()]
    ordered = (f"transform(filter(listings, l -> {steps['purchase']}), l -> named_struct('product', l.product, 'step', "
               f"'ordered', 'price', coalesce({numeric_text_sql('l.price')}, 0L)))")
    counts = listed.selectExpr(f"inline(concat({', '.join([*once, ordered])}))").groupBy("product").agg(
        *[F.count_if(F.col("step") == step).alias(f"{step}_sessions") for step in steps], F.sum("price").alias("ordered_micros"))
    return counts.selectExpr(
        "product", "listed_sessions", "view_sessions", "cart_sessions", "purchase_sessions",
        "try_divide(cart_sessions, view_sessions) AS view_to_cart",
        "try_divide(purchase_sessions, cart_sessions) AS cart_to_purchase", "ordered_micros")


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by the steps that shoppers took with them, to find those that lose shoppers."""
    return product_steps(raw_sessions(spark, data_dir, spread=True))


def left_carts(raw: DataFrame) -> DataFrame:
    """Visitors whose latest cart was not followed by a purchase, with its products and their visits since."""
    def has(action: int) -> str:
        return f"exists(_hits, h -> try_cast(trim(h.eCommerceAction.action_type) AS INT) = {action})"

    parsed = evaluate_once(raw.selectExpr("fullVisitorId", "timestamp_seconds(visitStartTime) AS start_time",
                                          f"{parse_nested_sql('hits', HITS)} AS _hits"))
    visits = parsed.selectExpr(
        "fullVisitorId", "start_time", f"coalesce({has(ACTION_ADD)}, false) AS cart",
        f"coalesce({has(ACTION_CHECKOUT)}, false) AS checkout", f"coalesce({has(ACTION_PURCHASE)}, false) AS purchase",
        f"array_distinct(transform(filter({PRODUCT_LISTINGS_SQL}, l -> l.action = {ACTION_ADD}), l -> l.product)) AS products")
    # Rows of one visitor and second are exports of one visit.
    visits = materialize(visits.groupBy("fullVisitorId", "start_time").agg(
        F.bool_or("cart").alias("cart"), F.expr("bool_or(cart AND checkout)").alias("checkout"),
        F.bool_or("purchase").alias("purchase"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("products")))).alias("products")))
    left = visits.groupBy("fullVisitorId").agg(F.expr("max(start_time) FILTER (WHERE cart)").alias("abandoned_at"),
                                               F.expr("max(start_time) FILTER (WHERE purchase)").alias("bought_at")) \
        .filter("abandoned_at IS NOT NULL AND (bought_at IS NULL OR bought_at < abandoned_at)")
    return visits.join(left, "fullVisitorId").filter("start_time >= abandoned_at") \
        .groupBy("fullVisitorId", "abandoned_at").agg(
        F.expr("max_by(products, start_time = abandoned_at)").alias("products"),
        F.expr("max_by(checkout, start_time = abandoned_at)").alias("reached_checkout"),
        F.count_if(F.col("start_time") > F.col("abandoned_at")).alias("later_visits")) \
        .select("fullVisitorId", "abandoned_at", "products", "reached_checkout", "later_visits")


def cart_recovery_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors to remind of their cart; written as a table and exported as CSV."""
    path = new_output_path(spark, "cart_recovery_list")
    left_carts(raw_sessions(spark, data_dir, spread=True)).write.parquet(path)
    written = spark.read.parquet(path)
    export_csv(written, path + "_csv")
    return written
