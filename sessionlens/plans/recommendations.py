"""Products recommended to shoppers from what others with the same interests looked at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.functions.parsing import parse_nested_sql
from sessionlens.operators.funnel import ACTION_ADD, ACTION_PURCHASE, ACTION_VIEW
from sessionlens.operators.sessions import HITS, evaluate_once
from sessionlens.plans.common import raw_sessions
from sessionlens.plans.duckdb_sql import literal_to_json_sql
from sessionlens.plans.journeys import PRODUCT_LISTINGS_SQL
from sessionlens.session import new_output_path

INTEREST_ACTIONS = (ACTION_VIEW, ACTION_ADD, ACTION_PURCHASE)
RECOMMENDED = 5
# Similarities are added as decimals, so the sum does not depend on the order of rows.
EXACT = "decimal(30, 15)"


def visitor_interests(raw: DataFrame) -> DataFrame:
    """``(fullVisitorId, interests)``: the sorted products that a visitor viewed, put in the cart or bought."""
    listed = evaluate_once(raw.selectExpr("fullVisitorId", f"{parse_nested_sql('hits', HITS)} AS _hits").selectExpr(
        "fullVisitorId", f"array_distinct(transform(filter({PRODUCT_LISTINGS_SQL}, l -> l.action IN {INTEREST_ACTIONS}), l -> l.product)) AS products"))
    return listed.selectExpr("fullVisitorId", "explode(products) AS product").distinct() \
        .groupBy("fullVisitorId").agg(F.sort_array(F.collect_list("product")).alias("interests"))


def product_similarity(shoppers: DataFrame) -> DataFrame:
    """``(product, other, both, similarity)`` for products that share an interested visitor, in both directions.

    ``shoppers`` has each different set of interests once, with its number of visitors, so a set that millions of visitors
    share is paired up once.
    """
    single = shoppers.selectExpr("explode(interests) AS product", "visitors").groupBy("product").agg(F.sum("visitors").alias("n"))
    pairs = shoppers.selectExpr("explode(interests) AS product", "interests", "visitors") \
        .selectExpr("product", "explode(filter(interests, p -> p > product)) AS other", "visitors") \
        .groupBy("product", "other").agg(F.sum("visitors").alias("both"))
    scored = pairs.join(single, "product").join(single.select(F.col("product").alias("other"), F.col("n").alias("m")), "other") \
        .selectExpr("product", "other", "both", "both / sqrt(CAST(n AS DOUBLE) * m) AS similarity")
    return scored.selectExpr("inline(array(struct(product, other, both, similarity), struct(other AS product, product AS other, both, similarity)))")


def recommend(shoppers: DataFrame, similarity: DataFrame, count: int = RECOMMENDED) -> DataFrame:
    """``(set_id, rank, product, score)``: for each set of interests the products outside it that are most similar to it."""
    likes = shoppers.selectExpr("set_id", "explode(interests) AS product")
    scores = likes.join(similarity, "product").groupBy("set_id", "other").agg(F.sum(F.col("similarity").cast(EXACT)).alias("total"))
    new = scores.join(likes.select("set_id", F.col("product").alias("other")), ["set_id", "other"], "left_anti") \
        .selectExpr("set_id", "other AS product", "CAST(round(total, 6) AS DOUBLE) AS score")
    best = Window.partitionBy("set_id").orderBy(F.desc("score"), "product")
    return new.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five products for every shopper with interests; similar products and recommendations are written as tables.

    Visitors with the same interests get the same products, so the work is done once for each different set.
    """
    path = new_output_path(spark, "product_recommendations")
    set_id = F.sha2(F.to_json("interests"), 256).alias("set_id")
    visitor_interests(raw_sessions(spark, data_dir, spread=True)).select("fullVisitorId", set_id, "interests").write.parquet(f"{path}/interests")
    visitors = spark.read.parquet(f"{path}/interests")
    visitors.groupBy("set_id").agg(F.first("interests").alias("interests"), F.count(F.lit(1)).alias("visitors")).write.parquet(f"{path}/sets")
    shoppers = spark.read.parquet(f"{path}/sets")
    product_similarity(shoppers).write.parquet(f"{path}/similarity")
    found = recommend(shoppers, spark.read.parquet(f"{path}/similarity"))
    visitors.select("fullVisitorId", "set_id").join(found, "set_id").select("fullVisitorId", "rank", "product", "score").write.parquet(f"{path}/recommended")
    return spark.read.parquet(f"{path}/recommended")


PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH text AS (SELECT fullVisitorId, {literal_to_json_sql('hits')} AS list FROM web_sessions),
hit AS (SELECT fullVisitorId, unnest(CAST(json_extract(list, '$[*]') AS JSON[])) AS h FROM text WHERE json_valid(list)),
likes AS (SELECT DISTINCT fullVisitorId, product FROM (
    SELECT fullVisitorId, unnest(json_extract_string(h, '$.product[*].v2ProductName')) AS product FROM hit
    WHERE try_cast(trim(json_extract_string(h, '$.eCommerceAction.action_type')) AS INT) IN (2, 3, 6)) WHERE product IS NOT NULL),
single AS (SELECT product, count(*) AS n FROM likes GROUP BY product),
pair AS (SELECT a.product AS p, b.product AS q, count(*) AS n FROM likes a JOIN likes b ON a.fullVisitorId = b.fullVisitorId AND a.product <> b.product GROUP BY ALL),
near AS (SELECT p, q, pair.n / sqrt(x.n * y.n) AS s FROM pair JOIN single x ON x.product = p JOIN single y ON y.product = q),
score AS (SELECT l.fullVisitorId, s.p AS product, round(sum(s.s), 6) AS score FROM likes l JOIN near s ON s.q = l.product
          WHERE NOT EXISTS (SELECT 1 FROM likes k WHERE k.fullVisitorId = l.fullVisitorId AND k.product = s.p) GROUP BY ALL)
SELECT fullVisitorId, rank::INT AS rank, product, score
FROM (SELECT *, row_number() OVER (PARTITION BY fullVisitorId ORDER BY score DESC, product) AS rank FROM score) WHERE rank <= 5
"""
