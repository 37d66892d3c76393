"""Allow and block verdicts for URLs: listed rules first, then boosted trees on lexical features.

The URLs that a rule decides are the labelled examples.  The trees learn from them what blocked URLs look like, and judge
the URLs that no rule fits.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.frames import free_name, quoted, staged, table

#: Rules as written, each a host (with all subdomains), the start of a path, and the verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TRAINING_ROWS = 20_000
TREES, DEPTH = 20, 3


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both are empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _suffixes(host: str) -> tuple[str, str]:
    labels = host.split(".")
    return labels[-1], ".".join(labels[-2:])


def lexical_features(url: str | None, host: str, path: str, suffix_share: dict[str, float]) -> list[float]:
    """Length, depth, digit ratio, entropy in bits, parameters, host labels, hyphens, and the blocked share of both suffixes."""
    url = url or ""
    size = max(1, len(url))
    entropy = -sum(n / size * math.log2(n / size) for n in Counter(url).values())
    query = url.partition("?")[2].partition("#")[0]
    return [len(url), path.count("/"), sum(map(str.isdigit, url)) / size, entropy, len([one for one in query.split("&") if one]),
            host.count(".") + 1, url.count("-"), len(path), *(suffix_share.get(one, 0.5) for one in _suffixes(host))]


def _features(url: Column, host: Column, path: Column, suffix_share: dict[str, float]) -> Column:
    @F.arrow_udf("array<double>")
    def found(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([lexical_features(*one, suffix_share) for one in zip(urls.to_pylist(), hosts.to_pylist(), paths.to_pylist())],
                        pa.list_(pa.float64()))

    return array_to_vector(found(url, host, path))


def _suffix_shares(examples: DataFrame) -> dict[str, float]:
    """Smoothed share of blocked URLs for each suffix in the bounded sample."""
    suffixes = F.array_distinct(F.array(F.substring_index("host", ".", -1), F.substring_index("host", ".", -2)))
    rows = examples.select(F.explode(suffixes).alias("suffix"), "label").groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count(F.lit(1)).alias("total"))
    return {row["suffix"]: (row["blocked"] + 1) / (row["total"] + 2) for row in rows.collect()}


def judged_urls(pages: DataFrame, rules: dict[str, str] | None = None, url_column: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, block_score``; columns with these names are replaced.

    The trees learn from at most ``TRAINING_ROWS`` URLs that a rule decides.  If those are all of one kind, URLs without a
    rule get that verdict; without any, they are allowed.  A null URL has an empty host and path.
    """
    rules = RULES if rules is None else rules
    url = quoted(url_column)
    host, path = host_and_path(url)
    address = free_name([*pages.columns, "host", "path", "rule", "verdict", "block_score"], "address")
    found = pages.withColumn(address, url).withColumns({"host": host, "path": path})
    found = found.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    listed = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        listed = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(listed)

    examples = staged(found.filter(F.col("rule").isNotNull())
                      .select(F.col(address).alias("url"), "host", "path", (listed == "block").cast("double").alias("label"))
                      .orderBy(F.xxhash64("url"), "url").limit(TRAINING_ROWS), "labelled-urls")
    kinds = [row["label"] for row in examples.select("label").distinct().collect()]
    if len(kinds) < 2:
        score = F.lit(kinds[0] if kinds else 0.0)
        judged = found.withColumn("block_score", score)
    else:
        shares = _suffix_shares(examples)
        features, raw, chance, predicted = (free_name(found.columns, name) for name in ("features", "raw", "chance", "predicted"))
        trees = (GBTClassifier(featuresCol=features, labelCol="label", predictionCol=predicted, maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7)
                 .setRawPredictionCol(raw).setProbabilityCol(chance))
        model = trees.fit(staged(examples.select("label", vector_to_array(_features(F.col("url"), F.col("host"), F.col("path"), shares)).alias("x")),
                                 "url-features").select("label", array_to_vector("x").alias(features)))
        judged = model.transform(found.withColumn(features, _features(quoted(address), F.col("host"), F.col("path"), shares)))
        judged = judged.withColumn("block_score", vector_to_array(quoted(chance))[1]).drop(features, raw, chance, predicted)
    guessed = F.when(F.col("block_score") >= 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return judged.withColumn("verdict", F.coalesce(listed, guessed)).drop(address)


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Every page's URL with host, path, the rule that fits and the verdict."""
    return judged_urls(table(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "block_score")
