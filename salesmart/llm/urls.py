"""Allow and block decisions for URLs: rules first, gradient-boosted trees for the rest.

The URLs that a rule decides serve as labelled examples. The trees see lexical features
only: lengths, depth, digits, entropy, parameters, and how often URLs with the same
suffix were blocked. They extend the rules' judgement to URLs that no rule fits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The trees are trained on at most this many labelled URLs, picked by a hash of the URL.
TRAINING_URLS = 20_000
TREES = 10
DEPTH = 4
SEED = 17
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "hyphens", "entropy", "parameters", "suffix_blocked", "suffix_urls"]


class Rule(NamedTuple):
    """Decides all URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_fit(rules: list[Rule], value: str) -> Column:
    """A field of the longest rule that fits columns host and path; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(rule.host + rule.path if value == "rule" else rule.verdict)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    return F.transform(
        F.array(F.filter(F.split(text, ""), lambda c: c != "")),
        lambda all_: F.aggregate(
            F.transform(F.array_distinct(all_), lambda c: F.size(F.filter(all_, lambda x: x == c)) / F.size(all_)),
            F.lit(0.0),
            lambda total, share: total - share * F.log2(share),
        ),
    )[0]


def lexical(urls: DataFrame) -> DataFrame:
    """Add the lexical features of columns url, host and path, and the host's last label as ``suffix``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    return urls.withColumns(
        {
            "suffix": F.substring_index("host", ".", -1),
            "url_length": F.length(url),
            "host_length": F.length("host"),
            "path_length": F.length("path"),
            "host_depth": F.regexp_count("host", F.lit("[.]")),
            "path_depth": F.regexp_count("path", F.lit("/")),
            "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
            "hyphens": F.regexp_count("host", F.lit("-")),
            "entropy": F.coalesce(_entropy(url), F.lit(0.0)),
            "parameters": F.when(url.contains("?"), F.regexp_count(url, F.lit("[?&]"))).otherwise(0),
        }
    )


def _train(labelled: DataFrame) -> GBTClassificationModel | None:
    """Fit the trees; None unless both verdicts occur in the sample."""
    sample = labelled.orderBy("pick", "url").limit(TRAINING_URLS).select("features", "label").checkpoint()
    if sample.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=SEED).fit(sample)


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Decide for every URL whether it is allowed.

    Returns per input row: the id, ``host``, ``path``, ``rule`` (the longest that fits, or
    null), ``verdict`` (``allow`` or ``block``: the rule's, else the trees') and
    ``block_probability`` by the trees. Without both verdicts among the URLs that rules
    decide, no trees are trained: the probability is null and other URLs are allowed. Meant
    for rules that a person writes; they become one expression. Needs a checkpoint folder.
    """
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    seen = lexical(urls.withColumns({"rule": _first_fit(rules, "rule"), "ruled": _first_fit(rules, "verdict")})).checkpoint()
    blocked = F.when(F.col("ruled") == "block", 1.0).when(F.col("ruled") == "allow", 0.0)
    usual = seen.agg(F.avg(blocked)).first()[0] or 0.0
    suffixes = (
        seen.groupBy("suffix")
        .agg(F.count(blocked).alias("known"), F.sum(F.coalesce(blocked, F.lit(0.0))).alias("blocked"), F.log1p(F.count("*")).alias("suffix_urls"))
        .select("suffix", ((F.col("blocked") + usual) / (F.col("known") + 1)).alias("suffix_blocked"), "suffix_urls")
    )
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(seen.join(suffixes, "suffix"))
    labelled = vectors.filter("ruled is not null").select("features", blocked.alias("label"), F.xxhash64("url").alias("pick"), "url")
    model = _train(labelled)
    if model is None:
        judged = seen.withColumn("block_probability", F.lit(None).cast("double"))
    else:
        judged = model.transform(vectors).withColumn("block_probability", vector_to_array("probability")[1])
    trees = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("ruled", trees).alias("verdict"), "block_probability")
