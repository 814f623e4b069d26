"""Filtering web addresses: rules for hosts and paths, and boosted trees for all others.

Rules name a host and a path prefix and hold for all subdomains; the longest that fits
decides. Addresses without a rule are judged by gradient-boosted trees on features of their
text alone (length, depth, digits, entropy, parameters, and how often addresses with the same
host suffix are blocked), trained from labelled addresses. Everything is DataFrame
expressions and Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.session import checkpoint

Rules = dict[str, str]        # "host/path prefix" to "allow" or "block"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["url_length", "host_length", "path_length", "depth", "subdomains", "digit_ratio", "hyphens", "entropy",
            "parameters", "secure", "suffix_blocked", "suffix_seen"]


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path without query or fragment.
    Both are empty for a null url or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url), r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: str, path: str, rules: Rules) -> Column:
    """The longest rule that fits, else null. A rule fits its host and all subdomains, where the
    path starts with the rule's path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, prefix = rule.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith("." + name)) & F.col(path).startswith("/" + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _lexical(urls: DataFrame) -> DataFrame:
    text = F.coalesce("url", F.lit(""))
    count = lambda c, what: F.length(c) - F.length(F.replace(c, F.lit(what)))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c))) / F.length(text)
    letters = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    return urls.select(
        "*", F.length(text).cast("double").alias("url_length"), F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"), count(F.col("path"), "/").cast("double").alias("depth"),
        count(F.col("host"), ".").cast("double").alias("subdomains"),
        (F.length(F.regexp_replace(text, "[^0-9]", "")) / F.greatest(F.length(text), F.lit(1))).alias("digit_ratio"),
        count(F.col("host"), "-").cast("double").alias("hyphens"),
        F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))).alias("entropy"),
        (count(text, "=") + count(text, "&")).cast("double").alias("parameters"),
        text.startswith("https").cast("double").alias("secure"), F.substring_index("host", ".", -1).alias("suffix"))


class UrlModel:
    """Boosted trees with the suffix statistics they were trained on."""

    def __init__(self, suffixes: DataFrame, rate: float, trees: GBTClassificationModel | None):
        self.suffixes, self.rate, self.trees = suffixes, rate, trees

    def features(self, urls: DataFrame) -> DataFrame:
        known = _lexical(urls).join(self.suffixes, "suffix", "left")
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            known.fillna({"suffix_blocked": self.rate, "suffix_seen": 0.0}))

    def block_probability(self, urls: DataFrame) -> DataFrame:
        """``urls`` (with ``url``, ``host`` and ``path``) plus ``blocked``, a probability."""
        if self.trees is None:
            return urls.withColumn("blocked", F.lit(self.rate))
        return (self.trees.transform(self.features(urls))
                .select(*urls.columns, vector_to_array("probability")[1].alias("blocked")))


def fit_urls(labelled: DataFrame, max_rows: int = 20_000, trees: int = 10, depth: int = 4) -> UrlModel:
    """Train on ``url, host, path, label`` (1: block).

    Suffix statistics cover all labelled rows and every host suffix, in a table that is joined;
    the trees are fitted on at most ``max_rows`` rows drawn by hash. With one label only, every
    address gets its rate.
    """
    totals = checkpoint(labelled.groupBy(F.substring_index("host", ".", -1).alias("suffix"))
                        .agg(F.sum("label").alias("bad"), F.count("label").alias("n")), "suffix_totals")
    every = totals.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    rate = float(every.bad or 0) / every.n if every.n else 0.0
    suffixes = totals.select("suffix", ((F.col("bad") + 10 * rate) / (F.col("n") + 10)).alias("suffix_blocked"),
                             F.col("n").cast("double").alias("suffix_seen"))
    model = UrlModel(suffixes, rate, None)
    if 0 < rate < 1:
        sample = labelled.orderBy(F.xxhash64("url"), "url").limit(max_rows)
        rows = model.features(sample).select("features", F.col("label").cast("double").alias("label")).coalesce(1).cache()
        model.trees = GBTClassifier(maxIter=trees, maxDepth=depth, seed=5, cacheNodeIds=False).fit(rows)
        rows.unpersist()
    return model


def judge_urls(pages: DataFrame, rules: Rules, page_id: str = "page_id", url: str = "url", threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row.

    ``verdict`` is the rule's, else ``block`` when the trees give blocking at least
    ``threshold``. The trees learn from the addresses that rules label. Null and malformed
    addresses have no host and are judged by the trees like others.
    """
    host, path = host_and_path("url")
    urls = (pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")).withColumns({"host": host, "path": path})
            .withColumn("rule", matching_rule("host", "path", rules)))
    blocking = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    model = fit_urls(urls.where("rule is not null").withColumn("label", blocking.cast("int")))
    judged = model.block_probability(urls)
    blocked = F.when(F.col("rule").isNull(), F.col("blocked") >= threshold).otherwise(blocking)
    return judged.select("page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"),
                         F.col("blocked").alias("block_probability"))
