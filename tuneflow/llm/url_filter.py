"""URL filtering by host rules and, where no rule fits, by gradient-boosted trees.

A rule names a host suffix and a path prefix.  URLs that a rule decides are the
labelled ones: from them the trees learn what allowed and blocked URLs look like,
by lexical features alone, and judge the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneflow.session import materialise

TRAINING_ROWS = 20_000  # labelled URLs that the trees are fitted to, at most
FEATURES = ("url_length", "host_length", "path_length", "depth", "labels", "digit_ratio",
            "hyphens", "entropy", "parameters", "https", "suffix_blocked", "suffix_share")

SUFFIX = "substring_index(host, '.', -1)"  # the last label of a host


def with_parts(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` (A-Z lower-cased) and ``path``; both empty without ``://`` or url."""
    rest = F.expr("substring(url, locate('://', url) + 3)")
    known = F.coalesce(F.col("url").contains("://"), F.lit(False))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return urls.withColumns({
        "host": F.when(known, F.translate(host, upper, lower)).otherwise(""),
        "path": F.when(known, path).otherwise("")})


def with_rule(parts: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``parts`` with the longest fitting ``rule`` and its ``decision``; null where none fits.

    ``rules`` are ``(rule, "allow" or "block")``, a rule being a host and the
    beginning of a path, such as ``example.org/es/``.  It fits the host itself and
    all its subdomains.
    """
    found: Column = F.lit(None).cast("struct<rule:string,decision:string>")
    for rule, decision in sorted(rules, key=lambda r: len(r[0])):
        name, slash, path = rule.partition("/")
        fits = (((F.col("host") == name) | F.col("host").endswith(f".{name}"))
                & F.col("path").startswith(slash + path))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"),
                                      F.lit(decision).alias("decision"))).otherwise(found)
    return parts.withColumn("__found", found).select(
        *parts.columns, F.col("__found.rule").alias("rule"),
        F.col("__found.decision").alias("decision"))


def _lexical(parts: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    letters = F.filter(F.split(url, ""), lambda c: c != "")
    shares = F.transform(F.array_distinct(letters), lambda c: (
        F.size(F.filter(letters, lambda x: x == c)) / length))
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))
    count = lambda column, pattern: F.length(F.regexp_replace(column, f"[^{pattern}]", ""))
    return parts.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"),
        "path_length": F.length("path"), "depth": count("path", "/"),
        "labels": count("host", "."), "digit_ratio": count(url, "0-9") / length,
        "hyphens": count(url, "-"), "entropy": entropy, "parameters": count(url, "=&"),
        "https": url.startswith("https:").cast("int")})


def suffix_figures(urls: DataFrame) -> DataFrame:
    """Per last label of a host in ``urls``: how many URLs, labelled ones and blocked ones."""
    return urls.groupBy(F.expr(SUFFIX).alias("suffix")).agg(
        F.count(F.lit(1)).alias("n"), F.count("blocked").alias("n_labelled"),
        F.coalesce(F.sum("blocked"), F.lit(0)).alias("n_blocked"))


def _with_suffixes(parts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Adds how often the host's last label was blocked and how common it is."""
    return parts.withColumn("suffix", F.expr(SUFFIX)).join(suffixes, "suffix", "left").withColumns({
        "suffix_blocked": F.coalesce("suffix_blocked", F.lit(0.5)),
        "suffix_share": F.coalesce("suffix_share", F.lit(0.0))})


class UrlModel:
    """Trees fitted to labelled URLs; ``predict`` adds ``blocked`` (0 or 1)."""

    def __init__(self, trees: PipelineModel | None, constant: float,
                 suffixes: DataFrame | None) -> None:
        self.trees, self.constant, self.suffixes = trees, constant, suffixes

    def predict(self, parts: DataFrame) -> DataFrame:
        if self.trees is None:
            return parts.withColumn("blocked", F.lit(self.constant))
        judged = self.trees.transform(_lexical(_with_suffixes(parts, self.suffixes)))
        return judged.select(*parts.columns, F.col("prediction").alias("blocked"))


def fit_urls(urls: DataFrame, rows: int = TRAINING_ROWS, seed: int = 17) -> UrlModel:
    """Fit the trees to ``urls`` (``url``, ``host``, ``path`` and ``blocked``).

    ``blocked`` is 0 or 1, or null for a URL without label.  How common a suffix
    is comes from all URLs, how often it is blocked from all labelled ones.  The
    trees see at most about ``rows`` labelled URLs, picked by a hash of the URL.
    With one class only, or no label, every URL gets that class, or is allowed.
    """
    counted = materialise(suffix_figures(urls), "suffixes")
    total, labelled, blocked = counted.agg(
        F.sum("n"), F.sum("n_labelled"), F.sum("n_blocked")).first()
    if not labelled or blocked in (0, labelled):
        return UrlModel(None, float(bool(blocked)), None)
    suffixes = counted.select(
        "suffix", F.expr("n_blocked / nullif(n_labelled, 0)").alias("suffix_blocked"),
        (F.col("n") / total).alias("suffix_share"))
    share = min(1.0, rows / labelled)
    picked = urls.where("blocked is not null").where(
        F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(1 << 62)) < int(share * (1 << 62)))
    lexical = _lexical(_with_suffixes(picked, suffixes)).persist()
    trees = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=seed)])
    model = trees.fit(lexical)
    lexical.unpersist()
    return UrlModel(model, 0.0, suffixes)


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides; else trees do that were fitted to the URLs
    that rules decide.  A null URL, or one without ``://``, has no host, fits no
    rule and is judged by the trees.
    """
    ruled = with_rule(with_parts(urls), rules)
    known = ruled.select(
        "url", "host", "path", (F.col("decision") == "block").cast("int").alias("blocked"))
    judged = fit_urls(known).predict(ruled)
    verdict = F.coalesce("decision", F.when(F.col("blocked") == 1, "block").otherwise("allow"))
    return judged.withColumn("verdict", verdict).drop("decision", "blocked")
