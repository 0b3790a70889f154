"""Block or allow URLs by rules, and by gradient-boosted trees where no rule applies.

A rule names a host and a path prefix; it covers the host and all its subdomains,
and the longest rule that fits a URL decides.  The URLs that rules decide are the
labelled URLs from which the trees learn.  Their features are lexical: lengths,
depth, share of digits, entropy of the characters, number of parameters, and how
often labelled URLs with the same domain suffix or first folder are blocked.

Everything is a DataFrame expression or a Spark ML transformer, so it runs in the
JVM.  Trees are fitted on a sample of distinct labelled URLs, ``train_rows`` on
average.

Odd input: a URL that is null or has no ``://`` has an empty host and path and is
judged by the trees; without labelled URLs of both kinds everything that no rule
covers is allowed; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellguard.session import materialize

Rule = tuple[str, str]  # "block" or "allow", and host/path such as "example.com/de/"


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null if none does."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        own, slash, rest = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _entropy(text: Column) -> Column:
    """Bits per character."""
    n = F.greatest(F.length(text), F.lit(1))
    chars = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    share = F.transform(chars, lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / n)
    return F.aggregate(share, F.lit(0.0), lambda s, p: s - p * F.log2(p))


def _count(text: Column, chars: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("double")


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers read off the URL alone."""
    url = F.coalesce(url, F.lit(""))
    return {
        "length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"), "depth": _count(path, "/"), "labels": _count(host, "."),
        "hyphens": _count(host, "-"), "digit_ratio": _count(url, "0123456789") / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url), "host_entropy": _entropy(host), "parameters": _count(url, "="),
    }


def judge_urls(pages: DataFrame, rules: Sequence[Rule], train_rows: int = 5000, max_iter: int = 10, max_depth: int = 4,
               seed: int = 7, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` (or null), ``verdict`` and ``block_score``."""
    url = F.col("url")
    urls = (pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("url"))
            .withColumn("host", host_of(url)).withColumn("path", path_of(url))
            .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("suffix", F.substring_index("host", ".", -1))
            .withColumn("folder", F.regexp_extract("path", "^/([^/]{0,40})/", 1)))
    labelled = (urls.filter("found is not null").groupBy("url", "host", "path", "suffix", "folder")
                .agg(F.max(F.when(F.col("found.verdict") == "block", 1.0).otherwise(0.0)).alias("label")))
    labelled = materialize(labelled, "labelled-urls")
    n, blocked = labelled.agg(F.count("*"), F.sum("label")).first()

    def rates(key: str) -> DataFrame:
        """Smoothed share of blocked URLs by suffix or folder."""
        prior = (blocked or 0) / max(1, n)
        return materialize(labelled.groupBy(F.col(key).alias(f"{key}_of")).agg(
            ((F.sum("label") + 10 * prior) / (F.count("*") + 10)).alias(f"{key}_rate")), f"{key}-rates")

    names = None
    statistics = {key: rates(key) for key in ("suffix", "folder")}

    def with_features(df: DataFrame) -> DataFrame:
        nonlocal names
        own = lexical_features(url, F.col("host"), F.col("path"))
        for key, table in statistics.items():
            df = df.join(table, F.col(key) == F.col(f"{key}_of"), "left").drop(f"{key}_of")
            own[f"{key}_rate"] = F.coalesce(F.col(f"{key}_rate"), F.lit((blocked or 0) / max(1, n)))
        names = list(own)
        return df.withColumns(own)

    if not n or blocked in (0, n):
        judged = urls.withColumn("block_score", F.lit(0.0))
    else:
        share = min(1.0, train_rows / n)
        sample = labelled.filter(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < int(share * (1 << 30)))
        training = with_features(sample)
        features = VectorAssembler(inputCols=names, outputCol="features")
        model = GBTClassifier(maxIter=max_iter, maxDepth=max_depth, seed=seed).fit(
            features.transform(training).select("features", "label").coalesce(4))
        judged = (model.transform(features.transform(with_features(urls)))
                  .withColumn("block_score", vector_to_array("probability")[1]))
    by_trees = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return judged.select(F.col("page").alias(id_column), "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", by_trees).alias("verdict"), "block_score")
