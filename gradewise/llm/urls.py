"""Filtering URLs by rules, and by a model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path,
fitted on a small table of labelled URLs. Rules name a host and the start of a
path; they hold for all subdomains, and the longest one that fits decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = (3, 4, 5)
FEATURES = 1 << 16
MAX_LABELLED = 50_000

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path. Both are empty for NULL and without ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()),
            F.regexp_extract(url, pattern, 2))


def ngrams(text: Column, mark: str, lengths: Sequence[int] = LENGTHS) -> Column:
    """Character n-grams of a text with ``^`` and ``$`` at its ends, each led by ``mark``."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    return F.concat(*[F.when(F.length(framed) >= n, F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1))),
        lambda i, n=n: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n)))))
        .otherwise(F.array().cast("array<string>")) for n in lengths])


def _with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("grams", F.concat(ngrams(F.col("host"), "h"), ngrams(F.col("path"), "p")))


def fit_urls(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> PipelineModel:
    """Fit the model on ``labelled`` (url, blocked 0/1), at most ``max_labelled`` rows by hash."""
    host, path = url_parts(F.col("url"))
    rows = _with_grams(labelled.where("blocked is not null")
                               .orderBy(F.xxhash64("url"), "url", "blocked").limit(max_labelled)
                               .select(host.alias("host"), path.alias("path"),
                                       F.col("blocked").cast("double").alias("label")))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(regParam=0.01, maxIter=100, standardization=False)]).fit(rows)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES
                 ) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); NULL where none does."""
    def fits(rule_host: str, rule_path: str) -> Column:
        return (((host == rule_host) | host.endswith("." + rule_host))
                & path.startswith(rule_path))
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    return F.coalesce(*[F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"),
                                                    F.lit(v).alias("verdict")))
                        for h, p, v in ordered])


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES
               ) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every row of ``pages``.

    Other columns of ``pages`` are not read. NULL urls, and urls without ``://``, have an
    empty host and path and are judged by the model like any other. Repeated rows are
    judged alike. An empty table gives no rows.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = fit_urls(labelled).transform(_with_grams(parts))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    return (scored.withColumn("fit", rule)
                  .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                          F.coalesce("fit.verdict", F.when(F.col("prediction") == 1, "block")
                                     .otherwise("allow")).alias("verdict")))
