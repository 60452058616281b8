"""URL filter: explicit rules first, a learned score for everything else.

A rule names a host and the beginning of a path, like ``example.net/en/``, and
covers the host and all its subdomains; the longest fitting rule decides.  URLs
without a rule are judged by logistic regression on hashed character n-grams of
host and path, trained from a small table of labelled URLs.  Everything runs as
column expressions and MLlib stages inside the JVM.

A null URL, or one without ``://``, has an empty host and path and is judged by
the model's intercept, that is by the balance of the labelled table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_SIZES = (3, 4, 5)
HASHED_FEATURES = 1 << 18
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (host and path, verdict)
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _behind_scheme(url: Column) -> Column:
    start = F.locate("://", url)
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty for null and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_behind_scheme(url), r"\A[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_behind_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that covers host and path, as struct(rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        on_host = (host == rule_host) | F.endswith(host, F.lit("." + rule_host))
        found = F.when(
            on_host & F.startswith(path, F.lit(slash + rule_path)),
            F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")),
        ).otherwise(found)
    return found


def _grams(text: Column, mark: str) -> list[Column]:
    framed = F.concat(F.lit("<"), text, F.lit(">"))
    return [
        F.when(F.length(framed) >= n, F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(framed) - (n - 1), F.lit(1))),
            lambda i, n=n: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n))),
        )).otherwise(F.array().cast("array<string>"))
        for n in GRAM_SIZES
    ]


def _with_grams(urls: DataFrame) -> DataFrame:
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    return urls.withColumn("_grams", F.concat(*_grams(host, "h"), *_grams(path, "p")))


def train_url_model(labelled: DataFrame, regularisation: float = 0.0002, block_from: float = 0.7) -> PipelineModel:
    """Fit the n-gram model on ``labelled`` (url, label: 1 for block); rows without a label are left out.

    A URL is blocked from probability ``block_from`` on, so hosts that resemble
    neither kind of example stay allowed.
    """
    hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=HASHED_FEATURES, binary=True)
    model = LogisticRegression(
        featuresCol="_features", labelCol="_label", predictionCol="_prediction", probabilityCol="_probability",
        rawPredictionCol="_margin", regParam=regularisation, maxIter=50, standardization=False,
        threshold=block_from,
    )
    rows = labelled.where("label is not null").select("url", F.col("label").cast("double").alias("_label"))
    return Pipeline(stages=[hashed, model]).fit(_with_grams(rows))


def judge_urls(urls: DataFrame, model: PipelineModel, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Add host, path, rule and verdict (``block`` or ``allow``) to rows that have a url."""
    kept = [F.col(f"`{c}`") for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    learned = F.when(F.col("_prediction") == 1, F.lit("block")).otherwise(F.lit("allow"))
    placed = model.transform(_with_grams(urls)).select(
        *kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), learned.alias("_learned"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    return placed.withColumn("_rule", rule).select(
        *kept, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", "_learned").alias("verdict"),
    )
