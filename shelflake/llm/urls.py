"""URL filtering with rules and a logistic regression on hashed character n-grams.

URLs are classified using only Spark SQL expressions: the rules and the model's fixed-size weight
vector are literals in the plan, so no join or shuffle is needed.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    from_json,
    get,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    when,
    xxhash64,
)

from shelflake.session import cached

ALLOW, BLOCK = "allow", "block"

_BUCKETS = 1 << 16
_NGRAM_SIZES = (3, 4, 5)
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An allow or block rule matching a host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """A linear model of the log-odds of blocking: an intercept and a weight per n-gram bucket."""

    intercept: float
    weights: Sequence[float] = ()


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to a ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    return translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to a ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 200_000,
    reg_param: float = 0.003,
    max_iter: int = 25,
) -> UrlModel:
    """Fit the model on a small table with ``url`` and ``blocked`` columns.

    L1 regularization (``reg_param``) zeroes the weights of n-grams seen only in isolated examples,
    so that a site is not blocked because of a coincidental match.

    Rows with a null in either column are dropped, and the rest are deduplicated and sampled by
    hash down to ``max_examples``. If only one class is present, the model always predicts that
    class. With no examples, it allows everything.
    """
    url = col("url")
    examples = (
        labelled_urls.select(
            "url", col("blocked").cast("boolean").cast("double").alias("label")
        )
        .dropna()
        .distinct()
        .orderBy(xxhash64("url"), "url", "label")
        .limit(max_examples)
        .select("label", url_host(url).alias("host"), url_path(url).alias("path"))
        .select("label", _ngram_buckets().cast("array<string>").alias("buckets"))
    )
    with cached(examples):
        blocked_rate = examples.agg(avg("label")).first()[0] or 0
        if blocked_rate in (0, 1):
            return UrlModel(30.0 if blocked_rate else -30.0)
        vectorizer = CountVectorizer(inputCol="buckets", outputCol="features").fit(
            examples
        )
        # Replace the per-feature metadata to avoid sending it with every task of every iteration.
        features = col("features").alias("features", metadata={"encoded": True})
        estimator = LogisticRegression(
            regParam=reg_param, elasticNetParam=1.0, maxIter=max_iter
        )
        model = estimator.fit(
            vectorizer.transform(examples).select("label", features).coalesce(1)
        )
    weights = [0.0] * _BUCKETS
    for bucket, weight in zip(
        vectorizer.vocabulary, model.coefficients.toArray().tolist()
    ):
        weights[int(bucket)] = round(weight, 5)
    return UrlModel(model.intercept, weights)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url``.

    The longest matching rule applies, with ties going to the longer host and then to the block
    rule. If no rule matches, the URL is blocked when its probability is at least ``threshold``. A
    URL that is null or lacks ``://`` is scored by the model with an empty host and path. Rows are
    classified independently, and existing columns with the output names are overwritten.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    )
    rules_array = _compact_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_url(rule: Column) -> Column:
        dotted_host, dotted_rule = (
            concat(lit("."), name) for name in (host, rule["host"])
        )
        return dotted_host.endswith(dotted_rule) & path.startswith(rule["path"])

    matched_rule = get(F.filter(rules_array, matches_url), 0)
    weights = _compact_literal(
        [weight or 0 for weight in model.weights], "array<double>"
    )
    log_odds = aggregate(
        _ngram_buckets(),
        lit(float(model.intercept)),
        lambda acc, bucket: acc + coalesce(get(weights, bucket), lit(0.0)),
    )
    model_verdict = when(col("block_probability") >= threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns(
            {"host": url_host(pages["url"]), "path": url_path(pages["url"])}
        )
        .withColumn("block_probability", 1 / (1 + exp(-log_odds)))
        .withColumn("rule", concat(matched_rule["host"], matched_rule["path"]))
        .withColumn("verdict", coalesce(matched_rule["verdict"], model_verdict))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))


def _compact_literal(value: list, schema: str) -> Column:
    """Encode a large constant as a single plan node, which the optimizer parses once."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def _ngram_buckets() -> Column:
    """Return the distinct n-gram hash buckets of ``host`` and ``path``, normalizing punctuation."""
    address = lower(concat_ws(" ", lit(""), "host", "path", lit("")))
    normalized = regexp_replace(address, r"[^\p{L}\p{N}]+", " ")
    ngrams = [
        regexp_extract_all(normalized, lit(f"(?=(.{{{n}}}))")) for n in _NGRAM_SIZES
    ]
    buckets = transform(
        concat(*ngrams), lambda ngram: pmod(F.hash(ngram), lit(_BUCKETS))
    )
    return array_distinct(buckets)
