"""Classify URLs as allowed or blocked using rules, with a logistic regression fallback.

Classification is a single projection of built-in functions, with no shuffle, join or Python UDF.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from tablewright.llm.shuffles import materialize_and_cleanup
from tablewright.llm.text import ascii_lower, text_or_empty
from tablewright.sources.scratch import release

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching a lowercase host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column | str) -> Column:
    """Extract the host, with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if there is no host component."""
    return regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, 2)


def gram_hashes(host: Column, path: Column) -> Column:
    """Hash the character n-grams of the host and path separately, with boundary markers."""

    def hash_ngrams(namespace: str, text: Column, length: int) -> Column:
        padded = concat(lit("^"), text, lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return transform(ngrams, lambda ngram: xxhash64(lit(namespace), ngram))

    parts = {"host": host, "path": path}
    return concat(
        *[
            hash_ngrams(*part, length)
            for part in parts.items()
            for length in NGRAM_LENGTHS
        ]
    )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model over hashed URL n-grams.

    The log-odds of blocking are the intercept plus the weights of the URL's distinct hash buckets.
    """

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls, labeled_df: DataFrame, n_buckets: int = 2**15, l2: float = 1e-3
    ) -> "UrlModel":
        """Train on the rows where both ``url`` and ``blocked`` are non-null.

        With a single class, the model always predicts that class. With no training rows, it allows
        every URL.
        """
        ngrams = gram_hashes(url_host("url"), url_path("url")).alias("grams")
        label = col("blocked").cast("double").alias("label")
        train_df = materialize_and_cleanup(
            labeled_df.select("url", "blocked").dropna().select(ngrams, label)
        )
        try:
            positive_rate = train_df.agg(avg("label")).first()[0] or 0.0
            if positive_rate in (0.0, 1.0):
                return cls((0.0,), float("inf" if positive_rate else "-inf"))
            hashing_tf = HashingTF(
                numFeatures=n_buckets, binary=True, inputCol="grams", outputCol="x"
            )
            estimator = LogisticRegression(
                featuresCol="x", regParam=l2, standardization=False, tol=1e-4
            )
            model = estimator.fit(hashing_tf.transform(train_df))
            return cls(tuple(model.coefficients.toArray().tolist()), model.intercept)
        finally:
            release(train_df)

    def block_probability(self, host: Column, path: Column) -> Column:
        # Spark constant-folds this into one array, and ``hash`` buckets longs as HashingTF does.
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        n_buckets = lit(len(self.weights))
        buckets = transform(
            gram_hashes(host, path), lambda ngram: pmod(F.hash(ngram), n_buckets)
        )
        log_odds = aggregate(
            array_distinct(buckets),
            lit(self.intercept),
            lambda acc, bucket: acc + weights[bucket],
        )
        return 1 / (1 + exp(-log_odds))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify the ``url`` column, adding host, path, rule, block_probability and verdict.

    The longest matching rule takes precedence, with ties going to the first listed. If no rule
    matches, a URL is blocked when its probability is at least ``threshold``. A null URL or one
    without ``://`` is scored by the model with an empty host and path. Existing columns with the
    output names are overwritten. Duplicate rows are preserved, URLs are never truncated, and empty
    input produces empty output.
    """
    host, path = col("host"), col("path")
    model_verdict = when(col("block_probability") >= threshold, BLOCK).otherwise(ALLOW)
    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    rule_names = [when(rule.fits(host, path), str(rule)) for rule in sorted_rules]
    rule_verdicts = [when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    return (
        pages.withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumn("rule", coalesce(*rule_names, lit(None).cast("string")))
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
    )
