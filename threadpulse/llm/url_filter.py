"""Rule-based URL filtering, with a boosted-tree classifier on URL string features as the fallback.

Parsing, features, statistics and scoring use built-in Spark expressions. Only the bounded training sample is collected.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    log1p,
    pmod,
    struct,
    when,
    xxhash64,
)

from threadpulse.llm import boosting
from threadpulse.llm.expressions import ascii_lower, sigmoid, url_host, url_path
from threadpulse.llm.sampling import sample_by_hash
from threadpulse.operators.relational import lookup
from threadpulse.storage.location import Location, PathLike
from threadpulse.storage.scratch import materialize, materialize_with_metrics

LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "n_parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
    "entropy": """aggregate(
        transform(array_remove(array_distinct(split(url, '')), ''), c -> 1 - length(replace(url, c)) / length(url)),
        0D, (bits, share) -> bits - share * log2(share))""",
}

# Host and path affixes that are target-encoded from the labelled URLs.
AFFIXES = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "section": "substring_index(path, '/', 2)",
    "extension": "regexp_extract(substring_index(path, '/', -1), '[.]([^.]*)$')",
}

FEATURES = [
    *LEXICAL_FEATURES,
    *(f"{affix}_{metric}" for affix in AFFIXES for metric in ("rate", "support")),
]

# Each URL uses only out-of-fold statistics, to prevent target leakage.
FOLDS = 5


def _parse_urls(df: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    fold = pmod(F.hash(url), lit(FOLDS))
    return df.withColumns(
        {"url": url, "host": url_host(url), "path": url_path(url), "fold": fold}
    )


def _affix_key(affix: str) -> Column:
    return xxhash64(lit(affix), F.expr(AFFIXES[affix]))


def _affix_statistics(labelled_urls: DataFrame) -> DataFrame:
    """Compute out-of-fold counts of ``seen`` and ``blocked`` URLs for each ``affix`` and fold."""

    def sum_out_of_fold(value_expr: str) -> Column:
        return array(
            *(
                F.expr(f"sum(IF(fold = {fold}, 0, {value_expr}))")
                for fold in range(FOLDS)
            )
        )

    return (
        labelled_urls.select(
            explode(array(*map(_affix_key, AFFIXES))).alias("affix"), "fold", "label"
        )
        .groupBy("affix")
        .agg(
            sum_out_of_fold("1").alias("seen"),
            sum_out_of_fold("label").alias("blocked"),
        )
        .hint("rebalance")
    )


def _with_features(parsed_urls: DataFrame, statistics: DataFrame) -> DataFrame:
    n_seen = F.expr("coalesce(seen[fold], 0)")
    n_blocked = F.expr("coalesce(blocked[fold], 0)")
    for affix in AFFIXES:
        parsed_urls = (
            lookup(
                parsed_urls.withColumn("affix", _affix_key(affix)), statistics, "affix"
            )
            .withColumns(
                {
                    f"{affix}_rate": (n_blocked + 1) / (n_seen + 2),
                    f"{affix}_support": floor(log1p(n_seen)),
                }
            )
            .drop(*statistics.columns)
        )
    return parsed_urls.withColumns(
        {name: F.expr(expr) for name, expr in LEXICAL_FEATURES.items()}
    )


@dataclass(frozen=True)
class UrlModel:
    """Boosted-tree URL classifier, with the affix statistics used for its target-encoded features."""

    trees: list[boosting.Split | float]
    statistics: DataFrame

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        max_examples: int = 50_000,
        booster: boosting.Booster = boosting.Booster(),
    ) -> UrlModel:
        """Train on rows with a ``url`` and a boolean ``blocked`` label; rows with a null in either are ignored.

        Affix statistics use all remaining rows. The trees are fitted on at most ``max_examples`` distinct URLs,
        sampled by hash. URLs are deduplicated by averaging their labels.
        """
        labels = labelled_urls.select("url", col("blocked").cast("int")).dropna()
        distinct_urls = _parse_urls(
            labels.groupBy("url").agg(avg("blocked").alias("label"))
        )
        distinct_urls, metrics = materialize_with_metrics(
            distinct_urls, count=count("*")
        )
        statistics = materialize(_affix_statistics(distinct_urls))
        sample = _with_features(
            sample_by_hash(distinct_urls, metrics["count"], max_examples, "url"),
            statistics,
        )
        examples = np.array(
            sorted(sample.select(*FEATURES, "label").collect()), float
        ).reshape(-1, len(FEATURES) + 1)
        return cls(booster.fit(FEATURES, examples[:, :-1], examples[:, -1]), statistics)

    def save(self, folder: PathLike) -> None:
        """Atomically save the model to a new folder so that it can be reused after the application exits."""
        with Location(self.statistics.sparkSession, folder).staged() as staging_dir:
            (staging_dir / "statistics").write_table(self.statistics)
            (staging_dir / "trees.json").write_json(self.trees)

    @classmethod
    def load(cls, spark: SparkSession, folder: PathLike) -> UrlModel:
        """Load a model written to ``folder`` by :meth:`save`."""
        model_dir = Location(spark, folder)
        trees = map(boosting.tree_from_json, (model_dir / "trees.json").read_json())
        return cls(list(trees), (model_dir / "statistics").read_table())

    def score(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``host``, ``path`` and ``block_probability`` for every row."""
        probability = sigmoid(boosting.log_odds(self.trees)).alias("block_probability")
        features = _with_features(
            _parse_urls(pages.select("page_id", "url")), self.statistics
        )
        return features.select("page_id", "host", "path", probability)


def _with_matching_rule(parsed_urls: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the longest matching ``rule`` and its ``verdict``. Ties go to the rule listed first."""
    cases = []
    for rule in sorted(rules, key=len, reverse=True):
        if "/" not in rule or rules[rule] not in ("allow", "block"):
            raise ValueError(
                f"a rule maps host/path to allow or block, unlike {rule!r}: {rules[rule]!r}"
            )
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(ascii_lower(lit(f".{host}")))
        rule_matches = host_matches & col("path").startswith(slash + path)
        cases.append(
            when(
                rule_matches,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    best_match = coalesce(
        *cases, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed_urls.withColumn("chosen", best_match).select(
        *parsed_urls.columns, "chosen.*"
    )


def label_by_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Label the URLs that match a rule, producing training data for :meth:`UrlModel.fit`."""
    urls_with_rules = _with_matching_rule(_parse_urls(pages.select("url")), rules)
    return urls_with_rules.where("rule IS NOT NULL").selectExpr(
        "url", "verdict = 'block' AS blocked"
    )


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for every input row.

    ``rules`` maps patterns such as ``example.com/en/`` to ``allow`` or ``block``. A rule matches URLs on its host
    (ASCII case-insensitive) or any subdomain whose path starts with the rule's path; the longest match applies.
    Unmatched URLs are blocked if ``model`` scores them above ``threshold``. The default model is trained on URLs that
    match a rule and generalizes poorly to dissimilar hosts, for which :mod:`threadpulse.llm.page_labels` provides
    better training data.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. A model trained on no examples
    allows everything. Rows with null or duplicate ids, or duplicate URLs, are evaluated independently. URLs are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    model = model or UrlModel.fit(label_by_rules(pages, rules))
    prediction = when(col("block_probability") > threshold, "block").otherwise("allow")
    verdict = coalesce("verdict", prediction).alias("verdict")
    return _with_matching_rule(model.score(pages), rules).select(
        "page_id", "host", "path", "rule", verdict, "block_probability"
    )
