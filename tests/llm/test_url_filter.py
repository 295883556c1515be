"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, pmod

from tests.llm.support import add_conflicting_columns, words
from tests.support import assert_rows_equal
from threadpulse.llm import boosting, queries, url_filter
from threadpulse.llm.expressions import url_host
from threadpulse.llm.page_labels import label_by_pages
from threadpulse.llm.queries import URL_RULES
from threadpulse.llm.url_filter import LEXICAL_FEATURES, UrlModel, filter_urls
from threadpulse.storage.scratch import create_literal_df, scratch_scope

URL_PARSE_CASES = {
    "https://WWW.Example.COM/en/1?x#y": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    "http://awww.example.com/en/2": ("awww.example.com", "/en/2", "example.com/en/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
    "http://com/": ("com", "/", "com/"),
    "http://example.com": ("example.com", "", None),
    "http://example.com?next=/en/": ("example.com", "", None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None),
    "x://ÉA.net/fr/a\nb#://c.com/": ("Éa.net", "/fr/a\nb", "net/fr/"),
    "http://a.net/es": ("a.net", "/es", None),
    "http://a.net/es/" + "x/" * 20_000: ("a.net", "/es/" + "x/" * 20_000, "net/es/"),
    "example.com/en/": ("", "", None),
    ":///en/": ("", "/en/", None),
    "": ("", "", None),
    None: ("", "", None),
}


def pages(spark, rows):
    return create_literal_df(spark, rows, "page_id bigint, url string")


def test_parses_host_and_path_and_selects_longest_rule(spark):
    rows = [
        *enumerate(URL_PARSE_CASES),
        *((None, url) for url in URL_PARSE_CASES),
        (0, None),
        (0, None),
    ]
    result_df = filter_urls(add_conflicting_columns(pages(spark, rows)), URL_RULES)
    assert_rows_equal(
        result_df.select("page_id", "host", "path", "rule"),
        [(i, *URL_PARSE_CASES[url]) for i, url in rows],
    )
    for row in result_df.collect():
        assert row.verdict == URL_RULES.get(
            row.rule, "block" if row.block_probability > 0.5 else "allow"
        )


def test_allows_all_urls_without_training_examples(spark):
    assert_rows_equal(
        filter_urls(pages(spark, enumerate(URL_PARSE_CASES)), {})
        .select("verdict")
        .distinct(),
        [("allow",)],
    )


def test_rules_are_case_sensitive_for_path_but_not_host(spark):
    result_df = filter_urls(
        pages(spark, [(1, "http://a.test/Ads"), (2, "http://a.test/ads")]),
        {"A.Test/Ads": "block"},
    )
    assert_rows_equal(
        result_df.select("page_id", "rule"), [(1, "A.Test/Ads"), (2, None)]
    )


def test_saved_model_gives_same_scores_after_scratch_cleanup(spark, tmp_path):
    pages_df = pages(spark, [(i, f"http://site{i % 4}.test/{i}") for i in range(200)])
    with scratch_scope(spark):
        model = UrlModel.fit(pages_df.selectExpr("url", "page_id % 4 = 0 AS blocked"))
        model.save(tmp_path / "model")
        expected = [tuple(row) for row in model.score(pages_df).collect()]
    assert all(
        (probability > 0.5) == (page_id % 4 == 0)
        for page_id, *_, probability in expected
    )
    assert_rows_equal(
        UrlModel.load(spark, tmp_path / "model").score(pages_df), expected
    )


def test_lexical_features(spark):
    url = "http://a-1.b.org/x/y2/?p=1&q#r&s"
    parsed_df = create_literal_df(
        spark, [(url, "a-1.b.org", "/x/y2/")], "url string, host string, path string"
    )
    entropy = -sum(
        count / len(url) * math.log2(count / len(url))
        for count in Counter(url).values()
    )
    expected = (32, 9, 6, 3, 2, 1, 3 / 32, 1 / 9, 2, entropy)
    assert tuple(
        parsed_df.selectExpr(*LEXICAL_FEATURES.values()).first()
    ) == pytest.approx(expected)


def test_boosted_trees_learn_feature_interaction_and_score_in_sql(spark):
    features = np.random.default_rng(13).random((3000, 2))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > 0.6)
    trees = boosting.Booster().fit(
        ["x", "y"], features[:2000], labels[:2000].astype(float)
    )
    holdout_df = create_literal_df(
        spark, features[2000:].tolist(), "x double, y double"
    )
    predictions = [
        row[0] > 0 for row in holdout_df.select(boosting.log_odds(trees)).collect()
    ]
    assert np.mean(predictions == labels[2000:]) > 0.97


def test_holdout_accuracy_with_lexical_and_domain_features(spark):
    rng = random.Random(14)
    domains = words("domains", 60)

    def make_example(page_id):
        url_type = rng.choice(["plain", "plain", "generated", "tracking"])
        domain = rng.choice(domains)
        host = (
            f"{rng.getrandbits(48):x}.{domain}"
            if url_type == "generated"
            else f"www.{domain}"
        )
        query = "&".join(
            f"{word}=1"
            for word in words(
                page_id, 5 if url_type == "tracking" else rng.randint(0, 1)
            )
        )
        url = f"https://{host}.test/{'/'.join(words(-page_id, 2))}?{query}"
        return page_id, url, url_type != "plain" or domain in domains[:15]

    examples_df = create_literal_df(
        spark,
        map(make_example, range(5000)),
        "page_id bigint, url string, blocked boolean",
    )
    model = UrlModel.fit(examples_df.where("page_id >= 1000"), max_examples=1500)
    scored_rows = (
        filter_urls(examples_df.where("page_id < 1000"), {}, model)
        .join(examples_df, "page_id")
        .collect()
    )
    assert (
        np.mean([(row.verdict == "block") == row.blocked for row in scored_rows]) > 0.98
    )


def random_host_paths(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate distinct (host, path) pairs from a small vocabulary, so many share prefixes and suffixes."""
    rng = random.Random(seed)
    hosts = [
        ".".join(rng.choices(["a", "b", "ab", "test"], k=rng.randint(1, 4)))
        for _ in range(count)
    ]
    paths = [
        "/"
        + "/".join(rng.choices(["x", "xy", "z.pdf", "z.x.js", ""], k=rng.randint(0, 3)))
        for _ in range(count)
    ]
    return list(dict.fromkeys(zip(hosts, paths)))


def test_selected_rule_matches_brute_force_search(spark):
    host_paths = random_host_paths(1, 600)
    rules = random_host_paths(2, 40)

    def find_longest_rule(host, path):
        host_suffixes = {".".join(host.split(".")[start:]) for start in range(4)}
        return max(
            (h + p for h, p in rules if h in host_suffixes and path[: len(p)] == p),
            key=len,
            default=None,
        )

    expected = [
        (page_id, find_longest_rule(*host_path))
        for page_id, host_path in enumerate(host_paths)
    ]
    assert 10 < len({rule for _, rule in expected}) and None in dict(expected).values()
    pages_df = pages(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(host_paths)
        ],
    )
    assert_rows_equal(
        filter_urls(pages_df, {host + path: "block" for host, path in rules}).select(
            "page_id", "rule"
        ),
        expected,
    )


def test_affix_statistics_match_out_of_fold_counts(spark):
    rng = random.Random(3)
    labels = {
        f"http://{host}{path}": rng.random() < len(host) / 15
        for host, path in random_host_paths(3, 400)
    }
    train_df = create_literal_df(
        spark, [*labels.items()] * 2, "url string, blocked boolean"
    )
    parsed_df = url_filter._parse_urls(
        pages(spark, enumerate([*labels, "http://new.example/new/page.new"]))
    )
    rows = url_filter._with_features(
        parsed_df, UrlModel.fit(train_df, max_examples=50).statistics
    ).collect()
    affix_extractors = {
        "top_level": lambda row: row.host.split(".")[-1],
        "domain": lambda row: row.host.split(".")[-2:],
        "section": lambda row: row.path.split("/")[1],
        "extension": lambda row: row.path.split("/")[-1].split(".")[1:][-1:],
    }
    assert len(rows) == len(labels) + 1
    for name, extract_affix in affix_extractors.items():
        examples = [
            (extract_affix(row), row.fold, labels[row.url])
            for row in rows
            if row.url in labels
        ]
        for row, row_affix in zip(rows, map(extract_affix, rows)):
            out_of_fold_labels = [
                label
                for affix, fold, label in examples
                if affix == row_affix and fold != row.fold
            ]
            assert row[f"{name}_rate"] == pytest.approx(
                np.mean([*out_of_fold_labels, 0, 1])
            )
            assert row[f"{name}_support"] == int(math.log(1 + len(out_of_fold_labels)))


@pytest.mark.parametrize("seed", range(5))
def test_each_stump_uses_optimal_split(seed):
    rng = np.random.default_rng(seed)
    features = rng.integers(0, 12, (500, 3)).astype(float)
    labels = (rng.random(500) < (features @ rng.random(3)) / 25).astype(float)
    booster = boosting.Booster(n_trees=4, depth=1, min_gain=0)
    margin = np.zeros(500)
    for stump in booster.fit("xyz", features, labels):
        probs = 1 / (1 + np.exp(-margin))

        def newton_step(mask):
            """Return the Newton step for the selected rows and its second-order loss reduction."""
            neg_gradient = (labels - probs)[mask].sum()
            hessian = (probs * (1 - probs))[mask].sum() + booster.ridge
            return neg_gradient / hessian, neg_gradient**2 / hessian / 2

        splits = {
            (name, cutoff + 0.5): values <= cutoff
            for name, values in zip("xyz", features.T)
            for cutoff in range(11)
        }
        best_split = max(
            splits,
            key=lambda split: newton_step(splits[split])[1]
            + newton_step(~splits[split])[1],
        )
        leaf_values = [
            booster.learning_rate * newton_step(mask)[0]
            for mask in (splits[best_split], ~splits[best_split])
        ]
        assert stump[:2] == best_split and stump[2:] == pytest.approx(leaf_values)
        margin += np.where(splits[best_split], *leaf_values)


def test_weak_labels_use_host_keywords_and_visible_text(spark):
    article = " ".join(words("article", 80))
    cases = [
        ("http://news.test/casino", f"<p>{article}</p>", False),
        ("http://roads.test/", f"<p>1 < 2 {article * 2000}", False),
        ("http://m.Casino-24.test/", f"<p>{article}</p>", True),
        (
            "http://script.test/",
            f"<SCRIPT>'</p>{article}'</script ><!-- {article} --><a title='{article}'>Hi",
            True,
        ),
        ("http://open.test/", f"<style>{article}", True),
        ("http://digits.test/", article + " 1234567890" * 80, True),
        ("http://empty.test/", "", True),
        ("http://unfetched.test/", None, None),
        ("http://spam.test/", None, True),
        (None, article, False),
    ] * 2
    pages_df = add_conflicting_columns(
        create_literal_df(
            spark, [case[:2] for case in cases], "url string, html string"
        )
    )
    assert_rows_equal(
        label_by_pages(pages_df), [(url, blocked) for url, _, blocked in cases]
    )


def test_sample_model_gives_both_verdicts_for_unmatched_urls_and_generalizes_to_unseen_hosts(
    spark, sample_folder
):
    crawl_df = queries.read_table(
        spark, str(Path(sample_folder).with_name("sf0.1")), "pages"
    )
    labelled_df = label_by_pages(crawl_df).withColumn(
        "held_out", pmod(crc32(url_host(col("url"))), lit(2)) == 0
    )
    model = UrlModel.fit(labelled_df.where("NOT held_out"))
    unmatched_df = filter_urls(crawl_df, URL_RULES, model).where("rule IS NULL")
    assert_rows_equal(
        unmatched_df.select("verdict").distinct(), [("allow",), ("block",)]
    )
    holdout_df = crawl_df.join(labelled_df.where("held_out"), "url")
    scored_rows = (
        filter_urls(holdout_df, {}, model).join(holdout_df, "page_id").collect()
    )
    accuracy = np.mean([(row.verdict == "block") == row.blocked for row in scored_rows])
    assert accuracy > max(0.9, np.mean([not row.blocked for row in scored_rows]))
