import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal
from threadpulse.llm import queries
from threadpulse.llm.quality import classify_quality, pool_by_site, remove_low_quality
from threadpulse.storage.scratch import create_literal_df


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


def collect_pooled_scores(spark, rows):
    return pool_by_site(
        create_literal_df(spark, rows, "host string, path string, log_odds double")
    ).collect()


@pytest.mark.parametrize("max_examples", [150, 50_000])
def test_held_out_accuracy(spark, sample_folder, max_examples):
    docs_df, labels_df = (
        queries.read_table(spark, sample_folder, name)
        for name in ("documents", "labels")
    )
    predictions_df = classify_quality(
        docs_df, labels_df.where("doc_id % 3 > 0"), max_examples=max_examples
    ).drop("quality")
    held_out = predictions_df.join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    ).collect()
    assert np.mean([row.keep for row in held_out if row.quality]) > 0.98
    assert np.mean([row.keep for row in held_out if not row.quality]) < 0.15


def test_ambiguous_document_score_follows_site_prior_weighted_by_sample_size(spark):
    rng = random.Random(11)
    rates = {(f"host {n}", "/"): rng.betavariate(2, 2) for n in range(60)}
    rates |= {
        ("good", "/"): 0.95,
        ("good", "/spam"): 0.05,
        ("bad", "/"): 0.05,
        ("bad", "/more"): 0.05,
    }
    rates[None, None] = 0.9
    rows = [
        (*site, 9.0 if rng.random() < rate else -9.0)
        for site, rate in rates.items()
        for _ in range(80)
    ]
    rows += [
        (*site, 0.0)
        for site in [*rates, ("sparse", "/"), ("new", "/"), ("bad", "/new")]
    ]
    rows.append(("sparse", "/", -9.0))
    ambiguous_scores = {
        (row.host, row.path): row.quality
        for row in collect_pooled_scores(spark, rows)
        if row.log_odds == 0
    }
    assert min(ambiguous_scores["good", "/"], ambiguous_scores[None, None]) > 0.8
    assert (
        max(
            ambiguous_scores["good", "/spam"],
            ambiguous_scores["bad", "/"],
            ambiguous_scores["bad", "/new"],
        )
        < 0.2
    )
    assert 0.2 < ambiguous_scores["sparse", "/"] < 0.5
    assert ambiguous_scores["new", "/"] == pytest.approx(0.5)


def test_prior_strength_is_estimated_from_between_site_variance(spark):
    rng = random.Random(12)
    rates = [rng.betavariate(7, 3) for _ in range(1500)]
    rows = [
        (str(n), "/", 30.0 if rng.random() < rate else -30.0)
        for n, rate in enumerate(rates)
        for _ in range(10)
    ]
    rows += [("probe", "/", -30.0)] * 11
    # Each probe row pools the ten other low-quality documents with a prior of mean 0.7 and strength 10.
    assert all(
        math.isclose(row.host_rate, 0.35, abs_tol=0.04)
        for row in collect_pooled_scores(spark, rows)
        if row.host == "probe"
    )


def estimate_prior_strength(groups: list[tuple[list[float], float]]) -> float:
    """Estimate prior strength by the method of moments from (member probabilities, parent rate) pairs."""
    observed_dispersion = sum(
        len(probs) * (np.mean(probs) - parent_rate) ** 2
        for probs, parent_rate in groups
    )
    sampling_dispersion = sum(
        parent_rate * (1 - parent_rate) for _, parent_rate in groups
    )
    max_dispersion = sum(
        len(probs) * parent_rate * (1 - parent_rate) for probs, parent_rate in groups
    )
    return (max_dispersion - observed_dispersion) / (
        observed_dispersion - sampling_dispersion
    )


def test_posteriors_and_prior_strengths_match_per_document_reference(spark):
    rng, rows = random.Random(15), []
    for host in [None, *words("hosts", 25)]:
        host_rate = rng.betavariate(5, 3)
        for path in [None, "/a", "/b", "/c"][: rng.randint(1, 4)]:
            path_rate = rng.betavariate(6 * host_rate, 6 * (1 - host_rate))
            for _ in range(rng.randint(1, 30)):
                rows.append(
                    (host, path, rng.gauss(3 if rng.random() < path_rate else -3, 1))
                )
    probs = [1 / (1 + math.exp(-log_odds)) for *_, log_odds in rows]
    probs_by_host = defaultdict(list)
    probs_by_path = defaultdict(list)
    for (host, path, _), prob in zip(rows, probs):
        probs_by_host[host].append(prob)
        probs_by_path[host, path].append(prob)

    def shrink_to_prior(members, prior_mean, strength):
        return np.average(
            [*members, prior_mean], weights=[1] * len(members) + [strength]
        )

    global_rate = shrink_to_prior(probs, 0.5, 2)
    host_strength = estimate_prior_strength(
        [(members, global_rate) for members in probs_by_host.values()]
    )
    host_rates = {
        host: shrink_to_prior(members, global_rate, host_strength)
        for host, members in probs_by_host.items()
    }
    path_groups = [
        (members, host_rates[host])
        for (host, _), members in probs_by_path.items()
        if members != probs_by_host[host]
    ]
    path_strength = estimate_prior_strength(path_groups)
    assert (
        2 < min(host_strength, path_strength)
        and max(host_strength, path_strength) < 100
    )
    actual = {row.log_odds: row for row in collect_pooled_scores(spark, rows)}
    assert len(actual) == len(rows)
    for (host, path, log_odds), doc_prob in zip(rows, probs):
        host_rate = shrink_to_prior(
            [prob for prob in probs_by_host[host] if prob != doc_prob],
            global_rate,
            host_strength,
        )
        path_rate = shrink_to_prior(
            [prob for prob in probs_by_path[host, path] if prob != doc_prob],
            host_rate,
            path_strength,
        )
        good_weight = doc_prob * path_rate / global_rate
        bad_weight = (1 - doc_prob) * (1 - path_rate) / (1 - global_rate)
        assert actual[log_odds][3:] == pytest.approx(
            (host_rate, path_rate, good_weight / (good_weight + bad_weight))
        )


def test_pooling_preserves_other_columns(spark):
    input_df = add_conflicting_columns(
        create_literal_df(
            spark, [("a", "/", 1.0)] * 2, "host string, path string, log_odds double"
        )
    )
    assert_rows_equal(
        pool_by_site(input_df).drop("host_rate", "path_rate", "quality"), input_df
    )


def test_url_breaks_tie_between_identical_ambiguous_texts(spark):
    # All URLs are synthetic test data.
    sections = {
        f"https://site{n}.test/{name}/": name == "news"
        for n in range(6)
        for name in ("news", "tags")
    }
    rows = [
        (
            f"{section}{n}?page=2",
            prose((section, n)) if is_good else "### ".join(words((section, n), 90)),
            int(is_good),
        )
        for section, is_good in sections.items()
        for n in range(12)
    ]
    ambiguous_text = f"{prose('doubtful', 60)} {'### '.join(words('doubtful', 45))}"
    rows += [(None, ambiguous_text, n % 2) for n in range(40)]
    rows += [
        ("HTTP://SITE0.test/news/new", ambiguous_text, None),
        ("http://site0.test/tags/new/1", ambiguous_text, None),
    ]
    schema = "doc_id bigint, address string, text string, quality int"
    docs_df = create_literal_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    news_row, tags_row = (
        classify_quality(docs_df, docs_df, url="address").orderBy("doc_id").tail(2)
    )
    assert news_row.text_quality == tags_row.text_quality
    assert (news_row.keep, tags_row.keep) == (True, False)


def test_long_document_is_classified_on_full_text(spark):
    good_text, junk_text = prose("long", 20_000), "### ".join(words("long", 60_000))
    rows = [
        (n, prose(n, 100 << n % 8) if n < 24 else "### ".join(words(n, 100 << n % 8)))
        for n in range(48)
    ]
    docs_df = documents(
        spark, [*rows, (100, good_text), (101, f"{good_text} {junk_text}")]
    )
    predictions_df = classify_quality(
        docs_df, labels(spark, [(n, int(n < 24)) for n in range(48)])
    )
    assert_rows_equal(
        predictions_df.where("doc_id >= 100").select("doc_id", "keep"),
        [(100, True), (101, False)],
    )


def test_handles_edge_case_documents_and_labels(spark):
    good_rows = [
        (doc_id, prose(doc_id), "en", None if doc_id % 2 else "site")
        for doc_id in range(40)
    ]
    junk_rows = [
        (doc_id, "### ".join(words(doc_id, 90)), None, "site")
        for doc_id in range(40, 60)
    ]
    label_rows = [
        *((row[0], 1) for row in good_rows[5:]),
        *((row[0], 0) for row in junk_rows[5:]),
    ]
    label_rows += [(None, 0), (1, None), (7, 1), (7, 0)]
    edge_cases = [
        (9005, junk_rows[0][1]),
        (None, junk_rows[0][1]),
        *EDGE_CASE_ROWS[:10],
    ]
    input_df = add_conflicting_columns(
        documents(spark, good_rows + junk_rows + edge_cases)
    )
    filtered_df = remove_low_quality(
        input_df, add_conflicting_columns(labels(spark, label_rows))
    )
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [row[:2] for row in good_rows + EDGE_CASE_ROWS[:10] if (row[1] or "").strip()],
    )
    assert_columns_preserved(filtered_df, input_df)


def test_without_labels_only_blank_texts_are_rejected(spark):
    predictions_df = classify_quality(
        documents(spark, EDGE_CASE_ROWS), labels(spark, [])
    )
    assert_rows_equal(
        predictions_df.select("doc_id", "keep"),
        [(i, bool((text or "").strip())) for i, text in EDGE_CASE_ROWS],
    )
