"""Tests for the toxicity and quality classifiers: held-out accuracy, invariants and edge cases."""

import math
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from chaincrew.llm import queries
from chaincrew.llm import toxicity as toxicity_module
from chaincrew.llm.corpus import sample_labelled_examples, read_table
from chaincrew.llm.quality import (
    drop_low_quality,
    fit_quality,
    score_quality,
    parse_site,
)
from chaincrew.llm.toxicity import (
    FeatureBags,
    FeatureVocabulary,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from chaincrew.llm.words import Words
from tests.llm.samples import (
    INSULTS,
    EDGE_CASE_ROWS,
    bag,
    documents,
    junk,
    make_labelled_corpus,
    write_corpus,
    prose,
)
from tests.support import assert_rows_equal, tuples


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), make_labelled_corpus())


@pytest.fixture(scope="module")
def toxicity(spark, corpus_dir):
    return queries.train_toxicity_model(spark, corpus_dir)


@pytest.fixture(scope="module")
def quality(spark, corpus_dir):
    return queries.train_quality_model(spark, corpus_dir)


@pytest.mark.parametrize(
    ("query", "label", "least_right"),
    [
        (queries.toxicity_scores, "toxic", {0: 0.99, 1: 0.8}),
        (queries.quality_scores, "quality", {0: 0.97, 1: 0.99}),
    ],
)
def test_held_out_accuracy(spark, samples, query, label, least_right):
    data_dir = str(samples / "sf0.1")
    scores = query(spark, data_dir)
    expected_dtypes = [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    assert scores.dtypes[:4] == expected_dtypes
    held_out_df = scores.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    recall = dict(
        held_out_df.groupBy(label).agg(expr(f"avg(int(predicted = {label}))")).collect()
    )
    assert all(
        recall[value] >= min_recall for value, min_recall in least_right.items()
    ), recall


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, corpus_dir, tmp_path, query):
    scores = tuples(query(spark, corpus_dir), "doc_id", "held_out", "score")
    held_out = {doc_id for doc_id, is_held_out, _ in scores if is_held_out}
    flipped = [
        (i, text, q ^ (i in held_out), t ^ (i in held_out))
        for i, text, q, t in make_labelled_corpus()
    ]
    rescored_df = query(spark, write_corpus(tmp_path, flipped))
    assert_rows_equal(tuples(rescored_df, "doc_id", "held_out", "score"), scores)


def test_offending_sentences_are_located_and_combined_by_noisy_or(spark, toxicity):
    toxic_sentences = [f"Kalo {INSULTS[0].upper()} mi! ", f"“{INSULTS[1]}s”, pé."]
    text = f"Ünï 😀.\n{prose(1)} {toxic_sentences[0]}{prose(2, 30_000)} {toxic_sentences[1]}"
    (scored,) = score_toxicity(documents(spark, [(1, text)]), toxicity).collect()
    assert [text[span.start : span.end] for span in scored.offending] == toxic_sentences
    assert [span.text for span in scored.offending] == toxic_sentences
    non_toxic_prob = math.prod(1 - span.score for span in scored.offending)
    assert 1 - scored.score == pytest.approx(non_toxic_prob, rel=0.01)


def noisy_or(sentences, weights, bias):
    """Return a document's toxicity probability from its non-empty per-sentence feature lists."""
    logits = [
        bias,
        *[bias + sum(weights[i] for i in features) for features in sentences],
    ]
    return 1 - math.prod(1 / (1 + math.exp(logit)) for logit in logits)


def test_document_score_is_noisy_or_of_sentence_scores():
    hashes = Words.plain(pa.array(["bad", "worse"])).hashes()
    model = ToxicityModel(
        FeatureVocabulary(np.sort(hashes)),
        np.array([2.0, 3.5])[np.argsort(hashes)],
        -4.0,
    )
    texts = {
        "Fine. Bad, bad and worse! Fine.\nWorse": [[0, 1], [1]],
        "bad": [[0]],
        "Fine.": [],
    }
    expected = [noisy_or(sentences, [2.0, 3.5], -4.0) for sentences in texts.values()]
    assert model.judge(pa.array(list(texts)))["score"] == pytest.approx(
        expected, rel=1e-12
    )


def test_gradient_matches_finite_differences():
    examples = [
        (1, [[0, 1], [2]]),
        (0, [[0], [0], [1, 2]]),
        (1, []),
        (0, []),
        (1, [[2]]),
    ]
    rows = [
        {
            "label": y,
            "cues": sum(doc, []),
            "sentences": [n for n, s in enumerate(doc) for _ in s],
        }
        for y, doc in examples
    ]

    def loss(theta):
        return -sum(
            math.log(abs(1 - y - noisy_or(doc, theta[:-1], theta[-1])))
            for y, doc in examples
        )

    theta = np.array([0.5, 1.0, 2.5, -3.0])
    expected = [
        (loss(theta + step) - loss(theta - step)) / 2e-6 for step in 1e-6 * np.eye(4)
    ]
    assert FeatureBags(pa.Table.from_pylist(rows)).gradient(theta) == pytest.approx(
        expected, abs=1e-7
    )


def test_learns_all_predictive_features(spark):
    insults = [f"{n:x}q" for n in range(5000)]
    rows = [*[(word, 1) for word in insults] * 4, *[("All is fine here.", 0)] * 20_000]
    table = pa.table(
        [range(len(rows)), *zip(*rows, strict=True)], ["doc_id", "text", "label"]
    )
    docs = spark.createDataFrame(table)
    model = fit_toxicity(docs, docs)
    assert model.judge(pa.array(insults))["score"].min() > 0.7


def test_distributed_training_matches_in_memory_training(
    spread_out, corpus_dir, monkeypatch
):
    capped_optimizer = partial(toxicity_module._maximize_likelihood, n_steps=12)
    monkeypatch.setattr(toxicity_module, "_maximize_likelihood", capped_optimizer)
    in_memory = queries.train_toxicity_model(spread_out, corpus_dir)
    monkeypatch.setattr(toxicity_module, "_OCCURRENCES_IN_MEMORY", 0)
    distributed = queries.train_toxicity_model(spread_out, corpus_dir)
    assert distributed.weights == pytest.approx(in_memory.weights) and len(
        in_memory.weights
    )
    assert distributed.bias == pytest.approx(in_memory.bias)


def test_toxicity_handles_edge_case_rows(spark, toxicity):
    docs = documents(spark, [*EDGE_CASE_ROWS, (None, INSULTS[2])], clashing=True)
    scores = score_toxicity(docs, toxicity).selectExpr(
        "doc_id", "round(score, 1)", "size(offending)"
    )
    assert bag(scores) == Counter(
        [(i, 0, 0) for i, _ in EDGE_CASE_ROWS] + [(None, 1, 1)]
    )
    assert bag(drop_toxic(docs, toxicity)) == bag(
        documents(spark, EDGE_CASE_ROWS, clashing=True)
    )


def test_quality_handles_edge_case_rows(spark, quality):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (20, prose(20)), (21, junk(21))], clashing=True
    )
    scores = score_quality(docs, quality, *queries.document_site())
    assert bag(scores.filter("score BETWEEN 0 AND 1"), "doc_id") == bag(docs, "doc_id")
    filtered_df = drop_low_quality(docs, quality, *queries.document_site())
    ids = bag(filtered_df, "doc_id")
    assert ids == bag(scores.filter("score >= 0.5"), "doc_id") and not bag(
        filtered_df
    ) - bag(docs)
    assert (20,) in ids and (21,) not in ids


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (None, 1), (99, 1)], [(2, 1), (2, 1), (4, 1)]]
)
def test_drops_no_rows_without_usable_training_data(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS[:8], clashing=True)
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    assert drop_toxic(docs, fit_toxicity(docs, labels)).count() == 8
    assert (
        drop_low_quality(
            docs, fit_quality(docs, labels), *queries.document_site()
        ).count()
        == 8
    )


def test_training_sample_size_is_bounded(spark, corpus_dir):
    labels = queries.read_training_labels(spark, corpus_dir, "toxic")
    assert (
        sample_labelled_examples(
            read_table(spark, corpus_dir, "documents"), labels, 25
        ).count()
        == 25
    )


def test_site_priors_shift_scores_with_shrinkage_for_sparse_sites(spread_out, quality):
    site_counts = {
        "good.test/a": (60, 0),
        "good.test/b": (60, 0),
        "good.test/ads": (15, 15),
    }
    site_counts |= {
        "spam.test/a": (2, 40),
        "spam.test/b": (0, 40),
        "tiny.test/a": (0, 1),
    }
    site_counts |= dict.fromkeys(
        ["good.test/new", "spam.test/new", "new.test/a"], (0, 0)
    )
    rows = []
    for doc_id, (site, (n_good, n_bad)) in enumerate(site_counts.items()):
        texts = [*map(prose, range(n_good)), *map(junk, range(n_bad))]
        rows += [
            (doc_id, prose(0), f"https://{site}/1"),
            *[(None, t, f"http://{site}") for t in texts],
        ]
    docs = spread_out.createDataFrame(rows, "doc_id long, text string, url string")
    scores = score_quality(docs, quality, *parse_site("url", "url")).collect()
    probes = {
        list(site_counts)[row.doc_id]: row for row in scores if row.doc_id is not None
    }
    for order in (
        [
            "spam.test/b",
            "spam.test/new",
            "tiny.test/a",
            "new.test/a",
            "good.test/new",
            "good.test/a",
        ],
        ["good.test/ads", "good.test/new"],
    ):
        assert order == sorted(reversed(order), key=lambda site: probes[site].score)
    assert probes["new.test/a"].score == pytest.approx(probes["new.test/a"].text_score)


def reference_posteriors(rows):
    """Yield reference scores and site rates computed directly from (host, path, text score)."""
    n, scores_by_site = len(rows), defaultdict(list)
    for host, path, score in rows:
        for site in ((), (host,), (host, path)):
            scores_by_site[site].append(score)
    size = {site: len(scores) for site, scores in scores_by_site.items()}
    mean = {site: sum(scores) / len(scores) for site, scores in scores_by_site.items()}
    hosts, paths = (
        [site for site in scores_by_site if len(site) == depth] for depth in (1, 2)
    )
    rate = (n * mean[()] + 0.5) / (n + 1)
    noise_var = rate * (1 - rate)

    def excess_sum_sq(sites, n_parents):
        sum_sq = sum(size[site] * (mean[site] - mean[site[:-1]]) ** 2 for site in sites)
        return sum_sq - (len(sites) - n_parents) * noise_var

    within = sum(size[path] ** 2 / size[path[:1]] for path in paths)
    path_var = excess_sum_sq(paths, len(hosts)) / (n - within)
    path_term = path_var * (within - sum(size[path] ** 2 for path in paths) / n)
    host_var = (excess_sum_sq(hosts, 1) - path_term) / (
        n - sum(size[h] ** 2 for h in hosts) / n
    )
    prior_strengths = [noise_var / variance - 1 for variance in (host_var, path_var)]
    assert all(2 < strength < 100 for strength in prior_strengths)
    for host, path, score in rows:
        rates = [rate]
        for site, strength in zip(
            ((host,), (host, path)), prior_strengths, strict=True
        ):
            leave_one_out_sum = sum(scores_by_site[site]) - score
            rates.append(
                (leave_one_out_sum + strength * rates[-1]) / (size[site] - 1 + strength)
            )
        good_weight = score * rates[2] / rate
        bad_weight = (1 - score) * (1 - rates[2]) / (1 - rate)
        yield good_weight / (good_weight + bad_weight), score, *rates[1:]


def test_posteriors_match_reference_implementation(spark, quality):
    good_rates = {
        "a": [0.9, 0.6, 0.8],
        "b": [0.2, 0.45],
        "c": [0.8, 0.5, 0.6],
        "d": [0.5],
    }
    rows = []
    for host, rates in good_rates.items():
        for path, rate in enumerate(rates):
            size = 45 - 20 * path
            builders = [prose if n < rate * size else junk for n in range(size)]
            rows += [
                (n, build(n), host, str(path))
                for n, build in enumerate(builders, len(rows))
            ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, host string, path string"
    )
    actual = sorted(score_quality(docs, quality, col("host"), col("path")).collect())
    inputs = [
        (*row[2:], scored.text_score) for row, scored in zip(rows, actual, strict=True)
    ]
    assert np.array(actual)[:, 1:] == pytest.approx(
        np.array([*reference_posteriors(inputs)])
    )


def test_training_with_duplicate_ids_is_order_independent(spark):
    rows = [(n // 2, junk(n) if n % 3 else prose(n)) for n in range(40)]
    labels = spark.range(20).selectExpr("id AS doc_id", "id % 2 AS label")
    forward, reverse = (
        fit_quality(documents(spark, data), labels) for data in (rows, rows[::-1])
    )
    assert forward.weights == pytest.approx(reverse.weights)


def test_score_at_threshold_counts_as_toxic(spark, toxicity):
    docs = documents(spark, [(1, INSULTS[0])])
    score = score_toxicity(docs, toxicity).first().score
    counts = [
        drop_toxic(docs, toxicity, t).count() for t in (score, math.nextafter(score, 2))
    ]
    assert counts == [0, 1]
    scored = spark.createDataFrame(
        [(1, 0.7), (0, math.nextafter(0.7, 0))], ["doc_id", "score"]
    )
    predictions = queries._with_predictions(scored, toxicity_module.THRESHOLD)
    assert tuples(predictions, "doc_id", "predicted") == [(0, 0), (1, 1)]


def test_sites_with_equal_quality_leave_scores_unchanged(spark, quality):
    rows = [(i, junk(i) if i % 5 == 0 else prose(i)) for i in range(300)]
    host, path = (expr(f"string(doc_id % {n})") for n in (3, 4))
    scores = score_quality(documents(spark, rows), quality, host, path)
    assert scores.selectExpr("max(abs(score - text_score))").first()[0] < 1e-6


def test_parses_site_from_urls_and_source_names(spark):
    rows = [
        ("HTTPS://me@www.Shop.test:80/news/1?x", "en"),
        ("http://a.test?q=/b", "en"),
        ("crawl", "de"),
    ]
    sites = spark.createDataFrame(rows, "source string, lang string").select(
        *queries.document_site()
    )
    assert tuples(sites) == [("a.test", ""), ("crawl", "de"), ("shop.test", "news")]
