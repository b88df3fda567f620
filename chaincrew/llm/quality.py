"""Document quality scoring with a text classifier and hierarchical empirical Bayes site priors.

A logistic regression model scores each document from its text statistics. The scores are aggregated
per path and per host over the whole corpus. Each host's rate of good documents is shrunk toward the
corpus rate and each path's rate toward its host's, with more shrinkage for smaller groups. Prior
strengths are estimated from the variance between hosts and between paths. By Bayes' rule, the
posterior log odds are the text log odds plus the path log odds minus the corpus log odds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from chaincrew.functions.expressions import named
from chaincrew.llm.arrays import (
    lengths_to_offsets,
    item_row_indices,
    row_sums,
    run_offsets,
    to_flat,
)
from chaincrew.llm.corpus import (
    MAX_EXAMPLES,
    sample_labelled_examples,
    text_hash,
    text_or_empty,
)
from chaincrew.llm.sieve import split_by_id_filter
from chaincrew.llm.tasks import map_chunks, make_text_udf
from chaincrew.llm.words import Words, iter_text_chunks
from chaincrew.operators.joins import skew_safe_join
from chaincrew.sources.workspace import materialize

THRESHOLD = 0.5

# Byte classes whose frequencies are used as features. All other bytes form one extra class.
_BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".?",
    b",;:",
    b"\n",
    b" \t",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_N_STATISTICS = len(_BYTE_CLASSES) + 10
_KNOT_QUANTILES = (0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98)
_URL_PATTERN = (
    r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*/?([^/?#]*)"
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return language-agnostic byte class, word length and repetition features for each text."""
    counts = np.zeros((len(texts), len(_BYTE_CLASSES) + 5), np.int64)
    hashes = []
    for text_indices, chunks in iter_text_chunks(texts):
        words = Words.between_spaces(pc.ascii_lower(chunks))
        hashes.append(words.hashes())
        np.add.at(counts, text_indices, _count_bytes_and_words(chunks, words))
    class_counts, (n_words, n_short, n_long, n_word_bytes) = (
        counts[:, :-4],
        counts[:, -4:].T,
    )
    hashes = np.concatenate(hashes)
    offsets = lengths_to_offsets(n_words)
    safe_n_words = np.maximum(n_words, 1)
    text_indices = item_row_indices(offsets)
    n_distinct, max_count = _distinct_and_max_counts(hashes, text_indices, len(texts))
    bigrams = np.roll(hashes, 1)
    bigrams[offsets[:-1][n_words > 0]] = 0
    n_adjacent_repeats = np.bincount(
        text_indices[hashes == bigrams], minlength=len(texts)
    )
    bigrams *= np.uint64(3)
    bigrams += hashes
    n_distinct_bigrams, _ = _distinct_and_max_counts(bigrams, text_indices, len(texts))
    repeat_counts = [
        n_words - n_distinct,
        n_words - n_distinct_bigrams,
        np.maximum(max_count - 1, 0),
    ]
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(class_counts.sum(axis=1), 1)[:, None]),
            np.sqrt(
                np.array([n_short, n_long, n_adjacent_repeats, *repeat_counts])
                / safe_n_words
            ).T,
            np.log1p(n_word_bytes / safe_n_words),
            np.log(safe_n_words),
            n_words == 0,
        ]
    )


def _count_bytes_and_words(texts: pa.Array, words: Words) -> np.ndarray:
    """Count each text's bytes per class, words, short words, long words and total word bytes."""
    data, offsets = to_flat(texts)
    class_lookup = np.full(256, len(_BYTE_CLASSES))
    for class_id, members in enumerate(_BYTE_CLASSES):
        class_lookup[list(members)] = class_id
    n_classes = len(_BYTE_CLASSES) + 1
    lengths = words.ends - words.starts
    class_counts = np.bincount(
        item_row_indices(offsets) * n_classes + class_lookup.take(data),
        minlength=len(texts) * n_classes,
    )
    sums = [
        row_sums(values, words.bounds, np.int64)
        for values in (lengths <= 3, lengths > 12, lengths)
    ]
    return np.column_stack(
        [class_counts.reshape(-1, n_classes), np.diff(words.bounds), *sums]
    )


def _distinct_and_max_counts(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    keys = text_indices << 40 | (hashes >> np.uint64(24)).view(np.int64)
    keys.sort()
    offsets = run_offsets(keys)
    run_text_indices = keys[offsets[:-1]] >> 40
    max_count = np.zeros(n_texts, np.int64)
    np.maximum.at(max_count, run_text_indices, np.diff(offsets))
    return np.bincount(run_text_indices, minlength=n_texts), max_count


@dataclass
class QualityModel:
    """A logistic regression model that is piecewise linear in each standardized feature."""

    center: np.ndarray
    spread: np.ndarray
    knots: np.ndarray
    weights: np.ndarray | None = None

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept, standardized features and hinge terms per knot."""
        standardized = (features - self.center) / self.spread
        hinges = [np.maximum(standardized - knots, 0) for knots in self.knots]
        return np.column_stack([np.ones(len(standardized)), standardized, *hinges])

    def judge(self, texts: pa.Array) -> dict:
        """Predict the log odds that each text is of good quality."""
        return {
            "log_odds": (
                self.design(compute_text_statistics(texts)) * self.weights
            ).sum(axis=1)
        }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 3.0,
) -> QualityModel:
    """Train a model on up to ``max_examples`` documents whose ``label`` is 1 (good) or 0 (bad).

    Null labels are ignored. With no training examples, every text scores 0.5 and is therefore kept.
    Rows that share an id are deduplicated by keeping the one with the lowest text hash.
    """

    def extract_features(batch: pa.RecordBatch) -> dict:
        features = list(compute_text_statistics(batch["text"]))
        return {name: batch[name] for name in passthrough_cols} | {
            "statistics": features
        }

    passthrough_cols = ("doc_id", "text_hash", "label")
    examples = sample_labelled_examples(docs, labels, max_examples).select(
        "*", text_hash()
    )
    schema = "doc_id long, text_hash long, label int, statistics array<double>"
    grouped = map_chunks(examples, extract_features, schema).groupBy("doc_id", "label")
    deduplicated = grouped.agg(*named(statistics="min_by(statistics, text_hash)"))
    sample = deduplicated.toArrow().sort_by("doc_id")
    features = (
        pc.list_flatten(sample["statistics"]).to_numpy().reshape(-1, _N_STATISTICS)
    )
    safe_features = features if len(sample) else np.zeros((1, _N_STATISTICS))
    center = safe_features.mean(axis=0)
    scale = safe_features.std(axis=0) + 0.02
    knots = np.quantile((safe_features - center) / scale, _KNOT_QUANTILES, axis=0)
    model = QualityModel(center, scale, knots)
    model.weights = _fit_ridge_logistic(
        model.design(features), sample["label"].to_numpy(), penalty
    )
    return model


def _fit_ridge_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        margins = (2 * labels - 1) * (design @ weights)
        return np.logaddexp(0, -margins).sum() + penalty * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    while True:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (probs * (1 - probs)) @ design + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - penalty * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            return weights


def parse_site(source_col: str, fallback_path_col: str) -> tuple[Column, Column]:
    """Extract the host and first path segment from the URL in ``source_col``.

    A value that is not a URL is used as the host, with ``fallback_path_col`` as the path.
    """
    source_col = col(source_col).cast("string")
    fallback_path_col = col(fallback_path_col).cast("string")
    is_url = source_col.rlike(_URL_PATTERN)
    host = when(is_url, lower(regexp_extract(source_col, _URL_PATTERN, 1))).otherwise(
        source_col
    )
    return host, when(is_url, regexp_extract(source_col, _URL_PATTERN, 2)).otherwise(
        fallback_path_col
    )


def score_quality(
    docs: DataFrame, model: QualityModel, host: Column, path: Column
) -> DataFrame:
    """Return ``doc_id``, ``score`` and its components ``text_score``, ``host_rate``, ``path_rate``.

    All four scores are probabilities of good quality. The rates are leave-one-out estimates, so a
    document's own text is not counted twice. Every row is scored and counted, including duplicates
    and rows with a null id. Long texts are not truncated. Null texts, hosts and paths are treated
    as empty strings.
    """
    scored = _with_posteriors(
        _materialize_text_scores(docs, model, _site_columns(host, path), col("doc_id"))
    )
    return scored.select("doc_id", "score", "text_score", "host_rate", "path_rate")


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, unchanged.

    Each text is scored once. Only rows that match a Bloom filter of the rejected ids go through the
    anti join.
    """
    site_cols = _site_columns(host, path)
    join_key = struct(
        "doc_id", xxhash64(text_or_empty(), *site_cols).alias("content")
    ).alias("key")
    scored = _with_posteriors(
        _materialize_text_scores(docs, model, site_cols, join_key)
    )
    rejected = materialize(
        scored.filter(col("score") < threshold).select("key"), "rejected"
    )
    candidates, non_candidates = split_by_id_filter(docs, rejected.select("key.doc_id"))
    retained = candidates.select(join_key, struct("*").alias("row")).join(
        rejected, "key", "left_anti"
    )
    return non_candidates.union(retained.select("row.*"))


def _site_columns(host: Column, path: Column) -> list[Column]:
    return [
        coalesce(host, lit("")).alias("host"),
        coalesce(path, lit("")).alias("path"),
    ]


def _materialize_text_scores(
    docs: DataFrame, model: QualityModel, site_cols: list[Column], key: Column
) -> DataFrame:
    """Materialize each document's key, site and log odds, then add its ``text_score``."""
    score_udf = make_text_udf(docs.sparkSession, model.judge, "log_odds double")
    scored = docs.select(
        key, *site_cols, score_udf(text_or_empty())["log_odds"].alias("log_odds")
    )
    materialized = materialize(scored, "quality-evidence")
    return materialized.withColumn("text_score", _sigmoid(col("log_odds")))


def _with_posteriors(text_scores: DataFrame) -> DataFrame:
    path_stats = text_scores.groupBy("host", "path").agg(
        *named(path_n="count(*)", path_good="sum(text_score)")
    )
    path_stats = materialize(path_stats, "paths")
    host_stats = path_stats.groupBy("host").agg(
        *named(host_n="sum(path_n)", host_good="sum(path_good)")
    )
    site_stats = materialize(skew_safe_join(path_stats, host_stats, "host"), "sites")
    corpus_rate, host_strength, path_strength = _estimate_priors(site_stats)

    def smoothed_rate(level: str, prior: Column, strength: float) -> Column:
        leave_one_out_sum = greatest(col(f"{level}_good") - col("text_score"), lit(0.0))
        return (leave_one_out_sum + strength * prior) / (
            col(f"{level}_n") - 1 + strength
        )

    with_rates = (
        text_scores.join(site_stats, ["host", "path"])
        .withColumn("host_rate", smoothed_rate("host", lit(corpus_rate), host_strength))
        .withColumn("path_rate", smoothed_rate("path", col("host_rate"), path_strength))
    )
    prior_shift = _logit(col("path_rate")) - _logit(lit(corpus_rate))
    return with_rates.withColumn("score", _sigmoid(col("log_odds") + prior_shift))


def _estimate_priors(site_stats: DataFrame) -> tuple[float, float, float]:
    """Return the corpus rate and the host and path prior strengths, as document pseudo-counts.

    These are beta-binomial method-of-moments estimates from a nested ANOVA: variance in excess of
    sampling noise is attributed to the sites. With no excess, rates shrink fully to the prior.
    """
    agg_exprs = named(
        n="sum(path_n)",
        good="sum(path_good)",
        n_paths="count(*)",
        n_hosts="sum(path_n / host_n)",
        path_squares="sum(path_good * path_good / path_n)",
        host_squares="sum(path_good * host_good / host_n)",
        within_hosts="sum(path_n * (path_n / host_n))",
        path_sizes="sum(double(path_n) * path_n)",
        host_sizes="sum(double(path_n) * host_n)",
    )
    totals = site_stats.agg(*agg_exprs).first()
    if not totals.n:
        return 0.5, 1.0, 1.0
    rate = (totals.good + 0.5) / (totals.n + 1)
    noise_variance = rate * (1 - rate)
    path_excess = (
        totals.path_squares
        - totals.host_squares
        - (totals.n_paths - totals.n_hosts) * noise_variance
    )
    path_variance = max(path_excess, 0) / max(totals.n - totals.within_hosts, 1)
    host_excess = (
        totals.host_squares
        - totals.good**2 / totals.n
        - (totals.n_hosts - 1) * noise_variance
    )
    host_excess -= path_variance * (totals.within_hosts - totals.path_sizes / totals.n)
    host_variance = max(host_excess, 0) / max(
        totals.n - totals.host_sizes / totals.n, 1
    )

    def prior_strength(variance: float) -> float:
        # Use at least the strength of a uniform prior so that no site's rate is exactly 0 or 1.
        return max(noise_variance / (variance + 1e-15) - 1, 2.0)

    return rate, prior_strength(host_variance), prior_strength(path_variance)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    # Clamp because the rate of a very large, homogeneous site can round to exactly 0 or 1.
    epsilon = lit(1e-15)
    return log(greatest(probability, epsilon) / greatest(1 - probability, epsilon))
