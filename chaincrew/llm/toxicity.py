"""Toxicity detection by multiple-instance learning: a sentence model trained on document labels.

A sentence is toxic with probability ``sigmoid(bias + sum of feature weights)``, where a feature
(or cue) is a word or word stem. A document is toxic if any sentence is, so its score is the
noisy-OR ``1 - prod(1 - p)``. Maximizing the likelihood of the document labels attributes them to
the sentences that explain them, so sentence scores also locate the toxic spans in new text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, min_by, size, struct

from chaincrew.llm.arrays import (
    lengths_to_offsets,
    item_row_indices,
    row_sums,
    run_offsets,
)
from chaincrew.llm.corpus import (
    MAX_EXAMPLES,
    sample_labelled_examples,
    text_hash,
    text_or_empty,
)
from chaincrew.llm.tasks import map_batches, map_chunks, make_text_udf
from chaincrew.llm.words import Words, iter_text_chunks, split_sentences
from chaincrew.sources.workspace import materialize

THRESHOLD = 0.7

# A feature is a whole word or a byte prefix of it. Prefixes cover unseen inflected forms.
_STEM_BYTES = (None, 5, 7)
_MIN_LIKELIHOOD_RATIO = 6.0
# Above this many feature occurrences, gradients are computed on the cluster. The model is the same.
_OCCURRENCES_IN_MEMORY = 4_000_000
_PREFILTER_BITS = 18
_RESULT_SCHEMA = "score double, offending array<struct<start long, end long, score double, text string>>"


@dataclass
class FeatureVocabulary:
    """Sorted hashes of the words and stems that a model uses as features."""

    hashes: np.ndarray

    def find(self, sentences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, feature index) matches as two arrays."""
        pairs, n_features = [], max(len(self.hashes), 1)
        for sentence_idx, hashes in _iter_candidate_features(sentences):
            candidates = np.flatnonzero(self._sieve[self._slots(hashes)])
            feature_idx = np.searchsorted(self.hashes[:-1], hashes[candidates])
            is_match = self.hashes[feature_idx] == hashes[candidates]
            pairs.append(
                sentence_idx[candidates[is_match]] * n_features + feature_idx[is_match]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), n_features)

    @cached_property
    def _sieve(self) -> np.ndarray:
        return np.bincount(self._slots(self.hashes), minlength=1 << _PREFILTER_BITS) > 0

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


@dataclass
class ToxicityModel:
    """Sentence-level logistic model. Weights are non-negative, so no word can lower a score."""

    cues: FeatureVocabulary
    weights: np.ndarray
    bias: float

    def judge(self, texts: pa.Array) -> dict:
        """Return each text's score and its sentences with a toxicity probability above 0.5."""
        sentences, sentence_offsets = split_sentences(texts)
        sentence_idx, feature_idx = self.cues.find(sentences)
        logits = self.bias + np.bincount(
            sentence_idx, self.weights[feature_idx], len(sentences)
        )
        # Sentences without features share one leak term, or any long enough text would be toxic.
        sentence_hazards = np.where(logits > self.bias, np.logaddexp(0, logits), 0)
        doc_hazards = np.logaddexp(0, self.bias) + row_sums(
            sentence_hazards, sentence_offsets
        )
        toxic_idx = np.flatnonzero(sentence_hazards > np.log(2))
        char_offsets = lengths_to_offsets(pc.utf8_length(sentences).to_numpy())
        text_start = char_offsets[
            sentence_offsets[item_row_indices(sentence_offsets)[toxic_idx]]
        ]
        spans = {
            "start": char_offsets[toxic_idx] - text_start,
            "end": char_offsets[toxic_idx + 1] - text_start,
            "score": -np.expm1(-sentence_hazards[toxic_idx]),
            "text": sentences.take(toxic_idx).cast(pa.string()),
        }
        span_offsets = np.searchsorted(toxic_idx, sentence_offsets).astype(np.int32)
        return {
            "score": -np.expm1(-doc_hazards),
            "offending": pa.ListArray.from_arrays(
                span_offsets, pa.record_batch(spans).to_struct_array()
            ),
        }


class FeatureBags:
    """Labelled documents, each represented by the features present in each of its sentences."""

    def __init__(self, batch: pa.Table | pa.RecordBatch) -> None:
        self._toxic = batch["label"].to_numpy() == 1
        self._cue = pc.list_flatten(batch["cues"]).to_numpy().astype(np.intp)
        bag_idx = item_row_indices(
            lengths_to_offsets(pc.list_value_length(batch["cues"]).to_numpy())
        )
        sentence_offsets = run_offsets(
            bag_idx << 32 | pc.list_flatten(batch["sentences"]).to_numpy()
        )
        self._sentence = item_row_indices(sentence_offsets)
        self._bag = bag_idx[sentence_offsets[:-1]]

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood gradient: feature weights first, then the bias."""
        weights, bias = parameters[:-1], parameters[-1]
        logits = bias + np.bincount(self._sentence, weights[self._cue], len(self._bag))
        sentence_hazards = np.logaddexp(0, logits)
        leak = np.logaddexp(0, bias)
        is_active = logits > bias
        doc_hazards = leak + np.bincount(
            self._bag, sentence_hazards * is_active, len(self._toxic)
        )
        hazard_grad = np.where(
            self._toxic, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1
        )
        logit_grad = -np.expm1(-sentence_hazards) * hazard_grad[self._bag]
        return np.append(
            np.bincount(self._cue, logit_grad[self._sentence], len(weights)),
            logit_grad[is_active].sum() - np.expm1(-leak) * hazard_grad.sum(),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on up to ``max_examples`` documents with ``label`` 1 (toxic) or 0 (clean).

    There is no other cap: every feature associated with the toxic label is fitted on every example.
    Null labels are ignored, and unless both classes are present the model flags nothing as toxic.
    Rows with the same id are deduplicated by keeping the one with the smallest text hash.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    vocabulary = _select_features(examples)
    schema = (
        "doc_id long, text_hash long, label int, sentences array<int>, cues array<int>"
    )
    bags = map_chunks(
        examples.select("*", text_hash()), partial(_to_feature_bags, vocabulary), schema
    )
    deduplicated = bags.groupBy("doc_id").agg(
        min_by(struct("*"), "text_hash").alias("bag")
    )
    bags = materialize(deduplicated.select("bag.*"), "sentence-bags")
    n_features = len(vocabulary.hashes)
    if (bags.agg(F.sum(size("cues"))).first()[0] or 0) <= _OCCURRENCES_IN_MEMORY:
        gradient_fn = FeatureBags(bags.toArrow().sort_by("doc_id")).gradient
    else:
        gradient_fn = partial(_compute_distributed_gradient, bags)
    weights, bias = _maximize_likelihood(
        gradient_fn if n_features else np.zeros_like, n_features
    )
    is_active = weights > 0
    return ToxicityModel(
        FeatureVocabulary(vocabulary.hashes[is_active]), weights[is_active], bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and the ``offending`` sentences, without a shuffle.

    Each sentence has a score and 0-based ``start`` and ``end`` character offsets. Every row is
    scored independently on its full text, including duplicates and rows with a null id. Null and
    empty texts get the model's minimum score.
    """
    prediction = _make_toxicity_udf(docs.sparkSession, model)(text_or_empty())
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(
        _make_toxicity_udf(docs.sparkSession, model)(text_or_empty())["score"]
        < threshold
    )


def _make_toxicity_udf(
    spark: SparkSession, model: ToxicityModel
) -> Callable[[Column], Column]:
    return make_text_udf(spark, model.judge, _RESULT_SCHEMA)


def _select_features(examples: DataFrame) -> FeatureVocabulary:
    """Select the features overrepresented in toxic documents, using a likelihood-ratio test."""
    counts = map_chunks(
        examples,
        _count_features,
        "cue long, toxic long, clean long",
        portion_bytes=1 << 21,
    )
    counts = counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    counts = materialize(counts, "cue-counts")
    n_toxic, n_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not n_toxic or not n_clean:
        return FeatureVocabulary(np.empty(0, np.uint64))
    toxic_rate = n_toxic / (n_toxic + n_clean)
    doc_freq = col("toxic") + col("clean")
    g_statistic = 2 * sum(
        col(label) * log(greatest(col(label), lit(1)) / (doc_freq * expected_rate))
        for label, expected_rate in (("toxic", toxic_rate), ("clean", 1 - toxic_rate))
    )
    selected = counts.filter(
        (col("toxic") > doc_freq * toxic_rate) & (g_statistic >= _MIN_LIKELIHOOD_RATIO)
    )
    return FeatureVocabulary(
        np.sort(selected.select("cue").toArrow()["cue"].to_numpy().view(np.uint64))
    )


def _iter_candidate_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every word and stem, chunk by chunk."""
    for text_indices, chunks in iter_text_chunks(texts):
        words = Words.plain(chunks)
        hashes = np.concatenate([words.hashes(n) for n in _STEM_BYTES])
        yield np.tile(
            np.repeat(text_indices, np.diff(words.bounds)), len(_STEM_BYTES)
        ), hashes


def _count_features(examples: pa.RecordBatch) -> dict:
    """Count the toxic and clean examples that contain each candidate feature."""

    def deduplicate(
        example_idx: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        encoded = pa.array(hashes).dictionary_encode()
        features = encoded.dictionary.to_numpy()
        pairs = np.sort(example_idx * len(features) + encoded.indices.to_numpy())
        return (
            *np.divmod(pairs[run_offsets(pairs)[:-1]], max(len(features), 1)),
            features,
        )

    chunks = _iter_candidate_features(examples["text"])
    example_idx, feature_idx, features = deduplicate(*next(chunks))
    for chunk_example_idx, hashes in chunks:
        example_idx, feature_idx, features = deduplicate(
            np.append(example_idx, chunk_example_idx),
            np.append(features[feature_idx], hashes),
        )
    is_toxic = examples["label"].to_numpy()[example_idx] == 1
    return {
        "cue": features.view(np.int64),
        "toxic": np.bincount(feature_idx[is_toxic], minlength=len(features)),
        "clean": np.bincount(feature_idx[~is_toxic], minlength=len(features)),
    }


def _to_feature_bags(cues: FeatureVocabulary, examples: pa.RecordBatch) -> dict:
    sentences, sentence_offsets = split_sentences(examples["text"])
    sentence_idx, feature_idx = cues.find(sentences)
    bag_offsets = np.searchsorted(sentence_idx, sentence_offsets).astype(np.int32)
    return {
        "doc_id": examples["doc_id"],
        "text_hash": examples["text_hash"],
        "label": examples["label"],
        "sentences": pa.ListArray.from_arrays(
            bag_offsets, sentence_idx.astype(np.int32)
        ),
        "cues": pa.ListArray.from_arrays(bag_offsets, feature_idx.astype(np.int32)),
    }


def _compute_distributed_gradient(
    bags: DataFrame, parameters: np.ndarray
) -> np.ndarray:
    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        gradient = sum(
            (FeatureBags(batch).gradient(parameters) for batch in batches),
            0 * parameters,
        )
        yield {"parameter": np.flatnonzero(gradient), "slope": gradient[gradient != 0]}

    partial_gradients = map_batches(bags, sum_gradients, "parameter long, slope double")
    totals = partial_gradients.groupBy("parameter").sum("slope").toArrow()
    return np.bincount(
        *[column.to_numpy() for column in totals.columns], len(parameters)
    )


def _maximize_likelihood(
    of_examples: Callable[[np.ndarray], np.ndarray],
    n_cues: int,
    sparsity: float = 0.15,
    n_steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with projected Adam, given the gradient function ``of_examples``.

    An L1 penalty drives the weights of uninformative features to zero.
    """
    parameters = np.append(np.ones(n_cues), -5.0)
    first_moment, second_moment = np.zeros((2, n_cues + 1))
    for step in range(1, n_steps + 1):
        # A prior of one clean pseudo-document keeps the bias finite for any labels.
        prior_grad = -np.expm1(-np.logaddexp(0, parameters[-1]))
        gradient = of_examples(parameters) + np.append(
            np.full(n_cues, sparsity), prior_grad
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - step / (n_steps + 1))
        parameters = parameters - learning_rate * first_moment / (
            np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])
