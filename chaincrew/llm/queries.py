"""Queries that run the operators on a data directory's corpus tables with production settings.

Large outputs, such as texts and token ids, are reported as sizes and checksums.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, struct

from chaincrew.llm import quality, toxicity
from chaincrew.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from chaincrew.llm.centroids import (
    assign_points,
    describe_clusters,
    fit_centroids,
    prepare_points,
)
from chaincrew.llm.corpus import held_out, read_table, select_texts
from chaincrew.llm.exact_dedup import group_exact_duplicates
from chaincrew.llm.hard_negatives import labelled_vectors, mine_hard_negatives
from chaincrew.llm.language_model import (
    encode_corpus,
    score_documents,
    train_language_model,
)
from chaincrew.llm.near_dedup import group_near_duplicates
from chaincrew.llm.packing import pack_documents
from chaincrew.llm.quality import QualityModel, fit_quality, score_quality, parse_site
from chaincrew.llm.sharding import shuffle_into_shards
from chaincrew.llm.token_files import read_token_files, write_token_files
from chaincrew.llm.tokenizing import JsonTokenizer, read_vocabulary
from chaincrew.llm.top_k import quantize, top_k_search
from chaincrew.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from chaincrew.llm.unigrams import count_words, unigram_scores
from chaincrew.llm.url_filter import ALLOW, BLOCK, RuleIndex, classify_urls
from chaincrew.sources.workspace import materialize, resolve_output_dir

# Hold out one of three folds when training classifiers, and one of five for language models.
LABEL_FOLDS, TEXT_FOLDS = 3, 5

# URL filter rules for the pages table, as (host, path prefix, verdict).
SITE_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``label_col`` from the ``labels`` table as ``label``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(LABEL_FOLDS))
    return labels.select("doc_id", col(label_col).alias("label"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    return fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    return fit_quality(docs, read_training_labels(spark, data_dir, "quality"))


def document_site() -> tuple[Column, Column]:
    """Return the host and path of ``source`` if it is a URL, otherwise ``source`` and ``lang``."""
    return parse_site("source", "lang")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the segments with their token ids."""
    tokenizer_json = read_vocabulary(
        docs.sparkSession, "word_bpe_49k.json", tokenizer_dir
    )
    return pack_documents(docs, JsonTokenizer(tokenizer_json), end_id=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and report the flagged sentences."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return _with_predictions(scored, toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality based on its text and source site."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(spark, data_dir), *document_site())
    return _with_predictions(scored, quality.THRESHOLD)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group, in which the lowest id is canonical."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the attention model and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(TEXT_FOLDS)
    tokenizer = JsonTokenizer(
        read_vocabulary(spark, "word_bpe_49k.json", tokenizer_dir)
    )
    encoded = encode_corpus(docs, tokenizer, end_id=tokenizer.n_ids - 1)
    model = train_language_model(encoded.filter(~is_held_out), tokenizer.n_ids)
    baseline = unigram_scores(docs, count_words(docs.filter(~is_held_out)))
    # A struct key makes the join null-safe, so rows with a null id still match.
    join_key = struct("doc_id", "text_hash").alias("key")
    scores = score_documents(encoded, model).select(join_key, "score", "n_subwords")
    joined = baseline.select("*", join_key).join(scores.dropDuplicates(["key"]), "key")
    return joined.select(
        "doc_id",
        is_held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "n_subwords"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as Arrow token files, then read them back and summarize each document."""
    tokenizer = JsonTokenizer(
        read_vocabulary(spark, "byte_bpe_50k.json", tokenizer_dir)
    )
    tokens_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    write_token_files(
        read_table(spark, data_dir, "documents"), tokens_dir, tokenizer, end_id=0
    )
    return read_token_files(spark, tokens_dir).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards balanced by row count."""
    sharded = shuffle_into_shards(
        select_texts(read_table(spark, data_dir, "documents")), n_shards=8
    )
    return sharded.selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 embeddings by inner product for each ``vec_id`` divisible by 100."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    tokenizer = ByteBpe(read_vocabulary(spark, "byte_bpe_50k.tiktoken", tokenizer_dir))
    encoded = encode_texts(read_table(spark, data_dir, "documents"), tokenizer)
    return decode_ids(encoded, tokenizer).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the canonical document among its exact duplicates."""
    groups = group_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return one row per segment."""
    segments = pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = SITE_RULES,
) -> DataFrame:
    """Classify each page's URL by the longest matching rule. Unmatched URLs are allowed."""
    columns = [pa.array([rule[i] for rule in rules], pa.string()) for i in range(3)]
    index = RuleIndex.build(
        spark.createDataFrame(pa.table(columns, ["host", "path", "verdict"]))
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, index).drop("url")


def mine_sampled_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives among all labelled embeddings for each ``vec_id`` divisible by 100."""
    vectors = labelled_vectors(embeddings)
    return mine_hard_negatives(vectors.filter("vec_id % 100 = 0"), vectors)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the 64-dimensional embeddings with k-means, using k=8 and ten iterations."""
    points = prepare_points(read_table(spark, data_dir, "embeddings"), n_components=64)
    centroids = fit_centroids(points, k=8, n_rounds=10, seed=3)
    assignments = materialize(assign_points(points, centroids), "assigned")
    clusters = describe_clusters(assignments, centroids)
    digest_expr = (
        "sha2(array_join(cast(centroid AS array<string>), ','), 256) AS centroid_sha256"
    )
    summary = broadcast(
        clusters.selectExpr("cluster", "cluster_inertia", "inertia", digest_expr)
    )
    return assignments.join(summary, "cluster").select(
        *assignments.columns, *summary.columns[1:]
    )


def _with_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out(LABEL_FOLDS).alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        *scored.drop("doc_id", "score").columns,
    )
