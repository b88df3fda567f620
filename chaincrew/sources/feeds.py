"""Readers for the raw feeds, each a Parquet file or directory named ``<feed>.parquet``."""

import hashlib
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from chaincrew.operators.columns import columns_containing, nan_to_null
from chaincrew.operators.sizing import task_limit
from chaincrew.sources import files
from chaincrew.sources.schemas import FEEDS, to_ddl, get_season_column

# The ID includes size and modification time, so a rewritten file counts as a new file.
_FILE_ID = """xxhash64(
    _metadata.file_path, _metadata.file_size, _metadata.file_modification_time
) AS file"""
FEED_FINGERPRINT = "concat(count(*), '/', bit_xor(file))"


class FeedError(ValueError):
    """Raised when a feed is missing or one of its files does not match the declared schema."""


def get_feed_path(data_dir: str, feed: str) -> str:
    """Return the path of a feed within the data directory."""
    return f"{str(data_dir).rstrip('/')}/{feed}.parquet"


def read_feed(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    seasons: Iterable[int] | None = None,
    extra_columns: bool = False,
) -> DataFrame:
    """Read a feed with its declared schema, optionally filtered to the given seasons.

    With ``extra_columns``, undeclared columns in the files are appended after the declared ones.
    """
    path = get_feed_path(data_dir, feed)
    schema = dict(FEEDS[feed])
    if extra_columns:
        for name, dtype in spark.read.option("mergeSchema", True).parquet(path).dtypes:
            schema.setdefault(name, dtype)
    # Select to restore the declared column order, since Spark puts partition columns last.
    df = (
        spark.read.schema(to_ddl(schema))
        .parquet(path)
        .select(*[f"`{name}`" for name in schema])
    )
    return filter_seasons(df, seasons, get_season_column(feed))


def has_feed(spark: SparkSession, data_dir: str, feed: str) -> bool:
    """Return whether the feed exists in the data directory."""
    return files.exists(spark, get_feed_path(data_dir, feed))


def read_optional_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read and deduplicate an optional feed, or return an empty DataFrame if it is missing."""
    if has_feed(spark, data_dir, feed):
        return read_feed(spark, data_dir, feed).distinct()
    null_columns = [
        f"cast(NULL AS {dtype}) AS {name}" for name, dtype in FEEDS[feed].items()
    ]
    return spark.range(0).selectExpr(*null_columns)


def stream_feed(
    spark: SparkSession, data_dir: str, feed: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a feed in micro-batches of whole files, totaling about ``batch_bytes`` if given."""
    path = get_feed_path(data_dir, feed)
    if not files.is_directory(spark, path):
        # The file source requires a directory or glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(to_ddl(FEEDS[feed])).option("maxFileAge", "36500d")
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path).select(*FEEDS[feed])


def filter_seasons(
    df: DataFrame, seasons: Iterable[int] | None, column: str = "season"
) -> DataFrame:
    """Filter to the given seasons, or keep all rows if ``seasons`` is None."""
    return df if seasons is None else df.filter(col(column).isin(list(seasons)))


def clean_plays(plays: DataFrame) -> DataFrame:
    """Replace NaN with null and copy ``year`` to ``season``, as all play transformations expect."""
    return nan_to_null(plays).selectExpr("*", "year AS season")


def load_plays(
    spark: SparkSession, data_dir: str, seasons: Iterable[int] | None = None
) -> DataFrame:
    """Read and clean the plays feed without removing duplicates."""
    return clean_plays(read_feed(spark, data_dir, "plays", seasons))


def deduplicate_plays(plays: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per play with ``game_id``, ``play_seq`` and the given columns.

    Duplicates are exact copies, so a distinct over the required columns removes them. It runs as a
    hash aggregation, which drops any number of duplicates before the shuffle.
    """
    return plays.select("game_id", "play_seq", *columns).distinct()


def games_within_task_limit(plays: DataFrame) -> bool:
    """Return whether the ``play_seq`` range guarantees that every game fits in a single task.

    Parquet statistics answer this without scanning the rows.
    """
    return plays.filter(
        f"play_seq < 0 OR play_seq > {task_limit(plays.sparkSession)}"
    ).isEmpty()


def load_usage(
    spark: SparkSession, data_dir: str, seasons: Iterable[int] | None = None
) -> DataFrame:
    """Load season, team and every column with ``usage`` in its name, including undeclared ones."""
    usage = read_feed(spark, data_dir, "returning_usage", seasons, extra_columns=True)
    return nan_to_null(
        usage.select("season", "team", *columns_containing(usage, "usage"))
    )


def load_talent(
    spark: SparkSession,
    data_dir: str,
    seasons: Iterable[int] | None = None,
    extra_columns: bool = False,
) -> DataFrame:
    """Load talent deduplicated by season and team, optionally with undeclared columns."""
    talent = read_feed(spark, data_dir, "team_talent", seasons, extra_columns)
    renamed = nan_to_null(talent.drop("season", "team")).withColumnsRenamed(
        {"year": "season", "school": "team"}
    )
    return renamed.dropDuplicates(["season", "team"])


def list_files(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """List the files a scan would currently read, as ``feed``, ``path``, ``n_bytes``, ``file``.

    Only file metadata is read. The listing is a snapshot and excludes files that arrive later.
    """
    return (
        spark.read.load(get_feed_path(data_dir, feed), "binaryFile")
        .selectExpr(f"'{feed}' AS feed", "path", "length AS n_bytes", _FILE_ID)
        .coalesce(4 * spark.sparkContext.defaultParallelism)
    )


def relative_file_name() -> Column:
    """Return a ``file_name`` column with a listed file's path relative to the data directory."""
    root_expr = "concat(feed, '.parquet')"
    return expr(
        f"concat({root_expr}, substring_index(path, concat('/', {root_expr}), -1)) AS file_name"
    )


def read_files(
    spark: SparkSession, data_dir: str, feed: str, paths: Iterable[str]
) -> DataFrame:
    """Read the given files with the feed's declared schema, adding each row's ``file`` ID."""
    reader = spark.read.schema(to_ddl(FEEDS[feed]))
    base_path = get_feed_path(data_dir, feed)
    if files.is_directory(spark, base_path):
        reader = reader.option("basePath", base_path)
    df = reader.parquet(*map(files.literal, paths))
    return df.selectExpr(*[f"`{name}`" for name in FEEDS[feed]], _FILE_ID)


def get_feed_fingerprints(
    spark: SparkSession, data_dir: str, feeds: Collection[str]
) -> dict[str, str]:
    """Return a fingerprint per feed that changes when a file is added, removed or rewritten."""
    listing = reduce(
        DataFrame.union, [list_files(spark, data_dir, feed) for feed in feeds]
    )
    fingerprints = listing.groupBy("feed").agg(expr(FEED_FINGERPRINT)).collect()
    return dict.fromkeys(feeds, "") | dict(fingerprints)


def compute_fingerprint(*values) -> str:
    """Return the SHA-256 hex digest of the values' ``repr``."""
    return hashlib.sha256(repr(values).encode()).hexdigest()


def fingerprint(
    spark: SparkSession, data_dir: str, feeds: Collection[str], *parameters
) -> str:
    """Return a combined fingerprint that changes when any feed or parameter changes."""
    return compute_fingerprint(
        *get_feed_fingerprints(spark, data_dir, feeds).values(), *parameters
    )
