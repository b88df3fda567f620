"""Lossless reading and writing of feeds as JSON Lines or CSV, partitioned by season."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chaincrew.sources.feeds import filter_seasons
from chaincrew.sources.schemas import FEEDS, to_ddl, get_season_column

_COMMON_OPTIONS = {
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
_FORMAT_OPTIONS = {
    "json": _COMMON_OPTIONS,
    "csv": {
        **_COMMON_OPTIONS,
        "header": True,
        "multiLine": True,
        "enforceSchema": False,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# Plays are about 30 times larger as uncompressed JSON than as Parquet. Gzip files are not
# splittable, so cap the number of records per file.
_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 250_000,
    "partitionOverwriteMode": "dynamic",
}


def write_landing_feed(df: DataFrame, feed: str, path: str, text_format: str) -> None:
    """Write a feed as gzipped ``json`` or ``csv``, overwriting only the seasons in ``df``."""
    season_column = get_season_column(feed)
    writer = (
        df.hint("rebalance", season_column)
        .write.partitionBy(season_column)
        .mode("overwrite")
    )
    writer.save(path, text_format, **_WRITE_OPTIONS, **_FORMAT_OPTIONS[text_format])


def read_landing_feed(
    spark: SparkSession,
    feed: str,
    path: str,
    text_format: str,
    seasons: Iterable[int] | None = None,
) -> DataFrame:
    """Read the given season partitions with the feed's schema, failing on malformed records."""
    reader = spark.read.schema(to_ddl(FEEDS[feed])).format(text_format)
    reader = reader.options(**_FORMAT_OPTIONS[text_format], mode="FAILFAST")
    if text_format == "csv":
        # Unquoted empty fields are always null. A unique null sentinel keeps "" as an empty string.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return filter_seasons(
        reader.load(path).select(*FEEDS[feed]), seasons, get_season_column(feed)
    )
