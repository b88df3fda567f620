"""Reader that loads downloaded rating pages into the ``rating_pages`` feed schema."""

from pyspark.sql import DataFrame, SparkSession

from chaincrew.functions.expressions import named

# File names consist of the season, the page kind and an optional suffix, e.g. 2022-gr-east.html.
_PAGE_NAME_PATTERN = r"\A([0-9]{4})-([a-z]+)"


def read_page_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read UTF-8 ``.html`` files that match the page name pattern, one row per file.

    ``page_id`` is a hash of the file path.
    """
    pages = spark.read.text(
        directory, wholetext=True, pathGlobFilter="*.html", recursiveFileLookup=True
    )
    return pages.filter(f"_metadata.file_name RLIKE r'{_PAGE_NAME_PATTERN}'").select(
        *named(
            page_id="xxhash64(_metadata.file_path)",
            season=f"try_cast(regexp_extract(_metadata.file_name, r'{_PAGE_NAME_PATTERN}', 1) AS int)",
            kind=f"regexp_extract(_metadata.file_name, r'{_PAGE_NAME_PATTERN}', 2)",
            html="value",
        )
    )
