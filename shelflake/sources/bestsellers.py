"""Reader for bestseller lists landed as JSON files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, regexp_replace

from shelflake.operators.catalog import HTTP_OK


def read_bestseller_lists(
    spark: SparkSession, folder: str, list_names: Sequence[str], fetch_date: date
) -> DataFrame:
    """Read a folder's ``<list name>.json`` files into the :data:`schemas.LIST_FETCH` schema.

    ``list_names`` sets the load order: for a book on several lists, the last list takes precedence.
    Other files are ignored, and a list without a file produces no row.
    """
    list_name = regexp_replace("_metadata.file_name", r"\.json\z", "")
    documents_df = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.json"
    ).select(
        array_position(lit(list(list_names)), list_name).alias("fetch_id"),
        lit(fetch_date).alias("fetch_date"),
        list_name.alias("list_name"),
        lit(HTTP_OK).alias("http_status"),
        col("value").alias("body"),
    )
    return documents_df.filter(col("fetch_id") > 0)
