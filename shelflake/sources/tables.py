"""Reading and writing lake tables."""

import math
from collections.abc import Collection
from datetime import date
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from shelflake.operators.periods import filter_partitions
from shelflake.sources import files, settled

MAX_BATCH_BYTES = 256 << 30

_SPLIT_BYTES = 128 << 20
_FILE_LISTING = (
    "path string, name string, written timestamp, length long, business_date date"
)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def table_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    missing_ok: bool = False,
    format: str = "parquet",
    with_files: bool = False,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Read a snapshot of a table's committed data, with columns in ``schema`` order.

    With ``missing_ok``, a missing table is read as empty. An existing but unreadable table always
    raises an error. ``with_files`` adds the ``_metadata`` column. Pass an earlier result of
    :func:`list_landed_files` as ``landed`` to exclude files that have landed since.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [*schema.names, *["_metadata"] * with_files]

    def load(locations: list[str], **options: str) -> DataFrame:
        return spark.read.load(locations, format, schema, **options).select(*columns)

    folders = settled.list_current_folders(spark, path)
    base_path = settled.data_folder(path)
    dfs = []
    if folders:
        dfs.append(
            load([f"{base_path}/{folder}" for folder in folders], basePath=base_path)
        )
    if folders or landed is not None:
        active_files = _filter_landed_files(
            spark, path, folders, landed, superseded=False
        )
        if locations := [
            unquote(row.path) for row in active_files.select("path").collect()
        ]:
            dfs.append(load(locations, basePath=path))
    elif not missing_ok or files.exists(spark, path):
        dfs.append(load([path]))
    if not dfs:
        null_metadata = lit(None).cast(
            "struct<file_path: string, file_modification_time: timestamp>"
        )
        return (
            create_empty_df(spark, schema)
            .withColumn("_metadata", null_metadata)
            .select(*columns)
        )
    return reduce(DataFrame.unionByName, dfs)


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    format: str = "parquet",
) -> DataFrame:
    """Stream a table's existing files and then new ones, in size-limited micro-batches."""
    if files.is_file(spark, path):
        # The file source requires a folder or glob, so use a glob that matches only this file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    # With the default maxFileAge, Spark would skip files that arrive a week after being written.
    reader = (
        spark.readStream.format(format).schema(schema).option("maxFileAge", "36500d")
    )
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        .load(path)
        .select(*schema.names)
    )


def read_stream_with_history(
    spark: SparkSession, path: str, schema: StructType, format: str = "parquet"
) -> DataFrame:
    """Like :func:`read_table_stream`, but include rows migrated from another table."""
    landing_df = read_table_stream(spark, path, schema, format=format)
    base_path = settled.data_folder(path)
    initial_glob = f"{base_path}/*/version={settled.INITIAL_VERSION}"
    if not files.glob_paths(spark, initial_glob):
        return landing_df
    reader = spark.readStream.option("basePath", base_path).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return (
        reader.load(initial_glob, format, schema)
        .select(*schema.names)
        .unionByName(landing_df)
    )


def repartition_if_few_splits(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition by ``key`` if ``path`` has fewer input splits than there are cores.

    This parallelizes expensive parsing, with less than one split of data per task. Larger tables
    already use all cores and are not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    split_counts = (
        math.ceil(size / _SPLIT_BYTES)
        for size in files.iter_file_sizes(rows.sparkSession, path)
    )
    has_enough_splits = any(total >= num_cores for total in accumulate(split_counts))
    return rows if has_enough_splits else rows.repartition(num_cores, key)


def list_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """List the committed data files under ``path`` with sizes and dates, without opening them."""
    if not files.exists(spark, path):
        return create_empty_df(spark, StructType.fromDDL(_FILE_LISTING))
    return _list_files(spark, [path])


def list_partition_files(
    spark: SparkSession, path: str, days: Collection[date | None]
) -> DataFrame:
    """List a batch table's files for ``days``, without listing any other partition."""
    folders = [partition_folder(path, "business_date", day) for day in days]
    if existing_folders := [
        folder for folder in folders if files.exists(spark, folder)
    ]:
        return _list_files(spark, existing_folders, basePath=path)
    return create_empty_df(spark, StructType.fromDDL(_FILE_LISTING))


def list_table_files(
    spark: SparkSession, path: str, landed: DataFrame | None = None
) -> DataFrame:
    """List the files that :func:`table_scan` reads."""
    folders = settled.list_current_folders(spark, path)
    base_path = settled.data_folder(path)
    listing = _filter_landed_files(spark, path, folders, landed, superseded=False)
    if not folders:
        return listing
    return listing.unionByName(
        _list_files(spark, [f"{base_path}/{f}" for f in folders], basePath=base_path)
    )


def list_superseded_files(spark: SparkSession, path: str) -> DataFrame:
    """List files that new queries no longer read. They can expire once all streams read them."""
    base_path = settled.data_folder(path)
    listing = _filter_landed_files(
        spark, path, settled.list_current_folders(spark, path), None, superseded=True
    )
    old_folders = [
        f"{base_path}/{partition}/version={version}"
        for partition, versions in settled.list_versions(spark, path).items()
        for version in versions[:-1]
    ]
    return (
        listing.unionByName(_list_files(spark, old_folders, basePath=base_path))
        if old_folders
        else listing
    )


def compute_file_fingerprints(
    spark: SparkSession, *paths: str
) -> dict[date | None, int]:
    """Return a hash of the tables' file paths per business date, for change detection."""
    listing = reduce(
        DataFrame.unionByName, [list_table_files(spark, path) for path in paths]
    )
    return dict(
        listing.groupBy("business_date").agg(bit_xor(xxhash64("path"))).collect()
    )


def append_rows(
    rows: DataFrame,
    path: str,
    partition_by: str,
    rebalance: bool = True,
    format: str = "parquet",
) -> None:
    """Append to a partitioned table. Rows already clustered by partition need no rebalancing."""
    _build_writer(rows, path, partition_by, rebalance).save(path, format, "append")


def overwrite_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    rebalance: bool = True,
    format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite an entire table. Not atomic: existing data is deleted before the write."""
    writer = _build_writer(rows, path, partition_by, rebalance)
    writer.save(path, format, "overwrite", partitionOverwriteMode="static", **options)


def publish_table(
    rows: DataFrame, path: str, format: str = "parquet", **options: str
) -> None:
    """Like :func:`overwrite_table`, but keep the existing data readable if the write fails.

    Spark replaces partitions only once they are fully written, so the table is stored as a single
    partition. A table that does not have this layout yet falls back to a regular overwrite.
    """
    spark = rows.sparkSession
    edition_df = rows.withColumn("edition", lit("current"))
    if all(
        name.startswith(("edition=", "_", ".")) for name in files.children(spark, path)
    ):
        replace_partitions(
            edition_df, path, "edition", ["current"], False, format, **options
        )
    else:
        overwrite_table(edition_df, path, "edition", False, format, **options)


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: str,
    covering: Collection[date | str | None] = (),
    rebalance: bool = True,
    format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite the partitions present in ``rows``, leaving the others unchanged.

    Dynamic partition overwrite skips partitions with no new rows. Any such partition listed in
    ``covering`` is truncated so that no stale rows remain.
    """
    spark = rows.sparkSession
    folders = [partition_folder(path, partition_by, day) for day in covering]
    old_files = {
        folder: next(files.children(spark, folder), None) for folder in folders
    }
    writer = _build_writer(rows, path, partition_by, rebalance)
    writer.save(path, format, "overwrite", partitionOverwriteMode="dynamic", **options)
    for folder, name in old_files.items():
        if name and files.exists(spark, f"{folder}/{name}"):
            overwrite_table(
                rows.drop(partition_by).limit(0), folder, format=format, **options
            )


def replace_streamed_partitions(
    rows: DataFrame,
    path: str,
    days: Collection[date | None],
    landed: DataFrame,
    format: str = "parquet",
    version: int | None = None,
    rebalance: bool = True,
) -> None:
    """Replace a streaming table's data for ``days``, as of the ``landed`` file listing."""
    output_df = rows.hint("rebalance", "business_date") if rebalance else rows
    replaced_files = filter_partitions(landed, "business_date", days).repartition(
        "business_date"
    )
    settled.commit_partition_versions(
        output_df, path, days, replaced_files, format, version
    )


def get_affected_partitions(rows: DataFrame, partition_by: str) -> list:
    """Return the distinct values of the partition column in ``rows``."""
    return [row[0] for row in rows.select(partition_by).distinct().collect()]


def partition_folder(path: str, partition_by: str, day: date | str | None) -> str:
    """Return the path of the partition for ``day``."""
    return f"{path}/{partition_by}={day or settled.NULL_PARTITION}"


def is_streaming_table(spark: SparkSession, path: str) -> bool:
    """Return whether the table is a streaming sink, which requires versioned partition rewrites."""
    marker_paths = (f"{path}/_spark_metadata", settled.data_folder(path))
    return any(files.exists(spark, marker_path) for marker_path in marker_paths)


def _list_files(spark: SparkSession, locations: list[str], **options: str) -> DataFrame:
    files_df = spark.read.load(locations, "binaryFile", **options)
    business_date = (
        col("business_date") if "business_date" in files_df.columns else lit(None)
    )
    listing = files_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_name").alias("name"),
        col("_metadata.file_modification_time").alias("written"),
        "length",
        business_date.cast("date").alias("business_date"),
    )
    return listing.coalesce(spark.sparkContext.defaultParallelism)


def _filter_landed_files(
    spark: SparkSession,
    path: str,
    folders: list[str],
    landed: DataFrame | None,
    superseded: bool,
) -> DataFrame:
    """Return the landed files replaced by ``folders`` if ``superseded``, otherwise the rest."""
    landed = list_landed_files(spark, path) if landed is None else landed
    if not folders:
        return landed.limit(0) if superseded else landed
    join_key = struct("name", "business_date")
    replaced_files = settled.read_replaced_files(spark, path, folders).select(
        join_key.alias("replaced")
    )
    return landed.join(
        replaced_files, join_key == col("replaced"), "semi" if superseded else "anti"
    )


def _build_writer(
    rows: DataFrame, path: str, partition_by: str | None, rebalance: bool = True
) -> DataFrameWriter:
    """Build a batch writer, rejecting streaming tables.

    Rebalancing writes a small partition as one file and splits a large one across tasks.
    """
    if is_streaming_table(rows.sparkSession, path):
        raise ValueError(f"{path} is written by a stream. Settle its dates instead.")
    if partition_by is None:
        return rows.write
    output_df = rows.hint("rebalance", partition_by) if rebalance else rows
    return output_df.write.partitionBy(partition_by)
