"""Versioned partition rewrites for tables written by a streaming query.

Spark tracks a streaming table's files in the file sink's metadata log, so batch jobs cannot modify
them. The sink folder is therefore only a landing area. A compacted or rebuilt ("settled") date
partition is written to ``<table>.settled``, along with a manifest of the landed files it replaces.
Reads combine a partition's latest version with the files that have landed since.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflake.sources import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Version reserved for a table's initial load, which bypasses the landing area.
INITIAL_VERSION = 0

_DONE = "_DONE"


def data_folder(path: str) -> str:
    """Return the folder of settled data, partitioned by ``business_date`` and ``version``."""
    return f"{path.rstrip('/')}.settled/rows"


def list_versions(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Map each date partition's folder name to its committed versions, oldest first."""
    versions = {}
    if files.exists(spark, data_folder(path)):
        for marker in files.glob_paths(spark, f"{data_folder(path)}/*/*/{_DONE}"):
            partition, version, _ = marker.split("/")[-3:]
            versions.setdefault(partition, []).append(
                int(version.removeprefix("version="))
            )
    return {partition: sorted(numbers) for partition, numbers in versions.items()}


def list_current_folders(spark: SparkSession, path: str) -> list[str]:
    """Return each partition's latest version folder, relative to :func:`data_folder`."""
    return [
        f"{partition}/version={numbers[-1]}"
        for partition, numbers in list_versions(spark, path).items()
    ]


def read_replaced_files(
    spark: SparkSession, path: str, folders: list[str]
) -> DataFrame:
    """Read the ``name`` and ``business_date`` of landed files replaced by the given versions."""
    base_path = _replaced_folder(path)
    reader = spark.read.schema("name string, business_date date").option(
        "basePath", base_path
    )
    return reader.parquet(*[f"{base_path}/{folder}" for folder in folders]).drop(
        "version"
    )


def commit_partition_versions(
    rows: DataFrame,
    path: str,
    days: Collection[date | None],
    replaced_files: DataFrame,
    format: str = "parquet",
    version: int | None = None,
) -> None:
    """Commit ``rows`` for ``days``, superseding earlier versions and ``replaced_files``.

    Each partition switches atomically when its marker is written, so an interruption never loses
    or duplicates rows. Earlier versions are retained for queries that are still reading them.
    """
    spark = rows.sparkSession
    if version is None:
        version_folders = files.glob_paths(
            spark, f"{_replaced_folder(path)}/*/version=*"
        )
        version = (
            max(
                (int(folder.rpartition("=")[2]) for folder in version_folders),
                default=INITIAL_VERSION,
            )
            + 1
        )
    outputs = {
        _replaced_folder(path): (
            replaced_files.select("name", "business_date"),
            "parquet",
        ),
        data_folder(path): (rows, format),
    }
    for folder, (df, output_format) in outputs.items():
        writer = df.selectExpr("*", f"{version} AS version").write.format(output_format)
        writer.partitionBy("business_date", "version").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(folder)
        for day in days:
            partition = f"business_date={day or NULL_PARTITION}"
            files.write_note(spark, f"{folder}/{partition}/version={version}/{_DONE}")


def _replaced_folder(path: str) -> str:
    return f"{path.rstrip('/')}.settled/replaced"
