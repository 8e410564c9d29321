"""Published tables that stay readable while they are rewritten.

Each write goes to a folder of its own inside the table's folder. It counts from the
moment its marker file is there, which is a single step; a job that stops earlier leaves
the table as it was, and a frame that is still being read keeps its files. A version
holds the whole table, or only some partitions, which then replace the older ones.

Tables are read with ``read_table``. Nothing is deleted here: folders that
``superseded`` names may be removed when no reader needs them any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import storage

VERSION = "_version"
MARKERS = "_complete"
WHOLE, PART = "whole", "part"


def _complete(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(version, kind) of every complete version, the newest first."""
    names = storage.child_names(spark, f"{path}/{MARKERS}")
    return sorted((tuple(name.split(".")) for name in names if name.endswith((WHOLE, PART))), reverse=True)


def is_published(spark: SparkSession, path: str) -> bool:
    return bool(_complete(spark, path))


def write_version(
    df: DataFrame, path: str, partition_col: str | None = None, whole: bool = True, replaced: Iterable[int] = ()
) -> str:
    """Write ``df`` as the newest version and return its folder.

    Without ``whole``, it replaces the partitions that have rows in ``df`` and those
    named in ``replaced``, which may have none.
    """
    spark = df.sparkSession
    versions = _complete(spark, path)
    number = int(versions[0][0].split("-")[0][1:]) + 1 if versions else 1
    name = f"v{number:08d}-{uuid.uuid4().hex[:12]}"
    folder = f"{path}/{VERSION}={name}"
    writer = df.write.partitionBy(partition_col) if partition_col else df.write
    writer.parquet(folder)
    for value in replaced:
        storage.make_folder(spark, f"{folder}/{partition_col}={value}")
    storage.make_file(spark, f"{path}/{MARKERS}/{name}.{WHOLE if whole else PART}")
    return folder


def locations(spark: SparkSession, path: str) -> dict[str, str]:
    """Partition (``column=value``, empty for a table without any) to the folder that holds it now."""
    found: dict[str, str] = {}
    for name, kind in _complete(spark, path):
        folder = f"{path}/{VERSION}={name}"
        parts = [child for child in storage.child_names(spark, folder) if "=" in child]
        for part in parts:
            found.setdefault(part, f"{folder}/{part}")
        if kind == WHOLE:
            return found if found or parts else {"": folder}
    return found


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The table as it is now. ``schema`` is needed where it may hold no rows at all."""
    folders = list(locations(spark, path).values())
    if not folders and schema is not None:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.option("basePath", path).parquet(*folders).drop(VERSION)


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Complete versions that hold nothing of the table as it is now."""
    current = set(locations(spark, path).values())
    folders = [f"{path}/{VERSION}={name}" for name, _ in _complete(spark, path)]
    return [folder for folder in folders if not any(place == folder or place.startswith(f"{folder}/") for place in current)]


# --- tables of changes ----------------------------------------------------------------------


def add_changes(changed: DataFrame, path: str) -> str:
    """Append rows to a table of changes and return their folder; older rows stay, and readers tell which one holds."""
    return write_version(changed, path, whole=False)


def read_changes(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All rows since the last whole version, with the version they came with in ``_version``."""
    folders = []
    for name, kind in _complete(spark, path):
        folders.append(f"{path}/{VERSION}={name}")
        if kind == WHOLE:
            break
    if not folders:
        empty = spark.createDataFrame([], schema)
        return empty.selectExpr("*", f"'' AS {VERSION}")
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def change_count(spark: SparkSession, path: str) -> int:
    """Versions that a reader of the changes has to open."""
    kinds = [kind for _, kind in _complete(spark, path)]
    return kinds.index(WHOLE) + 1 if WHOLE in kinds else len(kinds)
