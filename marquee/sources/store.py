"""Stored collections: named tables under a store root, Parquet unless another format is asked for.

A collection is either a plain table that is appended to (in any Spark format, with its options) or, for keyed tables that
are merged, a series of immutable versions with a small version log; readers take the latest
version, so a merge that fails halfway leaves the previous version in place.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def collection_path(root: str, name: str) -> str:
    """Folder of collection ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}"


def ensure(spark: SparkSession, root: str, name: str, schema: T.StructType, fmt: str = "parquet", **options: str) -> str:
    """Create collection ``name`` empty with ``schema`` unless it exists; an existing one is untouched."""
    path = collection_path(root, name)
    spark.createDataFrame([], schema).write.format(fmt).options(**options).mode("ignore").save(path)
    return path


def write(df: DataFrame, root: str, name: str, mode: str, fmt: str = "parquet", **options: str) -> str:
    """Write with mode 'append' or 'overwrite'."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"write mode must be append or overwrite, got {mode!r}")
    path = collection_path(root, name)
    df.write.format(fmt).options(**options).mode(mode).save(path)
    return path


def append(df: DataFrame, root: str, name: str, fmt: str = "parquet", **options: str) -> str:
    """Append rows to collection ``name`` (created on first use); no ids, no deduplication."""
    return write(df, root, name, "append", fmt, **options)


def overwrite(df: DataFrame, root: str, name: str, fmt: str = "parquet", **options: str) -> str:
    """Replace collection ``name`` with ``df``."""
    return write(df, root, name, "overwrite", fmt, **options)


def read(spark: SparkSession, root: str, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Every row of collection ``name`` (no paging limit)."""
    return spark.read.format(fmt).options(**options).load(collection_path(root, name))


def is_complete(spark: SparkSession, root: str, name: str) -> bool:
    """Whether collection ``name`` exists and its last overwrite was finished, by the marker that Spark leaves."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{collection_path(root, name)}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


# ---- versioned collections ------------------------------------------------------------------

_LOG = "_versions"


class ConflictError(RuntimeError):
    """Another writer has committed the same version of a collection."""


def _log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """(version, folder) of every committed version; an empty log is created first if there is none."""
    path = f"{collection_path(root, name)}/{_LOG}"
    spark.createDataFrame([], "value string").write.mode("ignore").text(path)
    return spark.read.text(path).select(F.split("value", " ")[0].cast("int").alias("version"), F.split("value", " ")[1].alias("folder"))


def _record(spark: SparkSession, root: str, name: str, version: int, folder: str) -> None:
    """Add a version to the log, or fail if another writer has already added that version.

    The entry is written aside and then renamed to the version's own file name, which file systems refuse
    when the name is taken.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    aside = hadoop.fs.Path(f"{collection_path(root, name)}/{_LOG}/.{folder}")
    entry = hadoop.fs.Path(f"{collection_path(root, name)}/{_LOG}/v{version:08d}")
    files = aside.getFileSystem(conf)
    out = files.create(aside, False)
    out.write(bytearray(f"{version} {folder}\n".encode()))
    out.close()
    keep_existing = spark.sparkContext._gateway.new_array(getattr(hadoop.fs, "Options$Rename"), 0)
    try:
        hadoop.fs.FileContext.getFileContext(files.getUri(), conf).rename(aside, entry, keep_existing)
    except Py4JJavaError as error:
        if not files.exists(entry):
            raise
        files.delete(aside, False)
        raise ConflictError(f"another writer has committed version {version} of {name}; merge again") from error


def latest_version(spark: SparkSession, root: str, name: str) -> tuple[int, str] | None:
    """(number, folder) of the newest committed version, or None for a new collection."""
    row = _log(spark, root, name).agg(F.max(F.struct("version", "folder")).alias("v")).first()["v"]
    return (row["version"], row["folder"]) if row is not None else None


def read_latest(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Rows of the newest version; an empty frame of ``schema`` (or None) for a new collection."""
    return _read_version(spark, root, name, latest_version(spark, root, name), schema)


def _read_version(spark: SparkSession, root: str, name: str, version: tuple[int, str] | None,
                  schema: T.StructType | None = None) -> DataFrame | None:
    if version is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.parquet(f"{collection_path(root, name)}/{version[1]}")


def commit_version(df: DataFrame, root: str, name: str, after: int | None = None) -> str:
    """Write ``df`` into a new, uniquely named folder, then record it as the version following ``after``.

    ``after`` is the number of the version that ``df`` builds on (0 for none); by default the newest one.
    Nothing existing is overwritten: a writer that dies before the log entry leaves an unreferenced folder, and
    readers keep seeing the previous version. If another writer has committed since, this fails with
    ``ConflictError`` and changes nothing for readers.
    """
    spark = df.sparkSession
    if after is None:
        latest = latest_version(spark, root, name)
        after = latest[0] if latest else 0
    folder = f"v{after + 1:08d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(f"{collection_path(root, name)}/{folder}")
    _record(spark, root, name, after + 1, folder)
    return folder


def merge_versioned(source: DataFrame, root: str, name: str, combine) -> DataFrame:
    """Merge ``source`` into a versioned collection and commit the result as a new version.

    ``combine(current, source)`` returns the merged rows; ``current`` is the newest version (an
    empty frame of the source's schema for a new collection). The returned frame reads the new
    version, so callers see exactly what was committed. Of merges that start from the same version, one
    is committed and the others fail (see ``commit_version``).
    """
    spark = source.sparkSession
    latest = latest_version(spark, root, name)
    current = _read_version(spark, root, name, latest, source.schema).select(*source.columns)
    folder = commit_version(combine(current, source), root, name, latest[0] if latest else 0)
    return spark.read.parquet(f"{collection_path(root, name)}/{folder}")
