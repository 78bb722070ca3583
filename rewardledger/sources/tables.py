"""Declared-schema access to the input tables stored as ``<root>/<name>.parquet``.

The file's own schema is checked against the declared one first: a missing required column
raises, and extra columns are ignored. Reading with the declared schema keeps column pruning and
filter pushdown intact, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardledger import schemas


class MissingColumnError(ValueError):
    """A source lacks a column the job needs."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_columns(df: DataFrame, name: str, required=None) -> DataFrame:
    required = schemas.REQUIRED.get(name, ()) if required is None else required
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"table {name!r} lacks required columns {missing}")
    return df


# Columns found in each table file, keyed by (path, modification time): inferring a Parquet schema
# runs a Spark job, and a snapshot is read by many jobs.
_COLUMNS_SEEN: dict[tuple[str, int], tuple[str, ...]] = {}


def _modification_time(spark: SparkSession, path: str) -> int:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return int(p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).getModificationTime())


def file_columns(spark: SparkSession, path: str) -> tuple[str, ...]:
    key = (path, _modification_time(spark, path))
    if key not in _COLUMNS_SEEN:
        _COLUMNS_SEEN[key] = tuple(spark.read.parquet(path).columns)
    return _COLUMNS_SEEN[key]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema after checking the required columns exist."""
    path = table_path(root, name)
    declared: T.StructType = schemas.TABLES[name]
    present = set(file_columns(spark, path))
    missing = [c for c in schemas.REQUIRED.get(name, ()) if c not in present]
    if missing:
        raise MissingColumnError(f"table {name!r} lacks required columns {missing}")
    fields = [f for f in declared.fields if f.name in present]
    df = spark.read.schema(T.StructType(fields)).parquet(path)
    # Optional columns absent from the file become typed NULLs so downstream code sees one shape.
    absent = [f for f in declared.fields if f.name not in present]
    if not absent:
        return df
    return df.select(*[F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in declared.fields])


@dataclass(frozen=True)
class ActivityTables:
    """The seven activity tables the allocation reads."""

    users: DataFrame
    follows: DataFrame
    playlists: DataFrame
    saves: DataFrame
    tracks: DataFrame
    plays: DataFrame
    reposts: DataFrame

    def replace(self, **changes) -> "ActivityTables":
        values = {k: getattr(self, k) for k in schemas.ACTIVITY_TABLES}
        values.update(changes)
        return ActivityTables(**values)


def load_activity(spark: SparkSession, root: str) -> ActivityTables:
    return ActivityTables(**{name: read_table(spark, root, name) for name in schemas.ACTIVITY_TABLES})


@dataclass(frozen=True)
class ClaimTables:
    """The claim side: campaign settings, published entitlement lists, raw transactions."""

    campaigns: DataFrame
    entitlements: DataFrame
    claim_txs: DataFrame


def load_claims(spark: SparkSession, root: str) -> ClaimTables:
    return ClaimTables(read_table(spark, root, "campaigns"), read_table(spark, root, "entitlements"),
                       read_table(spark, root, "claim_txs"))
