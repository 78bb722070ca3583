"""Small test tables written as Parquet files (read back by Spark like real inputs)."""

from __future__ import annotations

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rewardledger import schemas

_ARROW = {
    "bigint": pa.int64(), "long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
    "decimal(38,0)": pa.decimal128(38, 0), "timestamp_ntz": pa.timestamp("us"),
}


def _arrow_type(spark_type) -> pa.DataType:
    return _ARROW[spark_type.simpleString()]


def table(spark: SparkSession, rows: list[tuple], ddl: str | None = None, name: str | None = None) -> DataFrame:
    """A DataFrame over a fresh Parquet file holding ``rows`` (schema from DDL or a table name)."""
    struct = schemas.TABLES[name] if name else spark.createDataFrame([], ddl).schema
    fields = [pa.field(f.name, _arrow_type(f.dataType)) for f in struct.fields]
    cols = list(zip(*rows)) if rows else [[] for _ in fields]
    arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, fields)]
    folder = tempfile.mkdtemp(prefix="rewardledger-test-")
    pq.write_table(pa.Table.from_arrays(arrays, schema=pa.schema(fields)), f"{folder}/part-0.parquet")
    return spark.read.schema(struct).parquet(folder)


def table_dir(tables: dict[str, list[tuple]]) -> str:
    """A folder of ``<name>.parquet`` files in the input layout, for jobs that take a folder."""
    folder = tempfile.mkdtemp(prefix="rewardledger-tables-")
    for name, rows in tables.items():
        struct = schemas.TABLES[name]
        fields = [pa.field(f.name, _arrow_type(f.dataType)) for f in struct.fields]
        cols = list(zip(*rows)) if rows else [[] for _ in fields]
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, fields)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=pa.schema(fields)), f"{folder}/{name}.parquet")
    return folder
