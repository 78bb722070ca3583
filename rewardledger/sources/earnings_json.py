"""Earnings lists as JSON arrays of ``{address, earnings, reasons}`` objects.

Writing: a distributed job cannot produce one file without funnelling every row through one
task, so the array is written as ordered text parts whose concatenation in part-name order is
exactly one JSON array: a ``[`` line, one element per line (every element after the first led by
a comma), and a ``]`` line. Range partitioning on the element position keeps the parts in order.

Reading: an array whose lines hold whole elements (this writer's layout, or all elements on one
line) is read line by line in parallel and numbered in file order; any other layout is read with
the multi-line JSON reader. ``earnings`` is read as text, so both JSON strings and JSON
integers are accepted, and must be a non-negative integer below 10^38.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardledger.operators.indexing import assign_index, with_file_position

ELEMENT_SCHEMA = T.StructType([T.StructField("address", T.StringType()), T.StructField("earnings", T.StringType()),
                               T.StructField("reasons", T.StringType())])
EARNINGS_TEXT = r"^[0-9]{1,38}\z"


def write_earnings_json(df: DataFrame, path: str, position_col: str = "position",
                        partitions: int | None = None) -> None:
    """Write ``address, earnings, reasons`` rows as one JSON array, ordered by ``position_col``
    (a gap-free 0-based position)."""
    element = F.to_json(F.struct(F.col("address"), F.col("earnings"), F.col("reasons")))
    write_json_array(df.select(F.col(position_col).alias("position"), element.alias("element")), path, partitions)


def write_json_array(elements: DataFrame, path: str, partitions: int | None = None, opening: str = "[", closing: str = "]") -> None:
    """Write ``position, element`` rows (element = JSON text) as one JSON array in position order.
    ``opening`` and ``closing`` may put it inside an object."""
    spark = elements.sparkSession
    body = elements.select(F.col("position").cast("bigint").alias("p"),
                           F.concat(F.when(F.col("position") == 0, F.lit("")).otherwise(F.lit(",")),
                                    F.col("element")).alias("value"))
    brackets = spark.createDataFrame([(-1, opening), (2 ** 63 - 1, closing)], "p bigint, value string")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (body.unionByName(brackets).repartitionByRange(n, "p").sortWithinPartitions("p")
     .select("value").write.mode("errorifexists").text(path))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def _validated(df: DataFrame) -> DataFrame:
    ok = F.coalesce(F.col("earnings").rlike(EARNINGS_TEXT), F.lit(False))
    earnings = F.when(ok, F.col("earnings").cast("decimal(38,0)")).otherwise(
        F.raise_error(F.concat(F.lit("earnings is not a non-negative integer below 10^38: "),
                               F.coalesce(F.col("earnings"), F.lit("null")))).cast("decimal(38,0)"))
    return df.select("position", "address", earnings.alias("earnings"), "reasons")


def read_earnings_json(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``position, address, earnings decimal(38,0), reasons`` in array order.

    Lines that hold whole elements, one or many, are read in parallel. If any line doesn't, an element
    spans lines, and every file is read as one document instead.
    """
    body = F.regexp_replace(F.regexp_replace(F.trim("value"), r"^[\[,]\s*", ""), r"\s*[\],]$", "")
    elements = F.from_json(F.concat(F.lit("["), F.col("v"), F.lit("]")), T.ArrayType(ELEMENT_SCHEMA))
    lines = spark.read.text(path)
    if lines.select(body.alias("v")).filter(F.col("v") != "").filter(elements.isNull()).isEmpty():
        positioned = with_file_position(lines.select("value", "_metadata"), "line")
        parsed = (positioned.select("line", body.alias("v")).filter(F.col("v") != "")
                  .select("line", F.posexplode(elements).alias("place", "e")))
        return _validated(assign_index(parsed, [F.col("line"), F.col("place")], "position")
                          .select("position", "e.address", "e.earnings", "e.reasons"))
    doc = spark.read.schema(ELEMENT_SCHEMA).option("multiLine", True).json(path)
    return _validated(with_file_position(doc.select("address", "earnings", "reasons", "_metadata"), "position"))
