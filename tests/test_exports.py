import glob
import json
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from rewardledger.plans import allocation
from rewardledger.sources.earnings_json import read_earnings_json, write_earnings_json
from rewardledger.operators.indexing import assign_index
from tests.tables import table


def concatenated(path: str) -> str:
    return "".join(open(f).read() for f in sorted(glob.glob(f"{path}/part-*")))


def test_json_array_parts_concatenate_to_one_array(spark):
    out = tempfile.mkdtemp() + "/e.json"
    rows = [(i, f"0x{i:040x}", str(i * 10 ** 18), "") for i in range(50)]
    df = table(spark, rows, "position bigint, address string, earnings string, reasons string")
    write_earnings_json(df, out, partitions=4)
    doc = json.loads(concatenated(out))
    assert doc == [{"address": a, "earnings": e, "reasons": r} for _, a, e, r in rows]
    back = read_earnings_json(spark, out).orderBy("position").collect()
    assert [(r["position"], r["address"], r["earnings"]) for r in back] == [(i, a, Decimal(e)) for i, a, e, _ in rows]


def test_assign_index_is_gap_free_with_many_partitions(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"))
    got = assign_index(df, [F.col("k")], "i", partitions=7).collect()
    assert sorted((r["i"], r["k"]) for r in got) == [(i, i) for i in range(1000)]


def test_any_layout_of_an_earnings_array_is_read_whole(spark):
    rows = [{"address": f"0x{i}", "earnings": str(10 * i), "reasons": "[a], b"} for i in range(5)]
    for i, text in enumerate((json.dumps(rows), json.dumps(rows, indent=2), ",\n".join(map(json.dumps, rows)).join("[]"))):
        path = tempfile.mkdtemp() + f"/{i}.json"
        with open(path, "w") as f:
            f.write(text)
        got = read_earnings_json(spark, path).orderBy("position").collect()
        assert [(r["position"], r["address"], int(r["earnings"]), r["reasons"]) for r in got] == [
            (k, r["address"], int(r["earnings"]), r["reasons"]) for k, r in enumerate(rows)]
