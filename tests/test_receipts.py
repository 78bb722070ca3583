"""Made-up receipts, and the given tables against plain replays of every event in order."""

from decimal import Decimal

import pytest

from rewardledger import schemas
from rewardledger.operators import receipts as ops
from rewardledger.plans import receipts as jobs
from tests.compare import rows_of_spark

A, B = "0x" + "aA" * 20, "0x" + "0b" * 20


def log(event, **args):
    return (event, list(args.items()))


def table(spark, *receipts):
    return spark.createDataFrame([(i, f"0x{i}", block, logs) for i, block, logs in receipts], schemas.RECEIPTS)


@pytest.fixture()
def odd(spark):
    first = (1, 10, [log("Transfer", value="10"), log("Claimed", index="0")])
    return table(spark, first, first, (2, 11, []), (3, 12, None), (4, 13, [(None, None), log("transfer", value="1"), log("Transfer", value="2")]))


def events(df):
    return {(r.receipt_id, r.log_index): (r.name, r.args and [tuple(a) for a in r.args], r.error) for r in df.collect()}


def test_all_events(odd):
    rows = ops.receipt_events(odd).collect()
    assert len(rows) == 7    # the copy of the first receipt counts once
    got = events(ops.receipt_events(odd))
    assert got[1, 0] == ("Transfer", [("value", "10")], None) and got[1, 1][0] == "Claimed"
    assert "no logs" in got[2, None][2] and "no logs" in got[3, None][2]
    assert "missing event name" in got[4, 0][2]
    assert got[4, 1][0] == "transfer" and got[4, 2][0] == "Transfer"


def test_first_and_named_events(odd):
    first = events(ops.receipt_events(odd, "first"))
    assert first.keys() == {(1, 0), (2, None), (3, None), (4, 0)}
    assert first[1, 0][0] == "Transfer" and "missing event name" in first[4, 0][2]
    named = events(ops.receipt_events(odd, "named", "Transfer"))
    assert named[4, 2] == ("Transfer", [("value", "2")], None)    # not the one in lower case, nor the one without a name
    assert "no event named Claimed" in events(ops.receipt_events(odd, "named", "Claimed"))[4, None][2]
    with pytest.raises(ValueError):
        ops.receipt_events(odd, "named")


def test_strict_mode_fails(odd):
    with pytest.raises(Exception, match="no logs|missing event name"):
        ops.receipt_events(odd, strict=True).collect()
    assert ops.receipt_events(odd.where("receipt_id = 1"), strict=True).count() == 2


def ordered_logs(root):
    """Every log of every distinct receipt in chain order, with its arguments, the first of a name counting."""
    import pyarrow.parquet as pq

    once = {r["receipt_id"]: r for r in pq.read_table(f"{root}/receipts.parquet").to_pylist()}
    for r in sorted(once.values(), key=lambda r: (r["block_number"], r["receipt_id"])):
        for i, entry in enumerate(r["logs"] or []):
            args = {}
            for a in entry["args"] or []:
                args.setdefault(a["name"], a["value"])
            yield r["block_number"], r["receipt_id"], i, entry["event"], args


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_provider_periods_equal_a_replay(spark, data_root, name):
    root, periods = f"{data_root}/{name}", {}
    for block, _, _, event, args in ordered_logs(root):
        if event not in (ops.REGISTERED, ops.DEREGISTERED) or args.get("spID") is None or args.get("owner") is None:
            continue
        own = periods.setdefault((args["spID"], args["owner"].lower()), [])
        is_open = bool(own) and own[-1][1] is None
        if event == ops.REGISTERED and not is_open:
            own.append([block, None, args.get("endpoint")])
        elif event == ops.DEREGISTERED and is_open:
            own[-1][1] = block
    want = {(*key, i + 1, *p) for key, own in periods.items() for i, p in enumerate(own)}
    got = [tuple(r) for r in jobs.provider_uptime(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_periods_across_slices_of_the_chain(spark):
    on, off = (log(e, spID="1", owner=A, endpoint="x") for e in (ops.REGISTERED, ops.DEREGISTERED))
    rows = table(spark, (1, 5, [off]), (2, 900, [on, on]), (3, 5_000, [on]), (4, 9_000, [off, off, on]), (5, 50_000, [log(ops.DEREGISTERED, spID="1")]))
    assert rows_of_spark(ops.provider_periods(rows)) == rows_of_spark(spark.createDataFrame(
        [("1", A.lower(), 1, 900, 9_000, "x"), ("1", A.lower(), 2, 9_000, None, "x")], "a string, b string, c int, d long, e long, f string"))


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_balances_equal_a_replay(spark, data_root, name):
    import re

    root, held, want, unusable = f"{data_root}/{name}", {}, set(), 0
    for block, receipt, i, event, args in ordered_logs(root):
        if event != "Transfer":
            continue
        source, target, value = (args.get(k) or "" for k in ("from", "to", "value"))
        if not all(re.fullmatch("0x[0-9a-fA-F]{40}", x) for x in (source, target)) or not re.fullmatch("[0-9]+", value) or int(value) >= 10**38:
            unusable += 1
            continue
        moves = {target.lower(): int(value)}
        moves[source.lower()] = moves.get(source.lower(), 0) - int(value)
        for account, change in moves.items():
            held[account] = held.get(account, 0) + change
            want.add((account, block, receipt, i, Decimal(change), Decimal(held[account])))
    out = jobs.work_dir(spark, "balance-test")
    got = [tuple(r) for r in jobs.transfer_balance_history(spark, root, out).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
    assert spark.read.parquet(f"{out}/unusable_transfers").count() == unusable
    assert sum(r[4] for r in got) == 0


def test_transfers_to_oneself_and_bad_values(spark):
    move = lambda source, target, value: log("Transfer", **{"from": source, "to": target, "value": value})
    rows = table(spark, (1, 1, [move(A, A.lower(), "5"), move(A, B, "0" * 50 + "7"), move(A, B, "1" + "0" * 38), move(A, B, "7\n"), move(A, B + "\n", "7"),
                                move(A, B, "-7"), move(A, B, None), log("Transfer")]))
    found = ops.transfers(rows)
    assert found.where("amount IS NULL").count() == 6
    assert {(r.account, r.log_index, int(r.change), int(r.balance)) for r in ops.balance_history(found).collect()} == {
        (A.lower(), 0, 0, 0), (A.lower(), 1, -7, -7), (B, 1, 7, 7)}
