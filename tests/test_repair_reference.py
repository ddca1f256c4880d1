"""Archive parsing and gap repair agree with a plain-Python reading of the archive rules."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tidemark.plans import repair


def num(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def archive_trades(root):
    lines = pq.read_table(f"{root}/archive_lines.parquet").to_pylist()
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append(r)
    out = []
    for f, rows in sorted(by_file.items()):
        ex, mkt, pair, kind, base = f.split("/")
        if kind != "trades":
            continue
        sym = pair.replace("-", "/")
        day = dt.date.fromisoformat(base[:10])
        start = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)
        rows.sort(key=lambda r: r["line_no"])
        if ex == "kraken":
            for r in rows:
                try:
                    page = json.loads(r["line"])
                except ValueError:
                    continue
                if mkt == "spot":
                    res = page.get("result", {})
                    items = [x for k, v in res.items() if k != "last" for x in v]
                    for pos, x in enumerate(items):
                        t = round(float(x[2]) * 1000)
                        side = {"b": "buy", "s": "sell"}.get(x[3])
                        p, a = num(x[0]), num(x[1])
                        if side and p and a and p > 0 and a > 0:
                            out.append((ex, mkt, sym, str(x[6]), t, side, p, a, f, r["line_no"], pos, start))
                else:
                    for pos, el in enumerate(page.get("elements", [])):
                        e = el["event"]["Execution"]["execution"]
                        out.append((ex, mkt, sym, e["uid"], int(e["timestamp"]), e["takerOrder"]["direction"].lower(),
                                    num(e["price"]), num(e["quantity"]), f, r["line_no"], pos, start))
            continue
        header = None
        for r in rows:
            fields = r["line"].split(",")
            if ex == "binance" and mkt == "spot":
                tid, p, a, t, maker = fields[0], fields[1], fields[2], fields[4], fields[5]
            else:
                if header is None:
                    header = fields
                    continue
                col = dict(zip(header, fields))
                if ex == "binance":
                    tid, p, a, t, maker = col["id"], col["price"], col["qty"], col["time"], col["is_buyer_maker"]
                else:
                    tid, p, a, t, maker = col["trade_id"], col["price"], col["size"], col["created_time"], None
            t = int(t) // 1000 if len(t.strip()) == 16 else int(t)
            side = ("buy" if maker.strip().lower() == "false" else "sell") if ex == "binance" else col["side"]
            out.append((ex, mkt, sym, tid, t, side, num(p), num(a), f, r["line_no"], 0, start))
    return out


def expected_missing(root):
    stored = set()
    for name in ("trades_spot", "trades_swap"):
        for r in pq.read_table(f"{root}/{name}.parquet").to_pylist():
            stored.add((r["exchange_id"], r["mkt_type"], r["symbol"], str(r["trade_id"])))
    first = {}
    for row in sorted(archive_trades(root), key=lambda x: (x[8], x[9], x[10])):
        ex, mkt, sym, tid, t, side, p, a, f, line, pos, start = row
        if not (start <= t < start + 86_400_000):
            continue
        if not (ex == "kraken" and mkt == "swap") and not (p and a and p > 0 and a > 0):
            continue
        first.setdefault((ex, mkt, sym, tid), (t, side, p, a))
    return {k + v for k, v in first.items() if k not in stored}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_missing_trades(spark, scale):
    root = data_dir(scale)
    got = {tuple(r) for r in repair.repair_trades_day(spark, root).collect()}
    assert got == expected_missing(root)


def test_append_then_rerun_adds_nothing(spark, tmp_path):
    import shutil

    src = data_dir("odd")
    root = tmp_path / "store"
    root.mkdir()
    for name in ("trades_spot", "trades_swap", "archive_lines", "mark_price_swap"):
        shutil.copy(f"{src}/{name}.parquet", root / f"{name}.parquet")
    # the stored tables become folders so that appends land beside the original file
    for name in ("trades_spot", "trades_swap", "mark_price_swap"):
        f = root / f"{name}.parquet"
        tmp = root / f"{name}.orig"
        f.rename(tmp)
        f.mkdir()
        tmp.rename(f / "part-original.parquet")
    first = repair.append_missing_trades(spark, str(root))
    assert first == len(expected_missing(src))
    assert repair.append_missing_trades(spark, str(root)) == 0
    assert repair.repair_trades_day(spark, str(root)).count() == 0
    marks = repair.append_missing_marks(spark, str(root))
    assert marks > 0 and repair.append_missing_marks(spark, str(root)) == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reconcile(spark, scale):
    root = data_dir(scale)
    arch = {}
    for row in sorted(archive_trades(root), key=lambda x: (x[8], x[9], x[10])):
        ex, mkt, sym, tid, t, side, p, a, f, line, pos, start = row
        if not (start <= t < start + 86_400_000):
            continue
        if not (ex == "kraken" and mkt == "swap") and not (p and a and p > 0 and a > 0):
            continue
        day = dt.datetime.fromtimestamp(start / 1000, dt.timezone.utc).date()
        arch.setdefault((ex, mkt, sym, day), {}).setdefault(tid, (t, side, p, a))
    stored = {}
    for name in ("trades_spot", "trades_swap"):
        for r in pq.read_table(f"{root}/{name}.parquet").to_pylist():
            k = (r["exchange_id"], r["mkt_type"], r["symbol"], str(r["trade_id"]))
            if k not in stored or r["local_timestamp"] < stored[k][0]:
                stored[k] = (r["local_timestamp"], r["timestamp"], r["side"], r["price"], r["amount"])
    by_day = {}
    for (ex, mkt, sym, tid), (_, t, side, p, a) in stored.items():
        day = dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc).date()
        by_day.setdefault((ex, mkt, sym, day), {})[tid] = (t, side, p, a)
    exp = {}
    for key, ids in arch.items():
        st = by_day.get(key, {})
        both = set(ids) & set(st)
        mism = sum(1 for i in both if ids[i][0] != st[i][0] or ids[i][1] != st[i][1]
                   or round(ids[i][2], 8) != round(st[i][2], 8) or round(ids[i][3], 8) != round(st[i][3], 8))
        missing = len(set(ids) - set(st))
        exp[key] = (len(ids), len(st), missing, len(set(st) - set(ids)), mism, missing == 0 and len(ids) == len(st))
    got = {(r.exchange_id, r.mkt_type, r.symbol, r.date): (r.archive_trades, r.stored_trades, r.missing, r.extra,
                                                           r.value_mismatches, r.passed)
           for r in repair.reconcile_trades(spark, root).collect()}
    assert got == exp
