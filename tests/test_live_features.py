"""Live features and decisions over several batches and restarts, against plain Python buffers."""

from __future__ import annotations

import json
import math
from collections import defaultdict, deque

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.sources.feed import distinct_messages
from tidemark.streaming import live

START = 1_700_000_000_000


def deliver(messages, folder, cuts):
    """Add one file of the feed at a time, in order of receipt, and give control back after each."""
    receipt = F.substring_index("entry_id", "-", 1).try_cast("long")
    for low, high in zip([None, *cuts], [*cuts, None]):
        some = messages.where((F.lit(low is None) | (receipt >= (low or 0))) & (F.lit(high is None) | (receipt < (high or 0))))
        some.coalesce(1).write.mode("append").parquet(f"{folder}/feed_messages.parquet")
        yield


def change(old, new):
    """Order-flow imbalance between two books (bid, its volume, ask, its volume)."""
    bid = new[1] if new[0] > old[0] else new[1] - old[1] if new[0] == old[0] else -old[1]
    ask = -new[3] if new[2] < old[2] else old[3] - new[3] if new[2] == old[2] else old[3]
    return bid + ask


def expected(rows):
    """Feature rows by (series, entry, feed) from one buffer a feed, event by event."""
    rows = sorted(rows, key=lambda r: (r.exchange_id, r.symbol, r.receipt_ms, int(r.entry_id.split("-")[1]), r.stream_key, r.entry_id, r.pos))
    buffers, out, place, before = defaultdict(deque), {}, 0, None
    for i, r in enumerate(rows):
        series = (r.exchange_id, r.symbol)
        place = place + 1 if before == (series, r.receipt_ms) else 1
        before = (series, r.receipt_ms)
        now = r.receipt_ms * live.PLACES + place
        own = buffers[series, r.feed]
        own.append((now, r))
        while own[0][0] < now - 3000 * live.PLACES:
            own.popleft()
        if i + 1 < len(rows) and (rows[i + 1].stream_key, rows[i + 1].entry_id) == (r.stream_key, r.entry_id):
            continue
        books, trades = ([buffers[series, f"{kind}_{m}"] for m in ("swap", "spot")] for kind in ("book", "trade"))
        if not all(b and b[-1][1].receipt_ms - b[0][1].receipt_ms >= 2000 for b in books + trades):
            continue
        top = lambda x: (x.bp, x.bv, x.ap, x.av)
        ofi = [sum(change(top(a[1]), top(b[1])) for a, b in zip(list(x), list(x)[1:]) if a[0] >= x[-1][0] - ms * live.PLACES)
               for x in books for ms in (1000, 2000)]
        flow = [sum(e.flow for t, e in x if t >= x[-1][0] - ms * live.PLACES) for x in trades for ms in (1000, 2000)]
        mark, oi = buffers[series, "mark"], buffers[series, "oi"]
        out[*series, r.entry_id, r.feed] = [
            books[0][-1][1].bp, books[0][-1][1].micro, books[1][-1][1].mid, books[1][-1][1].obi5,
            mark[-1][1].mark if mark else None, oi[-1][1].oi if oi else None, *ofi, *flow]
    return out


def test_batches_and_restarts_equal_plain_buffers(spark, tmp_path):
    messages = spark.read.parquet(f"{data_dir('sf0.01')}/live_messages.parquet")
    wanted = expected(live.events(distinct_messages(messages)).collect())
    assert len(wanted) > 100
    # Cut inside both bursts, so that buffers pass from one run to the next.
    bursts = messages.groupBy(F.element_at(F.split("stream_key", ":"), 4)).agg(
        F.percentile_approx(F.substring_index("entry_id", "-", 1).cast("long"), 0.5)).collect()
    for _ in deliver(messages, tmp_path, sorted({r[1] for r in bursts})[:2]):
        got = live.stream_features(spark, str(tmp_path), str(tmp_path / "out"))
    got = got.collect()
    names = ["best_bid", "micro_price_future", "mid_price_spot", "spot_obi_l5", "mark_price", "open_interest", "future_ob_ofi_1s",
             "future_ob_ofi_2s", "spot_ob_ofi_1s", "spot_ob_ofi_2s", "future_trade_flow_1s", "future_trade_flow_2s",
             "spot_trade_flow_1s", "spot_trade_flow_2s"]
    assert len(got) == len(wanted)
    for r in got:
        for name, value in zip(names, wanted[r.exchange_id, r.symbol, r.entry_id, r.feed], strict=True):
            assert r[name] == value or math.isclose(r[name], value, rel_tol=1e-9, abs_tol=1e-6), (r, name, value)


def test_one_signal_in_three_seconds_passes_and_meets_the_journal(spark, tmp_path):
    # A made-up feed: one series, rising prices, strong bids and only buyers, five messages a second from each feed.
    rows = []
    for i in range(60):
        t, bid = START + 200 * i, 10_000 + 0.1 * i
        for market in ("spot", "swap"):
            book = {"symbol": "AAA/USDT", "bids": [[bid, 50.0]], "asks": [[bid + 0.1, 1.0]], "timestamp": t, "nonce": i + 1}
            trade = {"id": str(i), "timestamp": t, "side": "buy", "price": bid, "amount": 0.5, "info": {}}
            rows += [(f"md:binance:{market}:AAA-USDT:orderbook", f"{t + 5}-0", json.dumps(book)),
                     (f"md:binance:{market}:AAA-USDT:trades", f"{t + 6}-0", json.dumps([trade]))]
    # A made-up journal line: a position is opened eight seconds into the feed.
    opened = {"ts": START + 8000, "symbol": "AAA/USDT", "side": "long", "action": "open", "price": 10_000.0, "qty": 0.25,
              "notional_usd": 2500.0, "fee_usd": 1.25, "reason": "edge"}
    log = spark.read.parquet(f"{data_dir('sf0.001')}/executor_log.parquet")
    line = "2023-11-14 22:13:28,000 | INFO | executor | real_time_executor.py:80 | [TRADE_OPEN] " + json.dumps(opened)
    spark.createDataFrame([("logs/a.log", 1, line)], log.schema).write.parquet(str(tmp_path / "executor_log.parquet"))
    messages = spark.createDataFrame(rows, "stream_key string, entry_id string, data string")
    for _ in deliver(messages, tmp_path, [START + 4100]):
        got = live.stream_signals(spark, str(tmp_path), str(tmp_path / "out"))
    got = sorted(got.collect(), key=lambda r: r.receipt_ms)
    # Buffers span two seconds from the eleventh message on; later signals pass three seconds after the last that did.
    passing, last = [], -math.inf
    for t in sorted({r.receipt_ms for r in got}):
        if t >= last + 3000:
            passing.append(t)
            last = t
    assert got[0].receipt_ms == START + 2006 and len(passing) == 4
    reasons = {r.receipt_ms: r.reason for r in got if r.reason != "signal_cooldown"}
    assert reasons == dict(zip(passing, ["ok", "ok", "position_open", "position_open"]))
    assert sum(r.reason != "signal_cooldown" for r in got) == 4
    assert spark.read.text(str(tmp_path / "out" / "journal")).where("value LIKE '[DECISION] {%'").count() == len(got)
