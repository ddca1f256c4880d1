"""Each reason of the two gates on made-up rows: a row that fails two tests gets the reason that comes first."""

from tidemark.plans.signals import open_verdict, signal_verdict

#: A signal that passes every test.
GOOD = {"timestamp": 100_000, "local_timestamp": 100_100, "spot_ts": 99_000, "cooldown_until": 90_000,
        "daily_pnl_usd": -10.0, "stops_today": 1, "position_open": False, "notional_usd": 2000.0, "mid": 100.0,
        "spread": 0.01, "edge_bps": 20.0}
ACCOUNT = {"account_reason": "ok", "account_ms": 99_500, "equity": 100_000.0, "floor": 97_000.0, "held": False,
           "required_margin": 400.0}
TYPES = {int: "long", float: "double", bool: "boolean", str: "string"}


def reasons(spark, good, changes, verdict):
    """Reasons for the good row, then with each change alone, then with each change and all later ones."""
    rows = [good] + [good | c for c in changes]
    for k in range(len(changes)):
        row = dict(good)
        for change in reversed(changes[k:]):
            row |= change
        rows.append(row)
    schema = "n long, " + ", ".join(f"{k} {TYPES[type(v)]}" for k, v in good.items())
    df = spark.createDataFrame([(n, *(r[k] for k in good)) for n, r in enumerate(rows)], schema)
    return [r.reason for r in df.select("n", verdict.alias("reason")).orderBy("n").collect()]


def test_signal_gate(spark):
    cases = {"stale": {"local_timestamp": 103_001}, "cooldown": {"cooldown_until": 100_001},
             "daily_loss_limit": {"daily_pnl_usd": -500.0}, "stop_limit": {"stops_today": 5},
             "position_open": {"position_open": True}, "notional_too_large": {"notional_usd": 2500.5},
             "bad_quote": {"spread": None}, "edge_below_cost": {"edge_bps": 16.0}}
    assert reasons(spark, GOOD, list(cases.values()), signal_verdict()) == ["ok", *cases, *cases]
    assert reasons(spark, GOOD, [{"spread": 0.04}], signal_verdict())[1] == "spread_too_wide"
    assert reasons(spark, GOOD, [], signal_verdict(trading_enabled=False)) == ["trading_disabled"]


def test_account_gate_for_opens(spark):
    cases = {"no_account_snapshot": {"account_reason": None}, "account_stale": {"account_ms": 97_000},
             "account_halted": {"account_reason": "halted"},
             "stale": {"local_timestamp": 103_500, "account_ms": 103_000}, "cooldown": {"cooldown_until": 100_001},
             "stop_limit": {"stops_today": 5}, "position_open": {"held": True}, "notional": {"notional_usd": 2500.5},
             "margin": {"required_margin": 100_001.0}, "spread": {"spread": 0.04}, "edge_below_cost": {"edge_bps": 16.0},
             "headroom": {"floor": 99_800.0}}
    assert reasons(spark, GOOD | ACCOUNT, list(cases.values()), open_verdict()) == ["ok", *cases, *cases]
    late = reasons(spark, GOOD | ACCOUNT, [{"account_ms": 100_200}], open_verdict())
    assert late[1] == "account_stale"  # a snapshot from after the decision proves nothing
