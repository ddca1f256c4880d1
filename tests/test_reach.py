"""The search for the first later row against a plain loop."""

import random

from tidemark.operators.reach import first_reached


def test_equals_a_plain_loop(spark):
    random.seed(1)
    series = {"a": 400, "b": 1, "c": 37}
    values = {s: [(random.choice([None, random.gauss(0, 1)]), random.gauss(0, 3)) for _ in range(n)] for s, n in series.items()}
    rows = [(s, i, *v) for s, own in values.items() for i, v in enumerate(own)]
    asked = [(n, random.choice("abcd"), random.choice([None, *range(420)]), random.randrange(2), random.choice([None, random.gauss(2, 2)]))
             for n in range(600)]
    got = first_reached(spark.createDataFrame(asked, "n int, s string, start long, track int, target double"),
                        spark.createDataFrame(rows, "s string, idx long, x double, y double"), ["s"], "idx", ["x", "y"], width=4)
    wanted = {}
    for n, s, start, track, target in asked:
        own = values.get(s, []) if None not in (start, target) else []
        wanted[n] = next((i for i, v in enumerate(own) if i >= start and v[track] is not None and v[track] >= target), None)
    assert {r.n: r.reached for r in got.collect()} == wanted
    assert sum(v is not None for v in wanted.values()) > 50
