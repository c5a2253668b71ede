"""Smoothing of ordered series against plain loops over their values."""

import math
import random
from datetime import datetime, timedelta
from quarry.plans.requests import volume_forecast

START, HOUR = datetime(2026, 3, 1), timedelta(hours=1)


def seasonal(y, ahead=24, p=24):
    """Additive Holt-Winters with indexes from 1, as textbooks write it: predictions from hour p + 1 on."""
    y, n = [None, *y], len(y)
    level, trend = {p: sum(y[1 : p + 1]) / p}, {p: sum((y[i + p] - y[i]) / p for i in range(1, p + 1)) / p}
    s = {i: y[i] - level[p] for i in range(1, p + 1)}
    out = []
    for t in range(p + 1, n + 1):
        out.append(level[t - 1] + trend[t - 1] + s[t - p])
        level[t] = 0.3 * (y[t] - s[t - p]) + 0.7 * (level[t - 1] + trend[t - 1])
        trend[t] = 0.1 * (level[t] - level[t - 1]) + 0.9 * trend[t - 1]
        s[t] = 0.3 * (y[t] - level[t]) + 0.7 * s[t - p]
    return out + [level[n] + k * trend[n] + s[n + k - p] for k in range(1, ahead + 1)]


def test_volume_forecast(spark):
    """Series of 47, 48 and 300 hours, in shuffled rows; the first is too short."""
    random.seed(1)
    series = {h: [random.randint(0, 50) + 40 * (i % 24 > 8) for i in range(n)] for h, n in {"a": 47, "b": 48, "c": 300}.items()}
    rows = [(h, START + i * HOUR, v) for h, values in series.items() for i, v in enumerate(values)]
    random.shuffle(rows)
    frame = spark.createDataFrame(rows, "host string, hour timestamp_ntz, requests long").repartition(7)
    found = volume_forecast(frame)
    assert found.dtypes == [("host", "string"), ("hour", "timestamp_ntz"), ("requests", "bigint"), ("predicted", "double")]
    found = sorted(map(tuple, found.collect()))
    assert {r[0] for r in found} == {"b", "c"}
    for host in "bc":
        own, values = [r for r in found if r[0] == host], series[host]
        assert [r[1] for r in own] == [START + i * HOUR for i in range(24, len(values) + 24)]
        assert [r[2] for r in own] == values[24:] + [None] * 24
        assert all(math.isclose(r[3], want, rel_tol=1e-9) for r, want in zip(own, seasonal(values)))
