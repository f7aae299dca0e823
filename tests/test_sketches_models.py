"""Sketches stay within their stated error; models find planted anomalies and profile groups."""

import math
import random

import pytest
from rivulet.plans import sensors
from tests.conftest import duck


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_per_hour_within_five_percent(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = {r.hour.replace(tzinfo=None): r.sensors for r in sensors.approx_distinct_sensors_per_hour(spark, folder).collect()}
    exact = duck(folder, """
        SELECT make_timestamp((ts - ((ts % 3600) + 3600) % 3600) * 1000000) AS hour, count(DISTINCT id) AS n
        FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY 1""")
    assert len(got) == len(exact)
    for row in exact.itertuples():
        est = got[row.hour.to_pydatetime()]
        assert abs(est - row.n) <= 0.05 * row.n


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_daily_quantiles_within_rank_error(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = {(r.id, r.day): (r.n, r.p50, r.p95) for r in sensors.approx_level_quantiles(spark, folder).collect()}
    groups = duck(folder, """
        SELECT id, CAST(to_timestamp(ts) AS DATE) AS day, list(vc ORDER BY vc) AS vals
        FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL GROUP BY 1, 2""")
    assert len(got) == len(groups)
    for row in groups.itertuples():
        vals = list(row.vals)
        n, p50, p95 = got[(row.id, row.day.date())]
        assert n == len(vals)
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, p50), (0.95, p95)):
            positions = [i for i, x in enumerate(vals) if x == v]
            assert positions, "estimate is not a value of the group"
            assert min(abs(i - q * n) for i in positions) <= slack + 1


def _synthetic(spark, planted):
    """Made-up readings: three sensors with a daily rhythm, plus planted spikes and faults."""
    rnd = random.Random(3)
    rows, seq = [], 0
    for day in range(10):
        for hour in range(24):
            for sensor, base in (("s_a", 100), ("s_b", 1000), ("s_c", 100)):
                shape = hour if sensor != "s_c" else 23 - hour
                for k in range(3):
                    ts = 1_772_323_200 + day * 86400 + hour * 3600 + k * 600
                    vc = base + 10 * shape + rnd.randint(-3, 3)
                    if (sensor, day, hour, k) in planted:
                        vc = planted[(sensor, day, hour, k)]
                    rows.append((seq, sensor, ts, vc))
                    seq += 1
    return spark.createDataFrame(rows, "seq long, id string, ts long, vc int")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_delivery_delay_quantiles_within_rank_error(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = {(r.gateway_id, r.hour.replace(tzinfo=None)): (r.rows, r.p50_delay, r.max_delay)
           for r in sensors.gateway_delivery_delay(spark, folder).collect()}
    groups = duck(folder, """
        SELECT gateway_id, make_timestamp(epoch_us(arrival) // 3600000000 * 3600000000) AS hour,
               list(epoch_us(arrival) // 1000000 - ts ORDER BY epoch_us(arrival) // 1000000 - ts) AS d
        FROM readings WHERE ts IS NOT NULL GROUP BY 1, 2""")
    assert len(got) == len(groups)
    for row in groups.itertuples():
        d = list(row.d)
        n, p50, mx = got[(row.gateway_id, row.hour.to_pydatetime())]
        assert n == len(d) and mx == d[-1]
        pos = [i for i, x in enumerate(d) if x == p50]
        assert pos and min(abs(i - 0.5 * n) for i in pos) <= math.ceil(0.001 * n) + 1
