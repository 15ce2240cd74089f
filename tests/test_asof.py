"""Point-in-time lookups against a brute-force search, with buckets small enough to force carries."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marketlens.operators.asof import asof_lookup

T0 = dt.datetime(2025, 1, 1)


def _brute(events, key, t, direction, inclusive):
    if direction == "backward":
        ok = [e for e in events if e[0] == key and (e[1] <= t if inclusive else e[1] < t)]
        return max(ok, key=lambda e: (e[1], e[2]))[3] if ok else None
    ok = [e for e in events if e[0] == key and (e[1] >= t if inclusive else e[1] > t)]
    return min(ok, key=lambda e: (e[1], e[2]))[3] if ok else None


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("bucket", [None, 7, 3600])
def test_lookup_matches_brute_force(spark, direction, inclusive, bucket):
    rng = random.Random(f"{direction}{inclusive}{bucket}")
    events, probes = [], []
    for key in ("A", "B"):
        for i in range(40):
            # clustered times with gaps, repeated times broken by the tie column
            t = T0 + dt.timedelta(seconds=rng.choice([rng.randint(0, 30), rng.randint(200, 260), rng.randint(900, 905)]))
            events.append((key, t, i, f"{key}{i}"))
        probes += [(key, T0 + dt.timedelta(seconds=rng.randint(-5, 1000))) for _ in range(60)]
        probes += [(key, e[1]) for e in events if e[0] == key][:10]  # probes exactly at event times
    probes.append(("C", T0))  # a key with no events
    ev = spark.createDataFrame(events, "k string, t timestamp, tie int, v string")
    pr = spark.createDataFrame(probes, "k string, t timestamp")
    got = asof_lookup(pr, ev, ["k"], "t", "t", ["v"], direction, inclusive, tie="tie", bucket_seconds=bucket)
    have = {(r.k, r.t): r.v for r in got.collect()}
    assert len(have) == len(set(probes))
    for key, t in set(probes):
        assert have[(key, t)] == _brute(events, key, t, direction, inclusive), (key, t)
