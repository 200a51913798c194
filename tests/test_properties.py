"""Properties checked against brute force on small generated inputs.

Inputs are generated rows with ties, copies (equal rows) and NULL measures.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from chargeflow.operators.watermark import arrival_watermark
from chargeflow.plans.device import device_metrics
from chargeflow.plans.publish import encode_rows
from chargeflow.sources.tables import BMS_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

row = st.tuples(st.integers(0, 40), st.integers(0, 5), st.sampled_from(["A", "B", "b "]),
                st.integers(0, 400), st.one_of(st.none(), st.floats(0, 1)),
                st.one_of(st.none(), st.sampled_from([30.0, 31.5, 6553.5])),
                st.sampled_from(["T01", "T02", "t02 "]),
                st.one_of(st.none(), st.floats(0, 1000)))


def frame(spark, rows, copies):
    out = []
    for arrival, seq, key, t, soc, tmax, code, kwh in rows:
        out.append((seq, arrival * 1000, key, "bill", t * 1000, None, soc, tmax, code, kwh))
    out += out[:copies]
    return spark.createDataFrame(out, BMS_SCHEMA)


def brute_watermarks(rows):
    """Per arrival position, max event time over strictly earlier positions."""
    positions = sorted({(r[1], r[0]) for r in rows})
    best, seen = {}, None
    for pos in positions:
        best[pos] = seen
        ev = max(r[4] for r in rows if (r[1], r[0]) == pos)
        seen = ev if seen is None else max(seen, ev)
    return best


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25), st.integers(0, 5))
def test_watermark_matches_brute_force(spark, rows, copies):
    df = frame(spark, rows, copies)
    got = arrival_watermark(df, "uptTime", "arrivalMs", "ingestSeq").collect()
    want = brute_watermarks([(r.ingestSeq, r.arrivalMs, r.id, None, r.uptTime)
                             for r in df.collect()])
    assert len(got) == df.count()
    for r in got:
        assert r.watermarkMs == want[(r.arrivalMs, r.ingestSeq)]


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25), st.integers(0, 5), st.integers(1, 5))
def test_metrics_ignore_copies_and_partitioning(spark, rows, copies, parts):
    df = frame(spark, rows, 0)
    base = sorted(map(tuple, device_metrics(df).collect()), key=repr)
    again = sorted(map(tuple, device_metrics(frame(spark, rows, copies).repartition(parts))
                       .collect()), key=repr)
    assert base == again
    for key in {r[2] for r in rows}:
        m = sorted((r for r in base if r[0] == key and r[6] is not None), key=lambda r: r[1])
        deltas = [r[7] for r in m if r[7] is not None]
        if m:
            assert abs(sum(deltas) - (m[-1][6] - m[0][6])) < 1e-6


@SETTINGS
@given(st.lists(row, min_size=1, max_size=15))
def test_json_encoding_round_trips(spark, rows):
    df = frame(spark, rows, 0)
    back = encode_rows(df).select(F.from_json("value", BMS_SCHEMA).alias("r")).select("r.*")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()),
                                                                   key=repr)
    assert all('"uptTimeStr":null' in r.value for r in encode_rows(df).collect())
