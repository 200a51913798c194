"""User logic on windows and co-groups, and event time on streams.

Readings are generated for the test.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from chargeflow.operators.lists import cogroup_process, window_process
from chargeflow.operators.windows import window_agg
from chargeflow.sources.tables import BMS_SCHEMA
from tests.helpers import bag

BASE = 1_704_067_200_000


def rows(n=60):
    out = []
    for i in range(n):
        ev = BASE + i * 7_000
        arrival = ev + (90_000 if i % 9 == 4 else 0)
        out.append((i, arrival, "A" if i % 3 else "B", "bill", ev, None, i / 100, 30.0, "T01",
                    100.0 + i))
    return out


def test_window_process_hands_each_window_to_user_logic(spark):
    df = spark.createDataFrame(rows(), BMS_SCHEMA)

    def count_and_last(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("uptTime")
        return pd.DataFrame({"id": [pdf.id.iloc[0]], "uptTimeStart": [pdf.uptTimeStart.iloc[0]],
                             "n": [len(pdf)], "lastSoc": [pdf.soc.iloc[-1]]})

    out = window_process(df, ["id"], "uptTime", 60_000, count_and_last,
                         "id string, uptTimeStart long, n long, lastSoc double")
    want = window_agg(df, ["id"], "uptTime", 60_000, [
        F.count(F.lit(1)).alias("n"), F.max_by("soc", "uptTime").alias("lastSoc")])
    assert bag(out.collect()) == bag(want.select("id", "uptTimeStart", "n", "lastSoc").collect())


def test_cogroup_process_sees_empty_sides(spark):
    df = spark.createDataFrame(rows(), BMS_SCHEMA)
    left = df.where(F.col("ingestSeq") < 20).select("billId", "uptTime", "soc")
    right = df.where(F.col("ingestSeq") >= 40).select("billId", "uptTime", "kwhMeter")

    def sizes(parts: dict) -> pd.DataFrame:
        a, b = parts["a"], parts["b"]
        start = (a if len(a) else b).uptTimeStart.iloc[0]
        return pd.DataFrame({"uptTimeStart": [start], "na": [len(a)], "nb": [len(b)]})

    out = cogroup_process({"a": left, "b": right}, ["billId"], "uptTime", 60_000, sizes,
                          "uptTimeStart long, na long, nb long").collect()
    assert sum(r.na for r in out) == 20 and sum(r.nb for r in out) == 20
    assert any(r.na == 0 for r in out) and any(r.nb == 0 for r in out)


def test_promote_event_time_once(spark, work_dir):
    from chargeflow.streaming.eventtime import event_time_column, promote_event_time

    spark.createDataFrame(rows(5), BMS_SCHEMA).write.parquet(f"{work_dir}/p")
    stream = spark.readStream.schema(BMS_SCHEMA).parquet(f"{work_dir}/p")
    assert promote_event_time(stream, "  ") is stream
    promoted = promote_event_time(stream, "uptTime", 10)
    assert event_time_column(promoted) == "uptTime"
    assert dict(promoted.dtypes)["uptTime"] == "timestamp"
    assert promote_event_time(promoted, "arrivalMs") is promoted
