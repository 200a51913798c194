"""Look a key up on a stream as the key-value store stood when each row arrived.

Rows and writes come merged in arrival order.  Spark's state store keeps the current write of
every key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

NO_WRITE = -1


def merge_writes(rows: DataFrame, key: str, arrival: str, writes: DataFrame) -> DataFrame:
    """``rows`` and the ``writes`` (``key, value, writeSeq, writtenMs``) in one table.

    Sorted by ``_at, _asks`` a write stands before the rows that arrive at its millisecond.
    """
    asked = rows.select("*", F.col(arrival).alias("_at"), F.lit(True).alias("_asks"),
                        F.col(key).alias("_key"), F.lit(NO_WRITE).cast("bigint").alias("_seq"))
    written = writes.select(F.col("writtenMs").alias("_at"), F.lit(False).alias("_asks"),
                            F.col("key").alias("_key"), F.col("writeSeq").alias("_seq"),
                            F.col("value").alias("_value"))
    return asked.unionByName(written, allowMissingColumns=True)


def value_on_arrival(merged: DataFrame, columns: Sequence[str], out: str, lanes: int = 4,
                     groups: int = 256) -> DataFrame:
    """``columns`` of every row of a ``merge_writes`` stream and ``out``: the value of the key's
    write with the greatest ``writeSeq`` so far; NULL without one or after a delete.

    The rows of a key are dealt over ``lanes``, each of which gets all of the key's writes, so
    a busy key is spread over tasks.  A call of the state function costs milliseconds, so keys
    share it: they are hashed into ``groups``.  Use enough groups that each keeps some thousand
    keys at most, and the same number when a stopped job resumes.
    """
    lane = F.when(F.col("_asks"), F.array(F.pmod(F.xxhash64(*columns), F.lit(lanes)))).otherwise(
        F.array(*[F.lit(n).cast("bigint") for n in range(lanes)]))
    dealt = merged.select("*", F.explode(lane).alias("_lane")).withColumn(
        "_group", F.pmod(F.xxhash64("_key", "_lane"), F.lit(groups)))
    schema = T.StructType([*[merged.schema[c] for c in columns], T.StructField(out, T.StringType())])
    write = ["_key", "_seq", "_value"]

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
             ) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(batches)).sort_values(["_at", "_asks"])
        kept = [tuple(w) for w in state.get[0]] if state.exists else []
        writes = kept + list(new.loc[~new["_asks"], write].itertuples(index=False, name=None))
        values = {(k, seq): value for k, seq, value in writes}
        asked = new["_asks"].to_numpy()
        seqs = pd.concat([pd.DataFrame(kept, columns=write), new[write]])[["_key", "_seq"]]
        newest = seqs["_seq"].astype("int64").groupby(seqs["_key"]).cummax().iloc[len(kept):]
        if len(writes) > len(kept):
            last: dict = {}
            for k, seq, _ in writes:
                last[k] = max(seq, last.get(k, seq))
            state.update(([(k, seq, values[k, seq]) for k, seq in last.items()],))
        if asked.any():
            found = new.loc[asked, list(columns)]
            found[out] = [values.get(w) for w in zip(new["_key"][asked], newest[asked])]
            yield found

    return dealt.groupBy("_group").applyInPandasWithState(
        step, schema, "writes ARRAY<STRUCT<key: STRING, writeSeq: BIGINT, value: STRING>>",
        "append", GroupStateTimeout.NoTimeout)
