"""The secrets of a whole table against a plain scan of each text."""

from __future__ import annotations

import hashlib
import re

from chargeflow.llm import secrets

# Made-up credentials, none of them real.
TEXTS = [
    None, "", "nothing to see", "password = hunter2222 and deadbeef" + "0" * 20,
    "AKIA" + "A1" * 10 + " secret:'abcdef' token=short", "api_key=AKIA" + "Z" * 16, "é TOKEN: abc.def-ghi",
    "0123456789abcdef" * 4 + "g" + "0123456789abcdef" * 2, "passwd=abcdefgh " * 700,
]
WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    word = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in WORDS)
    assign = re.compile(rf"""(?:{word})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_counts_and_digest_equal_a_plain_scan(spark, work_dir):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    table.write.parquet(f"{work_dir}/documents.parquet")
    rows = secrets.document_secrets(spark, work_dir).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        spans = plain_spans(TEXTS[row["doc_id"]] or "")
        named = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(
            sum(k == kind for _, k, _ in spans) for kind in range(3))
        assert row["base_sha256"] == hashlib.sha256(named.encode()).hexdigest()
