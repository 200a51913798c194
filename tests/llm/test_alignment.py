"""Tokenizer alignment against a walk over the tokens of each whole text."""

from __future__ import annotations

import collections
import hashlib

import pytest
import sentencepiece
from tokenizers import Tokenizer

from chargeflow.llm import alignment, pieces
from chargeflow.llm.token_files import tokenizer_path

A = Tokenizer.from_file(tokenizer_path(None, alignment.BYTE_TOKENIZER_FILE))
A.encode_special_tokens = True
B = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(None, pieces.MODEL_FILE))

TEXTS = [
    "The cat sat on the mat, the cat sat.", "the cat  sat\n\n on\tthe mat", None, "", " ", "\n", "naïve 你好，世界 größer",
    "a ▁ mark that reads as a space", "<|endoftext|> is plain text, <s> too", "one  two   three  four 　 five",
    "the cat sat on the mat " * 400, "x" * 3_000, "The cat sat on the mat, the cat sat.", "\u0000 control \u0007",
]


def spelled(text):
    """Ids and bytes of the tokens of both kinds; None if they don't spell the text."""
    a, b = A.encode(" " + text, add_special_tokens=False).ids, B.encode(text)
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(n): n for n in own}
    letters |= {chr(256 + k): n for k, n in enumerate(n for n in range(256) if n not in own)}
    a_bytes = [bytes(letters[c] for c in A.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(B.id_to_piece(i)[3:5], 16)]) if B.is_byte(i) else B.id_to_piece(i).replace("▁", " ").encode()
               for i in b]
    whole = (" " + text).encode()
    return (a, b, a_bytes, b_bytes) if text and b"".join(a_bytes) == b"".join(b_bytes) == whole else None


def ranges(parts):
    at = 0
    for part in parts:
        yield at, at + len(part)
        at += len(part)


def plain(texts):
    found, count = [], collections.Counter()
    for text in texts:
        tokens = spelled(text or "")
        if tokens is None:
            found.append(None)
            continue
        a, b, a_bytes, b_bytes = tokens
        a_at, b_at = list(ranges(a_bytes)), list(ranges(b_bytes))
        links = [(x, y) for x, (s, e) in zip(a, a_at) for y, (t, f) in zip(b, b_at) if s < f and t < e]
        cuts = sorted({e for _, e in a_at} & {e for _, e in b_at})
        groups = [",".join(str(x) for x, (_, e) in zip(a, a_at) if low < e <= high) + "|"
                  + ",".join(str(y) for y, (_, e) in zip(b, b_at) if low < e <= high)
                  for low, high in zip([0, *cuts], cuts)]
        found.append((len(a), len(b), groups, links))
        count.update(set(links))
    best = collections.defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (f[0], f[1], len(f[2]), len(f[3]), sum(count[link] == best[link[0]] for link in f[3]),
             sum(count[link] for link in f[3]), hashlib.sha256(";".join(f[2]).encode()).hexdigest()) for f in found]


@pytest.mark.parametrize("run_bytes", [1, 1 << 20])
def test_links_and_counts_equal_a_walk_over_whole_texts(spark, run_bytes):
    rows = [(n, text, 7) for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, slot int").repartition(3)
    found = {r["doc_id"]: tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                               "groups_sha256"))
             for r in alignment.align_tokenizers(docs, run_bytes=run_bytes).collect()}
    assert [found[n] for n in range(len(TEXTS))] == plain(TEXTS)


def test_whole_table_and_no_documents(spark, work_dir):
    for name, rows in (("some", [(1, "one two"), (1, "one two"), (None, None)]), ("none", [])):
        spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{work_dir}/{name}/documents.parquet")
        found = alignment.document_alignment(spark, f"{work_dir}/{name}").collect()
        assert sorted(r["count_sum"] for r in found) == sorted(p[5] for p in plain([t for _, t in rows]))
