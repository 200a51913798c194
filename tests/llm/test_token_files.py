"""Packed token files against plain encoding, and exact round trips of the blocks."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chargeflow.llm import token_files
from chargeflow.llm.token_files import pack_blocks, token_ids, unpack_blocks

PATH = token_files.tokenizer_path(None, token_files.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(PATH)


def plain(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [token_files.END_OF_TEXT]


@given(st.lists(st.one_of(st.integers(0, 50), st.integers(0, 2**32 - 1)), max_size=700))
@settings(max_examples=60, deadline=None)
def test_blocks_give_back_their_ids(ids):
    payload, starts = pack_blocks(np.array(ids, np.uint32))
    back = unpack_blocks(np.frombuffer(payload, np.uint8), starts)
    assert back[:len(ids)].tolist() == ids


def test_blocks_can_be_read_from_any_one_on():
    ids = np.random.default_rng(3).zipf(1.3, 5_000).clip(0, 49_000).astype(np.uint32)
    payload, starts = pack_blocks(ids)
    assert unpack_blocks(np.frombuffer(payload, np.uint8), starts, 7, 9).tolist() == ids[7 * 128:9 * 128].tolist()
    assert len(payload) < 2 * len(ids)


ODD = st.text(st.sampled_from("aBéxÀ ñ́  \n\t'sS19,.<|>你　Σςİ"), max_size=40)


@given(st.lists(ODD, min_size=1, max_size=5))
@settings(max_examples=300, deadline=None)
def test_chunks_are_encoded_like_whole_texts(texts):
    texts = [*texts, None, "a <|endoftext|> b<|startoftext|>"]
    [(ids, counts)] = list(token_ids(pa.array(texts), PATH, token_files.END_OF_TEXT))
    assert ids.tolist() == [i for text in texts for i in plain(text)]
    assert counts.tolist() == [len(plain(text)) for text in texts]


def expected(rows):
    at, out = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array(plain(text), "<u4")
        out.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    return out


@pytest.mark.parametrize("file_bytes", [200, 1 << 20])
def test_files_hold_every_document_in_order(spark, work_dir, file_bytes):
    rows = [(n * 7 % 60, f"Text {n} of some words, no {n * n}." * (n % 5)) for n in range(60)]
    rows += [(61, None), (62, ""), (-5, "first"), (63, "long " * 3_000), (None, "no id")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, file int").repartition(5)
    token_files.write_token_files(docs, f"{work_dir}/files", file_bytes=file_bytes)
    read = token_files.with_starts(token_files.read_token_files(spark, f"{work_dir}/files")).collect()
    found = sorted(((r["doc_id"], r["start"], r["n_tokens"], zlib.crc32(r["ids"])) for r in read),
                   key=lambda r: r[1])
    assert found == expected(rows)
    assert sum(name.endswith(".txt") for name in os.listdir(f"{work_dir}/files")) > (file_bytes == 200)


def test_whole_table(spark, work_dir):
    rows = [(1, "one"), (0, "nothing <|endoftext|>"), (2, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{work_dir}/documents.parquet")
    found = sorted(map(tuple, token_files.document_tokens(spark, work_dir).collect()))
    assert found == expected(rows)


def test_no_documents(spark, work_dir):
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), f"{work_dir}/none")
    assert token_files.with_starts(token_files.read_token_files(spark, f"{work_dir}/none")).count() == 0
