"""The text operators as Spark jobs, on small made-up tables with odd rows."""

from __future__ import annotations

import collections
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chargeflow.llm import line_dedup, mixing, near_dedup, pieces, quality, quality_model
from chargeflow.llm import repeated_bytes, secrets, top_vectors

LONG = " ".join(f"word{i} of{i % 7} text" for i in range(200))
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, id int, m int"


def rows():
    other = " ".join(f"term{i} in{i % 5} line" for i in range(90))
    texts = [LONG, LONG, LONG + " end", None, "", "short", "first line\n" + other, other + "\nlast line", "a\n" * 40,
             "# $ " * 60]
    made = [(i, t, "en", None if i == 3 else f"s{i % 3}", len(t or ""), "x", i, 1) for i, t in enumerate(texts)]
    return [*made, made[0], (None, other, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


JOBS = {
    "quality": lambda d: quality.rule_ledger(d),
    "mixing": lambda d: mixing.copies_to_take(d),
    "secrets": lambda d: secrets.secret_spans(d),
    "near_duplicates": lambda d: near_dedup.near_duplicate_groups(d),
    "lines": lambda d: line_dedup.drop_repeated_lines(d),
    "bytes": lambda d: repeated_bytes.drop_repeated_bytes(d),
    "pieces": lambda d: pieces.encode_documents(d),
    "scores": lambda d: quality_model.score_quality(d, quality_model.train_quality_model(
        d, d.select("doc_id", F.lit(1).alias("quality")))),
}


@pytest.mark.parametrize("name", JOBS)
def test_one_result_per_row_with_odd_rows_and_none_for_an_empty_table(docs, name):
    assert JOBS[name](docs).count() == len(rows())
    assert JOBS[name](docs.limit(0)).count() == 0


def test_repeated_strings_go_from_all_their_places(docs):
    texts = [(r[0], (r[1] or "").encode()) for r in rows()]
    seen = collections.Counter(t[i:i + 400] for _, t in texts for i in range(len(t) - 399))
    expected = []
    for doc, text in texts:
        runs = [(i, i + 400) for i in range(len(text) - 399) if seen[text[i:i + 400]] > 1]
        expected.append((doc, repeated_bytes.kept_bytes(text, runs)[1]))
    found = [(r["doc_id"], bytes(r["kept"])) for r in repeated_bytes.drop_repeated_bytes(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_copies_form_a_group_and_one_document_of_it_stays(docs):
    groups = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert groups[1] == 0 and groups[2] == 0 and groups[4] == 3
    kept = [r["doc_id"] for r in near_dedup.drop_near_duplicates(docs).collect()]
    assert len(kept) == len(set(kept)) and 0 in kept and 1 not in kept


def test_groups_that_share_an_id_or_have_none_each_keep_a_document(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("red", "green", "blue", "grey")]
    made = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3])]
    table = spark.createDataFrame(made, "doc_id bigint, text string")
    kept = near_dedup.drop_near_duplicates(table).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])], key=str)


def test_a_passage_cut_inside_its_edge_lines_loses_the_whole_lines_between(spark):
    words = [f"word{i}" for i in range(60)]
    inner = " ".join(words[20:32]) + "\n" + " ".join(words[32:44])
    made = [(i, f"{start} {' '.join(words[:20])}\n{inner}\n{' '.join(words[44:])} {start}")
            for i, start in enumerate(["here", "there"])]
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(made, "doc_id int, text string")).collect()}
    assert found == {0: made[0][1], 1: made[1][1].replace(inner + "\n", "")}


def test_links_over_a_chain_name_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a bigint, b bigint")
    found = {r["node"]: r["component"]
             for r in near_dedup.connected_components(chain).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_taken_words_follow_the_targets(spark):
    made = [(i, "w " * (1 + i * 7 % 50), ["a", "b", "c", None][min(i % 9, 3)]) for i in range(3000)]
    table = mixing.copies_to_take(spark.createDataFrame(made, "doc_id int, text string, source string"))
    found = table.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                        F.first("target").alias("target"),
                                        F.first("source_size").alias("size"), F.max("copies").alias("most"))
    for row in found.collect():
        assert row["taken"] == pytest.approx(row["target"], rel=0.05) and row["most"] <= 3
        assert row["target"] <= 3 * row["size"]


def test_weak_secret_is_reported_only_beside_an_identifier(spark):
    # The credentials are made up for the test.
    key, token = "AKIA" + "ABCD" * 4, "aB3" * 13 + "x"
    found = {r["doc_id"]: r["spans"] for r in secrets.secret_spans(spark.createDataFrame(
        [(1, f"id {key} and {token}"), (2, f"only {token}"), (3, f"{key}" + " x" * 500 + f" {token}"),
         (4, "ü token = 'abcdef' password: abc")], "doc_id int, text string")).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found[1]] == [(1, 3, 23), (3, 28, 28 + len(token))]
    assert found[2] == [] and len(found[3]) == 1
    assert [(s["start"], s["end"]) for s in found[4]] == [(2, 17)]


def test_secret_right_after_an_equals_sign_is_reported(spark):
    # The credentials are made up for the test.
    token = "aB3/" * 10
    made = [(1, f"AWS_ACCESS_KEY_ID=AKIA{'ABCD' * 4}\nAWS_SECRET_ACCESS_KEY={token}"),
            (2, f"AccountName=store1;AccountKey={token * 2}aB3/aB==;"), (3, f"AWS_SECRET_ACCESS_KEY={token}")]
    found = {r["doc_id"]: r["spans"] for r in secrets.secret_spans(
        spark.createDataFrame(made, "doc_id int, text string")).collect()}
    values = {i: [text[s["start"]:s["end"]] for s in found[i] if s["kind"] == 3] for i, text in made}
    assert values == {1: [token], 2: [f"{token * 2}aB3/aB=="], 3: []}


def test_best_vectors_match_all_products(spark):
    made = [(i, [(i * k * 37 % 101) / 50 - 1 for k in range(1, 9)]) for i in range(300)]
    made += [(300, None), (301, [float("nan")] * 8), (302, [0.5, None])]
    table = spark.createDataFrame(made, "vec_id bigint, e array<double>")
    table = table.select("vec_id", top_vectors.whole_components(F.col("e")).alias("v"))
    whole = {r["vec_id"]: r["v"] for r in table.filter("v is not null").collect()}
    assert set(whole) == set(range(300))
    for query, group in _by_query(top_vectors.top_vectors(table, table.filter("vec_id % 50 = 0"))).items():
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert group == [(rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])]


def _by_query(found):
    groups = collections.defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        groups[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    return groups


def test_policies_and_ablation_use_the_stored_bits(docs):
    ledger = quality.rule_ledger(docs).cache()
    for row in quality.policy_ablation(ledger, "v2").collect():
        bit = 1 << quality.RULES.index(row["rule"])
        bits = [r[0] for r in ledger.select("quality_failures").collect()]
        assert row["failed"] == sum(b & bit > 0 for b in bits)
        assert row["failed_alone"] == sum(b == bit for b in bits)


def test_pipeline_keeps_the_columns_and_every_text_decodes(spark, docs, tmp_path):
    table = docs.select("doc_id", "text", "lang", "source", "n_chars")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, str(tmp_path)).columns == table.columns
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert result and all(r["round_trip"] for r in result)
    assert all(len(re.findall(r"\S+", r["text"])) > 0 for r in result)
