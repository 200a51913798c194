"""Array functions of the text operators against plain per-text versions.  All texts are made up."""

from __future__ import annotations

import collections
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargeflow.llm import line_dedup, near_dedup, page_text, pieces, quality, quality_model
from chargeflow.llm import repeated_bytes, top_vectors

ODD_TEXTS = [None, "", " ", "\n\n", "a", "a b c a b c", "ü\x00ü 日本語\r\n| # a", "x" * 5000, "  a  b\n c\t x ",
             "🙂x🙂", "a▁b ▁", "one two\none two\n\none two", "a b c d"]


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = collections.Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if seen[tuple(words[i:i + 3])] > 1}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated), len(lines))


def test_measures_match_a_plain_count():
    draw = np.random.default_rng(1)
    texts = ODD_TEXTS + [" ".join(draw.choice(["a", "b", "c#", "d\n"], n)) for n in range(40)]
    found = quality.measure_texts(pa.array(texts)).to_pylist()
    assert [tuple(row.values()) for row in found] == [plain_measures(t) for t in texts]


@pytest.fixture(scope="module")
def model():
    return pieces.load_model(pieces.model_path())


def test_pieces_decode_to_the_same_text(model):
    texts = [t or "" for t in ODD_TEXTS]
    encoded = pieces.encode_texts(model, pa.array(texts))
    assert pieces.decode_texts(model, encoded).to_pylist() == texts


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="theandig $#ü日\n", min_size=1, max_size=24))
def test_no_other_cut_scores_higher(model, text):
    ids = {spelled: i for i, spelled in enumerate(model.spelled)
           if i not in set(model.byte_ids.tolist()) and spelled}
    data = (" " + text).encode()
    best = [0.0] + [-np.inf] * len(data)
    for end in range(1, len(data) + 1):
        for start in range(end):
            part = data[start:end]
            if part in ids:
                best[end] = max(best[end], best[start] + model.score[ids[part]])
            elif part.decode("utf-8", "ignore").encode() == part and len(part.decode()) == 1:
                best[end] = max(best[end], best[start] + model.unknown)
    found = pieces.encode_texts(model, pa.array([text])).to_pylist()[0]
    spelled_out = set(model.byte_ids.tolist())
    known = sum(model.score[i] for i in found if i not in spelled_out)
    unknown = sum(i in spelled_out and (model.spelled[i][0] & 0xC0) != 0x80 for i in found)
    assert known + unknown * model.unknown == pytest.approx(best[-1])


def test_tree_search_finds_all_values_in_reach():
    draw = np.random.default_rng(2)
    close = [int(x) for x in draw.integers(0, 1 << 12, 300)]
    values = list(dict.fromkeys(close + [int(x) for x in draw.integers(0, 1 << 62, 100)]))
    tree = near_dedup.BKTree(values)
    for value in values[::20]:
        assert sorted(tree.near(value, 4)) == [i for i, v in enumerate(values) if (v ^ value).bit_count() <= 4]
    taken = tree.near(values[0], 2)
    for node in taken:
        tree.take(node)
    assert not set(taken) & set(tree.near(values[0], 64))


def test_line_windows_cover_every_long_run():
    text = "\n".join(" ".join(["w"] * n) for n in (3, 9, 1, 0, 20, 2, 2, 2))
    covered = set()
    for _, _, _, first, last in line_dedup.line_windows(text, 10):
        covered |= set(range(first, last + 1))
    assert covered == set(range(7))
    assert line_dedup.line_windows("a b c", 10) == []


@pytest.mark.parametrize("alphabet", [2, 60])
def test_blocks_find_all_repeated_strings(alphabet):
    draw = np.random.default_rng(alphabet)
    shared = draw.integers(0, alphabet, 700).astype(np.uint8)
    texts = [np.concatenate((draw.integers(0, alphabet, n).astype(np.uint8), shared[a:b],
                             draw.integers(0, alphabet, 300).astype(np.uint8)))
             for n, a, b in ((0, 0, 700), (50, 0, 650), (900, 100, 700), (3, 0, 399))]
    cores = collections.Counter()
    found = [repeated_bytes.string_blocks(t) for t in texts]
    for core, *_ in found:
        cores.update(core.tolist())
    seen = collections.Counter(t[s:s + 400].tobytes() for t in texts for s in range(len(t) - 399))
    for text, (core, _, first, last) in zip(texts, found):
        for start in range(len(text) - 399):
            if seen[text[start:start + 400].tobytes()] > 1:
                assert any(cores[c] > 1 for c, a, b in zip(core.tolist(), first, last) if a <= start <= b)


def test_possible_members_hold_the_best():
    draw = np.random.default_rng(3)
    vectors, queries = draw.integers(-90, 90, (500, 16)), draw.integers(-90, 90, (20, 16))
    possible = top_vectors.possible_members(queries, vectors, 5)
    best = np.argsort(-(queries @ vectors.T), axis=1)[:, :5]
    assert np.take_along_axis(possible, best, axis=1).all()
    assert possible.sum() < possible.size


def test_main_text_of_labelled_pages_not_trained_on():
    trained = page_text.train_page_model(page_text.labelled_pages(300))
    right = total = 0
    for html in page_text.labelled_pages(80, seed=11):
        elements, labels = page_text.PageTree(html).elements, []
        for e in elements:
            labels.append(e.label if e.label is not None else labels[e.parent] if e.parent >= 0 else None)
        for e, label, chance in zip(elements, labels, trained.main_chances(elements)):
            if e.text and label is not None:
                total, right = total + 1, right + ((chance > 0.5) == (label == "1"))
    assert right / total > 0.93
    page = ("<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n  two<br>three<p>Four<script>x"
            "</script></article><footer>&copy; us</footer>")
    assert page_text.main_text(trained, page) == "A & B\n\nOne two three\n\nFour"
    assert [page_text.main_text(trained, x) for x in (None, "", "<nav></nav>")] == ["", "", ""]


def test_co_training_on_held_out_rows():
    draw = np.random.default_rng(4)
    truth = draw.random(1200) < 0.6
    text = (draw.normal(size=(1200, 5)) + truth[:, None]).astype(np.float32)
    meta = (draw.normal(size=(1200, 3)) + truth[:, None]).astype(np.float32)
    labels = np.where(np.arange(1200) < 200, truth, -1)

    def draw(weights, n):
        pool = text[200:], meta[200:]
        return *pool, *[quality_model.sure_labels(x, w) for x, w in zip(pool, weights)]

    trained = quality_model.co_train(text[:200], meta[:200], labels[:200], draw)
    by_text, _, both = trained.score(text[200:], meta[200:])
    assert ((both > 0.5) == truth[200:]).mean() > 0.88
    assert ((both > 0.5) == truth[200:]).mean() >= ((by_text > 0.5) == truth[200:]).mean() - 0.01
    for n in (0, 200):
        untold = quality_model.co_train(text[:n], meta[:n], np.ones(n, int), draw)
        assert np.isfinite(untold.score(text, meta)[2]).all()
