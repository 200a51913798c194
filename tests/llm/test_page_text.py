"""Main texts of small pages made up for the test, and marginals against all labellings."""

from __future__ import annotations

import itertools
import math

import pytest

from chargeflow.llm import page_text

LONG = "This sentence is long enough to count as the content of a page."


@pytest.fixture(scope="module")
def model():
    return page_text.train_page_model(page_text.labelled_pages())


@pytest.mark.parametrize("inside, text", [
    ('<p>See the <a class="reference external">annual report</a> for <span class="share">all</span> details.</p>',
     "See the annual report for all details."),
    ("<ul><li><a href=x>First page</a></li><li><a href=y>Second page</a></li></ul>", "First page\n\nSecond page"),
    ("<p>Here <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x</annotation></math> holds.</p>", "Here x=2 holds."),
    ('<ul class="share"><li><a href=f>Share on F</a></li></ul>', ""),
], ids=["inline classes", "list of links", "formula", "share links"])
def test_article_parts(model, inside, text):
    html = f"<nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>A title</h1><p>{LONG}</p>{inside}</article>"
    assert page_text.main_text(model, html) == "\n\n".join(x for x in ("A title", LONG, text) if x)


@pytest.mark.parametrize("around", ['<div id="disqus_thread">', '<div class="zz9">'])
def test_reader_comments_stay_out(model, around):
    html = f"<article><h1>A title</h1><p>{LONG}</p></article>{around}<div><p>I disagree. {LONG}</p></div></div>"
    assert page_text.main_text(model, html) == f"A title\n\n{LONG}"


def test_marginals_equal_the_sum_over_all_labellings(model):
    html = f"<div class=menu><ul><li>a</li></ul></div><div><p>{LONG}</p><ul><li><a>b</a></li></ul><p>c</p></div>"
    elements = page_text.PageTree(html).elements
    totals, whole = [0.0] * len(elements), 0.0
    for states in itertools.product((0, 1), repeat=len(elements)):
        weight = 1.0
        for element, state in zip(elements, states):
            if element.parent < 0:
                on = model.root
            else:
                on = (model.listed if element.tag in page_text.LISTED else model.child)[states[element.parent]]
            weight *= on if state else 1 - on
            weight *= math.exp(sum(model.signs.get(s, 0.0) for s in page_text._signs(element))) if state else 1
        whole += weight
        totals = [t + weight * s for t, s in zip(totals, states)]
    assert model.main_chances(elements) == pytest.approx([t / whole for t in totals])
