"""Article text that must stay, and licences in any layout."""

from __future__ import annotations

import textwrap

import pytest
from pyspark.sql import functions as F

from salesmart.llm import licences, page_text


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<h2 class='section-header'>Head</h2>", "Head"),
        ("<p class='lead share'>Lead</p>", "Lead"),
        ("<table class='menu'><tr><td>Soup</td></tr></table>", "Soup"),
        ("<p data-id=menu>Text</p>", "Text"),
        ("<p data-n=O'Brien>One</p><p>it's</p>", "One\n\nit's"),
        ("<p data-n=O'Brien>One</p>", "One"),
        ('<p title="5" tall">Tall</p>', "Tall"),
        ('<p title="a > b">More</p>', "More"),
        ("<svg/><p>After</p>", "After"),
        ("<svg width='1'/><p>After</p>", "After"),
        ("<svg><text>no</text></svg><p>After</p>", "After"),
        ("<div class='header-image wide'>Shown</div>", "Shown"),
        ("<div class='ad big'>Buy</div><ul class=share><li>no</ul><p>Yes</p>", "Yes"),
    ],
)
def test_articles_stay_whole(inside, text):
    assert page_text.main_text(f"<nav>menu</nav><article>{inside}</article><footer>end</footer>") == text


def test_reader_comments_are_no_articles():
    assert page_text.main_text("<article><p>Story</p></article><article class='comment'><p>First!</p></article>") == "Story"


def test_tags_take_time_in_proportion():
    for part in ("<p a='", '<p a="', "<p =", "<svg ", "<a b=c", "<", "='", "<p a=b' "):
        page_text.main_text(part * (100_000 // len(part)))


def wrapped(text: str, width: int) -> str:
    return "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in text.split("\n\n"))


def test_licences_in_any_layout(spark):
    known = licences.known_licences(spark)
    texts = {r.licence: r.text for r in known.filter("not notice").collect()}
    assert len(texts) >= 13
    rows = [(name, width, wrapped(text, width)) for name, text in texts.items() for width in range(50, 81, 2)]
    docs = spark.createDataFrame([(i, r[2]) for i, r in enumerate(rows)], "doc_id long, text string").repartition(8)
    found = {r.doc_id: r.licence for r in licences.find_licences(docs, known).collect()}
    missed = {name: [w for i, (n, w, _) in enumerate(rows) if n == name and found[i] != name] for name in texts}
    assert not {name: widths for name, widths in missed.items() if widths}


def test_copyright_notices_go_and_sentences_stay(spark):
    lines = ["Copyright (c) 2020 A. Person", "© 2021 B", "COPYRIGHT 1999-2001 C", "Copyright <year> <owner>", "copyright holders be liable", "Copyright law applies"]
    rows = spark.createDataFrame([(x,) for x in lines], "text string")
    kept = rows.filter(licences.digest(licences.canonical(F.col("text"))).isNotNull()).collect()
    assert [r.text for r in kept] == lines[4:]
