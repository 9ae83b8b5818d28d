"""Personal data in made-up texts. All names, addresses and numbers are invented for the test."""

from __future__ import annotations

import random
import re
import time

import pytest

from salesmart.llm import jobs, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(re.sub("[^0-9]", "", number)))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


CHECKS = {
    "email": lambda m: True,
    "ip": lambda m: max(map(int, m.split("."))) < 256,
    "card": lambda m: 16 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(m),
    "phone": lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15,
}


def plainly(text: str) -> dict:
    return {k: [m.span() for m in re.finditer(p, text) if CHECKS[k](m[0])] for k, p in PATTERNS.items()}


def test_plain_spans_equal_the_patterns():
    made = random.Random(6)
    pieces = ["a", "x.y", "@", "@b.c", ".", "-", " ", "+", "1", "25", "4111 1111 1111 1111", "0000000000000000", "10.0.0.1", "(", ")", "_", "é", "+49 30 123456", "\n", "%"]
    for _ in range(3000):
        text = "".join(made.choices(pieces, k=made.randint(1, 14)))
        assert personal_data.plain_spans(text) == plainly(text), text


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("Write to jo.doe [at] mail (dot) example [dot] com today", "email", "jo.doe [at] mail (dot) example [dot] com"),
        ("Write to jo at example dot com.", "email", "jo at example dot com"),
        ("jo_at_example_dot_com", "email", "jo_at_example_dot_com"),
        ("Mail jоhn@exаmple.com now", "email", "jоhn@exаmple.com"),
        ("Mail jоhn@example.com now", "email", "jоhn@example.com"),
        ("jo​hn@​example.com", "email", "jo​hn@​example.com"),
        ("at １０.０.０.７, yes", "ip", "１０.０.０.７"),
        ("host 192 dot 168 dot 1 dot 7 is up", "ip", "192 dot 168 dot 1 dot 7"),
        ("one two seven dot zero dot zero dot one", "ip", "one two seven dot zero dot zero dot one"),
        ("call plus four nine three zero one two three four five six!", "phone", "plus four nine three zero one two three four five six"),
        ("card four one one one 1111 1111 one one one one", "card", "four one one one 1111 1111 one one one one"),
    ],
)
def test_disguises_map_back_to_the_source(text, kind, found):
    spans = personal_data.disguised_spans(text, personal_data.plain_spans(text))
    assert [text[a:b] for a, b in spans[kind]] == [found] and not any(s for k, s in spans.items() if k != kind)


@pytest.mark.parametrize(
    "text",
    ["Meet me at example.com.", "Look at the dot. There", "one two three four", "a polka dot dress at noon", "Call +1 (743) 555-3824 un jour", "mail a@b.com at ten", "Точка и почта", "un 4785380592391138", "(at) 5"],
)
def test_clean_or_plain_texts_get_no_more_spans(text):
    assert not any(personal_data.disguised_spans(text, personal_data.plain_spans(text)).values())


def test_rewritten_pieces_map_back():
    step = personal_data.Transducer(re.compile("b+|-"), lambda m: "XY" if m[0] != "-" else "")("abbbc-d")
    assert step.text == "aXYcd"
    assert [step.source(*s) for s in ((0, 1), (1, 3), (2, 4), (3, 4), (3, 5), (4, 5))] == [(0, 1), (1, 4), (1, 5), (4, 5), (4, 7), (6, 7)]


def test_long_texts_take_time_in_proportion():
    started = time.monotonic()
    for part in ("x", "1", "@", " ", "@a.b ", "one ", "a at ", "+1", "[", "1.", "- ", "а", "a@"):
        text = part * (400_000 // len(part))
        personal_data.disguised_spans(text, personal_data.plain_spans(text))
    assert time.monotonic() - started < 60


def test_rows(spark, sf001):
    rows = [(1, "a@b.c d [at] e.f"), (1, "a@b.c d [at] e.f"), (2, None), (3, ""), (None, "é 10.0.0.1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS spans")
    found = sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in personal_data.find_personal_data(docs).collect())
    both = [("email", 0, 5, False), ("email", 6, 16, True)]
    assert found == [(0, [("ip", 2, 10, False)]), (1, both), (1, both), (2, []), (3, [])]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in jobs.personal_data_spans(spark, sf001).collect():
        plain = plainly(texts[r.doc_id])
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, plain.values()))
        if not r.n_disguised:
            assert r.spans == ",".join(f"{k}:{a}:{b}" for k, spans in plain.items() for a, b in spans)
