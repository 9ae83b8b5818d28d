"""The trie compared with one built from whole texts."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from salesmart.llm import jobs, prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string"


def plain_trie(rows: list[tuple]) -> set[tuple]:
    """Put every conversation together and group all its prefixes."""
    own = defaultdict(list)
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(own):
        head = zlib.crc32(str(conv).encode()) % 6
        whole = tuple(own.get(conv - conv % 100, [])[:head] + own[conv][head:])
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append((conv, depth == len(whole)))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    return {
        (
            inside[0][0],
            len(node),
            members[node[:-1]][0][0] if node else None,
            len(inside),
            children[node],
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(str(c) for c, last in inside if last).encode()).hexdigest(),
        )
        for node, inside in members.items()
    }


def trie(spark, rows: list[tuple], parts: int = 3) -> list[tuple]:
    conv = F.col("conv")
    table = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 AS depth", "2 AS print", "3 AS conv").repartition(parts)
    return [tuple(r) for r in prefix_trie.prefix_trie(table, conv - conv % 100, F.crc32(conv.cast("string").cast("binary")) % 6).collect()]


def made_turns() -> list[tuple]:
    """Made-up turns: few different texts, so that many conversations share their beginnings."""
    made = random.Random(4)
    rows = [(c, t, made.choice(["user", "assistant"]), made.choice(["a", "bb", "çé", "a\0b"])) for c in [*range(90), *range(130, 190)] for t in range(made.randint(1, 7))]
    rows += [(200 + c, t, "user", "same") for c in range(40) for t in range(3)]
    return [*rows, (3, None, "user", "x"), (3, None, None, None), (5, 2, None, "y"), (5, 2, None, "y"), (6, 1, "user", None), (None, 1, "user", "z"), (7, 9, "user", "long " * 40_000)]


def test_equals_a_trie_of_whole_texts(spark):
    rows = made_turns()
    found = trie(spark, rows)
    assert set(found) == plain_trie(rows) and len(found) == len(set(found))
    assert set(trie(spark, rows[:1])) == plain_trie(rows[:1])
    assert trie(spark, [(None, 1, "user", "z")]) == []


def test_one_conversation_spread_over_partitions(spark, monkeypatch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parts, kept = [], prefix_trie.stored
    monkeypatch.setattr(prefix_trie, "stored", lambda t: parts.append(kept(t)) or parts[-1])
    rows = [(100, t, "user", f"turn {t % 7}") for t in range(250)] + [(c, t, "user", f"turn {t}") for c in (99, 101, 102) for t in range(9)]
    turns = spark.createDataFrame(rows, COLUMNS).withColumnRenamed("conv_id", "conv").repartition(4)
    numbered = prefix_trie.numbered_turns(turns, 0)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts[0].filter("conv = 100").select("part").distinct().count() > 2
    value = 0
    for at, r in enumerate(sorted(numbered.filter("conv = 100").collect(), key=lambda r: r.at), 1):
        value = prefix_trie.joined(value, prefix_trie._code(r.high, r.low), 1)
        assert r.at == at and bytes(r.print) == value.to_bytes(16, "big")
    assert set(trie(spark, rows)) == plain_trie(rows)


def test_equal_codes_of_different_turns_are_found(spark, monkeypatch):
    right = prefix_trie.codes
    monkeypatch.setattr(prefix_trie, "codes", lambda role, text, salt: right(role, text, salt) if salt else (F.length(text).cast("long"), F.lit(1).cast("long")))
    rows = made_turns()[:200]
    assert set(trie(spark, rows)) == plain_trie(rows)


def test_all_conversations_of_a_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert {tuple(r) for r in jobs.shared_prefixes(spark, sf001).collect()} == plain_trie(rows)
