"""Trie of the prefixes that rebuilt conversations share.

A rebuilt conversation is the head of another one followed by the rest of its own turns. No
such text is ever put together. Every prefix has a fingerprint, an element of a monoid:
the fingerprint of two joined sequences follows from those of the parts and the length of the
second. The scan over the sorted turns uses this to join what different tasks found, and
the fingerprints of a rebuilt conversation follow from those of the head and of its own turns.

Equal fingerprints are verified. A turn's code refers to its stored role and text; it is
checked that no two different turns have one code, and that all prefixes of one fingerprint end
in the same code. By induction over the depth they are equal then. Should a check fail, all is
done again with other codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.functions.lineage import stored

PRIME = (1 << 127) - 1
BASE = 0x5851F42D4C957F2D14057B7EF767814F
UNDO_BASE = pow(BASE, -1, PRIME)
NOTHING = bytes(16)
#: Turns that a conversation can take from another one at most.
LONGEST_HEAD = 5


def joined(first: int, second: int, length: int) -> int:
    """Fingerprint of a sequence followed by another one of so many turns."""
    return (first * pow(BASE, length, PRIME) + second) % PRIME


def _number(value: bytes) -> int:
    return int.from_bytes(value, "big")


def _code(high: int, low: int) -> int:
    return ((high & (1 << 64) - 1) << 64 | low & (1 << 64) - 1) % PRIME


def codes(role: Column, text: Column, salt: int) -> tuple[Column, Column]:
    """Two numbers that refer to a turn's role and text."""
    return F.xxhash64(F.lit(2 * salt), role, text), F.xxhash64(F.lit(2 * salt + 1), role, text)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``at``, ``print`` and ``total`` (characters) to sorted turns, from where the partition or conversation begins."""
    known, at, value, total = None, 0, 0, 0
    for batch in batches:
        places, prints, totals = [], [], []
        for conv, high, low, chars in zip(*(batch.column(c).to_pylist() for c in ("conv", "high", "low", "chars")), strict=True):
            if conv != known:
                known, at, value, total = conv, 0, 0, 0
            at, value, total = at + 1, joined(value, _code(high, low), 1), total + chars
            places.append(at)
            prints.append(value.to_bytes(16, "big"))
            totals.append(total)
        yield _replaced(batch, places, prints, totals)


def _replaced(batch: pa.RecordBatch, places: list[int], prints: list[bytes], totals: list[int]) -> pa.RecordBatch:
    new = {"at": pa.array(places, pa.int64()), "print": pa.array(prints, pa.binary()), "total": pa.array(totals, pa.int64())}
    return pa.RecordBatch.from_pydict({c: new.get(c, batch.column(c)) for c in batch.schema.names})


def _with_earlier(before: dict[int, tuple]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put in front of each partition's first conversation what earlier partitions hold of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("part", "conv", "at", "print", "total")), strict=True)
            places, prints, totals = [], [], []
            for part, conv, at, value, total in rows:
                known, length, head, chars = before.get(part, (None, 0, 0, 0))
                if conv == known:
                    value, at, total = joined(head, _number(value), at).to_bytes(16, "big"), at + length, total + chars
                places.append(at)
                prints.append(value)
                totals.append(total)
            yield _replaced(batch, places, prints, totals)

    return run


def numbered_turns(turns: DataFrame, salt: int) -> DataFrame:
    """Turns with their place in the conversation and the fingerprint of all up to there.

    Rows (conv, at, print, high, low, chars, total). Partitions hold ranges of the order, so a
    conversation of any length is spread over tasks; one row per partition goes to the driver.
    """
    order = ["conv", F.asc_nulls_first("turn"), "role", "text"]
    high, low = codes(F.col("role"), F.col("text"), salt)
    placed = (
        turns.repartitionByRange("conv", F.asc_nulls_first("turn"), "role", F.substring("text", 1, 64))
        .sortWithinPartitions(*order)
        .select("conv", F.spark_partition_id().alias("part"), high.alias("high"), low.alias("low"), F.length("text").cast("long").alias("chars"))
        .withColumns({"at": F.lit(0).cast("long"), "print": F.lit(NOTHING), "total": F.lit(0).cast("long")})
    )
    scanned = stored(placed.mapInArrow(_scan, placed.schema))
    before, state = {}, (None, 0, 0, 0)
    for part, last in sorted(scanned.groupBy("part").agg(F.max(F.struct("conv", "at", "print", "total"))).collect()):
        before[part] = state
        same = last.conv == state[0]  # then the whole partition belongs to this conversation
        _, length, head, chars = state if same else (None, 0, 0, 0)
        state = (last.conv, length + last.at, joined(head, _number(last.print), last.at), chars + last.total)
    return scanned.mapInArrow(_with_earlier(before), scanned.schema).drop("part")


def _behind_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the fingerprint of another head in the place of that of the first ``skipped`` own turns."""
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("at", "print", "total", "skipped", "own_print", "own_total", "taken", "head_print", "head_total"))
        places, prints, totals = [], [], []
        for at, value, total, skipped, own, own_total, taken, head, head_total in zip(*columns, strict=True):
            prints.append(joined(_number(head) - _number(own), _number(value), at - skipped).to_bytes(16, "big"))
            places.append(at - skipped + taken)
            totals.append(total - own_total + head_total)
        yield _replaced(batch, places, prints, totals)


def _parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``parent``, the fingerprint without the last turn."""
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("print", "high", "low")), strict=True)
        parents = [((_number(value) - _code(high, low)) * UNDO_BASE % PRIME).to_bytes(16, "big") for value, high, low in rows]
        yield batch.append_column("parent", pa.array(parents, pa.binary()))


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of one node that stand in one batch: rows (depth, print, conv, ids)."""
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("depth", "print", "conv")), strict=True)
        found = [(*node, ids[0], ",".join(map(str, ids))) for node, ids in ((n, [r[2] for r in g]) for n, g in groupby(rows, lambda r: r[:2]))]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.binary(), pa.int64(), pa.string()), strict=True)], ["depth", "print", "conv", "ids"]) if found else batch.slice(0, 0).append_column("ids", pa.array([], pa.string()))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's id lists, in order: rows (depth, print, ends). Only one list is held at a time."""

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(("depth", "print", "ends"), d, strict=True)) for d in done], pa.schema({"depth": pa.int64(), "print": pa.binary(), "ends": pa.string()}))

    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "print", "ids")), strict=True):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield rows(done)
    if node:
        yield rows([(*node, digest.hexdigest())])


def rebuilt_prefixes(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """Rows (conv, depth, print, high, low, chars, total, whole, last) for every prefix of every rebuilt conversation.

    ``turns`` are numbered turns. ``total`` counts the characters up to the depth, ``whole`` those
    of the rebuilt conversation, and ``last`` marks its end. The empty prefix has depth 0.
    """
    start = F.when(F.col("at") <= LONGEST_HEAD, F.struct("at", "print", "high", "low", "chars", "total"))
    own = turns.groupBy("conv").agg(F.max("at").alias("turns"), F.max("total").alias("all"), F.array_sort(F.collect_list(start)).alias("start"))
    heads = own.select(F.col("conv").alias("base"), F.col("start").alias("other"))

    def up_to(prefixes: Column, turn: Column, part: str) -> Column:
        return F.coalesce(F.get(prefixes, turn.cast("int") - 1)[part], F.lit(NOTHING) if part == "print" else F.lit(0).cast("long"))

    convs = stored(
        own.withColumns({"base": base, "skipped": F.least(head, F.lit(LONGEST_HEAD)).cast("long")})
        .join(heads, "base", "left")
        .withColumn("other", F.slice(F.coalesce("other", F.slice("start", 1, 0)), F.lit(1), F.col("skipped").cast("int")))
        .withColumn("taken", F.size("other").cast("long"))
        .select(
            "conv",
            "other",
            "skipped",
            "taken",
            (F.col("taken") + F.greatest(F.col("turns") - F.col("skipped"), F.lit(0))).alias("end"),
            up_to(F.col("start"), F.col("skipped"), "print").alias("own_print"),
            up_to(F.col("start"), F.col("skipped"), "total").alias("own_total"),
            up_to(F.col("other"), F.col("taken"), "print").alias("head_print"),
            up_to(F.col("other"), F.col("taken"), "total").alias("head_total"),
            (F.col("turns") > F.col("skipped")).alias("goes_on"),
            "all",
        )
        .withColumn("whole", F.col("head_total") + F.when(F.col("goes_on"), F.col("all") - F.col("own_total")).otherwise(0))
    )
    columns = ["conv", "at", "print", "high", "low", "chars", "total", "whole", "end"]
    none = F.lit(0).cast("long")
    root = F.struct(none.alias("at"), F.lit(NOTHING).alias("print"), none.alias("high"), none.alias("low"), none.alias("chars"), none.alias("total"))
    taken = convs.select("conv", "whole", "end", F.inline(F.concat(F.array(root), "other"))).select(columns)
    rest = turns.join(convs.filter("goes_on").drop("other", "all"), "conv").filter("at > skipped")
    return taken.union(rest.mapInArrow(_behind_heads, rest.schema).select(columns)).select(
        "conv", F.col("at").alias("depth"), "print", "high", "low", "chars", "total", "whole", (F.col("at") == F.col("end")).alias("last")
    )


def _nodes(turns: DataFrame, base: Column, head: Column) -> tuple[DataFrame, DataFrame]:
    """All prefixes, and one row per distinct one, verified."""
    contents = turns.select("role", "text").distinct()
    for salt in count():
        high, low = codes(F.col("role"), F.col("text"), salt)
        if not contents.groupBy(high, low).count().filter("count > 1").isEmpty():
            continue
        prefixes = stored(rebuilt_prefixes(numbered_turns(turns, salt), base, head))
        ends = [f(c).alias(f"{name}_{c}") for c in ("high", "low") for name, f in (("least", F.min), ("most", F.max))]
        nodes = stored(
            prefixes.groupBy("depth", "print").agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv_id"), F.min(F.col("total") - F.col("chars")).alias("before"), *ends)
        )
        if nodes.filter("least_high != most_high OR least_low != most_low").isEmpty():
            return prefixes, nodes.withColumnsRenamed({"least_high": "high", "least_low": "low"}).drop("most_high", "most_low")


def prefix_trie(conversations: DataFrame, base: Column, head: Column) -> DataFrame:
    """The trie of all rebuilt conversations, one row per node.

    ``conversations`` has conv_id (long), turn, role and text. Conversation c is rebuilt from the first ``head`` turns (5 at
    most) of conversation ``base`` and its own turns after its first ``head``; both are expressions on
    the column ``conv``. Turns are ordered by turn, missing ones first, then by role and text. A missing
    role or text is empty. Turns without a conv_id are left out; repeated turns all count.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (characters that need no second pass, in the subtree) and ends_sha256 (of the
    ids that end here). Without conversations there is no node. Needs a checkpoint folder.
    """
    empty = F.lit("")
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    prefixes, nodes = _nodes(turns, base, head)
    fields = StructType([*nodes.schema.fields, prefixes.select(F.col("print").alias("parent")).schema[0]])
    nodes = stored(nodes.mapInArrow(_parents, fields))
    below = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(below, ["depth", "print"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))

    # From some depth on a conversation is the smallest member of all its nodes. What lies before is shared with a smaller one, and saved.
    own = nodes.groupBy(F.col("conv_id").alias("conv")).agg(F.min("depth").alias("from"), F.min("before").alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    sums = (
        prefixes.join(own, "conv", "left")
        .withColumn("saved", F.when(F.col("from").isNull() | (F.col("depth") < F.col("from")), F.coalesce("shared", "whole") - F.col("total") + F.col("chars")))
        .groupBy("depth", "print")
        .agg(F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))
    )
    ends = prefixes.filter("last").select("depth", "print", "conv")
    lists = ends.repartitionByRange("depth", "print", "conv").sortWithinPartitions("depth", "print", "conv").mapInArrow(_id_lists, "depth long, print binary, conv long, ids string")
    digests = lists.repartition("depth", "print").sortWithinPartitions("depth", "print", "conv").mapInArrow(_digests, "depth long, print binary, ends string")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, ["depth", "print"])
        .join(digests, ["depth", "print"], "left")
        .join(parents, ["depth", "parent"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.sha2(empty, 256)).alias("ends_sha256"))
    )
