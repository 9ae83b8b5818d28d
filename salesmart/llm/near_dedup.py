"""Near-duplicate documents by MinHash over word shingles.

Each text's set of shingles is reduced by one-permutation hashing: one hash
function deals the shingles into bins, every bin keeps its smallest value, and an
empty bin borrows from a pseudo-random filled one (optimal densification). Groups
of bins form bands; texts that agree on a whole band meet in a bucket, and texts that buckets join
are a family. Every text of a family is compared with every other on the full shingle sets, inside
tasks of bounded size, so no pair becomes a row.

In a family too large for one task, star-shaped pairs (centre to member) first join most texts, at
some n comparisons a turn. Then only texts outside its largest group are compared with all others.

Buckets miss a similar pair now and then. So every text also names its rarest shingles, a quarter of
them and one: two similar texts always share one of these. Texts of different families that share
enough of them are compared in full, which leaves no link out. Within a family this is done already.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.lineage import stored
from salesmart.llm.components import connected
from salesmart.llm.words import SHINGLE_WORDS, chunks, constants, find_words, mix, shingle_sets, with_id

SIMILARITY_PERCENT = 75
BINS = 128
BANDS = 32
#: How often stars are formed in large families.
TURNS = 2
#: Shingles that one side of a comparison within a task holds; a short text counts as LEAST_SHINGLES.
BLOCK_SHINGLES = 1_000_000
LEAST_SHINGLES = 200
#: Up to so many ids of texts to compare, or shared shingles, are sent to every executor; above, all rows are shuffled to find them.
BROADCAST_IDS = 2_000_000
#: Shingles of centres (8 bytes each) that may be sent to every executor; above, rows are shuffled.
BROADCAST_SHINGLES = 1_000_000

#: One text in so many tells which shingles are common, and so many of these are told apart at most. This decides
#: only how many texts are compared in vain, not which links are found.
COMMON_SAMPLE = 16
COMMON_SHINGLES = 1_000_000

EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(57)
#: Row b: the order in which an empty bin b looks for a filled one.
DONORS = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(7)).reshape(BINS, BINS), axis=1)
IN_BAND = constants(BINS, 11)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of every bin, for sorted distinct shingle hashes (at least one)."""
    first = np.searchsorted(shingles, EDGES)
    filled = np.diff(first, append=len(shingles)) > 0
    bins, empty = np.arange(BINS), np.flatnonzero(~filled)
    order = DONORS[empty]
    bins[empty] = order[np.arange(len(empty)), np.argmax(filled[order], axis=1)]
    return shingles[first[bins]]


def buckets(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal keys mean that the whole band is equal."""
    bands = (mix(signature(shingles)) * IN_BAND).reshape(BANDS, -1).sum(axis=1, dtype=np.uint64)
    return mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def digest(shingles: np.ndarray) -> bytes:
    """128 bits that stand for the whole set."""
    a, b = mix(shingles + np.uint64(3)).sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)
    return int(a).to_bytes(8, "big") + int(b).to_bytes(8, "big")


def rarest(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first shingles of a set, in one order for all sets: those not in the sorted ``common`` ones, then by count.

    Similar sets share at least ``least`` shingles, so the first that they share is followed by ``least - 1`` others in both.
    """
    least = -(-len(shingles) * SIMILARITY_PERCENT // 100)
    at = np.searchsorted(common, shingles)
    at[at == len(common)] = 0
    seen = np.where(common[at] == shingles, counts[at], 0) if len(common) else np.zeros(len(shingles), np.int64)
    return shingles[np.argsort(seen, kind="stable")[: len(shingles) - least + 1]]


def sketcher(common: np.ndarray, counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function from texts to their sketches, given the common shingles."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = shingle_sets(find_words(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([buckets(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.array([rarest(s, common, counts).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "node", "buckets", "rare"],
            )

    return sketch


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        sets = [s for s in shingle_sets(find_words(batch.column("text"))) if len(s)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([digest(s) for s in sets], pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
            ["node", "shingles"],
        )


def full_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows (node, shingles) of the wanted nodes, once each."""
    sets = texts.mapInArrow(_full_sets, "node binary, shingles array<long>").groupBy("node").agg(F.any_value("shingles").alias("shingles"))
    return stored(sets.join(wanted.select("node").distinct(), "node", "left_semi"))


def common_shingles(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several texts of a sample hold, sorted, and the number of these texts."""
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(COMMON_SAMPLE)) == 0).mapInArrow(_full_sets, "node binary, shingles array<long>")
    seen = stored(sample.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1"))
    least = 2
    while seen.filter(F.col("n") >= least).count() > COMMON_SHINGLES:
        least *= 2
    found = seen.filter(F.col("n") >= least).toArrow()
    common, counts = found["shingle"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(common)
    return common[order], counts[order]


def linked(asking: dict[bytes, np.ndarray], asked: dict[bytes, np.ndarray]) -> Iterator[tuple[bytes, bytes]]:
    """Links between the asking and the asked sets, by name: no more than are needed to join the same groups."""
    names, sizes = list(asked), np.array([len(s) for s in asked.values()])
    known, codes = np.unique(np.concatenate(list(asked.values())), return_inverse=True)
    starts, label, inside = np.cumsum(sizes) - sizes, np.arange(len(names)), asking.keys() <= asked.keys()
    for name, own in asking.items():
        mark = np.zeros(len(known), np.int32)
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        mark[at[known[at] == own]] = 1
        both = np.add.reduceat(mark[codes], starts)
        near = np.flatnonzero(both * 100 >= (len(own) + sizes - both) * SIMILARITY_PERCENT)
        groups, first = np.unique(label[near], return_index=True)
        yield from ((name, names[i]) for i in near[first] if names[i] != name)
        if len(groups) > 1:
            label[np.isin(label, groups)] = groups[0]
            if inside and (label == label[0]).all():
                return


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) within each cell, for rows (cell, asks, asked, text) sorted by cell."""

    def found() -> Iterator[pa.RecordBatch]:
        links = list(linked(asking, asked)) if asking and asked else []
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(end, pa.binary()) for end in zip(*links, strict=True)], ["a", "b"])

    current, asking, asked = None, {}, {}
    for batch in chunks(batches):
        sets = shingle_sets(find_words(batch.column("text")))
        for cell, asks, is_asked, own in zip(*(batch.column(c).to_pylist() for c in ("cell", "asks", "asked")), sets, strict=True):
            if cell != current:
                yield from found()
                current, asking, asked = cell, {}, {}
            if len(own):
                name = digest(own)
                if asks:
                    asking[name] = own
                if is_asked:
                    asked[name] = own
    yield from found()


def near_misses(compared: DataFrame) -> DataFrame:
    """The highest similarity by which each node missed a link: rows (node, missed), perhaps two for a node."""
    misses = compared.filter(F.col("percent") < SIMILARITY_PERCENT)
    return reduce(DataFrame.union, [misses.groupBy(F.col(end).alias("node")).agg(F.max("percent").alias("missed")) for end in ("a", "b")])


def placed_members(members: DataFrame, groups: DataFrame, missed: DataFrame) -> DataFrame:
    """Members (node, bucket, size) with their group and the highest similarity by which they missed a link.

    ``linked`` is false for a member that is still alone.
    """
    return (
        members.join(groups, "node", "left")
        .join(missed, "node", "left")
        .select("node", "bucket", "size", F.col("component").isNotNull().alias("linked"), F.coalesce("component", "node").alias("component"), F.coalesce("missed", F.lit(0.0)).alias("missed"))
    )


def star_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of each bucket's members and, in another group, its centre b.

    Centres are drawn anew for every bucket and turn, so a family of texts that shares many buckets gets
    many stars. Members that are still alone come first, and among them those that just missed a link are
    much likelier. A bucket of n members gives n - 1 pairs at most.
    """
    drawn = (F.pmod(F.xxhash64(F.lit(turn), "bucket", "node"), F.lit(1 << 30)) + 1) / F.lit(1 << 30)
    late = -F.ln(drawn) / F.exp(F.col("missed") / 2)
    centre = F.min(F.struct("linked", late.alias("late"), "node", "component", "size")).alias("centre")
    centres = placed.groupBy("bucket").agg(centre).select("bucket", "centre.node", "centre.component", "centre.size")
    return _different(placed.join(centres.toDF("bucket", "other", "other_component", "other_size"), "bucket"))


def _different(pairs: DataFrame) -> DataFrame:
    """Distinct pairs of different groups, without those whose sizes alone rule out the similarity."""
    near = F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * SIMILARITY_PERCENT
    return pairs.filter((F.col("component") != F.col("other_component")) & near).select(F.col("node").alias("a"), F.col("other").alias("b")).distinct()


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with their similarity in percent, by the shingles in rows (node, shingles).

    A few centres stand in very many pairs. Where their sets are measured to be small, they are sent to
    the other ends, and no set is shuffled for every pair it is in.
    """
    pairs = stored(pairs)
    others = stored(sets.join(pairs.select(F.col("b").alias("node")).distinct(), "node", "left_semi").toDF("b", "y"))
    small = F.broadcast if (others.agg(F.sum(F.size("y"))).first()[0] or 0) <= BROADCAST_SHINGLES else lambda table: table
    both = F.size(F.array_intersect("x", "y"))
    return (
        sets.toDF("a", "x")
        .join(pairs, "a")
        .join(small(others), "b")
        .withColumn("both", both)
        .select("a", "b", (F.col("both") * 100 / (F.size("x") + F.size("y") - F.col("both"))).alias("percent"))
    )


def star_groups(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Groups (node, component) that some turns of stars find among the members (node, size, bucket) of large families."""
    sets = full_sets(texts, members)
    groups = members.limit(0).select("node", F.col("node").alias("component"))
    missed = members.limit(0).select("node", F.lit(0.0).alias("missed"))
    for turn in range(TURNS):
        more = stored(compare(star_pairs(placed_members(members, groups, missed), turn), sets))
        links = more.filter(F.col("percent") >= SIMILARITY_PERCENT).select("a", "b")
        groups = connected(groups.toDF("a", "b").union(links))
        missed = stored(missed.union(near_misses(more)).groupBy("node").agg(F.max("missed").alias("missed")))
    return groups


def _blocks(load: Column) -> Column:
    return F.ceil(F.sum(load) / BLOCK_SHINGLES).cast("int")


def large_family_cells(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Cells in which nodes (node, id, family, load) outside their family's largest group meet the whole family.

    The family is cut into blocks, and so are those outside; every two blocks make a cell.
    """
    placed = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    loads = placed.groupBy("family", "component").agg(F.sum("load").alias("load"))
    largest = loads.groupBy("family").agg(F.max_by("component", F.struct("load", "component")).alias("largest"))
    placed = placed.join(largest, "family").withColumn("outside", F.col("component") != F.col("largest"))
    counts = placed.groupBy("family").agg(_blocks(F.col("load")).alias("blocks"), _blocks(F.when(F.col("outside"), F.col("load"))).alias("outer"))
    dealt = placed.join(counts.filter("outer > 0"), "family").withColumn("drawn", F.xxhash64("node"))
    asked = dealt.select("id", "family", F.expr("pmod(drawn, blocks)").alias("x"), F.explode(F.expr("sequence(0, outer - 1)")).alias("y"), F.lit(False).alias("asks"))
    asks = dealt.filter("outside").select("id", "family", F.explode(F.expr("sequence(0, blocks - 1)")).alias("x"), F.expr("pmod(drawn, outer)").alias("y"), F.lit(True).alias("asks"))
    return asked.union(asks).select("id", F.xxhash64("family", "x", "y").alias("cell"), "asks", (~F.col("asks")).alias("asked"))


def family_links(nodes: DataFrame, members: DataFrame, rows: DataFrame, every_pair: bool) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) that join the groups of all nodes (node, id), whose texts are in the rows (id, text).

    Also returns the rows (node, family) of the families in which no link is left to be found.
    """
    centres = members.groupBy("bucket").agg(F.min("node").alias("b"))
    families = connected(members.join(centres, "bucket").select(F.col("node").alias("a"), "b"))
    load = F.greatest("n_shingles", F.lit(LEAST_SHINGLES)).alias("load")
    placed = stored(nodes.select("node", "id", load).join(families.toDF("node", "family"), "node"))
    wanted = placed.select(F.col("id").alias("wanted")).distinct()
    small = F.broadcast if placed.count() <= BROADCAST_IDS else lambda table: table
    texts = stored(rows.join(small(wanted), F.col("id").eqNullSafe(F.col("wanted")), "left_semi"))

    sizes = placed.groupBy("family").agg(F.sum("load").alias("total"))
    large = stored(sizes.filter(F.col("total") > BLOCK_SHINGLES).select("family"))
    cells = placed.join(large, "family", "left_anti").select("id", F.xxhash64("family").alias("cell"), F.lit(True).alias("asks"), F.lit(True).alias("asked"))
    groups, settled = None, placed.select("node", "family")
    if not large.isEmpty():
        crowd = stored(placed.join(large, "family"))
        groups = star_groups(stored(members.join(crowd.select("node"), "node", "left_semi")), texts.join(crowd.select(F.col("id").alias("wanted")).distinct(), F.col("id").eqNullSafe(F.col("wanted")), "left_semi"))
        if every_pair:
            cells = cells.union(large_family_cells(crowd, groups))
        else:
            settled = settled.join(large, "family", "left_anti").select("node", "family")
    dealt = texts.join(cells.withColumnRenamed("id", "wanted"), F.col("id").eqNullSafe(F.col("wanted"))).select("cell", "asks", "asked", "text")
    links = dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links, "a binary, b binary")
    return links.union(groups) if groups is not None else links, settled


def missed_links(sketches: DataFrame, groups: DataFrame, settled: DataFrame, rows: DataFrame) -> DataFrame:
    """All links (a, b) between different groups (node, component), by the rarest shingles in the sketches.

    Texts of one settled family (node, family) are not compared again: a text that is just too different from
    a large family would otherwise make a pair with each of its members. Two sets can only be similar if the rare shingles that they share, with all that come after them, are enough.
    """
    parts = groups.join(settled, "node", "full").select("node", F.coalesce("family", "component").alias("part"))
    part = F.xxhash64(F.coalesce("part", "node")).alias("part")
    placed = sketches.filter("node is not null").join(parts, "node", "left").select("node", "id", F.col("n_shingles").alias("size"), part, F.explode("rare").alias("shingle"))
    between = stored(placed.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low != high").select("shingle"))
    few = F.broadcast if between.count() <= BROADCAST_IDS else lambda table: table
    members = stored(placed.join(few(between), "shingle").groupBy("shingle", "node", "size", "part").agg(F.min("id").alias("id")))
    others = members.toDF("shingle", "b", "other_size", "other_part", "other_id")
    small, large = F.least("size", "other_size"), F.greatest("size", "other_size")
    needed = F.ceil((F.col("size") + F.col("other_size")) * SIMILARITY_PERCENT / (100 + SIMILARITY_PERCENT) - 1e-6)
    after = F.ceil(large * SIMILARITY_PERCENT / 100) - 1
    shared = (
        members.withColumnRenamed("node", "a")
        .join(others, "shingle")
        .filter((F.col("a") < F.col("b")) & (F.col("part") != F.col("other_part")) & (small * 100 >= large * SIMILARITY_PERCENT))
        .groupBy("a", "b", "size", "other_size")
        .agg(F.count("*").alias("both"), F.min("id").alias("id"), F.min("other_id").alias("other_id"))
    )
    pairs = stored(shared.filter(F.col("both") + after >= needed))
    ends = pairs.select(F.col("a").alias("node"), "id").union(pairs.select("b", "other_id"))
    texts = rows.join(ends.select(F.col("id").alias("wanted")).distinct(), F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    return stored(compare(pairs.select("a", "b"), full_sets(texts, ends)).filter(F.col("percent") >= SIMILARITY_PERCENT).select("a", "b"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", every_pair: bool = True) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    Without ``every_pair``, families too large for one task are joined by stars alone, and the links
    that these leave out are found by rare shingles.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest
    id that links lead to) and ``kept`` (true for the document with that id). A text
    without words, or null, is linked with nothing and stays. Rows that repeat an id
    all get their own row. A row without an id takes part; it is kept only if its whole
    group has no id. Needs a checkpoint folder.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketch = sketcher(*common_shingles(rows))
    sketches = stored(rows.mapInArrow(sketch, with_id(rows, "n_shingles long, node binary, buckets array<long>, rare array<long>")))
    nodes = sketches.filter("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("buckets").alias("buckets")
    )
    members = nodes.select("node", F.col("n_shingles").alias("size"), F.explode("buckets").alias("bucket"))
    members = stored(members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"), "bucket").drop("n"))
    links, settled = family_links(nodes, members, rows, every_pair)
    groups = connected(links)
    missed = missed_links(sketches, groups, settled, rows)
    if not missed.isEmpty():
        groups = connected(groups.toDF("a", "b").union(missed))
    smallest = nodes.select("node", "id").join(groups, "node").groupBy("component").agg(F.min("id").alias("component_id"))
    linked = groups.join(smallest, "component").select("node", F.col("component_id").alias("linked_id"))
    alone = nodes.select("node", F.col("id").alias("own_id"))
    labels = alone.join(linked, "node", "left").select("node", F.coalesce("linked_id", "own_id").alias("component_id"))
    found = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (
        sketches.select("id", "n_shingles", "node")
        .join(labels, "node", "left")
        .select(F.col("id").alias(id_column), "n_shingles", found.alias("component_id"), F.col("id").eqNullSafe(found).alias("kept"))
    )
