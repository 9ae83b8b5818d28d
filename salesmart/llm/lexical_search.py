"""Ranked lexical search over bit-sliced Bloom signatures.

Every document gets a Bloom signature of its terms. Documents of like length form a
block, and the block is stored by slices: slice s holds bit s of every signature, one
bit per document. The slices of a term, combined with AND, mark all documents that hold
it and a few that don't. A term that occurs often is entered once more for each level of
occurrences it reaches, so the slices also say how often it may occur at most. Summing the
terms' greatest possible shares gives every document an upper bound of its score.

Some documents are scored exactly first, the best by bound; their scores fix what a document
must reach. All documents whose bound reaches it are then scored from their whole texts, so
the ranking is that of scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from salesmart.functions.lineage import stored
from salesmart.llm.words import chunks, constants, find_words, mix

BEST = 20
#: Bytes that part terms: all of ASCII but letters and digits.
APART = np.arange(256) < 128
APART[48:58] = APART[65:91] = APART[97:123] = False
#: A term is entered for each of these numbers of occurrences that it reaches.
LEVELS = np.array([1, 2, 3, 4, 6, 8, 12, 20, 40, 80, 160])
#: Bits of the signature for every entry, and how many of them an entry sets.
BITS, HASHES = 16, 5
#: Slices of a block at most. Texts of over 262,144 entries fill them more densely and are rescored more often.
WIDEST = 1 << 22
#: Entries gathered before their blocks are written.
HELD_ENTRIES = 1 << 19
#: Terms and items searched for together; larger query sets take several passes.
QUERY_TERMS, QUERY_ITEMS = 1 << 16, 1 << 12
#: Cells (terms times documents) looked at together.
CELLS = 1 << 22

SALTS = constants(HASHES, 21)
LEVEL_SALTS = constants(len(LEVELS), 22)


def entry_hashes(terms: np.ndarray, level: int | np.ndarray) -> np.ndarray:
    """The HASHES numbers that stand for each term at a level."""
    return mix(mix(terms ^ LEVEL_SALTS[level])[:, None] ^ SALTS)


def slices_of(hashes: np.ndarray, width: int) -> np.ndarray:
    """The slices that these numbers mean in a block of ``width`` slices, a power of two."""
    return (hashes & np.uint64(width - 1)).astype(np.int64)


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Arrays (text number, term, occurrences) of the distinct terms of each text, and the texts' numbers of terms.

    Terms are 64-bit hashes of their bytes, A-Z lower-cased.
    """
    words = find_words(texts, APART)
    hashes, lengths = words.hashes(), np.diff(words.first)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    return owner[starts], hashes[starts], np.diff(starts, append=len(order)), lengths


@dataclass
class Block:
    """Signatures of some documents, by slices."""

    ids: pa.Array
    lengths: np.ndarray
    slices: np.ndarray


@dataclass
class Held:
    """Entries of documents that wait for their blocks."""

    ids: list[pa.Array] = field(default_factory=list)
    lengths: list[np.ndarray] = field(default_factory=list)
    owners: list[np.ndarray] = field(default_factory=list)
    terms: list[np.ndarray] = field(default_factory=list)
    levels: list[np.ndarray] = field(default_factory=list)
    documents: int = 0
    entries: int = 0

    def add(self, ids: pa.Array, owner: np.ndarray, term: np.ndarray, count: np.ndarray, lengths: np.ndarray) -> None:
        for level, least in enumerate(LEVELS):
            reached = count >= least
            if not reached.any():
                break
            self.owners.append(owner[reached] + self.documents)
            self.terms.append(term[reached])
            self.levels.append(np.full(int(reached.sum()), level))
            self.entries += int(reached.sum())
        self.ids.append(ids)
        self.lengths.append(lengths)
        self.documents += len(lengths)

    def blocks(self) -> Iterator[Block]:
        """Blocks of the documents with terms; in a block, none has over twice the entries of another."""
        if not self.entries:
            return
        ids, lengths = pa.concat_arrays(self.ids), np.concatenate(self.lengths)
        owners, terms, levels = map(np.concatenate, (self.owners, self.terms, self.levels))
        entries = np.bincount(owners, minlength=self.documents)
        kinds = np.where(entries > 0, np.ceil(np.log2(np.maximum(entries, 1))), -1).astype(int)
        for kind in np.unique(kinds[kinds >= 0]):
            members = np.flatnonzero(kinds == kind)
            width = min(WIDEST, BITS << int(kind))
            inside = kinds[owners] == kind
            bits = np.zeros((width, len(members)), bool)
            places = slices_of(entry_hashes(terms[inside], levels[inside]), width)
            bits[places, np.searchsorted(members, owners[inside])[:, None]] = True
            yield Block(ids.take(pa.array(members)), lengths[members], np.packbits(bits, axis=1))


def _index(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn texts into blocks, and count the documents that hold each of the sorted terms (last row of a partition)."""

    def row(ids: pa.Array, lengths: np.ndarray, slices: bytes, holders: np.ndarray) -> pa.RecordBatch:
        held = np.flatnonzero(holders)
        numbers = [pa.array([x], pa.list_(pa.int64())) for x in (lengths, held, holders[held])]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), numbers[0], pa.array([slices], pa.binary()), *numbers[1:]],
            ["ids", "lengths", "slices", "terms", "holders"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, held, none, no_ids = np.zeros(len(terms), np.int64), Held(), np.zeros(0, np.int64), None
        for batch in chunks(batches):
            owner, term, count, lengths = term_counts(batch.column("text"))
            at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
            holders += np.bincount(at[terms[at] == term], minlength=len(terms))
            held.add(batch.column("id"), owner, term, count, lengths)
            no_ids = batch.column("id").slice(0, 0)
            if held.entries >= HELD_ENTRIES:
                yield from (row(b.ids, b.lengths, b.slices.tobytes(), none) for b in held.blocks())
                held = Held()
        yield from (row(b.ids, b.lengths, b.slices.tobytes(), none) for b in held.blocks())
        if no_ids is not None:
            yield row(no_ids, none, b"", holders)

    return run


@dataclass
class Queries:
    """Items to search for: item i has the terms ``at[first[i]:first[i + 1]]``, each so often as ``counts`` says."""

    ids: list
    terms: np.ndarray
    first: np.ndarray
    at: np.ndarray
    counts: np.ndarray
    #: By level, the numbers that stand for each term.
    hashes: list[np.ndarray] = field(default_factory=list)
    #: Known once the documents are counted.
    weights: np.ndarray | None = None
    documents: int = 0
    all_terms: int = 0

    def weigh(self, documents: int, all_terms: int, holders: dict[int, int]) -> None:
        self.documents, self.all_terms = documents, all_terms
        self.hashes = [entry_hashes(self.terms, level) for level in range(len(LEVELS))]
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(self.terms))], np.int64)

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Twelve times 75 plus a quarter of each document's length in hundredths of the mean."""
        return np.array([12 * (75 + 25 * int(n) * self.documents // self.all_terms) for n in lengths], np.int64)

    def sums(self, shares: np.ndarray, items: list[int] | range) -> np.ndarray:
        """Scores (items by documents) from each term's weighted share (terms by documents)."""
        cuts = [slice(self.first[i], self.first[i + 1]) for i in items]
        return np.array([self.counts[c] @ shares[self.at[c]] for c in cuts], np.int64).reshape(len(items), shares.shape[1])


def share(occurrences: np.ndarray | int, damping: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * occurrences // (1000 * occurrences + damping)


def upper_bounds(block: Block, queries: Queries) -> Iterator[tuple[int, np.ndarray]]:
    """Upper bounds of all scores (items by documents), for some documents of the block at a time: (first one, bounds)."""
    width, damping = len(block.slices), queries.damping(block.lengths)
    first = slices_of(queries.hashes[0], width)
    step = max(1, CELLS // max(len(queries.terms), len(queries.ids)) // 8)
    for start in range(0, block.slices.shape[1], step):
        part = np.ascontiguousarray(block.slices[:, start : start + step])
        own = damping[8 * start : 8 * (start + step)]
        holding = part[first[:, 0]]
        for i in range(1, HASHES):
            holding &= part[first[:, i]]
        term, document = np.nonzero(np.unpackbits(holding, axis=1, count=len(own)))
        shares = np.zeros((len(queries.terms), len(own)), np.int64)
        for level in range(len(LEVELS)):
            if level:
                seen = np.bitwise_and.reduce(part[slices_of(queries.hashes[level][term], width), (document >> 3)[:, None]], axis=1)
                more = (seen >> (7 - (document & 7)) & 1).astype(bool)
                term, document = term[more], document[more]
            top = share(int(LEVELS[level + 1]) - 1, own[document]) if level + 1 < len(LEVELS) else 1_000_000
            shares[term, document] = top * queries.weights[term]
        yield 8 * start, queries.sums(shares, range(len(queries.ids)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for i in range(len(batch)):
            ids, lengths = batch.column("ids")[i].values, batch.column("lengths")[i].values.to_numpy()
            slices = np.frombuffer(batch.column("slices")[i].as_buffer(), np.uint8)
            yield Block(ids, lengths, slices.reshape(-1, (len(ids) + 7) // 8))


def _pairs(items: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), ids], ["item", "id"])


def _best_by_bound(queries: Queries) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The BEST documents of a partition for each item, by upper bound: rows (item, id, bound)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, places, ids = np.zeros((len(queries.ids), 0), np.int64), np.zeros((len(queries.ids), 0), np.int64), None
        for block in _blocks(batches):
            for start, more in upper_bounds(block, queries):
                own = block.ids.slice(start, more.shape[1])
                known = pa.concat_arrays([ids, own]) if ids is not None else own
                bounds = np.hstack([bounds, more])
                places = np.hstack([places, np.broadcast_to(np.arange(len(known) - len(own), len(known)), more.shape)])
                if bounds.shape[1] > BEST:
                    top = np.argpartition(-bounds, BEST - 1, axis=1)[:, :BEST]
                    bounds, places = np.take_along_axis(bounds, top, 1), np.take_along_axis(places, top, 1)
                used, places = np.unique(places, return_inverse=True)
                ids, places = known.take(pa.array(used)), places.reshape(bounds.shape)
        if ids is not None:
            item, column = np.nonzero(bounds)
            yield _pairs(item, ids.take(pa.array(places[item, column]))).append_column("bound", pa.array(bounds[item, column]))

    return run


def _within_reach(queries: Queries, least: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (item, id) of all documents whose upper bound reaches the item's least score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for start, bounds in upper_bounds(block, queries):
                item, document = np.nonzero(bounds >= least[:, None])
                yield _pairs(item, block.ids.take(pa.array(document + start)))

    return run


def _exact_scores(queries: Queries) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores (item, id, score) of whole texts for the items listed with them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            owner, term, count, lengths = term_counts(batch.column("text"))
            at = np.minimum(np.searchsorted(queries.terms, term), len(queries.terms) - 1)
            known = queries.terms[at] == term
            owner, at, count = owner[known], at[known], count[known]
            damping, first = queries.damping(lengths), np.searchsorted(owner, np.arange(len(lengths) + 1))
            items, places, scores = [], [], []
            for i, asked in enumerate(batch.column("items").to_pylist()):
                own = slice(first[i], first[i + 1])
                shares = np.zeros((len(queries.terms), 1), np.int64)
                shares[at[own], 0] = share(count[own], damping[i]) * queries.weights[at[own]]
                items += asked
                places += [i] * len(asked)
                scores += queries.sums(shares, asked)[:, 0].tolist()
            yield _pairs(np.array(items, np.int64), batch.column("id").take(pa.array(places, pa.int64()))).append_column("score", pa.array(scores, pa.int64()))

    return run


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        owner, term, count, _ = term_counts(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(owner)), pa.array(term.view(np.int64)), pa.array(count, pa.int64())], ["item", "term", "n"])


def _query_sets(items: DataFrame) -> Iterator[Queries]:
    """The items (item, text) with their terms, in sets that fit into every task."""
    fields = StructType([items.schema["item"], StructField("term", LongType()), StructField("n", LongType())])
    terms = stored(items.distinct().mapInArrow(_query_terms, fields).groupBy("item", "term").agg(F.sum("n").alias("n")))
    n_terms, n_items = terms.agg(F.count("*"), F.count_distinct(F.struct("item"))).first()
    parts = max(math.ceil(n_terms / QUERY_TERMS), math.ceil(n_items / QUERY_ITEMS))
    for part in range(parts):
        rows = terms.filter(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).orderBy("item").toArrow()
        if len(rows):
            ids, number = rows.column("item").to_pylist(), np.zeros(len(rows), np.int64)
            number[1:] = np.cumsum([a != b for a, b in zip(ids[1:], ids[:-1], strict=True)])
            first = np.searchsorted(number, np.arange(number[-1] + 2))
            distinct, at = np.unique(rows.column("term").to_numpy().view(np.uint64), return_inverse=True)
            yield Queries([ids[i] for i in first[:-1]], distinct, first, at, rows.column("n").to_numpy())


def _search(rows: DataFrame, queries: Queries) -> DataFrame:
    """The best documents (item, id, score, rank) for one set of queries; item is a number."""
    number, identity = StructField("item", LongType()), rows.schema["id"]
    numbers = ArrayType(LongType())
    columns = {"ids": ArrayType(identity.dataType), "lengths": numbers, "slices": BinaryType(), "terms": numbers, "holders": numbers}
    index = stored(rows.mapInArrow(_index(queries.terms), StructType([StructField(*c) for c in columns.items()])))
    documents, all_terms = index.agg(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    counted = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms").agg(F.sum("t.holders"))
    queries.weigh(documents or 0, all_terms or 0, dict(counted.collect()))
    blocks = index.filter(F.size("ids") > 0).select("ids", "lengths", "slices")

    def scored(pairs: DataFrame) -> DataFrame:
        wanted = stored(pairs.select(F.struct("id").alias("key"), "item").distinct().groupBy("key").agg(F.collect_list("item").alias("items")))
        texts = rows.join(wanted, F.struct("id") == F.col("key")).select("id", "text", "items")
        return texts.mapInArrow(_exact_scores(queries), StructType([number, identity, StructField("score", LongType())]))

    def ranked(found: DataFrame, by: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc(by), F.asc_nulls_last("id")))
        return found.withColumn("rank", place).filter(F.col("rank") <= BEST)

    first = ranked(blocks.mapInArrow(_best_by_bound(queries), StructType([number, identity, StructField("bound", LongType())])), "bound")
    lowest = ranked(scored(first), "score").groupBy("item").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    least = np.ones(len(queries.ids), np.int64)
    for item, score, n in lowest.collect():
        least[item] = max(1, score) if n == BEST else 1
    candidates = blocks.mapInArrow(_within_reach(queries, least), StructType([number, identity]))
    return ranked(scored(candidates).filter("score > 0"), "score")


def search(
    docs: DataFrame,
    queries: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The 20 documents that match each query text best.

    Terms are runs of letters, digits and non-ASCII characters; rare ones count more, and
    a long document needs more occurrences. Returns the item's id, ``rank`` from 1, the
    document's id and ``score`` (above 0); equal scores are ranked by id, missing ids last.

    Rows of ``queries`` that repeat an item and its text count once; different texts of one item
    are searched for together. Null texts have no terms, so they match nothing. Rows of ``docs``
    that repeat an id are documents of their own. Needs a checkpoint folder.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = queries.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    spark, known, found = docs.sparkSession, StructType([StructField("item", LongType()), StructField("name", items.schema["item"].dataType)]), []
    for part in _query_sets(items):
        names = spark.createDataFrame(list(enumerate(part.ids)), known)
        found.append(_search(rows, part).join(F.broadcast(names), "item").select("name", "rank", "id", "score"))
    if not found:
        found.append(rows.limit(0).crossJoin(items.limit(0)).select(F.col("item").alias("name"), F.lit(0).alias("rank"), "id", F.lit(0).cast("long").alias("score")))
    return reduce(DataFrame.union, found).toDF(item_column, "rank", id_column, "score")
