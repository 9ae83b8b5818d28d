"""Documents scored by the difference of two language models.

A target model learns from chosen documents, a background model from all of them. Both
are bigram models over the words of the whole corpus and differ in their counts only. A
text whose words cost fewer bits under the target model than under the background
resembles the chosen documents. A document's own words are taken out of the counts before
it is scored.

Documents are packed into blocks. Every block counts its distinct words and word pairs,
the counts are added up by key, and each block gets back the sums of just those keys that
it holds. So the counts are as many as the corpus has words and pairs, no machine needs
them all, and a very common pair costs one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import ORDER, chunks, find_words, mix, with_id

#: Bytes of text in a block; a longer text has a block of its own.
BLOCK_BYTES = 1 << 23
#: Bytes of the corpus whose keys are added up together, and the least number of parts that keys are dealt into.
PART_BYTES, LEAST_PARTS = 1 << 25, 64
PAIR_WEIGHT = 0.7
#: Count that every word of the vocabulary starts with.
PRIOR = 0.1
#: A list of chosen documents up to this length is sent to every executor; a longer one is joined by shuffling.
BROADCAST_IDS = 1_000_000


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows, each as a compressed Arrow stream."""

    def block() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for some in rows:
                stream.write_batch(some)
        return pa.RecordBatch.from_arrays([pa.array([size]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["size", "rows"])

    rows, size = [], 0
    for batch in chunks(batches):
        more = batch.column("text").nbytes
        if rows and size + more > BLOCK_BYTES:
            yield block()
            rows, size = [], 0
        rows.append(batch)
        size += more
    if rows:
        yield block()


def _squeeze(values: np.ndarray) -> bytes:
    """64-bit integers, compressed: all lowest bytes first, as the high ones are mostly 0."""
    return pa.compress(values.ravel().view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _expand(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * 8, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


class Block:
    """Words and word pairs of a block's texts, as positions in the sorted distinct keys of each kind."""

    def __init__(self, rows: bytes):
        self.batches = list(pa.ipc.open_stream(rows))
        words, pairs, sizes = [], [], []
        for batch in self.batches:
            found = find_words(batch.column("text"))
            hashes = found.hashes()
            words.append(hashes)
            pairs.append(mix(np.roll(hashes, 1) * ORDER[0] + hashes * ORDER[1]))
            sizes.append(np.diff(found.first))
        #: Words of each text, and the text of each word.
        self.sizes = np.concatenate(sizes)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.chosen = np.concatenate([b.column("chosen").to_numpy(zero_copy_only=False) for b in self.batches])
        #: Whether a word follows another one of its text; only then it ends a pair.
        self.follows = np.diff(self.text, prepend=-1) == 0
        self.keys, self.at = zip(*(np.unique(k, return_inverse=True) for k in (np.concatenate(words), np.concatenate(pairs)[self.follows])), strict=True)

    def counts(self, kind: int) -> np.ndarray:
        """How often each key (0: words, 1: pairs) occurs in chosen texts, and in all."""
        text = self.text[self.follows] if kind else self.text
        return np.array([np.bincount(self.at[kind][mine], minlength=len(self.keys[kind])) for mine in (self.chosen[text], slice(None))])

    def own(self, kind: int) -> np.ndarray:
        """How often the key at each position occurs in its own text."""
        text = self.text[self.follows] if kind else self.text
        _, at, times = np.unique(text * len(self.keys[kind]) + self.at[kind], return_inverse=True, return_counts=True)
        return times[at]


def _add(table: pa.Table) -> pa.Table:
    """Answer every block with what the other blocks count for its keys; the first row also has the part's sums."""
    sizes = table["n"].to_pylist()
    keys = np.concatenate([np.cumsum(_expand(k, n).view(np.uint64)) for k, n in zip(table["steps"].to_pylist(), sizes, strict=True)])
    counts = np.concatenate([_expand(c, 2 * n).reshape(2, n) for c, n in zip(table["counts"].to_pylist(), sizes, strict=True)], axis=1)
    distinct, at = np.unique(keys, return_inverse=True)
    others = np.array([np.bincount(at, c, len(distinct)).astype(np.int64)[at] - c for c in counts])
    answers = [_squeeze(others[:, end - n : end]) for n, end in zip(sizes, np.cumsum(sizes), strict=True)]
    sums = np.zeros((3, len(answers)), np.int64)
    sums[:, 0] = len(distinct), *counts.sum(axis=1)
    return pa.table([table["block"], table["part"], table["n"], pa.array(answers, pa.binary()), *map(pa.array, sums)], ["block", "part", "n", "others", "keys", "in_chosen", "in_all"])


def _losses(size: float, vocabulary: int, single: np.ndarray, both: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Bits that each word costs, from counts without the text's own: of words, and of pairs where a word follows another."""
    alone = (single + PRIOR) / (size + PRIOR * vocabulary)
    before, chance = np.roll(single, 1)[follows], alone.copy()
    chance[follows] = np.divide(both, before, out=alone[follows], where=before > 0)
    return -np.log2(PAIR_WEIGHT * chance + (1 - PAIR_WEIGHT) * alone)


def score(docs: DataFrame, chosen: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document by how much it resembles the chosen ones.

    ``chosen`` lists the ids of the target documents. Returns per input row: the id,
    ``n_tokens``, ``target_loss`` and ``background_loss`` (mean bits a word) and ``score``,
    the background loss less the target loss: higher is more like the target. All three are
    null for a text without words, or null. Words and word pairs of all rows are counted one
    by one, told apart by 64-bit hashes. Needs a checkpoint folder.
    """
    ids = chosen.select(F.col(id_column).alias("id")).filter("id is not null").distinct().withColumn("chosen", F.lit(True))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    marked = rows.join(ids, "id", "left").select("id", "text", F.coalesce("chosen", F.lit(False)).alias("chosen"))
    # Stored, so that a block has the same rows whenever it is read.
    blocks = marked.mapInArrow(_pack, "size long, rows binary").withColumn("block", F.monotonically_increasing_id()).checkpoint()
    parts = max(LEAST_PARTS, (blocks.agg(F.sum("size")).first()[0] or 0) // PART_BYTES)
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, packed in zip(batch.column("block").to_pylist(), batch.column("rows"), strict=True):
                block = Block(packed.as_py())
                for kind, keys in enumerate(block.keys):
                    counts, cuts = block.counts(kind), [0, *np.searchsorted(keys, edges), len(keys)]
                    found = [(number, kind * parts + i, b - a, _squeeze(np.diff(keys[a:b], prepend=np.uint64(0))), _squeeze(counts[:, a:b])) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
                    if found:
                        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], ["block", "part", "n", "steps", "counts"])

    counted = blocks.select("block", "rows").mapInArrow(count, "block long, part long, n long, steps binary, counts binary")
    answers = counted.groupBy("part").applyInArrow(_add, "block long, part long, n long, others binary, keys long, in_chosen long, in_all long").checkpoint()
    vocabulary, *totals = (n or 0 for n in answers.filter(F.col("part") < parts).agg(F.sum("keys"), F.sum("in_chosen"), F.sum("in_all")).first())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, answer in zip(batch.column("rows"), batch.column("answer"), strict=True):
                block = Block(packed.as_py())
                others = [_expand(a["others"], 2 * a["n"]).reshape(2, -1) for a in answer.as_py() or ()]
                total = np.concatenate([np.zeros((2, 0), np.int64), *others], axis=1)
                words = len(block.keys[0])
                single, both = total[:, :words] + block.counts(0), total[:, words:] + block.counts(1)
                own, means = (block.own(0), block.own(1)), []
                for row, mine in ((0, block.chosen), (1, np.ones(len(block.sizes), bool))):
                    inside = mine[block.text]
                    size = totals[row] - (block.sizes * mine)[block.text]
                    bits = _losses(size, vocabulary, single[row][block.at[0]] - own[0] * inside, both[row][block.at[1]] - own[1] * inside[block.follows], block.follows)
                    means.append(np.bincount(block.text, bits, len(block.sizes)) / np.maximum(block.sizes, 1))
                columns, start = (block.sizes, *means, means[1] - means[0]), 0
                for part in block.batches:
                    n, *values = (c[start : start + len(part)] for c in columns)
                    start += len(part)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id"), pa.array(n, pa.int64()), *(pa.array(v, pa.float64(), mask=n == 0) for v in values)],
                        ["id", "n_tokens", "target_loss", "background_loss", "score"],
                    )

    answered = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "n", "others"))).alias("answer"))
    schema = with_id(rows, "n_tokens long, target_loss double, background_loss double, score double")
    return blocks.join(answered, "block", "left").select("rows", "answer").mapInArrow(run, schema).withColumnRenamed("id", id_column)
