"""SentencePiece encoding and decoding with a weighted transducer.

The transducer reads normalised characters and writes pieces. Its states remember the
last piece: an arc to the next one costs one if merging would keep the border between the
two, and infinitely much if not. A character outside the vocabulary is written as its
bytes. The cheapest path through the input is its encoding. For a vocabulary made by
byte-pair merges this is exactly the merges' own result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import with_id

BLANK = "▁"
#: A piece has its blanks in front, so no piece crosses from one of these parts to the next.
PART = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
#: Encodings of short parts that a worker remembers at a time.
REMEMBERED = 800_000
REMEMBERED_LENGTH = 40


class Transducer:
    """Pieces, byte fallback and the blanks of the normaliser, compiled from a model file's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        names = [source.id_to_piece(i) for i in ids]
        self.bytes = {int(names[i][3:5], 16): i for i in ids if source.is_byte(i)}
        self.ids = {names[i]: i for i in ids if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))}
        if len(self.bytes) < 256 or any(BLANK in name.lstrip(BLANK) for name in self.ids) or source.encode("ﬁ x", out_type=str)[0][-1:] == "i":
            raise ValueError("needs a model with byte fallback, blanks in front of pieces and the identity normaliser")
        self.names = {i: name for name, i in self.ids.items()}
        self.ranks = {name: -source.get_score(i) for name, i in self.ids.items()}
        if any(rank != int(rank) for rank in self.ranks.values()):
            raise ValueError("needs a vocabulary of ranked merges, not one of piece probabilities")
        self.begins = {name[:k] for name in self.ids for k in range(1, len(name) + 1)}
        self.output = [b""] * len(names)
        for value, i in self.bytes.items():
            self.output[i] = bytes([value])
        for name, i in self.ids.items():
            self.output[i] = name.encode()
        self.borders: dict[tuple[int, int], bool] = {}
        self.known: dict[str, list[int]] = {}

    def _merged(self, text: str) -> list[str]:
        """Join the two neighbours whose union ranks first, again and again."""
        parts, rank = list(text), self.ranks.get
        costs = [rank(a + b, np.inf) for a, b in zip(parts[:-1], parts[1:], strict=True)]
        while costs and (least := min(costs)) < np.inf:
            at = costs.index(least)
            parts[at] += parts.pop(at + 1)
            del costs[at]
            if at:
                costs[at - 1] = rank(parts[at - 1] + parts[at], np.inf)
            if at < len(costs):
                costs[at] = rank(parts[at] + parts[at + 1], np.inf)
        return parts

    def _border(self, left: int, right: int) -> bool:
        key = (left, right)
        if key not in self.borders:
            if len(self.borders) > 2 * REMEMBERED:
                self.borders.clear()
            self.borders[key] = self._merged(self.names[left] + self.names[right]) == [self.names[left], self.names[right]]
        return self.borders[key]

    def path(self, text: str) -> list[int]:
        """Ids along the cheapest path through one part.

        Only one path keeps all its borders, so every other one costs infinitely much. The
        search takes the longest arc first and steps back where no arc leads on; a place that
        it has left in this way is never on the path.
        """
        n, ids, begins, borders = len(text), self.ids, self.begins, self.borders
        closed, steps = [False] * (n + 1), []
        at, before = 0, -1
        arcs: list[tuple[int, int]] | None = None
        while at < n:
            if arcs is None:
                arcs, end = [], at + 1
                while end <= n and (name := text[at:end]) in begins:
                    if name in ids:
                        arcs.append((end, ids[name]))
                    end += 1
                if text[at] not in ids:
                    arcs.insert(0, (at + 1, -1))
            while arcs:
                end, piece = arcs.pop()
                if closed[end]:
                    continue
                if before < 0 or piece < 0:
                    break
                kept = borders.get((before, piece))
                if self._border(before, piece) if kept is None else kept:
                    break
            else:
                closed[at] = True
                at, before, piece, arcs = steps.pop()
                continue
            steps.append((at, before, piece, arcs))
            at, before, arcs = end, piece, None
        found: list[int] = []
        for start, _, piece, _ in steps:
            found += [piece] if piece >= 0 else [self.bytes[b] for b in text[start].encode()]
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; none for an empty one."""
        ids: list[int] = []
        if not text:
            return ids
        known = self.known
        for part in PART.findall(BLANK + text.replace(" ", BLANK)):
            found = known.get(part)
            if found is None:
                found = self.path(part)
                if len(part) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[part] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that gives these ids, with a blank for each U+2581."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace").replace(BLANK, " ")
        return text[1:] if text[:1] == " " else text

    def forget(self) -> None:
        """Give back the memory of parts and borders seen so far; they are found again when needed."""
        self.known.clear()
        self.borders.clear()


@lru_cache(maxsize=2)
def transducer(model: bytes) -> Transducer:
    """One transducer per worker and model. Workers outlive their tasks, so each task ends with ``forget``."""
    return Transducer(model)


def encode_texts(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text with the model in a local file of the driver.

    Returns per input row: the id, ``pieces`` (ids; empty for an empty text, null for null),
    ``n_pieces`` and ``restored`` (whether decoding gives the text back, with a blank for
    each U+2581; null for null). Nothing is shuffled.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model.value)
        try:
            for batch in batches:
                for start in range(0, len(batch), 256):
                    part = batch.slice(start, 256)
                    texts = part.column("text").to_pylist()
                    found = [None if text is None else machine.encode(text) for text in texts]
                    same = [None if text is None else machine.decode(ids) == text.replace(BLANK, " ") for text, ids in zip(texts, found, strict=True)]
                    counts = np.array([len(ids or ()) for ids in found])
                    flat = np.fromiter((i for ids in found if ids for i in ids), np.int32, counts.sum())
                    missing = pa.array([ids is None for ids in found])
                    offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
                    pieces = pa.ListArray.from_arrays(offsets, pa.array(flat), mask=missing)
                    yield pa.RecordBatch.from_arrays([part.column("id"), pieces, pa.array(counts, pa.int64()), pa.array(same, pa.bool_())], ["id", "pieces", "n_pieces", "restored"])
        finally:
            machine.forget()

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = with_id(rows, "pieces array<int>, n_pieces long, restored boolean")
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def decode_texts(encoded: DataFrame, model_file: str, id_column: str = "doc_id", pieces_column: str = "pieces") -> DataFrame:
    """Decode rows of ids: the id and ``text`` (null for null)."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model.value)
        for batch in batches:
            texts = [None if ids is None else machine.decode(ids) for ids in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), F.col(pieces_column).alias("pieces"))
    return rows.mapInArrow(run, with_id(rows, "text string")).withColumnRenamed("id", id_column)
