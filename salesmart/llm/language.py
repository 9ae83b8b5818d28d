"""Language of every word by a linear-chain conditional random field.

A word's features are its affixes, the letter n-grams inside it and the word itself
(the lexicon). Learned transitions tie neighbouring words together, and the forward
and backward passes give each word's probability for every language, so that a text
may change its language half-way. The document's language is that of most words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.words import SPACE, SpanHasher, Words, chunks, constants, find_words, with_id

UNKNOWN = "und"
#: Training reads at most this many documents of each language.
TRAINING_DOCUMENTS = 400
#: Longer texts are not learned from, which bounds what the driver collects.
TRAINING_BYTES = 100_000
TABLE_BITS = 18
AFFIX_BYTES = (2, 4)
PASSES = 6
BATCH_WORDS = 50_000
RATE = 0.3

PLAIN = np.arange(256, dtype=np.uint32)
PLAIN[SPACE] = 32
PLAIN[65:91] += 32
KIND = constants(8, 31)
ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass
class LanguageModel:
    """Weights of hashed features (rows) for each language, and of each change of language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


@dataclass
class Features:
    """Rows of the weight table: some for each word, and one for each byte of a word, from first_byte on."""

    by_word: list[np.ndarray]
    by_byte: np.ndarray
    first_byte: np.ndarray
    word_of_byte: np.ndarray


def _row(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes * KIND[kind]) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def features(words: Words) -> Features:
    """Affixes, lexicon entry and letter trigrams (with the blank on either side) of every word."""
    hashes = SpanHasher(words.data, fold=True)
    by_word = [_row(hashes(words.starts, words.ends), 0)]
    for k, size in enumerate(AFFIX_BYTES):
        by_word.append(_row(hashes(words.starts, np.minimum(words.starts + size, words.ends)), 1 + k))
        by_word.append(_row(hashes(np.maximum(words.ends - size, words.starts), words.ends), 4 + k))
    here = PLAIN[words.data]
    before, after = np.roll(here, 1), np.roll(here, -1)
    before[words.offsets[:-1][words.offsets[:-1] < len(here)]] = 32
    after[words.offsets[1:][words.offsets[1:] > 0] - 1] = 32
    inside = here != 32
    code = (before + here * np.uint32(256) + after * np.uint32(65536))[inside] * np.uint32(0x9E3779B1)
    lengths = words.ends - words.starts
    first = np.cumsum(lengths) - lengths
    return Features(by_word, (code >> np.uint32(32 - TABLE_BITS)).astype(np.int64), first, np.repeat(np.arange(len(lengths)), lengths))


def emissions(found: Features, weights: np.ndarray) -> np.ndarray:
    """Score of every word for every language."""
    total = np.add.reduceat(weights[found.by_byte], found.first_byte, axis=0)
    for rows in found.by_word:
        total += weights[rows]
    return total


def forward_backward(scores: np.ndarray, opens: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward probabilities of each word, scaled to sum to 1.

    opens marks the first word of each text: nothing passes over it. The words are cut
    into equal blocks. All blocks advance together, first as matrices from any state at
    their start, then, when the chain over the blocks has given those states, as vectors.
    """
    n, k = scores.shape
    width = max(1, int(np.sqrt(n) / 2))
    blocks = -(-n // width)
    e = np.ones((blocks * width, k), scores.dtype)
    e[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    cut = np.ones(blocks * width, bool)
    cut[:n] = opens
    e = np.ascontiguousarray(e.reshape(blocks, width, k).swapaxes(0, 1))
    cuts = [np.flatnonzero(c) for c in cut.reshape(blocks, width).T]
    step = np.exp(transitions - transitions.max()).astype(scores.dtype)

    whole = np.tile(np.eye(k, dtype=scores.dtype), (blocks, 1, 1))
    for t in range(width):
        moved = (whole.reshape(-1, k) @ step).reshape(blocks, k, k)
        moved[cuts[t]] = whole[cuts[t]].mean(axis=2, keepdims=True)
        whole = moved * e[t][:, None, :]
        if t % 4 == 3 or t == width - 1:
            whole /= whole.sum(axis=(1, 2), keepdims=True)
    enter, leave = np.full((blocks, k), 1 / k, scores.dtype), np.full((blocks, k), 1 / k, scores.dtype)
    for b in range(1, blocks):
        v = enter[b - 1] @ whole[b - 1]
        enter[b] = v / v.sum()
        v = whole[blocks - b] @ leave[blocks - b]
        leave[blocks - b - 1] = v / v.sum()
    forward, backward = np.empty_like(e), np.empty_like(e)
    a, z = enter, leave
    for t in range(width):
        moved = a @ step
        moved[cuts[t]] = 1 / k
        moved *= e[t]
        a = forward[t] = moved / (moved @ np.ones((k, 1), scores.dtype))
        u = width - 1 - t
        backward[u] = z
        z = e[u] * z
        back = z @ step.T
        back[cuts[u]] = 1 / k
        z = back / (back @ np.ones((k, 1), scores.dtype))
    return forward.swapaxes(0, 1).reshape(-1, k)[:n], backward.swapaxes(0, 1).reshape(-1, k)[:n]


def _scaled(p: np.ndarray) -> np.ndarray:
    return p / p.sum(axis=-1, keepdims=True)


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Learn weights and transitions from whole texts with one language each.

    The lines of all texts are shuffled into one chain, so that it changes its language
    as code-switched text does. Each step follows the gradient of the chain's likelihood.
    """
    known = sorted(set(languages))
    k = len(known)
    model = LanguageModel(known, np.zeros((1 << TABLE_BITS, k)), np.zeros((k, k)))
    lines = [(line, known.index(name)) for text, name in zip(texts, languages, strict=True) for line in text.split("\n") if line.strip()]
    order = np.random.default_rng(5).permutation(len(lines))
    words = find_words(pa.array([lines[i][0] for i in order], pa.string()))
    truth = np.repeat([lines[i][1] for i in order], np.diff(words.first)).astype(np.int64)
    parts = []
    cuts = np.unique(np.append(np.searchsorted(words.first, np.arange(0, len(truth), BATCH_WORDS)), len(lines)))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        part = find_words(pa.array([lines[i][0] for i in order[a:b]], pa.string()))
        parts.append((features(part), truth[words.first[a] : words.first[b]]))
    seen_w, seen_t = np.full(model.weights.shape, 1e-6), np.full((k, k), 1e-6)
    for _ in range(PASSES):
        for found, label in parts:
            n = len(label)
            if n < 2:
                continue
            scores = emissions(found, model.weights)
            opens = np.arange(n) == 0
            forward, backward = forward_backward(scores, opens, model.transitions)
            miss = np.eye(k)[label] - _scaled(forward * backward)
            slope = np.zeros_like(model.weights)
            for j in range(k):
                slope[:, j] = np.bincount(found.by_byte, miss[found.word_of_byte, j], len(slope))
                for rows in found.by_word:
                    slope[:, j] += np.bincount(rows, miss[:, j], len(slope))
            seen_w += slope**2
            model.weights += RATE * slope / np.sqrt(seen_w)
            pairs = forward[:-1, :, None] * np.exp(model.transitions) * (np.exp(scores - scores.max(axis=1, keepdims=True)) * backward)[1:, None, :]
            expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            turn = np.bincount(label[:-1] * k + label[1:], minlength=k * k).reshape(k, k) - expected
            seen_t += turn**2
            model.transitions += RATE * turn / np.sqrt(seen_t)
    model.weights = model.weights.astype(np.float32)
    return model


def train(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit a model on at most TRAINING_DOCUMENTS whole documents of each language, picked by a hash of their id.

    Texts of over TRAINING_BYTES are not picked. Without labels the model knows no language.
    """
    known = labelled.filter(F.col(language_column).isNotNull() & (F.octet_length(text_column) <= TRAINING_BYTES))
    turn = Window.partitionBy("language").orderBy("pick", "id")
    # Only about as many rows as are needed are sorted, however many a language has.
    sizes = known.groupBy(F.col(language_column).alias("language")).agg(F.count("*").alias("rows"))
    pick = F.shiftrightunsigned(F.xxhash64(id_column), 11) / F.lit(1 << 53)
    picked = (
        known.select(F.col(id_column).alias("id"), F.col(language_column).alias("language"), pick.alias("pick"))
        .join(F.broadcast(sizes), "language")
        .filter(F.col("pick") * F.col("rows") < 2 * TRAINING_DOCUMENTS)
        .withColumn("n", F.row_number().over(turn))
        .filter(F.col("n") <= TRAINING_DOCUMENTS)
        .select("id", "language")
        .distinct()
    )
    texts = known.select(F.col(id_column).alias("id"), F.col(language_column).alias("language"), F.col(text_column).alias("text")).filter("text is not null")
    rows = texts.join(F.broadcast(picked), ["id", "language"], "left_semi").select("text", "language").orderBy("language", "text").collect()
    return fit([r.text for r in rows], [r.language for r in rows])


def _has_letter(words: Words) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(ASCII_LETTER[words.data], dtype=np.int64)))
    found = np.diff(total[words.offsets]) > 0
    for i in np.flatnonzero(~found & (np.diff(words.offsets) > 0)):
        text = words.data[words.offsets[i] : words.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(c.isalpha() for c in text)
    return found


def _labeller(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array(model.languages or [UNKNOWN], pa.string())
        for batch in chunks(batches):
            words = find_words(batch.column("text"))
            texts, k, n = len(batch), len(names), len(words.starts)
            share = np.zeros((n + 1, k))
            if n and model.languages:
                opens = np.zeros(n, bool)
                opens[words.first[:-1][np.diff(words.first) > 0]] = True
                forward, backward = forward_backward(emissions(features(words), model.weights), opens, model.transitions)
                chance = _scaled(forward * backward)
                np.cumsum(chance, axis=0, out=share[1:])
                best = chance.argmax(axis=1)
                begins = np.flatnonzero(opens | np.append(True, best[1:] != best[:-1]))
            else:
                best, begins = np.zeros(n, np.int64), np.zeros(0, np.int64)
            share = np.diff(share[words.first], axis=0) / np.maximum(1, np.diff(words.first))[:, None]
            known = _has_letter(words) & bool(model.languages)
            runs = pa.StructArray.from_arrays([names.take(pa.array(best[begins])), pa.array(np.diff(np.append(begins, n)), pa.int64())], ["lang", "n_words"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(np.where(known, np.array(names.to_pylist(), object)[share.argmax(axis=1)], UNKNOWN), pa.string()),
                    pa.array(np.where(known, np.clip(share.max(axis=1), 0, 1), 0.0)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words.first), pa.int32()), runs),
                ],
                ["id", "lang_pred", "score", "runs"],
            )
            assert texts == len(share)

    return label


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every text.

    Returns per input row: the id, ``lang_pred`` (the language with the largest expected
    share of words), ``score`` (that share) and ``runs`` (stretches of words by language,
    in order). A null text, or one without a letter, is ``und`` with score 0, and so is every
    text if the model knows no language. Only the text is used, whole. Nothing is shuffled.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = with_id(rows, "lang_pred string, score double, runs array<struct<lang: string, n_words: long>>")
    return rows.mapInArrow(_labeller(shared), schema).withColumnRenamed("id", id_column)
