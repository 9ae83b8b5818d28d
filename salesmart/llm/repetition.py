"""Quality rules on repetition inside a text, found with a suffix array over its words.

Neighbours in the sorted suffixes share the longest common prefixes; the intervals of
equal prefixes are the maximal repeated word sequences. Their spans are united, and a
text is rejected when they cover too much of it or when one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import SPACE, SpanHasher, Words, chunks, constants, find_words, mix, window_hashes, with_id

#: Shortest repeated sequence that counts, in words.
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Longest sequence that may occur again, in words.
MAX_LONGEST_REPEAT = 100

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
LINE_IN_TEXT = constants(1, 21)[0]


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of a word sequence, and the prefix length each shares with the next one.

    Prefix doubling: ranks of 2^k words give those of 2^(k+1), until all differ. The kept
    ranks then give every common prefix in as many steps.
    """
    n = len(words)
    ranks = [np.append(np.unique(words, return_inverse=True)[1], -1)]
    width = 1
    while ranks[-1].max(initial=-1) < n - 1:
        last = ranks[-1]
        after = np.full(n, -1)
        after[: max(0, n - width)] = last[width:n]
        ranks.append(np.append(np.unique(last[:n] * (n + 1) + after + 1, return_inverse=True)[1], -1))
        width *= 2
    order = np.argsort(ranks[-1][:n])
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(max(0, n - 1), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        step = (ranks[k][a] == ranks[k][b]).astype(np.int64) << k
        a, b, shared = a + step, b + step, shared + step
    return order, shared


def repeats(words: np.ndarray, least: int = REPEAT_WORDS) -> tuple[int, int]:
    """Words inside sequences of ``least`` or more words found twice, and the longest such sequence."""
    order, shared = suffix_array(words)
    longest = np.maximum(np.append(shared, 0), np.insert(shared, 0, 0))
    found = longest >= least
    starts, lengths = order[found], longest[found]
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + lengths, minlength=len(words) + 1)
    return int(np.count_nonzero(np.cumsum(edges) > 0)), int(lengths.max(initial=0))


def _within(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return np.diff(total[offsets])


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    texts = len(words.offsets) - 1
    breaks = np.flatnonzero(words.data == 10)
    starts = np.sort(np.concatenate((words.offsets[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((breaks, words.offsets[1:])))
    text = np.searchsorted(words.offsets[1:], starts, side="right")
    full = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends, text = starts[full], ends[full], text[full]
    keys = mix(SpanHasher(words.data, fold=False)(starts, ends) + text.astype(np.uint64) * LINE_IN_TEXT)
    order = np.argsort(keys)
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]
    return np.bincount(text[again], minlength=texts)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = find_words(batch.column("text"))
        hashes = words.hashes(fold=False)
        windows = window_hashes(hashes, REPEAT_WORDS)
        found = []
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            own = np.sort(windows[a : max(a, b - REPEAT_WORDS + 1)])
            found.append(repeats(hashes[a:b]) if (own[1:] == own[:-1]).any() else (0, 0))
        columns = {
            "id": batch.column("id"),
            "n_words": np.diff(words.first),
            "word_chars": _within(~SPACE[words.data] & ((words.data & 0xC0) != 0x80), words.offsets),
            "n_symbols": _within(SYMBOL[words.data], words.offsets),
            "n_dup_lines": _repeated_lines(words),
            "n_repeat_words": [x for x, _ in found],
            "longest_repeat": [x for _, x in found],
        }
        yield pa.RecordBatch.from_arrays(
            [v if k == "id" else pa.array(v, pa.int64()) for k, v in columns.items()], list(columns)
        )


def repetition_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every text and judge its repetition.

    Returns per input row: the id, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``longest_repeat``, ``base_failed``
    (fewer than 20 words, or over 30% of them in repeated 8-word windows) and ``kept``
    (not failed, and no sequence of over 100 words occurs again). A null text has no
    words and fails. Other columns of ``docs`` are ignored. Nothing is shuffled.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
    schema = with_id(rows, ", ".join(f"{c} long" for c in counts))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    return (
        rows.mapInArrow(_measure, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("longest_repeat") <= MAX_LONGEST_REPEAT))
        .withColumnRenamed("id", id_column)
    )
