"""Personal data in texts, plain or disguised.

E-mail addresses, IP addresses, card and phone numbers are matched by patterns. People also write
them so that patterns miss them: with look-alike letters, digits as words, or "at" and "dot" for
the signs. A chain of transducers undoes such disguises. Each one rewrites its input
and remembers which characters every rewritten piece came from, so what the patterns find in
the plain form is mapped back, step by step, to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import chunks, with_id

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters beside the Latin ones they look like.
LOOK_ALIKE = "аaеeоoрpсcуyхxіiјjѕsԁdһhԛqԝwАAВBЕEКKМMНHОOРPСCТTХXІIЅSαaοoνvρpΑAΒBΕEΖZΗHΙIΚKΜMΝNΟOΡPΤTΥYΧX"
#: Zero to nine in English, German, French and Spanish.
DIGIT_WORDS = (
    ("zero", "oh", "null", "zéro", "cero"),
    ("one", "eins", "un", "uno"),
    ("two", "zwei", "deux", "dos"),
    ("three", "drei", "trois", "tres"),
    ("four", "vier", "quatre", "cuatro"),
    ("five", "fünf", "cinq", "cinco"),
    ("six", "sechs", "seis"),
    ("seven", "sieben", "sept", "siete"),
    ("eight", "acht", "huit", "ocho"),
    ("nine", "neun", "neuf", "nueve"),
)


def _plain_characters() -> dict[int, str]:
    """Single characters for others that look like them: look-alikes, wide and mathematical forms, digits of any script."""
    plain = {}
    for code in range(128, 1 << 17):
        character = chr(code)
        if unicodedata.decomposition(character).startswith(("<wide>", "<font>")):
            other = unicodedata.normalize("NFKC", character)
        else:
            other = str(unicodedata.decimal(character, ""))
        if len(other) == 1 and other.isascii():
            plain[code] = other
    return plain | {ord(a): b for a, b in zip(LOOK_ALIKE[::2], LOOK_ALIKE[1::2], strict=True)}


@dataclass
class Rewritten:
    """A text after one transducer: piece i of it, from starts[i] to ends[i], came from sources[i]."""

    text: str
    starts: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    sources: list[tuple[int, int]] = field(default_factory=list)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The characters that became those from start to end; a piece that is cut counts whole."""
        i, j = bisect_right(self.ends, start), bisect_left(self.starts, end) - 1
        first = self.sources[i][0] if i < len(self.starts) and self.starts[i] <= start else start + self._moved(i - 1)
        last = self.sources[j][1] if j >= 0 and end <= self.ends[j] else end + self._moved(j)
        return first, last

    def _moved(self, i: int) -> int:
        return self.sources[i][1] - self.ends[i] if i >= 0 else 0


@dataclass(frozen=True)
class Transducer:
    """Rewrites whatever a pattern accepts; all else is copied."""

    accepts: re.Pattern
    output: Callable[[re.Match], str]

    def __call__(self, text: str) -> Rewritten:
        out, parts, copied, length = Rewritten(text), [], 0, 0
        for found in self.accepts.finditer(text):
            piece = self.output(found)
            parts += text[copied : found.start()], piece
            length += found.start() - copied
            out.starts.append(length)
            length += len(piece)
            out.ends.append(length)
            out.sources.append(found.span())
            copied = found.end()
        if parts:
            out.text = "".join([*parts, text[copied:]])
        return out


DIGIT_OF = {word: str(digit) for digit, words in enumerate(DIGIT_WORDS) for word in words}
DIGIT = "(?:" + "|".join(DIGIT_OF) + r")\b"
DOT = r"(?:dot|punkt|point|punto)"
AT = r"(?:at|ät|arobase|arroba|@)"
#: A sign's name in brackets, with the blanks around it.
BRACKETED = r"(?:(?<=\w)\s+)?[\[({{<]\s*{}\s*[\])}}>]\s*"
#: A sign's name between words.
SPELLED = r"(?<=[^\W_])[\s_-]+{}[\s_-]+"
ANY_DOT = f"(?:{BRACKETED.format(DOT)}|{SPELLED.format(DOT)})"

#: In this order; look-alike characters are replaced before.
TRANSDUCERS = (
    # Characters without width.
    Transducer(re.compile("[­​-‏⁠﻿]+"), lambda found: ""),
    # Three digits or more as words, perhaps with dots between them.
    Transducer(
        re.compile(rf"\b{DIGIT}(?:[\s-]{{1,3}}(?:{DOT}\s{{1,3}})?{DIGIT}){{2,}}+", re.IGNORECASE),
        lambda found: "".join(DIGIT_OF.get(word, ".") for word in re.findall(r"\w+", found[0].lower())),
    ),
    Transducer(re.compile(r"\b(?:plus|más)\s+(?=[0-9])", re.IGNORECASE), lambda found: "+"),
    # "at" between plain words counts only where the dot is disguised as well: "meet me at example.com" is no address.
    Transducer(re.compile(rf"{BRACKETED.format(AT)}(?=[A-Za-z0-9])|{SPELLED.format(AT)}(?=[A-Za-z0-9-]++{ANY_DOT}[A-Za-z0-9])", re.IGNORECASE), lambda found: "@"),
    Transducer(re.compile(rf"{ANY_DOT}(?=[A-Za-z0-9])", re.IGNORECASE), lambda found: "."),
)
PLAIN = _plain_characters()


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of e-mail addresses. Each is found from its @ sign, so that long runs of letters take no longer."""
    found, free = [], 0
    for domain in DOMAIN.finditer(text):
        at = domain.start()
        free = max(free, text.rfind("@", free, at) + 1)
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        if start < at:
            found.append((start, domain.end()))
        free = domain.end() if start < at else at + 1
    return found


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of undisguised personal data, by kind: leftmost matches that pass the kind's test."""
    return {
        "email": emails(text),
        "ip": [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)],
        "phone": [m.span() for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15],
    }


def disguised_spans(text: str, plain: dict[str, list[tuple[int, int]]]) -> dict[str, list[tuple[int, int]]]:
    """Spans of ``text`` that hold personal data once disguises are undone, without those that are plain.

    A span that overlaps a plain one is new only if it is a longer word around it.
    """
    steps, bare = [], text if text.isascii() else text.translate(PLAIN)
    changed = bare != text
    for transducer in TRANSDUCERS:
        step = transducer(bare)
        if step.sources:
            steps.append(step)
            bare = step.text
    if not changed and not steps:
        return {}
    found = {}
    for kind, spans in plain_spans(bare).items():
        new = []
        for start, end in spans:
            for step in reversed(steps):
                start, end = step.source(start, end)
            at = bisect_right(plain[kind], (start, len(text))) - 1
            near = [p for p in plain[kind][max(0, at) : at + 2] if p[0] < end and start < p[1]]
            inside = all(start <= a and b <= end for a, b in near) and (start, end) not in near
            if not near or (inside and not re.search(r"\s", text[start:end])):
                new.append((start, end))
        found[kind] = new
    return found


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "disguised": pa.bool_()})
    for batch in chunks(batches):
        rows = []
        for text in batch.column("text").to_pylist():
            plain = plain_spans(text or "")
            disguised = disguised_spans(text or "", plain)
            rows.append(
                [
                    {"kind": kind, "start": start, "end": end, "disguised": hidden}
                    for kind in KINDS
                    for start, end, hidden in sorted([(*s, False) for s in plain[kind]] + [(*s, True) for s in disguised.get(kind, [])])
                ]
            )
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(fields))], ["id", "spans"])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each text holds e-mail addresses, IP addresses, card and phone numbers.

    Returns one row per input row: the id and ``spans``, an array of (kind, start, end, disguised) in the
    order of KINDS, then by start. Positions count characters from 0; the end is exclusive. A text
    that is null or empty has none.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    fields = with_id(rows, "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>")
    return rows.mapInArrow(_spans, fields).withColumnRenamed("id", id_column)
