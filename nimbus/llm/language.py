"""Language identification by words, with spans for texts that mix languages.

Each language has a table of log-probabilities of character trigrams. A word's score in a
language is the sum over its trigrams. The word's script narrows the languages: only those
seen in that script while learning can have the word, if there are any.

The most likely language of every word of a text is found together (Viterbi): the best path
adds up word scores and pays ``SWITCH`` each time the language changes. Runs of words in one
language are spans, and the text's language is the one with the most letters.

Nulls and texts without a letter get ``und`` with score 0 and no spans. If nothing was
learned, every text gets ``und``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 16
#: What a change of language costs, in natural logarithms.
SWITCH = 12.0
#: Characters that are scored at once.
BLOCK_CHARS = 1 << 20
#: First code point of each range of a script, in ascending order; other letters count as one more script.
SCRIPTS = {
    "latin": [0x41, 0x1E00],
    "greek": [0x370, 0x1F00],
    "cyrillic": [0x400],
    "armenian": [0x530],
    "hebrew": [0x590],
    "arabic": [0x600],
    "indic": [0x900],
    "thai": [0xE00],
    "other": [0xE80, 0x1200, 0x2E80, 0xA000, 0xD7B0],
    "georgian": [0x10A0],
    "hangul": [0x1100, 0xAC00],
    "kana": [0x3040],
    "han": [0x3400, 0xF900],
}


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, whether it is a letter, and the number of its script."""
    letter = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    ranges = sorted((start, number) for number, starts in enumerate(SCRIPTS.values()) for start in starts)
    starts, numbers = zip(*ranges)
    place = np.searchsorted(starts, np.arange(sys.maxunicode + 1), "right") - 1
    return letter, np.array(numbers, np.uint8)[np.maximum(place, 0)]


@dataclass
class Words:
    """The words (runs of letters) of several texts, one after another."""

    first: np.ndarray  # position of each word's first letter
    last: np.ndarray
    text: np.ndarray  # which text it belongs to
    script: np.ndarray
    trigrams: np.ndarray  # buckets of all trigrams; a word's begin at its ``trigram``
    trigram: np.ndarray
    begins: np.ndarray  # position of each text's first character


def words_of(texts: Sequence[str]) -> Words:
    """Find the words. A trigram also covers the gap before and after a word."""
    letter, script = _characters()
    # Lower-casing must not move positions, so the characters that would become longer stay as they are.
    lowered = [low if len(low := t.lower()) == len(t) else "".join(c if len(c.lower()) > 1 else c.lower() for c in t) for t in texts]
    points = np.frombuffer("\0".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = letter[points]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    first, end = change[::2], change[1::2]
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])[:-1] if len(texts) else np.zeros(0, np.int64)
    kept = np.where(inside, points, 0).astype(np.uint32)
    hashed = kept * np.uint32(0x9E3779B1)
    hashed[1:] += kept[:-1] * np.uint32(0x85EBCA77)
    hashed[2:] += kept[:-2] * np.uint32(0xC2B2AE3D)
    covered = inside.copy()
    covered[1:] |= inside[:-1]
    hashed = (hashed ^ hashed >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(16)
    place = np.cumsum(covered) - 1
    return Words(first, end - 1, np.searchsorted(begins, first, "right") - 1, script[points[first]], hashed[covered], place[first], begins)


@dataclass
class LanguageModel:
    """Trigram log-probabilities (language, bucket), and which languages use which script."""

    languages: list[str]
    table: np.ndarray
    scripts: np.ndarray  # (script, language)

    def word_scores(self, words: Words) -> np.ndarray:
        """Log-probability of each word in each language, -inf where its script rules a language out."""
        scores = np.empty((len(words.first), len(self.languages)), np.float32)
        for i, row in enumerate(self.table):
            scores[:, i] = np.add.reduceat(row[words.trigrams], words.trigram)
        allowed = self.scripts[words.script]
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, -np.inf)

    def spans(self, texts: Sequence[str | None]) -> list[list[tuple[int, int, str, int]]]:
        """For each text its spans: first and last + 1 character, language, and number of letters."""
        result: list[list[tuple[int, int, str, int]]] = [[] for _ in texts]
        # Texts of like length together, because the search goes through all of them word by word.
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i] or ""))
        for rows in _groups(order, texts):
            words = words_of([texts[i] or "" for i in rows])
            if not len(words.first) or not self.languages:
                continue
            best = best_path(self.word_scores(words), words.text)
            letters = np.concatenate([[0], np.cumsum(words.last - words.first + 1)])
            cuts = np.flatnonzero((np.diff(best) != 0) | (np.diff(words.text) != 0)) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(best)]])
            begin = words.begins[words.text[starts]]
            columns = (words.text[starts], words.first[starts] - begin, words.last[ends - 1] + 1 - begin, best[starts], letters[ends] - letters[starts])
            for row, a, b, language, n in zip(*(c.tolist() for c in columns)):
                result[rows[row]].append((a, b, self.languages[language], n))
        return result


def _groups(order: list[int], texts: Sequence[str | None]) -> Iterator[list[int]]:
    rows, size = [], 0
    for i in order:
        rows.append(i)
        size += len(texts[i] or "") + 1
        if size >= BLOCK_CHARS:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def best_path(scores: np.ndarray, text: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word on the best path through its text. Ties go to the lower number.

    ``text`` has the number of each word's text, in ascending order.
    """
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    lengths = np.diff(np.append(starts, len(text)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    # How many texts have a word at each step.
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), "right")
    came_from = np.empty(scores.shape, np.uint16)
    own = np.arange(scores.shape[1], dtype=np.uint16)
    total = scores[starts].astype(np.float64)
    final = np.empty(len(starts), np.int64)
    for step in range(1, lengths[0] + 1):
        n = active[step] if step < lengths[0] else 0
        final[n : len(total)] = total[n:].argmax(axis=1)
        total = total[:n]
        if not n:
            break
        leader = total.argmax(axis=1)
        moved = total[np.arange(n), leader][:, None] - switch
        stays = total >= moved
        at = starts[:n] + step
        came_from[at] = np.where(stays, own, leader[:, None])
        total = np.where(stays, total, moved) + scores[at]
    path = np.empty(len(scores), np.int64)
    state = final
    for step in range(lengths[0] - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        path[at] = state[:n]
        if step:
            state[:n] = came_from[at, state[:n]]
    return path


def fit(df: DataFrame, text: str, language: str, key: str, sample_rows: int = 4000, longest: int = 20_000) -> LanguageModel:
    """Learn from about ``sample_rows`` rows of each language, chosen by the hash of ``key``.

    Rows with a null language aren't used, nor are texts of more than ``longest`` code points.
    The tasks count trigrams; the driver receives one table of counts.
    """
    rows = df.select(F.col(language).alias("lang"), F.col(text).alias("text"), F.col(key).alias("key")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros((len(SCRIPTS), 0), bool))
    draw = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1_000_000
    wanted = [(F.col("lang") == lang) & (draw < sample_rows / n) for lang, n in sizes.items()]
    chosen = rows.where(F.greatest(*wanted) if len(wanted) > 1 else wanted[0]).where(F.char_length("text") <= longest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            texts = batch["text"].to_pylist()
            for lang in set(langs):
                words = words_of([texts[i] for i in np.flatnonzero(langs == lang)])
                both = np.concatenate([words.trigrams, words.script.astype(np.uint32) + BUCKETS])
                counts[lang] = counts.get(lang, 0) + np.bincount(both, minlength=BUCKETS + len(SCRIPTS))
        for lang, n in counts.items():
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(some), "bucket": some.astype(np.int32), "n": n[some].astype(np.int64)})

    counts = np.zeros((len(languages), BUCKETS + len(SCRIPTS)))
    found = chosen.select("lang", "text").mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[[languages.index(x) for x in found["lang"]], found["bucket"]] = found["n"]
    grams, scripts = counts[:, :BUCKETS], counts[:, BUCKETS:]
    table = np.log((grams + 0.1) / (grams.sum(axis=1, keepdims=True) + 0.1 * BUCKETS))
    usual = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, table.astype(np.float32), usual.T)


def language_column(model: LanguageModel, text: Column | str) -> Column:
    """A struct column: ``lang``, ``score`` (the share of letters in that language) and ``spans``."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])
    row = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])

    def summed(spans: list[tuple[int, int, str, int]]) -> dict:
        letters: dict[str, int] = {}
        for _, _, lang, n in spans:
            letters[lang] = letters.get(lang, 0) + n
        top = min(letters, key=lambda x: (-letters[x], x), default=UNKNOWN)
        score = letters[top] / sum(letters.values()) if letters else 0.0
        return {"lang": top, "score": score, "spans": [{"start": a, "end": b, "lang": lang} for a, b, lang, _ in spans]}

    @F.arrow_udf("struct<lang:string,score:double,spans:array<struct<start:bigint,end:bigint,lang:string>>>")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([summed(s) for s in model.spans(texts.to_pylist())], row)

    return column(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))
