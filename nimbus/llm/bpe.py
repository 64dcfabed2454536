"""Byte-level BPE encoding and decoding from a file of token ranks.

The vocabulary is a rank file: one base64 token and its rank per line. Byte-level BPE in
the ``tokenizers`` library works on text, so each byte is written as one printable
character (``byte_characters``). ``build_tokenizer`` turns the ranks into such a
tokenizer; every way to join two tokens into a third is a merge with the rank of the
result, which gives the ids that ranks alone define.

A split pattern cuts a text into parts that are merged separately. Many of its cuts are
plain to see, such as those before a space. Texts are first cut there, so that a worker
has to pass each distinct word to the tokenizer only once.

Nulls are encoded like empty texts: no ids. Decoding gives bytes, because a token may end
inside a character; ``decode_text`` replaces characters that are cut off at the ends.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as the split pattern's \s has it, and letters and signs that end no part early.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
SIGN = r"!-&(-/:-@\[-`{-~"
#: Pieces that end where the split pattern cuts in any case: at white space, or between a letter and a sign
#: other than an apostrophe.
WORDS = re.compile(f" ?[{LETTER}]+(?=[{SPACE}{SIGN}]|$)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Distinct words whose ids a worker remembers before it forgets those that it hasn't just met.
REMEMBERED_WORDS = 600_000


def byte_characters() -> list[str]:
    """For each byte, the character that stands for it: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a rank file on any file system that Spark can read."""
    lines = (r["value"].split() for r in spark.read.text(path).collect())
    return {base64.b64decode(token): int(rank) for token, rank in (x for x in lines if x)}


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges, within each part of the split pattern, the adjacent pair of lowest rank first."""
    characters = byte_characters()
    written = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [
        (written[token[:cut]], written[token[cut:]])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({written[t]: r for t, r in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


class ByteBPE:
    """Encoder and decoder for one vocabulary. Small to send to tasks; each worker that encodes builds it once."""

    def __init__(self, ranks: dict[bytes, int]):
        tokenizer = build_tokenizer(ranks)
        self.definition = tokenizer.to_str()
        # Each token's bytes, by id, from the characters that stand for them.
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        token_of = {i: bytes(byte_of[c] for c in written) for written, i in tokenizer.get_vocab().items()}
        self.tokens = pa.array([token_of.get(i, b"") for i in range(max(token_of, default=-1) + 1)], pa.binary())

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of each whole text."""
        worker = _worker(self.definition)
        return [np.frombuffer(b"".join(words), np.int32) for words in worker.word_ids(texts)]

    def offsets(self, text: str, ids: Sequence[int]) -> list[tuple[int, int]]:
        """Start and end of each token in the text's characters; a token covers each character it has a byte of."""
        lengths = [len(t.as_py()) for t in self.tokens.take(pa.array(ids, pa.int32()))]
        data = np.frombuffer(text.encode("utf-8"), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum(lengths)
        return [(int(character[e - n]), int(character[e - 1]) + 1) for e, n in zip(ends, lengths)]

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(self.tokens.take(pa.array(ids, pa.int32())).to_pylist())

    def decode_text(self, ids: Iterable[int]) -> str:
        """Decoded text; characters of which only some bytes are present become U+FFFD."""
        return self.decode(ids).decode("utf-8", "replace")

    def encode_column(self, text: Column | str) -> Column:
        """A column with the token ids of each whole text."""
        definition = self.definition
        encode = F.arrow_udf(lambda texts: _encoded(definition, texts), "array<int>")
        return encode(_whole(text))

    def decode_column(self, ids: Column | str) -> Column:
        """A column with the decoded bytes; null ids give no bytes."""
        tokens = self.tokens
        decode = F.arrow_udf(lambda ids: _decoded(tokens, ids), "binary")
        return decode(F.col(ids) if isinstance(ids, str) else ids)

    def round_trip_column(self, text: Column | str) -> Column:
        """A struct column with the token ids and the bytes ``decoded`` from them, in one pass over the texts."""
        definition, tokens = self.definition, self.tokens

        @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
        def both(texts: pa.Array) -> pa.Array:
            ids = _encoded(definition, texts)
            return pa.StructArray.from_arrays([ids, _decoded(tokens, ids)], ["ids", "decoded"])

        return both(_whole(text))


def _whole(text: Column | str) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def _encoded(definition: str, texts: pa.Array) -> pa.Array:
    # One growing buffer holds the ids of the whole batch, without copies of them.
    ids, ends = bytearray(), [0]
    for words in _worker(definition).word_ids(texts.to_pylist()):
        ids += b"".join(words)
        ends.append(len(ids) // 4)
    values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _decoded(vocabulary: pa.Array, ids: pa.Array) -> pa.Array:
    # The tokens' bytes, one after another, are the texts' bytes: only the bounds differ.
    tokens = vocabulary.take(ids.flatten())
    starts = np.frombuffer(tokens.buffers()[1], np.int32) if len(tokens) else np.zeros(1, np.int32)
    ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts[ends]), tokens.buffers()[2]])


class _Worker:
    """What a worker process keeps for one vocabulary."""

    def __init__(self, definition: str):
        # Spark already runs a task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    def word_ids(self, texts: Iterable[str | None]) -> Iterator[Iterable[bytes]]:
        """For each text, the ids (32-bit) of its words in turn. New words go to the tokenizer many at a time."""
        texts = iter(texts)
        while group := list(islice(texts, 256)):
            words = [WORDS.findall(text or "") for text in group]
            if len(self.known) > REMEMBERED_WORDS:
                self.known = {word: self.known[word] for word in set().union(*words).intersection(self.known)}
            found = [list(map(self.known.get, w)) for w in words]
            incomplete = [i for i, ids in enumerate(found) if None in ids]
            new = list({word for i in incomplete for word, ids in zip(words[i], found[i]) if ids is None})
            encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.known.update((word, array("i", e.ids).tobytes()) for word, e in zip(new, encoded))
            for i in incomplete:
                found[i] = map(self.known.__getitem__, words[i])
            yield from found


@lru_cache(maxsize=2)
def _worker(definition: str) -> _Worker:
    return _Worker(definition)
