"""Byte-pair encoding by backtracking, and decoding by an offset table.

Encoding a pre-token does not replay its merges.  An Aho-Corasick automaton over the
vocabulary finds the longest token at every position in one pass.  The encoder takes
the longest token that is compatible with the one before it, tries shorter ones, and
steps back where none fits.  Two neighbours are compatible when byte-pair merging of
their joint bytes would leave the boundary between them alone; that depends on the
pair only and is kept in a table.  The result is exactly that of merging by rank,
with each position visited a bounded number of times.

Texts are first cut at single spaces between words, where the split pattern always
starts a new pre-token, so each piece is encoded once per worker and then looked up.

Decoding gathers bytes from one blob of all tokens through a table of offsets.

Edge cases: a NULL text is empty and has no tokens; bytes that are not UTF-8 after
decoding become replacement characters; ids outside the vocabulary are an error.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chargeline.llm.texts import add_arrow_columns

# How byte-level vocabularies split a text into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A single space between two words; the next pre-token starts with it.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
# Pieces and token pairs remembered per Python worker, and the longest piece worth remembering.
REMEMBERED = 600_000
LONGEST_REMEMBERED = 60
NEVER = 1 << 60


def _byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabulary files use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary file with byte-level merges.

    Byte strings are held as text with one character per byte (Latin-1).
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = _byte_symbols()
        as_bytes = lambda token: "".join(chr(byte_of[c]) for c in token)
        ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if all(c in byte_of for c in t)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        for content in self.special:
            ids.pop(content, None)
        size = max([*ids.values(), *self.special.values()]) + 1
        self.length = [0] * size
        self.rank, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.merge_rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = (as_bytes(t) for t in (merge.split(" ") if isinstance(merge, str) else merge))
            self.merge_rank[ids[a], ids[b]] = rank
            merged = ids[a + b]
            if self.rank[merged] < 0:
                self.rank[merged], self.left[merged], self.right[merged] = rank, ids[a], ids[b]
        # Tokens that no merge builds can never come out of merging.
        usable = {t: i for t, i in ids.items() if len(t) == 1 or self.rank[i] >= 0}
        self.shorter = [-1] * size
        self.automaton = ahocorasick.Automaton()
        for token, i in usable.items():
            self.length[i] = len(token)
            self.automaton.add_word(token, i)
            self.shorter[i] = next((usable[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in usable), -1)
        self.automaton.make_automaton()
        self.special_split = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self._compatible: dict[int, bool] = {}
        self._words: dict[str, bytes] = {}

        stored = {i: t.encode("latin-1") for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        tokens = [stored.get(i, b"") for i in range(size)]
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_length = np.array([len(t) for t in tokens], dtype=np.int64)
        self.token_offset = np.cumsum(self.token_length) - self.token_length

    def _boundary_stays(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` never joins across their boundary.

        Walks back through time: of the two pieces that touch the boundary, the one
        merged later is taken apart first.  A merge of the touching pieces happens if
        its turn comes before both pieces are absorbed; equal turns go left to right.
        """
        a_absorbed = b_absorbed = NEVER
        while True:
            turn = self.merge_rank.get((a, b), NEVER)
            if turn < a_absorbed and turn <= b_absorbed and turn != NEVER:
                return False
            if self.rank[a] > self.rank[b]:
                a_absorbed, a = self.rank[a], self.right[a]
            elif self.rank[b] >= 0:
                b_absorbed, b = self.rank[b], self.left[b]
            else:
                return True

    def _fill(self, a: int, b: int) -> bool:
        """Enter a pair into the compatibility table."""
        if len(self._compatible) >= REMEMBERED:
            self._compatible.clear()
        known = self._compatible[a << 32 | b] = self._boundary_stays(a, b)
        return known

    def encode_pre_token(self, pre_token: str) -> list[int]:
        """The token ids of one pre-token."""
        text = pre_token if pre_token.isascii() else pre_token.encode("utf-8").decode("latin-1")
        length, shorter, compatible = self.length, self.shorter, self._compatible
        size = len(text)
        longest = [-1] * size
        for end, token in self.automaton.iter(text):  # by rising end, so the last one seen is the longest
            longest[end - length[token] + 1] = token
        dead = set()  # positions from which no encoding goes on
        found: list[int] = []
        at, token = 0, longest[0]
        while at < size:
            while token >= 0:
                end = at + length[token]
                if end not in dead:
                    if not found:
                        break
                    fits = compatible.get(found[-1] << 32 | token)
                    if fits or (fits is None and self._fill(found[-1], token)):
                        break
                token = shorter[token]
            if token >= 0:
                found.append(token)
                at = end
                if at < size:
                    token = longest[at]
            else:
                dead.add(at)
                token = found.pop()
                at -= length[token]
        return found

    def _encode_piece(self, piece: str) -> bytes:
        ids = [i for p in PRE_TOKEN.findall(piece) for i in self.encode_pre_token(p)]
        return array("i", ids).tobytes()

    def _remembered(self, word: str) -> bytes | None:
        """The ids of a space and ``word``, or None where other white space touches that space."""
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        ids = self._encode_piece(" " + word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self._words) >= REMEMBERED:
                self._words.clear()
            self._words[word] = ids
        return ids

    def _encode_plain(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            found = list(map(self._words.get, rest))
            if None in found:
                found = [self._remembered(w) if ids is None else ids for w, ids in zip(rest, found)]
            if None not in found:
                return b"".join([self._encode_piece(first), *found])
        head, *rest = WORD_GAP.split(text)
        return b"".join([self._encode_piece(head), *(self._words.get(w) or self._encode_piece(" " + w) for w in rest)])

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a whole text; special tokens written out in it keep their own ids."""
        parts, at = [], 0
        for m in self.special_split.finditer(text) if self.special_split else ():
            parts += [self._encode_plain(text[at : m.start()]), array("i", [self.special[m.group()]]).tobytes()]
            at = m.end()
        return np.frombuffer(b"".join([*parts, self._encode_plain(text[at:])]), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        lengths = self.token_length[ids]
        starts = np.cumsum(lengths) - lengths
        return self.token_bytes[np.repeat(self.token_offset[ids] - starts, lengths) + np.arange(lengths.sum())].tobytes()


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, built once per Python worker."""
    return BytePairCodec(path)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the ids of every whole text.  ``vocabulary`` must exist on every worker."""

    def prepare():
        coder = codec(vocabulary)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids = [coder.encode(t) for t in texts.to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            return [pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))]

        return encode

    return add_arrow_columns(docs, text, [T.StructField("token_ids", T.ArrayType(T.IntegerType()))], prepare)


def decode_tokens(encoded: DataFrame, vocabulary: str, column: str = "token_ids") -> DataFrame:
    """Append ``decoded``, the text of every row's token ids (NULL ids: empty)."""
    kept = encoded.drop("decoded")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(vocabulary)
        for batch in batches:
            texts = []
            for ids in batch.column(column):
                values = ids.values
                texts.append("" if values is None else coder.decode(values.to_numpy()).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"]
            )

    return kept.mapInArrow(compute, T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())]))
