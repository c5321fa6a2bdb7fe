"""Token counts that follow edits without encoding whole texts again.

Every document keeps a segment tree.  Its leaves are runs of word pieces, each piece
with its length and number of tokens; inner nodes hold the sums below them.  An edit
changes only the pieces it touches and those whose split could depend on the changed
characters.  These are encoded anew, their leaves replaced and the sums on the way to
the root updated.

Pieces start at single spaces between words, where a new pre-token always starts.
Whether a space is such a gap depends on its two neighbours, so two characters of
context on either side of an edit are enough.

The tree is kept with its document: the column ``token_tree`` holds the length and number
of tokens of every piece.  Write it with the text, and the next edits start from it, so that
later batches of edits encode nothing but what they change.

Special tokens written out in a text count as ordinary text.  Edge cases: a NULL text
is empty with 0 tokens; edit positions beyond the text are moved to its end; NULL or
empty edit lists change nothing.  A tree that does not fit its text is built anew.  Edits apply in the order given, each to the result
of those before it.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chargeline.llm.byte_pairs import LONGEST_REMEMBERED, PRE_TOKEN, REMEMBERED, WORD_GAP, BytePairCodec, codec
from chargeline.llm.texts import text_slices

# Word pieces per leaf when a tree is built; a leaf this many times larger makes it be built anew.
LEAF_PIECES = 32
OVERFULL = 8
TREE = "token_tree"

EDIT = T.StructType(
    [T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("text", T.StringType())]
)


class PieceCounter:
    """Splits texts into word pieces and counts each piece's tokens, remembering short ones."""

    def __init__(self, coder: BytePairCodec):
        self.coder, self.known = coder, {}

    def count(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            n = sum(len(self.coder.encode_pre_token(p)) for p in PRE_TOKEN.findall(piece))
            if len(piece) <= LONGEST_REMEMBERED:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                self.known[piece] = n
        return n

    def pieces(self, text: str) -> list[tuple[int, int]]:
        """(characters, tokens) of every piece of ``text``."""
        if not text:
            return []
        head, *rest = WORD_GAP.split(text)
        return [(len(head), self.count(head)), *((len(w) + 1, self.count(" " + w)) for w in rest)]


class TokenTree:
    """The segment tree of one text, loaded from what :meth:`stored` gave or else built from the text."""

    def __init__(self, text: str, counter: PieceCounter, stored: bytes | None = None):
        self.text, self.counter, self.encoded_chars = text, counter, 0
        numbers = array("i", stored or b"")
        pieces = list(zip(numbers[::2], numbers[1::2]))
        if sum(numbers[::2]) != len(text):
            self.encoded_chars, pieces = len(text), counter.pieces(text)
        self._build(pieces)

    def stored(self) -> bytes:
        """Characters and tokens of every piece, as 32-bit integers."""
        return array("i", chain.from_iterable(chain.from_iterable(self.leaves))).tobytes()

    def _build(self, pieces: list[tuple[int, int]]) -> None:
        self.leaves = [pieces[i : i + LEAF_PIECES] for i in range(0, len(pieces), LEAF_PIECES)] or [[]]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i, leaf in enumerate(self.leaves, self.width):
            self.chars[i], self.tokens[i] = sum(p[0] for p in leaf), sum(p[1] for p in leaf)
        for i in range(self.width - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf holding character ``at`` (or the last one) and the position where that leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def _set(self, leaf: int, pieces: list[tuple[int, int]]) -> None:
        self.leaves[leaf] = pieces
        node = leaf + self.width
        self.chars[node], self.tokens[node] = sum(p[0] for p in pieces), sum(p[1] for p in pieces)
        while node > 1:
            node //= 2
            self._add_up(node)

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace characters ``start`` to ``end`` by ``new``."""
        size = len(self.text)
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        first, at = self._find(max(0, start - 2))
        before = []  # pieces of the first leaf that end before the context
        for piece in self.leaves[first]:
            if at + piece[0] > max(0, start - 2):
                break
            before.append(piece)
            at += piece[0]
        last, leaf_at = self._find(min(end + 1, max(0, size - 1)))
        after, stop = [], leaf_at
        for piece in self.leaves[last]:
            if stop > end:  # the gap and the character before it lie behind the edit
                after.append(piece)
            else:
                stop += piece[0]
        if not after:
            stop = leaf_at + self.chars[last + self.width]
        self.text = self.text[:start] + new + self.text[end:]
        region = self.text[at : stop + len(new) - (end - start)]
        self.encoded_chars += len(region)
        changed = before + self.counter.pieces(region) + after
        for leaf in range(first + 1, last + 1):
            self._set(leaf, [])
        self._set(first, changed)
        if len(changed) > OVERFULL * LEAF_PIECES:
            self._build([p for leaf in self.leaves for p in leaf])


def count_edited(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and count tokens before and after.

    ``docs`` has ``text`` and ``edits``, an array of (start, end, text), and from the second
    time on ``token_tree``.  Returned are its columns with the edited text, without
    ``edits``, and ``tokens_before``, ``tokens_after``, ``edited_chars``, the characters
    encoded for the edits, and the ``token_tree`` of the edited text.
    """
    names = ("tokens_before", "tokens_after", "edited_chars")
    kept = docs.drop(*names)
    columns = [f for f in kept.schema.fields if f.name not in ("edits", TREE)]
    schema = T.StructType(
        [*columns, *(T.StructField(n, T.LongType()) for n in names), T.StructField(TREE, T.BinaryType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(codec(vocabulary))
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts, counts, trees = [], [], []
                known = part.column(TREE).to_pylist() if TREE in part.schema.names else [None] * part.num_rows
                for text, edits, stored in zip(part.column("text").to_pylist(), part.column("edits").to_pylist(), known):
                    tree = TokenTree(text or "", counter, stored)
                    before, chars = tree.n_tokens, tree.encoded_chars
                    for e in edits or ():
                        tree.edit(e["start"], e["end"], e["text"] or "")
                    texts.append(None if text is None and not edits else tree.text)
                    counts.append((before, tree.n_tokens, tree.encoded_chars - chars))
                    trees.append(tree.stored())
                arrays = [pa.array(texts, pa.string()) if f.name == "text" else part.column(f.name) for f in columns]
                arrays += [pa.array([c[i] for c in counts], pa.int64()) for i in range(len(names))]
                arrays.append(pa.array(trees, pa.binary()))
                yield pa.RecordBatch.from_arrays(arrays, names=schema.fieldNames())

    return kept.mapInArrow(run, schema)
