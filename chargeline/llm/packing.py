"""Packing token sequences: first-fit decreasing with a tournament tree, in random groups.

Documents are dealt at random into groups that one task packs on its own, so no
global order is needed and padding stays close to that of packing everything at once.
Within a group pieces go, longest first, into the first sequence with room for them.
A tournament tree over the sequences' free room finds that one in logarithmic time.
Only documents longer than a sequence are cut: their full-length pieces fill
sequences of their own and the remainder is packed like any other document.

Texts are shuffled once, by group.  A task holds the pieces of one group at a time;
a group that reaches ``GROUP_TOKENS`` is closed and the next one opened, so huge
documents do not add up in memory.  Rows are put in order first, so a task that is
run again packs the same sequences.

Edge cases: a NULL text is empty; an empty text is one piece holding the end token.
Repeated rows are packed as documents of their own.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeline.llm.texts import text_slices

SEQUENCE_TOKENS = 4096
# UTF-8 bytes of text dealt to one task, and the tokens packed as one group there.
TASK_BYTES = 32 << 20
GROUP_TOKENS = 8 << 20
# Words and pre-tokens whose ids each Python worker remembers, and once more as many used before these.
WORDS_REMEMBERED = 200_000
PARTS_REMEMBERED = 400_000
# Words of ASCII characters and lower-case Latin letters, without capitals: splitting these
# into pre-tokens needs no Unicode normalisation.
PLAIN_WORD = re.compile("[!-@\\[-~ß-öø-ÿ]+")
PRE_TOKEN = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("token_ids", T.ArrayType(T.IntegerType())),
    ]
)


class Recent(dict):
    """Computed values by key; beyond ``limit``, those not used since it was last reached are forgotten."""

    def __init__(self, compute: Callable[[str], bytes], limit: int):
        self.compute, self.limit = compute, limit
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordTokenizer:
    """Ids of whole texts for vocabularies whose words never cross white space.

    Ids are packed as 32-bit integers.  They come from the ``tokenizers`` library, for plain
    words by pre-token, of which there are fewer than words.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # How the vocabulary spells the accented letters of plain words.
        self.spelling = {code: spelled(chr(code))[0][0] for code in range(0xDF, 0x100)}
        self.words = Recent(self._encode_word, WORDS_REMEMBERED)
        self.parts = Recent(self._encode_part, PARTS_REMEMBERED)

    def _encode_word(self, word: str) -> bytes:
        if PLAIN_WORD.fullmatch(word) and "<|" not in word:
            return b"".join(map(self.parts.__getitem__, PRE_TOKEN.findall(word)))
        return array("i", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _encode_part(self, part: str) -> bytes:
        spelled = part if part.isascii() else part.translate(self.spelling)
        return array("i", [token.id for token in self.model.tokenize(spelled)]).tobytes()

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as packed 32-bit integers."""
        lowered = [text.lower() if "<|" not in text and is_latin(text) else text for text in texts]
        return [b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" "))) for text in lowered]


def is_latin(text: str) -> bool:
    """Whether all characters are below 256; lower-casing such a text as a whole is lower-casing its characters."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, loaded once per Python worker."""
    return WordTokenizer(path)


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """The (bin, offset) of every piece; pieces are placed longest first, ties in the given order.

    ``room`` is a tournament tree: each node holds the most free room below it, so
    the first bin with enough is found by going left wherever the left side has it.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    placed = [(0, 0)] * len(lengths)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need, node = lengths[piece], 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        placed[piece] = (node - leaves, capacity - room[node])
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return placed


def _packed(group: list[tuple[int | None, np.ndarray]], first_id: int, capacity: int) -> pa.RecordBatch:
    """Pack one group of (doc_id, ids) into sequences numbered from ``first_id``."""
    pieces = [
        (doc_id, start, ids[start : start + capacity], len(ids))
        for doc_id, ids in group
        for start in range(0, len(ids), capacity)
    ]
    placed = first_fit_decreasing([len(p[2]) for p in pieces], capacity)
    offsets = np.cumsum([0, *(len(p[2]) for p in pieces)]).astype(np.int32)
    columns = [
        pa.array([p[0] for p in pieces], pa.int64()),
        pa.array([p[1] for p in pieces], pa.int64()),
        pa.array(np.diff(offsets).astype(np.int64)),
        pa.array([zlib.crc32(p[2].tobytes()) for p in pieces], pa.int64()),
        pa.array([p[3] for p in pieces], pa.int64()),
        pa.array([first_id + b for b, _ in placed], pa.int64()),
        pa.array([o for _, o in placed], pa.int64()),
        pa.ListArray.from_arrays(offsets, np.concatenate([p[2] for p in pieces])),
    ]
    return pa.RecordBatch.from_arrays(columns, names=PIECES.fieldNames())


def pack(
    docs: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = SEQUENCE_TOKENS, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), end each document with ``end_id`` and pack all of them.

    One row per piece: its document and place there, its sequence and place there,
    its ids and their CRC-32.  ``vocabulary`` must exist on every worker.
    """
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("_deal", F.xxhash64("doc_id", F.crc32("text"), F.lit("deal")))
        .repartition(int(total // task_bytes) + 1, "_deal")
        .sortWithinPartitions("_deal", "doc_id")
        .select("doc_id", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(vocabulary), np.array([end_id], dtype="<i4").tobytes()
        next_id, group, held = TaskContext.get().partitionId() << 36, [], 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                encoded = tokenizer.encode_all(part.column("text").to_pylist())
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    group.append((doc_id, np.frombuffer(ids + end, dtype="<i4")))
                    held += len(group[-1][1])
                    if held >= GROUP_TOKENS:
                        yield _packed(group, next_id, capacity)
                        next_id, group, held = next_id + held, [], 0
        if group:
            yield _packed(group, next_id, capacity)

    return dealt.mapInArrow(run, PIECES)
