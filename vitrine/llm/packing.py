"""Pack tokenised documents into training sequences of equal attention cost.

Attention within a document costs a linear and a quadratic part of its length. Documents
of a block are taken by descending length; each goes to the sequence with the lowest cost
so far that has room for it. Whole sequences are cut from long documents first, and what
fits nowhere at the end is cut to fill the gaps, so a block leaves almost no padding.

A task packs its own rows in blocks of a fixed number of tokens. Packing needs no shuffle,
and memory does not depend on how the rows are spread.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

SEQUENCE_TOKENS = 4096
BLOCK_TOKENS = 1 << 22
END_ID = 2
LINEAR_COST, QUADRATIC_COST = 1.0, 1.0 / 1024
WORD_LIMIT = 1 << 19


class WordEncoder:
    """Ids of whole texts from a tokenizer that never merges across white space.

    Words repeat, so each one is encoded once and looked up afterwards. Plain Latin words
    skip the tokenizer's clean-up, which leaves them as they are once they are lower case.
    A text that holds one of the added tokens goes through the tokenizer as a whole.
    """

    def __init__(self, tokenizer_file: str):
        self.full = Tokenizer.from_file(tokenizer_file)
        self.plain = Tokenizer.from_file(tokenizer_file)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.added = [token.content for token in self.full.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}

    def _by_full(self, text: str) -> bytes:
        return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Add the ids of ``words`` to the table."""
        marks = {mark: self._by_full(mark) for mark in ".,"}
        stems: dict[str, str] = {}  # the plain lower-case part of a word
        for word in words:
            stem = word[:-1] if word[-1:] in marks else word
            low = stem.lower()
            if stem.isalpha() and low.isalpha() and max(stem) < "ɐ":
                stems[word] = low
            else:
                self.words[word] = self._by_full(word)
        new = sorted({low for low in stems.values() if low not in self.words})
        if new:
            found = self.plain.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            ends = np.searchsorted(np.array(found.word_ids), np.arange(len(new)), "right") * 4
            for low, begin, end in zip(new, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                self.words[low] = ids[begin:end]
        for word, low in stems.items():
            self.words[word] = self.words[low] + (marks[word[-1]] if len(word) > len(low) else b"")

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self.added):
            return self._by_full(text)
        if len(self.words) > WORD_LIMIT:  # the words met first are mostly the frequent ones
            self.words = dict(islice(self.words.items(), WORD_LIMIT // 2))
        words = text.replace("\n", " ").split(" ")
        if missing := set(words).difference(self.words):
            self._learn(missing)
        return b"".join(map(self.words.__getitem__, words))


def assign(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Pack documents of these lengths; return rows of (document, start, length, sequence, offset).

    Each token lies in exactly one piece. All sequences are full but the last few, which hold
    what remains of the block. They are cut at powers of two, sizes that need no padding.
    """
    pieces = []
    whole = lengths // capacity
    sequence = int(whole.sum())
    documents = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(sequence) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces.append(np.stack([documents, nth * capacity, np.full(sequence, capacity),
                            np.arange(sequence), np.zeros(sequence, int)], axis=1))
    rest = lengths % capacity
    bins = int(rest.sum()) // capacity
    used, cost = np.zeros(bins, int), np.zeros(bins)
    placed, open_ended = [], []
    for document in np.argsort(-rest, kind="stable"):
        length = int(rest[document])
        if not length:
            break
        begin = int(lengths[document]) - length
        ranked = np.where(used + length <= capacity, cost, np.inf)
        best = int(ranked.argmin()) if bins else -1
        if best < 0 or ranked[best] == np.inf:
            open_ended.append([int(document), begin, length])
            continue
        placed.append((document, begin, length, sequence + best, used[best]))
        used[best] += length
        cost[best] += LINEAR_COST * length + QUADRATIC_COST * length * length
    # Fill the gaps, lowest cost first, with pieces of the documents that fit nowhere.
    tail = int(rest.sum()) - bins * capacity
    rooms = [(sequence + int(b), int(used[b]), capacity) for b in np.argsort(cost, kind="stable") if used[b] < capacity]
    rooms += [(sequence + bins + i, 0, 1 << bit)
              for i, bit in enumerate(b for b in reversed(range(tail.bit_length())) if tail >> b & 1)]
    for number, offset, size in rooms:
        while offset < size:
            document, begin, length = open_ended[-1]
            taken = min(length, size - offset)
            placed.append((document, begin, taken, number, offset))
            offset += taken
            if taken == length:
                open_ended.pop()
            else:
                open_ended[-1] = [document, begin + taken, length - taken]
    pieces.append(np.array(placed, int).reshape(-1, 5))
    return np.concatenate(pieces)


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Return one row per piece of a document: where it starts, its length and its place.

    Each document is its token ids and an end id, so a NULL or empty text is one token.
    ``ids_crc32`` is the checksum of the piece's ids. ``sequence_id`` is unique over the whole
    table; ``offset`` counts tokens from the sequence's start. A row that occurs twice is
    packed twice, and a NULL id is carried along.
    """
    source = docs.select(F.col(id_col), F.col(text_col).alias("_text_"))
    added = StructType.fromDDL("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                               "sequence_id bigint, offset bigint")
    schema = StructType(source.schema.fields[:1] + added.fields)
    types = to_arrow_schema(added).types
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        first_id = TaskContext.get().partitionId() << 36
        keys: list[pa.Array] = []
        ids: list[bytes] = []
        tokens = 0

        def block() -> pa.RecordBatch:
            nonlocal first_id, keys, ids, tokens
            lengths = np.array([len(x) // 4 for x in ids])
            pieces = assign(lengths)
            sums = [zlib.crc32(memoryview(ids[d])[s * 4:(s + n) * 4]) for d, s, n in pieces[:, :3].tolist()]
            columns = [pieces[:, 1], pieces[:, 2], sums, lengths[pieces[:, 0]], pieces[:, 3] + first_id, pieces[:, 4]]
            out = [pa.concat_arrays(keys).take(pa.array(pieces[:, 0])),
                   *(pa.array(c, type=t) for c, t in zip(columns, types, strict=True))]
            first_id += int(pieces[:, 3].max()) + 1
            keys, ids, tokens = [], [], 0
            return pa.RecordBatch.from_arrays(out, names=schema.fieldNames())

        for batch in batches:
            begun = 0
            for row, text in enumerate(batch.column(1)):
                ids.append(encoder.encode(text.as_py() or "") + end)
                tokens += len(ids[-1]) // 4
                if tokens >= block_tokens:
                    keys.append(batch.column(0)[begun:row + 1])
                    begun = row + 1
                    yield block()
            if begun < batch.num_rows:
                keys.append(batch.column(0)[begun:])
        if ids:
            yield block()

    return source.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """Training sequences of at most 4,096 tokens over every document."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
