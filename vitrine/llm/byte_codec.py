"""Byte-level BPE encoding in overlapping chunks, and exact decoding.

A text is split into pre-tokens by a pattern before any merge. The pattern never looks
back, so two splits that share one boundary agree from there on. Long texts are split in
chunks that overlap; the chunks are stitched at the first boundary that both sides have.
Each pre-token is then encoded on its own. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache
from itertools import accumulate, chain

import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.batches import Memo, map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 9
# A match that ends this close to a chunk's end might be longer in the whole text.
UNSURE_CHARS = 4


def pre_tokens(text: str, split: regex.Pattern, chunk_chars: int = CHUNK_CHARS,
               overlap_chars: int = OVERLAP_CHARS) -> list[str]:
    """Split ``text`` chunk by chunk; the result is that of splitting it at once."""
    if len(text) <= chunk_chars + overlap_chars:
        return split.findall(text)
    out: list[str] = []
    reached = 0  # everything before this boundary is in ``out``
    for start in range(0, len(text), chunk_chars):
        end = min(len(text), start + chunk_chars + overlap_chars)
        if reached >= end:
            continue
        pieces = split.findall(text[start:end])
        starts = list(accumulate(map(len, pieces), initial=start))
        at = {position: i for i, position in enumerate(starts)}.get(reached)
        if at is None:  # no shared boundary within the overlap: split on from the last sure one
            pieces = split.findall(text[reached:end])
            starts, at = list(accumulate(map(len, pieces), initial=reached)), 0
        if end == len(text):
            out += pieces[at:]
            break
        # Stop soon after the next chunk's start, where its own boundaries have settled.
        stop = at
        while stop < len(pieces) and starts[stop] < start + chunk_chars + overlap_chars // 2 \
                and starts[stop + 1] <= end - UNSURE_CHARS:
            stop += 1
        out += pieces[at:stop]
        reached = starts[stop]
    return out


class ByteCodec:
    """Encoder and decoder for one rank file (base64 bytes and rank on each line)."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(SPLIT_PATTERN)
        self.piece_ids = Memo(self.bpe.encode_ordinary, limit=1 << 19)
        self.id_bytes = {rank: token for token, rank in ranks.items()}
        self.id_text = {rank: str(rank) for rank in ranks.values()}

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.piece_ids.__getitem__, pre_tokens(text, self.split))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.id_bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(rank_file: str) -> ByteCodec:
    return ByteCodec(rank_file)


def encode_texts(docs: DataFrame, rank_file: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Return the ``keep`` columns and ``ids``, the token ids of each whole text.

    A NULL or empty text has no ids. Every input row gives one row, repeated ones too.
    ``rank_file`` must exist at the same path on every executor.
    """

    def start():
        codec = _codec(rank_file)
        return lambda texts: [[codec.encode(text) for text in texts]]

    return map_texts(docs, text_col, keep, "ids array<int>", start)


def round_trip_digests(docs: DataFrame, rank_file: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Encode each text, decode its ids, and return their number with digests of both.

    Equal digests of the ids (decimal, joined by spaces) mean the same encoding; the digest
    of the decoded bytes equals that of the text's UTF-8 bytes when nothing was lost. Only
    digests leave the task. Empty and NULL texts have the digests of no bytes.
    """

    def start():
        codec = _codec(rank_file)

        def digest(texts: list[str]) -> list[list]:
            counts, encoded, decoded = [], [], []
            for text in texts:
                ids = codec.encode(text)
                counts.append(len(ids))
                encoded.append(hashlib.sha256(" ".join(map(codec.id_text.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            return [counts, encoded, decoded]

        return digest

    return map_texts(docs, text_col, keep, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", start)


def document_round_trip(spark: SparkSession, base_path: str) -> DataFrame:
    """Token count and digests of the encoded and decoded form of every document."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet")
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip_digests(docs, rank_file, ["doc_id"])
