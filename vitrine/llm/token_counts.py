"""Token counts from a finite-state transducer compiled from a SentencePiece model.

No piece of a byte-pair vocabulary trained with white-space splitting has a space after
another character. A text therefore falls into units, each a run of spaces with the word
behind it, and no merge crosses from one unit into the next. A transducer compiled from the
model's pieces reads a word character by character and returns to its first state after it. What
it emits on a short unit is remembered, as one transition over the whole unit.

A text is read in chunks that may be cut anywhere. What a chunk does to the state is a
small value: its open head, the tokens emitted in between and its open tail. These values
compose associatively, so a scan over neighbouring pairs gives the count of a whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from typing import NamedTuple

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.batches import Memo, map_texts
from vitrine.llm.word_transducer import WordTransducer

CHUNK_CHARS = 1 << 16
CONTEXT_TOKENS = 4096


class ChunkMap(NamedTuple):
    """The effect of a chunk: text before its first unit ends, tokens emitted, text still open.

    ``tail`` is None for a chunk in which no unit starts; all of it is then ``head``.
    """

    head: str
    emitted: int
    tail: str | None


class TokenCounter:
    """The transducer of one model file."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        scores = {}
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            if re.search("[^▁]▁", piece):
                raise ValueError(f"{model_file}: a piece spans two words, so units cannot be counted apart")
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or "▁▁" in piece):
                scores[piece] = self.model.get_score(i)
        self.words = WordTransducer(scores)
        self.emits = Memo(self._compile)

    def _compile(self, unit: str) -> int:
        """Tokens of a unit, given without its first space, which the model puts before any text.

        Pieces of several spaces share one score, so their runs are left to the model.
        """
        if unit and unit[0] != " ":
            return self.words.count("▁" + unit)
        if unit.strip(" "):
            return len(self.model.encode(unit))
        return len(self.model.encode("x " + unit)) - len(self.model.encode("x"))

    def _closed(self, text: str) -> int:
        """Tokens emitted on whole units; ``text`` is empty or starts with a space."""
        if not text:
            return 0
        if "  " not in text and text[-1] != " ":
            return sum(map(self.emits.__getitem__, text[1:].split(" ")))
        return sum(self.emits[unit[1:]] for unit in re.findall(" +[^ ]*", text))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = re.search("(?<=[^ ]) ", chunk)
        if not first:
            return ChunkMap(chunk, 0, None)
        body = chunk.rstrip(" ")
        last = len(body) if len(body) < len(chunk) else len(chunk[:chunk.rfind(" ")].rstrip(" "))
        return ChunkMap(chunk[:first.start()], self._closed(chunk[first.start():last]), chunk[last:])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        if left.tail is None:
            return ChunkMap(left.head + right.head, right.emitted, right.tail)
        joint = left.tail + right.head
        if right.tail is None:
            return ChunkMap(left.head, left.emitted, joint)
        return ChunkMap(left.head, left.emitted + self._closed(joint) + right.emitted, right.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Number of tokens of ``text``; 0 for an empty one."""
        if not text:
            return 0
        text = " " + text.replace("▁", " ")  # the model reads its own space mark as a space
        maps = [self.chunk_map(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            odd = maps[-1:] if len(maps) % 2 else []
            maps = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])] + odd
        return self._closed(maps[0].head) + maps[0].emitted + self._closed(maps[0].tail or "")


@lru_cache(maxsize=2)
def _counter(model_file: str) -> TokenCounter:
    return TokenCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Return the ``keep`` columns and ``n_tokens``, the tokens of each whole text.

    A NULL or empty text has 0 tokens. Every input row gives one row, repeated ones too.
    ``model_file`` must exist at the same path on every executor.
    """

    def start():
        counter = _counter(model_file)
        return lambda texts: [[counter.count(text) for text in texts]]

    return map_texts(docs, text_col, keep, "n_tokens bigint", start)


def document_token_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the model's context."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet")
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "text")
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (count_tokens(sized, model_file, ["doc_id", "n_bytes"])
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))
