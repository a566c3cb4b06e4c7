"""Token counts, byte-level round trips and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from vitrine.llm import byte_codec, packing, token_counts, word_transducer

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")

# Made up for the tests: spacing, case and script oddities, and strings that look like special tokens.
ODD_TEXTS = ["", " ", "  ", "a", " a", "a ", "a  b ", "▁a▁", "\n", "İstanbul", "ΑΣ ΑΣΑ.", "x <|endoftext|> y", "<|endof",
             "..., a.b", "a\x00b", "é z", "we'll they're 'r", "it's " * 30, "x" * 3000, " " * 500 + "y", "中文 字😀"]


def random_texts(n: int) -> list[str]:
    rnd = random.Random(7)
    letters = list("  \n.,'sdrellABé▁ΣİI123\t ́\x1c😀中ﬁ-")
    return ["".join(rnd.choices(letters, k=rnd.randint(0, 60))) for _ in range(n)]


def text_table(spark, texts: list[str | None]):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


@pytest.mark.parametrize("chunk_chars", [3, 7, 1 << 16])
def test_transducer_counts_like_the_model_for_any_chunk_size(chunk_chars):
    counter = token_counts.TokenCounter(PIECES)
    for text in ODD_TEXTS + random_texts(1500):
        assert counter.count(text, chunk_chars) == len(counter.model.encode(text)), repr(text)


def test_word_transducer_counts_like_the_merges():
    counter, rnd = token_counts.TokenCounter(PIECES), random.Random(11)
    pieces = [piece.strip("▁") for piece in counter.words.scores]
    words = ["".join(rnd.choices(pieces, k=rnd.randint(1, 6))) for _ in range(4000)]
    words += ["".join(rnd.choices("aeinrst", k=rnd.randint(1, 30))) for _ in range(4000)] + ["中文字😀\x01é" * 9, "aaaa" * 5000]
    expected = [len(counter.model.encode(word)) if word else 1 for word in words]
    assert [counter.words.count("▁" + word) for word in words] == expected
    few = word_transducer.WordTransducer(counter.words.scores, state_limit=50)  # drops its states again and again
    assert [few.count("▁" + word) for word in words[:300]] == expected[:300] and len(few.states) <= 50
    # A text without spaces is counted whole and not remembered.
    assert counter.count("文" * 100_000) == len(counter.model.encode("文" * 100_000)) and not counter.emits


def test_neighbours_are_judged_without_merging_them_again(monkeypatch):
    words, rnd = token_counts.TokenCounter(PIECES).words, random.Random(5)
    pieces = [piece for piece in words.scores if len(piece) > 1]
    pairs = [(rnd.choice(pieces), rnd.choice(pieces)) for _ in range(3000)]
    pairs += [(piece[:i], piece[i:]) for piece in pieces[:6000] for i in range(1, len(piece))
              if piece[:i] in words.scores and piece[i:] in words.scores]
    expected = [words.merge(a + b) == [a, b] for a, b in pairs]
    for piece in pieces:
        words.halves[piece]
    monkeypatch.setattr(words, "merge", None)
    assert [words.neighbours[pair] for pair in pairs] == expected and len(set(expected)) == 2


def test_count_tokens_keeps_every_row(spark):
    docs = text_table(spark, [*ODD_TEXTS, None, "a", "a"]).selectExpr("doc_id", "text", "'old' as n_tokens")
    rows = token_counts.count_tokens(docs, PIECES, ["doc_id", "n_tokens"]).collect()
    model = token_counts.TokenCounter(PIECES).model
    assert {r.doc_id: r.n_tokens for r in rows} == {
        i: len(model.encode(t or "")) for i, t in enumerate([*ODD_TEXTS, None, "a", "a"])}
    assert token_counts.count_tokens(docs.limit(0), PIECES, ["doc_id"]).count() == 0


@pytest.mark.parametrize("sizes", [(10, 8), (6, 12), (16, 20), (1 << 16, 1 << 9)])
def test_stitched_chunks_split_like_the_whole_text(sizes):
    codec = byte_codec.ByteCodec(RANKS)
    for text in ODD_TEXTS + random_texts(1500):
        assert byte_codec.pre_tokens(text, codec.split, *sizes) == codec.split.findall(text), repr(text)


def test_byte_codec_matches_the_library_and_round_trips(spark):
    codec = byte_codec.ByteCodec(RANKS)
    rows = byte_codec.encode_texts(text_table(spark, [*ODD_TEXTS, None]), RANKS, ["doc_id"]).collect()
    for row in rows:
        text = (*ODD_TEXTS, "")[row.doc_id]
        assert row.ids == codec.bpe.encode_ordinary(text)
        assert codec.decode(row.ids) == text.encode()


def test_word_encoder_matches_the_tokenizer():
    encoder = packing.WordEncoder(WORDS)
    for text in ODD_TEXTS + random_texts(1500):
        expected = encoder.full.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(expected, "<u4").tobytes(), repr(text)


def test_packing_places_every_token_once(spark):
    texts = [*ODD_TEXTS, None, "word " * 9000, *(t * 40 for t in random_texts(300))]
    pieces = packing.pack_documents(text_table(spark, texts), WORDS, block_tokens=30_000).collect()
    encoder = packing.WordEncoder(WORDS)
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert len(documents) == len(texts)
    for doc_id, own in documents.items():
        ids = encoder.encode(texts[doc_id] or "") + np.array([2], "<u4").tobytes()
        reached = 0
        for p in sorted(own, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (reached, len(ids) // 4)
            reached += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start * 4:reached * 4])
        assert reached * 4 == len(ids)
    for own in sequences.values():
        reached = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == reached
            reached += p.length
        assert reached <= 4096 and reached & (reached - 1) == 0  # full, or a size that needs no padding


def test_packing_balances_attention_cost():
    lengths = np.array([2048] * 8 + [64] * 256)
    pieces = packing.assign(lengths)
    cost = defaultdict(float)
    for _, _, length, sequence, _ in pieces.tolist():
        cost[sequence] += packing.LINEAR_COST * length + packing.QUADRATIC_COST * length ** 2
    assert len(cost) == 8 and max(cost.values()) < 1.05 * min(cost.values())


def test_trimmed_word_table_gives_the_same_ids(monkeypatch):
    monkeypatch.setattr(packing, "WORD_LIMIT", 4)
    encoder = packing.WordEncoder(WORDS)
    for text in ["one two three four five, six.", "seven one Two", "", "five, eight one nine ten eleven", "one two"]:
        ids = encoder.full.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
