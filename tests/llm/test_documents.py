"""Quality, toxicity, language-model and near-duplicate operators on small rows with odd ones."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import class_model, quality, toxic_spans
from vitrine.llm.components import connected_components

RND = random.Random(3)
WORDS = ["the", "of", "and", "to", "in", "river", "stone", "Cloud", "Lamp,", "paper.", "green", "walk"]
# Made up for the tests: empty, repeated, padded and symbol-ridden texts.
ODD = [None, "", " ", "one", "a b c d", "a b c d", "A B C D", "\n\n", "x " * 400, "!! ** ||", "line\nline\n\nline", "\xa0é ß"]


def prose(n: int) -> str:
    return " ".join(RND.choices(WORDS, k=n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")


def test_quality_counts_and_verdicts(spark):
    texts = [*ODD, *(prose(80) for _ in range(40)), "CHEAP!! NOW!! *** $$$ " * 30 + " ".join(map(str, range(900)))]
    docs = table(spark, texts).withColumn("kept", F.lit("clash"))
    rows = {r.doc_id: r for r in quality.judge_quality(docs, ["doc_id", "kept"]).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert not rows[len(texts) - 1].kept and not any(rows[i].kept for i in range(len(ODD)))
    assert quality.judge_quality(docs.limit(0), ["doc_id"]).count() == 0


def test_every_language_of_the_corpus_is_kept(spark):
    # Made-up texts in a language of its own and in one with too little text to know its words.
    russian = ["и", "в", "не", "на", "он", "она", "что", "как", "это", "по", "река", "камень", "Облако", "Лампа,", "бумага."]
    texts = [("en", prose(200)) for _ in range(20)] + [("ru", " ".join(RND.choices(russian, k=200))) for _ in range(20)]
    texts += [("el", " ".join(f"{RND.choice('αβγδε')}{RND.choice('ικλμν')}ρος{RND.choice(['', '', '', ' Η', ','])}" for _ in range(200)))]
    texts += [("en", " ".join(f"{i}%{i * 7}" for i in range(200)))]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id bigint, lang string, text string")
    kept = {r.doc_id for r in quality.judge_quality(docs, ["doc_id"]).where("kept").collect()}
    assert {i for i, (_, text) in enumerate(texts) if "%" in text} == set(range(len(texts))) - kept
    assert set(quality.common_words(docs)) == {"en", "ru"}


@pytest.mark.parametrize("window", [3, 64])
def test_toxicity_marginals_equal_those_of_all_taggings(monkeypatch, window):
    monkeypatch.setattr(toxic_spans, "WINDOW_WORDS", window)
    weights, moves = np.array([-1.0, 2.0, 0.5]), np.array([[1.0, -1.0], [-0.5, 1.5]])
    chains = [np.array(c, np.int32) for c in ([0, 1, 1, 0, 2, 0, 1, 0], [], [1], [2, 0, 0, 1, 1, 1], [0, 0, 1])]
    for chain, chances in zip(chains, toxic_spans.chain_marginals(chains, weights, moves), strict=True):
        total, toxic = 0.0, np.zeros(len(chain))
        for tags in product((0, 1), repeat=len(chain)):
            weight = math.exp(sum(moves[a, b] + b * weights[f] for a, b, f in zip((0, *tags), tags, chain)))
            total += weight
            toxic += weight * np.array(tags)
        assert chances == pytest.approx(toxic / total)


def test_toxic_words_are_learnt_and_located(spark):
    bad = ["rotten", "vile"]  # stand for insults
    toxic = [f"{prose(RND.randint(3, 30))} {RND.choice(bad)} {prose(20)}" for _ in range(60)]
    docs = table(spark, [*toxic, *(prose(40) for _ in range(120)), *ODD])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 180, 2)] + [(None, 1), (4, None)],
                                   "doc_id bigint, toxic int")
    model = toxic_spans.fit_toxicity(docs, labels)
    rows = toxic_spans.score_toxicity(docs, model, ["doc_id", "text"]).collect()
    assert len(rows) == 180 + len(ODD)
    for r in rows:
        assert (r.score >= toxic_spans.TOXIC_SCORE) == (r.doc_id < 60)
        assert all(r.text[s.begin:s.end] in bad for s in r.spans) and bool(r.spans) == (r.doc_id < 60)
    nothing = toxic_spans.fit_toxicity(docs, labels.limit(0))
    assert toxic_spans.score_toxicity(docs, nothing, []).agg(F.max("score")).first()[0] < 0.3


@pytest.mark.parametrize("looked_up", [5, 1 << 19])
def test_class_model_base_score_and_held_out_gain(spark, monkeypatch, looked_up):
    monkeypatch.setattr(class_model, "LOOKED_UP_WORDS", looked_up)
    turns = ["red fox runs.", "blue hen sits.", "old dog naps."]  # fixed word order, so classes help
    texts = [" ".join(RND.choices(turns, k=12)) for _ in range(80)] + ODD
    docs = table(spark, texts)
    rows = class_model.score_texts(docs, F.col("doc_id") % 4 != 0, ["doc_id"]).collect()
    words = [(t or "").encode().lower().split() for t in texts]
    seen = Counter(w for i, own in enumerate(words) if i % 4 for w in own)
    ends = sum(i % 4 > 0 for i in range(len(texts)))
    total, kinds = sum(seen.values()) + ends, len(seen) + 1
    for r in rows:
        own = words[r.doc_id]
        base = sum(math.log10((c + 1) / (total + kinds + 1)) for c in [*(seen[w] for w in own), ends])
        assert r.base_score == pytest.approx(base)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own) + 1, 1 + sum(w in seen for w in own), total)
    held_out = [r for r in rows if r.doc_id % 4 == 0 and r.doc_id < 80]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


@pytest.mark.parametrize("looked_up", [30, 1 << 19])
def test_words_behind_the_clustered_ones_learn_their_class(spark, monkeypatch, looked_up):
    monkeypatch.setattr(class_model, "LOOKED_UP_WORDS", looked_up)
    monkeypatch.setattr(class_model, "CLUSTERED_WORDS", 20)
    # Words of two kinds take turns, so knowing a word's kind halves the choice for the next one.
    texts = [" ".join(f"{'ab'[i % 2]}{RND.randrange(60)}x" for i in range(100)) for _ in range(300)]
    rows = class_model.score_texts(table(spark, texts), F.col("doc_id") % 4 != 0, ["doc_id"]).collect()
    held_out = [r for r in rows if r.doc_id % 4 == 0]
    assert sum(r.score - r.base_score for r in held_out) > 0.2 * sum(r.n_tokens for r in held_out)


def test_components_of_a_long_path(spark):
    path = spark.range(300).selectExpr("id * 7 % 301 as a", "(id + 1) * 7 % 301 as b")
    assert {r.component for r in connected_components(path).collect()} == {0}
    assert connected_components(path.limit(0)).count() == 0
