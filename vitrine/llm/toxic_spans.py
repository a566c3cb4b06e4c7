"""Find toxic passages with a linear-chain conditional random field.

The chain has two states, clean and toxic, over the words of a text. Only document labels
exist, so token labels come from them: a word of a toxic document counts as toxic when it
is far more common in toxic documents than in clean ones. The field learns a weight for
each such word and for the changes of state. Forward-backward marginals then say how
likely each word of a text is part of a toxic passage; they give the document's score and
the offending passages.

Texts are cut into windows of a fixed number of words, and many windows advance together,
one word position at a time. What a window does to the state of its text is a small matrix;
their products carry the state across the cuts, so the result is that of the whole chain.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.batches import map_texts
from vitrine.session import materialize

WINDOW_WORDS = 64
TRAINING_DOCUMENTS = 20_000
TRAINING_WINDOWS = 8_192
LEXICON_WORDS = 5_000
# A toxic word follows this many different words in toxic texts (in proportion to their number, and at
# least so many), so the words of one copied text don't count; and this share of its texts are toxic.
LEAST_SHARE, LEAST_CONTEXTS, LEAST_PURITY = 0.01, 4, 0.7
SPAN_PROBABILITY = 0.2
TOXIC_SCORE = 0.3

# Lower-cases A-Z and turns all other ASCII characters but letters into spaces.
_FOLD = bytes(b if chr(b) in string.ascii_lowercase or b > 127 else b + 32 if chr(b) in string.ascii_uppercase else 32
              for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


class ToxicityModel(NamedTuple):
    """``lexicon`` maps a word to its feature; feature 0 stands for all other words."""

    lexicon: dict[bytes, int]
    weights: np.ndarray
    moves: np.ndarray


def windows(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut a chain into rows of equal length; also tell which places hold a word."""
    rows = -(-len(features) // WINDOW_WORDS)
    padded = np.zeros(rows * WINDOW_WORDS, np.int32)
    padded[:len(features)] = features
    shape = (rows, WINDOW_WORDS)
    return padded.reshape(shape), (np.arange(padded.size) < len(features)).reshape(shape)


def _emissions(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(weights[features], -30, 30))


def window_ends(features: np.ndarray, real: np.ndarray, first: np.ndarray, weights: np.ndarray,
                moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the rest of its text says about the state before each window and behind it.

    ``first`` marks the windows that start a text. A text starts clean and may end in either state.
    """
    n, places = features.shape
    change, toxic = np.exp(moves), _emissions(features, weights)
    across = np.tile(np.eye(2), (n, 1, 1))
    for t in range(places):
        moved = across @ change
        moved[:, :, 1] *= toxic[:, t, None]
        moved /= moved.sum((1, 2), keepdims=True)
        across = np.where(real[:, t, None, None], moved, across)
    steps, starts = across.reshape(n, 4).tolist(), first.tolist()
    before, behind = np.empty((n, 2)), np.empty((n, 2))
    clean, bad = 1.0, 0.0
    for i, (cc, cb, bc, bb) in enumerate(steps):
        if starts[i]:
            clean, bad = 1.0, 0.0
        before[i] = clean, bad
        clean, bad = clean * cc + bad * bc, clean * cb + bad * bb
        clean, bad = clean / (clean + bad), bad / (clean + bad)
    clean, bad = 1.0, 1.0
    for i in range(n - 1, -1, -1):
        behind[i] = clean, bad
        cc, cb, bc, bb = steps[i]
        clean, bad = cc * clean + cb * bad, bc * clean + bb * bad
        clean, bad = (1.0, 1.0) if starts[i] else (clean / (clean + bad), bad / (clean + bad))
    return before, behind


def marginals(features: np.ndarray, real: np.ndarray, weights: np.ndarray, moves: np.ndarray,
              ends: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state at each place, and the expected number of each state change.

    Each window is a chain of its own unless ``ends`` tells what lies around it.
    """
    n, places = features.shape
    change, toxic = np.exp(moves), _emissions(features, weights)
    start, end = ends or (np.tile([1.0, 0.0], (n, 1)), np.ones((n, 2)))
    ahead, behind = np.zeros((places, n, 2)), np.ones((places, n, 2))
    state, behind[-1] = start, end
    for t in range(places):
        state = state @ change
        state[:, 1] *= toxic[:, t]
        state /= state.sum(1, keepdims=True)
        ahead[t] = state
    for t in range(places - 1, 0, -1):
        later = behind[t].copy()
        later[:, 1] *= toxic[:, t]
        later = later @ change.T
        later /= later.sum(1, keepdims=True)
        behind[t - 1] = np.where(real[:, t, None], later, 1.0)
    both = ahead * behind
    chance = (both[:, :, 1] / both.sum(2)).T * real
    emitted = behind.copy()
    emitted[:, :, 1] *= toxic.T
    before = np.concatenate([start[None], ahead[:-1]])
    pair = before[:, :, :, None] * change * emitted[:, :, None, :]
    pair *= real.T[:, :, None, None] / pair.sum((2, 3), keepdims=True)
    return chance, pair.sum((0, 1))


def chain_marginals(chains: list[np.ndarray], weights: np.ndarray, moves: np.ndarray) -> list[np.ndarray]:
    """Probability of the toxic state for each word of each whole text."""
    cut = [windows(chain) for chain in chains]
    features, real = (np.concatenate([part[i] for part in cut]) for i in range(2))
    sizes = [len(rows) for rows, _ in cut]
    first = np.zeros(len(features) + 1, bool)
    first[np.cumsum([0, *sizes])] = True
    chance, _ = marginals(features, real, weights, moves, window_ends(features, real, first[:-1], weights, moves))
    return [own.ravel()[:len(chain)] for own, chain in zip(np.split(chance, np.cumsum(sizes)[:-1]), chains)]


def fit_chain(features: np.ndarray, real: np.ndarray, labels: np.ndarray, n_features: int,
              steps: int = 200, rate: float = 0.2, penalty: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the penalised likelihood of the token labels by adaptive gradient steps."""
    weights, moves = np.zeros(n_features), np.zeros((2, 2))
    if not len(features):
        return weights - 10.0, moves
    seen = np.bincount(features[real & labels], minlength=n_features)
    states = np.concatenate([np.zeros((len(labels), 1), bool), labels], axis=1).astype(int)
    observed = np.zeros((2, 2))
    np.add.at(observed, (states[:, :-1][real], states[:, 1:][real]), 1)
    squares_w, squares_m = np.full(n_features, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(steps):
        chance, expected = marginals(features, real, weights, moves)
        slope_w = seen - np.bincount(features.ravel(), chance.ravel(), n_features) - penalty * weights
        slope_m = observed - expected - penalty * moves
        squares_w += slope_w ** 2
        squares_m += slope_m ** 2
        weights = weights + rate * slope_w / np.sqrt(squares_w) * 5
        moves = moves + rate * slope_m / np.sqrt(squares_m)
    return weights, moves


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word, by label and, for toxic ones, the word before it."""
    found = Counter()
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = words_of(text or "")
            found.update({word: (word, before, 1) for word, before in zip(words, [b"", *words])}.values()
                         if toxic else {(word, b"", 0) for word in words})
    word, before, toxic = zip(*found) if found else ((), (), ())
    yield pa.RecordBatch.from_pydict({"word": pa.array(word, pa.binary()), "before": pa.array(before, pa.binary()),
                                      "toxic": pa.array(toxic, pa.int32()),
                                      "n": pa.array(list(found.values()), pa.int64())})


def _lexicon(sample: DataFrame) -> dict[bytes, int]:
    """The words that mark toxic documents, most frequent first, as features from 1 on."""
    n_toxic = sample.where("toxic = 1").count()
    contexts = (sample.select("toxic", "text")
                .mapInArrow(_count_words, "word binary, before binary, toxic int, n bigint")
                .groupBy("word", "before", "toxic").agg(F.sum("n").alias("n")))
    words = contexts.groupBy("word").agg(F.sum("toxic").alias("contexts"),
                                         F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum("n").alias("all"))
    strong = (words.where((F.col("contexts") >= max(LEAST_CONTEXTS, LEAST_SHARE * n_toxic))
                          & (F.col("bad") >= LEAST_PURITY * F.col("all")))
              .orderBy(F.col("bad").desc(), "word").limit(LEXICON_WORDS))
    return {bytes(r.word): i for i, r in enumerate(strong.collect(), 1)}


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn the field from ``labels`` (``doc_id``, ``toxic``) and the texts in ``docs``.

    At most ``TRAINING_DOCUMENTS`` labelled documents are used, chosen by a hash of their
    id. They give at most ``LEXICON_WORDS`` words and ``TRAINING_WINDOWS`` windows, half of them
    with such words. Rows without an id or label are left out; a document with several labels is toxic
    if one of them says so. Without labels every text scores close to 0.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"))
    lexicon = _lexicon(sample)

    def labelled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"toxic": [], "features": []}
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = words_of(text or "")
                for i in range(0, len(words), WINDOW_WORDS):
                    rows["toxic"].append(toxic)
                    rows["features"].append([lexicon.get(word, 0) for word in words[i:i + WINDOW_WORDS]])
            yield pa.RecordBatch.from_pydict({"toxic": pa.array(rows["toxic"], pa.int32()),
                                              "features": pa.array(rows["features"], pa.list_(pa.int32()))})

    found = sample.mapInArrow(labelled_windows, "toxic int, features array<int>")
    marked = F.exists("features", lambda f: f > 0)
    taken = [found.where(part).orderBy(F.xxhash64("features"), "toxic").limit(TRAINING_WINDOWS // 2).collect()
             for part in (marked, ~marked)]
    rows = taken[0] + taken[1]
    features = np.zeros((len(rows), WINDOW_WORDS), np.int32)
    real = np.zeros(features.shape, bool)
    for i, row in enumerate(rows):
        features[i, :len(row.features)] = row.features
        real[i, :len(row.features)] = True
    toxic = np.array([row.toxic for row in rows], bool).reshape(-1, 1)
    return ToxicityModel(lexicon, *fit_chain(features, real, (features > 0) & toxic, len(lexicon) + 1))


def _spans(text: str, chances: np.ndarray) -> list[dict]:
    """Neighbouring words above the limit, as character offsets with their highest probability."""
    raw = text.encode()
    folded, spans, at, last = raw.translate(_FOLD), [], 0, -2
    chosen = np.flatnonzero(chances >= SPAN_PROBABILITY)
    wanted = dict(zip(chosen.tolist(), chances[chosen].tolist()))
    for i, word in enumerate(folded.split()):
        begin = folded.index(word, at)
        at = begin + len(word)
        if i in wanted:
            end = len(raw[:at].decode())
            if i == last + 1:
                spans[-1] |= {"end": end, "probability": max(spans[-1]["probability"], wanted[i])}
            else:
                spans.append({"begin": len(raw[:begin].decode()), "end": end, "probability": wanted[i]})
            last = i
    return spans


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Return the ``keep`` columns with ``score`` and the offending ``spans`` of each whole text.

    The score is the chance that at least one passage is toxic: passages count by their
    likeliest word. A text without words, or NULL, scores 0 and has no spans.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = broadcast.value

        def score(texts: list[str]) -> list[list]:
            scores, spans = [0.0] * len(texts), [[] for _ in texts]
            chains = [np.array([known.lexicon.get(w, 0) for w in words_of(text)], np.int32) for text in texts]
            done = 0
            while done < len(texts):  # some thousand windows at a time
                size, end = 0, done
                while end < len(texts) and (end == done or size < 1 << 19):
                    size += len(chains[end])
                    end += 1
                for i, chances in enumerate(chain_marginals(chains[done:end], known.weights, known.moves), done):
                    if chances.size:
                        scores[i] = float(chances.max())
                        if scores[i] >= SPAN_PROBABILITY:
                            spans[i] = _spans(texts[i], chances)
                            scores[i] = 1.0 - float(np.prod([1.0 - s["probability"] for s in spans[i]]))
                done = end
            return [scores, spans]

        return score

    added = "score double, spans array<struct<begin: bigint, end: bigint, probability: double>>"
    return map_texts(docs, text_col, keep, added, start)


def held_out(doc_id: str) -> Column:
    """Documents whose labels are kept for measuring the result."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, base_path: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet")
    labels = spark.read.parquet(f"{base_path}/labels.parquet").where(~held_out("doc_id"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels), ["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "spans")
