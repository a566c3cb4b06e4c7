"""Score texts with a class-based bigram model whose word classes are learnt by exchange.

Each word belongs to a class. The probability of a word is that of its class after the
class before it, times the word's share of its class. The most frequent words start from
classes by frequency, all others from one class for each closing mark. First the frequent
words move to the class that makes the training text likeliest, given the classes of all
other words, until few moves are left. Then every other word moves by the same gain, from
the classes counted before and after it. Counts come from all training texts.

The most frequent words are looked up in the tasks that read the texts. Counts and classes
of all other words come from a join, so the vocabulary may be of any size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.llm.counters import chunks_of, sum_tables
from vitrine.session import materialize

LOOKED_UP_WORDS = 1 << 19
CLUSTERED_WORDS = 2_000
CLASSES = 48
ROUNDS = 12
# First classes of the words behind those, by their last character.
MARKS = [b".", b","]
OTHER_CLASSES = len(MARKS) + 1
# Places count from the end for words that are not looked up (-1 less their mark) and the end of a text.
END = -1 - OTHER_CLASSES
N_CLASSES = CLASSES + OTHER_CLASSES + 1
SMOOTHING = 0.5
FLUSH_WORDS = 1 << 20


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _mark(word: bytes) -> int:
    return MARKS.index(word[-1:]) if word[-1:] in MARKS else len(MARKS)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()),
                                           "n": pa.array(list(counts.values()), pa.int64())})

    counts = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(words_of(text.as_py()))
            if len(counts) > FLUSH_WORDS:
                yield rows(counts)
                counts = Counter()
    yield rows(counts)


def exchange_weights(joint: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """What each class before a word (first half), and after it, adds to the gain of each class for the word."""
    follow = np.log(joint / joint.sum(1, keepdims=True))
    return np.concatenate([follow - np.log(np.maximum(inside, 1.0)), follow.T])


def exchange_classes(pairs: np.ndarray, movable: int, classes: int, rounds: int = ROUNDS) -> np.ndarray:
    """Assign the first ``movable`` units to classes; every unit behind them keeps its own class.

    ``pairs[a, b]`` counts unit ``b`` after unit ``a``. In each round every second unit may
    move, so that two units don't swap places for ever.
    """
    units = len(pairs)
    label = np.concatenate([np.arange(movable) % classes, classes + np.arange(units - movable)])
    total = classes + units - movable
    for step in range(rounds):
        member = np.eye(total, dtype=np.float32)[label]
        after, before = pairs @ member, pairs.T @ member
        weights = exchange_weights(member.T @ after + 0.01, member.T @ pairs.sum(0))
        gain = np.concatenate([before[:movable], after[:movable]], axis=1) @ weights[:, :classes]
        best = gain.argmax(1)
        moves = (best != label[:movable]) & (np.arange(movable) % 2 == step % 2)
        label[:movable] = np.where(moves, best, label[:movable])
    return label


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Many texts at a time as one chain of places that starts with an end, and their words without a place."""
    chains, rare, size = [np.array([END], np.int32)], [], 0
    for batch in batches:
        for places, words in zip(batch.column(0), batch.column(1)):
            chains.append(np.frombuffer(places.as_buffer(), np.int32))
            rare += words.as_py()
            size += len(chains[-1])
            if size >= FLUSH_WORDS:
                yield np.concatenate(chains), rare
                chains, rare, size = chains[:1], [], 0
    if size:
        yield np.concatenate(chains), rare


def _joined(places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a batch as one chain of places that starts with an end, and their lengths."""
    texts = [np.frombuffer(text.as_buffer(), np.int32) for text in places]
    return np.concatenate([np.array([END], np.int32), *texts]), np.array([len(text) for text in texts], np.int64)


def count_pairs(texts: DataFrame, group: np.ndarray, groups: int) -> np.ndarray:
    """Count each group of places after each other one; places of group -1 are left out."""
    shared = texts.sparkSession.sparkContext.broadcast(group)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(groups * groups, np.uint32)
        for chain, _ in _chains(batches):
            own = shared.value[chain]
            both = (own[:-1] >= 0) & (own[1:] >= 0)
            table += np.bincount((own[:-1] * groups + own[1:])[both], minlength=table.size).astype(np.uint32)
        chunk, found = zip(*chunks_of(table)) if table.any() else ((), ())
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(chunk, pa.int32()), "counts": pa.array(found, pa.binary())})

    return sum_tables(texts.mapInArrow(count, "chunk int, counts binary"), groups * groups).reshape(groups, groups)


def classes_by_context(texts: DataFrame, start: np.ndarray, clustered: int, weights: np.ndarray) -> DataFrame:
    """Return ``place, word, first, class, n`` of every word behind the first ``clustered``.

    ``start`` has the ``first`` class of each place, ``class`` is the likeliest one. ``word`` is
    NULL for words that are looked up.
    """
    shared = texts.sparkSession.sparkContext.broadcast((start, weights[:, :-1]))
    width = len(weights)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chain, rare in _chains(batches):
            own = shared.value[0][chain]
            at = np.flatnonzero(chain >= clustered)
            place = chain[at].astype(np.int64) * width
            keys, n = np.unique(np.concatenate([place + own[at - 1], place + width // 2 + own[at + 1]]),
                                return_counts=True)
            first = np.flatnonzero(np.diff(keys // width, prepend=-1))
            places, found = keys[first] // width, [n * width + keys % width]
            at = np.flatnonzero((chain < 0) & (chain != END))
            found.append(width + np.stack([own[at - 1], width // 2 + own[at + 1]], axis=1).ravel())
            offsets = np.concatenate([first, len(keys) + 2 * np.arange(len(at) + 1)])
            yield pa.RecordBatch.from_pydict({
                "place": pa.array(np.concatenate([places, chain[at]]), pa.int32()),
                "word": pa.array([None] * len(places) + rare, pa.binary()),
                "found": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found), pa.int64()))})

    def likeliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = batch.num_rows, batch.column(2)
            n, context = np.divmod(found.flatten().to_numpy(), width)
            row = np.repeat(np.arange(rows), found.value_lengths().to_numpy())
            table = np.bincount(row * width + context, n, rows * width).reshape(rows, width)
            yield pa.RecordBatch.from_pydict({
                "place": batch.column(0), "word": batch.column(1),
                "first": pa.array(shared.value[0][batch.column(0).to_numpy()], pa.int32()),
                "class": pa.array((table @ shared.value[1]).argmax(1), pa.int32()),
                "n": pa.array(table[:, :width // 2].sum(1).astype(np.int64))})

    counted = (texts.mapInArrow(contexts, "place int, word binary, found array<bigint>").groupBy("place", "word")
               .agg(F.flatten(F.collect_list("found")).alias("found")))
    return materialize(counted.mapInArrow(likeliest, "place int, word binary, first int, class int, n bigint"))


def _rare_words(read: DataFrame, moved: DataFrame, own_class: np.ndarray, unseen: np.ndarray) -> DataFrame:
    """Every word that is not looked up, with its class and count and the classes before and after it.

    ``after`` is NULL where such a word follows, which has this one before it. ``unseen`` has
    the class of a word that is not in ``moved``, for the places from the last mark's to -1.
    """
    shared = read.sparkSession.sparkContext.broadcast((own_class, unseen))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, unknown = shared.value
        for batch in batches:
            chain, lengths = _joined(batch.column(2))
            at = np.flatnonzero((chain < 0) & (chain != END))
            row = np.repeat(np.arange(batch.num_rows), lengths)[at - 1]
            before, after = classes[chain[at - 1]], classes[chain[at + 1]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(at),
                 batch.column(3).flatten(), pa.array(unknown[chain[at]], pa.int32()),
                 pa.array(before, pa.int32(), mask=before < 0), pa.array(after, pa.int32(), mask=after < 0)],
                names=["_row", "_training", "_at", "word", "_unseen", "_before", "after"])

    found = read.select("_row", "_training", "_places", "_rare").mapInArrow(
        neighbours, "_row bigint, _training boolean, _at bigint, word binary, _unseen int, _before int, after int")
    classed = found.join(moved.where("word IS NOT NULL").select("word", "class", "n"), "word", "left").select(
        "_row", "_training", "_at", "_before", "after", F.coalesce("class", "_unseen").alias("class"),
        F.coalesce("n", F.lit(0)).alias("n"))
    in_text = Window.partitionBy("_row").orderBy("_at")
    return materialize(classed.withColumn("before", F.coalesce("_before", F.lag("class").over(in_text)))
                       .drop("_at", "_before"))


def score_texts(docs: DataFrame, training: Column, keep: list[str], text_col: str = "text") -> DataFrame:
    """Return the ``keep`` columns with token counts and log10 probabilities of each whole text.

    Rows for which ``training`` is true teach the model. Tokens are the words, ASCII letters
    in lower case, and an end. ``base_score`` is that of single words with add-one smoothing,
    ``score`` that of the class model; ``n_known`` tokens occur in the training texts. A
    NULL or empty text is one end. Without training texts every token is equally unknown.
    """
    spark = docs.sparkSession
    source = docs.select(*keep, training.alias("_training"), F.col(text_col).alias("_text"))
    vocabulary = materialize(source.where("_training").select("_text").mapInArrow(_word_counts, "word binary, n bigint")
                             .groupBy("word").agg(F.sum("n").alias("n")))
    frequent = vocabulary.orderBy(F.desc("n"), "word").limit(LOOKED_UP_WORDS).toArrow()
    known = dict(zip(frequent["word"].to_pylist(), range(frequent.num_rows)))
    counts = frequent["n"].to_numpy().astype(np.float64)
    lookup = spark.sparkContext.broadcast(known)
    read_schema = StructType(source.drop("_text").schema.fields + StructType.fromDDL(
        "_row bigint, _places binary, _rare array<binary>").fields)

    def read_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, row = lookup.value, TaskContext.get().partitionId() << 36
        for batch in batches:
            chains, rare = [], []
            for text in batch.column(batch.num_columns - 1):
                words = words_of(text.as_py())
                chain = np.fromiter((table.get(word, -1) for word in words), np.int32, len(words))
                missing = np.flatnonzero(chain < 0).tolist()
                rare.append([words[i] for i in missing])
                chain[missing] = [-1 - _mark(word) for word in rare[-1]]
                chains.append(chain.tobytes() + np.int32(END).tobytes())
            rows = pa.array(range(row, row + batch.num_rows), pa.int64())
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], rows, pa.array(chains, pa.binary()),
                                              pa.array(rare, pa.list_(pa.binary()))], names=read_schema.fieldNames())

    read = materialize(source.mapInArrow(read_places, read_schema))
    learnt = read.where("_training").select("_places", "_rare")
    ends = learnt.count()
    seen = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    train_tokens, train_words = ends + seen.n, 1 + seen.words

    # Frequent words are units of their own, others those of their closing marks; the last places are END to -1.
    clustered = min(CLUSTERED_WORDS, len(known))
    unit = np.array([i if i < clustered else clustered + _mark(word) for word, i in known.items()]
                    + [clustered + i for i in range(OTHER_CLASSES, -1, -1)], np.int64)
    pairs = count_pairs(learnt, unit, clustered + OTHER_CLASSES + 1).astype(np.float32)
    label = exchange_classes(pairs, clustered, CLASSES)
    member = np.eye(N_CLASSES, dtype=np.float32)[label]
    weights = exchange_weights(member.T @ pairs @ member + 0.01, member.T @ pairs.sum(0))
    moved = classes_by_context(learnt, label[unit], clustered, weights)
    own_class = label[unit]
    looked_up = moved.where("word IS NULL").select("place", "class").toArrow()
    own_class[looked_up["place"].to_numpy()] = looked_up["class"].to_numpy()
    # Words never seen are classed like most words that were seen once and have the same mark.
    once = moved.where("n = 1").groupBy("first", "class").count().orderBy("count", F.desc("class")).collect()
    unseen = np.arange(N_CLASSES)
    for r in once:
        unseen[r["first"]] = r["class"]
    first_class, own_class[-OTHER_CLASSES:] = label[unit][-OTHER_CLASSES:], -1

    rare = _rare_words(read, moved, own_class, unseen[first_class])
    joint = count_pairs(learnt, own_class, N_CLASSES) + np.full((N_CLASSES, N_CLASSES), SMOOTHING)
    taught = rare.where("_training")
    for one, other in (("before", "class"), ("class", "after")):
        for r in taught.where(F.col(one).isNotNull() & F.col(other).isNotNull()).groupBy(one, other).count().collect():
            joint[r[one], r[other]] += r["count"]
    follow = np.log10(joint / joint.sum(1, keepdims=True))
    # Shares of a class with add-one smoothing, and one place in each class for words never seen.
    inside = 1 + np.bincount(own_class[:len(counts)], counts + 1, N_CLASSES)
    for r in moved.where("word IS NOT NULL").groupBy("class").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        inside[r["class"]] += r.n
    base = np.concatenate([np.log10(counts + 1), [np.log10(ends + 1)], np.zeros(OTHER_CLASSES)])
    emit = np.concatenate([base[:len(counts)] - np.log10(inside[own_class[:len(counts)]]), np.zeros(1 + OTHER_CLASSES)])
    base -= np.log10(train_tokens + train_words + 1)
    model = spark.sparkContext.broadcast((own_class, follow, emit, base, np.log10(inside)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, follows, emits, bases, _ = model.value
        for batch in batches:
            chain, lengths = _joined(batch.column(batch.num_columns - 1))
            own, place = classes[chain], chain[1:]
            steps = np.where((own[:-1] >= 0) & (own[1:] >= 0), follows[own[:-1], own[1:]], 0.0)
            starts = np.cumsum(lengths) - lengths
            sums = [np.add.reduceat(values, starts) if len(starts) else values for values in (
                ((place >= 0) | (place == END) & (ends > 0)).astype(np.int64), bases[place], steps + emits[place])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(lengths), *map(pa.array, sums)],
                                             names=scored_schema.fieldNames())

    def score_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, follows, _, _, sizes = model.value
        for batch in batches:
            before, own, after = (batch.column(i).to_numpy() for i in (1, 2, 3))
            n = np.log10(batch.column(4).to_numpy() + 1)
            steps = follows[before, own] + np.where(after >= 0, follows[own, after], 0.0)
            yield pa.RecordBatch.from_pydict({"_row": batch.column(0), "_more_base": pa.array(n),
                                              "_more": pa.array(steps + n - sizes[own]), "_seen": pa.array(n > 0)})

    kept = read.select(*keep, "_row", "_places")
    scored_schema = StructType(kept.drop("_places").schema.fields + StructType.fromDDL(
        "n_tokens bigint, _known bigint, _base double, _score double").fields)
    more = (rare.select("_row", "before", "class", F.coalesce("after", F.lit(-1)), "n")
            .mapInArrow(score_rare, "_row bigint, _more_base double, _more double, _seen boolean").groupBy("_row")
            .agg(F.sum("_more_base").alias("_more_base"), F.sum("_more").alias("_more"),
                 F.count_if("_seen").alias("_found")))
    plus = lambda own, other: F.col(own) + F.coalesce(other, F.lit(0))
    return kept.mapInArrow(score, scored_schema).join(more, "_row", "left").select(
        *keep, "n_tokens", plus("_known", "_found").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"), plus("_base", "_more_base").alias("base_score"),
        plus("_score", "_more").alias("score"))


def document_scores(spark: SparkSession, base_path: str) -> DataFrame:
    """Language-model scores of every document; one in seven is held out from training."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out), ~held_out, ["doc_id", "held_out"])
