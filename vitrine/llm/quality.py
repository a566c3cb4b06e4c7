"""Quality rules: how far a document's histograms lie from those of its language.

Plain counts come first (length, symbols, repeated lines and repeated three-word windows).
A document that passes them is compared with the languages of the corpus by two
histograms: the classes of its characters and the most common words of each language,
which are counted in the corpus itself. The Jensen-Shannon distance to the closest language
decides. A histogram counts only when the document is long enough to fill it. Everything is
a column expression; texts never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# A language is known by its ten most common words. Each is at least this share of its text, so only a
# few hundred words of a language come into question, and none is longer than this.
COMMON_WORDS, LEAST_WORD_SHARE, LONGEST_COMMON_WORD = 10, 0.002, 12
# Less text doesn't show which words are common.
LEAST_LANGUAGE_WORDS = 2000
# Character classes within words; all other characters form the last class.
CHARACTER_CLASSES = [r"\p{Lu}", "[0-9]", r"\p{Punct}"]

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Guards: the histograms of a shorter document say too little to judge it.
LEAST_JUDGED_CHARACTERS, LEAST_JUDGED_WORDS = 200, 50
# The mean of both distances beyond which a document is not running text.
MOST_DISTANCE = 0.17

# A window's place takes the lower bits of a number, its hash the upper ones.
_PLACE_BITS = 26


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column, ordered: Column) -> Column:
    """Words that lie in a three-word window found twice or more.

    ``ordered`` holds the windows sorted by hash, so equal ones are neighbours. Neighbours
    are compared word by word.
    """
    place = lambda window: window.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int")

    def same(window: Column, other: Column) -> Column:
        alike = F.shiftright(window, _PLACE_BITS) == F.shiftright(other, _PLACE_BITS)
        equal = [F.get(words, place(window) + i) == F.get(words, place(other) + i) for i in range(3)]
        return F.coalesce(alike & equal[0] & equal[1] & equal[2], F.lit(False))

    repeated = F.filter(ordered, lambda w, i: same(w, F.get(ordered, i - 1)) | same(w, F.get(ordered, i + 1)))
    places = F.array_sort(F.transform(repeated, place))
    covered = lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
        F.lit(0), lambda total, x: total + x)
    return _let(places, covered)


def common_words(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, list[str]]:
    """The most common words of each language with enough text, counted over all of ``docs``."""
    words = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.explode(F.split(text_col, WHITE_SPACE + "+")).alias("word"))
    # Longer words and mere signs only add to their language's total.
    word = F.when((F.char_length("word") <= LONGEST_COMMON_WORD) & F.col("word").rlike(r"\p{L}"), F.col("word"))
    counts = materialize(words.where("word <> ''").groupBy("lang", word.alias("word")).agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).where(F.col("total") >= LEAST_LANGUAGE_WORDS)
    found = (counts.where("word is not null").join(totals, "lang")
             .where(F.col("n") >= LEAST_WORD_SHARE * F.col("total")).orderBy("lang", F.desc("n"), "word").collect())
    return {lang: [r.word for r in found if r.lang == lang][:COMMON_WORDS] for lang in {r.lang for r in found}}


def text_measures(docs: DataFrame, keep: list[str], common: list[str], text_col: str = "text") -> DataFrame:
    """Counts and histograms of each whole text; a NULL or empty text has only zeros."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(*keep, text.alias("_text"),
                        F.filter(F.split(text, WHITE_SPACE + "+"), lambda w: w != "").alias("_words"))
    word = F.col("_words")
    window = lambda w, i: F.shiftleft(F.xxhash64(w, F.get(word, i + 1), F.get(word, i + 2)), _PLACE_BITS) \
        .bitwiseOR(i.cast("bigint"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = split.select(
        *keep, "_words", F.size("_words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        lines.alias("_lines"),
        F.array(*(F.regexp_count("_text", F.lit(c)) for c in CHARACTER_CLASSES)).alias("_classes"),
        F.filter("_words", lambda w: w.isin(common)).alias("_common"),
        F.sort_array(F.transform(F.slice(word, F.lit(1), F.greatest(F.size(word) - 2, F.lit(0))), window))
        .alias("_windows"))
    others = F.col("word_chars") - F.aggregate("_classes", F.lit(0), lambda a, x: a + x)
    return measured.select(
        *keep, "n_words", "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(F.col("_words"), F.col("_windows")).cast("bigint").alias("n_repeat_words"),
        F.concat(F.transform("_classes", lambda x: x.cast("double")),
                 F.array(F.greatest(others, F.lit(0)).cast("double"))).alias("characters"),
        F.array(*((F.size("_common") - F.size(F.array_remove("_common", w))).cast("double") for w in common),
                (F.col("n_words") - F.size("_common")).cast("double")).alias("words"))


def distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms, each scaled to a sum of 1; 1 for an empty one."""
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda a, x: a + x)

    def divergence(scaled: Column) -> Column:
        part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
        each = F.zip_with(scaled["p"], scaled["q"], lambda x, y: part(x, y) + part(y, x))
        return F.sqrt(F.greatest(total(each) / 2, F.lit(0.0)))

    def scale(sums: Column) -> Column:
        return F.struct(F.transform(left, lambda x: x / sums["p"]).alias("p"),
                        F.transform(right, lambda x: x / sums["q"]).alias("q"))

    return _let(F.struct(total(left).alias("p"), total(right).alias("q")),
                lambda sums: F.when((sums["p"] > 0) & (sums["q"] > 0), _let(scale(sums), divergence)).otherwise(1.0))


def judge_quality(docs: DataFrame, keep: list[str], lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Return the ``keep`` columns with the counts, ``base_failed``, the ``distance`` and ``kept``.

    The languages' histograms are the sums over all documents of each language that pass the
    plain rules. A document is compared with every language and judged by the closest, so a
    missing or wrong language doesn't matter. One whose language has too little text to know
    its words is judged by its characters alone. Without any reference, only the plain rules
    decide. Each input row gives one row.
    """
    clash = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "words",
             "base_failed", "distance", "kept"}
    keep = [c for c in keep if c.lower() not in clash]
    source = docs.withColumn("_lang", F.col(lang_col))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words")
                                                 > MOST_REPEATED_PERCENT * F.col("n_words"))
    languages = common_words(source, "_lang", text_col)
    common = sorted({word for words in languages.values() for word in words})
    table = materialize(text_measures(source, [*keep, "_lang"], common, text_col).withColumn("base_failed", failed))
    sums = [F.sum(F.get(column, F.lit(i))).alias(f"{column}{i}")
            for column, n in (("characters", len(CHARACTER_CLASSES) + 1), ("words", len(common) + 1))
            for i in range(n)]
    references = (table.where(~F.col("base_failed") & F.col("_lang").isin(list(languages)))
                  .groupBy("_lang").agg(*sums).orderBy("_lang").collect())

    def closest(*names: str) -> Column:
        def mean(reference) -> Column:
            histogram = lambda name: F.array(*(F.lit(float(v)) for k, v in reference.asDict().items()
                                               if k.startswith(name)))
            return reduce(Column.__add__, (distance(F.col(n), histogram(n)) for n in names)) / len(names)
        return F.array_min(F.array(*map(mean, references)))

    known = F.col("_lang").isNull() | F.col("_lang").isin([r["_lang"] for r in references])
    out = table.withColumn("distance", F.when(known, closest("characters", "words")).otherwise(closest("characters"))
                           if references else F.lit(0.0))
    judged = (F.col("word_chars") >= LEAST_JUDGED_CHARACTERS) & (F.col("n_words") >= LEAST_JUDGED_WORDS)
    far = judged & (F.col("distance") > MOST_DISTANCE)
    return out.withColumn("kept", ~F.col("base_failed") & ~far).drop("_lang", "characters", "words")


def document_quality(spark: SparkSession, base_path: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{base_path}/documents.parquet"), ["doc_id"])
