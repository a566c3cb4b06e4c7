"""Find secrets in texts: known key formats, and values whose guess cost gives them away.

Plain patterns find assigned secrets, access keys and long hexadecimal strings. They miss
passwords with other characters and in other wordings, such as ``pwd is x7!Kq...``. Those
values are found by what stands before them and judged by how many guesses they take. The
cheapest way to build a value from common words, dates, repeats, keyboard walks and single
characters is found by dynamic programming; ordinary words cost little, random strings much.

The common words are those of the corpus itself, counted over all texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.batches import map_texts
from vitrine.session import materialize

# Kinds of spans, in their order at equal starts. ``assign`` and ``guess`` cover what names the
# secret as well.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "guess"]
LEAST_ASSIGNED = 6

# Where credentials stand: a name and a sign or "is", an authorization header, or an address.
CONTEXT = re.compile(
    r"""(?:(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|api[_\x20-]?key|access[_\x20-]?key|private[_\x20-]?key)
          ["']?\x20*(?:[:=]>?|\x20is\x20)\x20*
        |(?:bearer|basic)\x20+)
        (?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'<>]*[^\s"'<>.,;:)]))
        |://[^\s/:@]+:([^\s/@]+)@""", re.A | re.I | re.X)

# A common word makes up at least this share of all words, so there are 100,000 at most.
COMMON_SHARE = 1e-5
WORD_LENGTHS = (3, 20)
# A value that takes fewer guesses than 2 to this power is a word or placeholder, not a secret.
SECRET_BITS = 40.0

# Keys beside each other: rows of a keyboard, the digits and the alphabet.
KEY_ROWS = ["qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz"]
_STEPS = {pair for row in KEY_ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
_DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                   r"|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
_REPEAT = re.compile(r"(.{1,8}?)\1{2,}", re.S)
DATE_BITS, YEAR_BITS, WALK_BITS = log2(365 * 200), log2(200), log2(47)


# Sizes of the character classes that brute force has to try.
CLASSES = [(re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26), (re.compile("[0-9]"), 10),
           (re.compile("[!-/:-@[-`{-~ ]"), 33), (re.compile("[^ -~]"), 60)]


def guess_bits(value: str, ranks: dict[str, int]) -> float:
    """Binary logarithm of the guesses for ``value`` along its cheapest segmentation.

    ``ranks`` maps lower-case words to their rank, from 1. Time grows with the length of the
    value, as every kind of segment but a walk or repeat has a bounded length and those two are
    taken whole.
    """
    n, lower = len(value), value.lower()
    if len(lower) != n:  # a few letters grow when their case changes
        lower = value
    each = log2(sum(size for kind, size in CLASSES if kind.search(value)) or 1)
    ending: dict[int, list[tuple[int, float]]] = defaultdict(list)
    for found in _DATE.finditer(value):
        ending[found.end()].append((found.start(), YEAR_BITS if len(found[0]) == 4 else DATE_BITS))
    for found in _REPEAT.finditer(value):
        block = len(found[1])
        ending[found.end()].append((found.start(), each * block + log2(len(found[0]) / block)))
    start = 0
    for end in range(1, n + 1):
        if end == n or (lower[end - 1], lower[end]) not in _STEPS:
            if end - start >= 3:
                ending[end].append((start, WALK_BITS + log2(end - start)))
            start = end
    best = [0.0]
    for end in range(1, n + 1):
        cost = best[-1] + each
        for begin, bits in ending.get(end, ()):
            cost = min(cost, best[begin] + bits + 1)
        for length in range(WORD_LENGTHS[0], min(WORD_LENGTHS[1], end) + 1):
            rank = ranks.get(lower[end - length:end])
            if rank:
                shifted = value[end - length:end] != lower[end - length:end]
                cost = min(cost, best[end - length] + log2(rank) + 1 + shifted)
        best.append(cost)
    return best[n]


def find_secrets(text: str, ranks: dict[str, int]) -> list[tuple[int, int, str, float | None]]:
    """``begin, end, kind, bits`` of every secret, by begin and kind; ``bits`` only for ``guess``.

    The first three kinds come from patterns. A value in a credential context is added when it
    takes many guesses and none of the others covers it.
    """
    spans = [(m.start(), m.end(), 0, None) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
    spans += [(m.start(), m.end(), 1, None) for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), 2, None) for m in HEX.finditer(text)]
    spans.sort()
    added, known, reach = [], 0, 0
    for found in CONTEXT.finditer(text):
        begin, end = found.span(found.lastindex)
        # Contexts ascend, so the reach of all spans that begin before this value only grows.
        while known < len(spans) and spans[known][0] <= begin:
            reach, known = max(reach, spans[known][1]), known + 1
        if end > reach and (bits := guess_bits(text[begin:end], ranks)) >= SECRET_BITS:
            added.append((found.start(), end, 3, bits))
    return [(begin, end, KINDS[kind], bits) for begin, end, kind, bits in sorted(
        spans + added, key=lambda s: (s[0], s[2]))]


def common_words(docs: DataFrame, text_col: str = "text", share: float = COMMON_SHARE) -> dict[str, int]:
    """The words that make up ``share`` or more of all words of the texts, with their ranks."""
    least, most = WORD_LENGTHS
    words = docs.select(F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("word"))
    words = words.where(F.length("word").between(least, most))
    counts = materialize(words.groupBy("word").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = counts.where(F.col("count") >= share * total).collect()
    return {row.word: rank for rank, row in enumerate(sorted(common, key=lambda r: (-r["count"], r.word)), start=1)}


def scan_secrets(docs: DataFrame, ranks: dict[str, int], keep: list[str], text_col: str = "text") -> DataFrame:
    """Return the ``keep`` columns and ``spans``, the secrets of each whole text.

    A span has ``begin`` and ``end`` (code points, end exclusive), ``kind`` and ``bits``. A NULL
    or empty text has none. Every input row gives one row; a kept column called ``spans`` is
    replaced.
    """
    fields = ("begin", "end", "kind", "bits")

    def start():
        return lambda texts: [[[dict(zip(fields, span)) for span in find_secrets(text, ranks)] for text in texts]]

    return map_texts(docs, text_col, keep, "spans array<struct<begin:int,end:int,kind:string,bits:double>>", start)


def span_list(spans: Column) -> Column:
    """The spans as text: kind, begin and end joined by colons, spans by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_path: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of those spans, and all spans."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet")
    found = scan_secrets(docs, common_words(docs), ["doc_id"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    plain = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(span_list(plain), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
