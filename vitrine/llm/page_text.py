"""Main text of web pages, without the parts that a site repeats on its pages.

A page is read into blocks of text. The elements around them are known by a hash of their
subtree: tags, classes and text. The hashes are counted per host, once for each different
text around them, so copies of a page count as one. A subtree that recurs around many texts
of a host belongs to the site's template and goes with all its blocks. Elements whose tag or
class names a menu, an advert and the like go at once, as do those outside the article of a
page that marks one; paragraphs of the article itself are never hashed, so text that several
articles share stays. The time to read a page grows with its length, however broken it is.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.batches import map_texts
from vitrine.llm.url_rules import host_of
from vitrine.session import materialize

# A template subtree is on this many different pages of its host, and on this share of them.
LEAST_PAGES, LEAST_SHARE = 5, 0.1

RAW_TEXT = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
NO_CONTENT = {"head", "nav", "footer", "aside", "button", "select", "menu", "dialog"} | RAW_TEXT
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr"}
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "th", "tr", "blockquote", "pre", "dd", "dt"}
FRAMES = {"html", "body", "article", "main"}
NEVER_TEMPLATE = INLINE | TEXT_BLOCKS | FRAMES
HEADINGS_AND_PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
_SIDE_WORDS = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav\w*|newsletter|notice|"
               r"popup|promo\w*|related|share|sidebar|social|sponsor\w*|widget)")
# A class, id or role that is such a word, or starts with it, names a part other than the article.
SIDE_PARTS = re.compile(rf"(?i)(?:^|\s){_SIDE_WORDS}(?:$|[\s_-])")
# Within the article, words like "share-price" are about its subject; only names of boxes count there.
SIDE_BOXES = re.compile(rf"(?i)(?:^|\s){_SIDE_WORDS}(?:[_-]+(?:area|articles?|bar|block|box|buttons?|container|form|"
                        r"icons?|inner|items?|links?|list|posts?|section|slot|stories|unit|widget|wrap(?:per)?|\d+))*(?:$|\s)")

# A tag that is never closed runs to the next ">", or to the end of the page.
_TOKENS = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)[^>]*>?", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


# Hashes of sequences are polynomials in this base, modulo a prime.
_BASE, _PRIME = 0x1B873593CC9E2D51, (1 << 61) - 1


class Element(NamedTuple):
    tag: str
    start: int  # first of its parts
    first_block: int
    dropped: bool
    closed: bool  # dropped for sure, with any article in it
    article: int  # 2 in the page's article, 1 in an article below an element that is named like a side part


def blocks_of(page: str) -> tuple[list[str], list[dict], int]:
    """Text blocks in page order, the subtrees that could be a template, and a hash of the whole text.

    Each subtree has the places of its first block and of the one behind its last, and a hash of the
    text outside it.
    """
    hashes = [0]  # of the page up to each of its parts: tags with their names, and texts
    blocks: list[str] = []
    inside: list[int] = []  # whether a block lies in an article, as in Element
    subtrees: list[tuple[int, int, int]] = []  # hash, first block and the block behind the last
    text: list[str] = []
    stack: list[Element] = [Element("", 0, 0, False, False, 0)]
    open_tags: Counter[str] = Counter()

    def add_part(part: str) -> None:
        hashes.append((hashes[-1] * _BASE + xxhash.xxh64_intdigest(part)) % _PRIME)

    def end_block() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            blocks.append(words)
            inside.append(stack[-1].article)

    def close() -> None:
        element = stack.pop()
        open_tags[element.tag] -= 1
        if not element.dropped and element.tag not in NEVER_TEMPLATE:
            key = (hashes[-1] - hashes[element.start] * pow(_BASE, len(hashes) - 1 - element.start, _PRIME)) % _PRIME
            subtrees.append((key, element.first_block, len(blocks)))

    at = 0
    while at < len(page):
        found = _TOKENS.search(page, at)
        piece = page[at:found.start() if found else len(page)]
        if piece and not stack[-1].dropped:
            text.append(piece)
            add_part(piece)
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.group(1), (found.group(2) or "").lower(), found.group(3)
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            text.append(" ")
        if closing:
            if open_tags[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if tag in VOID:
            continue
        if tag in TEXT_BLOCKS and stack[-1].tag == tag:  # such elements don't nest
            close()
        names = " ".join(name.strip("\"'") for name in _NAMES.findall(attributes)) if attributes else ""
        above = stack[-1]
        starts = tag in ("article", "main") and not above.article
        closed = above.closed or tag in NO_CONTENT or tag == "header" and not above.article
        article = above.article or starts and (1 if above.dropped and tag == "article" else 2)
        # A form or a side part's name may belong to a frame around the whole page, its article included.
        side = names and tag not in FRAMES and (
            tag not in HEADINGS_AND_PARAGRAPHS and SIDE_BOXES.search(names) if above.article else SIDE_PARTS.search(names))
        dropped = closed or not starts and (above.dropped or tag == "form" or bool(side))
        stack.append(Element(tag, len(hashes) - 1, len(blocks), dropped, closed, article))
        open_tags[tag] += 1
        add_part(f"<{tag} {names}>")
        if tag in RAW_TEXT:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            close()
    end_block()
    while len(stack) > 1:
        close()
    # Comments and teasers can be articles too; without a certain one, the longer text is the page's.
    length = [sum(len(block) for block, kind in zip(blocks, inside) if kind == k) for k in range(3)]
    main = 2 if length[2] else int(length[1] > length[0])
    # Hashes of blocks add up, so the text outside a subtree is the whole less its own.
    sums, places = [0], [0]
    for block, kind in zip(blocks, inside):
        sums.append(sums[-1] + (xxhash.xxh64_intdigest(block) if kind == main else 0))
        places.append(places[-1] + (kind == main))
    signed = lambda total: total % (1 << 64) - (1 << 63)
    return ([block for block, kind in zip(blocks, inside) if kind == main],
            [{"key": key, "around": signed(sums[-1] - sums[end] + sums[first]), "first": places[first], "end": places[end]}
             for key, first, end in subtrees if places[end] > places[first]], signed(sums[-1]))


def extract_text(pages: DataFrame, keep: list[str], url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return the ``keep`` columns with the main ``text`` of each page and its length ``n_chars``.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by an empty line. A page without text, or NULL, has an empty text.
    Pages without a host are counted as one site. Each input row gives one row.
    """
    source = pages.withColumn("_host", host_of(F.col(url_col)))
    kept = [c for c in keep if c.lower() not in ("text", "n_chars")]
    read = materialize(map_texts(source, html_col, [*kept, "_host"],
                                 "_blocks array<string>, _subtrees array<struct<key: bigint, around: bigint, first: int, "
                                 "end: int>>, _whole bigint",
                                 lambda: lambda texts: list(zip(*map(blocks_of, texts))) or [[]] * 3))
    subtrees = (read.select("_host", F.explode("_subtrees").alias("_s"))
                .select("_host", F.col("_s.key").alias("_subtree"), F.col("_s.around").alias("_around")).distinct())
    hosts = read.select("_host", "_whole").distinct().groupBy("_host").agg(F.count(F.lit(1)).alias("_pages"))
    template = (subtrees.groupBy("_host", "_subtree").agg(F.count(F.lit(1)).alias("_found"))
                .where(F.col("_found") >= LEAST_PAGES).join(hosts, "_host")
                .where(F.col("_found") >= LEAST_SHARE * F.col("_pages")).select("_host", "_subtree"))
    # Each is on a share of the pages, so a host has few. Written first, the table has a known size, and
    # the texts are not shuffled to join it while it is small.
    removed = materialize(template.groupBy("_host").agg(F.collect_list("_subtree").alias("_removed")))
    gone = F.filter("_subtrees", lambda s: F.array_contains("_removed", s["key"]))
    own = F.filter("_blocks", lambda _, i: ~F.exists("_gone", lambda s: (s["first"] <= i) & (i < s["end"])))
    text = F.array_join(F.when(F.size("_gone") > 0, own).otherwise(F.col("_blocks")), "\n\n")
    return (read.join(removed, "_host", "left")
            .withColumn("_gone", F.coalesce(gone, F.array())).select(*kept, text.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))


def page_texts(spark: SparkSession, base_path: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{base_path}/pages.parquet"), ["page_id", "url"])
