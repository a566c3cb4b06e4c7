"""URL verdicts, page texts and vector links on small rows with odd ones."""

from __future__ import annotations

import time

import numpy as np
import pytest

from vitrine.llm import page_text, url_rules

# Made-up addresses and pages.
URLS = {"https://a.Example.org/en/12?x": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/es/5#t": ("example.org", "/es/5", "example.org/es/", "block"),
        "http://b.com/fr/1": ("b.com", "/fr/1", "com/fr/", "allow"), "http://notcom/fr/1": ("notcom", "/fr/1", None, "allow"),
        "http://org": ("org", "", None, "allow"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://y.net?a/b": ("y.net", "", None, "allow")}


def test_rules_and_templates(spark):
    many = [f"http://c.com/{kind}/{i}" for i in range(60) for kind in ("de", "new")]
    rows = url_rules.judge_urls(spark.createDataFrame([(u,) for u in [*URLS, *many]], "url string"), url_rules.RULES,
                                ["url"]).collect()
    assert len(rows) == len(URLS) + len(many)
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert {u: found[u] for u in URLS} == URLS
    # Pages like those that a rule blocks throughout this host are blocked too.
    assert found["http://c.com/de/3"][3] == found["http://c.com/new/3"][3] == "block"


def test_hosts_without_labels_learn_from_like_branches_elsewhere(spark):
    urls = [f"http://h{h}.example.org/{kind}/{i}" for h in range(12) for kind in ("es", "fr") for i in range(5)]
    # This kind is blocked on some hosts and allowed on others, so it says nothing about a new host.
    urls += [f"http://h{h}.{name}/de/{i}" for h in range(12) for name in ("com", "example.org") for i in range(5)]
    new = {f"http://new.net/{kind}/1": verdict for kind, verdict in (("es", "block"), ("fr", "allow"), ("de", "allow"))}
    rows = url_rules.judge_urls(spark.createDataFrame([(u,) for u in [*urls, *new]], "url string"), url_rules.RULES,
                                ["url"]).collect()
    assert {r.url: r.verdict for r in rows if r.url in new} == new


def test_every_segment_of_a_path_counts(spark):
    rules = {"bad.org/": "block", "good.org/": "allow"}
    kinds = {"a/b/c/x": "bad", "a/b/c/y": "good", "a/b/c/d/e/x/7": "bad", "a/b/c/d/f/x/7": "good"}
    urls = [f"http://h{h}.{name}.org/{path}" for h in range(12) for path, name in kinds.items() for _ in range(5)]
    new = {f"http://new.net/{path}": "block" if name == "bad" else "allow" for path, name in kinds.items()}
    rows = url_rules.judge_urls(spark.createDataFrame([(u,) for u in [*urls, *new]], "url string"), rules, ["url"]).collect()
    assert {r.url: r.verdict for r in rows if r.url in new} == new
    assert {r.template for r in rows if r.url in new} == {
        "new.net/a/b/c/x", "new.net/a/b/c/y", "new.net/a/b/c/d/e/x/*", "new.net/a/b/c/d/f/x/*"}


def test_site_template_goes_and_shared_article_text_stays(spark):
    frame = "<div><p>Our shop is open daily.</p></div>"
    pages = [(i, "http://s.net/x", f"<body>{frame}<section><p>Story {i} &amp;\n more<br>text</p></section>") for i in range(9)]
    shared = "<nav>menu</nav><article><h1>T</h1><p>Same words.<p>a  b</article><div class='comments'>hi</div>"
    pages += [(i, "http://t.net/", shared) for i in range(10, 20)]
    pages += [(20, None, None), (21, "", "<script>x</p>"), (22, "u", "plain < text"), (23, "u", "<!-- open")]
    rows = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(pages, "page_id bigint, url string, html string"), ["page_id"]).collect()}
    assert all(rows[i] == f"Story {i} & more text" for i in range(9))
    assert all(rows[i] == "T\n\nSame words.\n\na b" for i in range(10, 20))
    assert [rows[i] for i in range(20, 24)] == ["", "", "plain < text", ""]


def test_copies_of_an_article_keep_their_text(spark):
    frame = "<div><p>Our shop is open daily.</p></div>"
    pages = [(i, "http://s.net/x", f"<article><div><p>Story {i}</p></div>{frame}</article>") for i in range(20)]
    copy = f"<article><div><p>Same story</p><ul><li>Same list</ul></div>{frame}</article>"
    pages += [(i, "http://s.net/y", copy) for i in range(20, 60)]
    rows = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(pages, "page_id bigint, url string, html string"), ["page_id"]).collect()}
    assert rows == {i: f"Story {i}" if i < 20 else "Same story\n\nSame list" for i in range(60)}


@pytest.mark.parametrize(("page", "text"), [
    ("<div class='content has-sidebar'><article><p>Story</article></div>", "Story"),
    ("<div class='layout no-nav'><p>Story</div><div class='nav-bar'>Home</div>", "Story"),
    ("<form><div id=widget-page><main><p>Story<div class=comments><article>Hi</article></div></main></div></form>", "Story"),
    ("<p>A long story</p><div id=comments><article>Hi</article></div><aside><article>Other</article></aside>", "A long story"),
    ("<article>Story</article><div class=related><article>A longer other story</article></div>", "Story"),
    ("<article>Story<div class='share-buttons'>Post</div><ul class=related-posts><li>More</ul></article>", "Story"),
    ("<article><div class='share-price'>Up 3%</div></article>", "Up 3%"),
    ("<article><p class='related-work'>Others</p></article>", "Others"),
    ("<article><h2 class='social history'>1848</h2></article>", "1848"),
    ("<article>Cut off</article><div class='x", "Cut off")])
def test_frames_named_after_side_parts_keep_the_article(page, text):
    assert page_text.blocks_of(page)[0] == [text]


@pytest.mark.parametrize("part", ["<b>", "<a ", "<a \"", "<div>", "<div>x", "<p>x</b>", "<!", "<ul class='a'>y<li>"])
def test_time_to_read_a_broken_page_grows_with_its_length(part):
    seconds = []
    for size in (1 << 17, 1 << 20):
        start = time.process_time()
        page_text.blocks_of(part * (size // len(part)))
        seconds.append(time.process_time() - start)
    assert seconds[1] < 20 * seconds[0] + 0.5
