"""Main text of web pages: the best-scoring contiguous part of the page.

A page is read as a row of words and tags.  Words count for the part they are
in, tags against it, and one linear scan finds the part with the greatest
sum.  A few names always mean menus, adverts and the like; what other names
mean is learned from labelled pages, those that mark their article: a name
whose words mostly stand outside articles there counts negative on all pages.
Boxes within an article (adverts, forms, related links) are left out and count
nothing, so the article goes on after them.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.columns import read_table

#: Attributes of a tag: values in quotes may hold ">", quotes elsewhere are plain characters.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+"""
#: Comments, elements whose content is no text, tags, and a last "<" that no ">" follows.
#: No part is read twice, so the time grows with the page whatever is left open.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|noscript|textarea|iframe)(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*+>?+|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({ATTRIBUTES})>"
    r"|</?[a-z][^\s/>]*+\s++[^\s=>]++=.*+"
    r"|(</?[a-z].*+)"
    r"|<[!?/][^>]*+>?+",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"""([^\s=/>]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+""")
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements that say what their text is for; all others belong to the nearest of these.
PARTS = frozenset(
    "head body nav header footer aside form main article section div dialog figure fieldset table button select template svg object".split()
)
#: Elements that are never part of an article.
OUTSIDE = frozenset("head nav footer aside form dialog button select template svg object".split())
#: Words in class, id or role that always mean a part outside the article.
OUTSIDE_WORD = re.compile(
    r"ads?|adverts?|advertis\w*|breadcrumbs?|comments|cookies?|disqus|footer|menu|nav|navbar|navigation|newsletter|popup|promo|promotion"
    r"|replies|sidebar|signup|sponsor(?:s|ed)?|widget"
)
#: Words that mean such a part only where no other word says what it is about ("share-buttons", not "social policy").
UNCLEAR_WORDS = frozenset("banner comment consent notice related reply share sharing social subscribe".split())
#: Words that say nothing about the text.
LAYOUT_WORDS = frozenset(
    "area bar block bottom box button buttons container content form icons inner item items left links list posts right section site"
    " slot text thread title top wrap wrapper".split()
)
#: Elements whose articles and headlines are not the page's own.
ASIDE = frozenset("nav footer aside".split())
#: Elements that may stand in the head; any other one ends it.
IN_HEAD = frozenset("html head title meta link base basefont bgsound noframes".split())
#: Pages that are searched for labelled ones, about, and words that a name must have outside articles to count negative.
SAMPLED_PAGES, SURE_WORDS = 4_000, 50
#: Weight of a word in a part that no learned name tells more about.
USUAL = 0.5


def part_names(attributes: str) -> tuple[str, ...]:
    """Distinct lower-case words of a tag's class, id and role, without digits and layout words."""
    values = (m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes) if m[1].lower() in ("class", "id", "role"))
    words = {w for value in values for w in re.split(r"[\W\d_]+", html.unescape(value).lower())}
    return tuple(sorted(words - LAYOUT_WORDS - {""}))


def names_outside(names: tuple[str, ...], weights: dict[str, float]) -> bool:
    """Whether a part of these names lies outside the article."""
    if any(OUTSIDE_WORD.fullmatch(n) for n in names):
        return True
    return bool(names) and all(n in UNCLEAR_WORDS or weights.get(n, USUAL) < 0 for n in names)


def page_events(page: str, weights: dict[str, float]) -> list[tuple]:
    """("text", part, raw text), ("open" or "close", part, its name) and ("tag", part around it, tag name) in page order.

    A part is (element, names, outside?, box?): whether it is no part of the
    article, and whether it is a box within one.  Elements
    around the page's article never do, whatever they are called: many pages
    note on their outermost element that there is a sidebar or menu.  The
    article is ``main`` and the first ``article`` or, without one, what stands
    with the first ``h1``.
    """
    parts: list[tuple] = [("body", (), False, 0)]
    stack, events = [0], []
    names: Counter = Counter()
    around: set[int] = set()
    headline = None
    has_article = False
    at = 0

    def leave(name: str) -> int:
        while True:
            closed = stack.pop()
            names[parts[closed][0]] -= 1
            if parts[closed][0] == name:
                return closed

    def keep(part: int) -> None:
        while part not in around:
            around.add(part)
            part = parts[part][3]

    for m in MARKUP.finditer(page):
        if m.start() > at:
            events.append(("text", stack[-1], page[at:m.start()]))
        at = m.end()
        if m[5]:
            events.append(("text", stack[-1], m[5]))
        name = (m[3] or "").lower()
        if not name:
            continue
        if m[2]:
            if names[name]:
                events.append(("close", leave(name), name))
            else:
                events.append(("tag", stack[-1], name))
            continue
        if names["head"] and name not in IN_HEAD:
            leave("head")
        if name in PARTS and not m[4].endswith("/"):
            called = part_names(m[4])
            outside = name in OUTSIDE or names_outside(called, weights) or (name == "header" and not names["article"] + names["main"])
            parts.append((name, called, outside, stack[-1]))
            stack.append(len(parts) - 1)
            events.append(("open", stack[-1], name))
            names[name] += 1
        else:
            events.append(("tag", stack[-1], name))
        aside = any(names[n] for n in ASIDE)
        if name in ("body", "main"):
            keep(stack[-1])
        elif name == "article" and not has_article and not aside:
            keep(stack[-1])
            has_article = True
        elif name == "h1" and headline is None and not aside and (names["main"] or not names["header"]):
            headline = stack[-1]
    if at < len(page):
        events.append(("text", stack[-1], page[at:]))
    if not has_article and headline is not None:
        keep(headline)
    told: list[tuple] = []
    within: list[bool] = []
    for i, (name, label, outside, parent) in enumerate(parts):
        outside = i not in around and (outside or (i > 0 and told[parent][2]))
        own = name in ("article", "main") or (i > 0 and i == headline and not has_article)
        within.append((i > 0 and within[parent]) or (own and not outside))
        told.append((name, label, outside, outside and within[i]))
    return [(kind, told[part], value) for kind, part, value in events]


def count_names(page: str) -> Counter:
    """(name, in the article?) counts of a page's words; nothing for a page that marks no article."""
    counts: Counter = Counter()
    depth, articles = 0, 0
    for kind, part, value in page_events(page, {}):
        if kind in ("open", "close") and part[0] in ("article", "main") and not part[2]:
            depth += 1 if kind == "open" else -1
            articles += kind == "open"
        elif kind == "text" and not part[2] and (n := len(value.split())):
            for name in part[1]:
                counts[name, depth > 0] += n
    return counts if articles else Counter()


def learn_weights(pages: DataFrame, most: int = SAMPLED_PAGES) -> dict[str, float]:
    """Weight of a word in parts of each name, learned from labelled pages (page_id, url, html).

    About ``most`` pages, chosen by a hash of page_id and url, are searched for
    an ``article`` or ``main`` element.  Names that stand outside articles
    count negative, those with few words there or more within are left out.
    """

    def count(batches):
        import pandas as pd

        for pdf in batches:
            total: Counter = Counter()
            for page in pdf["html"]:
                total.update(count_names(page))
            yield pd.DataFrame([(p, i, n) for (p, i), n in total.items()], columns=["name", "inside", "n"])

    share = min(1.0, most / max(1, pages.count()))
    chosen = F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_000)) < int(share * 1_000_000)
    labelled = pages.filter(chosen).select("html").filter(F.lower("html").rlike(r"<(article|main)[\s>]"))
    counts = labelled.mapInPandas(count, "name STRING, inside BOOLEAN, n BIGINT").groupBy("name").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("within"), F.sum("n").alias("n")
    )
    telling = counts.filter((F.col("n") >= SURE_WORDS) & (F.col("n") > 3 * F.col("within"))).collect()
    return {r["name"]: max(-2.0, math.log((r["within"] + 1) / (r["n"] - r["within"] + 1))) for r in telling}


def main_text(page: str, weights: dict[str, float]) -> str:
    """Text of the best part of a page: one line per block, white space as single spaces."""
    best, best_sum, start, total = (0, 0), 0.0, 0, 0.0
    events = page_events(page, weights)
    for i, (kind, part, value) in enumerate(events):
        if part[3]:
            continue
        if kind == "text":
            total += (min([-1.0, *(weights.get(n, 0.0) for n in part[1])]) if part[2] else USUAL) * len(value.split())
        elif kind == "tag":
            total -= 0.01
        else:
            total -= 2.0 if part[2] else 0.05
        if total <= 0:
            start, total = i + 1, 0.0
        elif total > best_sum:
            best, best_sum = (start, i + 1), total
    blocks, current = [], []
    for kind, part, value in events[best[0]:best[1]]:
        if kind == "text":
            if not part[2]:
                current.append(value)
        elif value == "br":
            current.append(" ")
        elif value in BLOCKS:
            blocks.append("".join(current))
            current = []
    blocks.append("".join(current))
    lines = (" ".join(html.unescape(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """page_id, url and text of every page (page_id, url, html).

    The text is empty if there is none, also where html is null; no pages give no rows.
    """

    def extract(batches):
        import pyarrow as pa

        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                texts = [main_text(p.as_py() or "", weights) for p in part.column(2)]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url STRING, text STRING")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, learn_weights(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
