"""Main text of web pages by two passes of block rules.

A page is cut into blocks of text at its block-level tags. The first pass decides
blocks by where they stand (menus, footers, adverts, comments and the like; a name alone
never rejects the part that holds most of the prose), by the share of their text inside links, and by length and the density of stop
words, which running prose is full of and labels are not. Few stop words count
against a block only where much of it is links, as its language may be one whose words
aren't listed. Short blocks often stay undecided; in the second pass they take the
label of the nearest decided ones, and on a page without any sure text they are the text.
Where a page marks an article, the mark decides the article's short blocks. It rejects
nothing, since teasers are often marked as articles beside a story that isn't.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a about after all an and are as at be been but by can for from had has have he her his if in is it its more "
    "not of on one or our she so that the their there they this to was we were what when which who will with you "
    "au aux avec ce ces dans de des du elle en est et eux il ils la le les leur mais nous on ou par pas pour que "
    "qui sa se ses son sont sur un une vous "
    "als am auch auf aus bei das dem den der die ein eine einem einen er es für hat ich im ist mit nach nicht noch "
    "oder sich sie sind über um und uns von war wie wir zu zum zur "
    "al como con del donde el ella ellos entre era esta este hay las lo los más muy no para pero por porque sin sobre su sus "
    "también una y".split()
)

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<unread>script|style|noscript|template|title|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</(?P=unread)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)(?:>|\Z)"
    r"|</?[a-z][^>]*(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"\b(class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
# A container whose name consists of words for what surrounds an article, and words for parts of a page
# or their layout, is no part of the article. Any other word makes the name mean something else.
AROUND = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disclaimer|footer|masthead|menu|modal|"
    r"nav\w*|newsletter|notices?|pagination|popup|promo\w*|recommended|related|repl(?:y|ies)|respond|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|teasers?|toolbar|widgets?"
)
LAYOUT = re.compile(
    r"\d+(?:x\d+)?|area|articles?|aside|author|bar|block|blog|body|bottom|box|buttons?|col|column|container|content|entry|for|form|global|group|"
    r"header|icons?|inner|items?|js|layer|left|links?|lists?|main|media|meta|mobile|more|news|outer|page|panel|posts?|primary|readers?|region|"
    r"right|row|secondary|section|site|slot|stories|story|text|thread|to|top|unit|users?|view|wrap|wrapper"
)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+(?:x\d+)?")
AROUND_TAGS = {"aside", "button", "dialog", "footer", "menu", "nav"}
CONTAINERS = {"article", "body", "div", "header", "main", "ol", "section", "table", "ul", "form", *AROUND_TAGS}
BLOCKS = CONTAINERS | {
    "address", "blockquote", "caption", "dd", "details", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4",
    "h5", "h6", "head", "hr", "html", "legend", "li", "option", "p", "pre", "summary", "tbody", "td", "tfoot", "th", "thead", "tr",
}
# Chinese and Japanese put no spaces between words; each of their characters counts as one.
WORD = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]|[^\W\d_]+")


@dataclass
class Block:
    """One block of text: its share inside links, and where it stands."""

    text: str
    link_share: float
    around: bool
    # The number of the article it stands in, or 0.
    article: int
    heading: bool
    # Numbers of the containers around it that only their name, or a form, sets apart.
    set_apart: tuple[int, ...] = ()
    # Whether it stands in an article with text outside links.
    in_prose: bool = False

    @property
    def prose(self) -> float:
        """Characters outside links."""
        return len(self.text) * (1 - self.link_share)


def names_surroundings(attributes: str) -> bool:
    """Whether a container's class, id, role or label says that it surrounds an article."""
    for attribute, value in NAMED.findall(attributes):
        value = value.strip("\"'")
        for name in [value] if attribute.lower() == "aria-label" else value.split():
            parts = [part.lower() for part in NAME_PART.findall(name)]
            marks = [bool(AROUND.fullmatch(part)) for part in parts]
            if any(marks) and all(mark or LAYOUT.fullmatch(part) for part, mark in zip(parts, marks)):
                return True
    return False


def settle_surroundings(page: list[Block]) -> list[Block]:
    """Reject what stands in containers set apart by name, except those that hold the page's main part.

    That is nearly all prose outside menus, footers and the like, or the first heading and no less
    prose than any other such container, or all that stands in none.
    """
    within = [b for b in page if not b.around]
    heading = next((b for b in within if b.heading), None)
    held: Counter[int] = Counter()
    outermost: Counter[int] = Counter()
    for block in within:
        outermost[(*block.set_apart, 0)[0]] += block.prose
        held.update(dict.fromkeys(block.set_apart, block.prose))
    main = {number for number, prose in held.items() if prose > 0.9 * outermost.total()}
    if heading and heading.set_apart:
        most = max((prose for number, prose in outermost.items() if number != heading.set_apart[0]), default=0)
        main.update(number for number in heading.set_apart if held[number] >= most)
    # A teaser is often marked as an article, too, but is hardly more than links.
    spare: Counter[int] = Counter()
    for block in page:
        block.around = block.around or any(number not in main for number in block.set_apart)
        spare[block.article] += block.prose - 0.2 * len(block.text)
    for block in page:
        block.in_prose = block.article > 0 and spare[block.article] > 0
    return page


def blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page in order; references decoded, white space single."""
    found: list[Block] = []
    apart = articles = 0
    parts: list[str] = []
    linked = 0
    in_link = heading = False
    # (tag, inside something around the article, number of its article, numbers of what sets it apart) for each open container.
    open_tags: list[tuple[str, bool, int, tuple[int, ...]]] = [("", False, 0, ())]

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            _, around, article, numbers = open_tags[-1]
            found.append(Block(text, min(1.0, linked / len(text)), around, article, heading, numbers))
        parts.clear()
        linked = 0

    at = 0
    for markup in MARKUP.finditer(html):
        if markup.start() > at:
            text = unescape(html[at : markup.start()])
            parts.append(text)
            linked += len(text.strip()) if in_link else 0
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in BLOCKS:
            close_block()
            in_link = False
            heading = tag[0] == "h" and tag[1:].isdigit() and not markup["end"]
            if tag in CONTAINERS:
                if markup["end"]:
                    for depth in range(len(open_tags) - 1, 0, -1):
                        if open_tags[depth][0] == tag:
                            del open_tags[depth:]
                            break
                else:
                    _, around, article, numbers = open_tags[-1]
                    around = around or tag in AROUND_TAGS or (tag == "header" and not article)
                    if tag == "form" or (tag != "body" and names_surroundings(markup["attributes"] or "")):
                        apart += 1
                        numbers = (*numbers, apart)
                    if tag in ("article", "main") and not article:
                        article = articles = articles + 1
                    open_tags.append((tag, around, article, numbers))
        elif tag == "a":
            in_link = not markup["end"]
        elif tag in ("br", "img", "input"):
            parts.append(" ")
    parts.append(unescape(html[at:]))
    close_block()
    return settle_surroundings(found)


def decide(block: Block) -> bool | None:
    """First pass: whether a block belongs to the main text, or None if it is too short to tell."""
    if block.around or (block.link_share > 0.5 and not block.in_prose):
        return False
    words = WORD.findall(block.text.lower())
    if len(words) < 10 or block.heading:
        return None
    density = sum(w in STOP_WORDS for w in words) / len(words)
    return True if density >= 0.1 or block.link_share <= 0.2 or len(words) >= 40 else None


def link_menus(page: list[Block]) -> list[slice]:
    """Runs of three or more neighbouring blocks in an article that are short links, such as a row of topics."""
    short = [b.in_prose and b.link_share > 0.5 and len(WORD.findall(b.text)) <= 3 for b in page]
    runs, start = [], 0
    for at, linked in enumerate([*short, False]):
        if not linked:
            if at - start >= 3:
                runs.append(slice(start, at))
            start = at + 1
    return runs


def side_with(page: list[Block], labels: list[bool | None]) -> list[bool]:
    """Second pass: the labels of all blocks, the undecided ones by an article's mark or their neighbours.

    A heading belongs to what follows it; other blocks side with the nearest, ties
    with the text before. What surrounds an article says nothing about the blocks
    beside it, and an article only speaks for its own blocks and the heading before it.
    """
    labels = [True if label is None and b.article else label for b, label in zip(page, labels)]
    for menu in link_menus(page):
        labels[menu] = [False] * (menu.stop - menu.start)
    if not any(labels):
        return [label is None for label in labels]
    decided = [i for i, label in enumerate(labels) if label is not None and not page[i].around]
    apart = [i for i in decided if not page[i].article]
    settled = []
    for i, label in enumerate(labels):
        if label is None:
            following = decided[bisect(decided, i) :][:1] if page[i].heading else []
            place = bisect(apart, i)
            near = following or apart[max(place - 1, 0) : place + 1]
            label = bool(near) and labels[min(near, key=lambda j: abs(j - i))]
        settled.append(bool(label))
    return settled


def main_text(html: str) -> str:
    """The main text of a page, its blocks joined by line breaks; empty if there is none."""
    page = blocks(html)
    labels = side_with(page, [decide(b) for b in page])
    return "\n".join(b.text for b, belongs in zip(page, labels) if belongs)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; a null or empty page has an empty text.

    Repeated rows and null ids are kept. Other columns are left out.
    """

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return (
        pages.select("page_id", "url", extract(F.coalesce(F.col(html), F.lit(""))).alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


__all__ = ["Block", "blocks", "decide", "extract_text", "main_text"]
