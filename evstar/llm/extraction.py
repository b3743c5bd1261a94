"""Main-text extraction from web pages by two-pass block rules.

A page is cut into blocks at its block-level tags.  The first pass decides what
it can from markup, link density, length and the share of stop words.  Short
blocks that stay open then take the label of the nearest decided block, the
way a heading belongs to the text it stands by.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr li legend main nav ol option p pre section summary
table tbody td tfoot th thead title tr ul""".split())
#: Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content never belongs to the main text.
SKIPPED_TAGS = frozenset("""aside audio button canvas dialog footer form head iframe menu nav noscript object
script select style svg template textarea title video""".split())
SKIPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in class and id names that mark what surrounds the main text.
SKIPPED_NAMES = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment
comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices
notification outbrain pagination popup promo promoted promotion recommended related replies share sharing sidebar
signup social sponsor sponsored subscribe taboola toolbar widget""".split())

#: Words that make a class name tell of a page's state, as in "has-sidebar" or "comments-open".
STATE_WORDS = frozenset("closed count disabled enabled free has is no not off on open with without".split())

#: Start tags that end an open element of the same row, each with the elements that bound the search.
_ENDS = {tag: (ended, bounds) for tags, ended, bounds in (
    ("li", {"li"}, {"ul", "ol", "menu"}), ("dt dd", {"dt", "dd"}, {"dl"}), ("td th", {"td", "th"}, {"tr", "table"}),
    ("tr", {"tr"}, {"table"}), ("thead tbody tfoot", {"thead", "tbody", "tfoot"}, {"table"}),
    ("option", {"option"}, {"select", "datalist"})) for tag in tags.split()}
#: Block-level tags inside which a paragraph stays open.
_ENDS_NO_PARAGRAPH = frozenset("body caption dd dt head legend li option summary tbody td tfoot th thead title tr".split())
#: Elements that a paragraph outside of them is not ended from.
_PARAGRAPH_BOUNDS = frozenset("button caption object td th".split())

#: The most frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset("""the of and to a in is it you that he was for on are with as his they be at this have from or
by not but what all were we when your can there an which their if will
der die das und in zu den mit von ist des sich auf für nicht ein eine als auch es an werden aus er hat dass sie nach
bei um am sind noch wie einem über einen so zum war
le la les de des du et en un une que est pour qui dans par sur plus pas au avec ce il sont ne se ou son
el los las y que en un una por con no su para es al lo como más pero sus le ya o este sí porque""".split())

LINKED = 1 / 3
LONG_CHARS = 140
SHORT_CHARS = 70
STOP_SHARE = 0.15

_NAME = re.compile(r"[a-z]+")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """A run of text without a block-level tag inside."""

    text: str
    tag: str
    link_chars: int
    skipped: bool
    in_article: bool


class _Blocks(HTMLParser):
    """Collects a page's blocks.

    Elements whose end tags may be left out end where the next one starts; other unclosed
    elements end with the first ancestor that closes.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool]] = []  # tag, skipped and in an article, both with its ancestors
        self.links = 0
        self.parts: list[str] = []
        self.link_chars = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, skipped, article = self.open[-1] if self.open else ("", False, False)
            tag = next((t for t, _, _ in reversed(self.open) if t in BLOCK_TAGS), tag)
            self.blocks.append(Block(text, tag, self.link_chars, skipped, article))
        self.parts, self.link_chars = [], 0

    def end_from(self, i: int) -> None:
        """Ends the open element at ``i`` and all inside it."""
        self.links -= sum(t == "a" for t, _, _ in self.open[i:])
        del self.open[i:]

    def end_implied(self, ended: set[str] | frozenset[str], bounds: set[str] | frozenset[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ended:
                self.end_from(i)
                return
            if self.open[i][0] in bounds:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
            if tag not in _ENDS_NO_PARAGRAPH:
                self.end_implied({"p"}, _PARAGRAPH_BOUNDS)
            if tag in _ENDS:
                self.end_implied(*_ENDS[tag])
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        _, skipped, article = self.open[-1] if self.open else ("", False, False)
        given = dict(attrs)
        names = [_NAME.findall(n) for n in f"{given.get('class') or ''} {given.get('id') or ''}".lower().split()]
        named = any(STATE_WORDS.isdisjoint(words) and not SKIPPED_NAMES.isdisjoint(words) for words in names)
        skipped = (skipped or tag in SKIPPED_TAGS or (given.get("role") or "").lower() in SKIPPED_ROLES
                   or tag not in ("html", "body", "article", "main") and named
                   or tag == "header" and not article or "hidden" in given)
        self.open.append((tag, skipped, article or tag in ("article", "main")))
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.end_from(i)
                break

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.links:
            self.link_chars += len(data.strip())


def page_blocks(html: str | None) -> list[Block]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def stop_share(text: str) -> float:
    words = _WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(len(words), 1)


def first_pass(block: Block, known_language: bool = True) -> bool | None:
    """Main text or not; None if the block is too short to tell.

    Running text shows by its length and stop words, in a language without known ones by its
    length alone.  Text that the page declares as an article needs no stop words, and may
    hold many links outside of lists.
    """
    if block.link_chars > LINKED * len(block.text) and (block.tag == "li" or not block.in_article):
        return False
    if len(block.text) < SHORT_CHARS:
        return None
    if block.in_article:
        return True
    if known_language and stop_share(block.text) >= STOP_SHARE:
        return True
    return not known_language if len(block.text) >= LONG_CHARS else None


def second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Open blocks take the nearest decided label; at equal distance a heading looks ahead, others back.

    A page on which nothing could be decided keeps its open blocks.
    """
    def nearest(order: Iterator[int]) -> list[tuple[int, bool | None]]:
        found, out = (len(labels) + 1, None), {}
        for i in order:
            found = (0, labels[i]) if labels[i] is not None else (found[0] + 1, found[1])
            out[i] = found
        return [out[i] for i in range(len(labels))]

    before, after = nearest(iter(range(len(labels)))), nearest(iter(range(len(labels) - 1, -1, -1)))
    decided = []
    for block, label, (back, last), (ahead, following) in zip(blocks, labels, before, after):
        if label is None:
            heading = block.tag in ("h1", "h2", "h3", "h4", "h5", "h6")
            label = following if last is None or following is not None and (
                ahead < back or ahead == back and heading) else last
        decided.append(label is not False)
    return decided


def main_text(html: str | None) -> str:
    """The main text of a whole page: its blocks in order, one a line, white space collapsed.

    Short blocks follow their neighbours inside or outside of articles only.  Where none of
    these is decided, they are main text if the rest of the page has none.
    """
    blocks = [b for b in page_blocks(html) if not b.skipped]
    known = any(b.in_article or stop_share(b.text) >= STOP_SHARE for b in blocks if len(b.text) >= SHORT_CHARS)
    labels = [first_pass(b, known) for b in blocks]
    keep, found = [False] * len(blocks), True in labels
    for in_article in (True, False):
        own = [i for i, b in enumerate(blocks) if b.in_article == in_article]
        if found and all(labels[i] is None for i in own):
            continue
        for i, kept in zip(own, second_pass([blocks[i] for i in own], [labels[i] for i in own])):
            keep[i] = kept
        found = found or any(keep)
    return "\n".join(b.text for b, k in zip(blocks, keep) if k)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    A null or empty page, or one without main text, gives an empty text.
    Repeated rows stay, and null ids and addresses pass through.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [main_text(h) for h in b["html"].array]
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": texts,
                                "n_chars": pd.Series(map(len, texts), dtype="int64")})

    return pages.select("page_id", "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")
