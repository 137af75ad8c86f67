"""Main text of web pages by two passes over their blocks.

A page is cut into blocks at block-level tags.  The first pass labels each
block by link density, length and stop-word density: prose has many stop words
and few links.  The second pass gives every block that the first left open the
label of the nearest decided block, looking first within the same section of
the page.  So a short headline or a last line joins the article it stands in.

Blocks in navigation, headers, footers, sidebars, forms, adverts, notices and
comment sections are never text, whatever they say.

Defined results: a null or empty page gives an empty text, as does one without
prose.  Unclosed tags, comments and scripts end where the page ends.  A head
may lack its closing tag: all that may stand in it is hidden by itself.  White
space inside a block becomes one space; blocks are joined by a line feed in
page order.  Pages are judged one by one, so repeated rows agree.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

#: Frequent function words of the languages that the pages are written in.
STOP_WORDS = frozenset(
    # English
    "a an and are as at be by for from had has have he her his i in is it its not of on or she that the their they "
    "this to was we were which will with you "
    # German
    "als auch auf aus bei das dem den der des die ein eine einen er es für im in ist mit nicht sich sie sind und "
    "von war wie wir zu zum zur "
    # French
    "au aux ce cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour "
    "que qui sa se ses son sur un une vous "
    # Spanish
    "al como con de del el ella en era es esta este la las lo los más no o para pero por que se ser su sus un una y".split()
)

#: Tags whose content is never shown as text.
_HIDDEN = "script|style|noscript|template|iframe|object|svg|math|textarea|select|title|canvas|audio|video"
#: Sections of a page that hold no article text.
_ASIDE_TAGS = frozenset("nav footer aside form menu dialog button".split())
#: Words in class, id or role that mark such a section.
_ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|recommended|related|"
    r"replies|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])"
)
#: Class names that only say how a page is laid out, such as ``no-sidebar`` or ``comments-open``.
_LAYOUT = re.compile(r"(?:^|[_-])(?:no|not|with|without|has)[_-]|[_-](?:open|closed|enabled|disabled)$")
_TARGET = re.compile(r"(?<![\w-])href\s*=", re.IGNORECASE)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that an opening block tag of the same kind, or a paragraph's end, closes by itself.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/>])(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    rf"|<(?P<hidden>{_HIDDEN})(?=[\s/>])[^>]*+>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass(frozen=True)
class BlockRules:
    """Limits of the first pass; lengths are in characters."""

    max_link_density: float = 0.33
    min_length: int = 70
    min_stop_words: float = 0.12


@dataclass
class _Block:
    section: tuple[int, ...]
    aside: bool
    words: list[str]
    linked: int = 0
    good: bool | None = None


def _blocks(page: str) -> list[_Block]:
    blocks: list[_Block] = []
    open_tags: list[tuple[str, bool, int]] = []  # name, whether in an aside, number of the section
    texts: list[str] = []
    linked: list[str] = []
    in_link, n_sections, at = 0, 0, 0

    def finish() -> None:
        words = unescape("".join(texts)).split()
        if words:
            aside = bool(open_tags) and open_tags[-1][1]
            section = tuple(n for _, _, n in open_tags if n)
            blocks.append(_Block(section, aside, words, sum(map(len, unescape("".join(linked)).split()))))
        texts.clear()
        linked.clear()

    for token in _TOKEN.finditer(page):
        text = page[at : token.start()]
        texts.append(text)
        if in_link:
            linked.append(text)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            # An anchor without a target only marks a place, and its end is often left out.
            in_link = not token["close"] and bool(_TARGET.search(token["attrs"]))
        elif tag == "br":
            texts.append(" ")
        if tag not in _BLOCK_TAGS and tag not in _ASIDE_TAGS:
            continue
        finish()
        if token["close"]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == tag:
                    del open_tags[depth:]
                    break
        elif tag not in _VOID_TAGS:
            if open_tags and open_tags[-1][0] in _SELF_CLOSING and (open_tags[-1][0] == tag or open_tags[-1][0] == "p"):
                open_tags.pop()
            inside = [name for name, _, _ in open_tags]
            names = " ".join("".join(m) for m in _MARK.findall(token["attrs"])).lower().split()
            marks = " ".join(name for name in names if not _LAYOUT.search(name))
            aside = tag in _ASIDE_TAGS or (tag == "header" and not {"article", "main"} & {*inside})
            if tag not in ("html", "body", "article", "main"):
                aside = aside or bool(_ASIDE_WORDS.search(marks))
            n_sections += 1
            open_tags.append((tag, aside or (bool(open_tags) and open_tags[-1][1]), 0 if tag in _SELF_CLOSING else n_sections))
    texts.append(page[at:])
    finish()
    return blocks


def _classify(block: _Block, rules: BlockRules) -> bool | None:
    """True for text, False for boilerplate, None where the block alone doesn't tell."""
    length = sum(map(len, block.words))
    if block.aside or block.linked > rules.max_link_density * length:
        return False
    if length < rules.min_length:
        return None
    stops = sum(w.strip(".,;:!?\"'()").lower() in STOP_WORDS for w in block.words)
    return True if stops >= rules.min_stop_words * len(block.words) else None


def _inherit(blocks: list[_Block]) -> None:
    """Label open blocks like the nearest decided one of the closest section that has any.

    At equal distance text wins.  Outside asides a section without a decided
    block is text: it holds the page's own words in a language without known
    stop words, or only a few of them.
    """
    nearest: dict[tuple[int, ...], list[tuple[int, bool]]] = {}
    for k, block in enumerate(blocks):
        if block.good is not None and not block.aside:
            for depth in range(len(block.section) + 1):
                nearest.setdefault(block.section[:depth], []).append((k, block.good))
    starts = dict.fromkeys(nearest, 0)
    labels = []
    for k, block in enumerate(blocks):
        if block.good is not None:
            continue
        section = next((s for d in range(len(block.section), -1, -1) if (s := block.section[:d]) in nearest), None)
        if section is None:
            labels.append((block, True))
            continue
        decided, i = nearest[section], starts[section]
        while i + 1 < len(decided) and decided[i + 1][0] < k:
            i += 1
        starts[section] = i
        around = decided[i : i + 2]
        labels.append((block, min(around, key=lambda x: (abs(x[0] - k), not x[1]))[1]))
    for block, good in labels:
        block.good = good


def main_text(page: str | None, rules: BlockRules = BlockRules()) -> str:
    """The article text of one page."""
    blocks = _blocks(page or "")
    for block in blocks:
        block.good = _classify(block, rules)
    _inherit(blocks)
    return "\n".join(" ".join(b.words) for b in blocks if b.good)


def extract_main_text(html: Column, rules: BlockRules = BlockRules()) -> Column:
    """The article text of each page of a string column; never null."""

    @pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text(page, rules))

    return extract.asNondeterministic()(html)
