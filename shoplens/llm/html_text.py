"""Main text of web pages: a recurrent network labels every block of a page in its context.

A page is a sequence of leaf blocks, each with the tags (and their classes) around it and
its words, which make up a short vector.  Pages that mark up their article teach the
network; made-up side blocks are mixed in, so that it also knows parts they lack.  It
never sees that markup itself, so it also finds the article of pages without it.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm import recurrent
from shoplens.llm.packs import cut
from shoplens.llm.samples import bounded_sample
from shoplens.llm.tokens import word_hashes

SAMPLE_PAGES, SAMPLE_CHARS = 400, 8_000_000
TRAIN_BLOCKS = 60  # that are learned from together; longer pages are cut into several parts

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea)\b.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|$)|<[!?][^>]*(?:>|$)", re.S | re.I)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*))", re.I)
_INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_TAGS = ("address aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head "
                  "header html label legend li menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_PLACE = {name: place for place, name in enumerate(_TAGS, 1)}
_PATH, _WORDS = 1 + len(_TAGS), 16
#: Names that mark an article.
_ARTICLE = frozenset(("article", "main"))
#: What stands in for them while learning: another element, or none.
_CONTAINERS = ("", "div", "section", "td")
#: Containers of text that isn't the article's own.
_ASIDE = ("nav", "header", "footer", "aside", "form", "div.sidebar", "div.comments", "section.comments", "div.comment", "ul.menu", "div.ad", "div.advert",
          "div.cookie-notice", "div.notice", "div.banner", "div.related", "div.share", "div.newsletter", "div.promo", "div.breadcrumbs")
_ASIDE_WORD = re.compile(r"nav|header|footer|aside|form|button|select|head|title|sidebar|comments?|menu|ads?|advert\w*|cookies?|notice|banner|related|share|social|newsletter|promo|breadcrumbs?|popup|modal")


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """Leaf blocks in page order: names of the elements around them, and their text on one line."""
    found, stack, text, at = [], [], [], 0

    def end_block():
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            found.append((tuple(name for _, names in stack for name in names), line))
        text.clear()

    for match in _TOKEN.finditer(page):
        text.append(page[at:match.start()])
        at = match.end()
        if not match[3]:
            continue
        tag = match[3].lower()
        if tag in _INLINE:
            if tag == "br":
                text.append(" ")
            continue
        end_block()
        if match[2]:
            open_tags = [name for name, _ in stack]
            if tag in open_tags:
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag):]
        elif tag not in _EMPTY:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack and stack[-1][0] in ("p", tag):
                stack.pop()
            names = re.split(r"[\s_-]+", " ".join(map("".join, _NAMES.findall(match[4]))).lower().strip()) if match[4] else []
            stack.append((tag, (tag, *filter(None, names))))
    text.append(page[at:])
    end_block()
    return found


def vectors(page: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One row for each block: elements around it and whether one's name sets it aside, hashed words, and its length.

    Elements that mark an article are left out: they give the labels, and many pages have none.
    """
    out = np.zeros((len(page), _PATH + _WORDS + 1))
    for row, (path, _) in enumerate(page):
        for name in path:
            if name in _PLACE:
                out[row, _PLACE[name]] = 1
            if _ASIDE_WORD.fullmatch(name):
                out[row, 0] = 1
    words = word_hashes(pa.array([line for _, line in page], pa.string()), lower=True)
    np.add.at(out, (words.text, _PATH + (words.hashes % np.uint64(_WORDS)).astype(np.int64)), 1)
    count = np.maximum(words.ends - words.begins, 1)[:, None]
    out[:, _PATH:-1] /= np.sqrt(count)
    out[:, -1:] = np.log(count) / 5
    return out


def _is_article(path: tuple[str, ...]) -> bool:
    return not _ARTICLE.isdisjoint(path) and not any(_ASIDE_WORD.fullmatch(name) for name in path)


def fit(pages: DataFrame, max_pages: int = SAMPLE_PAGES, max_chars: int = SAMPLE_CHARS) -> dict[str, np.ndarray]:
    """Learn from at most ``max_pages`` pages of those that mark up an article."""
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]"))
    random, sequences, labels = np.random.default_rng(3), [], []
    for page, in bounded_sample(marked, ["html"], max_chars, max_pages, key="page_id", text="html"):
        page = blocks(page)
        for _ in range(random.integers(0, 6)):  # side blocks made up from the page's own lines, also inside the article
            names = tuple(re.split(r"[.-]", _ASIDE[random.integers(len(_ASIDE))]))
            place = int(random.integers(len(page) + 1))
            around = page[place - 1][0][:int(random.integers(2, 4))] if place else ("html", "body")
            line = page[random.integers(len(page))][1] if page else "menu"
            page[place:place] = [((*around, *names, "p"), line)] * int(random.integers(1, 4))
        article = [_is_article(path) for path, _ in page]
        other = _CONTAINERS[random.integers(len(_CONTAINERS))].split()
        page = [([part for name in path for part in (other if name in _ARTICLE else [name])], line) for path, line in page]
        for at in range(0, len(page), TRAIN_BLOCKS):
            sequences.append(vectors(page[at:at + TRAIN_BLOCKS]))
            labels.append(np.array(article[at:at + TRAIN_BLOCKS], float))
    return recurrent.train(sequences, labels) if sequences else recurrent.new_weights(_PATH + _WORDS + 1)


def main_text(pages: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """Add ``text``: the blocks taken for the article's, in page order, with an empty line between them.

    A null or empty page, or one without such blocks, gets an empty text.  Columns called
    ``text`` are replaced.
    """
    columns = [name for name in pages.columns if name != "text"]
    schema = T.StructType([*(pages.schema[name] for name in columns), T.StructField("text", T.StringType())])

    def extracted(batches):
        for table in cut(batches, "html"):
            found = [blocks(page) if page else [] for page in table["html"].to_pylist()]
            texts = [""] * len(found)
            order = sorted((i for i, page in enumerate(found) if page), key=lambda i: len(found[i]))
            for at in range(0, len(order), 128):
                some = order[at:at + 128]
                x, mask = recurrent.padded([vectors(found[i]) for i in some])
                article = recurrent.probabilities(x, mask, weights) > 0.5
                for n, i in enumerate(some):
                    texts[i] = "\n\n".join(line for (_, line), keep in zip(found[i], article[:, n]) if keep)
            done = table.select(columns).append_column("text", pa.array(texts, pa.string()))
            yield from done.combine_chunks().to_batches()

    return pages.select(*(f"`{name}`" for name in columns)).mapInArrow(extracted, schema)
