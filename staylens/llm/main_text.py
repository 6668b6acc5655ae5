"""Main text of web pages as the best-scoring run of a page.

A page is read as one sequence of words and tags.  Words score positive and tags negative; how much depends on the
tag, or for words on the block they stand in, and on whether an article mark surrounds them.  These weights are learned
from pages whose article is marked.  One linear scan finds the contiguous run with the highest sum, and the text blocks
in it are the main text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.tables import read_table

#: Pages that the weights are learned from, about, chosen by a hash of the page.
TRAINING_PAGES = 4000
#: Elements whose content is no text.
RAW = "script style noscript template svg math iframe object canvas textarea select title"
#: Elements that are no part of an article, wherever they stand.
ASIDE = set("nav footer aside form button menu dialog header".split())
#: Words in a class, id or role that mark such an element.
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising banner sponsor sponsored promo cookie cookies consent notice alert popup "
    "modal newsletter subscribe subscription signup login nav navbar navigation menu breadcrumb breadcrumbs sidebar "
    "widget related recommended recommendations share sharing social comment comments disqus respond reply replies "
    "footer header masthead toolbar pagination pager complementary contentinfo search".split())
ARTICLE = {"article", "main"}
#: Elements that belong to the line they stand in.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + RAW.replace(" ", "|") + r")\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))|<[!?][^>]*(?:>|\Z)|</?\Z", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
SPACE = re.compile(r"\s+")
#: Weights before anything is learned: a word, and a tag.
WORD, TAG = 1.0, -1.0
#: Key of the weight that an article mark adds to the words in it.
MARK = "article mark"


class Run:
    """One piece of a page: a tag, or the text between two tags."""

    __slots__ = ("tag", "text", "block", "aside", "article")

    def __init__(self, tag: str, text: str, block: str, aside: bool, article: bool):
        self.tag, self.text, self.block, self.aside, self.article = tag, text, block, aside, article


def read_page(html: str) -> Iterator[Run]:
    """Tags and texts of a page in order, with the block each stands in; open elements end with their parent."""
    # open elements: name, place of the innermost block (itself included), aside, article
    opened: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    count: Counter[str] = Counter()
    at = 0

    def state() -> tuple[str, bool, bool]:
        _, place, aside, article = opened[-1]
        return opened[place][0], aside, article

    def close_from(place: int) -> None:
        while len(opened) > place:
            count[opened.pop()[0]] -= 1

    for found in TOKEN.finditer(html):
        if found.start() > at:
            yield Run("", html[at:found.start()], *state())
        at = found.end()
        close, name, rest = found[2], (found[3] or "").lower(), found[4] or ""
        if not name:
            continue
        if close:
            if count[name]:
                while opened[-1][0] != name:
                    close_from(len(opened) - 1)
                close_from(len(opened) - 1)
        else:
            block, aside, article = state()
            if name in ("p", "li") and block == name:
                close_from(opened[-1][1])
                aside, article = opened[-1][2:]
            names = set(re.split(r"[^a-z]+", " ".join(NAMES.findall(rest)).lower())) if "=" in rest else set()
            if article:
                names.discard("header")  # the heading of the article
            own = name in ASIDE and not (name == "header" and article) or bool(names & ASIDE_NAMES) and name not in ("html", "body")
            if name not in VOID and not rest.endswith("/>"):
                place = opened[-1][1] if name in INLINE else len(opened)
                opened.append((name, place, aside or own, article or name in ARTICLE))
                count[name] += 1
        yield Run(f"{close}{name}", "", *state())
    if at < len(html):
        yield Run("", html[at:], *state())


def _kind(run: Run) -> str:
    return f"<{run.tag}>" if run.tag else f"{run.block}{'!' * run.aside}"


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Weights of tags and of words by block, from the pages of ``pages`` (column ``html``) that mark their article."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inner, outer = Counter(), Counter()
        for batch in batches:
            for html in batch.column(0).to_pylist():
                for run in read_page(html):
                    (inner if run.article and not run.aside else outer)[_kind(run)] += 1 if run.tag else len(run.text.split())
        kinds = list(inner.keys() | outer.keys())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array([inner[k] for k in kinds], pa.int64()), pa.array([outer[k] for k in kinds], pa.int64())], ["kind", "inner", "outer"])

    share = min(1.0, TRAINING_PAGES / max(1, pages.count()))
    some = pages.select("html").filter(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20)))
    marked = some.filter(F.lower("html").rlike("<(article|main)[ >]"))
    counts = marked.mapInArrow(count, "kind string, inner long, outer long").groupBy("kind").agg(F.sum("inner"), F.sum("outer"))
    out, words = {}, np.zeros(2)
    for kind, inner, outer in counts.collect():  # no more than the chosen pages hold
        if not kind.startswith("<"):
            words += inner, outer
        lean = math.log((inner + 5) / (outer + 5))
        out[kind] = min(-0.1, TAG + min(0.0, lean)) if kind.startswith("<") else max(-3.0, min(3.0, WORD + lean / 3))
    # what the mark itself tells: the share of words inside among marked words is known, as all of them are
    out[MARK] = math.log((words[0] + 5) / 5) if words[0] else 0.0
    return out


def best_run(runs: list[Run], weights: dict[str, float]) -> tuple[int, int]:
    """First and last + 1 of the contiguous runs with the highest sum of weights.

    On a page with an article mark, words in it gain what words outside lose, and tags and asides in it cost little.
    """
    best, span, total, begin = 0.0, (0, 0), 0.0, 0
    mark = weights.get(MARK, 0.0) if any(run.article and not run.aside for run in runs) else 0.0
    for k, run in enumerate(runs):
        if total <= 0:
            total, begin = 0.0, k
        within = mark > 0 and run.article
        if run.tag:
            total += weights.get(_kind(run), TAG) / (1 + mark * within)
        else:
            weight = -WORD / (1 + mark * within) ** 2 if run.aside else weights.get(_kind(run), WORD) + (mark if within else -mark)
            total += len(run.text.split()) * weight
        if total > best:
            best, span = total, (begin, k + 1)
    return span


def extract(html: str, weights: dict[str, float]) -> str:
    """Main text of one page, one line for each block."""
    runs = list(read_page(html))
    first, last = best_run(runs, weights)
    blocks, line = [], []
    for run in runs[first:last]:
        if run.tag:
            if run.tag == "br":
                line.append(" ")
            elif run.tag.lstrip("/") not in INLINE:
                blocks.append("".join(line))
                line = []
        elif not run.aside:
            line.append(run.text)
    blocks.append("".join(line))
    lines = (SPACE.sub(" ", unescape(block)).strip() for block in blocks)
    return "\n".join(x for x in lines if x)


def extract_main_text(pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``id_col``, ``text``.

    ``labelled`` has pages (column ``html``) some of which mark their article.  A null or empty page, and one without
    words, gives an empty text.  Repeated rows are read each; a page that breaks off is read as far as it goes.
    """
    sent = pages.sparkSession.sparkContext.broadcast(learn_weights(labelled))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sent.value
        for batch in batches:
            for k in range(0, len(batch), 256):
                texts = [extract(html or "", weights) for html in batch.column(1).slice(k, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(c.slice(k, 256) for c in batch.select([0]).columns), pa.array(texts, pa.string())], ["id", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, html_col).mapInArrow(read, f"id {kind}, text string").withColumnRenamed("id", id_col)


def run_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    pages = read_table(spark, root, "pages", ["page_id", "url", "html"])
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return extract_main_text(keyed, pages, "page").select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
