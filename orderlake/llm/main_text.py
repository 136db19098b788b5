"""The main text of web pages: which parts of a page are the article, by boosted trees over its nodes.

The trees are learnt from made-up pages (``page_layouts``) and say for every node how likely it holds main text.
Nodes are not judged alone: a block can only be kept together with everything around it, and an element only
with something in it. Among all choices that agree with this, the likeliest is taken, from the leaves up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.boosted_trees import BoostedTrees
from orderlake.llm.page_layouts import MARK, marked_pages
from orderlake.llm.page_nodes import Page, node_features
from orderlake.tables import read_table

#: Made-up pages to learn from; they have about 60 nodes each.
TRAINING_PAGES = 800
#: Pages whose nodes are judged together.
PAGES_AT_ONCE = 64


def _holds_main_text(page: Page) -> list[bool]:
    """Labels of a made-up page's nodes; takes the marks out of its texts."""
    holds = [False] * len(page.texts)
    for n in range(len(holds) - 1, 0, -1):
        if page.texts[n] and MARK in page.texts[n]:
            holds[n] = True
            page.texts[n] = page.texts[n].replace(MARK, "")
        holds[page.parent[n]] |= holds[n]
    return holds


def learnt_trees(pages: int = TRAINING_PAGES, seed: int = 1) -> BoostedTrees:
    read = [Page(html) for html in marked_pages(pages, seed)]
    labels = np.array([label for page in read for label in _holds_main_text(page)], float)
    return BoostedTrees(node_features(read), labels)


def chosen_nodes(page: Page, odds: list[float]) -> list[bool]:
    """The likeliest choice of nodes in which kept nodes have kept parents, and kept elements a kept child.

    The root is always open; a page may still keep nothing.
    """
    size = len(odds)
    gain = [-math.inf if text is None else 0.0 for text in page.texts]  # of the best choice below a kept node
    total = [0.0] * size
    for n in range(size - 1, 0, -1):
        total[n] = odds[n] + gain[n]
        parent = page.parent[n]
        # Children that gain add up; without one, the least costly child would have to be kept.
        if total[n] > 0:
            gain[parent] = max(gain[parent], 0.0) + total[n]
        elif gain[parent] < 0:
            gain[parent] = max(gain[parent], total[n])
    kept = [False] * size
    kept[0] = gain[0] > 0
    least = {}
    for n in range(1, size):
        parent = page.parent[n]
        if kept[parent]:
            kept[n] = total[n] > 0
            if gain[parent] <= 0 and total[n] == gain[parent] and parent not in least:
                kept[n], least[parent] = True, n
    return kept


def main_texts(pages: list[str], trees: BoostedTrees) -> list[str]:
    """The main text of each page, its blocks on lines of their own."""
    read = [Page(html) for html in pages]
    odds, first, found = trees.log_odds(node_features(read)).tolist(), 0, []
    for page in read:
        kept = chosen_nodes(page, odds[first:first + len(page.texts)])
        first += len(page.texts)
        found.append("\n".join(text for text, keep in zip(page.texts, kept, strict=True) if text and keep))
    return found


def _extract(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = sent.value
        for batch in batches:
            for row in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(row, PAGES_AT_ONCE)
                texts = main_texts([html or "" for html in part.column("html").to_pylist()], trees)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return run


def extracted_pages(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` to ``page_id, url, text, n_chars``, one row per input row.

    Character references are decoded, white space within a block becomes one blank, and blocks are joined by line feeds in
    page order. Null, empty and textless pages, and those without main text, have an empty ``text``. Repeated rows
    stay, and null ids and URLs are passed on. Other columns are ignored.
    """
    trees = pages.sparkSession.sparkContext.broadcast(learnt_trees())  # some 60 kB, whatever the input
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        _extract(trees), "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages of a data folder."""
    return extracted_pages(read_table(spark, data_dir, "pages"))
