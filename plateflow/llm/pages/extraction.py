"""Extract the main text of web pages using a graphical model over the DOM tree.

Whether a block is content depends on its ancestors and descendants. The model connects every node
to its parent, runs belief propagation over the tree, and keeps text whose marginal probability
exceeds a threshold. Pages are independent, so extraction is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from difflib import SequenceMatcher
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm import arrays
from plateflow.llm.corpus import coalesce_empty
from plateflow.llm.pages.dom import Node, node_features, parse_page
from plateflow.llm.pages.starter_set import generate_labelled_pages
from plateflow.llm.pages.tree_model import Forest, TreeModel
from plateflow.llm.workers import prepare_workers

SYNTHETIC_PAGE_COUNT = 1_000


def extract_main_text(
    pages: DataFrame,
    model: TreeModel | None = None,
    threshold: float = 0.5,
    separator: str = " ",
) -> DataFrame:
    """Add a `text` column with the blocks of `html` whose content probability exceeds `threshold`.

    Character references are decoded and whitespace within a block is collapsed. Pages of any
    length or depth are parsed in full, even with malformed markup, and null HTML yields empty text.
    All rows and other columns are preserved; an existing `text` column is overwritten.
    """
    model = model or starter_model()
    prepare_workers(pages.sparkSession)

    def extract(batch: pa.Array) -> pa.Array:
        blocks = extract_content_blocks(
            batch.fill_null("").to_pylist(), model, threshold
        )
        return pa.array(map(separator.join, blocks), pa.string())

    return pages.withColumn("text", F.arrow_udf(extract, "string")("html"))


def fit_content_model(labelled: DataFrame, max_pages: int = 2_000) -> TreeModel:
    """Train on up to `max_pages` hash-sampled rows of `html` and `text` (one block per line)."""
    sample = labelled.select(coalesce_empty("html"), coalesce_empty("text")).orderBy(
        F.xxhash64("html")
    )
    return _fit(sample.limit(max_pages).collect())


@cache
def starter_model() -> TreeModel:
    """Return the default model, trained deterministically on synthetic pages."""
    return _fit(generate_labelled_pages(SYNTHETIC_PAGE_COUNT))


def extract_content_blocks(
    pages: Sequence[str], model: TreeModel, threshold: float = 0.5
) -> list[list[str]]:
    """Return the content blocks of each page in document order."""
    trees = list(map(parse_page, pages))
    marginals = iter(model.marginals(_build_forest(trees)).tolist())
    return [
        [
            node.text
            for node, prob in zip(tree, marginals)
            if node.text and prob > threshold
        ]
        for tree in trees
    ]


def _fit(labelled: Sequence[tuple[str, str]]) -> TreeModel:
    if not labelled:
        raise ValueError("there are no labelled pages")
    trees = [parse_page(html) for html, _ in labelled]
    labels = [_label_nodes(tree, text) for tree, (_, text) in zip(trees, labelled)]
    return TreeModel.fit(_build_forest(trees), np.concatenate(labels))


def _label_nodes(tree: list[Node], text: str) -> np.ndarray:
    """Label text nodes aligned with lines of `text`, and their ancestors, as 1 and others as 0."""
    text_indices = [idx for idx, node in enumerate(tree) if node.text]
    lines = [" ".join(line.split()) for line in text.split("\n")]
    matcher = SequenceMatcher(
        None, [tree[idx].text for idx in text_indices], lines, autojunk=False
    )
    labels = np.zeros(len(tree))
    for start, _, count in matcher.get_matching_blocks():
        labels[text_indices[start : start + count]] = 1
    for idx in reversed(range(len(tree))):
        if labels[idx]:
            labels[tree[idx].parent] = 1
    return labels


def _build_forest(trees: list[list[Node]]) -> Forest:
    offsets = arrays.counts_to_offsets([len(tree) for tree in trees]).tolist()
    parent = np.array(
        [start + node.parent for start, tree in zip(offsets, trees) for node in tree]
    )
    depth = np.array([node.depth for tree in trees for node in tree])
    text_ratio = np.array(
        [len(node.text) / (tree[0].chars or 1) for tree in trees for node in tree]
    )
    features = list(chain.from_iterable(map(node_features, trees)))
    return Forest(parent, depth, np.where(depth > 0, text_ratio, 1), features)
