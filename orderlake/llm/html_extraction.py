"""Extract the main text of web pages by classifying each text block with a decision tree.

The features are the word count and link density of a block and its two neighbours, plus page
section signals from the markup. The tree is trained on a small set of labelled pages.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.decision_tree import Leaf, Split, fit_tree
from orderlake.llm.frames import apply_text_udf
from orderlake.llm.html_blocks import Block, ElementContext, extract_blocks

FEATURES = (
    "in_furniture",
    "in_article",
    "beside_article",
    "is_heading",
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)
MAX_DEPTH = 8
MIN_LEAF = 2

_MAIN_TEXT_MARKER = "\N{PILCROW SIGN}"


@dataclass(frozen=True)
class MainTextExtractor:
    """A decision tree over block `FEATURES` that predicts true for main text blocks."""

    tree: Leaf | Split

    @classmethod
    def fit(
        cls, labelled_pages: DataFrame, max_pages: int = 500
    ) -> "MainTextExtractor":
        """Train on at most ``max_pages`` rows of ``html`` and ``main_text`` (one line per block).

        Nulls are treated as empty strings. With no training blocks, the tree rejects every block.
        """
        pages = labelled_pages.select("html", "main_text").fillna("")
        return cls._of_pages(
            pages.orderBy(F.xxhash64("html", "main_text")).take(max_pages)
        )

    @classmethod
    @cache
    def default(cls) -> "MainTextExtractor":
        """Return an extractor trained on the bundled pages from `load_example_pages`."""
        return cls._of_pages(load_example_pages())

    @classmethod
    def _of_pages(cls, pages: Iterable[tuple[str, str]]) -> "MainTextExtractor":
        features, labels = [extract_block_features([])], []
        for html, main_text in pages:
            blocks, main_lines = extract_blocks(html), set(main_text.split("\n"))
            features.append(extract_block_features(blocks))
            labels += [block.text in main_lines for block in blocks]
        features, labels = np.concatenate(features), np.array(labels, bool)

        # Force the root split. With so few examples, an unconstrained tree would apply the rules
        # for short blocks on pages without article markup to blocks inside articles as well.
        root_feature = FEATURES.index("in_article")
        masks = (features[:, root_feature] == value for value in (0, 1))
        branches = (
            fit_tree(features[mask], labels[mask], MAX_DEPTH, MIN_LEAF)
            for mask in masks
        )
        return cls(Split(root_feature, 0.5, *branches))

    def main_text(self, html: Column) -> Column:
        """Return each page's main text, one block per line, or "" if it has none or is null."""

        def extract_batch(pages: pa.Array) -> pa.Array:
            return pa.array(
                [self.extract(page or "") for page in pages.to_pylist()], pa.string()
            )

        return apply_text_udf(extract_batch, "string", html)

    def extract(self, html: str) -> str:
        """Extract the main text of a single page. See `main_text`."""
        blocks = extract_blocks(html)
        is_main = self.tree.predict(extract_block_features(blocks))
        return "\n".join(block.text for block, keep in zip(blocks, is_main) if keep)


def extract_block_features(blocks: list[Block]) -> np.ndarray:
    """Compute `FEATURES` for each block of a page. Missing neighbours are treated as empty.

    For blocks outside an article, ``beside_article`` is the fraction of the page's words that are
    inside one, excluding boilerplate and comments.
    """
    text_stats = np.array(
        [(0, 0), *((block.words, block.link_density) for block in blocks), (0, 0)]
    )
    flags = np.array([block.setting for block in blocks], bool)
    context = ElementContext(*flags.reshape(-1, len(ElementContext._fields)).T)
    in_boilerplate = context.in_furniture | context.in_comments
    word_counts = text_stats[1:-1, 0] * ~in_boilerplate
    beside_article = (
        ~context.in_article
        * word_counts[context.in_article].sum()
        / max(word_counts.sum(), 1)
    )
    markup_features = [
        in_boilerplate,
        context.in_article,
        beside_article,
        context.is_heading,
    ]
    return np.column_stack(
        [*markup_features, text_stats[1:-1], text_stats[:-2], text_stats[2:]]
    )


def load_example_pages() -> list[tuple[str, str]]:
    """Load hand-labelled (``html``, ``main_text``) pairs covering a few common page layouts."""
    content = (
        files(__package__).joinpath("example_pages.html").read_text(encoding="utf-8")
    )
    pages = []
    for page in re.split(r"<!-- page: .*? -->", content)[1:]:
        main_lines = [
            block.text[1:]
            for block in extract_blocks(page)
            if block.text.startswith(_MAIN_TEXT_MARKER)
        ]
        pages.append((page.replace(_MAIN_TEXT_MARKER, ""), "\n".join(main_lines)))
    return pages
