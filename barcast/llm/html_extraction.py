"""Extract the main text of web pages with a decision tree that classifies text blocks as content or boilerplate.

The features include the word count and link density of each block and its two neighbours. These can't distinguish a
one-word paragraph from a label, or a comment from the article, so features of the enclosing markup are used as well.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barcast.llm.frames import literal_table
from barcast.llm.html_blocks import (
    FEATURES,
    extract_block_features,
    extract_text_blocks,
)
from barcast.llm.html_examples import generate_labelled_blocks
from barcast.llm.trees import Forest, fit_forest
from barcast.llm.words import to_text_buffer, counts_to_offsets, text_udf


def create_synthetic_blocks(spark: SparkSession) -> DataFrame:
    """Create a few thousand synthetic labelled blocks, for use when no labelled crawl data is available."""
    return literal_table(
        spark,
        generate_labelled_blocks(),
        ", ".join([*(f"{name} double" for name in FEATURES), "label boolean"]),
    )


def fit_block_classifier(
    labelled_blocks: DataFrame, max_depth: int = 10, max_rows: int = 100_000
) -> Forest:
    """Fit one decision tree on at most `max_rows` rows of `html_blocks.FEATURES`; `label` is true for main text."""
    return fit_forest(labelled_blocks, FEATURES, 1, max_depth, max_rows)


def extract_main_text(pages: DataFrame, classifier: Forest) -> DataFrame:
    """Replace each page's `html` with its main `text` (one line per block) and `n_chars` (length in code points).

    Other columns are preserved unless they have these names. Null pages, empty pages and pages without an article
    produce empty text. Malformed markup is parsed much as a browser would parse it. Pages are processed independently,
    with no shuffle.
    """

    def extract_batch(values: pa.Array) -> pa.Array:
        page_blocks = [
            extract_text_blocks(html.decode(errors="replace"))
            for html in to_text_buffer(values).to_arrow().to_pylist()
        ]
        features = np.array(
            [row for blocks in page_blocks for row in extract_block_features(blocks)],
            float,
        )
        is_main = classifier.chances(features.reshape(-1, len(FEATURES))) >= 0.5
        page_masks = np.split(
            is_main, counts_to_offsets([len(blocks) for blocks in page_blocks])[1:-1]
        )
        main_blocks = (
            compress(blocks, mask) for blocks, mask in zip(page_blocks, page_masks)
        )
        return pa.array(
            ["\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )

    extracted = pages.withColumn(
        "text", text_udf(extract_batch, "string")("html")
    ).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("long"))
