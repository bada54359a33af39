"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size

from barcast.llm.decontamination import contamination_report
from barcast.llm.frames import broadcast_if_small
from barcast.llm.html_extraction import (
    extract_main_text,
    fit_block_classifier,
    create_synthetic_blocks,
)
from barcast.llm.license_scan import scan_licenses
from barcast.llm.line_dedup import remove_duplicate_lines
from barcast.llm.near_dedup import near_duplicate_groups
from barcast.llm.packing import pack_documents
from barcast.llm.quality_classifier import (
    DEFAULT_QUALITY_THRESHOLD,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from barcast.llm.quality_rules import apply_quality_rules, fit_log_ratios
from barcast.llm.secret_scan import (
    fit_secret_classifier,
    scan_secrets,
    create_synthetic_findings,
)
from barcast.llm.sharding import shard_by_bytes
from barcast.llm.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 40
NUM_FOLDS = 5


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token windows that each match the corpus's source mixture."""
    return checksummed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate such as menus, ads and comments."""
    return extract_main_text(
        read_table(spark, data_dir, "pages"),
        fit_block_classifier(create_synthetic_blocks(spark)),
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that pass the heuristic rules and have n-grams similar to those of documents labelled good."""
    documents = read_table(spark, data_dir, "documents")
    trusted_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    trusted = documents.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")
    return apply_quality_rules(documents, fit_log_ratios(trusted, documents))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.75 on five-word shingles, marking each group's smallest id `kept`."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards balanced by byte size."""
    return shard_by_bytes(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one character edit of an earlier line, or one word edit if both have at least ten words."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_lines(documents, count_as="n_removed_lines")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents for keys, tokens and passwords."""
    return scan_secrets(
        read_table(spark, data_dir, "documents"),
        fit_secret_classifier(create_synthetic_findings(spark)),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate and identify license texts and notices in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality line by line, using a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(documents, quality_model(documents, data_dir))
    predicted = (
        (col("score") >= DEFAULT_QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    n_bad_lines = (
        size(F.filter("line_scores", lambda prob: prob < 0.5))
        .cast("long")
        .alias("n_bad_lines")
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, n_bad_lines
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 75% of a benchmark item's five-word shingles."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Fit the line classifier on the labels in `data_dir`, excluding the 20% held out for evaluation."""
    return fit_quality_model(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~_is_held_out()),
    )


def checksummed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into pieces and add a CRC32 checksum of `ids`. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    pieces = pack_documents(
        documents,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
