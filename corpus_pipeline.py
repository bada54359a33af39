"""From raw documents to packed training windows: filter by quality, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output documents and the data directory, which also holds the
quality labels and the benchmark. Every stage except the last preserves the document schema.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barcast.llm.decontamination import drop_contaminated
from barcast.llm.line_dedup import remove_duplicate_lines
from barcast.llm.near_dedup import drop_near_duplicates
from barcast.llm.packing import assemble_sequences
from barcast.llm.quality_classifier import drop_low_quality
from barcast.llm.queries import checksummed_pieces, quality_model
from barcast.llm.tables import read_table, fingerprint_tables
from barcast.session import build_session, new_run_folder, working_tables
from barcast.sources.stored_table import has_output, overwrite_table, read_output


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the line classifier rejects, including those with null text or no words."""
    return drop_low_quality(docs, quality_model(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines, drop the documents this empties, and update `n_chars`."""
    deduplicated = remove_duplicate_lines(docs, drop_emptied=True)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Documents with no words or no id are never clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item. Null or empty text never matches."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into training window segments with a fixed source mixture, treating null text as empty."""
    return checksummed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, checkpointing each stage's output to Parquet.

    Outputs go under `stage_dir`, by default a new run directory in shared storage. A stage's working tables are
    removed when it ends. A rerun with the same `stage_dir` resumes after the last completed stage, or starts over
    if an input table has changed. Use a new `stage_dir` after changing the stages or the tokenizer.
    """
    stage_dir = stage_dir or new_run_folder(spark, "corpus")
    input_fingerprint = fingerprint_tables(
        spark, sf_dir, "documents", "labels", "benchmark"
    )
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, run_stage in STAGES:
        path = f"{stage_dir}/input-{input_fingerprint}/{stage_name}"
        if not has_output(spark, path):
            with working_tables(spark):
                overwrite_table(path, run_stage(spark, docs, sf_dir))
        docs = read_output(spark, path)
    return docs


def main() -> None:
    """Run the pipeline and write one row of token ids per window."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of the documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="a new folder for the windows")
    parser.add_argument(
        "--stages",
        help="a folder for each stage's result, from which a stopped run can resume",
    )
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), args.data, args.stages)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
