"""Test that each pipeline stage removes exactly the bad records seeded for it."""

import pyarrow as pa
import pytest

import corpus_pipeline
from barcast.llm.tables import read_table
from barcast.session import stage
from tests.llm.corpus import (
    make_df,
    make_low_quality_text,
    make_prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
ITEM = make_prose("item", 20)
BOILERPLATE = make_prose("boilerplate", 20)
CLEAN_TEXTS = {n: f"{make_prose(n, 120, 15 + 3 * n)}\n{BOILERPLATE}" for n in range(40)}
CLEAN_TEXTS |= {None: make_prose("no id"), 50: make_prose("long", 30_000)}
BAD_TEXTS_BY_STAGE = {
    "quality_classifier": {n: make_low_quality_text(n) for n in range(100, 130)}
    | {130: None, 131: ""},
    "line_dedup": {200: CLEAN_TEXTS[3], 201: CLEAN_TEXTS[4].replace(".", "..")},
    "near_dedup": {
        300: CLEAN_TEXTS[5].removesuffix(BOILERPLATE).replace("\n", " ") + "One more."
    },
    "decontamination": {400: f"{make_prose(400)} {ITEM} {make_prose(401)}"},
    "packing": {},
}


def write_folder(spark, data_dir, texts: list[tuple]) -> str:
    rows = [
        (n, text, None, f"source {n % 3}" if n else None, None) for n, text in texts
    ]
    labels = [(n, int(n < 100), 0) for n, _ in texts if n and n < 200]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = [
        *CLEAN_TEXTS.items(),
        (7, CLEAN_TEXTS[7]),
        *(
            row
            for bad_texts in BAD_TEXTS_BY_STAGE.values()
            for row in bad_texts.items()
        ),
    ]
    return write_folder(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_each_stage_removes_only_its_bad_records(spark, folder):
    documents = with_conflicting_columns(read_table(spark, folder, "documents"))
    expected_ids = {row.doc_id for row in documents.collect()}
    assert [name for name, _ in corpus_pipeline.STAGES] == list(BAD_TEXTS_BY_STAGE)
    for name, transform in corpus_pipeline.STAGES:
        input_df, documents = documents, stage(transform(spark, documents, folder))
        expected_ids -= set(BAD_TEXTS_BY_STAGE[name])
        assert {row.doc_id for row in documents.collect()} == expected_ids, name
        assert name == "packing" or documents.dtypes == input_df.dtypes
    packing_input = input_df.collect()
    assert len(packing_input) == len(CLEAN_TEXTS)
    assert [row.doc_id for row in packing_input if BOILERPLATE in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in packing_input)


def test_line_dedup_removes_lines_differing_by_one_word(spark, folder):
    original = make_prose("original", 60)
    unique_line = make_prose("own", 20)
    first, second, third = map(str.split, original.split("\n"))
    # Synthetic word edits: one substitution, one deletion and one insertion.
    edited_lines = [*first[:5], "replaced", *first[6:]], second[1:], [*third, "added"]
    rows = [(1, original), (2, "\n".join([*map(" ".join, edited_lines), unique_line]))]
    deduped_df = corpus_pipeline.deduplicate_lines(
        spark, make_df(spark, rows, DOCUMENTS_SCHEMA), folder
    )
    assert sorted(deduped_df.select("doc_id", "text").collect()) == [
        (1, original),
        (2, unique_line),
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_folder(spark, tmp_path, []))
    assert pieces_df.collect() == [] and "sequence_id" in pieces_df.columns


def test_resumes_after_failure_and_recomputes_when_input_changes(
    spark, tmp_path, monkeypatch
):
    executed_stages, failing_stages = [], {"second"}

    def make_filter_stage(name: str, doc_id: int) -> tuple:
        def transform(_spark, documents, _data_dir):
            executed_stages.append(name)
            filtered_df = stage(documents.filter(f"doc_id != {doc_id}"))
            return (
                filtered_df.filter("isnull(raise_error('stopped by the test'))")
                if name in failing_stages
                else filtered_df
            )

        return name, transform

    def run_and_collect_ids() -> list[int]:
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, data_dir, f"{tmp_path}/stages"
            ).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage("first", 1), make_filter_stage("second", 2)],
    )
    data_dir = write_folder(spark, tmp_path, [(n, make_prose(n)) for n in (1, 2, 3)])
    with pytest.raises(Exception, match="stopped by the test"):
        run_and_collect_ids()
    failing_stages.clear()
    assert run_and_collect_ids() == run_and_collect_ids() == [
        3
    ] and executed_stages == ["first", "second", "second"]

    make_df(spark, [(4, make_prose(4))], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    assert run_and_collect_ids() == [3, 4] and executed_stages[3:] == [
        "first",
        "second",
    ]
