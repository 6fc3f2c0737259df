"""Tests for the corpus pipeline, running each stage on the output of the previous one."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from meterlake.sources import files
from meterlake.sources.scratch import materialize, new_scratch_path
from tests.llm.corpus import documents, edge_case_rows, random_text, table

# Synthetic benchmark item.
BENCHMARK_ITEM = random_text("item", 30)


def write_benchmark(folder):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    write_benchmark(tmp_path)
    repeated_lines = "\n".join(random_text(("line", n), 20) for n in range(4))
    rows = [
        (1, repeated_lines),
        (2, repeated_lines),
        (3, f"{random_text(3, 60)}\n{repeated_lines}"),
        (4, random_text("near", 100)),
        (5, random_text("near", 104)),
        (6, f"{random_text(6, 60)} {BENCHMARK_ITEM}"),
        (7, "too short"),
        *edge_case_rows(),
    ]
    docs_df, dropped_by_stage = documents(spark, rows), {}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert filtered_df.dtypes == docs_df.dtypes
        ids_before, ids_after = (
            Counter(row.doc_id for row in df.collect()) for df in (docs_df, filtered_df)
        )
        docs_df, dropped_by_stage[name] = filtered_df, set(ids_before - ids_after)

    assert dropped_by_stage == {
        "quality_rules": {7, 9000, 9001, 9002, None},
        "line_dedup": {2},
        "ngram_jaccard_join": {5, 9003},
        "benchmark_decontamination": {6},
    }
    assert docs_df.filter("doc_id = 3").first().text == random_text(3, 60)
    first_chunks = (
        pack_stage(spark, docs_df, str(tmp_path)).filter("token_start = 0").collect()
    )
    assert Counter(chunk.doc_id for chunk in first_chunks) == ids_after


def test_run_cleans_up_intermediate_tables_and_preserves_input(spark, tmp_path):
    write_benchmark(tmp_path)
    rows = [
        (1, random_text("near", 100)),
        (2, random_text("near", 104)),
        (3, f"{random_text(3, 60)} {BENCHMARK_ITEM}"),
        (4, random_text(4, 60)),
    ]
    pq.write_table(table(rows), tmp_path / "documents.parquet")
    scratch_glob = f"{new_scratch_path(spark, 'rows').rpartition('/')[0]}/*"
    initial_table_count = files.count_glob_matches(spark, scratch_glob)

    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(chunk.doc_id for chunk in chunks_df.collect()) == [1, 4]
    assert files.count_glob_matches(spark, scratch_glob) == initial_table_count + 1
    assert pq.read_table(tmp_path / "documents.parquet") == table(rows)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_benchmark(tmp_path)
    pq.write_table(table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
