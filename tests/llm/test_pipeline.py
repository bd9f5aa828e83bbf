from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from airtally.llm.queries import BYTE_TOKENIZER
from airtally.llm.session import read_table, scratch_tables
from airtally.runtime import get_shared_folder
from airtally.sources import files
from tests.llm import test_near_dedup, test_substring_dedup
from tests.llm.support import (
    count_rows,
    create_documents_df,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    words,
)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, sample, tmp_path
):
    pieces = (
        corpus_pipeline.run(spark, sample_dir, str(tmp_path)).orderBy("start").collect()
    )
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == read_table(spark, sample_dir, "documents").dtypes
        for df in stage_dfs
    )
    classified, rule_filtered, near_deduped, substring_deduped = (
        dict(count_rows(df, "doc_id", "text").keys()) for df in stage_dfs
    )

    assert (
        dict(sample).items()
        > classified.items()
        > rule_filtered.items()
        > near_deduped.items()
    )
    labels = count_rows(read_table(spark, sample_dir, "labels"), "doc_id", "quality")
    assert (
        np.mean([(doc_id in rule_filtered) == quality for doc_id, quality in labels])
        > 0.95
    )
    assert near_deduped.keys() == {
        row[0]
        for row in test_near_dedup.brute_force_dedup(list(rule_filtered.items()))
        if row[3]
    }
    expected_texts = {
        row[0]: row[3]
        for row in test_substring_dedup.brute_force(list(near_deduped.items()), 35)
        if row[3]
    }
    assert {
        doc_id: " ".join(words(text)) for doc_id, text in substring_deduped.items()
    } == expected_texts
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()

    packed_ids = defaultdict(list)
    for piece in pieces:
        packed_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert packed_ids == {
        doc_id: [*encode_with_reference_tokenizer(BYTE_TOKENIZER, text), 1]
        for doc_id, text in substring_deduped.items()
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_stage_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, sample_dir, sample, name
):
    clean_rows = [(None if doc_id % 2 else 77, text) for doc_id, text in sample[:10]]
    docs_df = create_documents_df(spark, make_edge_case_rows() + clean_rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, sample_dir)
    passthrough_columns = [
        f"`{column}`" for column in docs_df.columns if column != "text"
    ]
    assert result_df.dtypes == docs_df.dtypes
    assert (
        Counter()
        < count_rows(result_df, *passthrough_columns)
        < count_rows(docs_df, *passthrough_columns)
    )
    assert (
        count_rows(result_df, "doc_id")[None,] > 1
        and count_rows(result_df, "doc_id")[77,] > 1
    )


def test_empty_input_produces_empty_output(spark, sample_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, create_documents_df(spark, []), sample_dir).collect() == []


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    initial_paths = files.children(spark, get_shared_folder(spark))
    with pytest.raises(ZeroDivisionError), scratch_tables(spark) as materialize:
        materialize(spark.range(3)).count() / 0
    assert set(files.children(spark, get_shared_folder(spark))) <= set(initial_paths)
