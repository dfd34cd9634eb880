"""Test that each pipeline stage's output feeds the next. The email address used is fictitious."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barrelbook.llm.packing import TOKENIZER_FILE
from barrelbook.llm.tokens import get_vocabulary_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    to_document_rows,
    split_on_whitespace,
)
from tests.support import assert_same_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = make_random_text(100, 60)
    duplicated_text = make_random_text(101, 300)
    clean_rows = [
        row for row in make_edge_case_rows() if len(split_on_whitespace(row[1])) >= 10
    ]
    overlapping_rows = [
        (3, f"{make_random_text(3, 80)}:{passage}"),
        (4, f"{passage};{make_random_text(4, 80)}"),
    ]
    pii_row = (5, f"{make_random_text(5, 40)} ann@mail.example")
    expected_by_stage = {
        "quality_rules": [
            *clean_rows,
            (1, duplicated_text),
            (2, f"{duplicated_text} too"),
            *overlapping_rows,
            pii_row,
        ]
    }
    clean_rows = [*dict.fromkeys(clean_rows), (1, duplicated_text)]
    expected_by_stage["near_duplicates"] = [*clean_rows, *overlapping_rows, pii_row]
    clean_rows += [
        (3, f"{make_random_text(3, 80)}:"),
        (4, f";{make_random_text(4, 80)}"),
    ]
    expected_by_stage["repeated_passages"] = [*clean_rows, pii_row]
    expected_by_stage["personal_data"] = [
        *clean_rows,
        (5, f"{make_random_text(5, 40)} [EMAIL]"),
    ]

    rows = [
        *make_edge_case_rows(),
        *expected_by_stage["quality_rules"][-5:],
        (6, "buy now " * 40),
    ]
    docs = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "packing":
            assert_same_rows(docs, to_document_rows(expected_by_stage[name]))

    tokenizer = Tokenizer.from_file(get_vocabulary_path(TOKENIZER_FILE))
    expected_chunks = []
    for doc_id, text in expected_by_stage["personal_data"]:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected_chunks += [
            (doc_id, start, ids[start : start + 2048].tobytes())
            for start in range(0, len(ids), 2048)
        ]
    assert_same_rows(docs.select("doc_id", "start", "token_ids"), expected_chunks)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, make_random_text(1, 30)), (2, make_random_text(1, 30)), (3, None)]],
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "sequence_id", "offset"
    )
    assert_same_rows(packed_df, [(1, 0, 0)] if rows else [])
