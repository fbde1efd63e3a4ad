"""Tests for the built-in corpus queries on the sample tables, using reference SQL, totals or held-out labels."""

import re
import zlib

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from skyledger.llm import queries
from tests.comparing import DUCKDB_TYPES, assert_dataframe_rows, collect_rows
from tests.llm.corpora import make_corpus_df, read_table_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.repeated_passages,
            queries.REPEATED_PASSAGES_SQL,
            id="repeated_passages",
        ),
        pytest.param(
            queries.benchmark_overlap,
            queries.BENCHMARK_OVERLAP_SQL,
            id="benchmark_overlap",
        ),
        pytest.param(
            queries.similar_documents,
            queries.SIMILAR_DOCUMENTS_SQL,
            id="similar_documents",
        ),
        pytest.param(
            queries.archived_pages, queries.ARCHIVED_PAGES_SQL, id="archived_pages"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = connection.sql(sql)
        result_df = query(spark, sample_dir)
        assert [
            (name, DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes
        ] == list(zip(expected.columns, map(str, expected.types)))
        assert_dataframe_rows(result_df, expected.fetchall())


def test_toxicity_f1_score_on_held_out_documents(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= 0.8


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    languages = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_deduplicated_lines_are_unique(spark, sample_dir):
    rows = collect_rows(queries.deduplicate_lines(spark, sample_dir))
    input_lines = {
        line
        for (text,) in read_table_rows(sample_dir, "documents", "text")
        for line in (text or "").split("\n")
    }
    output_lines = [
        line
        for _, text, _, _ in rows
        for line in (text or "").split("\n")
        if line.strip()
    ]
    assert (
        len(output_lines) == len(set(output_lines)) > 0.85 * len(input_lines)
        and set(output_lines) < input_lines
    )


def test_line_deduplication_uses_no_python_udfs(spark, tmp_path, monkeypatch, capsys):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    make_corpus_df(spark, [(1, "one line"), (2, "one line\nanother")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    result_df = queries.deduplicate_lines(spark, str(tmp_path))
    result_df.explain()
    plans = capsys.readouterr().out
    assert "band0" in plans and not re.search("Python|Arrow|Pandas", plans)
    assert_dataframe_rows(result_df, [(1, "one line", 1, 0), (2, "another", 2, 1)])


def test_shards_store_all_packed_tokens_in_contiguous_slots(spark, sample_dir):
    slots, pieces = (
        query(spark, sample_dir).collect()
        for query in (queries.training_slots, queries.packed_pieces)
    )
    assert sorted(row.slot for row in slots) == list(
        range(len({piece.sequence_id for piece in pieces}))
    )
    assert (
        sum(row.n_tokens for row in slots)
        == sum(piece.length for piece in pieces)
        > 0.97 * 4096 * len(slots)
    )
