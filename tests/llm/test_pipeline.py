"""End-to-end pipeline tests on a synthetic corpus with documents for each stage to remove."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from skyledger.llm.corpus import DOCUMENT_COLUMNS
from skyledger.workspace import materialize
from tests.comparing import collect_rows
from tests.llm.corpora import make_corpus_df, generate_text, generate_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC = set(range(40))
COPY = 200
SHARES_A_LINE = 201
REWRAPPED = 202
LEAK = 203
REPEATED = 204


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return the document rows and the directory containing the labels and benchmark. Toxic terms are synthetic."""
    rng = random.Random(1)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = {
        doc_id: generate_text(rng, 60) + " zorb quux blarg" * (doc_id in TOXIC)
        for doc_id in range(200)
    }
    benchmark_text = generate_text(rng, 20)
    words = texts[102].split()
    texts[COPY], texts[SHARES_A_LINE] = texts[100], f"{texts[101]}!\na line of its own"
    texts[REWRAPPED] = "\n".join(
        " ".join(words[start : start + 20]) for start in (0, 20, 40)
    )
    texts[LEAK] = " ".join([*generate_words(rng, 20_000), benchmark_text])
    texts[REPEATED] = generate_text(rng, 20_000)
    texts |= {205: None, 206: "", 207: " \n", None: "without an id"}
    docs = [
        (doc_id, text, None, "made up", len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(200)]
    make_corpus_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_corpus_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    make_corpus_df(spark, [], SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    return [*docs, docs[REPEATED]], data_dir


def test_each_stage_removes_only_expected_documents(spark, corpus):
    rows, data_dir = corpus
    conflicting_columns = dict.fromkeys(
        ["score", "toxic", "dropped_lines", "component_id", "hits", "start"], lit("x")
    )
    docs_df, remaining_ids = make_corpus_df(spark, rows, SCHEMA), [
        row[0] for row in rows
    ]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, [COPY], [REWRAPPED, REPEATED], [LEAK]]
    ):
        docs_df = materialize(
            stage(spark, docs_df.withColumns(conflicting_columns), data_dir)
        )
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert (
            docs_df.schema == make_corpus_df(spark, [], SCHEMA).schema
            and tuple(docs_df.columns) == DOCUMENT_COLUMNS
        )
        assert sorted((row[0] for row in collect_rows(docs_df)), key=str) == sorted(
            remaining_ids, key=str
        )
    assert set(collect_rows(docs_df)) - set(rows) == {
        (SHARES_A_LINE, "a line of its own", None, "made up", 17)
    }

    pieces_df = corpus_pipeline.pack_documents(
        spark, docs_df.withColumns(conflicting_columns), data_dir
    )
    assert {piece.doc_id for piece in pieces_df.collect()} == set(remaining_ids)


def test_empty_input_returns_no_pieces(spark, corpus):
    assert corpus_pipeline.run(spark, corpus[1]).isEmpty()
