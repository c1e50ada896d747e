import pytest

import corpus_pipeline
from tallyfall.llm import queries
from tallyfall.llm.__main__ import QUERIES, main
from tallyfall.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, write_corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path, piece_library):
    benchmark_item = generate_text(200, 30)
    footer = generate_text(201, 12)
    article = generate_text(202, 3000)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(
            (doc_id, f"{generate_text(doc_id, 60)}\n{footer}")
            for doc_id in range(100, 105)
        ),
        (110, f"{generate_text(110, 60)}\n{footer}".upper()),
        (120, article),
        (121, article + " The end."),
        (130, f"{generate_text(130, 500)} {benchmark_item} {generate_text(131, 500)}"),
    ]
    corpus_dir = write_corpus(tmp_path, rows, items=[(0, benchmark_item), (1, None)])
    docs = source_df = queries.read_table(spark, corpus_dir, "documents")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        docs = materialize(stage(spark, docs, corpus_dir), name)
        results.append(sorted(docs.collect(), key=lambda row: row.doc_id or 0))
    filtered, line_deduped, doc_deduped, decontaminated, encoded = results

    def get_doc_ids(stage_rows):
        return [row.doc_id for row in stage_rows]

    assert (
        get_doc_ids(filtered)
        == get_doc_ids(line_deduped)
        == [None, 15, 50, 50, 51, 51, 100, 101, 102, 103, 104, 120, 121, 130]
    )
    assert get_doc_ids(row for row in line_deduped if footer in row.text) == [104]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert get_doc_ids(doc_deduped) == [
        None,
        15,
        50,
        51,
        51,
        100,
        101,
        102,
        103,
        104,
        120,
        130,
    ]
    assert (
        get_doc_ids(decontaminated)
        == get_doc_ids(encoded)
        == get_doc_ids(doc_deduped)[:-1]
    )
    assert sorted(row.ids for row in encoded) == sorted(
        piece_library.encode(row.text) for row in decontaminated
    )


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert (
        query(
            spark, write_corpus(tmp_path, [], items=[(0, generate_text(0, 20))])
        ).collect()
        == []
    )


def test_cli_runs_query_and_writes_output(spark, tmp_path):
    main(
        [
            "token_counts",
            write_corpus(tmp_path, [(7, "Hello")]),
            str(tmp_path / "counts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).collect() == [(7, 5, 1, False)]
