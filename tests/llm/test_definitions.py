import pytest

from tallyfall.llm import queries
from tallyfall.llm.definitions import LINE_DEDUP_SQL, QUALITY_RULES_SQL
from tests.duck import assert_matches_sql
from tests.llm.corpus import write_corpus


@pytest.mark.parametrize(
    "query, statement",
    [(queries.line_dedup, LINE_DEDUP_SQL), (queries.quality_rules, QUALITY_RULES_SQL)],
    ids=["line dedup", "quality rules"],
)
def test_query_matches_reference_sql(
    spark, tmp_path, mixed_documents, query, statement
):
    corpus_dir = write_corpus(tmp_path, enumerate(text for _, text in mixed_documents))
    assert_matches_sql(query(spark, corpus_dir), statement, corpus_dir)
