"""Check the corpus queries against their reference SQL."""

import pytest

from gridtally.llm import queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.repeated_passages, queries.REPEATED_PASSAGES_SQL, id="passages"
        ),
        pytest.param(
            queries.near_duplicate_embeddings,
            queries.NEAR_DUPLICATE_EMBEDDINGS_SQL,
            id="embeddings",
        ),
        pytest.param(queries.archived_pages, queries.ARCHIVED_PAGES_SQL, id="pages"),
    ],
)
def test_query_matches_reference_sql(spark, datasets, query, statement):
    assert_matches_sql(
        query(spark.newSession(), datasets / "sf0.01"), statement, datasets / "sf0.01"
    )
