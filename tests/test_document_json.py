"""Tests for the JSON output of documents in the reference graph. All rows are synthetic."""

from tests.support.builders import make_edges
from tests.support.compare import assert_matches_sql, get_executed_plan
from zonepress.plans import documents_sql
from zonepress.plans.documents import document_graph_json


def test_highly_compressed_documents_are_not_broadcast(spark, source):
    folder = source(
        legal_document=[dict(bemerkungen="remark " * 140)] * 12_000,
        document_edge=make_edges((1, 2), (2, -1), (None, 3)),
    )
    result_df = document_graph_json(spark, folder)
    assert "BroadcastExchange" not in get_executed_plan(result_df)
    assert_matches_sql(result_df, folder, documents_sql.GRAPH_JSON)
