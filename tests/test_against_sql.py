"""Check each job that is expressible in SQL against its reference query, on sample and synthetic edge-case data."""

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import make_delivery, write_tables
from tests.support.compare import assert_matches_sql
from zonepress.plans import (
    cascades,
    cascades_sql,
    checks,
    checks_sql,
    deliveries,
    deliveries_sql,
    documents,
    documents_sql,
    json_publication,
    json_publication_sql,
    publication,
    publication_sql,
    reports,
    reports_sql,
)

SQL_BY_JOB = {
    deliveries.import_check_file_names: deliveries_sql.FILE_NAME_CHECKS,
    publication.publish_all_tables: publication_sql.ROWS_PER_TABLE,
    publication.publish_from_buckets: publication_sql.FEATURE_DIGEST,
    publication.publish_conform_target: publication_sql.FEATURE_LENGTH_CHECKS,
    publication.publish_base_zoning: publication_sql.BASE_ZONING,
    publication.publish_overlay_areas: publication_sql.OVERLAY_AREAS,
    publication.publish_overlay_lines: publication_sql.OVERLAY_LINES,
    publication.publish_overlay_points: publication_sql.OVERLAY_POINTS,
    publication.publish_zoning_labels: publication_sql.ZONING_LABELS,
    publication.publish_access_areas: publication_sql.ACCESS_AREAS,
    publication.publish_access_lines: publication_sql.ACCESS_LINES,
    publication.publish_access_points: publication_sql.ACCESS_POINTS,
    publication.publish_access_labels: publication_sql.ACCESS_LABELS,
    publication.publish_perimeters: publication_sql.PERIMETERS,
    publication.publish_perimeter_labels: publication_sql.PERIMETER_LABELS,
    publication.publish_transfer_metadata: publication_sql.TRANSFER_METADATA,
    json_publication.json_base_zoning: json_publication_sql.BASE_ZONING,
    json_publication.json_base_zoning_first_version: json_publication_sql.BASE_ZONING_FIRST_VERSION,
    json_publication.json_base_zoning_all_reachable: json_publication_sql.BASE_ZONING_ALL_REACHABLE,
    json_publication.json_overlay_areas: json_publication_sql.OVERLAY_AREAS,
    json_publication.json_overlay_lines: json_publication_sql.OVERLAY_LINES,
    json_publication.json_overlay_points: json_publication_sql.OVERLAY_POINTS,
    json_publication.json_access_areas: json_publication_sql.ACCESS_AREAS,
    json_publication.json_access_lines: json_publication_sql.ACCESS_LINES,
    json_publication.json_access_points: json_publication_sql.ACCESS_POINTS,
    documents.nested_feature_documents: documents_sql.NESTED_DOCUMENTS,
    documents.document_tree_json: documents_sql.DOCUMENT_TREES,
    cascades.cascade_paths: cascades_sql.PATHS,
    cascades.cascade_longest: cascades_sql.LONGEST_PATHS,
    cascades.cascade_maximal: cascades_sql.CASCADES,
    cascades.cascade_edge_chains: cascades_sql.EDGE_CHAINS,
    cascades.cascade_reachable: cascades_sql.REACHABLE,
    cascades.cascade_cycles: cascades_sql.CYCLES,
    documents.document_roots: documents_sql.PRIMARY_DOCUMENTS,
    documents.document_relay_edges: documents_sql.CHAINED_EDGES,
    documents.document_groups: documents_sql.DOSSIERS,
    documents.document_json: documents_sql.ALL_DOCUMENTS_JSON,
    documents.document_graph_json: documents_sql.GRAPH_JSON,
    documents.feature_document_links: publication_sql.FEATURE_DOCUMENTS,
    cascades.type_document_closure: cascades_sql.TYPE_CLOSURE,
    cascades.type_document_ids: cascades_sql.IDS_PER_TYPE,
    cascades.cascade_lost_documents: cascades_sql.LOST_DOCUMENTS,
    documents.document_impact: documents_sql.DOCUMENT_IMPACT,
    documents.document_duplicates: documents_sql.DUPLICATE_DOCUMENTS,
    checks.check_dataset_numbers: checks_sql.DATASET_NUMBERS,
    checks.check_code_domains: checks_sql.INVALID_CODES,
    checks.check_orphan_references: checks_sql.ORPHAN_REFERENCES,
    checks.check_publication_widths: checks_sql.OVERLONG_VALUES,
    checks.check_capture_rules: checks_sql.RULE_VIOLATIONS,
    checks.check_duplicate_object_ids: checks_sql.DUPLICATE_OBJECT_IDS,
    checks.check_merged_features: checks_sql.MERGE_GROUPS,
    checks.check_unused_objects: checks_sql.UNUSED_OBJECTS,
    checks.capture_load_audit: checks_sql.LOAD_AUDIT,
    checks.quality_scorecard: checks_sql.SCORECARD,
    reports.municipality_legend: reports_sql.LEGEND,
    reports.decode_feature_codes: reports_sql.DECODED_FEATURES,
    reports.approx_most_cited_documents: reports_sql.MOST_CITED_DOCUMENTS,
    json_publication.json_all_layers: json_publication_sql.ROWS_PER_TABLE,
    cascades.cascade_chains_by_source: cascades_sql.CHAINS_BY_SOURCE,
    documents.document_json_positional: documents_sql.POSITIONAL_JSON,
}

EDGE_CASE_NAMES = [
    "2400_a",
    "2401_a",
    "2622",
    "2623_a",
    "240101.xtf",
    "24",
    "",
    " 2401",
    "25x2",
    "２５１７",
    "+240",
    "-240",
    "0999",
]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    files = [
        make_delivery(file_id, None, name)
        for file_id, name in enumerate(EDGE_CASE_NAMES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        transfer_file=files * 2,
        **generate_edge_case_tables(seed=3)
    )


@pytest.fixture(scope="module")
def comparisons(spark, sample, awkward, run_ahead):
    def compare(job, tables):
        folder = {"sample": sample, "awkward": awkward}[tables]
        assert_matches_sql(job(spark, folder), folder, SQL_BY_JOB[job])

    return run_ahead(compare)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons(job=job, tables=tables)
