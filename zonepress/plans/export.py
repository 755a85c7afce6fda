"""Export each loaded municipality as one transfer file that its planners can revise and resubmit.

Objects are sorted and serialised in parallel with a single shuffle, then staged once. The only single-task step is
streaming the serialised bytes into each municipality's output file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepress.functions import geometry
from zonepress.functions.kernels.assembly import assemble_file
from zonepress.functions.sql import let, literal, literal_map
from zonepress.model.capture import (
    CAPTURE_TABLES,
    LINE,
    MODEL_NAME,
    POINT,
    REFERENCE_TARGETS,
)
from zonepress.model.tables import Field, Table, Tables
from zonepress.operators.joins import splittable_join, union_all
from zonepress.session import TEXT_CODEC, new_staging_path, run_concurrently, stage
from zonepress.sources.files import Folder
from zonepress.sources.store import TableStore, replace
from zonepress.sources.tables import Source, open_tables

DROPPED_REFERENCES = Table.of(
    "dropped_reference",
    key=("table_name", "t_id", "column_name"),
    t_datasetname="string",
    table_name="string",
    t_id="bigint",
    column_name="string",
    target_id="bigint",
)

# Topics that group objects in the transfer format, keyed by table name, or by layer prefix for tables with layers.
TOPICS = {
    "legal_document": "Dokumente",
    "document_edge": "Dokumente",
    "plan_document": "Dokumente",
    "plan_perimeter": "Verfahren",
    "plan_office": "Metadaten",
    "data_stock": "Metadaten",
    "grundnutzung": "Zonen",
    "ueberlagernd": "Zonen",
    "erschliessung": "Erschliessung",
    "perimeter": "Verfahren",
}

_XML_HEADER = f'<?xml version="1.0" encoding="UTF-8"?>\n<TRANSFER><HEADERSECTION MODEL="{MODEL_NAME}"/><DATASECTION>'
_XML_FOOTER = "</DATASECTION></TRANSFER>"
_IS_UUID = r"t_ili_tid RLIKE r'\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z'"
_OBJECT_KEY = ["table_name", "t_id"]
_FALLBACK_TID = "table_name || '.' || t_id"
# Line order: `section` orders a file's header, baskets and footer; `step` a basket's start tag, objects and end tag.
_SORT_COLUMNS = ["t_datasetname", "section", "t_basket", "step", "t_id", "table_name"]


def export_transfer_files(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each municipality's captured rows to ``<target>/<dataset>.xtf`` and return the exported objects.

    Invalid and duplicate rows are exported too. An object keeps its id if it is a UUID and unique within the dataset.
    References that do not resolve within the dataset are omitted and logged in the ``dropped_reference`` table of the
    store at ``<target>/_log``. An existing file is replaced only once the new one is fully written.
    """
    tables = open_tables(spark, source)
    folder = Folder(spark, target or new_staging_path(spark, "export")).resolve(".")
    ids = stage(_assign_object_ids(tables), TEXT_CODEC)
    references = stage(_resolve_references(tables, ids), TEXT_CODEC)
    lines = stage(_build_sorted_lines(tables, ids, references), TEXT_CODEC)
    dropped_references = references.filter("target_tid IS NULL").select(
        *DROPPED_REFERENCES.columns
    )
    run_concurrently(
        spark,
        lambda: _write_files(lines, folder),
        lambda: TableStore(spark, f"{folder}/_log").commit(
            replace(dropped_references, DROPPED_REFERENCES)
        ),
    )
    return lines.filter("table_name IS NOT NULL").selectExpr(
        *_OBJECT_KEY,
        "name AS t_datasetname",
        "tid",
        "n_references",
        "n_dropped",
        "text AS object_xml",
    )


def _column_or_null_sql(table: Table, column: str) -> str:
    return column if column in table.columns else f"string(NULL) AS {column}"


def _assign_object_ids(tables: Tables) -> DataFrame:
    def select_id_columns(table: Table) -> DataFrame:
        keys = f"'{table.name}' AS table_name", "t_id", "t_datasetname", "t_basket"
        return tables[table.name].selectExpr(
            *keys,
            _column_or_null_sql(table, "layer"),
            _column_or_null_sql(table, "t_ili_tid"),
        )

    rows = union_all(map(select_id_columns, CAPTURE_TABLES.values()))
    unique_uuids = (
        rows.filter(_IS_UUID)
        .groupBy("t_datasetname", "t_ili_tid")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("min(struct(table_name, t_id)) AS holder"),
        )
        .filter("n_rows = 1")
        .select("holder.*", "t_ili_tid")
    )
    joined = rows.drop("t_ili_tid").join(unique_uuids, _OBJECT_KEY, "left")
    return joined.selectExpr(
        *rows.columns[:-1], f"coalesce(t_ili_tid, {_FALLBACK_TID}) AS tid"
    )


def _resolve_references(tables: Tables, ids: DataFrame) -> DataFrame:
    """Return every non-null reference, with ``target_tid`` set if it resolves within its dataset and layer."""

    def unpivot_references(table: Table) -> DataFrame:
        map_entries_sql = ", ".join(
            f"'{field.name}', {field.name}" for field in table.references
        )
        columns = (
            f"'{table.name}' AS table_name",
            "t_id",
            "t_datasetname",
            "t_basket",
            _column_or_null_sql(table, "layer"),
        )
        return tables[table.name].selectExpr(
            *columns, f"explode(map({map_entries_sql})) AS (column_name, target_id)"
        )

    references = union_all(
        unpivot_references(table)
        for table in CAPTURE_TABLES.values()
        if table.references
    )
    references = references.filter("target_id IS NOT NULL").withColumn(
        "target_table", F.expr(f"{literal_map(REFERENCE_TARGETS)}[column_name]")
    )
    targets = ids.drop("t_basket").withColumnsRenamed(
        {"table_name": "target_table", "t_id": "target_id", "layer": "its_layer"}
    )
    resolved = splittable_join(
        references, targets, ["target_id", "target_table", "t_datasetname"], "left"
    )
    target_tid_sql = "IF(layer != its_layer, NULL, tid) AS target_tid"
    return resolved.selectExpr(*DROPPED_REFERENCES.columns, "t_basket", target_tid_sql)


def _escape_xml_sql(text: str) -> str:
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ('"', "&quot;"),
        ("\r", "&#13;"),
    ):
        text = f"replace({text}, {literal(character)}, '{entity}')"
    return text


def _content(field: Field) -> str:
    """Return SQL for the text content of a column's XML element; it evaluates to null if the element is omitted."""
    if field.type == "string":
        sanitized_sql = rf"regexp_replace({field.name}, r'[\x00-\x08\x0B\x0C\x0E-\x1F\x{{FFFE}}\x{{FFFF}}]', '')"
        return _escape_xml_sql(
            rf"nullif(trim(BOTH ' \n\t\r' FROM {sanitized_sql}), '')"
        )
    return f"string({field.name})"


def _geometry_xml_sql() -> str:
    """Return SQL that serialises the vertices in ``shape`` as the content of a geometry's XML element."""
    easting_sql, northing_sql = (
        f"coalesce(string(try_cast(v.{axis} AS decimal(38, 3))), string(v.{axis}))"
        for axis in "xy"
    )
    vertex_sql = f"'<COORD><C1>' || {easting_sql} || '</C1><C2>' || {northing_sql} || '</C2></COORD>'"
    parts_sql = f"transform(shape.parts, part -> array_join(transform(part, v -> {vertex_sql}), ''))"
    rings_sql = "transform(parts, ring -> '<BOUNDARY><POLYLINE>' || ring || '</POLYLINE></BOUNDARY>')"
    geometry_sql = f"""CASE shape.kind
        WHEN {POINT} THEN array_join(parts, '')
        WHEN {LINE} THEN '<POLYLINE>' || array_join(parts, '') || '</POLYLINE>'
        ELSE '<SURFACE>' || array_join({rings_sql}, '') || '</SURFACE>'
    END"""
    return let("parts", parts_sql, geometry_sql)


def _serialize_attributes(rows: DataFrame, table: Table) -> DataFrame:
    """Serialise each row's attributes as XML. The geometry, which comes last, stays in its much smaller binary form."""
    non_binary_fields = (field for field in table.attributes if field.type != "binary")
    children_sql = ", ".join(
        f"'<{field.name}>' || {_content(field)} || '</{field.name}>'"
        for field in non_binary_fields
    )
    columns = [
        f"'{table.name}' AS table_name",
        "t_id",
        "t_datasetname",
        "t_basket",
        _column_or_null_sql(table, "layer"),
    ]
    for field in table.attributes:
        if field.type == "binary":
            columns += [f"'{field.name}' AS shape_name", f"{field.name} AS shape"]
    return rows.selectExpr(*columns, f"concat_ws('', array({children_sql})) AS body")


def _build_envelope_lines(ids: DataFrame) -> list[DataFrame]:
    """Build the start and end tags of each basket and the header and footer of each file."""
    topic_sql = f"min({literal_map(TOPICS)}[coalesce(substring_index(layer, '_', 1), table_name)]) AS topic"
    baskets = ids.groupBy("t_datasetname", "t_basket").agg(F.expr(topic_sql))
    start_tag_sql = (
        """format_string('<BASKET BID="b%d" TOPIC="%s">', t_basket, topic)"""
    )
    basket_envelope_sql = (
        f"stack(2, 0, {start_tag_sql}, 2, '</BASKET>') AS (step, body)"
    )
    file_envelope_sql = f"stack(2, 0, {literal(_XML_HEADER)}, 2, {literal(_XML_FOOTER)}) AS (section, body)"
    return [
        baskets.selectExpr(
            "t_datasetname", "1 AS section", "t_basket", basket_envelope_sql
        ),
        baskets.select("t_datasetname")
        .distinct()
        .selectExpr("t_datasetname", file_envelope_sql),
    ]


def _build_sorted_lines(
    tables: Tables, ids: DataFrame, references: DataFrame
) -> DataFrame:
    """Return the ``text`` of every output line with the ``name`` of its file, globally sorted across partitions.

    An object's attributes, id and references share a sort key, so the sort co-locates them without a join.
    """
    keys = (*_OBJECT_KEY, "t_datasetname", "t_basket")
    reference_sql = (
        """'<' || column_name || ' REF="' || target_tid || '"/>' AS reference"""
    )
    object_parts = [
        *(
            _serialize_attributes(tables[name], table)
            for name, table in CAPTURE_TABLES.items()
        ),
        ids.filter(f"tid != {_FALLBACK_TID}").select(*keys, "tid"),
        references.selectExpr(*keys, reference_sql, "target_tid IS NULL AS is_dropped"),
    ]
    objects = union_all(object_parts, allow_missing=True).selectExpr(
        "*", "1 AS section", "1 AS step"
    )
    object_window = Window.partitionBy(*_SORT_COLUMNS)
    window_columns = {
        "tid": F.coalesce(F.max("tid").over(object_window), F.expr(_FALLBACK_TID)),
        "references": F.sort_array(F.collect_list("reference").over(object_window)),
        "n_dropped": F.count_if("is_dropped").over(object_window).cast("int"),
    }
    layer_attribute_sql = f"""' LAYER="' || {_escape_xml_sql("layer")} || '"'"""
    start_tag_sql = (
        f"""'<', table_name, ' TID="', tid, '"', {layer_attribute_sql}, '>'"""
    )
    geometry_sql = f"'<' || shape_name || '>' || {_geometry_xml_sql()} || '</' || shape_name || '>'"
    element_sql = f"concat_ws('', {start_tag_sql}, body, {geometry_sql}, references, '</', table_name, '>')"
    text_sql = f"IF(table_name IS NULL, body, {element_sql}) AS text"
    return (
        union_all([objects, *_build_envelope_lines(ids)], allow_missing=True)
        .repartitionByRange(*_SORT_COLUMNS)
        .withColumns(window_columns)
        .filter("body IS NOT NULL")
        .sortWithinPartitions(*_SORT_COLUMNS)
        .withColumn("shape", geometry.extract_vertices("shape"))
        .selectExpr(
            "t_datasetname AS name",
            *_OBJECT_KEY,
            "tid",
            "size(references) AS n_references",
            "n_dropped",
            text_sql,
        )
    )


def _write_files(lines: DataFrame, folder: str) -> None:
    """Write each output file in a single task by concatenating its lines from the staged part files."""
    part_files = lines.selectExpr("name", "_metadata.file_path AS path")
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    manifest = (
        part_files.distinct()
        .selectExpr("*", f"{literal(folder)} AS folder")
        .repartition(n_partitions, "name")
    )
    manifest.groupBy("name").applyInArrow(assemble_file, "path string").write.format(
        "noop"
    ).mode("append").save()
