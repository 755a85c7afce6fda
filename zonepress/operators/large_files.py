"""Validation and reference resolution for transfer files too large to process as a single value in one task.

XML well-formedness can only be checked sequentially, so one task streams the file and splits it into small parts.
These are then parsed and validated in parallel like regular files. Ids and references are validated with joins.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepress.functions.kernels.parts import PARTS_SCHEMA, cut_into_parts
from zonepress.functions.sql import literal_map, literal_list
from zonepress.model.capture import CAPTURE_TABLES, MODEL_NAME, REFERENCE_TARGETS
from zonepress.operators.joins import splittable_join
from zonepress.operators.objects import all_objects_sql
from zonepress.operators.parsing import parse
from zonepress.operators.validation import validate
from zonepress.session import new_staging_path, ensure_parallelism

PART_CHARS = 2**18
CHARS_PER_STAGED_FILE = 2**23

_LAYERED_TABLES = literal_list(
    name for name, table in CAPTURE_TABLES.items() if table.layered
)


class LargeFile:
    """A transfer file read in parts. Memory must hold a few dozen parts, or a single object if that is larger.

    Attributes:
        readable: whether the file is well-formed XML with a TRANSFER root. Unreadable files have no objects.
        objects: the objects as defined by :func:`zonepress.operators.objects.all_objects_sql`, plus ``position``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        codes: DataFrame,
        part_chars: int = PART_CHARS,
    ):
        tokens = (
            spark.read.text(path, lineSep="<")
            .selectExpr("binary(value)", "_metadata.file_size")
            .coalesce(1)
        )
        parts = _stage_parts(
            tokens.mapInArrow(
                partial(cut_into_parts, part_chars=part_chars), PARTS_SCHEMA
            ),
            part_chars,
        )
        summary = parts.filter("readable IS NOT NULL").drop("xml_text").first()
        self.n_baskets, self.n_objects, self.readable, self.model = summary
        parts = ensure_parallelism(
            parts.filter(f"xml_text IS NOT NULL AND {self.readable}").drop(
                "readable", "model"
            )
        )
        validated = validate(parse(parts, with_geometry=True), codes)
        validated = validated.selectExpr(
            "basket", "n_before", "findings", all_objects_sql(with_content=True)
        )
        self._parts = _stage_parts(validated, part_chars)
        exploded = self._parts.selectExpr(
            "basket", "n_before", "posexplode(objects) AS (n, object)"
        )
        with_basket = exploded.withColumn(
            "object", F.col("object").withField("basket", F.col("basket"))
        )
        self.objects = with_basket.selectExpr("n_before + n AS position", "object.*")

    def findings(self) -> DataFrame:
        """Return one row per validation error: ``table_name``, ``tid``, ``column_name``, ``fault`` and ``value``."""
        part_findings = (
            self._parts.selectExpr("inline(findings)")
            .filter("fault NOT IN ('tid', 'reference')")
            .drop("position")
        )
        ids = self.objects.selectExpr(
            "table_name",
            "tid",
            "string(NULL) AS child",
            "'tid' AS fault",
            "tid AS value",
        )
        duplicate_ids = splittable_join(
            ids, ids.groupBy("tid").count().filter("count > 1"), ["tid"], "left_semi"
        )
        dangling_refs = self._references().filter("target IS NULL")
        dangling_refs = dangling_refs.selectExpr(
            "table_name", "tid", "column_name", "'reference'", "value"
        )
        return part_findings.union(
            ids.filter("tid IS NULL").unionByName(duplicate_ids)
        ).union(dangling_refs)

    def refusal(self) -> str | None:
        """Return the rejection reason as recorded in the import log, or ``None`` if the file is valid."""
        if not self.readable:
            return "unreadable"
        if self.model != MODEL_NAME:
            return "model"
        faults = {
            row.fault for row in self.findings().select("fault").distinct().collect()
        }
        return ",".join(sorted(faults)) if faults - {"unknown_class"} else None

    def linked_objects(self) -> DataFrame:
        """Return the objects of a valid file, with the positions of the objects they reference in ``targets``."""
        targets = F.expr(
            "map_from_entries(collect_list(struct(column_name, target))) AS targets"
        )
        return self.objects.join(
            self._references().groupBy("position").agg(targets), "position", "left"
        )

    def _references(self) -> DataFrame:
        """Return each reference with a non-null ``value`` and the position of its ``target`` (null if unresolved)."""

        def join_key_sql(table_sql: str, tid_sql: str) -> str:
            return f"concat_ws(' ', {table_sql}, IF({table_sql} IN ({_LAYERED_TABLES}), layer, NULL), {tid_sql}) AS address"

        targets_by_key = self.objects.filter("tid IS NOT NULL").groupBy(
            F.expr(join_key_sql("table_name", "tid"))
        )
        references = (
            self.objects.selectExpr(
                "position",
                "table_name",
                "tid",
                "layer",
                "explode(refs) AS (column_name, value)",
            )
            .filter("value IS NOT NULL")
            .selectExpr(
                "*",
                join_key_sql(f"{literal_map(REFERENCE_TARGETS)}[column_name]", "value"),
            )
        )
        return splittable_join(
            references,
            targets_by_key.agg(F.expr("min(position) AS target")),
            ["address"],
            "left",
        )


def _stage_parts(parts: DataFrame, part_chars: int) -> DataFrame:
    """Stage one row per part in small Parquet files, as Spark would read thousands of rows at once from a large one."""
    staging_path = new_staging_path(parts.sparkSession, "parts")
    parts.write.option(
        "maxRecordsPerFile", max(1, CHARS_PER_STAGED_FILE // part_chars)
    ).parquet(staging_path)
    return parts.sparkSession.read.schema(parts.schema).parquet(staging_path)
