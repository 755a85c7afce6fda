"""Incremental credential scanning using only built-in Spark functions.

Each file version is identified by the SHA-256 of its text. A ledger records which rule versions have been applied to
each blob and what they found. A run scans only the (blob, rule version) pairs missing from the ledger, then joins
all findings back to every path that contains the blob.

The ledger is an append-only Parquet directory. Rows are self-contained and duplicates are harmless, so an interrupted
or concurrent run cannot corrupt it. It stores offsets only, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepress.llm.spans import replace_spans
from zonepress.operators.joins import fits_broadcast, splittable_join
from zonepress.session import stage
from zonepress.sources.files import Folder

FINDINGS_SCHEMA = (
    "array<struct<start: int, end: int, value_start: int, rule_version: long>>"
)
LEDGER_COLUMNS = f"blob binary, rule_versions array<long>, findings {FINDINGS_SCHEMA}"
MASK = "[REDACTED]"
BYTES_PER_BLOB = 64


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. ``value_group`` is the capture group containing the secret, and must
    end where the match ends. Matches whose secret is shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of all fields, so any change that could affect the findings produces a new version."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Well-known formats: PEM private keys, GitHub and Slack tokens, JSON Web Tokens, and passwords in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{11,27}-----",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 3),
)
RULES = BASE_RULES + FORMAT_RULES


def detect_secrets(
    file_versions: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Update the ledger and add a ``findings`` column listing the secrets detected in each row's ``text``.

    Each finding has ``kind``, ``start``, ``end`` and ``value_start`` (where the secret itself begins). Offsets are in
    code points and ``end`` is exclusive. Findings are sorted by start offset, with ties broken by rule order.

    Null text is treated as empty and has no findings. Text is never truncated, duplicate rows each get their findings,
    and empty input yields empty output. Other columns pass through; an existing ``findings`` column is replaced.
    """
    with_findings = _join_findings(file_versions, ledger_path, rules)
    return with_findings.select(
        F.col("row").withField("findings", F.col("findings")).alias("row")
    ).select("row.*")


def redact_secrets(
    file_versions: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Mask the secrets that :func:`detect_secrets` finds in ``text``, leaving everything else unchanged."""
    masked_text = replace_spans(
        F.col("row.text"), F.col("findings.value_start"), F.col("findings.end"), MASK
    )
    with_findings = _join_findings(file_versions, ledger_path, rules)
    return with_findings.select(
        F.col("row").withField("text", masked_text).alias("row")
    ).select("row.*")


def update_ledger(
    file_versions: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES
) -> None:
    """Scan each distinct blob with the rules not yet applied to it, and append the results to the ledger."""
    blobs = file_versions.select(
        _blob_hash().alias("blob"), _text_or_empty().alias("text")
    )
    applied_versions = (
        read_ledger(file_versions.sparkSession, ledger_path)
        .groupBy("blob")
        .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
    )
    required_versions = F.array(*(F.lit(rule.version) for rule in rules))
    pending = stage(
        blobs.select("blob")
        .distinct()
        .join(applied_versions, "blob", "left")
        .select(
            "blob",
            F.array_except(required_versions, F.coalesce("seen", F.array())).alias(
                "rule_versions"
            ),
        )
        .filter("size(rule_versions) > 0")
    )
    if not (n_pending := pending.count()):
        return
    if fits_broadcast(file_versions.sparkSession, BYTES_PER_BLOB * n_pending):
        # A typical run has few new blobs, so filter out the already scanned texts before the shuffle.
        blobs = blobs.join(F.broadcast(pending.select("blob")), "blob", "left_semi")
    matches = F.filter(
        F.array(*map(_rule_match_lengths, dict.fromkeys(rules))),
        lambda result: result.isNotNull(),
    )
    to_scan = blobs.dropDuplicates(["blob"]).join(pending, "blob")
    scanned = stage(to_scan.select("blob", "rule_versions", matches.alias("rules")))
    clean = scanned.filter("size(rules) = 0").select(
        "blob", "rule_versions", F.array().cast(FINDINGS_SCHEMA).alias("findings")
    )
    clean.union(_build_ledger_rows(scanned)).write.mode("append").parquet(ledger_path)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return one row per blob scan, with the ``rule_versions`` applied and their ``findings``."""
    return spark.read.schema(LEDGER_COLUMNS).parquet(
        *([ledger_path] if Folder(spark, ledger_path).exists(".") else [])
    )


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _blob_hash() -> Column:
    return F.unhex(F.sha2(_text_or_empty(), 256))


def _rule_match_lengths(rule: Rule) -> Column:
    """Return the lengths of each match, its secret and the preceding gap. Null unless the rule is pending and matches."""
    pattern = F.lit(rule.pattern)
    lengths = F.arrays_zip(
        F.transform(F.split("text", pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all("text", pattern, 0), F.length).alias("length"),
        F.transform(
            F.regexp_extract_all("text", pattern, rule.value_group), F.length
        ).alias("value_length"),
    )
    result = F.struct(
        F.lit(rule.version).alias("version"),
        F.lit(rule.min_length).alias("min"),
        lengths.alias("all"),
    )
    return F.when(
        F.array_contains("rule_versions", rule.version) & F.rlike("text", pattern),
        result,
    )


def _build_ledger_rows(scanned: DataFrame) -> DataFrame:
    """Build ledger rows for blobs with matches. End offsets are the running sum of gap and match lengths."""
    matches = scanned.selectExpr("blob", "rule_versions", "inline(rules)").selectExpr(
        "blob", "rule_versions", "version", "min", "posexplode(all) AS (rank, match)"
    )
    window = (
        Window.partitionBy("blob", "version")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_ends = matches.repartition("blob").withColumn(
        "end", F.expr("sum(match.gap + match.length)").over(window)
    )
    finding = "IF(match.value_length >= min, struct(end - match.length, end, end - match.value_length, version), NULL)"
    return with_ends.groupBy("blob", "rule_versions").agg(
        F.collect_list(F.expr(finding)).cast(FINDINGS_SCHEMA).alias("findings")
    )


def _join_findings(
    file_versions: DataFrame, ledger_path: str, rules: Sequence[Rule]
) -> DataFrame:
    """Update the ledger and return each input row as a ``row`` struct, joined with its ``findings``."""
    if not rules:
        raise ValueError("a scan needs at least one rule")
    update_ledger(file_versions, ledger_path, rules)
    rank = F.array_position(
        F.array(*(F.lit(rule.version) for rule in rules)), F.col("rule_version")
    ).cast("int")
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("start", "rank", "end", "value_start"))
    )
    findings_with_kind = F.transform(
        sorted_findings,
        lambda finding: F.struct(
            F.element_at(kinds, finding["rank"]).alias("kind"),
            *(finding[field].alias(field) for field in ("start", "end", "value_start")),
        ),
    )
    findings = stage(
        read_ledger(file_versions.sparkSession, ledger_path)
        .selectExpr("blob", "inline(findings)")
        .withColumn("rank", rank)
        .filter("rank > 0")
        .groupBy("blob")
        .agg(findings_with_kind.alias("findings"))
    )
    keyed_rows = file_versions.select(
        F.struct("*").alias("row"), _blob_hash().alias("blob")
    )
    joined = splittable_join(keyed_rows, findings, ["blob"], "left")
    return joined.select("row", F.coalesce("findings", F.array()).alias("findings"))
