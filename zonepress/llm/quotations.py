"""Convert messages that quote each other, such as emails or forum posts, into chats with the quotes removed.

Each message is parsed into blocks by quote level. Every block and each of its longer sentences is normalized to letters
and digits and hashed, so matching is insensitive to wrapping, case and trimming. A message's parent is the earlier
message that contributes most of its shallowest matched quotes. A block without letters, such as an emoji, is hashed on
its other non-whitespace characters.

Lines can also start with ``>`` for other reasons, such as REPL prompts. A standalone block that has no attribution line
and matches no earlier message is therefore kept as the author's own text.

If several messages contain the same passage, its nested quotes disambiguate the source, and ties go to the latest
message before the reply. Candidates are found by sorting sources and replies together, which avoids a many-to-many join
on common passages.

Only built-in Spark functions are used. Computing thread depth takes a logarithmic number of passes over just the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepress.functions.sql import let
from zonepress.operators.joins import splittable_join
from zonepress.session import stage

QUOTE_PREFIX_PATTERN = r"^(?:[ \t]*+>)*+"
# The attribution line that email clients insert before a quote, in English, German, French and Spanish.
ATTRIBUTION_PATTERN = r"(?iU)\b(wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"

_LINES_EXPR = rf"""
    transform(split(coalesce(text, ''), r'\r\n?|\n'), line -> struct(
        regexp_count(regexp_extract(line, r'{QUOTE_PREFIX_PATTERN}', 0), '>') AS level,
        regexp_replace(line, r'{QUOTE_PREFIX_PATTERN}(?<=>) ?', '') AS content,
        line AS written))"""
_NON_BLANK_INDICES_EXPR = (
    r"filter(sequence(0, size(lines) - 1), n -> lines[n].content RLIKE r'\S')"
)
# Block boundaries as indices into the non-blank lines: the start, each change of quote level, and the end.
_LEVEL_CHANGES_EXPR = """
    filter(sequence(0, size(filled)),
        n -> n IN (0, size(filled)) OR lines[filled[n]].level != lines[filled[n - 1]].level)
"""
_CONTENT_EXPR = rf"""
    array_join(slice(lines, top + 1, bottom - top + IF(
        next < size(filled) AND lines[filled[next]].level > lines[bottom].level
            AND lines[bottom].content RLIKE r'{ATTRIBUTION_PATTERN}', 0, 1)).content, '\n')"""
# The raw text of a standalone quoted block with no attribution line, including adjacent blank lines; otherwise null.
_IS_AMBIGUOUS_EXPR = rf"""IF(
    lines[top].level > 0 AND greatest(get(lines, top - 1).level, get(lines, bottom + 1).level, 0) = 0
        AND (get(lines, get(filled, changes[n] - 1)).content RLIKE r'{ATTRIBUTION_PATTERN}') IS NOT TRUE,
    array_join(filter(slice(lines, greatest(top, 1), bottom - greatest(top, 1) + 3),
        line -> line.level > 0 OR line.content NOT RLIKE r'\S').written, '\n'),
    NULL)"""
_BLOCK_EXPR = f"struct(lines[top].level AS level, {_CONTENT_EXPR} AS content, {_IS_AMBIGUOUS_EXPR} AS in_doubt)"
_BLOCK_BETWEEN_CHANGES_EXPR = let(
    "top", "filled[changes[n]]", let("bottom", "filled[next - 1]", _BLOCK_EXPR)
)
_BLOCKS_EXPR = f"transform(slice(changes, 2, size(changes)), (next, n) -> {_BLOCK_BETWEEN_CHANGES_EXPR})"
# The passages at a quote's level or deeper, rebased to the levels they had in the quoted message.
_UNQUOTED_PASSAGES_EXPR = """
    transform(filter(passages, one -> one.level >= level),
        one -> struct(one.level - level AS level, one.digest AS digest, one.n_chars AS n_chars))"""


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Return ``message_id``, ``sent`` and ``role``, with ``text`` parsed into ``blocks`` of quote level and content.

    Level 0 is the author's own text. An attribution line before a deeper quote is dropped. A null or blank text has no
    blocks, texts are never truncated, empty input gives empty output, and other columns are ignored.
    """
    public_blocks = F.expr(
        "transform(blocks, block -> struct(block.level, block.content))"
    )
    return _parse_blocks(messages).withColumn("blocks", public_blocks)


def _parse_blocks(messages: DataFrame) -> DataFrame:
    blocks = let(
        "lines",
        _LINES_EXPR,
        let(
            "filled",
            _NON_BLANK_INDICES_EXPR,
            let("changes", _LEVEL_CHANGES_EXPR, _BLOCKS_EXPR),
        ),
    )
    projected = messages.selectExpr(
        "message_id", "sent", "string(role) AS role", "string(text) AS text"
    )
    return projected.selectExpr(
        "message_id", "sent", "role", f"explode(array({blocks})) AS blocks"
    )


def link_replies(messages: DataFrame, min_sentence_chars: int = 16) -> DataFrame:
    """Reconstruct the threads of messages (``message_id``, ``sent``, ``role``, ``text``) using only their quotes.

    Returns one row per message with its ``parent_id``, the thread root as ``conversation_id``, its depth as ``turn``,
    and its own ``content``. The earliest reply inherits its parent's ``branch_id``; each later one starts a new branch.
    Sentences need at least ``min_sentence_chars`` letters and digits to be matched; whole blocks have no minimum.

    Messages are ordered by ``sent``, which may be any sortable type, with nulls first and ties broken by id. A message
    that is null, empty or has no matched quotes starts a new thread. Rows with a null id are dropped, and duplicate ids
    are resolved by keeping the latest row. Texts are never truncated, and other columns are ignored.
    """
    hashed = stage(_hash_passages(_parse_blocks(messages), min_sentence_chars))
    replies = stage(_find_parents(hashed))
    first_replies = replies.groupBy("parent_id").agg(
        F.expr("min(place).message_id AS first_reply")
    )
    links = splittable_join(replies, first_replies, ["parent_id"]).selectExpr(
        "message_id",
        "parent_id",
        "parent_id AS ancestor",
        "1L AS turn",
        "IF(message_id = first_reply, NULL, message_id) AS branch_id",
        "false AS at_root",
    )
    return (
        _restore_false_quotes(hashed)
        .join(_resolve_thread_roots(links), "message_id", "left")
        .selectExpr(
            "coalesce(ancestor, message_id) AS conversation_id",
            "coalesce(branch_id, ancestor, message_id) AS branch_id",
            "coalesce(turn, 0) AS turn",
            "message_id",
            "parent_id",
            "role",
            "content",
        )
    )


def build_chats(linked: DataFrame, max_turns: int = 256) -> DataFrame:
    """Collect each branch from :func:`link_replies` into ``messages`` in reply order. Every message appears once.

    Long branches are split into rows of at most ``max_turns``. ``replies_to`` is the parent of a row's first message.
    Messages with a null role or empty content are included, and empty input gives empty output.
    """
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "parent_id", "message_id", "role", "content"))
    )
    chunks = linked.groupBy(
        "conversation_id", "branch_id", F.expr(f"turn div {max_turns}")
    ).agg(sorted_turns.alias("turns"))
    return chunks.selectExpr(
        "conversation_id",
        "branch_id",
        "turns[0].turn AS first_turn",
        "turns[0].parent_id AS replies_to",
        "transform(turns, one -> struct(one.message_id, one.role, one.content)) AS messages",
    )


def _hash_passages(parsed: DataFrame, min_sentence_chars: int) -> DataFrame:
    """Return the latest row per id with its own ``content`` and hashed ``passages``. Unambiguous quoted text is dropped."""
    sentences = r"transform(split(lower(block.content), r'[.!?。]+'), s -> regexp_replace(s, r'[^\p{L}\p{N}]+', ''))"
    long_sentences = (
        f"filter(sentences, sentence -> length(sentence) >= {min_sentence_chars})"
    )
    whole_block = r"IF(array_max(sentences) = '', regexp_replace(block.content, r'(?U)\s+', ''), array_join(sentences, ''))"
    texts = let(
        "sentences",
        sentences,
        f"array_remove(array_union({long_sentences}, array({whole_block})), '')",
    )
    block_passages = f"transform({texts}, text -> struct(block.level, xxhash64(text) AS digest, length(text) AS n_chars))"
    is_unquoted = "block.level = 0 AND block.content != ''"
    parts = f"""transform(filter(blocks, block -> {is_unquoted} OR block.in_doubt IS NOT NULL), block -> struct(
        coalesce(block.in_doubt, block.content) AS text, IF(block.level > 0, {block_passages}.digest, NULL) AS digests))"""
    message = rf"""struct(
        sent,
        role,
        btrim(array_join(filter(blocks, block -> {is_unquoted}).content, '\n\n'), ' \t\n') AS content,
        flatten(transform(blocks, block -> {block_passages})) AS passages,
        IF(exists(blocks, block -> block.in_doubt IS NOT NULL), {parts}, NULL) AS parts
    ) AS message"""
    messages = parsed.filter("message_id IS NOT NULL").selectExpr("message_id", message)
    return (
        messages.groupBy("message_id")
        .agg(F.max("message").alias("latest"))
        .select("message_id", "latest.*")
    )


def _restore_false_quotes(hashed: DataFrame) -> DataFrame:
    """Restore ambiguous blocks to ``content`` if none of their passages match an earlier message's own text."""
    ambiguous = hashed.filter("parts IS NOT NULL")
    if ambiguous.isEmpty():
        return hashed
    sort_key = "struct(sent, message_id) AS place"
    unquoted = hashed.selectExpr(sort_key, "inline(passages)").filter("level = 0")
    first_occurrences = unquoted.groupBy("digest").agg(
        F.min("place").alias("first_written")
    )
    quoted = ambiguous.selectExpr(
        "message_id",
        sort_key,
        "explode(flatten(array_compact(parts.digests))) AS digest",
    )
    matched = splittable_join(quoted, first_occurrences, ["digest"]).filter(
        "first_written < place"
    )
    matched = matched.groupBy("message_id").agg(F.collect_set("digest").alias("known"))
    kept_parts = (
        "filter(parts, part -> arrays_overlap(part.digests, known) IS NOT TRUE)"
    )
    separator = (
        r"IF(n > 0 AND coalesce(part.digests, kept[n - 1].digests) IS NULL, '\n', '')"
    )
    content = let(
        "kept",
        kept_parts,
        rf"btrim(array_join(transform(kept, (part, n) -> {separator} || part.text), '\n'), ' \t\n')",
    )
    restored = (
        ambiguous.join(matched, "message_id", "left")
        .withColumn("content", F.expr(content))
        .drop("known")
    )
    return hashed.filter("parts IS NULL").unionByName(restored)


def _find_parents(hashed: DataFrame) -> DataFrame:
    messages = hashed.selectExpr(
        "struct(sent, message_id) AS place", "array_distinct(passages) AS passages"
    )
    passages = messages.selectExpr("place", "inline(passages)")
    unique_source = F.expr("IF(count(*) = 1, min(place), NULL) AS source")
    sources = (
        passages.filter("level = 0").groupBy("digest", "n_chars").agg(unique_source)
    )
    multi_source_passages = F.expr(
        "collect_list(IF(source IS NULL, struct(n_chars, digest), NULL)) AS shared"
    )
    matches = stage(
        splittable_join(passages, sources, ["digest", "n_chars"])
        .filter("source IS NULL OR source < place")
        .groupBy("place", "level", "source")
        .agg(F.sum("n_chars").alias("n_chars"), multi_source_passages)
    )
    single_source = matches.filter("source IS NOT NULL")
    multi_source = matches.filter("source IS NULL")
    candidates = single_source.selectExpr(
        "place", "true AS plausible", "level", "n_chars", "0L AS n_nested", "source"
    )
    ambiguous = multi_source.filter("level > 0").select("place")
    if not ambiguous.isEmpty():
        preceding = _find_preceding_sources(
            _build_context_keys(multi_source.join(messages, "place"))
        ).withColumn("is_sole", F.lit(False))
        unique_matches = single_source.join(ambiguous, "place", "left_semi").selectExpr(
            "place", "level", "source", "true AS is_sole"
        )
        scored = _score_candidates(preceding.unionByName(unique_matches), messages)
        candidates = candidates.join(ambiguous, "place", "left_anti").unionByName(
            scored
        )
    return (
        candidates.groupBy("place")
        .agg(
            F.expr(
                "max(struct(plausible, -level, n_chars, n_nested, source)).source.message_id AS parent_id"
            )
        )
        .selectExpr("place.message_id", "place", "parent_id")
    )


def _build_context_keys(multi_source: DataFrame) -> DataFrame:
    """Build the keys that match a message's own text to quotes of it.

    Each passage gets one key on its own, one including the next nested level, one including the next two, and so on,
    since a reply may drop any number of the deepest levels. The longest passage also gets one key per nested passage,
    since nested quotes may be trimmed.
    """
    depths = "array_union(array(0), nested.level)"
    chains = f"transform({depths}, depth -> xxhash64(filter(nested, one -> one.level <= depth)))"
    chain_keys = "flatten(transform(shared, passage -> transform(chains, chain -> xxhash64(passage, chain))))"
    trimmed_keys = let(
        "longest",
        "array_max(shared)",
        "transform(nested, one -> xxhash64(longest, xxhash64(one)))",
    )
    nested = f"sort_array(filter({_UNQUOTED_PASSAGES_EXPR}, one -> one.level > 0))"
    keys = let(
        "nested",
        nested,
        let("chains", chains, f"array_union({chain_keys}, {trimmed_keys})"),
    )
    return multi_source.selectExpr("place", "level", f"explode({keys}) AS key")


def _find_preceding_sources(keyed: DataFrame) -> DataFrame:
    """For each quoted key, return the latest earlier message that has the key at level 0, as ``source``.

    Rows are range-partitioned by key and ``place``, so a hot key is spread across many tasks. Only the last source per
    key in each partition is carried forward to later partitions.
    """
    order = ["place", F.desc("level")]
    partitioned = stage(
        keyed.repartitionByRange("key", *order).withColumn(
            "bucket", F.spark_partition_id()
        )
    )
    rows = partitioned.withColumn("writer", F.expr("IF(level = 0, place, NULL)"))
    preceding_frame = (Window.unboundedPreceding, -1)
    within_bucket = (
        Window.partitionBy("key", "bucket")
        .orderBy(*order)
        .rowsBetween(*preceding_frame)
    )
    earlier_buckets = (
        Window.partitionBy("key").orderBy("bucket").rowsBetween(*preceding_frame)
    )
    last_per_bucket = rows.groupBy("key", "bucket").agg(F.max("writer").alias("writer"))
    carryover = last_per_bucket.select(
        "key", "bucket", F.max("writer").over(earlier_buckets).alias("handed_on")
    ).dropna()
    quotes = rows.withColumn("nearest", F.max("writer").over(within_bucket)).filter(
        "level > 0"
    )
    joined = splittable_join(quotes, carryover, ["key", "bucket"], "left")
    return joined.selectExpr(
        "place", "level", "coalesce(nearest, handed_on) AS source"
    ).filter("source IS NOT NULL")


def _score_candidates(candidates: DataFrame, messages: DataFrame) -> DataFrame:
    """Score each candidate source by its character overlap with the quote and with the quotes nested in it.

    A non-unique source is not ``plausible`` if there are nested quotes and it contains none of them.
    """

    def sum_common_chars(level_condition: str) -> str:
        return f"aggregate(filter(common, one -> one.level {level_condition}), 0L, (total, one) -> total + one.n_chars)"

    pairs = candidates.groupBy("place", "level", "source").agg(
        F.max("is_sole").alias("is_sole")
    )
    quotes = pairs.join(messages, "place").selectExpr(
        *pairs.columns, f"{_UNQUOTED_PASSAGES_EXPR} AS quoted"
    )
    return (
        splittable_join(quotes, messages.toDF("source", "written"), ["source"])
        .selectExpr("*", "array_intersect(quoted, written) AS common")
        .selectExpr(
            "*",
            f"{sum_common_chars('= 0')} AS n_chars",
            f"{sum_common_chars('> 0')} AS n_nested",
        )
        .withColumn(
            "plausible",
            F.expr("is_sole OR n_nested > 0 OR array_max(quoted.level) = 0"),
        )
        .select("place", "plausible", "level", "n_chars", "n_nested", "source")
    )


def _resolve_thread_roots(links: DataFrame) -> DataFrame:
    """Resolve each reply's thread root, depth and branch by pointer jumping."""
    links = stage(links)
    while not links.filter("NOT at_root").isEmpty():
        ancestors = links.selectExpr(
            "message_id AS ancestor",
            "struct(ancestor, turn, branch_id, at_root) AS above",
        )
        advanced = splittable_join(
            links.filter("NOT at_root"), ancestors, ["ancestor"], "left"
        ).selectExpr(
            "message_id",
            "parent_id",
            "coalesce(above.ancestor, ancestor) AS ancestor",
            "turn + coalesce(above.turn, 0) AS turn",
            "coalesce(branch_id, above.branch_id) AS branch_id",
            "coalesce(above.at_root, true) AS at_root",
        )
        links = stage(links.filter("at_root").unionByName(advanced))
    return links
