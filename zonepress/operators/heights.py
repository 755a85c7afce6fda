"""Compute each document's height (its longest chain of outgoing references) by max-plus pointer doubling.

A document's height is the maximum of its *terms*. A *closed* term is a constant ``length``; an *open* term is a
``length`` plus the height of an ``onward`` document. Each pass *substitutes* onward documents with their own terms and
keeps the longest path to each new onward document. This doubles the distance covered, so the number of passes is
logarithmic in the depth, regardless of id distribution or partitioning.

Substituting a high-degree document would produce the cross product of its incoming and outgoing references. A document
is therefore substituted only while it has few open terms relative to the depth already known below it, which every
path through it has to traverse anyway. High-degree documents are deferred until most of their branches are resolved.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.operators.joins import (
    broadcast_if_small,
    size_aware_join,
    coalesce_if_small,
    splittable_join,
)
from zonepress.operators.loops import LoopCheckpointer

OPEN_TERMS_PER_LEVEL = 8

_TERM_BYTES = 40
_IS_DEFERRED = f"n_open > {OPEN_TERMS_PER_LEVEL} * length"


class Heights(NamedTuple):
    """``rows`` holds each ``node`` and its ``height``, which is null for the ``n_endless`` nodes that reach a cycle."""

    rows: DataFrame
    n_endless: int
    n_passes: int


def heights_of_steps(steps: DataFrame) -> Heights:
    """Compute the height of every document in a two-column (source, target) edge list."""
    terms_expr = "stack(2, one, other, 1L, other, NULL, 0L) AS (node, onward, length)"
    return solve_heights(steps.toDF("one", "other").selectExpr(terms_expr))


def solve_heights(terms: DataFrame) -> Heights:
    """Compute heights from ``(node, onward, length)`` terms. Every onward document must have a term of its own.

    The lowest unresolved document that does not reach a cycle references only resolved documents. The next pass
    therefore resolves it, and its height exceeds theirs by at most one term. If a pass resolves nothing, or all
    unresolved documents already exceed that bound, only documents that reach a cycle remain.
    """
    checkpointer = LoopCheckpointer(terms.sparkSession)
    prev_n_unresolved = None
    max_term_length = None
    for n_passes in count():
        terms, metrics = checkpointer.checkpoint(
            _reduce_terms(terms),
            n_bytes=f"{_TERM_BYTES} * count(*)",
            n_unsettled="count_if(n_open > 0)",
            n_waiting=f"count_if({_IS_DEFERRED})",
            longest="max(length)",
            lead="min(IF(n_open > 0, length, NULL)) - max(IF(onward IS NULL AND n_open = 0, length, 0))",
        )
        terms = coalesce_if_small(terms, metrics["n_bytes"])
        max_term_length = max_term_length or metrics["longest"]
        if (
            metrics["n_unsettled"] in (0, prev_n_unresolved)
            or metrics["lead"] > max_term_length
        ):
            heights = terms.filter("onward IS NULL").selectExpr(
                "node", "IF(n_open = 0, length, NULL) AS height"
            )
            return Heights(heights, metrics["n_unsettled"], n_passes)
        terms = _substitute_terms(terms, metrics["n_bytes"], metrics["n_waiting"])
        prev_n_unresolved = metrics["n_unsettled"]


def _reduce_terms(terms: DataFrame) -> DataFrame:
    """Keep the longest open term per ``(node, onward)``, plus one closed term per node for the depth known so far.

    The closed term carries ``n_open``, the number of open terms. They are counted before deduplication so that a
    single shuffle is enough.
    """
    onward_and_null_expr = "explode(array_distinct(array(onward, NULL))) AS onward"
    return (
        terms.selectExpr(
            "node", "length", "onward IS NOT NULL AS was_open", onward_and_null_expr
        )
        .groupBy("node", "onward")
        .agg(
            F.expr("max(length) AS length"),
            F.expr("count_if(was_open AND onward IS NULL) AS n_open"),
        )
    )


def _substitute_terms(terms: DataFrame, n_bytes: int, n_deferred: int) -> DataFrame:
    """Run one substitution pass. A deferred document is substituted with itself at length zero."""
    closed_terms = terms.filter("onward IS NULL")
    open_terms = terms.filter("onward IS NOT NULL").drop("n_open")
    eligible_terms = open_terms
    if n_deferred:
        deferred_nodes = broadcast_if_small(
            closed_terms.filter(_IS_DEFERRED).select("node"), _TERM_BYTES * n_deferred
        )
        eligible_terms = splittable_join(
            open_terms, deferred_nodes, ["node"], "left_anti"
        )
    second_hops = eligible_terms.union(
        closed_terms.selectExpr(
            "node", f"IF({_IS_DEFERRED}, node, NULL)", f"IF({_IS_DEFERRED}, 0, length)"
        )
    )
    first_hops = open_terms.toDF("node", "via", "span")
    extended_paths = size_aware_join(
        first_hops,
        n_bytes,
        second_hops.withColumnRenamed("node", "via"),
        n_bytes,
        ["via"],
    )
    return closed_terms.drop("n_open").union(
        extended_paths.selectExpr("node", "onward", "span + length")
    )
