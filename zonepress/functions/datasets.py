"""SQL expressions that derive dataset names and municipality numbers from ``file_name`` and ``t_datasetname``."""

from zonepress.model.capture import FIRST_MUNICIPALITY, LAST_MUNICIPALITY

# The dataset name is the first four characters of the delivery's file name.
DATASET_NAME_EXPR = "left(file_name, 4) AS t_datasetname"

# For publishing: a non-integer name fails the job, whether or not the session is in ANSI mode.
BFS_NR_EXPR = """
    CASE WHEN t_datasetname IS NOT NULL THEN coalesce(
        try_cast(t_datasetname AS int),
        raise_error(concat('dataset name is no integer: ', t_datasetname))
    ) END AS bfs_nr
"""

# For validation: the name cast to int if it is exactly four ASCII digits, otherwise null.
FOUR_DIGIT_NUMBER_EXPR = r"CASE WHEN t_datasetname RLIKE r'\A[0-9]{4}\z' THEN try_cast(t_datasetname AS int) END"

NAME_VERDICT_EXPR = f"""
    CASE
        WHEN {FOUR_DIGIT_NUMBER_EXPR} IS NULL THEN 'not_a_number'
        WHEN try_cast(t_datasetname AS int) BETWEEN {FIRST_MUNICIPALITY} AND {LAST_MUNICIPALITY} THEN 'ok'
        ELSE 'out_of_range'
    END
"""

NAME_CHECK_EXPRS = (
    f"{FOUR_DIGIT_NUMBER_EXPR} AS bfs_nr",
    f"{NAME_VERDICT_EXPR} AS verdict",
)


def municipality_predicate(bfs_nr: int) -> str:
    """Return a SQL predicate that matches any ``t_datasetname`` that casts to ``bfs_nr``.

    The full predicate enables partition pruning on that column. The ``contains`` condition is also pushed down to
    Parquet row groups.
    """
    return f"contains(t_datasetname, '{abs(bfs_nr):d}') AND try_cast(t_datasetname AS int) = {bfs_nr:d}"
