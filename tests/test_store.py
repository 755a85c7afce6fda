"""Test the table store: atomic commits, exact dataset replacement and immutable data files."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import assert_rows, count_scanned_rows
from zonepress.model.tables import Table
from zonepress.sources import store as store_module
from zonepress.sources import views
from zonepress.sources.store import DESTINATION, TableStore, append, replace, upsert

LEFT, RIGHT = (
    Table.of(name, key=("id",), id="int", t_datasetname="string", note="string")
    for name in ("left", "right")
)


@pytest.fixture
def rows(spark):
    return lambda values, extra_columns="": spark.sql(
        f"SELECT * FROM VALUES {values} AS given(id, t_datasetname{extra_columns})"
    )


def test_new_store_returns_empty_tables_with_declared_schema(spark, target):
    empty_df = TableStore(spark, target).read(LEFT)
    assert (empty_df.dtypes, empty_df.count()) == (
        [("id", "int"), ("t_datasetname", "string"), ("note", "string")],
        0,
    )


def test_columns_are_resolved_by_name(spark, rows):
    store = TableStore(spark).commit(
        replace(rows("(1, 'a')").select("t_datasetname", "id"), LEFT)
    )
    assert_rows(store.read(LEFT), [(1, "a", None)])
    with pytest.raises(ValueError, match="no column colour"):
        store.commit(replace(rows("(1, 'a', 'red')", ", colour"), LEFT))


def test_replace_clears_dataset_in_all_tables_without_modifying_existing_files(
    spark, rows, target
):
    initial_df = rows(
        "(1, 'a', 'left'), (2, 'b', 'left'), (3, NULL, 'left'), (4, 'a', 'right')",
        f", {DESTINATION}",
    )
    TableStore(spark, target).commit(replace(initial_df, LEFT, RIGHT))
    mtimes = {path: path.stat().st_mtime_ns for path in Path(target).rglob("*.parquet")}

    replacement_df = rows("(5, 'a', 'left')", f", {DESTINATION}")
    TableStore(spark, target).commit(
        replace(replacement_df, LEFT, RIGHT, datasets=["a"])
    )

    store = TableStore(spark, target)
    assert_rows(
        store.read(LEFT, with_commit_no=True).select("id", "commit_no"),
        [(2, 1), (3, 1), (5, 2)],
    )
    assert_rows(store.read(RIGHT), [])
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}


def test_fully_replaced_folders_are_no_longer_live(spark, rows):
    store = TableStore(spark)
    for row_id, datasets in enumerate(["ab", "a", "b", "b"]):
        values = ", ".join(f"({row_id}, '{name}')" for name in datasets)
        store.commit(replace(rows(values), LEFT, datasets=list(datasets)))
    assert_rows(store.read(LEFT), [(1, "a", None), (3, "b", None)])
    assert len(store.live_folders()) == 2


def test_partitions_by_dataset_and_prunes_replaced_partitions(spark, rows):
    df = rows("(1, '0999'), (2, 'b'), (3, 'c'), (4, NULL)").coalesce(1)
    store = TableStore(spark).commit(replace(df, LEFT).by_municipality())
    assert count_scanned_rows(store.read(LEFT).filter("t_datasetname = '0999'")) == 1

    store.commit(replace(rows("(5, 'b')"), LEFT, datasets=["b", "c"]))
    store.commit(replace(rows("(6, 'd')"), LEFT, datasets=["d"]))
    assert_rows(
        store.read(LEFT).drop("note"), [(1, "0999"), (4, None), (5, "b"), (6, "d")]
    )
    assert count_scanned_rows(store.read(LEFT)) == 4


def test_commits_do_not_rewrite_data_and_compaction_preserves_rows(spark, rows):
    store = TableStore(spark)
    for commit_no in range(1, 5):
        replacement = replace(
            rows(f"(0, '{commit_no}')"), RIGHT, datasets=[str(commit_no)]
        )
        store.commit(append(rows(f"({commit_no}, '')"), LEFT), replacement)
    assert len(store.live_folders()) == 8
    assert len(store.compact([LEFT, RIGHT]).live_folders()) == 2
    assert_rows(
        store.read(LEFT, with_commit_no=True), [(n, "", None, n) for n in range(1, 5)]
    )
    assert count_scanned_rows(store.read(RIGHT).filter("t_datasetname = '3'")) == 1
    assert store.compact([LEFT, RIGHT]).commit_no == 5


@pytest.mark.parametrize(("n_steps", "shown"), [(1, 1), (2, 1), (3, 2), (4, 2)])
def test_views_switch_atomically_when_interrupted_at_any_step(
    spark, rows, monkeypatch, n_steps, shown
):
    def make_changes(version):
        return [replace(rows(f"({version}, 'a')"), table) for table in (LEFT, RIGHT)]

    def define_view_until_interrupted(
        *args, define_view=views.define_view, steps=iter(range(n_steps))
    ):
        if next(steps, None) is None:
            raise InterruptedError
        define_view(*args)

    schema = f"stopped_after_{n_steps}"
    store = (
        TableStore(spark)
        .commit(*make_changes(1))
        .expose(schema, {LEFT: "one", RIGHT: "other"})
    )
    union_query = f"SELECT id FROM {schema}.one UNION ALL SELECT id FROM {schema}.other"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(views, "define_view", define_view_until_interrupted)
        store.commit(*make_changes(2))
    assert_rows(spark.sql(union_query), [(shown,)] * 2)
    store.commit(*make_changes(3)).commit(upsert(rows("(3, 'b'), (4, 'b')"), LEFT))
    assert_rows(spark.newSession().sql(union_query), [(3,), (3,), (4,)])


def test_failed_commit_leaves_tables_unchanged(spark, rows, target):
    TableStore(spark, target).commit(replace(rows("(1, 'a')"), LEFT), next_key=2)
    failing_df = spark.range(1).selectExpr("int(raise_error('stopped ' || id)) AS id")
    with pytest.raises(PySparkException, match="stopped"):
        TableStore(spark, target).commit(
            replace(rows("(2, 'a')"), LEFT), replace(failing_df, RIGHT), next_key=3
        )
    store = TableStore(spark, target)
    assert_rows(store.read(LEFT), [(1, "a", None)])
    assert (store.commit_no, store.facts) == (1, {"next_key": 2})


def test_stale_writer_fails_after_concurrent_commit(spark, rows, target):
    stale_store = TableStore(spark, target)
    TableStore(spark, target).commit(append(rows("(1, 'a')"), LEFT))
    with pytest.raises(FileExistsError):
        stale_store.commit(append(rows("(2, 'a')"), LEFT))
    assert_rows(TableStore(spark, target).read(LEFT), [(1, "a", None)])


def test_upserts_match_null_keys_and_survive_compaction(spark, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 2)
    store, expected = TableStore(spark), {}
    for commit_no, keys in enumerate([(1, 2, None), (2, 3), (3, None), (4,), (2,)], 1):
        store.commit(
            upsert(
                rows(", ".join(f"({key or 'NULL'}, 'v{commit_no}')" for key in keys)),
                LEFT,
            )
        )
        expected |= {key: (key, f"v{commit_no}", None, commit_no) for key in keys}
        assert_rows(store.read(LEFT, with_commit_no=True), expected.values())
    assert len(store.live_folders()) == 2


def test_multi_table_write_can_preserve_input_order(spark, rows):
    input_df = rows(
        "(1, 'b', 'left'), (2, 'b', 'right'), (3, 'a', 'left'), (4, 'a', 'right')",
        f", {DESTINATION}",
    )
    change = replace(input_df.coalesce(1), LEFT, RIGHT)
    for variant, expected_ids in (
        (change, [[3, 1], [4, 2]]),
        (change.in_given_order(), [[1, 3], [2, 4]]),
    ):
        store = TableStore(spark).commit(variant)
        assert [
            [row.id for row in store.read(table).collect()] for table in (LEFT, RIGHT)
        ] == expected_ids
    assert all(path.endswith(".zstd.parquet") for path in store.read(LEFT).inputFiles())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
