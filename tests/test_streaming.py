"""Streams give the same result for any order and batching, across a stop and across a batch that is run twice."""

import hashlib
import os
import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.awkward import (
    generate_edge_case_deliveries,
    generate_edge_case_tables,
)
from tests.support.builders import (
    make_delivery,
    read_table,
    write_table,
    xml_object,
    xml_transfer,
)
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.slow_deliveries import (
    group_accepted_by_dataset,
    read_deliveries,
    parse_child_value,
)
from zonepress.sources.store import TableStore
from zonepress.streaming import deliveries, deliveries_sql, features, features_sql
from zonepress.streaming.runner import Pace


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups.items()


def loaded_files(files):
    accepted = group_accepted_by_dataset(files)
    for dataset, offered in group_by_key(
        (file for file in files if file.well_named), lambda file: file.dataset
    ):
        valid = accepted.get(dataset, [])
        loaded = (
            (valid[-1].file_id, valid[-1].sent_at, len(valid[-1].objects))
            if valid
            else (None, None, 0)
        )
        yield dataset, *loaded, len(valid), len(offered) - len(valid)


def registered_documents(files):
    versions = (
        (file, element)
        for file in files
        if file.accepted
        for element in file.of("legal_document")
    )
    for key, held in group_by_key(
        versions, lambda version: (version[0].dataset, version[1].get("TID"))
    ):
        file, element = held[-1]
        names = (
            "titel",
            "offiziellenr",
            "rechtsstatus",
            "publiziertab",
            "rechtsvorschrift",
        )
        yield *key, file.file_id, *(
            parse_child_value(element, name) for name in names
        ), held[0][0].sent_at, len(held)


def distinct_files(files):
    for (name, text), copies in group_by_key(
        files, lambda file: (file.file_name, file.xml_text)
    ):
        digest = None if text is None else hashlib.sha256(text.encode()).hexdigest()
        yield copies[0].file_id, name, digest, copies[0].sent_at, len(copies)


def weekly_intake(files):
    def week_and_outcome(file):
        outcome = (
            "accepted"
            if file.accepted
            else "invalid" if file.well_named else "bad_name"
        )
        return file.sent_at.date() - timedelta(days=file.sent_at.weekday()), outcome

    for key, group in group_by_key(files, week_and_outcome):
        yield *key, len(group), sum(
            len((file.xml_text or "").encode()) for file in group
        )


def sessions(files):
    for dataset, sequence in group_by_key(files, lambda file: file.dataset):
        runs = []
        for file in sequence:
            if not runs or file.sent_at - runs[-1][-1].sent_at > timedelta(hours=24):
                runs.append([])
            runs[-1].append(file)
        yield from (
            (dataset, run[0].sent_at, run[-1].sent_at, run[-1].file_id, len(run))
            for run in runs
        )


EXPECTED_BY_JOB = {
    deliveries.stream_import_deliveries: loaded_files,
    deliveries.stream_upsert_documents: registered_documents,
    deliveries.stream_resent_files: distinct_files,
    deliveries.stream_weekly_deliveries: weekly_intake,
    deliveries.stream_delivery_sessions: sessions,
}


@pytest.mark.parametrize("job", EXPECTED_BY_JOB, ids=lambda job: job.__name__)
def test_shuffled_batches_with_a_stop_just_after_a_commit(
    spark, sample, source, target, job, monkeypatch, configure
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    rows = read_table(sample, "transfer_file") + generate_edge_case_deliveries(seed=2)
    random.Random(7).shuffle(rows)
    half = len(rows) // 2
    folder = source(
        transfer_file=rows[:half], enum_code=read_table(sample, "enum_code")
    )
    commit = TableStore.commit

    def commit_then_stop(store, *changes, **facts):
        commit(store, *changes, **facts)
        raise InterruptedError("stopped before Spark could record the batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(TableStore, "commit", commit_then_stop)
        job(spark, folder, target)

    write_table(
        Path(folder, "transfer_file.parquet", "later.parquet"),
        "transfer_file",
        rows[half - 3 :],
    )
    assert_rows(
        job(spark, folder, target, Pace(files_per_batch=1)),
        EXPECTED_BY_JOB[job](read_deliveries(folder)),
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (deliveries.stream_resent_files, deliveries_sql.DISTINCT_FILES),
        (deliveries.stream_delivery_sessions, deliveries_sql.SESSIONS),
        (features.stream_publish_features, features_sql.PUBLISHED_FEATURES),
    ],
    ids=["resent", "sessions", "features"],
)
def test_stream_matches_its_sql(spark, sample, job, sql):
    assert_matches_sql(job(spark, sample), sample, sql)


def test_exactly_a_day_keeps_a_session_and_a_late_file_joins_two(spark, source, target):
    times = ["2024-01-01 23:00", "2024-01-02 23:00", "2024-01-03 23:00:00.000001"]
    folder = source(
        transfer_file=[
            make_delivery(number, None, sent=time) for number, time in enumerate(times)
        ]
    )
    assert_rows(
        deliveries.stream_delivery_sessions(spark, folder, target).select(
            "last_file_id", "n_files"
        ),
        [(1, 2), (2, 1)],
    )
    write_table(
        Path(folder, "transfer_file.parquet", "late.parquet"),
        "transfer_file",
        [make_delivery(9, "", sent="2024-01-03")],
    )
    assert_rows(
        deliveries.stream_delivery_sessions(spark, folder, target).select(
            "last_file_id", "n_files"
        ),
        [(2, 4)],
    )


def test_files_dropped_into_an_inbox_are_imported(spark, source, target, tmp_path):
    inbox, folder = tmp_path / "inbox", source()
    inbox.mkdir()
    for n_offices in (1, 2):
        text = xml_transfer(
            *(xml_object("plan_office", f"o{n}") for n in range(n_offices))
        )
        (inbox / f"2401_version{n_offices}.xtf").write_text(text)
        state = deliveries.stream_import_deliveries(
            spark, folder, target, inbox=str(inbox)
        )
        assert_rows(
            state.select("t_datasetname", "n_objects", "n_accepted"),
            [("2401", n_offices, n_offices)],
        )

    (inbox / "2401_late.xtf").write_text(xml_transfer())
    os.utime(inbox / "2401_late.xtf", (1e9, 1e9))
    state = deliveries.stream_import_deliveries(spark, folder, target, inbox=str(inbox))
    assert_rows(state.select("n_objects", "n_accepted"), [(2, 3)])


def test_features_are_appended_once_across_runs(spark, source, target):
    tables = generate_edge_case_tables(seed=8)
    rows = tables.pop("plan_feature")
    folder = source(plan_feature=rows[:100], **tables)
    assert features.stream_publish_features(spark, folder, target).count() == 100
    write_table(
        Path(folder, "plan_feature.parquet", "later.parquet"),
        "plan_feature",
        rows[100:],
    )
    assert_matches_sql(
        features.stream_publish_features(spark, folder, target),
        folder,
        features_sql.PUBLISHED_FEATURES,
    )


def test_a_dataset_name_that_is_no_integer_stops_the_stream(spark, source):
    with pytest.raises(StreamingQueryException, match="no integer: 25x2"):
        features.stream_publish_features(
            spark, source(plan_feature=[dict(t_datasetname="25x2")])
        )
