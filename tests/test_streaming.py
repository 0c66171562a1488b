"""Test that streaming results match batch results regardless of arrival order, batching or restarts."""

import os
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from flowprep.operators.lookups import create_local_df
from flowprep.plans import captures_sql, scoring_sql
from flowprep.schema import FEATURES
from flowprep.streaming import (
    alerts,
    alerts_sql,
    ingest,
    learning,
    monitoring,
    monitoring_sql,
    sinks,
)
from tests.odd_tables import write_parts
from tests.support import (
    assert_matches_sql,
    collect_by_row_id,
    read_archived_captures,
    reference_roc_auc,
    run_sql,
    summary,
    write_files,
)


def append_to_feed(source, feed, name, part, n_parts=2):
    """Append a random subset of a table to a feed to simulate late events and duplicates across batches."""
    table = pq.read_table(Path(source, f"{name}.parquet"))
    row_indices = np.random.default_rng(0).permutation(len(table))[part::n_parts]
    (feed / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.take(row_indices), feed / f"{name}.parquet" / f"part-{part}.parquet"
    )
    # Set each file's mtime a month earlier than the previous file's to simulate a backfill.
    os.utime(
        feed / f"{name}.parquet" / f"part-{part}.parquet",
        (0, 10**9 - part * 30 * 86_400),
    )


def run_with_failure_before_commit(module, run_job):
    """Run a job, injecting a failure after a micro-batch is processed but before Spark commits it."""

    def run_failing_stream(stream_df, output, on_batch, *args):
        def process_and_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise RuntimeError("stopped")

        sinks.run_stream(stream_df, output, process_and_fail, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(module, "run_stream", run_failing_stream)
        run_job()


@pytest.mark.parametrize(
    ("module", "job", "statement"),
    [
        (alerts, alerts.stream_detect_flows, alerts_sql.ALERTS),
        (alerts, alerts.stream_alert_counts, alerts_sql.HOURLY_ALERT_COUNTS),
        (alerts, alerts.stream_source_alerts, alerts_sql.ALERTS_BY_SOURCE),
        (monitoring, monitoring.stream_scaler_refresh, monitoring_sql.INPUT_DRIFT),
    ],
    ids=["alerts", "hourly counts", "sources", "drift"],
)
def test_stream_matches_batch_after_late_events_and_restart(
    spark, odd_tables, tmp_path, output, module, job, statement
):
    feed = tmp_path / "feed"
    append_to_feed(odd_tables, feed, "live_flows", 0)
    run_with_failure_before_commit(module, lambda: job(spark, feed, output, odd_tables))
    append_to_feed(odd_tables, feed, "live_flows", 1)
    assert_matches_sql(job(spark, feed, output, odd_tables), statement, odd_tables)
    if job is alerts.stream_detect_flows:
        scored_flags = run_sql(scoring_sql.DETECT_LIVE_FLOWS, odd_tables)[
            "scored"
        ].to_pylist()
        assert summary(output)["events_skipped"] == scored_flags.count(False)


def test_late_events_are_counted_exactly_once(spark, plain_tables, tmp_path, output):
    first_alert_id = run_sql(alerts_sql.ALERTS, plain_tables)["event_id"][0].as_py()
    table = pq.read_table(
        Path(plain_tables, "live_flows.parquet"),
        filters=[("event_id", "=", first_alert_id)],
    )
    feed = tmp_path / "live_flows.parquet"
    feed.mkdir()
    for part, days in enumerate([(1, 20), (1, 2, 19, 20)]):
        rows = [
            {
                **table.to_pylist()[0],
                "event_id": day,
                "received_at": datetime(2024, 5, day),
            }
            for day in days
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), feed / f"part-{part}.parquet"
        )
        alerts_df = alerts.stream_detect_flows(spark, tmp_path, output, plain_tables)
    assert sorted(alerts_df.toPandas().event_id) == [1, 2, 19, 20]


def test_running_metrics_match_batch_after_restart(spark, odd_tables, tmp_path, output):
    feed = tmp_path / "feed"
    append_to_feed(odd_tables, feed, "class_scores", 0)
    run_with_failure_before_commit(
        monitoring, lambda: monitoring.stream_model_metrics(spark, feed, output)
    )
    append_to_feed(odd_tables, feed, "class_scores", 1)
    metrics_df = monitoring.stream_model_metrics(spark, feed, output)
    assert_matches_sql(metrics_df, monitoring_sql.RUNNING_CLASS_METRICS, odd_tables)


def test_each_capture_file_is_loaded_once(spark, odd_tables, tmp_path, output):
    files = list(read_archived_captures(odd_tables).items())
    landing = write_files(tmp_path / "landing", dict(files[::2]))
    run_with_failure_before_commit(
        ingest, lambda: ingest.watch_capture_folder(spark, landing, output)
    )
    write_files(tmp_path / "landing", dict(files[1::2]))
    row_counts = (
        ingest.watch_capture_folder(spark, landing, output)
        .toPandas()
        .groupby("file_name")
        .n_rows.sum()
    )

    manifest = (
        run_sql(captures_sql.CAPTURE_FILE_MANIFEST, odd_tables)
        .to_pandas()
        .set_index("file_name")
    )
    audit = (
        run_sql(captures_sql.CLEANING_AUDIT, odd_tables)
        .to_pandas()
        .set_index("file_name")
    )
    audit = audit.loc[manifest.index[manifest.usable]]
    assert (
        row_counts.to_dict()
        == (audit.n_read - audit.n_invalid).loc[lambda counts: counts > 0].to_dict()
    )
    file_statuses = pd.read_parquet(output / "files").set_index(
        "file_name", verify_integrity=True
    )
    assert file_statuses.skipped.to_dict() == (~manifest.usable).to_dict()
    assert file_statuses.n_invalid[audit.index].to_dict() == audit.n_invalid.to_dict()


def test_ingests_all_rows_from_hidden_and_large_multipart_files(
    spark, tmp_path, output
):
    def make_csv_lines(start, stop):
        return "".join(
            f"{i}{',1' * (len(FEATURES) - 1)},x\n" for i in range(start, stop)
        )

    def run_ingest():
        return {
            row.file_name: row[2:]
            for row in ingest.watch_capture_folder(spark, landing, output).collect()
        }

    landing = tmp_path / "landing"
    header = f"{','.join(FEATURES)},Label\n"
    parts = {
        f"part-{part}.txt": header * (part == 0)
        + make_csv_lines(100 * part, 100 * part + 100)
        for part in range(9)
    }
    write_files(landing / "_night" / "file_name=_large.csv", parts)
    write_files(landing, {"_site.csv": header + make_csv_lines(0, 3)})
    assert run_ingest() == {"_site.csv": (3, 3)}
    write_files(
        landing,
        {
            ".site.csv": header + make_csv_lines(0, 2),
            "plain.csv": header + make_csv_lines(5, 6),
        },
    )
    write_files(landing, {"night.ready": "_night\n"})
    run_with_failure_before_commit(ingest, run_ingest)
    assert run_ingest() == {
        "_site.csv": (3, 3),
        ".site.csv": (2, 1),
        "plain.csv": (1, 5),
        "_large.csv": (900, 404_550),
    }


def test_incremental_training_is_idempotent_and_independent_of_batching(
    spark, plain_tables, tmp_path, output
):
    single_batch = collect_by_row_id(learning.learn_from_stream(spark, plain_tables))
    feed = tmp_path / "feed"
    write_parts(
        pq.read_table(Path(plain_tables, "flows.parquet")), feed / "flows.parquet", 3
    )
    run_with_failure_before_commit(
        learning,
        lambda: learning.learn_from_stream(spark, feed, output, files_per_batch=1),
    )
    incremental = collect_by_row_id(
        learning.learn_from_stream(spark, feed, output, files_per_batch=1)
    )
    pd.testing.assert_frame_equal(incremental, single_batch, atol=1e-8)
    assert len(list((output / "models").glob("batch=*"))) == 3
    test = incremental.query("split == 'test'")
    assert len(test) / len(incremental) == pytest.approx(0.2, abs=0.03)
    assert reference_roc_auc(test.binary_label, test.score) >= 0.85


def test_upserts_are_correct_across_replays_and_snapshots(spark, folder):
    schema = StructType.fromDDL("key int, value int")
    table = sinks.UpsertTable(folder, schema, ["key"], snapshot_every=2)
    expected = {}
    assert table.read().count() == 0
    for batch_id in (0, 1, 2, 2, 3, 4):
        changes = {batch_id: batch_id, -1: batch_id}
        table.upsert(create_local_df(spark, changes.items(), schema), batch_id)
        expected |= changes
        assert dict(table.read().collect()) == expected
