"""Run each stream in micro-batches, restarting between them and replaying a batch to simulate crash recovery."""

import random
from pathlib import Path

import pytest

from fenceline.model.bundle import MissingBundleError
from fenceline.plans import streams, streams_sql
from fenceline.sources.catalog import table_path
from tests.brute_force import is_near_quartile
from tests.odd_tables import make_edge_case_tables, post, write_tables
from tests.support import assert_results_equal, run_sql, write_rows


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("**/_checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_in_micro_batches(spark, tmp_path, query, tables, source_table):
    rows = tables.pop(source_table)
    random.Random(6).shuffle(rows)
    data_dir = write_tables(tmp_path / "in", tables)
    output_dir = tmp_path / "out"
    source_dir = Path(table_path(data_dir, source_table))

    write_rows(source_dir / "first.parquet", source_table, rows[::2])
    query(spark, data_dir, str(output_dir))
    delete_last_commits(output_dir)
    write_rows(source_dir / "second.parquet", source_table, rows[1::2])
    query(spark, data_dir, str(output_dir))
    delete_last_commits(output_dir)
    return query(spark, data_dir, str(output_dir)), data_dir


@pytest.mark.parametrize(
    ("query", "sql", "streamed"),
    [
        (
            streams.stream_channel_summary,
            streams_sql.STREAM_CHANNEL_SUMMARY,
            "acquisitions",
        ),
        (streams.stream_post_ingest, streams_sql.STREAM_POST_INGEST, "post_exports"),
        (streams.stream_daily_totals, streams_sql.STREAM_DAILY_TOTALS, "posts"),
        (
            streams.stream_latest_counters,
            streams_sql.STREAM_LATEST_COUNTERS,
            "post_refreshes",
        ),
        (
            streams.stream_outlier_alerts,
            streams_sql.STREAM_OUTLIER_ALERTS,
            "post_refreshes",
        ),
        (streams.serving_job, streams_sql.SERVING_JOB, "score_requests"),
        (
            streams.stream_serving_monitor,
            streams_sql.STREAM_SERVING_MONITOR,
            "score_requests",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_boundaries_restarts_and_replays_do_not_change_result(
    spark, tmp_path, query, sql, streamed
):
    result_df, data_dir = run_in_micro_batches(
        spark, tmp_path, query, make_edge_case_tables(), streamed
    )
    assert_results_equal(result_df, run_sql(sql, data_dir))


def test_streaming_quartiles_stay_within_rank_error(spark, tmp_path):
    rng = random.Random(7)
    values = {
        "reel": sorted(int(rng.paretovariate(1) * 1000) for _ in range(30_000)),
        "live": [0],
    }
    posts = [
        post(0, post_type=post_type, impressions=value)
        for post_type in values
        for value in values[post_type]
    ]
    result_df, _ = run_in_micro_batches(
        spark, tmp_path, streams.stream_impression_quartiles, {"posts": posts}, "posts"
    )
    estimates = result_df.collect()
    assert {row[:2] for row in estimates} == {("reel", 30_000), ("live", 1)}
    for post_type, _, *quartiles in estimates:
        assert all(
            is_near_quartile(value, values[post_type], k, 0.01)
            for k, value in enumerate(quartiles, start=1)
        )


def test_serving_does_not_start_without_a_model(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {**make_edge_case_tables(), "model_bundles": []}
    )
    with pytest.raises(MissingBundleError):
        streams.serving_job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_large_state_uses_rocksdb_without_changing_session_conf(
    spark, odd_tables, tmp_path
):
    original_conf = spark.conf.getAll
    streams.stream_latest_counters(spark, odd_tables, str(tmp_path))
    assert spark.conf.getAll == original_conf
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "_checkpoint" / "offsets" / "0").read_text()
    )
