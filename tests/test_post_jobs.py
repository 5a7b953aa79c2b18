"""Tests for the post jobs, using synthetic records, some of them deliberately invalid."""

from datetime import date, datetime

import pytest

from fenceline.jobs.post_analysis import load_posts, run_post_analysis
from fenceline.jobs.post_inbox import PostInbox
from fenceline.jobs.post_updates import DailyTotals, PostDelivery, PostStore
from fenceline.operators.constraints import ConstraintError
from fenceline.plans import post_distributions, post_profiles
from fenceline.sources.table import Table
from tests.odd_tables import (
    DST_GAP_TIME,
    make_export_record,
    make_export_csv,
    post,
    make_refresh_record,
    write_tables,
)
from tests.support import make_df, sorted_rows, write_files, write_rows


@pytest.fixture
def store(spark, tmp_path):
    write_rows(
        tmp_path / "posts.parquet",
        "posts",
        [post(1, description="first"), post(2, plays=9)],
    )
    return PostStore(
        spark, str(tmp_path / "store"), starting_from=str(tmp_path / "posts.parquet")
    )


def test_post_analysis_loads_validates_and_reports(spark, tmp_path):
    posts = [
        post(i, impressions=i, likes=0, description='two\r\n"lines"')
        for i in (1, 2, 3, 4, 5, 6, 7, 100)
    ]
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": make_export_csv([*posts, post(9, likes="many")]) + "10,short\r\n"},
    )
    analysis = run_post_analysis(spark, input_dir, str(tmp_path))

    stored_df = Table(spark, f"{tmp_path}/post").read()
    assert sorted_rows(stored_df.select("description").distinct()) == [
        ('two\r\n"lines"',)
    ]
    rejects_df = (
        Table(spark, f"{tmp_path}/post_rejects")
        .read()
        .select("record_no", "post_id", "reason", "raw_value")
    )
    assert sorted_rows(rejects_df) == [
        (9, "9", "bad_value", "many"),
        (10, "10", "malformed", None),
    ]
    assert sorted_rows(analysis.null_profile) == [
        ("data_comment", 8, 8),
        ("follows", 0, 8),
        ("plays", 8, 8),
    ]
    assert ("impressions", -4.0, 12.0, 8, 1) in sorted_rows(analysis.outlier_counts)
    report = sorted_rows(analysis.report)
    assert len({panel for panel, *_ in report}) == 8
    assert ("impressions", True, "all", "q3", 6.0) in report
    assert ("daily_impressions", False, "2024-01-02", "total", 128.0) in report


@pytest.mark.parametrize("n_records", [0, 1])
def test_load_fails_before_writing_with_fewer_than_two_records(
    spark, tmp_path, n_records
):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": "\r\n" + make_export_csv([post(1)] * n_records)}
    )
    with pytest.raises(ConstraintError, match="at least 2"):
        load_posts(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_carriage_return_in_quoted_last_field_is_not_a_line_ending(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": make_export_csv([post(1, plays="5\r"), post(2, plays=5)])},
    )
    assert sorted_rows(
        load_posts(spark, input_dir, str(tmp_path)).select("post_id")
    ) == [(2,)]
    rejects_df = Table(spark, f"{tmp_path}/post_rejects").read()
    assert sorted_rows(rejects_df.select("reason", "raw_value")) == [
        ("bad_value", "5\r")
    ]


def test_extra_timestamp_formats_are_parsed_only_when_specified(spark, tmp_path):
    times = [
        "03/10/2024 2:30:00 AM",
        " 03/10/2024 12:00:01 PM",
        "02/30/2024 1:00:00 AM",
        "03/10/2024 13:00:00 PM",
    ]
    posts = [post(i, publish_time=time) for i, time in enumerate(times)] + [
        post(0, publish_time="3/10/2024 2:30")
    ]
    input_dir = write_files(tmp_path / "in", {"a.csv": make_export_csv(posts)})
    assert sorted_rows(
        load_posts(spark, input_dir, str(tmp_path)).select("post_id")
    ) == [(0,)]
    loaded_df = load_posts(spark, input_dir, str(tmp_path), ["MM/dd/yyyy h:mm:ss a"])
    assert sorted_rows(loaded_df.select("post_id", "publish_time", "written_time")) == [
        (0, DST_GAP_TIME, times[0]),
        (1, datetime(2024, 3, 10, 12, 0, 1), times[1]),
    ]


def test_inbox_tracks_outcome_of_every_record_across_deliveries(
    spark, tmp_path, stop_before_commit
):
    first_batch = [post(1), post(1), post(2), post(2, likes=0), post(3, likes="many")]
    second_batch = [post(1, likes=7), post(2), post(4)]
    inbox = PostInbox(
        spark,
        write_files(tmp_path / "drop", {"a.csv": make_export_csv(first_batch)}),
        str(tmp_path),
    )
    with stop_before_commit("record_outcomes"):
        inbox.take_delivery()
    for posts in (first_batch, second_batch, second_batch):
        write_files(tmp_path / "drop", {"a.csv": make_export_csv(posts)})
        inbox.take_delivery()

    assert sorted_rows(
        inbox.outcomes().select("delivery_no", "record_no", "post_id", "outcome")
    ) == [
        (1, 1, 1, "inserted"),
        (1, 2, 1, "copy"),
        (1, 3, 2, "key_conflict"),
        (1, 4, 2, "key_conflict"),
        (1, 5, None, "invalid"),
        (2, 1, 1, "refused"),
        (2, 2, 2, "inserted"),
        (2, 3, 4, "inserted"),
    ]
    store = PostStore(spark, str(tmp_path))
    assert sorted_rows(store.read().select("post_id", "likes")) == [
        (1, 50),
        (2, 50),
        (4, 50),
    ]
    reject_counts_df = store.refused_records().groupBy("reason").count()
    assert sorted_rows(reject_counts_df) == [
        ("bad_value", 1),
        ("key_conflict", 2),
        ("key_stored", 1),
    ]


@pytest.mark.parametrize("is_stopped", [False, True])
def test_outcomes_for_duplicate_records_null_keys_and_duplicate_stored_keys(
    spark, tmp_path, either_size, stop_before_commit, is_stopped
):
    write_rows(
        tmp_path / "posts.parquet",
        "posts",
        [post(1), post(2), post(2, likes=0), post(3), post(None)],
    )
    landing_dir = write_files(tmp_path / "drop", {"a.csv": make_export_csv([])})
    inbox = PostInbox(
        spark,
        landing_dir,
        str(tmp_path / "out"),
        starting_from=str(tmp_path / "posts.parquet"),
    )
    inbox.take_delivery()
    assert inbox.outcomes().isEmpty()

    posts_a = [post(4, likes="many"), post(1), post(4), post(2), post(3), post(None)]
    posts_b = [post(4), post(1), post(3, likes=0), post(5)]
    write_files(
        tmp_path / "drop",
        {"a.csv": make_export_csv(posts_a), "b.csv": make_export_csv(posts_b)},
    )
    if is_stopped:
        with stop_before_commit("record_outcomes"):
            inbox.take_delivery()
    inbox.take_delivery()
    assert sorted_rows(inbox.outcomes().drop("digest")) == [
        ("a.csv", 1, 1, None, "invalid"),
        ("a.csv", 2, 1, 1, "copy"),
        ("a.csv", 3, 1, 4, "inserted"),
        ("a.csv", 4, 1, 2, "copy"),
        ("a.csv", 4, 1, 2, "refused"),
        ("a.csv", 5, 1, 3, "key_conflict"),
        ("a.csv", 6, 1, None, "invalid"),
        ("b.csv", 1, 1, 4, "copy"),
        ("b.csv", 2, 1, 1, "copy"),
        ("b.csv", 3, 1, 3, "key_conflict"),
        ("b.csv", 4, 1, 5, "inserted"),
    ]


def test_fixed_size_reports_return_all_rows_for_empty_input(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"posts": []})
    expected = {
        post_distributions.outlier_counts: [(None, None, 0, 0)] * 5,
        post_distributions.follows_zero_fill_effect: [(0, *[None] * 6, 0)] * 2,
        post_distributions.repeated_outlier_trimming: [(1, 0, None, None, 0)] * 5,
        post_profiles.daily_periodicity: [(lag, 0, None) for lag in range(1, 29)] * 2,
    }
    for query, expected_rows in expected.items():
        assert [row[1:] for row in sorted_rows(query(spark, data_dir))] == expected_rows
    assert [
        row[2:]
        for row in sorted_rows(post_profiles.counter_correlations(spark, data_dir))
    ] == [(0, None, None)] * 21


def test_hashtags_are_deduplicated_per_post_ignoring_case(spark, tmp_path):
    posts = [
        post(1, description="#Vel,#vel#to_2 # x"),
        post(2, description="a#VEL #É", impressions=0, account_id=2),
    ]
    assert sorted_rows(
        post_profiles.hashtag_performance(
            spark, write_tables(tmp_path, {"posts": posts})
        )
    ) == [
        ("to_2", 1, 1, 1000, 50, 1000.0, 50.0),
        ("vel", 2, 2, 1000, 100, 500.0, 100.0),
        ("é", 1, 1, 0, 50, 0.0, None),
    ]


def test_append_rejects_existing_keys_and_is_idempotent(
    spark, store, stop_before_commit
):
    records = [
        make_export_record("a.csv", 1, 2, likes=0),
        make_export_record("a.csv", 2, 3),
        make_export_record("a.csv", 3, 3),
        make_export_record("a.csv", 4, "x"),
    ]
    exports_df = make_df(spark, "post_exports", records)
    with stop_before_commit("post"):
        store.append(PostDelivery.of(exports_df, "monday"))
    for _ in range(2):
        store.append(PostDelivery.of(exports_df, "monday"))
        assert sorted_rows(store.read().select("post_id", "likes", "account_id")) == [
            (1, 50, 1),
            (2, 50, 1),
            (3, 50, 7),
        ]
        assert sorted_rows(store.refused_records().select("record_no", "reason")) == [
            (1, "key_stored"),
            (4, "bad_value"),
        ]


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark, store):
    exports_df = make_df(
        spark,
        "post_exports",
        [make_export_record("a.csv", 1, 2, likes=0), make_export_record("a.csv", 2, 3)],
    )
    for _ in range(2):
        store.upsert(PostDelivery.of(exports_df, "monday"))
        assert sorted_rows(
            store.read().select(
                "post_id", "likes", "plays", "account_id", "inserted_by"
            )
        ) == [
            (1, 50, None, 1, None),
            (2, 0, None, 1, None),
            (3, 50, None, 7, "monday"),
        ]


def test_stale_refresh_does_not_overwrite_merged_refresh(
    spark, store, stop_before_commit
):
    newer_refreshes = [
        make_refresh_record(5, 1, hour=9, likes=20),
        make_refresh_record(4, 1, hour=9, likes=99),
        make_refresh_record(6, 1, None),
        make_refresh_record(7, 8, 1),
    ]
    with stop_before_commit("post"):
        store.merge_readings(make_df(spark, "post_refreshes", newer_refreshes))
    store.merge_readings(make_df(spark, "post_refreshes", newer_refreshes * 2))
    store.merge_readings(
        make_df(spark, "post_refreshes", [make_refresh_record(9, 1, hour=8, likes=70)])
    )
    merged_df = store.read().select("post_id", "description", "refresh_id", "likes")
    assert sorted_rows(merged_df) == [(1, "first", 5, 20), (2, "caption", None, 50)]
    assert sorted_rows(store.refused_refreshes().select("refresh_id", "reason")) == [
        (6, "unusable"),
        (7, "unknown_post"),
    ]


def test_daily_totals_use_latest_refresh_per_post(spark, tmp_path, stop_before_commit):
    posts = [
        post(1),
        post(2),
        post(3, publish_time=None),
        post(4, publish_time=datetime(2024, 5, 6)),
    ]
    totals = DailyTotals(make_df(spark, "posts", posts), str(tmp_path))
    first_batch_df = make_df(
        spark,
        "post_refreshes",
        [
            make_refresh_record(1, 1, hour=1, likes=60),
            make_refresh_record(2, 3, hour=5, likes=45),
        ],
    )
    second_batch_df = make_df(
        spark,
        "post_refreshes",
        [
            make_refresh_record(3, 1, hour=2, likes=65),
            make_refresh_record(4, 3, hour=4, likes=0),
        ],
    )
    with stop_before_commit("daily_totals"):
        totals.apply_readings(first_batch_df)
    for refreshes_df in (
        first_batch_df,
        second_batch_df,
        second_batch_df,
        first_batch_df,
    ):
        totals.apply_readings(refreshes_df)
    assert sorted_rows(
        totals.read().select("publish", "total_likes", "likes_change")
    ) == [
        (None, 45, -5),
        (date(2024, 1, 2), 115, 15),
        (date(2024, 5, 6), 50, 0),
    ]
