"""Tests for the customer jobs. All records are synthetic, and some are deliberately invalid."""

from fenceline.domain.customers import default_channels
from fenceline.jobs.customer_value import (
    ChannelSummary,
    load_customer_files_strict,
    run_customer_value,
)
from fenceline.sources.table import Table
from tests.odd_tables import make_file_lines
from tests.support import make_df, sorted_rows, write_files

INPUT_FILES = {
    "a.csv": "id,via,c,r,v\n1,referral,10,0.5,110\n2,referral,20,0.25,100\n\n3,email marketing,10,0.5,110\n7,x,1,1,1\n",
    "b.csv": ",,,,\r\n4,email marketing,0,0.5,50\r\n5,social media,15,0.5,315\r\n6,podcast,8,0.5,88\r\n"
    '"1",referral,10.0,.5,110.0\r\n7,x,1,1,2\r\n8,referral,free,1,1',
    "header only.csv": "9,referral,1,1,1",
}


def test_customer_value_job_overwrites_tables_and_builds_report(spark, tmp_path):
    location = str(tmp_path / "out")
    run_customer_value(
        spark,
        write_files(tmp_path / "old", {"old.csv": "h\n99,paid advertising,1,1,1\nx\n"}),
        location,
    )
    report_df = run_customer_value(
        spark, write_files(tmp_path / "new", INPUT_FILES), location
    )

    assert sorted_rows(
        report_df.groupBy("sort_no", "channel_name").pivot("panel").sum("mean_value")
    ) == [
        (1, "email marketing", 0.5, 5.0, 5.0, 80.0),
        (2, "social media", 0.5, 15.0, 10.0, 315.0),
        (3, "referral", 0.375, 15.0, 3.0, 105.0),
    ]
    customers_df = (
        Table(spark, f"{location}/customer")
        .read()
        .select("customer_id", "channel_id", "lifetime_value")
    )
    assert sorted_rows(customers_df) == [
        (1, 1, 5.0),
        (2, 1, 1.0),
        (3, 3, 5.0),
        (4, 3, None),
        (5, 4, 10.0),
        (6, None, 5.0),
    ]
    assert Table(spark, f"{location}/channel").read().count() == 4
    assert sorted_rows(Table(spark, f"{location}/customer_rejects").read()) == [
        ("a.csv", 5, "key_conflict", "7,x,1,1,1"),
        ("b.csv", 5, "key_conflict", "7,x,1,1,2"),
        ("b.csv", 6, "bad_value", "8,referral,free,1,1"),
    ]


def test_strict_load_stores_valid_files_once_and_rejects_invalid_files(
    spark, tmp_path, stop_before_commit
):
    batch_1 = make_file_lines("first.csv", "1,referral,1,1,1")
    batch_2 = [
        *make_file_lines("good.csv", "1,referral,2,1,1"),
        *make_file_lines("bad.csv", "2,referral,1,1,1", "3,radio,1,1,1"),
    ]

    def load(lines):
        return load_customer_files_strict(
            make_df(spark, "acquisition_lines", lines), channels_df, str(tmp_path)
        )

    channels_df = default_channels(spark)
    load(batch_1)
    with stop_before_commit("customer_files"):
        load(batch_1 + batch_2)
    file_status_df = load(batch_1 + batch_2).select("file_name", "accepted", "n_stored")
    assert sorted_rows(file_status_df) == [
        ("bad.csv", False, 0),
        ("first.csv", True, 1),
        ("good.csv", True, 1),
    ]
    assert Table(spark, f"{tmp_path}/customer_files").read().count() == 2


def test_channel_summary_add_is_idempotent(spark, tmp_path, stop_before_commit):
    existing_row = {
        "customer_id": 1,
        "channel": "referral",
        "cost": 10.0,
        "conversion_rate": 0.5,
        "revenue": 110,
    }
    batch = make_file_lines(
        "a.csv", "1,referral,99,1,1", "2,referral,20,0.25,100", "3,social media,0,1,7"
    )

    def add_batch():
        summary = ChannelSummary(
            make_df(spark, "acquisitions", [existing_row]), str(tmp_path)
        )
        summary.add(make_df(spark, "acquisition_lines", batch))
        return sorted_rows(summary.read(default_channels(spark)))

    ChannelSummary(make_df(spark, "acquisitions", [existing_row]), str(tmp_path))
    with stop_before_commit("channel_totals"):
        add_batch()
    for _ in range(2):
        assert add_batch() == [
            ("referral", 2, 1, 15.0, 105.0, 0.375, 3.0),
            ("social media", 1, 1, 0, 7, 1, None),
        ]
