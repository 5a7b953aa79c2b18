"""Tests for the CSV readers. All files are synthetic, and some are deliberately malformed."""

import csv
import io
import json
import random
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException

from fenceline.jobs.file_scoring import build_file_payloads, scan_folder
from fenceline.operators.lineage import with_fixed_partitions
from fenceline.session import temporary_settings
from fenceline.sources.csv_files import (
    read_inferred,
    read_lines,
    read_records,
    read_texts,
)
from tests.support import sorted_rows, write_files


@pytest.fixture(params=[2**27, 700], ids=["whole", "cut"])
def tiny_splits(spark, request):
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": request.param}
    ):
        yield


@pytest.fixture(params=[2**27, 7, 2], ids=["whole", "cut", "shredded"])
def any_cuts(spark, request):
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": request.param}
    ):
        yield


def test_preserves_line_numbers_across_splits(spark, tmp_path, tiny_splits):
    lines = [f"line\r{i}" if i % 9 else "" for i in range(1, 400)]
    folder = write_files(
        tmp_path,
        {"a b+%.csv": "\n".join(lines), "b.csv": "x\r\ny\r\n", "c.txt": "other"},
    )
    expected = [("a b+%.csv", i, line) for i, line in enumerate(lines)] + [
        ("b.csv", 0, "x"),
        ("b.csv", 1, "y"),
    ]
    assert sorted_rows(read_lines(spark, folder)) == expected


def test_single_split_files_skip_first_pass(spark, tmp_path, monkeypatch):
    partitions_spy = Mock(wraps=with_fixed_partitions)
    monkeypatch.setattr(
        "fenceline.sources.records.with_fixed_partitions", partitions_spy
    )
    folder = write_files(
        tmp_path, {"one_block.csv": "x\n" * 5, "three_blocks.csv": "x\n" * 15}
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 10}):
        assert [row[1] for row in sorted_rows(read_lines(spark, folder))] == [
            *range(5),
            *range(15),
        ]
        assert partitions_spy.call_args.args[0].rdd.getNumPartitions() == 3


def test_quoted_fields_round_trip(spark, tmp_path, tiny_splits):
    rng, files, expected = random.Random(2), {}, []
    tokens = [
        "a",
        "é😀",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "#",
        "\n",
        "\r\n",
        "\n\n",
        "\r",
        "\t",
    ]
    for name, line_ending in [("lf.csv", "\n"), ("crlf.csv", "\r\n")]:
        records = [
            ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in "ab"] + [str(i)]
            for i in range(150)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_ending).writerows(
            [["any", "head\ner", "names"], *records]
        )
        files[name] = buffer.getvalue()
        expected += [
            (name, i, *record, False, None, None)
            for i, record in enumerate(records, start=1)
        ]
    assert sorted_rows(
        read_records(spark, write_files(tmp_path, files), ["a", "b", "c"])
    ) == sorted(expected)


def test_stray_quote_or_wrong_field_count_does_not_corrupt_other_records(
    spark, tmp_path, any_cuts
):
    text = 'a,b\r\n1,5" screen\r\n\r\n2",x\r\n\n3\r\n4,x,y\r\n5,"x\ny"\r\n6,z'
    records_df = read_records(
        spark,
        write_files(tmp_path, {"big.csv": text, "small.csv": "a,b\n7,z\n"}),
        ["a", "b"],
    )
    assert sorted_rows(
        records_df.filter("NOT malformed").drop("malformed", "raw_text", "n_lines")
    ) == [
        ("big.csv", 1, "1", '5" screen'),
        ("big.csv", 2, '2"', "x"),
        ("big.csv", 5, "5", "x\ny"),
        ("big.csv", 6, "6", "z"),
        ("small.csv", 1, "7", "z"),
    ]
    assert sorted_rows(records_df.filter("malformed").select("record_no")) == [
        (3,),
        (4,),
    ]


def test_line_ending_handling_is_independent_of_split_boundaries(
    spark, tmp_path, any_cuts
):
    files = {
        "blank.csv": "\r\na,b\r\n1,2\r\n",
        "mark.csv": '\ufeff"a\n",b\n1,2\n',
        "open.csv": 'a,b\n1,"x\n2,y\n',
        "quoted.csv": 'a,b\n1,"5\r"\r\n2,"\n"',
        "return.csv": "a,b\n1,2\r",
    }
    assert sorted_rows(
        read_records(spark, write_files(tmp_path, files), ["a", "b"])
    ) == [
        ("blank.csv", 1, "1", "2", False, None, None),
        ("mark.csv", 1, "1", "2", False, None, None),
        ("open.csv", 1, "1", None, True, '1,"x\n2,y', 2),
        ("quoted.csv", 1, "1", "5\r", False, None, None),
        ("quoted.csv", 2, "2", "\n", False, None, None),
        ("return.csv", 1, "1", "2\r", False, None, None),
    ]


def test_scan_folder_matches_file_payloads(spark, tmp_path, any_cuts):
    files = {
        "1.csv": "\ufeffa,b\n1,2\n",
        "2.csv": "a,b\n1,2\r",
        "3.csv": "a,b\n1,2\n\r",
        "4.csv": "\ufeff\na\n1",
    }
    folder = write_files(tmp_path, files)
    expected = [
        ("1.csv", 1, None, 2),
        ("2.csv", 1, 1, None),
        ("3.csv", 1, 1, 2),
        ("3.csv", 2, None, None),
    ]
    expected += [("4.csv", 1, None, None), ("4.csv", 2, None, None)]
    assert sorted_rows(scan_folder(spark, folder, ["a", "b"])) == expected
    payloads = sorted_rows(
        build_file_payloads(read_texts(spark, folder), ["a", "b"]).select(
            "file_name", "records_json"
        )
    )
    actual = [
        (name, i, *record.values())
        for name, text in payloads
        for i, record in enumerate(json.loads(text), 1)
    ]
    assert actual == expected


def test_preserves_raw_text_of_records_merged_by_unclosed_quote(
    spark, tmp_path, tiny_splits
):
    merged_text = (
        '1,"open\n' + "".join(f"{i},plain\n" for i in range(2, 99)) + '99,"shut"'
    )
    folder = write_files(tmp_path, {"a.csv": f"a,b\n{merged_text}\n100,x\n"})
    records_df = read_records(spark, folder, ["a", "b"]).select(
        "a", "raw_text", "n_lines"
    )
    assert sorted_rows(records_df) == [("1", merged_text, 99), ("100", None, None)]


def test_unclosed_quote_exceeding_size_limit_raises(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": 'a,b\n1,"open\n' + ("x" * 999 + "\n") * 5000}
    )
    for split_bytes in (2**27, 2**20):
        conf = {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.minPartitionNum": 1,
        }
        with temporary_settings(spark, conf), pytest.raises(
            PythonException, match="quote that does not close"
        ):
            read_records(spark, folder, ["a", "b"]).count()


def test_large_file_is_read_in_parallel_after_config_change(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": "a\n" + "".join(f'"{i}\n"\n' for i in range(1, 500))}
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        records_df = read_records(spark, folder, ["a"])
    assert records_df.selectExpr("spark_partition_id()").distinct().count() >= 5
    assert sorted_rows(records_df.select("record_no", "a")) == [
        (i, f"{i}\n") for i in range(1, 500)
    ]


@pytest.mark.parametrize("names", [["_a é+%.csv", ".b.csv", "c.csv"], ["_a.csv"]])
def test_reads_files_spark_treats_as_hidden(spark, tmp_path, names):
    folder = write_files(
        tmp_path, {**dict.fromkeys(names, "a\n1\n"), "_empty.csv": "", "_SUCCESS": ""}
    )
    assert sorted_rows(scan_folder(spark, folder, ["a"])) == [
        (name, 1, 1.0) for name in sorted(names)
    ]
    assert dict(sorted_rows(read_texts(spark, folder))) == {
        **dict.fromkeys(names, "a\n1\n"),
        "_empty.csv": "",
    }
    assert read_lines(spark, folder).count() == 2 * len(names)
    assert sorted_rows(read_inferred(spark, folder, "row")) == [
        (1, row + 1) for row in range(len(names))
    ]


def test_read_texts_includes_empty_files_and_ignores_other_extensions(spark, tmp_path):
    files = {"a é+%41.csv": "x\r\né", "empty.csv": ""}
    folder = write_files(
        tmp_path, {**files, "b.CSV": "x", "c.csv.tmp": "x", "d.done": ""}
    )
    assert sorted_rows(read_texts(spark, folder)) == list(files.items())


def test_resolves_columns_from_each_file_header(spark, tmp_path, tiny_splits):
    long_csv = (
        "\r\nnote,b,a,a\r\n" + "".join(f"x,{i},NA,1\r\n\n" for i in range(1, 300)) + "y"
    )
    folder = write_files(
        tmp_path, {"long.csv": long_csv, "short.csv": "a\n.5\n", "empty.csv": ""}
    )
    expected = [("long.csv", i, None, i) for i in range(1, 300)]
    expected += [("long.csv", 300, None, None), ("short.csv", 1, 0.5, None)]
    assert sorted_rows(scan_folder(spark, folder, ["a", "b"])) == expected


def test_distinguishes_same_named_files_in_different_subfolders(spark, tmp_path):
    folder = tmp_path / "in é+%20"
    for day in ("day=1", "day=2"):
        write_files(folder / day, {"a.csv": f"header\n{day}\n"})
    records = [("day=1/a.csv", 1, "day=1"), ("day=2/a.csv", 1, "day=2")]
    assert sorted_rows(read_lines(spark, str(folder)).filter("line_no > 0")) == records
    assert (
        sorted_rows(
            read_records(spark, str(folder), ["cell"]).drop(
                "malformed", "raw_text", "n_lines"
            )
        )
        == records
    )
    assert sorted_rows(read_texts(spark, str(folder))) == [
        (name, f"header\n{day}\n") for name, _, day in records
    ]
    glob_rows = sorted_rows(read_texts(spark, f"{folder}/*/a.csv"))
    assert glob_rows == [
        (f"{folder}/{name}", f"header\n{day}\n") for name, _, day in records
    ]


def test_read_inferred_numbers_records_in_file_order(spark, tmp_path, tiny_splits):
    def make_csv(numbers):
        return "n,half\n" + "".join(f"{n},{n / 2:g}\n" for n in numbers)

    folder = write_files(
        tmp_path, {"b.csv": make_csv(range(5, 400)), "a.csv": make_csv(range(1, 5))}
    )
    df = read_inferred(spark, folder, row_number="row")
    assert df.dtypes == [("n", "bigint"), ("half", "double"), ("row", "bigint")]
    assert sorted_rows(df) == [(n, n / 2, n) for n in range(1, 400)]


@pytest.mark.parametrize(
    ("read", "arguments"),
    [
        (read_lines, ()),
        (read_texts, ()),
        (read_records, (["a"],)),
        (read_inferred, ("row",)),
    ],
)
def test_folder_without_csv_files_raises(spark, tmp_path, read, arguments):
    for folder in (
        write_files(tmp_path, {"a.CSV": "x\n1\n"}),
        str(tmp_path / "absent"),
    ):
        with pytest.raises(FileNotFoundError, match="no .csv file"):
            read(spark, folder, *arguments)
