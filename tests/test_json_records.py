import json
import random

import pytest

from fenceline.domain.specimens import FEATURES
from fenceline.model.serving import parse_requests
from fenceline.plans.requests import request_payload_build
from fenceline.plans.requests_sql import FILE_RECORDS
from fenceline.session import temporary_settings
from tests import brute_force
from tests.support import sorted_rows, run_sql

# Synthetic payloads, most of them deliberately invalid.
PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "\u00a0",
    "\ufeff[{}]",
    "null",
    "12",
    '"[{}]"',
    '{"a b":1}',
    "[ ]",
    "[{}]",
    "[{}] x",
    "[{}][{}]",
    "[{}],[{}]",
    "[{}]]",
    "[{}]]}",
    '[{}]],"items":[[{}],[{}]',
    "[{},]",
    "[{}",
    "[null]",
    "[{},[{}]]",
    '[{},"{}"]',
    '[{"a b":"x"},1]',
    "[{'a b':1}]",
    '[{"a b":NaN}]',
    '[{"a b":"NaN"}]',
    '[{"a b":01}]',
    '[{"a b":1.}]',
    '[{"a b":+1}]',
    '[{"a b":1}/**/]',
    '[{"z":"a\tb"}]',
    '[{"z":"\\x"}]',
    '[{"a b":1,"c":null},{"c":-2.5e-1,"A B":"x","a_b":true,"z":{"c":"x","c":[]}}]',
    '[{"\\u0061 b":123456789012345678901234567890123456789012345}]',
    '[{"a b":1e999}]',
    '[{"a b":1e999},{"c":"41.5"}]',
    '[{"a b":""}]',
    '[{"a b":1},{"a b":false}]',
    '[{"a b":[1]}]',
    '[{"a b":{"x":1,"x":2}}]',
    '[{"a b":1,"a b":2}]',
    '[{"a b":"x","a b":2,"c":3},{"c":[{"c":1}],"c":null}]',
    '[{"a b":1,"a b":"1"}]',
    '[{"z":"\\":\\"t\\\\","c":1},{"z":":","c":"\\u0031"}]',
]


def generate_mutated_records(count: int) -> list[str]:
    rng, mutated = random.Random(3), []
    for _ in range(count):
        payload = rng.choice(PAYLOADS[-13:])
        offset = rng.randrange(len(payload) + 1)
        fragment = rng.choice(["", *'[]{},:"\\ 1-e.', "null", "{},", '"c":'])
        mutated.append(
            payload[:offset] + fragment + payload[offset + rng.randrange(3) :]
        )
    return mutated


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_requests_matches_strict_json_parser(spark, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        requests_df = spark.createDataFrame(
            [(payload,) for payload in PAYLOADS + generate_mutated_records(5000)],
            "payload string",
        )
        for payload, *actual in parse_requests(requests_df, ["a b", "c"]).collect():
            assert tuple(actual) == brute_force.parse_payload(
                payload, ["a b", "c"]
            ), payload


def test_detects_invalid_value_at_end_of_large_payload(spark):
    payload = json.dumps(
        [{"c": 1, "note": 'x"' * 50_000}, *[{"c": 2}] * 20_000, {"c": "3"}]
    )
    requests_df = spark.createDataFrame([(payload,)], "payload string")
    assert parse_requests(requests_df, ["c"]).select(
        "reason", "record_no"
    ).collect() == [("bad_value", 20_002)]


def test_record_and_column_oriented_json_round_trip(spark, data_dir):
    expected = {}
    for file_name, _, *values in sorted_rows(
        run_sql(f"SELECT * FROM {FILE_RECORDS}", data_dir)
    ):
        expected.setdefault(file_name, []).append(dict(zip(FEATURES, values)))
    payloads = request_payload_build(spark, data_dir).collect()
    assert sorted(row["file_name"] for row in payloads) == sorted(expected)
    for file_name, n_records, records_json, columns_json in payloads:
        records = expected[file_name]
        assert (n_records, json.loads(records_json)) == (len(records), records)
        assert json.loads(columns_json) == {
            key: [record[key] for record in records] for key in FEATURES
        }
