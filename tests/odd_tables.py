"""Small synthetic input tables that cover edge cases."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from fenceline.domain.posts import POST_RULES
from fenceline.domain.specimens import FEATURE_COLUMNS, FEATURES
from fenceline.sources.catalog import table_path
from tests.support import write_rows

CHANNELS = ["referral", "paid advertising", "email marketing", "social media"]
FIRST_POST_ID = 2**53 + 1

# This local time falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def post(post_id: int, **overrides) -> dict:
    return {
        "post_id": post_id,
        "description": "caption",
        "duration": 0,
        "publish_time": datetime(2024, 1, 2, 7, 5),
        "permalink": "https://pics.example/p/a/",
        "post_type": "image",
        "data_comment": None,
        "date_label": "to date",
        "impressions": 1000,
        "reach": 900,
        "likes": 50,
        "shares": 5,
        "follows": 2,
        "comments": 3,
        "saves": 4,
        "plays": None,
        "account_id": 1,
        **overrides,
    }


def make_export_record(
    file_name: str, record_no: int, post_id: object, **overrides
) -> dict:
    fields = {
        name: None if value is None else str(value)
        for name, value in post(post_id, **overrides).items()
    }
    return {**fields, "file_name": file_name, "record_no": record_no, "account_id": 7}


def make_export_csv(posts: list[dict]) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, POST_RULES.names, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(posts)
    return buffer.getvalue()


def make_refresh_record(
    refresh_id: int, post_id: int, hour: int | None, **overrides
) -> dict:
    refreshed_at = (
        None if hour is None else datetime(2025, 1, 1) + timedelta(hours=hour)
    )
    return {
        **post(post_id, **overrides),
        "refresh_id": refresh_id,
        "refreshed_at": refreshed_at,
    }


def make_file_lines(file_name: str, *lines: str | None) -> list[dict]:
    header = "id,channel,cost,rate,revenue"
    return [
        {"file_name": file_name, "line_no": i, "line_text": line}
        for i, line in enumerate((header, *lines))
    ]


def _acquisitions(rng: random.Random) -> list[dict]:
    rows = [
        {
            "customer_id": rng.choice([None, 7, 7, rng.randrange(100)]),
            "channel": rng.choice(
                [*CHANNELS[:2] * 4, "Referral", "referral ", "", None]
            ),
            "cost": rng.choice(
                [
                    0.0,
                    -0.0,
                    math.nan,
                    math.inf,
                    None,
                    10.0,
                    10.0,
                    *[rng.uniform(1, 50)] * 30,
                ]
            ),
            "conversion_rate": rng.choice(
                [math.nan, None, *[0.0] * 15, *[rng.random()] * 20]
            ),
            "revenue": rng.choice([None, 0, -40, 10**15, *[rng.randrange(500)] * 30]),
        }
        for _ in range(300)
    ]
    return [*rows, *rows[:20], {"customer_id": 500, "channel": CHANNELS[2]}]


def _acquisition_lines() -> list[dict]:
    return [
        *make_file_lines(
            "clean.csv",
            "1001,referral,10,0.5,110",
            '"1002","social media"," 2.5e1 ",".5","30.0"',
            "",
            None,
        ),
        *make_file_lines(
            "copies.csv",
            "1001.0,referral,1e1,0.50,+110",
            "1003,referral,0,0.5,5",
            "1003,referral,-0,.5,5",
        ),
        *make_file_lines(
            "conflict.csv", "1002,social media,25,0.5,31", "7,referral,1,1,1"
        ),
        *make_file_lines(
            "unknown.csv", '1004,"radio, ""local""",1,0.1,9', "1005, referral,1,0.1,9"
        ),
        *make_file_lines("header only.csv"),
        *make_file_lines(
            "controls.csv",
            "2001,refer\rral,1,1,1",
            "2002,referral,1,1,1\r",
            "2003,referral,1,1,1\n",
        ),
        *make_file_lines(
            "escapes.csv",
            "2004,a\x00\x01b,1,1,1",
            '2005,"a\\""b",1,1,1',
            "#2006,referral,1,1,1",
        ),
        *make_file_lines(
            "dirty.csv",
            "id,channel,cost,rate,revenue",
            "1006,referral,1,0.1",
            "1007,referral,1,0.1,9,9",
            '1008,ref"erral,1,0.1,9',
            '1009,"referral"x,1,0.1,9',
            " ",
            ",,,,",
            '1010,"NA",1,0.1,9',
            "1011,NULL,7.5f,0.1,9",
            "9223372036854775808,referral,1,0.1,9",
            "1001,referral,1e999,0.5,110",
        ),
    ]


def _posts(rng: random.Random) -> list[dict]:
    rows = [
        post(
            FIRST_POST_ID + i,
            description="é😀\n" * rng.randrange(9),
            duration=rng.randrange(60),
            publish_time=rng.choice(
                [None, *[DST_GAP_TIME + timedelta(days=2 * rng.randrange(12))] * 20]
            ),
            post_type=rng.choice(
                ["reel", "reel", "reel", "image", "Image", "image ", "all"]
            ),
            impressions=rng.choice([0, 1000, 1000, 1000, *[rng.randrange(3000)] * 4]),
            likes=rng.randrange(80),
            reach=rng.randrange(4000),
            follows=rng.choice([None, -7, 0, 0, 0, *[rng.randrange(9)] * 9]),
            plays=rng.choice([None, 5]),
            account_id=rng.choice([1, rng.randrange(60)]),
        )
        for i in range(200)
    ]
    rng.shuffle(rows)
    return [
        *rows,
        post(1, post_type="😀", impressions=4 * 10**12, likes=3 * 10**12),
        post(2, post_type="\uffee", impressions=0, data_comment=""),
        post(3, post_type="live"),
        post(-4, post_type="live", impressions=0),
    ]


def _post_exports() -> list[dict]:
    captions = ["\x00", "\ufeffa", " ", "\\", '\\"', '""', "#", "\r", "\n"]
    invalid_cases = [
        {"likes": "12.5"},
        {"likes": "1,204", "description": "NA"},
        {"duration": "", "reach": None},
        {"permalink": "x" * 51},
        {"post_type": "x" * 30 + " ", "data_comment": "y" * 101},
        {"publish_time": "25/03/2024 10:15"},
        {"publish_time": "2/30/2024 10:15"},
        {"publish_time": "1/2/2024 24:00"},
        {"publish_time": "N/A"},
        {"plays": "9.1E+15"},
    ]
    return [
        make_export_record(
            "clean.csv",
            1,
            11,
            description='a "b",\r\nc\\',
            publish_time="3/10/2024 2:30",
            follows="NULL",
        ),
        make_export_record(
            "clean.csv", 2, 12, post_type="😀" * 30, impressions=" 0.00 "
        ),
        make_export_record("clean.csv", 3, FIRST_POST_ID, likes="77.0", follows="NaN"),
        make_export_record("clean.csv", 4, 3, post_type="live"),
        make_export_record("copies.csv", 1, 13, publish_time="01/02/2024 07:05"),
        make_export_record(
            "copies.csv", 2, "+13.0", publish_time=" 2024-01-02T07:05:00"
        ),
        make_export_record("copies.csv", 3, 1, plays="1"),
        make_export_record("single.csv", 1, 1),
        make_export_record("controls.csv", 1, 21, saves="1\r"),
        make_export_record("controls.csv", 2, "\r"),
        *(
            make_export_record("controls.csv", i, 20 + i, description=text)
            for i, text in enumerate(captions, start=3)
        ),
        *(
            make_export_record("dirty.csv", i, 11, **overrides)
            for i, overrides in enumerate(invalid_cases, start=1)
        ),
    ]


def _post_refreshes(rng: random.Random) -> list[dict]:
    rows = [
        make_refresh_record(
            i,
            rng.choice([FIRST_POST_ID, 999, FIRST_POST_ID + rng.randrange(200)]),
            rng.choice([None, *range(6)]),
            impressions=rng.choice([None, 0, *[rng.randrange(9000)] * 6]),
            follows=rng.choice([None, -90, 3]),
        )
        for i in range(120)
    ]
    return [*rows, *rows[:30]]


def _random_feature_values(rng: random.Random) -> list[float]:
    return [round(rng.gauss(0, 1), 1) for _ in FEATURES]


def _specimens(rng: random.Random) -> list[dict]:
    rows, columns = [], FEATURE_COLUMNS.values()
    for i in rng.sample(range(-50, 500), 89):
        values = [
            rng.choice([None, math.nan, math.inf, -math.inf, 1e4, *[x] * 30])
            for x in _random_feature_values(rng)
        ]
        rows.append(
            {
                "specimen_id": i,
                **dict(zip(columns, values)),
                "target": rng.choice([0, 0, 1, 1, None, -1, 9]),
            }
        )
    return [*rows, {"specimen_id": 2**60, "target": 1}]


def _holdout_files(rng: random.Random) -> list[dict]:
    full_csv = (
        "\n".join(
            [
                ",".join(FEATURES),
                *(",".join(map(str, _random_feature_values(rng))) for _ in range(12)),
            ]
        )
        + "\n"
    )
    files = {
        "full.csv": full_csv,
        "a b+c%20é.csv": full_csv.replace("\n", "\r\n"),
        "_reordered.csv": "\n\nnote,lens gain,mean radius,mean radius\n"
        "x,1,2,3\n\n,NA, 0.5 \ny\n1,2,3,4,5\n \nz,inf,1e999",
        "types.csv": "a,b,c,d,,mean_radius\n1,1.0,9223372036854775808,NULL,x, 7\n-2,2,1,,1,+8\r",
        "header only.csv": ",".join(FEATURES),
        "empty.csv": "",
        "blank.csv": "\r\n\n",
        "other.CSV": full_csv,
        "other.csv.tmp": full_csv,
    }
    return [{"file_name": name, "file_text": text} for name, text in files.items()]


def _score_requests(rng: random.Random) -> list[dict]:
    valid = [
        json.dumps(
            [dict(zip(FEATURES, _random_feature_values(rng))) for _ in range(1 + i % 5)]
        )
        for i in range(20)
    ]
    edge_cases = [
        None,
        " \n",
        "[",
        "[]",
        "{}",
        "[{}]",
        "[{},1]",
        '[{},{"lens gain":"1"}]',
        ' [{"x":[1],"lens gain":9e3}] ',
    ]
    rows = [
        {
            "request_id": i,
            "caller_id": rng.choice([None, 1, 2]),
            "received_at": DST_GAP_TIME + timedelta(minutes=rng.randrange(-90, 90)),
            "payload": payload,
        }
        for i, payload in enumerate([*edge_cases, *valid])
    ]
    return [*rows, *rows[5:15]]


def _model_bundles(rng: random.Random) -> list[dict]:
    def build_tree(round_no: int, node_no: int = 1) -> list[dict]:
        node = {"round_no": round_no, "node_no": node_no}
        if node_no >= 2**8 or rng.random() < 0.3:
            return [{**node, "leaf_value": rng.gauss(0, 1)}]
        feature = rng.choice(FEATURES)
        threshold = rng.randint(-9, 9) / 10
        split = {
            "feature": feature,
            "threshold": threshold,
            "missing_left": rng.random() < 0.5,
        }
        return [
            *build_tree(round_no, 2 * node_no),
            {**node, **split},
            *build_tree(round_no, 2 * node_no + 1),
        ]

    return [
        {
            "bundle_id": bundle_id,
            "base_margin": rng.gauss(0, 1),
            "scaler": [
                {"feature": key, "mean": rng.random(), "std": 2.0}
                for key in FEATURES[: bundle_id % 3]
            ],
            "nodes": [
                node
                for round_no in range(1, 4 + bundle_id % 4)
                for node in build_tree(round_no)
            ],
        }
        for bundle_id in (3, 2**40 + 1, 1)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    return {
        "channels": [
            {"channel_id": 9 - i, "channel_name": name}
            for i, name in enumerate(CHANNELS)
        ],
        "acquisitions": _acquisitions(rng),
        "acquisition_lines": _acquisition_lines(),
        "posts": _posts(rng),
        "post_exports": _post_exports(),
        "post_refreshes": _post_refreshes(rng),
        "specimens": _specimens(rng),
        "holdout_files": _holdout_files(rng),
        "score_requests": _score_requests(rng),
        "model_bundles": _model_bundles(rng),
    }


def write_tables(folder: Path, tables: dict[str, list[dict]], parts: int = 3) -> str:
    for name, rows in tables.items():
        for part in range(parts):
            write_rows(
                Path(table_path(str(folder), name)) / f"{part}.parquet",
                name,
                rows[part::parts],
            )
    return str(folder)
