"""Test block stitching without Spark, so thousands of generated files can be split at arbitrary boundaries."""

import codecs
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from fenceline.sources import records
from fenceline.sources.records import RecordFormat

LAYOUTS = [
    RecordFormat(quoted=True),
    RecordFormat(skips_empty_lines=False),
    RecordFormat(exact_header=True),
]
CSV_FRAGMENTS = [b"a", b",", b'"', b'""', b"\n", b"\r\n", b"\r", b',"', b'"\n']


def split_into_blocks(data, block_bytes):
    """Split data as Spark does: strip the BOM and assign each line to the block containing the preceding byte."""
    lines_by_block = defaultdict(list)
    offset = 0
    text = data.removeprefix(codecs.BOM_UTF8)
    for line in text.removesuffix(b"\n").split(b"\n") if text else ():
        lines_by_block[max(offset - 1, 0) // block_bytes * block_bytes].append(
            line + b"\n"
        )
        offset = (offset or len(data) - len(text)) + len(line) + 1
    return [
        (
            {
                "file": "a.csv",
                "size": len(data),
                "start": start,
                "length": min(block_bytes, len(data) - start),
            },
            lines,
        )
        for start, lines in lines_by_block.items()
    ]


def read(data, block_bytes, record_format):
    blocks, stitched = split_into_blocks(data, block_bytes), []
    if blocks and block_bytes < len(data):
        stitched = list(
            records._stitch_blocks(
                [records._summarise_block(*block, record_format) for block in blocks],
                record_format,
            )
        )
    parsed = [
        (row["record_no"], row["text"], row["header"])
        for row in stitched
        if "text" in row
    ]
    state_by_offset = {row["start"]: row for row in stitched if "start" in row}
    for block, lines in blocks:
        numbered = records._number_block_records(
            block | state_by_offset.get(block["start"], {}), lines, record_format
        )
        parsed += zip(numbered["record_no"], numbered["text"], numbered["header"])
    return sorted(
        (record_no, text, header if record_no and record_format.exact_header else None)
        for record_no, text, header in parsed
    )


@settings(max_examples=3000, deadline=None)
@given(
    st.booleans(),
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=24),
    st.integers(1, 9),
    st.sampled_from(LAYOUTS),
)
def test_split_file_yields_same_records_as_unsplit_file(
    has_bom, fragments, block_bytes, record_format
):
    data = codecs.BOM_UTF8 * has_bom + b"".join(fragments)
    assert read(data, block_bytes, record_format) == read(data, 2**27, record_format)
