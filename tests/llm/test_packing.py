import random
import struct
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fenceline.llm import queries, recipe
from fenceline.llm.bin_genetics import Island
from fenceline.llm.packing import (
    EvolutionConfig,
    pack_pieces,
    run_epoch,
    assemble_sequences,
)
from fenceline.llm.tokens import tokenize_documents
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, table
from tests.support import sorted_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(recipe.get_vocabulary().path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def generate_triplet_lengths(n_bins):
    """Generate ``n_bins`` triplets of lengths that each sum to 1000, a hard case for best-fit decreasing."""
    rng, lengths = random.Random(9), []
    for _ in range(n_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, 255)
        lengths += [first, second, 1000 - first - second]
    return lengths


FRAGMENTS = [
    "<|endoftext|>",
    "'s",
    "'LL",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u0301",
    "ΟΔΟΣ",
    ".",
    ",!",
    "12",
    "İ",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS)
        | st.text(st.characters(max_codepoint=0x370), max_size=3)
        | st.text()
    )
)
def test_per_word_encoding_matches_reference_tokenizer(ids_of, fragments):
    texts = ["".join(fragments), *fragments]
    assert recipe.get_vocabulary().encode(pa.array(texts)) == [
        pack_token_ids(ids_of(text)) for text in texts
    ]


def test_encoding_matches_reference_for_latin_characters_with_full_cache(
    ids_of, monkeypatch
):
    monkeypatch.setattr("fenceline.llm.tokens.MAX_CACHED_WORDS", 40)
    text = " ".join(
        f"{char} a{char}{char}z. {char}?! Ab{char}" for char in map(chr, range(0x300))
    )
    for vocabulary in (
        replace(recipe.get_vocabulary(), by_word=False),
        recipe.get_vocabulary(),
    ):
        assert vocabulary.encode(pa.array(["skipped", text])[1:]) == [
            pack_token_ids(ids_of(text))
        ]


def test_packs_all_pieces_contiguously_in_no_more_sequences_than_best_fit(
    spark, tmp_path, ids_of
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a " * 2047),
        (2, "a " * 2048),
        *((i, generate_text(i, 7 * i)) for i in range(3, 120)),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(pack_token_ids(piece)))
        for doc_id, text in rows
        for token_ids in [ids_of(text)]
        for start in range(0, len(token_ids), 2048)
        for piece in [token_ids[start : start + 2048]]
    ]
    packed_rows = queries.packed_pieces(spark, str(tmp_path)).toArrow().to_pylist()
    assert Counter(tuple(piece.values())[:5] for piece in packed_rows) == Counter(
        expected
    )
    sequence_lengths = brute_force.compute_sequence_lengths(packed_rows)
    assert max(sequence_lengths) <= 2048
    assert len(sequence_lengths) <= brute_force.best_fit_decreasing(
        [piece[3] for piece in expected], 2048
    )


def test_genetic_algorithm_uses_fewer_sequences_than_best_fit(spark):
    lengths = generate_triplet_lengths(40)
    packed_df = pack_pieces(
        table(spark, "length int", [(length,) for length in lengths]),
        1000,
        EvolutionConfig(children=300),
    )
    sequence_lengths = brute_force.compute_sequence_lengths(
        packed_df.toArrow().to_pylist()
    )
    assert sum(sequence_lengths) == 40_000 and max(sequence_lengths) <= 1000
    assert len(sequence_lengths) <= brute_force.best_fit_decreasing(lengths, 1000) - 2


def test_crossover_assigns_all_items_within_capacity_without_empty_bins():
    lengths = np.array(generate_triplet_lengths(30))
    island = Island(lengths, 1000, [1])
    parent_a, *_, parent_b = island.founders(4)
    for _ in range(50):
        bin_loads = np.bincount(island.cross(parent_a, parent_b), lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 1000


def test_best_packing_migrates_to_next_island(spark):
    schema = (
        "shard bigint, island int, lengths array<int>, population array<array<int>>"
    )
    islands_df = spark.createDataFrame(
        [(0, island, generate_triplet_lengths(20), []) for island in range(3)], schema
    )
    rows = run_epoch(islands_df, 0, 1000, EvolutionConfig(islands=3)).collect()
    migrants = {(row.island + 1) % 3: row.population[:1] for row in rows if row.lengths}
    assert len(migrants) == 3 and migrants == {
        row.island: row.population for row in rows if row.lengths is None
    }


def test_documents_round_trip_through_multi_shard_packing(spark, ids_of):
    texts = {i: generate_text(i, i % 9) for i in range(200)}
    pieces_df = tokenize_documents(
        documents(spark, list(texts.items())), recipe.get_vocabulary(), 64
    )
    restored = {}
    for _, token_bytes, doc_ids, offsets in sorted_rows(
        assemble_sequences(
            pack_pieces(pieces_df, 64, EvolutionConfig(shard_size=50, epochs=1))
        )
    ):
        assert len(token_bytes) <= 4 * 64
        restored |= {
            doc_id: token_bytes[4 * start : 4 * end]
            for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 64])
        }
    assert restored == {
        doc_id: pack_token_ids(ids_of(text)) for doc_id, text in texts.items()
    }


def test_merges_underfilled_sequences_across_shards(spark):
    pieces_df = table(spark, "length int", [(1 + i % 3,) for i in range(300)])
    packed_df = pack_pieces(pieces_df, 600, EvolutionConfig(shard_size=10, epochs=1))
    assert list(
        brute_force.compute_sequence_lengths(packed_df.toArrow().to_pylist())
    ) == [600]


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert pack_pieces(
        tokenize_documents(documents(spark, []), recipe.get_vocabulary(), 8), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, "length int", [(None,), (0,), (8,), (9,)]), 8)
