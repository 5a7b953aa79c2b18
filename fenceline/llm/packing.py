"""Sequence packing of document pieces using an island-model grouping genetic algorithm.

Pieces are hash-partitioned into shards of bounded size, so each shard reflects the corpus's length distribution. Each
shard is solved by a ring of islands, one Spark group per island. Between epochs, a shuffle migrates each island's
elites to the next island. The least-filled sequences of all shards are then repacked recursively. The search uses
only lengths and bin indices; it does not shuffle token ids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fenceline.llm.bin_genetics import Island
from fenceline.operators.joins import broadcast_by_row_count
from fenceline.operators.lineage import materialize
from fenceline.session import add_package_to_worker_path

_ISLANDS_SCHEMA = (
    "shard bigint, island int, lengths array<int>, population array<array<int>>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings per shard of about ``shard_size`` pieces. ``children`` caps offspring per island per epoch."""

    shard_size: int = 8192
    islands: int = 3
    population: int = 4
    elites: int = 1
    epochs: int = 3
    children: int = 40
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shard_size, self.islands, self.population, self.epochs) < 1:
            raise ValueError(
                "Shard size, islands, population and epochs must all be at least 1."
            )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset``, packing sequences contiguously up to ``capacity``.

    Requires a ``length`` between 1 and ``capacity``. Input columns are preserved, except that existing ``sequence_id``
    and ``offset`` columns are overwritten. Every row is placed, including duplicates, and ties in length are broken
    by row order. Empty input returns no rows. Sequence ids are arbitrary; both they and the packing depend on the
    input partitioning.
    """
    keyed_df = materialize(
        pieces_df.select(
            F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("key")
        )
    )
    length = F.col("piece.length")
    is_valid_length = F.coalesce(length.between(1, capacity), F.lit(False))
    n_short, n_invalid = keyed_df.agg(
        F.count_if(length < capacity), F.count_if(~is_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces do not have a length of 1 to {capacity}.")

    short_df = keyed_df.where(length < capacity).select(
        "key", length.cast("int").alias("length")
    )
    placed_df = keyed_df.join(
        _compute_placements(short_df, n_short, capacity, config), "key", "left"
    )
    # A full-length piece gets its own sequence.
    piece = F.col("piece").withField("sequence_id", F.coalesce("first_key", "key"))
    return placed_df.select(
        piece.withField("offset", F.zeroifnull("offset")).alias("piece")
    ).select("piece.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        )
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences_df = grouped_df.select(
        "sequence_id", token_ids, "pieces.doc_id", "pieces.offset"
    )
    return sequences_df.toDF("sequence_id", "ids", "doc_ids", "offsets")


def _compute_placements(
    short_df: DataFrame, n_pieces: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each ``key`` with the ``first_key`` of its sequence and its ``offset`` within that sequence."""
    n_shards = max(1, math.ceil(n_pieces / config.shard_size))
    placed_df = _pack_shards(short_df, n_shards, capacity, config)
    if not 1 < n_shards < n_pieces:
        return placed_df.select("key", "first_key", "offset")

    # The search concentrates a shard's unused capacity in one sequence, which is then repacked as a single piece.
    placed_df = materialize(placed_df)
    totals_df = placed_df.groupBy("shard", F.col("first_key").alias("key")).agg(
        F.sum("length").cast("int").alias("length")
    )
    least_filled_df = (
        totals_df.groupBy("shard")
        .agg(F.min(F.struct("length", "key")).alias("emptiest"))
        .select("emptiest.*")
    )
    moves_df = _compute_placements(least_filled_df, n_shards, capacity, config).toDF(
        "first_key", "destination", "shift"
    )
    return placed_df.join(
        broadcast_by_row_count(materialize(moves_df), n_shards), "first_key", "left"
    ).select(
        "key",
        F.coalesce("destination", "first_key").alias("first_key"),
        (F.col("offset") + F.zeroifnull("shift")).alias("offset"),
    )


def _pack_shards(
    short_df: DataFrame, n_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Pack each ``shard`` independently, returning ``key``, ``length``, ``first_key`` and ``offset`` per piece."""
    shards = short_df.groupBy(F.pmod(F.xxhash64("key"), F.lit(n_shards)).alias("shard"))
    shards = materialize(
        shards.agg(
            F.sort_array(F.collect_list(F.struct("key", "length"))).alias("pieces")
        )
    )

    islands_df = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.col("pieces.length").alias("lengths"),
        F.array().cast("array<array<int>>").alias("population"),
    )
    # Islands are small but compute-heavy, so fix the partition count to stop AQE from coalescing them by size.
    n_partitions = min(
        n_shards * config.islands,
        int(short_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    for epoch in range(config.epochs):
        islands_df = run_epoch(
            islands_df.repartition(n_partitions, "shard", "island"),
            epoch,
            capacity,
            config,
        )

    fittest = F.get("population", 0)
    best_per_shard = islands_df.where(F.col("lengths").isNotNull()).groupBy("shard")
    best_per_shard = best_per_shard.agg(
        F.min(F.struct(F.array_max(fittest), fittest.alias("bin")))["bin"].alias("bin")
    )
    binned_df = shards.join(best_per_shard, "shard").select(
        "shard", F.inline(F.arrays_zip("pieces", "bin"))
    )
    bin_window = Window.partitionBy("shard", "bin").orderBy("pieces.key")
    return binned_df.select(
        "shard",
        "pieces.*",
        F.min("pieces.key").over(bin_window).alias("first_key"),
        (F.sum("pieces.length").over(bin_window) - F.col("pieces.length")).alias(
            "offset"
        ),
    )


def run_epoch(
    islands_df: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve each island, including its migrants. Elites migrate to the next island in a row with null ``lengths``."""
    add_package_to_worker_path(islands_df.sparkSession)
    schema = StructType.fromDDL(_ISLANDS_SCHEMA)

    def evolve_island(table: pa.Table) -> pa.Table:
        shard_id = table["shard"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths = table["lengths"].drop_null()[0].values.to_numpy()
        island = Island(lengths, capacity, [config.seed, shard_id, island_id, epoch])
        # Row order after a shuffle is nondeterministic, so sort to make task retries produce the same offspring.
        population = sorted(
            (x.values.to_numpy() for row in table["population"] for x in row),
            key=np.ndarray.tobytes,
        )
        parents = population or island.founders(config.population)
        fittest = island.evolve(parents, config.population, config.children)
        target_islands = [island_id, (island_id + 1) % config.islands]
        columns = [
            [shard_id, shard_id],
            target_islands,
            [lengths, None],
            [fittest, fittest[: config.elites]],
        ]
        return pa.table(columns, schema=to_arrow_schema(schema))

    return islands_df.groupBy("shard", "island").applyInArrow(evolve_island, schema)
