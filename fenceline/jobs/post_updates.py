"""Incrementally update stored posts and their daily totals.

Every update is idempotent and writes only the rows that change.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fenceline.domain.posts import (
    DAILY_COUNTERS,
    POST_RULES,
    is_valid_refresh,
    get_latest_refreshes,
    publish_date,
    refresh_sort_key,
    aggregate_daily_totals,
)
from fenceline.operators.joins import broadcast_by_row_count, broadcast_if_small
from fenceline.operators.lineage import checkpoint_and_count
from fenceline.operators.profiling import compute_content_hash
from fenceline.operators.validation import MALFORMED, ValidatedBatch
from fenceline.sources.catalog import SCHEMAS
from fenceline.sources.table import Table

# Provenance columns: the deliveries that inserted and last wrote a post, and its latest refresh.
_PROVENANCE_SCHEMA = "inserted_by string, inserted_in string, written_by string, refresh_id bigint, refreshed_at timestamp_ntz"


class PostDelivery(NamedTuple):
    """Validated post records. A ``name`` may be reused; the content ``digest`` distinguishes reruns from new data."""

    name: str
    digest: str
    checked: ValidatedBatch

    @classmethod
    def of(
        cls,
        records: DataFrame,
        name: str,
        time_formats: Sequence[str] = (),
        position: Column | None = None,
    ) -> PostDelivery:
        if "account_id" not in records.columns:
            records = records.withColumn("account_id", F.lit(None).cast("bigint"))
        batch = ValidatedBatch.of(
            records,
            POST_RULES.with_time_formats(time_formats),
            ["account_id"],
            position,
        )
        return cls(
            name,
            compute_content_hash(
                batch.validated.select(records.drop(MALFORMED).columns)
            ),
            batch,
        )

    def labels(self) -> dict[str, Column]:
        return {"delivery": F.lit(self.name), "digest": F.lit(self.digest)}


class PostStore:
    """Manages the ``post``, ``refused_records`` and ``refused_refreshes`` tables under ``location``."""

    def __init__(
        self, spark: SparkSession, location: str, starting_from: str | None = None
    ):
        """Open the store. A new one is seeded from the Parquet posts at ``starting_from``, which are not modified."""
        self._posts = Table(spark, f"{location}/post", key=["post_id"])
        self._refused_records = Table(
            spark, f"{location}/refused_records", ["digest", "file_name", "record_no"]
        )
        self._refused_refreshes = Table(
            spark, f"{location}/refused_refreshes", key=["refresh_id"]
        )
        self._posts.ensure_columns(
            StructType.fromDDL(f"{SCHEMAS['posts']}, {_PROVENANCE_SCHEMA}"),
            starting_from,
        )

    def read(self) -> DataFrame:
        return self._posts.read()

    def refused_records(self) -> DataFrame:
        return self._refused_records.read()

    def refused_refreshes(self) -> DataFrame:
        return self._refused_refreshes.read()

    def append(self, delivery: PostDelivery, *extra_cols: Column) -> DataFrame:
        """Insert a delivery's new posts and reject records for posts that existed before it.

        Returns a lookup of the accepted posts already in the table, ready to join: ``post_id``, the ``stored``
        provenance struct, and ``extra_cols`` evaluated on the stored rows.
        """
        existing_posts, n_existing = self._stored_posts_of(delivery, *extra_cols)
        previously_stored = existing_posts.filter(
            ~F.col("stored.inserted_in").eqNullSafe(delivery.digest)
        )
        self._refuse(
            delivery.checked.rejected(previously_stored).withColumns(delivery.labels())
        )
        lookup = broadcast_by_row_count(existing_posts, n_existing)
        posts = delivery.checked.accepted().join(
            lookup.select("post_id", "stored"), "post_id", "left"
        )
        self._posts.append(
            self._delivered(posts.filter(F.col("stored").isNull()), delivery)
        )
        return lookup

    def upsert(self, delivery: PostDelivery) -> None:
        """Insert a delivery's new posts and overwrite all exported values of existing ones."""
        existing_posts, n_existing = self._stored_posts_of(delivery)
        self._refuse(delivery.checked.rejected().withColumns(delivery.labels()))
        posts = delivery.checked.accepted().join(
            broadcast_by_row_count(existing_posts, n_existing), "post_id", "left"
        )
        self._posts.upsert(self._delivered(posts, delivery))

    def merge_readings(self, refreshes: DataFrame) -> None:
        """Update each post's counters from its latest valid refresh, if that is newer than the stored one."""
        posts = self.read()
        latest_refreshes, n_latest = checkpoint_and_count(
            get_latest_refreshes(refreshes)
        )
        lookup = broadcast_by_row_count(latest_refreshes, n_latest)

        matched_ids = posts.select("post_id").join(lookup, "post_id", "left_semi")
        unmatched_ids = latest_refreshes.join(
            matched_ids, "post_id", "left_anti"
        ).select("post_id", F.lit(True).alias("is_unknown"))
        reason = F.when(~is_valid_refresh(), "unusable").when(
            F.col("is_unknown"), "unknown_post"
        )
        self._refused_refreshes.upsert(
            refreshes.join(broadcast_if_small(unmatched_ids), "post_id", "left")
            .select(*refreshes.columns, reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
            .distinct()
        )

        unchanged_cols = [
            name for name in posts.columns if name not in latest_refreshes.columns
        ]
        stored_posts = posts.select(
            "post_id", *unchanged_cols, refresh_sort_key().alias("stored_reading")
        )
        self._posts.upsert(
            stored_posts.join(lookup, "post_id").filter(
                refresh_sort_key() > F.col("stored_reading")
            )
        )

    def _refuse(self, records: DataFrame) -> None:
        self._refused_records.ensure_columns(records.schema.toNullable())
        self._refused_records.upsert(records)

    def _stored_posts_of(
        self, delivery: PostDelivery, *extra_cols: Column
    ) -> tuple[DataFrame, int]:
        """Look up and count the accepted posts that already exist. A small delivery does not shuffle the table."""
        provenance = F.struct("account_id", "inserted_by", "inserted_in").alias(
            "stored"
        )
        stored_posts = self.read().select("post_id", provenance, *extra_cols)
        incoming_ids = broadcast_if_small(delivery.checked.accepted().select("post_id"))
        # Accepted keys are unique. A semi join would be pushed below ``extra_cols`` and shuffle all their inputs.
        return checkpoint_and_count(stored_posts.join(incoming_ids, "post_id"))

    @staticmethod
    def _delivered(posts: DataFrame, delivery: PostDelivery) -> DataFrame:
        is_new = F.col("stored").isNull()
        return posts.withColumns(
            {
                "account_id": F.coalesce("stored.account_id", "account_id"),
                "inserted_by": F.when(is_new, delivery.name).otherwise(
                    F.col("stored.inserted_by")
                ),
                "inserted_in": F.when(is_new, delivery.digest).otherwise(
                    F.col("stored.inserted_in")
                ),
                "written_by": F.lit(delivery.name),
                "refresh_id": F.lit(None),
                "refreshed_at": F.lit(None),
            }
        )


class DailyTotals:
    """Totals per publish date, incrementally updated from post refreshes.

    ``corrections`` logs each applied refresh and its deltas, providing the baseline for the next refresh.
    ``daily_totals`` holds the totals and their cumulative change since the initial load.
    """

    _CORRECTIONS = (
        "post_id bigint, refreshed_at timestamp_ntz, refresh_id bigint, publish date, "
        "impressions bigint, likes bigint, impressions_change bigint, likes_change bigint"
    )

    def __init__(self, posts: DataFrame, location: str):
        """Open the totals at ``location``, initialising them from ``posts`` if they do not exist yet."""
        self._posts = posts
        self._corrections = Table(posts.sparkSession, f"{location}/corrections")
        self._totals = Table(
            posts.sparkSession, f"{location}/daily_totals", key=["publish"]
        )
        self._corrections.ensure_columns(StructType.fromDDL(self._CORRECTIONS))
        if not self._totals.exists():
            zero_deltas = {
                f"{name}_change": F.lit(0).cast("bigint") for name in DAILY_COUNTERS
            }
            self._totals.replace(
                aggregate_daily_totals(posts).drop("n_posts").withColumns(zero_deltas)
            )

    def read(self) -> DataFrame:
        return self._totals.read()

    def apply_readings(self, refreshes: DataFrame) -> None:
        """Update the daily totals for posts with a valid refresh newer than the last one applied."""
        baseline = self._posts.select(
            "post_id", publish_date(), F.struct(*DAILY_COUNTERS).alias("first")
        )
        last_applied = (
            self._corrections.read()
            .groupBy("post_id")
            .agg(
                F.max(F.struct("refreshed_at", "refresh_id", *DAILY_COUNTERS)).alias(
                    "applied"
                )
            )
        )
        deltas = {
            f"{name}_change": F.col(name)
            - F.coalesce(f"applied.{name}", f"first.{name}")
            for name in DAILY_COUNTERS
        }
        self._corrections.append(
            get_latest_refreshes(refreshes)
            .join(baseline, "post_id")
            .join(last_applied, "post_id", "left")
            .filter(
                refresh_sort_key()
                > F.struct("applied.refreshed_at", "applied.refresh_id")
            )
            .withColumns(deltas)
        )
        self._totals.accumulate(self._corrections, self._sum_up)

    @staticmethod
    def _sum_up(corrections: DataFrame) -> DataFrame:
        return corrections.groupBy("publish").agg(
            *(
                F.sum(f"{name}_change").alias(f"total_{name}")
                for name in DAILY_COUNTERS
            ),
            *(
                F.sum(f"{name}_change").alias(f"{name}_change")
                for name in DAILY_COUNTERS
            ),
        )
