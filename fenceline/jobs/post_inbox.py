"""Incrementally ingest post deliveries from a drop folder and record the outcome of every record.

In addition to the ``PostStore`` tables, the job maintains ``record_outcomes`` under ``location``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fenceline.domain.posts import POST_RULES
from fenceline.jobs.post_updates import PostDelivery, PostStore
from fenceline.operators.joins import broadcast_if_small
from fenceline.operators.validation import is_valid
from fenceline.sources.csv_files import read_records
from fenceline.sources.table import Table

_OUTCOMES_SCHEMA = "file_name string, record_no bigint, delivery_no int, post_id bigint, outcome string, digest string"


class PostInbox:
    """Ingests deliveries, identified by content hash so that reruns are idempotent, even after an interruption."""

    def __init__(
        self,
        spark: SparkSession,
        drop_folder: str,
        location: str,
        starting_from: str | None = None,
    ):
        self._spark = spark
        self._drop_folder = drop_folder
        self._store = PostStore(spark, location, starting_from)
        self._outcomes = Table(spark, f"{location}/record_outcomes")
        self._outcomes.ensure_columns(StructType.fromDDL(_OUTCOMES_SCHEMA))

    def outcomes(self) -> DataFrame:
        """Return every delivered record with its 1-based ``delivery_no`` and its outcome.

        The outcome is 'invalid', 'key_conflict' (within its delivery), 'inserted' (first record of a new post), 'copy'
        (identical to the stored post) or otherwise 'refused'. The store quarantines all but inserts and copies.
        """
        return self._outcomes.read()

    def take_delivery(
        self, file_accounts: DataFrame | None = None, time_formats: Sequence[str] = ()
    ) -> None:
        """Append new posts from the drop folder. ``file_accounts`` maps each ``file_name`` to its ``account_id``."""
        records = read_records(self._spark, self._drop_folder, POST_RULES.names)
        if file_accounts is not None:
            records = records.join(
                broadcast_if_small(file_accounts), "file_name", "left"
            )
        delivery = PostDelivery.of(
            records, self._drop_folder, time_formats, _record_position()
        )
        is_ingested, last_delivery_no = (
            self.outcomes()
            .agg(F.max(F.col("digest") == delivery.digest), F.max("delivery_no"))
            .first()
        )
        if not is_ingested:
            existing_posts = self._store.append(
                delivery, _values_digest(F.struct(*POST_RULES.names)).alias("kept")
            )
            delivery_metadata = {
                "delivery_no": F.lit((last_delivery_no or 0) + 1),
                **delivery.labels(),
            }
            self._outcomes.append(
                self._judge(delivery, existing_posts).withColumns(delivery_metadata)
            )

    @staticmethod
    def _judge(delivery: PostDelivery, existing_posts: DataFrame) -> DataFrame:
        """Assign each record an outcome, comparing it with ``existing_posts`` by hash to avoid shuffling captions.

        Any accepted post not in ``existing_posts`` was just inserted with the values that all of its records share.
        """
        reason = F.col("reason")
        key = F.col("typed.post_id")
        is_new = F.col("stored").isNull()
        records = delivery.checked.judged().select(
            "file_name",
            "record_no",
            "reason",
            key.alias("key"),
            F.when(is_valid() | (reason == "key_conflict"), key).alias("post_id"),
            _values_digest(F.col("typed")).alias("values"),
        )
        # When an interrupted delivery is retried, the posts it inserted are already in the table.
        is_from_this_delivery = is_new | (
            F.col("stored.inserted_in") == delivery.digest
        )
        is_first = F.col("first").isNull() | (_record_position() == F.col("first"))
        outcome = (
            F.when(reason == "key_conflict", reason)
            .when(~is_valid(), "invalid")
            .when(is_from_this_delivery & is_first, "inserted")
            .when(is_new | (F.col("values") == F.col("kept")), "copy")
            .otherwise("refused")
        )
        # Use separate join keys: joins on the same column would share a shuffle whose skew AQE cannot split.
        records = records.join(delivery.checked.first_copies(), "key", "left").join(
            existing_posts, "post_id", "left"
        )
        return records.withColumn("outcome", outcome)


def _record_position() -> Column:
    return F.struct("file_name", "record_no")


def _values_digest(values: Column) -> Column:
    return F.unhex(
        F.sha2(
            F.to_json(values, {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}), 256
        )
    )
