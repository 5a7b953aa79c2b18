"""Parse raw string records into typed rows, deduplicate them by key and report rejection reasons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.operators.constraints import ConstraintError, TableRules
from fenceline.operators.joins import broadcast_by_row_count, broadcast_if_small
from fenceline.operators.lineage import (
    checkpoint,
    checkpoint_and_count,
    materialize,
    with_column_evaluated_once,
)

# Optional boolean column that readers set to flag records whose fields do not match the table schema.
MALFORMED = "malformed"


def validate_records(raw_df: DataFrame, rules: TableRules) -> DataFrame:
    """Validate each record independently, preserving its raw values. ``raw_df`` may be a streaming DataFrame.

    Adds ``typed``, a struct of the parsed values. Invalid records also get the first applicable ``reason`` out of
    'malformed', 'bad_value', 'missing_value' and 'too_long', and the leftmost ``column_name`` with that error.
    """
    malformed_checks = (
        [("malformed", None, F.col(MALFORMED))] if MALFORMED in raw_df.columns else []
    )
    type_checks = []
    required_checks = []
    length_checks = []
    for rule in rules.columns:
        is_null = F.isnull(f"typed.`{rule.name}`")
        if rule.type != "string":
            type_checks.append(("bad_value", rule.name, is_null & ~rule.is_missing()))
        if rule.required:
            required_checks.append(("missing_value", rule.name, is_null))
        if rule.max_length is not None:
            length_checks.append(("too_long", rule.name, rule.is_too_long()))
    reasons, column_names, conditions = zip(
        *malformed_checks, *type_checks, *required_checks, *length_checks
    )

    # Computing an index and looking up the strings keeps the generated code small enough for the JVM to compile.
    error_index = F.when(conditions[0], 0)
    for i in range(1, len(conditions)):
        error_index = error_index.when(conditions[i], i)
    typed = F.struct(*(rule.read().alias(rule.name) for rule in rules.columns))
    validated_df = with_column_evaluated_once(
        with_column_evaluated_once(raw_df, "typed", typed), "_fault", error_index
    )
    lookups = {"reason": reasons, "column_name": column_names}
    return validated_df.withColumns(
        {name: F.get(F.lit(list(lookups[name])), "_fault") for name in lookups}
    ).drop("_fault", MALFORMED)


def is_valid() -> Column:
    """Return a predicate that is true for rows that passed ``validate_records``."""
    return F.col("reason").isNull()


@dataclass(frozen=True)
class ValidatedBatch:
    """A batch of validated records, with a summary of the duplicate keys among the valid ones.

    Valid records with identical typed values are deduplicated. If the valid records for a key conflict, all of
    them are rejected, so the result never depends on file or record order.
    """

    rules: TableRules
    validated: DataFrame
    repeated: DataFrame
    n_repeated: int
    carry: Sequence[str]

    @classmethod
    def of(
        cls,
        raw_df: DataFrame,
        rules: TableRules,
        passthrough_cols: Sequence[str] = (),
        position: Column | None = None,
    ) -> ValidatedBatch:
        """Validate the records once and materialize them. Only keys and records with duplicate keys are shuffled.

        ``passthrough_cols`` lists extra columns to keep; if duplicates differ in them, the minimum is used.
        ``position`` orders the records for ``first_copies``.
        """
        validated_df = _materialize_validated(validate_records(raw_df, rules), rules)
        validated_df = validated_df.withColumn(
            "_key", F.when(is_valid(), F.col("typed")[rules.key])
        )
        valid_df = validated_df.filter(is_valid())
        dup_keys_df, n_dup_keys = checkpoint_and_count(
            valid_df.groupBy("_key").count().filter(F.col("count") > 1).select("_key")
        )
        position_aggs = [] if position is None else [F.min(position).alias("first")]
        # Min and max use map-side partial aggregation, regardless of how many duplicates a key has.
        duplicates_df = (
            valid_df.join(
                broadcast_by_row_count(dup_keys_df, n_dup_keys), "_key", "left_semi"
            )
            .groupBy("_key")
            .agg(
                F.min("typed").alias("typed"),
                (F.min("typed") != F.max("typed")).alias("is_conflict"),
                *(F.min(name).alias(name) for name in passthrough_cols),
                *position_aggs,
            )
        )
        return cls(
            rules, validated_df, checkpoint(duplicates_df), n_dup_keys, passthrough_cols
        )

    def require_enough_records(self) -> None:
        min_records = self.rules.min_records
        if len(self.validated.select().take(min_records)) < min_records:
            raise ConstraintError(f"A load needs at least {min_records} records.")

    def accepted(self) -> DataFrame:
        """Return one typed row per accepted key."""
        dup_keys_df = broadcast_by_row_count(
            self.repeated.select("_key"), self.n_repeated
        )
        unique_df = self.validated.filter(is_valid()).join(
            dup_keys_df, "_key", "left_anti"
        )
        columns = "typed.*", *self.carry
        return unique_df.select(*columns).union(
            self.repeated.filter(~F.col("is_conflict")).select(*columns)
        )

    def first_copies(self) -> DataFrame:
        """Return each accepted ``key`` that has duplicates and its ``first`` position, broadcast if small."""
        duplicates_df = self.repeated.filter(~F.col("is_conflict")).select(
            F.col("_key").alias("key"), "first"
        )
        return broadcast_by_row_count(duplicates_df, self.n_repeated)

    def judged(self, existing_keys_df: DataFrame | None = None) -> DataFrame:
        """Return all records with ``typed``, setting ``reason`` and ``column_name`` on the rejected ones.

        Valid records are rejected with 'key_conflict' if they have conflicting duplicates, or with 'key_stored'
        if their key is in ``existing_keys_df``, which must be a subset of the accepted keys.
        """
        key_col = self.rules.key
        rejections_df = self.repeated.filter("is_conflict").select(
            "_key", F.lit("key_conflict").alias("_key_reason")
        )
        if existing_keys_df is None:
            rejections_df = broadcast_by_row_count(rejections_df, self.n_repeated)
        else:
            rejections_df = broadcast_if_small(
                rejections_df.union(
                    existing_keys_df.select(key_col, F.lit("key_stored"))
                )
            )
        failed_column = F.when(F.col("_key_reason").isNotNull(), key_col).otherwise(
            F.col("column_name")
        )
        return (
            self.validated.join(rejections_df, "_key", "left")
            .withColumns(
                {
                    "column_name": failed_column,
                    "reason": F.coalesce("reason", "_key_reason"),
                }
            )
            .drop("_key", "_key_reason")
        )

    def rejected(self, existing_keys_df: DataFrame | None = None) -> DataFrame:
        """Return the raw records rejected by ``judged``, with the ``raw_value`` of the failing column."""
        raw_values = F.create_map(
            *(expr for name in self.rules.names for expr in (F.lit(name), F.col(name)))
        )
        rejected_df = self.judged(existing_keys_df).filter(~is_valid()).drop("typed")
        return rejected_df.withColumn("raw_value", raw_values[F.col("column_name")])


def _materialize_validated(df: DataFrame, rules: TableRules) -> DataFrame:
    """Materialize validated records. Non-key strings in ``typed`` are rebuilt on read to avoid storing them twice."""
    string_exprs = {
        rule.name: rule.read()
        for rule in rules.columns
        if rule.type == "string" and rule.name != rules.key
    }
    stored_df = materialize(
        df.withColumn("typed", F.col("typed").dropFields(*string_exprs))
        if string_exprs
        else df
    )
    typed_fields = (
        string_exprs.get(name, F.col("typed")[name]).alias(name) for name in rules.names
    )
    return stored_df.withColumn("typed", F.struct(*typed_fields))


def validate_files(
    validated_df: DataFrame, rules: TableRules, extra_checks: Mapping[str, Column]
) -> DataFrame:
    """Determine whether each ``file_name`` can be loaded in full.

    Counts ``n_records``, ``n_invalid`` and, among valid records, ``n_repeated_ids`` and the matches for each error
    condition in ``extra_checks``. A file is ``accepted`` if it has enough records and none of these errors.
    """
    per_key_df = validated_df.groupBy(
        "file_name", F.when(is_valid(), F.col("typed")[rules.key]).alias("_key")
    ).agg(
        F.count("*").alias("_records"),
        *(
            F.count_if(is_valid() & condition).alias(name)
            for name, condition in extra_checks.items()
        ),
    )
    has_key = F.col("_key").isNotNull()
    n_records = F.col("_records")
    per_file_df = per_key_df.groupBy("file_name").agg(
        F.sum(n_records).alias("n_records"),
        F.sum(F.when(has_key, 0).otherwise(n_records)).alias("n_invalid"),
        F.count_if(has_key & (n_records > 1)).alias("n_repeated_ids"),
        *(F.sum(name).alias(name) for name in extra_checks),
    )
    max_error_count = F.greatest("n_invalid", "n_repeated_ids", *extra_checks)
    return per_file_df.withColumn(
        "accepted", (max_error_count == 0) & (F.col("n_records") >= rules.min_records)
    )
