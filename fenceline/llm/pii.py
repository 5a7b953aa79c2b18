"""PII detection and redaction using gradient-boosted trees over candidate spans.

The trees are trained with MLlib and compiled into a SQL expression. Candidate generation, scoring, selection and
redaction then run as a single projection of built-in functions, so text is never shuffled and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.llm.columns import (
    bind,
    nested_literal,
    extract_substrings,
    null_to_empty,
    prefix_scan,
    uniform,
)
from fenceline.llm.pii_candidates import FEATURES, PII_KINDS, find_candidates
from fenceline.model.bundle import Bundle
from fenceline.model.task import Task
from fenceline.model.training import Boosting, train
from fenceline.operators.lineage import materialize, with_column_evaluated_once

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class DetectorTrainingConfig:
    """Training settings for the PII detector.

    ``held_out`` is the fraction of examples reserved for threshold calibration. ``miss_cost`` is the cost of a false
    negative relative to a false positive.
    """

    boosting: Boosting = Boosting(
        rounds=12, max_depth=5, step_size=0.5, min_rows_per_leaf=3
    )
    held_out: float = 0.25
    miss_cost: float = 2.0


@dataclass(frozen=True)
class PiiDetector:
    """A tree ensemble that scores candidate spans, and the minimum probability for redacting each PII kind."""

    trees: Bundle
    thresholds: Mapping[str, float]


def fit_detector(
    examples_df: DataFrame, config: DetectorTrainingConfig = DetectorTrainingConfig()
) -> PiiDetector:
    """Train on ``text`` and its labelled ``spans`` (``kind``, ``start``, ``end``). Raises if no candidate is found."""
    candidates_df = examples_df.select(
        "text", "spans", F.inline(find_candidates(null_to_empty("text")))
    )
    is_positive = F.exists(
        "spans", lambda span: _place(span) == F.struct("kind", "start", "end")
    )
    is_held_out = uniform(F.lit(config.boosting.seed), "text") < config.held_out
    label = F.zeroifnull(is_positive.cast("int")).alias("label")
    labelled_df = materialize(
        candidates_df.select("kind", "features", label, is_held_out.alias("held_out"))
    )

    task = Task(key="kind", label="label", features=list(FEATURES))
    trees = train(
        labelled_df.filter(~F.col("held_out")).select("label", "features.*"),
        task,
        config.boosting,
    )
    scored_df = labelled_df.filter("held_out").withColumn(
        "score", F.expr(build_probability_sql(trees, "features"))
    )
    return PiiDetector(trees, calibrate_thresholds(scored_df, config.miss_cost))


def calibrate_thresholds(scored_df: DataFrame, miss_cost: float) -> dict[str, float]:
    """Return the ``score`` threshold that minimizes misclassification cost per ``kind``, breaking ties toward 0.5."""
    step = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    counts = (
        scored_df.filter(F.col("kind").isin(*PII_KINDS))
        .groupBy("kind", step, "label")
        .count()
        .collect()
    )

    def find_best_step(kind: str) -> int:
        def compute_cost(cutoff: int) -> tuple[float, float]:
            false_negatives = sum(
                n
                for k, step, label, n in counts
                if k == kind and label and step < cutoff
            )
            false_positives = sum(
                n
                for k, step, label, n in counts
                if k == kind and not label and step >= cutoff
            )
            return miss_cost * false_negatives + false_positives, abs(
                cutoff - _THRESHOLD_STEPS / 2
            )

        return min(range(1, _THRESHOLD_STEPS), key=compute_cost)

    return {kind: find_best_step(kind) / _THRESHOLD_STEPS for kind in PII_KINDS}


def detect_pii(docs_df: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each row's ``doc_id``, its PII ``spans`` sorted by position, and the ``redacted`` text.

    A span has ``kind``, ``start``, ``end`` (code points, exclusive), ``validated`` and ``score``. Validated spans are
    always selected. Other spans must reach their kind's threshold and not be nested in another selected span. For
    identical ranges, precedence goes to the validated span, then the higher score, then the first kind in sort order.

    Reads ``doc_id`` and ``text``, without truncation. Null or empty text has no spans and is returned unchanged. Rows
    are processed independently, even if their ids are null or duplicated. Other columns are ignored regardless of
    name, and empty input returns no rows.
    """
    thresholds = nested_literal(dict(detector.thresholds), "map<string, double>")
    scored = F.expr(
        "transform(proposed, c -> struct(c.kind AS kind, c.start AS start, c.end AS end, c.validated AS validated, "
        f"{build_probability_sql(detector.trees, 'c.features')} AS score))"
    )
    selected = F.filter(
        scored,
        lambda span: span["validated"] | (span["score"] >= thresholds[span["kind"]]),
    )
    candidates_df = docs_df.select(
        "doc_id", "text", find_candidates(null_to_empty("text")).alias("proposed")
    )
    detected_df = with_column_evaluated_once(
        candidates_df, "spans", _drop_nested_spans(selected)
    )
    return detected_df.select(
        "doc_id", "spans", redact(F.col("text"), F.col("spans")).alias("redacted")
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace spans with tags such as ``[EMAIL]``. Spans must be sorted by start; overlaps share the first tag."""

    def replace_spans(preceding_ends: Column) -> Column:
        def build_gap(start: Column, i: Column) -> Column:
            return F.struct(
                start.alias("start"),
                F.coalesce(F.get(spans, i)["start"], F.length(text)).alias("end"),
            )

        def append_tag(segment: Column, i: Column) -> Column:
            span = F.get(spans, i)
            tag = F.when(
                span["start"] >= preceding_ends[i],
                F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )
            return F.concat_ws("", segment, tag)

        return F.array_join(
            F.transform(
                extract_substrings(text, F.transform(preceding_ends, build_gap)),
                append_tag,
            ),
            "",
        )

    return F.when(
        F.size(spans) > 0, bind(_max_preceding_ends(spans), replace_spans)
    ).otherwise(text)


def build_probability_sql(trees: Bundle, features_col: str) -> str:
    """Compile the trees into a SQL probability expression over the struct ``features_col``.

    Missing feature values are not supported.
    """
    nodes = {(node.round_no, node.node_no): node for node in trees.nodes}

    def compile_node(round_no: int, node_no: int) -> str:
        node = nodes[round_no, node_no]
        if node.leaf_value is not None:
            return f"{node.leaf_value!r}D"
        left_sql = compile_node(round_no, 2 * node_no)
        right_sql = compile_node(round_no, 2 * node_no + 1)
        return f"if({features_col}.`{node.feature}` < {node.threshold!r}D, {left_sql}, {right_sql})"

    margin = " + ".join(
        [
            f"{trees.base_margin!r}D",
            *(compile_node(round_no, 1) for round_no in trees.rounds),
        ]
    )
    return f"1D / (1D + exp(-({margin})))"


def _place(span: Column) -> Column:
    return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))


def _max_preceding_ends(spans: Column) -> Column:
    """Return the maximum end offset of the preceding spans for each span, plus a final entry covering all spans."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _drop_nested_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            -span["end"],
            ~span["validated"],
            -span["score"],
            span.alias("span"),
        )

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_spans(preceding_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span["validated"] | (span["end"] > preceding_ends[i]),
            )

        return bind(_max_preceding_ends(sorted_spans), filter_spans)

    return bind(F.sort_array(F.transform(spans, with_sort_key))["span"], drop_nested)
