"""DuckDB SQL equivalents of the ``classifier`` queries. Training has no SQL; it is evaluated on held-out rows."""

from fenceline.domain.specimens import FEATURE_COLUMNS
from fenceline.plans.shared_sql import finite_or_null

_COLUMNS = list(FEATURE_COLUMNS.values())

LATEST_BUNDLE = "(SELECT * FROM model_bundles ORDER BY bundle_id DESC LIMIT 1)"


def unpivot_features(source: str) -> str:
    """Return SQL that unpivots the ten features of ``source`` into rows with name ``feature`` and value ``x``."""
    return f"(SELECT *, unnest({_COLUMNS}) AS feature, unnest([{', '.join(_COLUMNS)}]) AS x FROM {source})"


def _tree_traversal_cte(source: str, keys: str, bundles: str) -> str:
    """Return a WITH clause whose recursive ``walk`` CTE lists the tree nodes visited by each row of ``source``."""
    return f"""
    WITH RECURSIVE nodes AS MATERIALIZED (SELECT bundle_id, unnest(nodes, recursive := true) FROM {bundles}),
    scales AS (SELECT bundle_id, unnest(scaler, recursive := true) FROM {bundles}),
    scaled AS MATERIALIZED (
        SELECT {keys}, bundle_id, feature, (x - coalesce(mean, 0)) / coalesce(std, 1) AS z
        FROM (SELECT {keys}, replace(feature, '_', ' ') AS feature, {finite_or_null("x")} AS x,
                     unnest((SELECT list(bundle_id) FROM {bundles})) AS bundle_id
              FROM {unpivot_features(source)})
        LEFT JOIN scales USING (bundle_id, feature)),
    walk AS (
        SELECT {keys}, bundle_id, round_no, node_no
        FROM (SELECT DISTINCT {keys}, bundle_id FROM scaled) JOIN nodes USING (bundle_id) WHERE node_no = 1
        UNION ALL
        SELECT {keys}, bundle_id, round_no, 2 * node_no + if(coalesce(z < threshold, missing_left), 0, 1)
        FROM walk JOIN nodes USING (bundle_id, round_no, node_no) JOIN scaled USING ({keys}, bundle_id, feature))"""


def score_by_round(source: str, keys: str, bundles: str = LATEST_BUNDLE) -> str:
    """Return SQL for the predicted ``probability`` of each row of ``source``, per bundle and boosting round."""
    return f"""({_tree_traversal_cte(source, keys, bundles)}
    SELECT {keys}, bundle_id, round_no, round_no = max(round_no) OVER (PARTITION BY bundle_id) AS is_final,
           1 / (1 + exp(-base_margin - sum(leaf_value) OVER (PARTITION BY {keys}, bundle_id ORDER BY round_no)))
               AS probability,
           (probability > 0.5)::INTEGER AS prediction
    FROM walk JOIN nodes USING (bundle_id, round_no, node_no)
    JOIN (SELECT bundle_id, base_margin FROM {bundles}) USING (bundle_id)
    WHERE leaf_value IS NOT NULL)"""


def score_rows(source: str, keys: str, bundles: str = LATEST_BUNDLE) -> str:
    return f"(SELECT * FROM {score_by_round(source, keys, bundles)} WHERE is_final)"


SPLIT_SPECIMENS = f"""(
    SELECT specimen_id, row_number() OVER (ORDER BY specimen_id) AS row_no,
           if(row_no <= floor(count(*) OVER () * (1 - 0.3::DOUBLE)), 'train', 'valid') AS split,
           {", ".join(f"{finite_or_null(name)} AS {name}" for name in _COLUMNS)}, target
    FROM specimens)"""

_LABELLED_SPECIMENS = f"(SELECT * FROM {SPLIT_SPECIMENS} WHERE target IN (0, 1))"

_EVAL_METRICS = """
    avg(-ln(least(greatest(if(target = 1, probability, 1 - probability), 1e-15), 1 - 1e-15))) AS log_loss,
    avg((prediction <> target)::INTEGER) AS error_rate"""

_ERROR_COUNTS = """
    count(*) FILTER (prediction > target) AS false_positives,
    count(*) FILTER (prediction < target) AS false_negatives"""

TRAIN_TEST_SPLIT = f"SELECT specimen_id, row_no, split, target FROM {SPLIT_SPECIMENS}"

FEATURE_PROFILE = f"""
SELECT split, feature, count(*) AS n_rows, count(*) - count(x) AS n_missing,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM {unpivot_features(SPLIT_SPECIMENS)} GROUP BY ALL"""

SCALER_FIT = f"""
SELECT unnest(['mean_radius', 'mean_texture']) AS feature,
       unnest([count(mean_radius), count(mean_texture)]) AS n_values,
       unnest([avg(mean_radius), avg(mean_texture)]) AS mean,
       unnest([stddev_pop(mean_radius), stddev_pop(mean_texture)]) AS std
FROM {SPLIT_SPECIMENS} WHERE split = 'train'"""

_Z_SCORES = ", ".join(
    f"""({name} - avg({name}) FILTER (split = 'train') OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (split = 'train') OVER (), 0), 1) AS {name}"""
    for name in ("mean_radius", "mean_texture")
)

SCALER_TRANSFORM = (
    f"SELECT * EXCLUDE (row_no) REPLACE ({_Z_SCORES}) FROM {SPLIT_SPECIMENS}"
)

HOLDOUT_SPLIT_EXPORT = f"SELECT * EXCLUDE (row_no, split, target) FROM {SPLIT_SPECIMENS} WHERE split = 'valid'"

BATCH_SCORE = f"SELECT specimen_id, probability, prediction FROM {score_rows('specimens', 'specimen_id')}"

USER_BATCH_MAP = BATCH_SCORE

BINARY_METRICS = f"""
SELECT split, count(*) AS n_labelled, {_EVAL_METRICS}, {_ERROR_COUNTS}
FROM {_LABELLED_SPECIMENS} JOIN {score_rows("specimens", "specimen_id")} USING (specimen_id) GROUP BY split"""

BOOSTING_ROUND_CURVE = f"""
SELECT split, round_no, {_EVAL_METRICS}
FROM {_LABELLED_SPECIMENS} JOIN {score_by_round("specimens", "specimen_id")} USING (specimen_id) GROUP BY ALL"""

THRESHOLD_SWEEP = f"""
SELECT threshold, count(*) FILTER (is_one AND target = 0) AS false_positives,
       count(*) FILTER (NOT is_one AND target = 1) AS false_negatives,
       (false_positives + false_negatives) / count(*) AS error_rate,
       avg(target) FILTER (is_one) AS precision, avg(is_one::INTEGER) FILTER (target = 1) AS recall
FROM (SELECT *, probability > threshold AS is_one
      FROM (SELECT target, probability, unnest(range(1, 20)) / 20 AS threshold
            FROM {_LABELLED_SPECIMENS} JOIN {score_rows("specimens", "specimen_id")} USING (specimen_id) WHERE split = 'valid'))
GROUP BY threshold"""

MISSING_FEATURE_IMPACT = f"""
WITH variants AS (
    SELECT specimen_id, withheld, target,
           {", ".join(f"if(withheld = '{name}', NULL, {name}) AS {name}" for name in _COLUMNS)}
    FROM (SELECT *, unnest({["", *_COLUMNS]}) AS withheld FROM {_LABELLED_SPECIMENS} WHERE split = 'valid'))
SELECT nullif(withheld, '') AS feature, count(*) AS n_labelled, {_EVAL_METRICS}, {_ERROR_COUNTS}
FROM variants JOIN {score_rows("variants", "specimen_id, withheld")} USING (specimen_id, withheld) GROUP BY withheld"""

BEST_BUNDLE = f"""
WITH validation AS (SELECT * FROM {_LABELLED_SPECIMENS} WHERE split = 'valid')
SELECT *, row_number() OVER (ORDER BY log_loss, bundle_id) = 1 AS is_best
FROM (SELECT bundle_id, round_no AS rounds, {_EVAL_METRICS}
      FROM validation JOIN {score_rows("validation", "specimen_id", "model_bundles")} USING (specimen_id) GROUP BY ALL)"""

# Sum leaf values in a fixed order. A window sum's order varies, so floating-point error would break tied scores.
RANKING_QUALITY = f"""{_tree_traversal_cte("specimens", "specimen_id", LATEST_BUNDLE)},
    scores AS (
        SELECT specimen_id,
               1 / (1 + exp(-list_sum([base_margin] || list(leaf_value ORDER BY round_no)))) AS probability
        FROM walk JOIN nodes USING (bundle_id, round_no, node_no)
        JOIN (SELECT bundle_id, base_margin FROM model_bundles) USING (bundle_id)
        WHERE leaf_value IS NOT NULL GROUP BY specimen_id, base_margin)
SELECT split, count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
       sum(target * (zeros_up_to - zeros_tied / 2)) / nullif(n_positive * n_negative, 0) AS roc_auc,
       avg(share_from_here) FILTER (target = 1) AS average_precision
FROM (SELECT split, target, sum(1 - target) OVER (PARTITION BY split ORDER BY probability) AS zeros_up_to,
             sum(1 - target) OVER (PARTITION BY split, probability) AS zeros_tied,
             avg(target) OVER (PARTITION BY split ORDER BY probability DESC) AS share_from_here
      FROM {_LABELLED_SPECIMENS} JOIN scores USING (specimen_id))
GROUP BY split"""

_FEATURE_CONTRIBUTIONS = ", ".join(
    f"coalesce(sum(own.worth - parent.worth) FILTER (parent.feature = '{feature}'), 0) AS {name}"
    for feature, name in FEATURE_COLUMNS.items()
)

PREDICTION_EXPLANATIONS = f"""{_tree_traversal_cte("specimens", "specimen_id", LATEST_BUNDLE)},
    worths AS MATERIALIZED (
        SELECT round_no, node_no, feature, leaf_value, avg(reached) AS worth
        FROM (SELECT *, max(leaf_value) OVER (PARTITION BY specimen_id, round_no) AS reached
              FROM walk JOIN nodes USING (bundle_id, round_no, node_no))
        GROUP BY ALL)
SELECT specimen_id, avg(margin) OVER () AS baseline, * EXCLUDE (specimen_id)
FROM (SELECT specimen_id, (SELECT base_margin FROM {LATEST_BUNDLE}) + sum(own.leaf_value) AS margin, {_FEATURE_CONTRIBUTIONS}
      FROM walk JOIN worths own USING (round_no, node_no)
      LEFT JOIN worths parent ON parent.round_no = own.round_no AND parent.node_no = own.node_no // 2
      GROUP BY specimen_id)"""
