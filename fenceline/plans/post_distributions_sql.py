"""DuckDB SQL equivalents of the ``post_distributions`` queries."""

from fenceline.plans.shared_sql import boxes, box_stats_with_overall, side


def rate(count_expr: str) -> str:
    return f"(1000 * {count_expr}::HUGEINT // nullif(impressions, 0))::BIGINT"


def unpivot_metrics(source: str) -> str:
    """Return SQL that unpivots each row of ``source`` into five rows with ``metric`` and ``metric_value`` columns."""
    return f"""(
    SELECT *,
           unnest(['impressions', 'likes*1000 / impressions', 'shares*1000 / impressions',
                   'follows*1000 / impressions', 'reach*1000 / impressions']) AS metric,
           unnest([impressions, {rate("likes")}, {rate("shares")}, {rate("follows")}, {rate("reach")}]) AS metric_value
    FROM {source})"""


_METRIC_VALUES = unpivot_metrics("posts")
_BOX_STAT_COLUMNS = "q1, median, q3, lower_fence, upper_fence"

OVERALL_BOX_STATS = boxes(_METRIC_VALUES, "metric")

POST_QUARTILE_BUCKETS = f"""
SELECT metric, post_id, metric_value,
       (ntile(4) OVER (PARTITION BY metric ORDER BY metric_value NULLS FIRST, post_id))::INTEGER AS quartile
FROM {_METRIC_VALUES}"""

POST_QUARTILE_BUCKETS_BY_TYPE = f"""
SELECT metric, post_id, post_type, metric_value,
       (ntile(4) OVER (PARTITION BY metric, post_type ORDER BY metric_value NULLS FIRST, post_id))::INTEGER AS quartile
FROM {_METRIC_VALUES}"""

QUARTILE_BREAKS = f"""
SELECT metric, quartile, count(*) AS n_posts, max(metric_value) AS quartile_break
FROM ({POST_QUARTILE_BUCKETS}) GROUP BY ALL"""

QUARTILE_BREAKS_BY_TYPE = f"""
SELECT metric, post_type, quartile, max(metric_value) AS quartile_break
FROM ({POST_QUARTILE_BUCKETS_BY_TYPE}) WHERE quartile < 4 GROUP BY ALL"""

BOX_SUMMARY = box_stats_with_overall(_METRIC_VALUES, "metric", "post_type")

NAMED_METRIC_DISTRIBUTION = f"""
WITH named AS (
    SELECT post_type, unnest(['saves_rate', 'comments_rate', 'caption_length']) AS metric,
           unnest([{rate("saves")}, {rate("comments")}, length(description)]) AS metric_value
    FROM posts)
{box_stats_with_overall("named", "metric", "post_type")}"""

ACCOUNT_BOX_SUMMARY = f"""
SELECT account_id, metric, n AS n_posts, {_BOX_STAT_COLUMNS}, count({side()}) AS n_outliers
FROM {_METRIC_VALUES} JOIN {boxes(_METRIC_VALUES, "account_id, metric")} USING (account_id, metric) GROUP BY ALL"""

IQR_OUTLIERS = f"""
SELECT metric, post_id, metric_value, {side()} AS side,
       row_number() OVER (PARTITION BY metric ORDER BY metric_value, post_id) AS sort_no
FROM {_METRIC_VALUES} JOIN {OVERALL_BOX_STATS} USING (metric) WHERE side IS NOT NULL"""

OUTLIER_COUNTS = f"""
SELECT metric, lower_fence, upper_fence, count(*) AS n_posts, count({side()}) AS n_outliers
FROM {_METRIC_VALUES} JOIN {OVERALL_BOX_STATS} USING (metric) GROUP BY ALL"""

OUTLIER_COUNTS_BY_TYPE = f"""
SELECT * FROM (SELECT metric, post_type, count(*) AS n_posts, count({side()}) AS n_outliers_overall
               FROM {_METRIC_VALUES} JOIN {OVERALL_BOX_STATS} USING (metric) GROUP BY ALL)
JOIN (SELECT metric, post_type, count({side()}) AS n_outliers_in_type
      FROM {_METRIC_VALUES} JOIN {boxes(_METRIC_VALUES, "metric, post_type")} USING (metric, post_type) GROUP BY ALL)
USING (metric, post_type)"""

OUTLIER_SHARE_BY_TYPE = f"""
SELECT post_type, count(*) AS n_posts, count(*) FILTER (impressions > upper_fence) AS n_high,
       n_high / n_posts AS post_share,
       sum(if(impressions > upper_fence, impressions, 0)) / nullif(sum(impressions), 0) AS impression_share
FROM {_METRIC_VALUES} JOIN {OVERALL_BOX_STATS} USING (metric) WHERE metric = 'impressions' GROUP BY post_type"""

FOLLOWS_ZERO_FILL_EFFECT = f"""
WITH rates AS (
    SELECT unnest(['null_kept', 'null_as_zero']) AS treatment,
           unnest([{rate("follows")}, {rate("coalesce(follows, 0)")}]) AS metric_value
    FROM posts)
SELECT treatment, count(*) - count(metric_value) AS n_null, avg(metric_value) AS mean_rate, {_BOX_STAT_COLUMNS},
       count({side()}) AS n_outliers
FROM rates JOIN {boxes("rates", "treatment")} USING (treatment) GROUP BY ALL"""

REPEATED_OUTLIER_TRIMMING = f"""
WITH RECURSIVE remaining AS (
    SELECT metric, 1 AS pass_no, metric_value FROM {_METRIC_VALUES}
    UNION ALL
    SELECT metric, pass_no + 1, metric_value FROM remaining JOIN {boxes("remaining", "metric")} USING (metric)
    QUALIFY {side()} IS NULL AND count({side()}) OVER (PARTITION BY metric) > 0)
SELECT metric, pass_no, n AS n_values, lower_fence, upper_fence, count({side()}) AS n_removed
FROM remaining JOIN {boxes("remaining", "metric, pass_no")} USING (metric, pass_no) GROUP BY ALL"""
