"""DuckDB SQL equivalents of the queries in ``post_profiles``."""

from itertools import combinations

from fenceline.plans.post_distributions_sql import unpivot_metrics, rate
from fenceline.plans.shared_sql import boxes, box_stats_with_overall

TOTAL_AGGREGATES = (
    "sum(impressions)::BIGINT AS total_impressions, sum(likes)::BIGINT AS total_likes"
)

_SERIES = """(
    SELECT post_id, publish_time::DATE AS publish, unnest(['impressions', 'likes']) AS series,
           unnest([impressions, likes]) AS counter
    FROM posts WHERE publish_time IS NOT NULL)"""


def build_report_panels(source: str) -> str:
    return f"""
    SELECT 'post_count' AS panel, false AS is_overall, post_type AS x, 'nb_posts' AS stat, count(*)::DOUBLE AS y
    FROM {source} GROUP BY post_type
    UNION ALL
    SELECT metric, is_overall, post_type, unnest(['q1', 'median', 'q3', 'lower_fence', 'upper_fence']),
           unnest([q1, median, q3, lower_fence, upper_fence])
    FROM ({box_stats_with_overall(unpivot_metrics(source), "metric", "post_type")})
    UNION ALL
    SELECT unnest(['daily_impressions', 'daily_likes']), false, strftime(publish_time, '%Y-%m-%d') AS publish, 'total',
           unnest([sum(impressions), sum(likes)])
    FROM {source} GROUP BY publish"""


POST_NULL_PROFILE = """
SELECT unnest(['follows', 'plays', 'data_comment']) AS column_name,
       count(*) - unnest([count(follows), count(plays), count(data_comment)]) AS n_null, count(*) AS n_posts
FROM posts"""

POSTS_MISSING_FOLLOWS = """
SELECT post_id, account_id, post_type, publish_time, permalink, impressions FROM posts WHERE follows IS NULL"""

POST_TYPE_COUNTS = """
SELECT post_type, count(*) AS nb_posts, row_number() OVER (ORDER BY count(*), post_type) AS sort_no
FROM posts GROUP BY post_type"""

ENGAGEMENT_RATES = f"""
SELECT post_id, impressions, {rate("likes")} AS likes_rate, {rate("shares")} AS shares_rate,
       {rate("follows")} AS follows_rate, {rate("reach")} AS reach_rate
FROM posts"""

POST_TYPE_PERFORMANCE = f"""
SELECT post_type, metric, count(metric_value) AS n_values, avg(metric_value) AS mean_value,
       var_pop(metric_value) AS variance
FROM {unpivot_metrics("posts")} GROUP BY ALL"""

ACCOUNT_OVERVIEW = f"""
SELECT account_id, count(*) AS n_posts, count(*) - count(follows) AS n_null_follows,
       count(*) - count(plays) AS n_null_plays, first(post_type ORDER BY n_of_type DESC, post_type) AS top_type,
       count(DISTINCT publish_time::DATE) AS active_days, {TOTAL_AGGREGATES}
FROM (SELECT *, count(*) OVER (PARTITION BY account_id, post_type) AS n_of_type FROM posts) GROUP BY account_id"""

DAILY_TOTALS = f"""
SELECT publish, {TOTAL_AGGREGATES}, row_number() OVER (ORDER BY publish NULLS FIRST) AS sort_no
FROM (SELECT *, publish_time::DATE AS publish FROM posts) GROUP BY publish"""

WEEKDAY_IMPACT = f"""
SELECT isodow(publish_time)::INTEGER AS weekday_no, count(DISTINCT publish_time::DATE) AS n_days, count(*) AS n_posts,
       {TOTAL_AGGREGATES}, avg(impressions) AS impressions_per_post, avg(likes) AS likes_per_post
FROM posts WHERE publish_time IS NOT NULL GROUP BY weekday_no"""

DAILY_PERIODICITY = f"""
WITH totals AS (SELECT series, publish, sum(counter) AS x FROM {_SERIES} GROUP BY ALL),
calendar AS (
    SELECT series, unnest(generate_series(min(publish), max(publish), INTERVAL 1 DAY))::DATE AS publish
    FROM totals GROUP BY series),
centred AS (
    SELECT series, publish, coalesce(x, 0) - avg(coalesce(x, 0)) OVER (PARTITION BY series) AS d
    FROM calendar LEFT JOIN totals USING (series, publish)),
lagged AS (SELECT *, unnest(range(1, 29))::INTEGER AS lag_days FROM centred)
SELECT lagged.series, lag_days, count(later.d) AS n_pairs,
       sum(lagged.d * later.d) / nullif(sum(lagged.d * lagged.d), 0) AS autocorrelation
FROM lagged LEFT JOIN centred later ON later.series = lagged.series AND later.publish = lagged.publish + lag_days
GROUP BY ALL"""

PEAK_DAYS = f"""
WITH totals AS (
    SELECT series, publish, sum(counter)::BIGINT AS day_total, count(*) AS n_posts,
           first(post_id ORDER BY counter DESC, post_id) AS top_post_id, max(counter) AS top_value
    FROM {_SERIES} GROUP BY ALL)
SELECT series, publish, day_total, upper_fence, n_posts, top_post_id, top_value
FROM totals JOIN {boxes("totals", "series", "day_total")} USING (series) WHERE day_total > upper_fence"""

EDA_REPORT = build_report_panels("posts")

HASHTAG_PERFORMANCE = r"""
SELECT tag, count(*) AS n_posts, count(DISTINCT account_id) AS n_accounts,
       sum(impressions)::BIGINT AS total_impressions, sum(likes)::BIGINT AS total_likes,
       total_impressions / n_posts AS impressions_per_post,
       1000 * total_likes::DOUBLE / nullif(total_impressions, 0) AS likes_per_1000
FROM (SELECT DISTINCT *, lower(unnest(regexp_extract_all(description, '#([\pL\pM\p{Nd}_]+)', 1))) AS tag FROM posts)
GROUP BY tag"""


def _mean_rank(column: str) -> str:
    return f"rank() OVER (ORDER BY {column}) + (count(*) OVER (PARTITION BY {column}) - 1) / 2"


COUNTER_CORRELATIONS = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS counter_a, '{b}' AS counter_b, count(*) AS n_posts,
           if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS pearson,
           if(pearson IS NULL, NULL, corr(rank_a, rank_b)) AS spearman
    FROM (SELECT {a} AS a, {b} AS b, {_mean_rank(a)} AS rank_a, {_mean_rank(b)} AS rank_b
          FROM posts WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""
    for a, b in combinations(
        ["impressions", "reach", "likes", "shares", "follows", "comments", "saves"], 2
    )
)
