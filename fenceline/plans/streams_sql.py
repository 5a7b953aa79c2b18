"""DuckDB SQL equivalents of the output of the ``streams`` jobs after all input has been processed."""

from fenceline.plans.classifier_sql import score_rows
from fenceline.plans.customers_sql import CHANNEL_SUMMARY
from fenceline.plans.post_distributions_sql import OVERALL_BOX_STATS, unpivot_metrics
from fenceline.plans.post_loads_sql import (
    LATEST_READINGS,
    VALID_READINGS,
    VALIDATED_POSTS,
)
from fenceline.plans.post_profiles_sql import TOTAL_AGGREGATES
from fenceline.plans.requests_sql import REQUEST_RECORDS_SCAN, VALIDATED_REQUESTS
from fenceline.plans.shared_sql import side

RESPONSE_COLUMNS = """
    if(count(prediction) > 0, 'ok', 'error') AS status, count(prediction) AS n_records,
    '{"predictions":[' || string_agg(prediction, ',' ORDER BY labels.record_no) || ']}' AS response"""

_SCORED_REQUESTS = f"""
    {VALIDATED_REQUESTS}
    LEFT JOIN {score_rows(f"({REQUEST_RECORDS_SCAN})", "request_id, record_no")} labels USING (request_id)"""

STREAM_CHANNEL_SUMMARY = (
    f"SELECT * EXCLUDE (channel_id, sort_no) FROM ({CHANNEL_SUMMARY})"
)

STREAM_POST_INGEST = f"""
SELECT file_name, count(*) - count(fault) AS n_landed, count(fault) AS n_quarantined,
       sum(if(fault IS NULL, impressions, 0))::BIGINT AS landed_impressions
FROM {VALIDATED_POSTS} GROUP BY file_name"""

STREAM_DAILY_TOTALS = f"SELECT publish_time::DATE AS publish, count(*) AS n_posts, {TOTAL_AGGREGATES} FROM posts GROUP BY publish"

STREAM_LATEST_COUNTERS = f"SELECT * FROM {LATEST_READINGS}"

STREAM_OUTLIER_ALERTS = f"""
SELECT refresh_id, metric, post_id, metric_value, {side()} AS side
FROM {unpivot_metrics(VALID_READINGS)} JOIN {OVERALL_BOX_STATS} USING (metric) WHERE side IS NOT NULL"""

SERVING_JOB = (
    f"SELECT request_id, {RESPONSE_COLUMNS} FROM {_SCORED_REQUESTS} GROUP BY request_id"
)

STREAM_SERVING_MONITOR = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(DISTINCT request_id) AS n_requests,
       count(reason) AS n_errors, count(prediction) AS n_records, count(*) FILTER (prediction = 1) AS n_positive
FROM {_SCORED_REQUESTS} GROUP BY hour_start"""
