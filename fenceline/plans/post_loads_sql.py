"""DuckDB SQL equivalents of the queries in ``post_loads``."""

from fenceline.plans.shared_sql import integer, missing, text, time

COUNTER_COLUMNS = "impressions, reach, likes, shares, follows, comments, saves, plays"

_COLUMN_PARSERS = {
    "post_id": integer,
    "description": text,
    "duration": integer,
    "publish_time": time,
    "permalink": text,
    "post_type": text,
    "data_comment": text,
    "date_label": text,
    **dict.fromkeys(COUNTER_COLUMNS.split(", "), integer),
}

# Validation checks in order of precedence, as (rule, reason, column, violation condition).
_CHECKS = [
    *(
        ("type", "bad_value", name, f"NOT {missing(name)} AND {parse(name)} IS NULL")
        for name, parse in _COLUMN_PARSERS.items()
        if parse is not text
    ),
    *(
        ("not_null", "missing_value", name, missing(name))
        for name in _COLUMN_PARSERS
        if name not in ("data_comment", "follows", "plays")
    ),
    *(
        ("length", "too_long", name, f"length({name}) > {max_length}")
        for name, max_length in [
            ("permalink", 50),
            ("post_type", 30),
            ("data_comment", 100),
        ]
    ),
]

_FIRST_ERROR_CASES = " ".join(
    f"WHEN {condition} THEN ['{reason}', '{name}', {name}]"
    for _, reason, name, condition in _CHECKS
)
_TYPED_COLUMNS = ", ".join(
    f"{parse(name)} AS {name}" for name, parse in _COLUMN_PARSERS.items()
)

VALIDATED_POSTS = f"(SELECT file_name, record_no, CASE {_FIRST_ERROR_CASES} END AS fault, {_TYPED_COLUMNS} FROM post_exports)"

ACCEPTED_POSTS = f"""(
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (file_name, record_no, fault) FROM {VALIDATED_POSTS} WHERE fault IS NULL)
    QUALIFY count(*) OVER (PARTITION BY post_id) = 1)"""

VALID_READINGS = """(
    SELECT DISTINCT * FROM post_refreshes
    WHERE refreshed_at IS NOT NULL AND list_count([impressions, reach, likes, shares, comments, saves]) = 6)"""

LATEST_READINGS = f"""(
    SELECT post_id, refresh_id, refreshed_at, {COUNTER_COLUMNS} FROM {VALID_READINGS}
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY refreshed_at DESC, refresh_id DESC) = 1)"""

NORMALIZE_PUBLISH_TIME = f"""
SELECT file_name, record_no,
       CASE WHEN {missing("publish_time")} THEN 'missing' WHEN t IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
       strftime(t, '%Y-%m-%d %H:%M:%S') AS iso_time, t::DATE AS publish_day
FROM (SELECT *, {time("publish_time")} AS t FROM post_exports)"""

POST_CONSTRAINT_REPORT = f"""
SELECT 'primary_key' AS rule, 'post_id' AS column_name, count(id) AS violations
FROM (SELECT {integer("post_id")} AS id FROM post_exports GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'min_rows', 'file_name', count(*)
FROM (SELECT file_name FROM post_exports GROUP BY file_name HAVING count(*) < 2)
""" + "\n".join(
    f"UNION ALL SELECT '{rule}', '{name}', count(*) FROM post_exports WHERE {condition}"
    for rule, _, name, condition in _CHECKS
)

POST_REJECTS = f"""
SELECT file_name, record_no, coalesce(fault[1], 'key_conflict') AS reason, coalesce(fault[2], 'post_id') AS column_name,
       if(fault IS NULL, post_exports.post_id, fault[3]) AS raw_value
FROM {VALIDATED_POSTS} validated JOIN post_exports USING (file_name, record_no)
WHERE fault IS NOT NULL OR validated.post_id NOT IN (SELECT post_id FROM {ACCEPTED_POSTS})"""

POST_STRICT_LOAD = f"""
SELECT file_name, count(*) AS n_records, count(fault) AS n_invalid,
       count(DISTINCT post_id) FILTER (fault IS NULL AND n_alike > 1) AS n_repeated_ids,
       n_records >= 2 AND n_invalid + n_repeated_ids = 0 AS accepted, if(accepted, n_records, 0) AS n_stored
FROM (SELECT *, count(*) OVER (PARTITION BY file_name, fault, post_id) AS n_alike FROM {VALIDATED_POSTS})
GROUP BY file_name"""

POST_APPEND = f"""
SELECT post_id, 'stored' AS origin, publish_time, post_type, impressions, likes, follows, account_id FROM posts
UNION ALL SELECT post_id, 'inserted', publish_time, post_type, impressions, likes, follows, account_id
FROM {ACCEPTED_POSTS} ANTI JOIN posts USING (post_id)
JOIN (SELECT valid.post_id, min(account_id) AS account_id
      FROM {VALIDATED_POSTS} valid JOIN post_exports USING (file_name, record_no)
      WHERE fault IS NULL GROUP BY ALL) USING (post_id)"""

POST_EXPORT_UPSERT = f"""
WITH delivered AS {ACCEPTED_POSTS}
SELECT post_id, 'kept' AS outcome, publish_time, post_type, {COUNTER_COLUMNS} FROM posts ANTI JOIN delivered USING (post_id)
UNION ALL
SELECT post_id, if(post_id IN (SELECT post_id FROM posts), 'replaced', 'inserted'), publish_time, post_type, {COUNTER_COLUMNS}
FROM delivered"""

POST_COUNTER_MERGE = f"""
SELECT * FROM {LATEST_READINGS} SEMI JOIN posts USING (post_id)
UNION ALL SELECT post_id, NULL, NULL, {COUNTER_COLUMNS} FROM posts ANTI JOIN {LATEST_READINGS} USING (post_id)"""

DAILY_TOTALS_REFRESH = f"""
SELECT publish_time::DATE AS publish,
       sum(merged.impressions)::BIGINT AS total_impressions, sum(merged.likes)::BIGINT AS total_likes,
       sum(merged.impressions - posts.impressions)::BIGINT AS impressions_change,
       sum(merged.likes - posts.likes)::BIGINT AS likes_change
FROM posts JOIN ({POST_COUNTER_MERGE}) merged USING (post_id) GROUP BY publish"""
