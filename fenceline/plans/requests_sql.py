"""DuckDB SQL equivalents of the queries in ``requests``.

DuckDB's JSON parser accepts NaN and trailing commas, so strict parsing is tested on constructed payloads instead.
"""

from fenceline.domain.specimens import FEATURE_COLUMNS
from fenceline.plans.classifier_sql import SPLIT_SPECIMENS, unpivot_features, score_rows
from fenceline.plans.shared_sql import boxes, integer, missing, number

_PARSED_FILES = r"""(
    SELECT file_name, string_split(lines[1], ',') AS header, lines[2:] AS lines
    FROM (SELECT file_name, [line FOR line IN regexp_split_to_array(file_text, '\r?\n') IF line <> ''] AS lines
          FROM holdout_files WHERE ends_with(file_name, '.csv')))"""

_LINES = f"""(
    SELECT file_name, header, generate_subscripts(lines, 1) AS record_no, string_split(unnest(lines), ',') AS cells
    FROM {_PARSED_FILES})"""

_CSV_FEATURE_EXPRS = ", ".join(
    number(f"cells[list_position(header, '{key}')]") + f" AS {name}"
    for key, name in FEATURE_COLUMNS.items()
)

FILE_RECORDS = f"(SELECT file_name, record_no, {_CSV_FEATURE_EXPRS} FROM {_LINES})"

_PARSED_REQUESTS = """(
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM (SELECT DISTINCT * FROM score_requests))"""

_PAYLOAD_ELEMENTS = f"""(
    SELECT request_id, generate_subscripts(elements, 1) AS record_no, unnest(elements) AS element
    FROM (SELECT request_id, json_extract(body, '$[*]') AS elements FROM {_PARSED_REQUESTS}))"""

_HAS_BAD_VALUE = " OR ".join(
    f"""json_type(element, '$."{key}"') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')"""
    for key in FEATURE_COLUMNS
)

VALIDATED_REQUESTS = rf"""(
    SELECT request_id, caller_id, received_at,
           CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'no_body'
                WHEN NOT json_valid(payload) THEN 'bad_json'
                WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
                WHEN json_array_length(body) = 0 THEN 'no_records'
                WHEN bad_record IS NOT NULL THEN 'bad_record'
                WHEN bad_value IS NOT NULL THEN 'bad_value' END AS reason,
           coalesce(bad_record, bad_value) AS record_no
    FROM {_PARSED_REQUESTS} LEFT JOIN (
        SELECT request_id, min(record_no) FILTER (json_type(element) IS DISTINCT FROM 'OBJECT') AS bad_record,
               min(record_no) FILTER ({_HAS_BAD_VALUE}) AS bad_value
        FROM {_PAYLOAD_ELEMENTS} GROUP BY request_id) USING (request_id))"""

_JSON_FEATURE_EXPRS = ", ".join(
    f"""TRY_CAST(element ->> '$."{key}"' AS DOUBLE) AS {name}"""
    for key, name in FEATURE_COLUMNS.items()
)

REQUEST_RECORDS_SCAN = f"""
SELECT request_id, record_no, {_JSON_FEATURE_EXPRS}
FROM {_PAYLOAD_ELEMENTS} WHERE request_id IN (SELECT request_id FROM {VALIDATED_REQUESTS} WHERE reason IS NULL)"""

REQUEST_REJECTS = f"SELECT request_id, caller_id, reason, record_no FROM {VALIDATED_REQUESTS} WHERE reason IS NOT NULL"

CSV_TYPE_INFERENCE = f"""
WITH header_cells AS (
    SELECT file_name, generate_subscripts(header, 1)::INTEGER AS column_no, unnest(header) AS column_name
    FROM {_PARSED_FILES}),
present AS (
    SELECT file_name, column_no, column_name, record_no,
           CASE WHEN NOT {missing("cells[column_no]")} THEN cells[column_no] END AS cell
    FROM header_cells LEFT JOIN {_LINES} USING (file_name))
SELECT file_name, column_no, column_name,
       CASE count(cell) WHEN 0 THEN 'void'
                        WHEN count({integer("cell")}) FILTER (NOT contains(cell, '.')) THEN 'bigint'
                        WHEN count({number("cell")}) THEN 'double' ELSE 'string' END AS inferred_type,
       count(cell) AS n_present, count(record_no) - count(cell) AS n_missing
FROM present GROUP BY ALL"""

REQUEST_REPLAY_COMPARISON = f"""
WITH records AS ({REQUEST_RECORDS_SCAN}),
labels AS (
    SELECT *, arg_max(prediction, bundle_id) OVER (PARTITION BY request_id, record_no) AS served
    FROM {score_rows("records", "request_id, record_no", "model_bundles")})
SELECT bundle_id, count(prediction) AS n_records, count(*) FILTER (prediction = 1) AS n_positive,
       count(*) FILTER (prediction > served) AS n_gained, count(*) FILTER (prediction < served) AS n_lost,
       count(DISTINCT request_id) FILTER (prediction <> served) AS n_requests_changed
FROM (SELECT bundle_id FROM model_bundles) LEFT JOIN labels USING (bundle_id) GROUP BY bundle_id"""

REQUEST_FEATURE_OUTLIERS = f"""
WITH records AS (
    SELECT * FROM ({REQUEST_RECORDS_SCAN})
    JOIN (SELECT DISTINCT request_id, caller_id FROM score_requests) USING (request_id)),
training AS (SELECT * FROM {unpivot_features(SPLIT_SPECIMENS)} WHERE split = 'train' AND x IS NOT NULL)
SELECT caller_id, feature, count(*) AS n_records, count(*) - count(x) AS n_missing,
       count(*) FILTER (x < lower_fence) AS n_low, count(*) FILTER (x > upper_fence) AS n_high
FROM {unpivot_features("records")} LEFT JOIN {boxes("training", "feature", "x")} USING (feature) GROUP BY ALL"""
