"""DuckDB SQL equivalents of the ``customer_loads`` queries."""

from fenceline.plans.customers_sql import MEAN_AGGREGATES, enrich_customers
from fenceline.plans.shared_sql import integer, missing, number, text

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_RECORD_PATTERN = f"^{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}$"
_CUSTOMER_COLUMNS = "customer_id, channel, cost, conversion_rate, revenue"

_PARSED_RECORDS = f"""(
    WITH cut AS (
        SELECT *, regexp_matches(line_text, '{_RECORD_PATTERN}') AS well_formed,
               regexp_extract(line_text, '{_RECORD_PATTERN}', ['a', 'b', 'c', 'd', 'e']) AS f
        FROM acquisition_lines WHERE line_no <> 0 AND line_text <> ''),
    unquoted AS (
        SELECT *, [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
                   FOR x IN [f.a, f.b, f.c, f.d, f.e]] AS cells
        FROM cut),
    typed AS (
        SELECT *, {integer("cells[1]")} AS customer_id, {text("cells[2]")} AS channel, {number("cells[3]")} AS cost,
               {number("cells[4]")} AS conversion_rate, {integer("cells[5]")} AS revenue,
               len([x FOR x IN cells IF NOT {missing("x")}]) AS n_present
        FROM unquoted)
    SELECT file_name, line_no, line_text,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN list_count([customer_id::TEXT, channel, cost::TEXT, conversion_rate::TEXT, revenue::TEXT])
                     < n_present THEN 'bad_value'
                WHEN n_present < 5 THEN 'missing_value' ELSE 'ok' END AS status,
           {_CUSTOMER_COLUMNS}
    FROM typed)"""

ACCEPTED_CUSTOMERS = f"""(
    SELECT * FROM (SELECT DISTINCT {_CUSTOMER_COLUMNS} FROM {_PARSED_RECORDS} WHERE status = 'ok')
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1)"""

_STAGED_CUSTOMERS = """(
    SELECT * REPLACE (if(isnan(cost), NULL, cost) AS cost,
                      if(isnan(conversion_rate), NULL, conversion_rate) AS conversion_rate)
    FROM acquisitions)"""

ACQUISITION_CSV_SCAN = f"SELECT * EXCLUDE (line_text) FROM {_PARSED_RECORDS}"

CUSTOMER_REJECTS = f"""
SELECT file_name, line_no, if(status = 'ok', 'key_conflict', status) AS reason, line_text
FROM {_PARSED_RECORDS}
WHERE status <> 'ok' OR customer_id NOT IN (SELECT customer_id FROM {ACCEPTED_CUSTOMERS})"""

CUSTOMER_STRICT_LOAD = f"""
WITH records AS (SELECT *, count(*) OVER (PARTITION BY file_name, status, customer_id) AS n_alike FROM {_PARSED_RECORDS})
SELECT file_name, count(status) AS n_records, count(*) FILTER (status <> 'ok') AS n_invalid,
       count(DISTINCT customer_id) FILTER (status = 'ok' AND n_alike > 1) AS n_repeated_ids,
       count(*) FILTER (status = 'ok' AND channel_id IS NULL) AS n_unknown_channel,
       n_invalid + n_repeated_ids + n_unknown_channel = 0 AS accepted,
       if(accepted, n_records, 0) AS n_stored
FROM (SELECT DISTINCT file_name FROM acquisition_lines)
LEFT JOIN records USING (file_name) LEFT JOIN channels ON channel = channel_name
GROUP BY file_name"""

CHANNEL_SUMMARY_REFRESH = f"""
WITH old_and_new AS (
    SELECT *, false AS is_new FROM acquisitions
    UNION ALL SELECT *, true FROM {ACCEPTED_CUSTOMERS} ANTI JOIN acquisitions USING (customer_id))
SELECT channel_name, count(*) AS n_customers, count(*) FILTER (is_new) AS n_added, {MEAN_AGGREGATES}
FROM {enrich_customers("old_and_new")} WHERE channel_id IS NOT NULL GROUP BY channel_name"""

CUSTOMER_CONSTRAINT_REPORT = f"""
SELECT 'not_null' AS rule, unnest(['customer_id', 'channel', 'cost', 'conversion_rate', 'revenue']) AS column_name,
       count(*) - unnest([count(customer_id), count(channel), count(cost), count(conversion_rate), count(revenue)])
           AS violations
FROM {_STAGED_CUSTOMERS}
UNION ALL SELECT 'primary_key', 'customer_id', count(customer_id)
FROM (SELECT customer_id FROM acquisitions GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'foreign_key', 'channel', count(channel)
FROM acquisitions ANTI JOIN channels ON channel = channel_name"""

DUPLICATE_CUSTOMER_IDS = f"""
SELECT customer_id, count(*) AS n_rows, count(DISTINCT (channel, cost, conversion_rate, revenue)) AS n_versions,
       n_versions > 1 AS is_conflict
FROM {_STAGED_CUSTOMERS} WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING n_rows > 1"""

UNKNOWN_CHANNELS = """
SELECT channel, count(*) AS n_rows, sum(revenue)::BIGINT AS total_revenue
FROM acquisitions ANTI JOIN channels ON channel = channel_name GROUP BY channel"""
