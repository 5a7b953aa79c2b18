"""DuckDB SQL equivalents of the ``customers`` queries."""

from fenceline.plans.shared_sql import (
    boxes,
    box_stats_with_overall,
    finite_or_null,
    side,
)

MEAN_AGGREGATES = """avg(cost) AS mean_cost, avg(revenue) AS mean_revenue, avg(conversion_rate) AS mean_conversion_rate,
    avg(lifetime_value) AS mean_lifetime_value"""


def enrich_customers(source: str) -> str:
    """Return SQL that adds lifetime value to the customers in ``source`` and left-joins the channels table."""
    return f"""(
    SELECT *, (revenue - cost) * conversion_rate / nullif(cost, 0) AS lifetime_value
    FROM (SELECT * REPLACE ({finite_or_null("cost")} AS cost, {finite_or_null("conversion_rate")} AS conversion_rate) FROM {source})
    LEFT JOIN channels ON channel = channel_name)"""


def rank_channels(source: str) -> str:
    return f"""
    SELECT channel_id, channel_name,
           row_number() OVER (ORDER BY avg(cost) NULLS FIRST, avg(revenue) DESC NULLS LAST,
                                       avg(conversion_rate) DESC NULLS LAST, channel_id) AS sort_no,
           count(*) AS n_customers, {MEAN_AGGREGATES}
    FROM {enrich_customers(source)} WHERE channel_id IS NOT NULL GROUP BY channel_id, channel_name"""


def build_channel_panels(source: str) -> str:
    return f"""
    SELECT unnest(['cost', 'revenue', 'conversion_rate', 'lifetime_value']) AS panel, channel_name, sort_no,
           unnest([mean_cost, mean_revenue, mean_conversion_rate, mean_lifetime_value]) AS mean_value
    FROM ({rank_channels(source)})"""


_KNOWN_CHANNEL_CUSTOMERS = (
    f"(SELECT * FROM {enrich_customers('acquisitions')} WHERE channel_id IS NOT NULL)"
)

_MEASURE_VALUES = f"""(
    SELECT channel_name, unnest(['cost', 'revenue', 'conversion_rate', 'lifetime_value']) AS measure,
           unnest([cost, revenue::DOUBLE, conversion_rate, lifetime_value]) AS metric_value
    FROM {_KNOWN_CHANNEL_CUSTOMERS})"""

LIFETIME_VALUE = f"SELECT customer_id, channel_id, lifetime_value FROM {enrich_customers('acquisitions')}"

CHANNEL_SUMMARY = rank_channels("acquisitions")

CHANNEL_REPORT = build_channel_panels("acquisitions")

CUSTOMER_BOX_SUMMARY = box_stats_with_overall(
    _MEASURE_VALUES, "measure", "channel_name"
)

LIFETIME_VALUE_OUTLIERS = f"""
SELECT customer_id, channel_name, lifetime_value, {side("lifetime_value")} AS side
FROM {_KNOWN_CHANNEL_CUSTOMERS} JOIN {boxes(_KNOWN_CHANNEL_CUSTOMERS, "channel_name", "lifetime_value")} USING (channel_name)
WHERE side IS NOT NULL"""

CUSTOMER_VALUE_TIERS = f"""
SELECT tier::INTEGER AS tier, channel_name, count(*) AS n_customers,
       min(lifetime_value) AS min_value, avg(lifetime_value) AS mean_value, max(lifetime_value) AS max_value
FROM (SELECT *, ntile(4) OVER (ORDER BY lifetime_value, channel_id) AS tier
      FROM {_KNOWN_CHANNEL_CUSTOMERS} WHERE lifetime_value IS NOT NULL)
GROUP BY ALL"""

CHANNEL_DIFFERENCES = f"""
WITH moments AS (
    SELECT channel_id, channel_name, count(*) AS n, avg(lifetime_value) AS mean, var_samp(lifetime_value) AS variance
    FROM {_KNOWN_CHANNEL_CUSTOMERS} WHERE lifetime_value IS NOT NULL GROUP BY ALL)
SELECT a.channel_name AS channel_a, b.channel_name AS channel_b, a.n AS n_a, b.n AS n_b,
       a.mean - b.mean AS mean_difference, sqrt(a.variance / a.n + b.variance / b.n) AS standard_error,
       mean_difference - 1.96 * standard_error AS interval_low, mean_difference + 1.96 * standard_error AS interval_high
FROM moments a JOIN moments b ON a.channel_id < b.channel_id"""
