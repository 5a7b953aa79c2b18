"""DuckDB SQL fragments shared by the ``*_sql`` modules. They favour readability over performance."""


def missing(cell: str) -> str:
    return f"({cell} IS NULL OR {cell} IN ('', 'NA', 'N/A', 'NaN', 'NULL'))"


def text(cell: str) -> str:
    return f"CASE WHEN NOT {missing(cell)} THEN {cell} END"


def integer(cell: str) -> str:
    return rf"TRY_CAST(nullif(regexp_extract({cell}, '^ *([+-]?[0-9]+)(\.0+)? *$', 1), '') AS BIGINT)"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(cell: str) -> str:
    pattern = r"^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$"
    return finite_or_null(f"TRY_CAST(regexp_extract({cell}, '{pattern}', 1) AS DOUBLE)")


def time(cell: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({cell}, ' *\d\d?/\d\d?/\d{{4}} ([01]?\d|2[0-3]):\d\d *')
        THEN try_strptime(trim({cell}), '%m/%d/%Y %H:%M')
        WHEN regexp_full_match({cell}, ' *\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d *')
        THEN try_strptime(replace(trim({cell}), 'T', ' '), '%Y-%m-%d %H:%M:%S') END"""


def boxes(source: str, group_keys: str, value: str = "metric_value") -> str:
    """Build a subquery that computes the row count, quartiles and Tukey fences for each group in ``source``."""
    return f"""(
    SELECT *, q1 - 1.5::DOUBLE * (q3 - q1) AS lower_fence, q3 + 1.5::DOUBLE * (q3 - q1) AS upper_fence
    FROM (
        SELECT {group_keys}, count(*) AS n,
               max(v) FILTER (bucket = 1) AS q1, max(v) FILTER (bucket = 2) AS median, max(v) FILTER (bucket = 3) AS q3
        FROM (SELECT {group_keys}, {value} AS v, ntile(4) OVER (PARTITION BY {group_keys} ORDER BY {value} NULLS FIRST) AS bucket
              FROM {source})
        GROUP BY ALL))"""


def box_stats_with_overall(source: str, metric_column: str, group_column: str) -> str:
    union_sql = f"""(SELECT {metric_column}, false AS is_overall, {group_column}, metric_value FROM {source}
                UNION ALL SELECT {metric_column}, true, 'all', metric_value FROM {source})"""
    return f"SELECT * EXCLUDE (n) FROM {boxes(union_sql, f'{metric_column}, is_overall, {group_column}')}"


def side(value: str = "metric_value") -> str:
    return f"CASE WHEN {value} < lower_fence THEN 'low' WHEN {value} > upper_fence THEN 'high' END"
