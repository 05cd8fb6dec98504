"""DuckDB SQL for the CSV export and snapshot queries."""

from shelfcast.schemas import WEEKLY_PANEL

_PANEL_COLUMNS = ", ".join(WEEKLY_PANEL.names)
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_CSV_FIELD_PATTERN = """(?:"(?:[^"]|"")*"|[^,"][^,]*|)"""
_PATTERNS_BY_TYPE = {
    "string": "(?s).*",
    "int": r"[+-]?\d+(\.0)?",
    "bigint": r"[+-]?\d+(\.0)?",
    "double": _DECIMAL_PATTERN,
    "date": r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
}

_RECORDS = f"""
SELECT line_id, file_name, [
    CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NaN', 'None', 'null') THEN text END
    FOR text IN [
        CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
        FOR raw IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)[2:]
    ]
] AS fields
FROM weekly_csv_lines
WHERE NOT starts_with(line_text, ',id,')
    AND regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN},){{19}}')"""

_TYPED_COLUMNS = ", ".join(
    f"""CASE WHEN regexp_full_match(fields[{i}], '{_PATTERNS_BY_TYPE[field.dataType.simpleString()]}')
    THEN try_cast(fields[{i}] AS {field.dataType.simpleString()}) END AS "{field.name}" """
    for i, field in enumerate(WEEKLY_PANEL, start=1)
)
_ALL_PARSED = " AND ".join(
    f"({field.name} IS NOT NULL OR {field.nullable} AND fields[{i}] IS NULL)"
    for i, field in enumerate(WEEKLY_PANEL, start=1)
)

_EXPORT_FILES = r"""
SELECT DISTINCT file_name, regexp_extract(file_name, '^(.*)_[^_]*$', 1) AS snapshot,
    try_cast(regexp_extract(
        file_name, '_(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)\.csv$', 1
    ) AS TIMESTAMP_NS) AS run_time
FROM weekly_csv_lines WHERE run_time IS NOT NULL"""

INGEST_WEEKLY_CSV = f"""
SELECT line_id, file_name, {_PANEL_COLUMNS}
FROM (SELECT *, {_TYPED_COLUMNS} FROM ({_RECORDS}))
WHERE {_ALL_PARSED} AND isfinite(coalesce(sales_mean, 0)) AND isfinite(coalesce(sell_price, 0))"""

INFER_CSV_SCHEMA = rf"""
SELECT file_name, column_name,
    CASE WHEN count(text) = 0 THEN 'double'
        WHEN bool_and(regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) NOTNULL)
            FILTER (text NOTNULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(text, '{_DECIMAL_PATTERN}')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    CASE WHEN column_name = 'id' OR contains(column_name, '_id') THEN 'id'
        WHEN inferred_type = 'string' THEN 'text' ELSE 'numeric' END AS role,
    count(*) - count(text) AS n_missing, count(text) AS n_present
FROM (
    SELECT file_name, unnest({WEEKLY_PANEL.names}) AS column_name, unnest(fields) AS text
    FROM ({_RECORDS})
) GROUP BY file_name, column_name"""

LOAD_LATEST_SNAPSHOTS = f"""
SELECT line_id, snapshot, {_PANEL_COLUMNS}
FROM ({INGEST_WEEKLY_CSV}) JOIN (
    FROM ({_EXPORT_FILES})
    QUALIFY row_number() OVER (PARTITION BY snapshot ORDER BY run_time DESC, file_name DESC) = 1
) USING (file_name)"""

MERGE_SNAPSHOTS = f"""
SELECT {_PANEL_COLUMNS}, file_name, count(DISTINCT file_name) OVER period AS n_files
FROM ({INGEST_WEEKLY_CSV}) JOIN ({_EXPORT_FILES}) USING (file_name)
WINDOW period AS (PARTITION BY id, wm_yr_wk, month)
QUALIFY row_number() OVER (period ORDER BY run_time DESC, line_id DESC) = 1"""

SNAPSHOT_WEEKLY_BY_STATE = (
    "SELECT * FROM weekly_sales WHERE state_id IN ('CA', 'TX', 'WI')"
)

SORTED_WEEKLY_EXPORT = """
SELECT row_number() OVER (ORDER BY date_max, id) - 1 AS row_index,
    id, date_max, sales_sum, sell_price
FROM weekly_sales"""
