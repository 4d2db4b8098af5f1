"""DuckDB SQL reference queries for the CSV ingestion jobs."""

from holdfast.bank import CATEGORIES, CUSTOMER_TYPES
from holdfast.plans.shared_sql import SUMMARY, each, union_all_sql

_NUMERIC_COLUMNS = [
    name for name, data_type in CUSTOMER_TYPES.items() if data_type != "string"
]
_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|)'
_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_NULL_MARKERS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')"


def _typed(text_expr: str, data_type: str) -> str:
    if data_type == "string":
        return text_expr
    cast_expr = f"try_cast(trim({text_expr}) AS {data_type})"
    pattern = _DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') AND isfinite({cast_expr}::DOUBLE) THEN {cast_expr} END"


_PARSED_LINES = f"""(
    SELECT *, [CASE WHEN t NOT IN {_NULL_MARKERS} THEN t END FOR t IN texts] AS fields
    FROM (
        SELECT *, regexp_full_match(line, ' *') AS is_blank, starts_with(line, 'customer_id,') AS is_header,
               CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN
                   [CASE WHEN starts_with(f, '"') THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END
                    FOR f IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},')] END AS texts
        FROM bank_csv))"""
_CAST_EXPRS = ", ".join(
    f"{_typed(f'fields[{position}]', data_type)} AS {name}"
    for position, (name, data_type) in enumerate(CUSTOMER_TYPES.items(), start=1)
)
_HAS_INVALID_NUMBER = " OR ".join(
    f"({name} IS NULL AND fields[{position}] IS NOT NULL)"
    for position, name in enumerate(CUSTOMER_TYPES, start=1)
)
_VALIDATED_LINES = f"""(
    SELECT *, CASE WHEN is_blank THEN 'blank_lines' WHEN is_header THEN 'header_lines'
                   WHEN len(fields) IS DISTINCT FROM 17 THEN 'bad_shape' WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number'
                   WHEN customer_id IS NULL THEN 'missing_id' ELSE 'accepted' END AS verdict
    FROM (SELECT *, {_CAST_EXPRS} FROM {_PARSED_LINES}))"""

RECORD_COLUMNS = each("@", CUSTOMER_TYPES)
LATEST_RECORDS = f"""(
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS version_count FROM {_VALIDATED_LINES} WHERE verdict = 'accepted'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id))"""

LOAD_BANK_CSV = f"SELECT line_id, {RECORD_COLUMNS} FROM {_VALIDATED_LINES} WHERE verdict = 'accepted'"

_VALIDATION_STATUSES = [
    "blank_lines",
    "header_lines",
    "bad_shape",
    "bad_number",
    "missing_id",
    "accepted",
]
VALIDATE_BANK_CSV = f"""
    SELECT file_name, count(*) AS line_count, {each("count(*) FILTER (verdict = '@') AS @", _VALIDATION_STATUSES)},
           count(*) FILTER (verdict = 'accepted' AND coalesce(churn, -1) NOT IN (0, 1)) AS unlabelled,
           count(*) FILTER (verdict = 'accepted' AND appearance > 1) AS repeated_ids
    FROM (SELECT *, row_number() OVER (PARTITION BY verdict, customer_id ORDER BY line_id) AS appearance FROM {_VALIDATED_LINES})
    GROUP BY file_name"""

INFER_CSV_SCHEMA = f"""
    WITH lines AS {_PARSED_LINES},
    header AS (SELECT texts AS names FROM lines WHERE is_header ORDER BY line_id LIMIT 1),
    kinds AS (
        SELECT column_position,
               CASE WHEN field IS NULL THEN 'missing' WHEN {_typed("field", "bigint")} IS NOT NULL THEN 'integer'
                    WHEN {_typed("field", "double")} IS NOT NULL THEN 'decimal' ELSE 'text' END AS kind
        FROM (SELECT generate_subscripts(fields, 1) AS column_position, unnest(fields) AS field FROM lines
              WHERE NOT is_header AND NOT is_blank AND len(fields) = (SELECT len(names) FROM header))),
    counts AS (
        SELECT column_position, column_name,
               {each("count(*) FILTER (kind = '@') AS @_count", ["missing", "integer", "decimal", "text"])}
        FROM (SELECT generate_subscripts(names, 1) AS column_position, unnest(names) AS column_name FROM header)
        LEFT JOIN kinds USING (column_position) GROUP BY ALL)
    SELECT column_position::INT AS column_position, column_name,
           CASE WHEN text_count > 0 THEN 'string' WHEN integer_count > 0 AND decimal_count = 0 THEN 'bigint'
                ELSE 'double' END AS inferred_type,
           missing_count, integer_count, decimal_count, text_count
    FROM counts"""

PROFILE_ANY_CSV = f"""
    WITH layout AS MATERIALIZED ({INFER_CSV_SCHEMA}),
    cells AS (
        SELECT column_position, CASE WHEN inferred_type != 'string' THEN {_typed("field", "double")} END AS v,
               CASE WHEN inferred_type = 'string' THEN field END AS text,
               CASE WHEN inferred_type = 'bigint' THEN {_typed("field", "bigint")} END AS whole
        FROM (SELECT generate_subscripts(fields, 1) AS column_position, unnest(fields) AS field FROM {_PARSED_LINES}
              WHERE NOT is_header AND NOT is_blank AND len(fields) = (SELECT count(*) FROM layout))
        JOIN layout USING (column_position) WHERE field IS NOT NULL),
    figures AS (
        SELECT column_position, count(DISTINCT (v + 0.0, text, whole)) AS distinct_count, {SUMMARY}
        FROM cells GROUP BY 1),
    leaders AS (
        SELECT column_position, text AS top_value, count(*) AS top_count FROM cells WHERE text IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY column_position ORDER BY top_count DESC, text) = 1)
    SELECT layout.column_position, column_name, inferred_type, missing_count,
           integer_count + decimal_count + text_count AS value_count, coalesce(distinct_count, 0) AS distinct_count,
           mean, std, min_value, q1, median, q3, max_value, top_value, top_count
    FROM layout LEFT JOIN figures USING (column_position) LEFT JOIN leaders USING (column_position)"""

_MELTED_VALUES = union_all_sql(
    f"""SELECT '@' AS column_name, @ IS NULL AS is_missing,
               CASE WHEN '@' IN {tuple(_NUMERIC_COLUMNS)} THEN try_cast(@ AS DOUBLE) END AS v FROM records""",
    CUSTOMER_TYPES,
)
LOAD_AND_PROFILE = f"""
    WITH records AS MATERIALIZED ({LOAD_BANK_CSV})
    SELECT * EXCLUDE (filled) REPLACE (filled AS value_count) FROM (
        SELECT column_name, count(*) FILTER (is_missing) AS missing_count, {SUMMARY},
               count(*) FILTER (NOT is_missing) AS filled
        FROM {union_all_sql("SELECT '@' AS column_name", CUSTOMER_TYPES)} LEFT JOIN {_MELTED_VALUES} USING (column_name)
        GROUP BY column_name)"""

_PLACEHOLDER_TO_NULL = "CASE WHEN lower(trim(@, ' ')) NOT IN ('', '?', '-', 'unknown') THEN trim(@, ' ') END"
WRANGLE_BANK_CSV = f"""
    SELECT * REPLACE ({each(f"{_PLACEHOLDER_TO_NULL} AS @", ["employer"])}, {each(f"lower({_PLACEHOLDER_TO_NULL}) AS @", CATEGORIES)},
                      nullif(age, 999) AS age, nullif(credit_score, -1) AS credit_score,
                      CASE WHEN churn IN (0, 1) THEN churn END AS churn)
    FROM (SELECT {RECORD_COLUMNS}, version_count FROM {LATEST_RECORDS})"""
