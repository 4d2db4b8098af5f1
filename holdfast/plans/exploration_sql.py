"""DuckDB SQL reference queries for the exact exploration jobs."""

from holdfast.bank import CATEGORIES, CUSTOMER_TYPES, MEASURES, TABLES
from holdfast.plans.shared_sql import LABELLED, SUMMARY, melt_sql, union_all_sql


def _nan_to_null_sql(table: str, name: str) -> str:
    return f"nullif({name}, 'NaN'::DOUBLE)" if TABLES[table][name] == "double" else name


def _duplicate_count_sql(table: str, columns: list[str]) -> str:
    return f"""
        SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS group_count,
               coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows, count(*) FILTER (n > 1) AS repeated_groups,
               coalesce(max(n), 0) AS largest_group
        FROM (SELECT count(*) AS n FROM {table} GROUP BY {", ".join(_nan_to_null_sql(table, name) for name in columns)})"""


def _bin_measures_sql(table: str) -> str:
    return f"""(
        SELECT *, CASE WHEN lo = hi THEN 0 ELSE least(floor((20 * (v - lo)) / (hi - lo)), 19) END::INT AS bin
        FROM (SELECT customer_id, churn, measure, v, min(v) OVER w AS lo, max(v) OVER w AS hi
              FROM {melt_sql(table)} WHERE v IS NOT NULL WINDOW w AS (PARTITION BY measure)))"""


_NON_KEY_COLUMNS = list(CUSTOMER_TYPES)[1:]

PREVIEW_ROWS = "SELECT * FROM bank_customers ORDER BY customer_id LIMIT 5"

TABLE_INFO = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_position,
               '{data_type.removesuffix("_ntz")}' AS data_type, count({_nan_to_null_sql(table, name)}) AS value_count,
               count(*) AS row_count, {len(TABLES[table])} AS column_count FROM {table}"""
    for table in ("bank_customers", "scoring_requests")
    for position, (name, data_type) in enumerate(TABLES[table].items(), start=1)
)

DESCRIBE_NUMERIC = f"""
    SELECT measure AS column_name, {SUMMARY}
    FROM {union_all_sql("SELECT '@' AS measure", [*MEASURES, "churn"])}
    LEFT JOIN {melt_sql("bank_customers", [*MEASURES, "churn"])} USING (measure) GROUP BY measure"""

NULL_COUNTS = f"""
    SELECT column_name, row_count - value_count AS missing_count, missing_count / nullif(row_count, 0) AS missing_share
    FROM ({TABLE_INFO}) WHERE table_name = 'bank_customers'"""

_MISSING_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN {_nan_to_null_sql('bank_customers', name)} IS NULL THEN '{name}' END"
    for name in CUSTOMER_TYPES
)
MISSING_PATTERNS = f"""
    SELECT concat_ws(',', {_MISSING_COLUMN_EXPRS}) AS pattern, list_count([{_MISSING_COLUMN_EXPRS}])::INT AS missing_columns, count(*) AS row_count,
           count(*) / (SELECT count(*) FROM bank_customers) AS row_share
    FROM bank_customers GROUP BY 1, 2"""

DUPLICATE_COUNT = f"""
    {_duplicate_count_sql("bank_customers", _NON_KEY_COLUMNS)}
    UNION ALL {_duplicate_count_sql("scoring_requests", list(TABLES["scoring_requests"]))}
    UNION ALL {_duplicate_count_sql("customer_feedback", ["body"])}"""

_MELTED_VALUES = " UNION ALL BY NAME ".join(
    (
        f"SELECT '{name}' AS column_name, {name} AS text_value FROM bank_customers"
        if CUSTOMER_TYPES[name] == "string"
        else f"SELECT '{name}' AS column_name, nullif({name}::DOUBLE, 'NaN') AS number_value FROM bank_customers"
    )
    for name in _NON_KEY_COLUMNS
)
UNIQUE_VALUES = f"""
    SELECT column_name,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, number_value, text_value)::INT
               AS value_rank,
           text_value, number_value, count(*) AS row_count, count(*) OVER (PARTITION BY column_name) AS distinct_count
    FROM ({_MELTED_VALUES}) WHERE text_value IS NOT NULL OR number_value IS NOT NULL
    GROUP BY column_name, text_value, number_value QUALIFY value_rank <= 10"""

MEASURE_HISTOGRAM = f"""
    WITH binned AS {_bin_measures_sql("bank_customers")},
    bins AS (SELECT *, unnest(range(CASE WHEN lo = hi THEN 1 ELSE 20 END))::INT AS bin
             FROM (SELECT DISTINCT measure, lo, hi FROM binned))
    SELECT measure, bin, lo + bin * (hi - lo) / 20 AS lower_edge, lo + (bin + 1) * (hi - lo) / 20 AS upper_edge,
           count(v) AS row_count, count(*) FILTER (churn = 1) AS churned
    FROM bins LEFT JOIN binned USING (measure, lo, hi, bin) GROUP BY ALL"""

PAIR_GRID = f"""
    WITH binned AS {_bin_measures_sql(LABELLED)}
    SELECT x.measure AS measure_x, y.measure AS measure_y, x.churn, x.bin AS bin_x, y.bin AS bin_y,
           count(*) AS row_count
    FROM binned x JOIN binned y USING (customer_id)
    WHERE list_position({list(MEASURES)}, x.measure) < list_position({list(MEASURES)}, y.measure) GROUP BY ALL"""

CLASS_DENSITY = f"""
    WITH cells AS (SELECT measure, churn, v FROM {melt_sql(LABELLED)} WHERE v IS NOT NULL),
    classes AS (
        SELECT measure, churn, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h,
               sum(count(*)) OVER (PARTITION BY measure) AS total
        FROM cells GROUP BY measure, churn),
    grid AS (
        SELECT *, lo - 3 * h + grid_point * (hi - lo + 6 * h) / 199 AS x
        FROM (SELECT *, unnest(range(200))::INT AS grid_point FROM classes WHERE lo < hi)),
    curves AS (
        SELECT measure, churn, grid_point, x, h AS bandwidth,
               sum(copies * exp(-0.5 * pow((x - v) / h, 2)) / (sqrt(2 * pi()) * h * total)) AS density
        FROM grid JOIN (SELECT *, count(*) AS copies FROM cells GROUP BY ALL) USING (measure, churn) GROUP BY ALL)
    SELECT * REPLACE (CASE WHEN density < 1e-15 THEN 0 ELSE density END AS density) FROM curves"""

BRANCH_PROFILE = f"""
    SELECT branch_id, measure, {SUMMARY} FROM {melt_sql("bank_customers")}
    WHERE branch_id IS NOT NULL AND v IS NOT NULL GROUP BY branch_id, measure"""

CATEGORY_CROSSTAB = f"""
    WITH texts AS {union_all_sql("SELECT customer_id, '@' AS name, @ AS text FROM bank_customers", CATEGORIES)},
    cells AS (
        SELECT a.name AS column_a, b.name AS column_b, a.text AS value_a, b.text AS value_b, count(*) AS n
        FROM texts a JOIN texts b USING (customer_id)
        WHERE a.name < b.name AND a.text IS NOT NULL AND b.text IS NOT NULL GROUP BY ALL)
    SELECT column_a, column_b, value_a, value_b, coalesce(n, 0) AS row_count,
           row_count / total_a AS share_of_a, row_count / total_b AS share_of_b
    FROM (SELECT column_a, column_b, value_a, sum(n) AS total_a FROM cells GROUP BY ALL)
    JOIN (SELECT column_a, column_b, value_b, sum(n) AS total_b FROM cells GROUP BY ALL) USING (column_a, column_b)
    LEFT JOIN cells USING (column_a, column_b, value_a, value_b)"""

CHURN_RATE_CUBE = f"""
    SELECT grouping(gender, region, segment)::INT AS rollup_level, gender, region, segment, count(*) AS customers,
           sum(churn)::BIGINT AS churned, avg(churn) AS churn_rate,
           avg(balance) FILTER (isfinite(balance)) AS mean_balance
    FROM {LABELLED} GROUP BY CUBE (gender, region, segment) HAVING count(*) > 0"""

CHURN_RATE_BY_DECILE = f"""
    SELECT measure, decile, min(v) AS min_value, max(v) AS max_value, count(*) AS customers,
           sum(churn)::BIGINT AS churned, avg(churn) AS churn_rate
    FROM (SELECT *, CASE WHEN v IS NULL THEN 0
                         ELSE 1 + 10 * (rank() OVER (w ORDER BY v NULLS LAST) - 1) // count(v) OVER w END::INT AS decile
          FROM {melt_sql(LABELLED)} WINDOW w AS (PARTITION BY measure))
    GROUP BY measure, decile"""
