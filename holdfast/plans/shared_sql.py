"""DuckDB SQL fragments (subqueries and column lists) shared across jobs."""

from collections.abc import Iterable

from holdfast.bank import MEASURES

FINITE = "CASE WHEN isfinite(@::DOUBLE) THEN @::DOUBLE END"


def each(
    template: str, columns: Iterable[str] = MEASURES, separator: str = ", "
) -> str:
    """Render ``template`` for each column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def union_all_sql(template: str, columns: Iterable[str] = MEASURES) -> str:
    return f"({each(template, columns, ' UNION ALL ')})"


def melt_sql(table: str, columns: Iterable[str] = MEASURES) -> str:
    """Return a subquery that unpivots ``columns`` into ``measure`` and ``v``, with non-finite values as null."""
    return union_all_sql(
        f"SELECT *, '@' AS measure, {FINITE} AS v FROM {table}", columns
    )


def split_sql(table: str) -> str:
    """Return a subquery that assigns each labelled row of ``table`` to a train or test ``subset``."""
    return f"""(
        SELECT *, CASE WHEN row_number() OVER (ORDER BY left(md5('42:' || customer_id), 8), customer_id)
                            <= (count(*) OVER () + 4) // 5 THEN 'test' ELSE 'train' END AS subset
        FROM {table} WHERE churn IN (0, 1))"""


SPLIT = split_sql("bank_customers")
TRAINING = f"(SELECT * FROM {SPLIT} WHERE subset = 'train')"
LABELLED = "(SELECT * FROM bank_customers WHERE churn IN (0, 1))"
REQUESTS = "(SELECT DISTINCT * FROM scoring_requests)"
REVIEWS = "(SELECT DISTINCT * FROM risk_reviews)"
MEASURE_NAMES = union_all_sql("SELECT '@' AS measure")
PIVOTED_MEASURES = each("max(v) FILTER (measure = '@') AS @")

MEAN = "CASE WHEN min(v) = max(v) THEN min(v) ELSE avg(v) END"
MOMENTS = f"count(v) AS value_count, {MEAN} AS mean, stddev_samp(v) AS std"
SUMMARY = f"""{MOMENTS}, min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.75) AS q3, max(v) AS max_value"""
