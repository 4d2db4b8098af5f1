"""Helpers for building small test corpora. All languages, texts, insults and credentials are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.functions.tables import create_local_dataframe

SYLLABLES = {
    "ka": "ka ki ko ku na ni no sa shi su ta to mi mo".split(),
    "br": "bre dor gast hel orn ver wald unt zig erk lof".split(),
    "ел": "ела вод мир пол ска тор ень ост лин ач".split(),
    "xq": "xyq jjw qpf fyx wqj pcc yyj".split(),
}
TRAINING_LANGUAGES = ("ka", "br", "ел")

LONG_TEXT = " ".join(f"w{number * number % 5003}" for number in range(250_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "?!",
    "İ ẞ K 😀 口座 x y",
    "nul\x00byte\x1fend",
    "twice",
    "twice",
]

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "key row score size count label fingerprint digest overlap found clean held_out shard root".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "ka") -> str:
    """Generate random text in sentences of up to ten words."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def make_text_df(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def evaluate_on_texts(spark, expression, texts) -> list:
    """Evaluate an expression over the ``text`` column and return the results in input order."""
    rows = (
        make_text_df(spark, texts)
        .coalesce(2)
        .select("doc_id", expression.alias("result"))
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def write_corpus(output_dir: Path, **rows: list[tuple]) -> str:
    """Write the four corpus tables, each with ``CONFLICTING_COLUMNS`` appended. Omitted tables are written empty."""
    for name, types in _SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows.get(name, [])], pa.schema(types)
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["theirs"] * len(table), pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def query_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in _SCHEMAS:
            columns = ", ".join(_SCHEMAS[name])
            connection.execute(
                f"CREATE VIEW {name} AS SELECT {columns} FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
