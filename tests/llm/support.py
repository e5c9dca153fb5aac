"""Test corpora. All texts are synthetic, and the unusual ones are deliberate edge cases."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wagelens.catalog import get_equivalent_sql
from wagelens.frames import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row repeat digest text_hash fingerprint score terms toxic ids rank start length kept keep_id component_id "
    "findings host path rule verdict salt payload refers_to speaker segment messages part count _salt _words a.b"
).split()


def prose(seed, num_words):
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ten", "Ur", "sé", "qu", "ist", "ß", "on"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "two\twords",
    " padded text here ",
    "no\xa0break\u2003spaces\x85and\x1fcontrols\x00too",
    "ÉCOLE İstanbul ΟΔΟΣ J\u030c e\u0301 \u0301",
    "emoji 😀 and 𐍈 and 漢字のテキスト",
    "it's <|endoftext|> 1234, isn't it?!",
    "x" * 3_000,
    "same " * 3_000,
    prose(0, 40_000),
]
EDGE_CASE_ROWS = list(enumerate(EDGE_CASE_TEXTS, -3))


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame coalesced to three partitions, adding any `CONFLICTING_COLUMNS` missing from the schema."""
    schema_columns = {column.split()[0] for column in schema.split(",")}
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in schema_columns]
    padded = [(*row, *["extra"] * len(extra_columns)) for row in rows]
    return create_literal_df(
        spark,
        padded,
        ", ".join([schema, *[f"`{name}` string" for name in extra_columns]]),
    ).coalesce(3)


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def run_duckdb_query(query, data_dir):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(
                str(Path(data_dir) / f"{table_name}.parquet")
            ).create_view(table_name)
        return pa.table(connection.sql(get_equivalent_sql(query)))
