"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tastemap.runtime import create_small_df

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "name",
    "count",
    "start",
    "bytes",
    "overlap",
    "score",
    "fingerprint",
    "row",
    "place",
    "kept",
    "_salt",
)
# Null and duplicate ids. The duplicates cover both identical and different texts.
EDGE_CASE_ID_ROWS = [
    (None, "no id"),
    (1, "same row"),
    (1, "same row"),
    (2, "a text"),
    (2, "same row"),
    (3, None),
]


def make_documents(spark, rows, n_partitions=3):
    """Build a DataFrame from (doc_id, text) tuples or plain texts numbered from 0, adding the conflicting columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = create_small_df(spark, rows, "doc_id BIGINT, text STRING").repartition(
        n_partitions
    )
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def prose(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghié", k=rng.randint(2, 8))) for _ in range(n_words)
    )


def read_stored_rows(data_dir, table, *columns):
    rows = pq.read_table(
        Path(data_dir) / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def collect_by_id(df, *columns):
    """Collect ``columns`` into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
