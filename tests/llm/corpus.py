"""Small synthetic corpus tables and shared test helpers."""

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "score rank node bucket fingerprint component_id content copies document row lines numbers place original "
    "new_text digest payload ids start length offset pieces vector toxic signature found _lane odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34",
    "İ̇ß Ǆ\x00",
    "😀 漢字",
    "y" * 70_000,
]


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write Parquet tables with short rows null-padded and the conflicting columns added; return the directory."""
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
        )
        for column_name in CONFLICTING_COLUMN_NAMES:
            if column_name not in table.column_names:
                table = table.append_column(
                    column_name, pa.array(["extra"] * len(table), pa.string())
                )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs, with the conflicting columns added."""
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        SCHEMAS["documents"],
    )
    return spark.createDataFrame(table).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def prose(
    chance: random.Random,
    words: int,
    syllables: str = "ba de ki lo mu na pe ri so tu ve za",
) -> str:
    """Generate text of random words, each built from two to four ``syllables``."""
    return " ".join(
        "".join(chance.choices(syllables.split(), k=chance.randint(2, 4)))
        for _ in range(words)
    )


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


@cache
def library_tokenizer() -> tokenizers.Tokenizer:
    """Load the reference tokenizer with the tokenizers library."""
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def reference_token_ids(text: str | None) -> list[int]:
    """Return the reference tokenizer's token ids for ``text``."""
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
