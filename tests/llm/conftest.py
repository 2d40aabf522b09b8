"""Fixtures that load the sample corpus into Python dictionaries."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def given_documents(folders: dict[str, str]) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folders['given']}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def given_texts(given_documents: dict[int, dict]) -> dict[int, str]:
    return {doc_id: row["text"] for doc_id, row in given_documents.items()}
