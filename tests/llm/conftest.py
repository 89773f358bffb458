"""Shared fixtures for the LLM operator tests."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyarrow import parquet

from tests.builders import inspecting_writes
from tests.llm.corpus import EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def corpus_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in parquet.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def corpus_labels(corpus_dir: str) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in parquet.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(params=[EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def odd_rows(request: pytest.FixtureRequest) -> list[tuple]:
    return request.param


@pytest.fixture(autouse=True)
def scalable_steps_only() -> Iterator[None]:
    with inspecting_writes():
        yield
