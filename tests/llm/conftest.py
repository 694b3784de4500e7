import pytest

from tests.support import data_dir, read_table_rows


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]


@pytest.fixture(scope="session")
def sample_labels(sample_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_table_rows(sample_dir, "labels")}
