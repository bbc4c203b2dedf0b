"""Shared vocabulary and edge-case document fixtures for the corpus tests."""

import os

import pytest

from tablewright.llm.pieces import Vocabulary
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_clashing_columns,
    write_documents,
)


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def largest_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_docs(frame):
    return with_clashing_columns(frame(DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def odd_dir(odd_docs, tmp_path_factory):
    return write_documents(odd_docs, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame(DOCUMENTS_SCHEMA, [])
