"""Fixtures for the corpus operator tests."""

import pandas as pd
import pytest

from tests.llm.corpora import make_edge_case_documents


@pytest.fixture(scope="session")
def odd(spark):
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)


@pytest.fixture(scope="session")
def sample_texts(data_dir):
    docs_pdf = pd.read_parquet(f"{data_dir}/documents.parquet").sort_values("doc_id")
    assert list(docs_pdf.doc_id) == list(range(len(docs_pdf)))
    return list(docs_pdf.text)


@pytest.fixture(scope="session")
def sample_labels(data_dir):
    return pd.read_parquet(f"{data_dir}/labels.parquet")
