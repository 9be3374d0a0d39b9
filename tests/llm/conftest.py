"""Fixtures for the sample corpus and a small edge-case corpus."""

import pytest

from tests.llm.corpus import create_documents_df, make_edge_case_rows


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["odd", "empty"])
def rows(request):
    return make_edge_case_rows() if request.param == "odd" else []


@pytest.fixture
def docs(spark, rows):
    return create_documents_df(spark, rows)
