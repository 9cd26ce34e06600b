import os

import pytest


@pytest.fixture(autouse=True, scope="session")
def workers_find_the_package(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table with clashing extra columns from a list of texts; ids count from 0."""

    def make(texts, ids=None):
        rows = [(i, text, "x", None) for i, text in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, score string, n_tokens int").repartition(2)

    return make
