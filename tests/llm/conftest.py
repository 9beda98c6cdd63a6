import math

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with nulls, repeated rows and ids, and a clashing extra column."""

    def make(rows, extra="size string"):
        return spark.createDataFrame([(*r, "own") for r in rows], f"doc_id long, text string, source string, {extra}")

    return make


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
