import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs."""
    def build(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)
    return build
