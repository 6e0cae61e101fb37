import pytest


@pytest.fixture
def rows(spark):
    """Build a small DataFrame: rows(schema, (values...), ...)."""
    return lambda schema, *values: spark.createDataFrame(list(values), schema)
