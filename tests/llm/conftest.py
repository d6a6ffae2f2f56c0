import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Makes a DataFrame from a schema and rows, with an extra column whose name clashes with others' results."""
    def make(schema, *rows):
        return spark.createDataFrame([(*r, "x") for r in rows], f"{schema}, n string")
    return make
