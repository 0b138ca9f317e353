import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import COLLIDING_COLUMN_NAMES


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def table(frames):
    """Return a DataFrame factory that adds extra columns to expose column name collisions."""

    def make_df(schema: str, rows, partitions: int = 2):
        df = frames.rows(schema, rows).repartition(partitions)
        extra_columns = {
            name: lit("extra")
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        }
        return df.withColumns(extra_columns)

    return make_df


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs via `table`."""
    return lambda rows, **options: table("doc_id long, text string", rows, **options)
