import pytest
from pyspark.sql import DataFrame

from tests.helpers import read_table_rows
from tests.llm.corpora import EDGE_CASE_ROWS, corpus


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    """Edge-case documents, read from multiple Parquet files."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    corpus(spark, EDGE_CASE_ROWS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return corpus(spark, [])


@pytest.fixture(scope="session")
def documents(data_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_table_rows(data_dir, "documents")}
