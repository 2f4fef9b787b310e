import os

import duckdb
import pytest

from botsieve.llm.queries import PIECES_FILE
from botsieve.llm.vocabularies import read_pieces
from tests.support import rows


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def pieces(tokenizer_dir):
    return read_pieces(f"{tokenizer_dir}/{PIECES_FILE}")


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def corpus_sql(corpus_dir):
    """Provide a function that queries the test corpus with DuckDB and returns sorted rows."""

    def run_query(sql, data_dir=corpus_dir):
        with duckdb.connect() as conn:
            for name in ("documents", "labels", "pages"):
                conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
            return sorted(conn.sql(sql).fetchall())

    return run_query


@pytest.fixture(scope="session")
def corpus(corpus_sql):
    return corpus_sql("SELECT doc_id, text FROM documents")


@pytest.fixture
def query_rows(spark, corpus_dir):
    return lambda query, *columns: rows(query(spark, corpus_dir), *columns)


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Use three shuffle partitions to exercise partition boundaries with fewer Python tasks."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")("spark.sql.shuffle.partitions", "3")
