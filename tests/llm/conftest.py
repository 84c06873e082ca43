"""Edge-case documents and other fixtures shared by the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents
from tripmill.llm.encoding import Encoder
from tripmill.llm.tables import get_tokenizer_path
from tripmill.sources.tables import table_path

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "n_words hit_words item_ids _row_hash others is_null fingerprint first component text_hash row kept fences signal"
    " value score toxic draw spans candidate_for redacted folded matches start length ids pool n_tokens pre_token"
    " license folders passage segments part_no turns kept_0 odd.name"
).split()


@pytest.fixture(scope="session")
def with_clashing_columns():
    return lambda df: df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def odd_documents(spark, with_clashing_columns):
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder(spark, get_tokenizer_path("word_bpe_49k.json"), end_id=2)


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def table(data_dir):
    """Return a function that reads the given columns of a table in the data directory as row tuples."""

    def read_rows(name, *columns):
        return list(
            zip(
                *pq.read_table(table_path(data_dir, name))
                .select(columns)
                .to_pydict()
                .values()
            )
        )

    return read_rows
