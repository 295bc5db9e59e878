import os
from collections.abc import Iterable

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from basketry.llm.queries import load_standard_vocabulary

_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Column names that the operators use internally, plus two that need quoting.
_CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "size",
    "count",
    "node",
    "kept",
    "score",
    "place",
    "text_hash",
    "salt",
    "a.b",
    "it`s",
)


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory that builds a three-partition DataFrame from (doc_id, text, ...) tuples, with conflicting column names."""

    def make_corpus(rows: Iterable[tuple]):
        table = pa.Table.from_pylist(
            [dict(zip(_COLUMNS, row)) for row in rows], pa.schema(_COLUMNS)
        )
        extra_columns = [
            f"'extra' AS `{name.replace('`', '``')}`" for name in _CONFLICTING_COLUMNS
        ]
        return (
            spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_columns)
        )

    return make_corpus


@pytest.fixture(scope="session")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
