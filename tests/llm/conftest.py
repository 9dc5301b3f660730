"""Fixtures for small test corpora. All texts are synthetic."""

import pyarrow as pa
import pytest

from movemerit.sources.tables import Tables


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory for three-partition DataFrames from ``{doc_id: text}`` or a list of pairs."""

    def build(texts, session=spark):
        pairs = list(texts.items() if isinstance(texts, dict) else texts)
        columns = {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array([text for _, text in pairs], pa.string()),
        }
        return session.createDataFrame(pa.table(columns)).repartition(3)

    return build


@pytest.fixture(scope="session")
def corpus(spark, company_dir):
    """Load 1,000 documents in four languages, with duplicates, noise, secrets and benchmark items."""
    return Tables(spark, company_dir).as_delivered("documents")


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    return dict(corpus.select("doc_id", "text").collect())
