import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts; every text and person in these tests is made up."""
    def build(texts, sources=None):
        rows = [(i, t, "en", (sources or ["s"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return build
