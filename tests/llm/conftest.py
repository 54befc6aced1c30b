import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def table(spark):
    """Build documents from (doc_id, text) pairs; ``extra`` adds a column that clashes with result names."""

    def build(rows, extra=None):
        df = spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in rows], SCHEMA)
        return df.selectExpr("*", f"'x' as {extra}") if extra else df

    return build


# Made-up words for texts that no other test text shares.
@pytest.fixture(scope="session")
def prose():
    def words(name, count):
        return [f"{name}{i}" for i in range(count)]

    return words
