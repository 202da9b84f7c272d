import pytest

SCHEMA = "doc_id long, text string, lang string, n long, count long, start long, size long"


@pytest.fixture(scope="session")
def corpus(spark):
    """Build a document table from (doc_id, text) pairs, with columns the operators also use."""
    def build(rows):
        return spark.createDataFrame([(i, t, "xx", 1, 2, 3, 4) for i, t in rows], SCHEMA)
    return build


def words(seed: int, n: int) -> str:
    """Made-up words, different for every seed."""
    return " ".join(f"w{seed}x{i * 7919 % 10007}" for i in range(n))
