import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Makes a table of made-up documents with columns that clash with the operators' own."""
    def made(*rows):
        return spark.createDataFrame([(k, text, source, "x", 1.5) for k, text, source in rows],
                                     "doc_id long, text string, source string, ids string, size double")
    return made
