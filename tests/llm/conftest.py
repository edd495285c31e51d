import pytest
from pyspark.sql import types as T

# Documents made up for the tests, with odd ones among them. Each row: id, text.
ODD_TEXTS = [
    (1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "Two words"), (6, "TWO WORDS"), (7, "two words"),
    (8, "The quick brown fox jumps over the lazy dog and runs far away into the dark wood."),
    (9, "the quick brown fox jumps over the lazy dog and runs far away into the dark wood."),
    (10, "the quick brown fox jumps over the lazy dog and runs far away into the dark woods."),
    (11, "  double  spaces \r\n and\x0blines\n\nhere   too's we'll I'M   ÄÖÜ äöü 日本語テキスト 12345 ½ 😀!!! <|endoftext|> "),
    (12, "word " * 5000), (13, "x" * 300_000), (14, "Éa ÉA éa"), (15, "éa Éa éa"), (15, "éa Éa éa"), (None, "one"), (16, "123 456 ---"),
    (17, "a b c d e f g a b c d e f g\na line\na line\n a line\n"), (18, "v\u0085w\x1cx\x1fy"),
]


@pytest.fixture(scope="session")
def documents(spark):
    """The odd documents, with columns whose names the operators use themselves."""
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("id", T.StringType()),
                           T.StructField("fingerprint", T.StringType()), T.StructField("start", T.LongType()), T.StructField("spans", T.StringType())])
    return spark.createDataFrame([(i, text, None, "f", 0, None) for i, text in ODD_TEXTS], schema).repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)


@pytest.fixture(scope="session")
def texts():
    return ODD_TEXTS
