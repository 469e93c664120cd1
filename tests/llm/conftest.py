import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    # names that the operators might use for columns of their own
    T.StructField("quality", T.StringType()), T.StructField("mix", T.StringType()),
    T.StructField("shard", T.StringType()), T.StructField("key", T.StringType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from texts, or (text, lang, source) rows."""
    def build(rows):
        full = [r if isinstance(r, tuple) else (r, "en", "a") for r in rows]
        return spark.createDataFrame(
            [(i, *r, "q", "m", "s", "k") for i, r in enumerate(full)], SCHEMA)
    return build
