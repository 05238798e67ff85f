"""Small made-up tables, with the odd rows that operators must cope with."""

import random

from pyspark.sql import types as T

#: Made up for tests: empty, blank, repeated and unusual texts.
TEXTS = [
    None, "", "   \n\t", "one", "One two three.", "one\x0btwo three.", "Onetwothree.", "a b c d e f g h i j " * 40, "In In In In In " * 12,
    "a line that stands twice\nand another\na line that stands twice\n\n", "naïve café 漢字 😀 é \x1c \x85 \xa0 it's <|endoftext|>",
    "# % & | <tag> $$$ ***", "word " * 3000, "x" * 5000, "one",
]
SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # Names that operators use themselves.
    T.StructField("key", T.StringType()), T.StructField("uid", T.StringType()), T.StructField("size", T.StringType()),
])


def prose(rng, n):
    return " ".join("".join(rng.choices(["th", "er", "on", "an", "re", "he", "ou"], k=rng.randint(1, 4))) for _ in range(n))


def documents(spark, texts, first_id=1):
    rows = [(i, t, "en", [None, "a", "b", "a"][i % 4], None, "k", None, "s") for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """All odd texts and some prose; one id is null, one row stands twice."""
    rng = random.Random(5)
    docs = documents(spark, TEXTS + [prose(rng, rng.randint(1, 200)) for _ in range(30)])
    again = docs.where("doc_id = 5")
    nameless = documents(spark, ["a text without an id", None]).selectExpr(
        "cast(null as bigint) doc_id", *(f"`{c}`" for c in docs.columns[1:])
    )
    return docs.unionByName(again).unionByName(nameless)
