"""Small made-up documents with the odd rows that every corpus operator must take."""

from pyspark.sql import DataFrame, SparkSession

#: Made up for the tests: nulls, white space of all kinds, special strings, copies and a long text.
TEXTS = [
    None,
    "",
    "   ",
    "a  b \n\n c",
    "It's a test, isn't it? 'S.a.,b",
    "x<|endoftext|> y  <|endoftext|>z",
    "é  è. À la carte  b　 c   d",
    "Σ ΑΣ. é, 12 345 <b>",
    "the same text twice, the same text twice",
    "the same text twice, the same text twice",
    "日本語のテキスト と 日本語" * 40,
    "tab\tand\x1c  bell \x85 end",
    "one",
]


def documents(spark: SparkSession, texts: list = TEXTS) -> DataFrame:
    """doc_id 0, 1, ... with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", f"s{i % 2}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, counts long")


def by_id(frame: DataFrame) -> dict:
    return {row["doc_id"]: row.asDict() for row in frame.collect()}
