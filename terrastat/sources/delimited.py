"""Delimited text extracts in legacy encodings.

National microdata arrive as ``;``-separated Latin-1 text with a header.
Every column is read as text, then typed with ``try_cast`` so a value
that does not parse becomes NULL instead of failing the job; the header
decides which columns exist, the supplied schema decides their types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

LATIN1 = "ISO-8859-1"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
                   encoding: str = LATIN1, na_tokens: tuple[str, ...] = ("",)) -> DataFrame:
    """Read delimited text with a header into the columns of ``schema``.

    Columns named by the schema but absent from the header fail the job;
    tokens in ``na_tokens`` read as NULL.
    """
    text = (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
            .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE")
            .option("inferSchema", False).csv(path))
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"columns missing from the delimited extract: {missing}")
    cols = []
    for field in schema.fields:
        raw = F.col(f"`{field.name}`")
        if na_tokens:
            raw = F.when(~raw.isin(*na_tokens), raw)
        typed = raw if isinstance(field.dataType, T.StringType) else raw.try_cast(field.dataType)
        cols.append(typed.alias(field.name))
    return text.select(*cols)
