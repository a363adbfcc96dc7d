"""Text column expressions shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    """Return the whitespace-separated words of a text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def document_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids. It sorts by id, nulls last.

    The key is never null and depends only on the row, so it is stable across task retries.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        F.col("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def pack_row(documents: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return documents.select(F.struct("*").alias("row"), *aliased_columns)


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing any of the same name in place."""
    names = df.schema["row"].dataType.names
    row_columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    return df.select(
        *(
            row_columns | {name: column.alias(name) for name, column in columns.items()}
        ).values()
    )


def with_fields(df: DataFrame, struct_col: Column, *names: str) -> DataFrame:
    """Add the named fields of a struct as columns."""
    return df.withColumns({name: struct_col[name] for name in names})
