"""Document keys and helpers for computing decisions without the text and joining them back later."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

KEY_TYPE = "struct<unnamed: boolean, id: long, version: long>"


def digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash, wide enough to make collisions negligible over trillions of inputs."""
    return F.struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        col(id_column).isNull().alias("unnamed"),
        col(id_column).cast("long").alias("id"),
        xxhash64(*content_columns).alias("version"),
    )


def document_key() -> Column:
    """Return the :func:`row_key` of a document."""
    return row_key("doc_id", "text")


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8, which Python would reject, replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the document key (as ``doc``) and ``text``."""
    return docs.select(
        document_key().alias("doc"), col("text").cast("string").alias("text")
    )


def with_text(keys_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join ``text`` onto ``keys_df``, which must have at most one row per ``doc``."""
    return keys_df.join(texts_df, "doc").dropDuplicates(["doc"])


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand ``struct`` into top-level columns, replacing existing columns of the same name."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def apply_decisions(
    docs: DataFrame,
    decisions_df: DataFrame,
    build_outputs: Callable[[Column], Column],
    join_key: Column | None = None,
) -> DataFrame:
    """Left-join decisions onto ``docs`` and add the fields of ``build_outputs(decision)``.

    ``decisions_df`` must have at most one row per ``doc``, which is matched to ``join_key`` (the
    document key by default). ``decision`` is the matching row as a struct, or null if unmatched.
    """
    temp_column = unique_column_name(docs, "decision")
    decision = col(temp_column)
    condition = (document_key() if join_key is None else join_key) == decision["doc"]
    joined_df = docs.join(
        decisions_df.select(F.struct("*").alias(temp_column)), condition, "left"
    )
    return with_fields(joined_df, build_outputs(decision)).drop(temp_column)


def apply_preserving_columns(
    docs: DataFrame,
    input_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to ``input_columns`` and return only the original columns of ``docs``.

    Other columns are passed through in a struct so that same-named outputs cannot overwrite them.
    """
    row_column = unique_column_name(docs, "row")
    result_df = transform(docs.select(*input_columns, F.struct("*").alias(row_column)))
    return result_df.select(
        *(
            c if c in input_columns else col(row_column)[c].alias(c)
            for c in docs.columns
        )
    )
