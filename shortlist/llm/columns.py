"""Helpers for adding result columns to a DataFrame without affecting its other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with '' and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that collides with no column of ``rows``, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into top-level columns, replacing columns of the same names.

    The struct is produced by a generator, so a downstream filter on a field does not recompute it.
    """
    temp_col = unique_column_name(rows, "result")
    with_struct_df = rows.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)
