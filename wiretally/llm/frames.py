"""Helpers for adding result columns to DataFrames with arbitrary schemas.

A result overwrites an input column of the same name. Temporary columns never collide with inputs.
"""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wiretally.operators.joins import fits_broadcast


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    temp_name = f"_{uuid.uuid4().hex}"
    with_struct = rows.withColumn(temp_name, struct_column)
    fields = {
        field: F.col(temp_name)[field]
        for field in with_struct.schema[temp_name].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_name)


def wrap_row(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a struct named ``row`` and add ``temp_columns`` alongside it."""
    aliased_columns = [column.alias(name) for name, column in temp_columns.items()]
    return rows.select(F.struct("*").alias("row"), *aliased_columns)


def unwrap_row(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by :func:`wrap_row` and append the ``results`` columns."""
    names = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return wrapped.select(
        *(F.col("row")[name].alias(name) for name in names),
        *(column.alias(name) for name, column in results.items()),
    )


def apply_text_metric(
    metric: Callable[[bytes], object], text: str, return_type: str
) -> Column:
    """Apply ``metric`` to each text's UTF-8 bytes in an Arrow UDF, treating null as empty."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([metric(value.as_py() or b"") for value in texts], arrow_type)

    return F.arrow_udf(apply, return_type)(F.col(text).cast("binary"))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough; otherwise fall back to a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows
