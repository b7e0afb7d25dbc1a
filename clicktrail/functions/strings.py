"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def blank_to_null(value: Column) -> Column:
    """'' becomes NULL; padding and other text stay as they are."""
    return F.nullif(value, F.lit(""))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Turn '' into NULL in every string column, in one projection; other types untouched."""
    return df.select(
        *[
            blank_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def normal_keyword(keyword: Column) -> Column:
    """Lower case, outer white space removed, inner white space runs made one space."""
    return F.regexp_replace(F.regexp_replace(F.lower(keyword), r"(?U)\s+", " "), r"^ | $", "")
