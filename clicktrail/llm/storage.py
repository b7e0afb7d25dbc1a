"""Tables that a job writes between its steps, in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktrail.session import fresh_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files instead of recomputing what came before, also after
    executors are lost.
    """
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _nothing() -> None:
    pass


def replace_text(
    texts: DataFrame,
    measure: Callable[[list[str | None]], list[pa.Array]],
    added: str,
    forget: Callable[[], None] = _nothing,
) -> DataFrame:
    """Put what ``measure`` says about each text in place of the column ``text``.

    ``added`` is the schema of the new columns; columns of these names that ``texts`` already
    has are replaced, all others stay as they are.  ``forget`` is called when a task is through, to
    free what ``measure`` remembers: Python workers live on and serve other jobs.
    """
    new = StructType.fromDDL(added)
    rest = texts.drop("text", *new.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*batch.columns[:-1], *measure(batch.column(batch.num_columns - 1).to_pylist())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], *new.names])
        forget()

    return texts.select(*(rest[c] for c in rest.columns), texts["text"]).mapInArrow(run, StructType(rest.schema.fields + new.fields))


def judge_rows(
    docs: DataFrame,
    measure: Callable[[list[str | None]], list[pa.Array]],
    added: str,
    forget: Callable[[], None] = _nothing,
) -> DataFrame:
    """All of ``docs`` as one column ``row``, next to what ``measure`` says about each ``text``.

    Whatever other columns ``docs`` has, none can clash with the new ones, whose schema is ``added``.
    ``forget`` is as in ``replace_text``.
    """
    rows = docs.select(F.struct("*").alias("row"))
    new = StructType.fromDDL(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch.column(0).field("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], names=["row", *new.names])
        forget()

    return rows.mapInArrow(run, StructType(rows.schema.fields + new.fields))
