"""Running a Python function over a DataFrame's rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Characters of text whose derived arrays are held at one time.
CHUNK_CHARS = 2_000_000


def chunks_by_size(lengths: Sequence[int], most: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Cut texts of the given lengths into slices of about ``most`` characters (a longer text stands alone)."""
    start, held = 0, 0
    for i, size in enumerate(lengths):
        if held and held + size > most:
            yield start, i
            start, held = i, 0
        held += int(size) + 1
    if start < len(lengths):
        yield start, len(lengths)


def column_at(batch: pa.RecordBatch, path: str) -> pa.Array:
    """A column of ``batch``, or with a dotted path a field of a struct column."""
    name, *fields = path.split(".")
    column = batch.column(batch.schema.get_field_index(name))
    for field in fields:
        column = column.field(field)
    return column


def map_texts(rows: DataFrame, text: str, compute: Callable[[list], Sequence[Iterable]], columns: str) -> DataFrame:
    """``rows`` with ``columns`` computed from the text column ``text``, which goes.

    ``compute`` gets a list of texts (null as None) and returns one sequence per
    column of the DDL string ``columns``.  Texts reach it in slices of bounded size.
    A dotted ``text`` names a field of a struct column; that column stays.
    """
    keep = [name for name in rows.columns if name != text]
    schema = T.StructType([rows.schema[name] for name in keep] + list(T.StructType.fromDDL(columns)))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column_at(batch, text)
            lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
            for start, end in chunks_by_size(lengths):
                kept = [column_at(batch, name).slice(start, end - start).cast(arrow.field(name).type) for name in keep]
                made = [pa.array(values, arrow.field(len(keep) + i).type)
                        for i, values in enumerate(compute(texts.slice(start, end - start).to_pylist()))]
                yield pa.RecordBatch.from_arrays(kept + made, schema=arrow)

    return rows.mapInArrow(run, schema)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Each row as one struct column ``row``, so that computed columns cannot clash with the row's own."""
    return docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("row"))
