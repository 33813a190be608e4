"""Add computed columns to a DataFrame, a bounded slice of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from parley.llm.words import chunks


def add_columns(
    df: DataFrame, ddl: str, compute: Callable[[pa.RecordBatch], dict[str, object]], text: str = "text"
) -> DataFrame:
    """``df`` with the columns of ``ddl``, which ``compute`` makes from each slice of rows.

    No shuffle: rows keep their partitions and order.  An input column whose
    name is also in ``ddl`` (whatever its case) gives way to the new one.
    """
    added = _parse_datatype_string(ddl)
    names = {f.name.lower() for f in added}
    kept = [c for c in df.columns if c.lower() not in names]
    schema = StructType([df.schema[c] for c in kept] + [StructField(f.name, f.dataType) for f in added])
    from pyspark.sql.pandas.types import to_arrow_schema

    types = {f.name: f.type for f in to_arrow_schema(added)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                made = compute(part)
                new = [made[n] if isinstance(made[n], pa.Array) else pa.array(made[n], t) for n, t in types.items()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *new], names=[*kept, *types])

    return df.mapInArrow(run, schema)
