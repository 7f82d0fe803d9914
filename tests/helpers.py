"""Building small tables with the declared schemas from hand-made rows."""

from __future__ import annotations

from decimal import Decimal

from wattbook.schemas import input_schema
from wattbook.sources.tables import Tables


def rows_of(spark, name: str, rows: list[dict]):
    schema = input_schema(name)
    fixed = []
    for r in rows:
        values = []
        for f in schema.fields:
            v = r.get(f.name)
            if v is not None and f.dataType.typeName() == "decimal" and not isinstance(v, Decimal):
                v = Decimal(str(v))
            values.append(v)
        fixed.append(tuple(values))
    return spark.createDataFrame(fixed, schema)


def tables_of(spark, **named_rows) -> Tables:
    """A table mapping of made-up tables; tables not given are empty."""
    from wattbook.schemas import INPUT_DDL

    frames = {name: rows_of(spark, name, named_rows.get(name, [])) for name in INPUT_DDL}
    return Tables(spark, "/nonexistent", frames)
