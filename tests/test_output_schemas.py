"""Every job returns exactly its declared output columns and types."""

from __future__ import annotations

import pytest

from wattbook import run
from wattbook.schemas import OUTPUT_DDL, schema_of


@pytest.mark.parametrize("name", sorted(OUTPUT_DDL))
def test_output_schema(spark, data_root, name):
    df = getattr(run, name)(spark, f"{data_root}/sf0.001")
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in schema_of(OUTPUT_DDL[name]).fields]
    assert got == want
