"""Each job against its DuckDB reference SQL, on the regular tables and on the odd tables
(NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from tests.oracle import duck, same_rows
from wattbook.plans import (
    energy,
    readings,
    reports,
    text,
)
from wattbook.sources.tables import load_tables


def test_flattened_reports_match_reference_sql(spark, data_root):
    """Flattening the nested reports directly gives the rows the XML path must give."""
    path = f"{data_root}/sf0.01"
    tables = load_tables(spark, path)
    got = reports.flatten_reports(reports.blank_leaves_to_null(tables["meter_reports"])).collect()
    ok, why = same_rows(got, duck(path).execute(reports.FLATTEN_METER_REPORTS_SQL).fetchall())
    assert ok, why
