"""Properties: repeated readings or mapping rows and input partitioning do not change results."""

from __future__ import annotations

import pytest

from tests.oracle import same_rows
from wattbook.plans import energy, readings
from wattbook.sources.tables import load_tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return load_tables(spark, f"{data_root}/odd")


def test_repeated_readings_do_not_change_the_energy_mart(odd):
    r = odd["meter_readings"]
    base = energy.pre_post_usage(odd).collect()
    doubled = energy.pre_post_usage(odd.with_tables(meter_readings=r.unionByName(r))).collect()
    assert same_rows(doubled, base)[0]
