"""Keyed-state, snapshot and capture jobs against SQL statements of the same results."""

import os

import pytest
from conftest import assert_same, duck

from changeflow.plans import capture, snapshots
from changeflow.plans import state_sql as sql


def test_catalog_registration_matches_sql(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    out = snapshots.register_snapshot_table(spark, data_dir, database="ods_sql",
                                            location=os.path.join(scratch, "catalog"))
    assert_same(out, duck(data_dir), sql.SNAPSHOT_ROWS_PER_DAY_SQL)
    spark.catalog.setCurrentDatabase("default")
