"""Values that are easily lost: long numbers, broken images and far-out event times. All rows are made up."""

import pytest

from changeflow.functions.json import image_fields, values_differ
from changeflow.plans.capture import package_change_records
from changeflow.sources.tables import ENVELOPE_SCHEMA


@pytest.mark.parametrize("a, b, differ", [
    ("0.00000000001", "0.00000000002", True), ("123456789012345678901234567890", "123456789012345678901234567891", True),
    ("1.50", "1.5", False), ("100", "100.0", False), ("100", "1", True), ("10", "100", True), ("-0.0", "0", False), ("1e3", "1000", False),
    ('"1.50"', '"1.5"', True), ("null", "0", True), ("0.10", "0.1", False)])
def test_numbers_compare_with_all_their_digits(spark, a, b, differ):
    rows = spark.createDataFrame([(f'{{"x": {a}}}', f'{{"x": {b}}}')], "a string, b string")
    assert rows.select(values_differ(image_fields("a")["x"], image_fields("b")["x"])).first()[0] is differ


def test_broken_images_are_set_aside(spark):
    source = ("shop", "package_info", "false", "mysql-bin.000001", 4, 0, 1)
    rows = spark.createDataFrame([(1, "c", None, '{"id": 1}', source, 1), (2, "c", None, '{"id": 2, "na', source, 1),
                                  (3, "c", None, None, source, 1)], ENVELOPE_SCHEMA)
    records, aside = package_change_records(rows)
    assert [r._sec for r in records.collect()] == [1] and {r.seq for r in aside.collect()} == {2, 3}
