"""Well-formedness checks of fetched bodies (bodies made up for the test)."""

import pytest
from pyspark.sql import functions as F

from skyledger.functions.json import hourly_is_object, is_json_object, is_json_object_allow_nan

CASES = [
    ('{"a":1}', True, True),
    (' {"a" : 1 } \n', True, True),
    ('{"a":1,"a":2}', True, True),          # repeated keys are allowed
    ('{"reason":"NaN]"}', True, True),
    ('{"a":1,}', False, False),
    ("{'a':1}", False, False),
    ('{a:1}', False, False),
    ('{"a":1} x', False, False),
    ('{"a":1} x}', False, False),
    ('{"a":1}}', False, False),
    ('{"a":1}{"b":2}', False, False),
    ('{"a":1},{"b":2}', False, False),
    ('{"a":[1,2,]}', False, False),
    ('{"a":01}', False, False),
    ('{"a":"x\ty"}', False, False),          # raw control character inside a string
    ('{"a":1', False, False),
    ('', False, False),
    ('null', False, False),
    ('[]', False, False),
    ('{"a":NaN}', False, True),
    ('{"a":[1,NaN, NaN]}', False, True),
    ('{"a":Infinity}', False, False),
]


@pytest.mark.parametrize("body,valid,valid_with_nan", CASES)
def test_body_checks(spark, body, valid, valid_with_nan):
    row = spark.createDataFrame([(body,)], "b string").select(
        is_json_object(F.col("b")).alias("v"), is_json_object_allow_nan(F.col("b")).alias("n")).first()
    assert (row.v, row.n) == (valid, valid_with_nan)


def test_hourly_must_be_an_object(spark):
    bodies = ['{"hourly":{}}', '{"hourly":[]}', '{"hourly":null}', '{"x":1}', '{"hourly":{"time":[]}}']
    got = [r.h for r in spark.createDataFrame([(b,) for b in bodies], "b string")
           .select(hourly_is_object(F.col("b")).alias("h")).collect()]
    assert got == [True, False, False, False, True]
