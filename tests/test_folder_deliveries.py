import os

import pytest
from churnlift.operators import features
from churnlift.sources.tables import conform_raw, read_table


def test_whole_numbers_stored_as_decimals(spark):
    rows = spark.createDataFrame([("9007199254740993.0", "2024-01-01", "1.0", 0.0), ("2", None, "0.5", 1.5), ("3", "x", "", None)],
                                 "member_id string, signup_date string, churn string, outreach double")
    assert [tuple(r) for r in conform_raw(rows, "churn_labels").collect()] == [
        (9007199254740993, "2024-01-01", 1, 0), (2, None, None, None), (3, "x", None, None)]
