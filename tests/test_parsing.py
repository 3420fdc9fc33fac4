from pyspark.sql import functions as F

from pryframe.functions.nested import is_json_object
from pryframe.functions.text import parse_datetime


def test_text_after_a_json_object_is_refused(spark):
    bodies = ['{"a":1}', ' {"a":[1,{}]} ', '{"a":1} x', '{"a":1}}', '{"a":1},{"b":2}', "[1]", "<html>", "", None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(is_json_object(F.col("body"))).collect()] == [True, True] + [False] * 7


def test_impossible_times_are_null(spark):
    texts = ["2025-01-01 10:00:59", "2025-01-01 10:00:60", "2025-01-01 24:00:00", "2025-01-01 10:60:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is None for r in df.select(parse_datetime(F.col("t"))).collect()] == [False, True, True, True]
