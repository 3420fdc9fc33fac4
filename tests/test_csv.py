"""CSV export and read-back keep awkward text unchanged."""

from __future__ import annotations

import os

from pryframe.sources.csv import column_names, read_csv, roundtrip_check


def test_roundtrip_keeps_text(spark, scratch):
    # Made-up values with separators, quotes, accents, line breaks and padding.
    rows = [(1, 'a, "quoted" value', True, 10), (2, "line\nbreak", False, None), (3, "  padded  ", None, 5),
            (4, "Pokémon é", True, 7), (5, None, False, 1)]
    df = spark.createDataFrame(rows, "id bigint, txt string, flag boolean, total bigint")
    path = os.path.join(scratch, "out")
    r = roundtrip_check(df, path, "total").first()
    assert (r["rows_written"], r["rows_read"], r["sum_written"], r["sum_read"], r["matches"]) == (5, 5, 23, 23, True)
    back = sorted(tuple(x) for x in read_csv(spark, path, df.schema).collect())
    assert back == sorted(rows, key=lambda t: t[0])


def test_each_file_is_read_by_its_own_header(spark, scratch):
    folder = os.path.join(scratch, "in put")
    os.mkdir(folder)
    files = {
        "a.csv": ',player,age,salary\n0,"Ann, B",31,1.5\n1,Ben,,2\n',
        "b.csv": "salary,player,note\r\n7,Cid,first\r\n,Dee,\r\n",
        "c.csv": ",player,age,salary\n5,Eve,40,3\n",
        "d.csv": "player,age\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    df = read_csv(spark, folder)
    assert dict(df.dtypes) == {"Unnamed: 0": "bigint", "player": "string", "age": "bigint", "salary": "double", "note": "string"}
    rows = sorted(tuple(r) for r in df.select("player", "Unnamed: 0", "age", "salary", "note").collect())
    assert rows == [("Ann, B", 0, 31, 1.5, None), ("Ben", 1, None, 2.0, None), ("Cid", None, None, 7.0, "first"), ("Dee", None, None, None, None), ("Eve", 5, 40, 3.0, None)]


def test_blank_and_repeated_names():
    assert column_names(',a,a,,"b, c",a') == ["Unnamed: 0", "a", "a.1", "Unnamed: 3", "b, c", "a.2"]
