"""CSV texts delivered in a table, made up with awkward headers, quotes and line ends."""

from __future__ import annotations

from pryframe.plans.roster import EXPORT_COLUMNS
from pryframe.sources.delivered_csv import load_delivered

FILES = [
    (1, ',player,team,salary\r\n0,"Ann, B",X,12.5\r\n\r\n1,"He said ""hi""",NA,unknown\r\n2,Cid\r\n'),
    (2, 'salary,remarks,player,position,age,games\n7,"two\nlines, one field",Dee,PG,30,\n8,a,b,c,1,2,3\n1e3,, Eve ,"NA",12f,4'),
    (3, "player,team\n"), (4, ""), (5, None),
    (6, "player\n" + "x\n" * 300_000),
]


def test_exports_with_their_own_headers(spark):
    files = spark.createDataFrame(FILES, "file_id long, text string").repartition(3)
    table, overlong = load_delivered(files, EXPORT_COLUMNS)
    assert table.columns == ["file_id", "record_no", "saved_index", "player", "position", "team", "salary", "age", "games"]
    got = sorted(tuple(r) for r in table.where("file_id < 6").collect())
    assert got == [
        (1, 1, 0, "Ann, B", None, "X", 12.5, None, None),
        (1, 2, 1, 'He said "hi"', None, None, None, None, None),
        (1, 3, 2, "Cid", None, None, None, None, None),
        (2, 1, None, "Dee", "PG", None, 7.0, 30.0, None),
        (2, 3, None, " Eve ", None, None, 1000.0, None, 4.0),
    ]
    assert [tuple(r) for r in overlong.collect()] == [(2, 2)]
    long = table.where("file_id = 6")
    assert long.count() == 300_000 and long.selectExpr("max(record_no)").first()[0] == 300_000
