"""Delimited lines: splitting, typing, inference and bad lines on built files."""

import csv
import io
import os
import tempfile
from facetry.sources.text import read_text_lines

EXPORT_HEADER = "id,time,mag,magType,rms,place,depth,net,updated,status,reviewed,felt,event_date"

# Delivered files made up for the test, with deliberately broken lines.
FILES = {
    "/land/a.csv": [
        "﻿" + EXPORT_HEADER,
        'q1,2017-05-01T12:30:00.250Z,1.5,Md,0.1,"North Ridge, ""A""",3.0,qa,2017-05-02 00:00:00,reviewed,TRUE,3,2017-05-01\r',
        "",
        EXPORT_HEADER,
        "q2,2017-05-01 01:02:03,n/a,ml,NaN, East Cape ,1,qb,2017-05-01T01:02:03.000001,automatic,false,,2017-05-01",
        "q3,2017-05-01 01:02:03,1,ml",
        "q4,2017-05-01 01:02:03,1,ml,1,p,1,qb,2017-05-01 01:02:03,x,maybe,1,2017-05-01,extra",
    ],
    "/land/b.txt": [
        "station_code|n|day|pct|online|big|when",
        "ST1|7|2017-05-01|1.5|true|5000000000|2017-05-01 00:00:00",
        "ST2|8|2017-05-02|2|FALSE|1|",
        "ST3||2017-05-03|x|true|2|2017-05-01T00:00:00.000Z",
    ],
}


def line_table(spark):
    rows = [(f, i + 1, line) for f, ls in FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_text_lines_keep_inner_carriage_returns(spark):
    folder = tempfile.mkdtemp(prefix="run-text-", dir="/tmp")
    with open(os.path.join(folder, "t.txt"), "w", newline="") as fh:
        fh.write("a\r\n\nb\rc\n  tab\there \n")
    assert [r.value for r in read_text_lines(spark, "file://" + folder).collect()] == ["a", "", "b\rc", "  tab\there "]
