import os
import tempfile

from sparkworks.sources import files


def test_json_lines_with_partial_schema(spark):
    # Made-up API responses landed as JSON lines; the schema declares only some fields.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write('{"results":[{"name":{"first":"Ann","last":"Bé"},"extra":1}],"info":{"seed":"x"}}\n')
        fh.write('{"results":[]}\n')
    df = files.scan_json(spark, folder, "results array<struct<name: struct<first: string, last: string>>>")
    rows = [r.results for r in df.collect()]
    assert rows[0][0].name.first == "Ann" and rows[0][0].name.last == "Bé"
    assert rows[1] == []


def test_header_csv_keeps_text_exactly(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/people"
    # Made-up names with outer spaces, commas and quotes.
    df = spark.createDataFrame([(1, "  Ann ", 30), (2, 'Bo, "B"', None), (3, None, 5)],
                               "userID long, name string, age int")
    files.sink_csv(df, out, header=True)
    back = {r.userID: (r.name, r.age) for r in files.scan_csv_header(spark, out).collect()}
    assert back == {"1": ("  Ann ", "30"), "2": ('Bo, "B"', None), "3": (None, "5")}


def test_csv_gives_back_any_text(spark, tmp_path):
    # Made-up values that CSV readers tend to change.
    texts = [None, "", " ", "a,b", 'q"q', '"', '""', "a\nb", "a\rb", "a\r\nb", "\n", "\\", '\\"', "null", "\\N", "é|ü", "\t", 'a\\"b,c\n']
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "i int, a string, b string")
    for sep in (",", "|", "\t"):
        out = str(tmp_path / f"csv{ord(sep)}")
        files.sink_csv(df, out, sep=sep)
        got = files.scan_csv_schema(spark, out, "i int, a string, b string", sep=sep).orderBy("i").collect()
        assert [(r.a, r.b) for r in got] == [(t, t) for t in texts]
    files.sink_csv(df, str(tmp_path / "header"), header=True)
    assert {(r.i, r.a) for r in files.scan_csv_header(spark, str(tmp_path / "header")).collect()} == {
        (str(i), t) for i, t in enumerate(texts)}


def test_delimited_lines_by_position(spark):
    # Made-up comma-separated lines, one with a bad number and one too short.
    lines = spark.createDataFrame([("7,Ann,n/a,3",), ('8,"Bo, B",40,',), ("9",)], "value string")
    got = [tuple(r) for r in files.parse_delimited_lines(
        lines, [("id", "bigint"), ("name", "string"), ("age", "int"), ("friends", "int")]).collect()]
    assert got == [(7, "Ann", None, 3), (8, "Bo, B", 40, None), (9, None, None, None)]
