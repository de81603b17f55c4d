from sparkworks.llm import licences


def test_notices_files_and_nearest_directory(spark):
    filler = "\n".join(f"line {i} of plain text about nothing in particular under the sun" for i in range(300))
    mit, gpl = licences.NOTICES["MIT"], licences.NOTICES["GPL-3.0"]
    rows = [("a/LICENSE", mit), ("a/b/COPYING", gpl.upper()), ("a/b/c/x.py", filler), ("a/y.py", filler), ("z.py", filler),
            ("q/own.py", f"{filler}\n# licensed under the Apache License, Version 2.0\n{filler}"), ("q/none.py", None),
            ("q/empty.py", ""), (None, mit), ("a/y.py", filler), ("a/b", "a file named like a directory"),
            ("r/long.txt", "Stones of the old wall lie under this sun " * 3000)]
    files = spark.createDataFrame([(*r, "k") for r in rows], "path string, text string, licence string")
    got = {r.path: (r.licence, r.source, r.licence_path) for r in licences.scan(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "file", "a/LICENSE"), "a/b/COPYING": ("GPL-3.0", "file", "a/b/COPYING"),
        "a/b/c/x.py": ("GPL-3.0", "inherited", "a/b/COPYING"), "a/y.py": ("MIT", "inherited", "a/LICENSE"),
        "q/own.py": ("Apache-2.0", "notice", "q/own.py"), "a/b": ("MIT", "inherited", "a/LICENSE")}
    assert licences.scan(files.limit(0)).count() == 0


def test_plan_has_no_python(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").selectExpr("concat(source, '/', doc_id) path", "text")
    found = licences.scan(docs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    stated = {r.path: r.text for r in docs.join(found.where("source <> 'inherited'"), "path").collect()}
    noted = docs.where("text rlike 'icensed under|under the MIT'").select("path").distinct().collect()
    assert set(stated) == {r.path for r in noted if r.path}


def test_licence_texts_headers_and_notices_in_other_text(spark):
    texts = licences.licence_texts()
    filler = " ".join(f"plain{i % 97} words about stone {i}" for i in range(300))
    mit = texts["MIT"].replace("<year> <copyright holders>", "2020 Some Person")  # a made-up holder
    commented = "\n".join(f" * {line}" for line in licences.HEADERS["GPL-3.0"].split("\n"))
    rows = [(f"{name}/LICENSE", text) for name, text in texts.items()] + [
        ("held/LICENSE", mit), ("held/x.py", filler), ("untitled/LICENSE", mit.split("\n", 2)[2]),
        ("code/header.c", f"/*\n{commented}\n */\n{filler}"), ("code/bundled.js", f"{filler}\n{texts['BSD-3-Clause']}\n{filler}"),
        ("gpl/gpl.txt", f"{filler}\n{texts['GPL-3.0']}\n{filler}"),
        ("code/long_line.txt", f"{filler} {licences.NOTICES['Apache-2.0']} {filler}"), ("code/none.txt", filler)]
    got = {r.path: (r.licence, r.source) for r in licences.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {**{f"{name}/LICENSE": (name, "file") for name in texts},
                   "held/LICENSE": ("MIT", "file"), "held/x.py": ("MIT", "inherited"), "untitled/LICENSE": ("MIT", "file"),
                   "code/header.c": ("GPL-3.0", "notice"), "code/bundled.js": ("BSD-3-Clause", "notice"),
                   "gpl/gpl.txt": ("GPL-3.0", "file"), "code/long_line.txt": ("Apache-2.0", "notice")}
