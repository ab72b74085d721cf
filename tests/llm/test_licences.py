"""Licence notices and inheritance over a small made-up tree of files."""

from __future__ import annotations

from pesaflow.llm import licences


def test_scan(spark):
    prose = "the of this is a file to work by and under\nMitre said the public is out.\n"
    files = {
        "LICENSE": "Released under the MIT License.",
        "a/one.txt": prose,
        "a/b/LICENSE-2.txt": prose + "This work is licensed under the GNU General Public License, version 3.",
        "a/b/c/deep/two.txt": None,
        "a/b/own.txt": "Licensed under the Apache License, Version 2.0.\n" + prose,
        "a/bc/three.txt": "",
        "a/b/nc.txt": "x\n" * 5000 + "Licensed under CC BY-NC 4.0.",
        "a/b/by.txt": "licensed UNDER cc by 4.0",
    }
    rows = [(path, text, 1) for path, text in files.items()] + [("a/one.txt", prose, 2), (None, "Released under the MIT License.", 3)]
    got = licences.scan(spark.createDataFrame(rows, "path string, text string, licence int")).collect()
    want = {"LICENSE": ("MIT", "notice"), "a/one.txt": ("MIT", "inherited"), "a/b/LICENSE-2.txt": ("GPL-3.0", "notice"),
            "a/b/c/deep/two.txt": ("GPL-3.0", "inherited"), "a/b/own.txt": ("Apache-2.0", "notice"), "a/bc/three.txt": ("MIT", "inherited"),
            "a/b/nc.txt": ("CC-BY-NC-4.0", "notice"), "a/b/by.txt": ("CC-BY-4.0", "notice"), None: (None, "none")}
    assert {r.path: (r.licence, r.origin) for r in got} == want and len(got) == len(want)


MIT = """Copyright (c) 2018 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
GPL = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""


def test_usual_notices_headers_and_texts(spark):
    code = "\nint main() { return 0; }\n" * 50
    cases = [
        ("MIT License", "MIT"), ("Apache License", "Apache-2.0"), ("Mozilla Public License Version 2.0", "MPL-2.0"),
        ("This project is licensed under the MIT License - see the LICENSE file for details", "MIT"),
        ("// SPDX-License-Identifier: BSD-3-Clause" + code, "BSD-3-Clause"), ("SPDX-License-Identifier: ISC", None),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", "GPL-3.0"), ("GNU GENERAL PUBLIC LICENSE", "GPL-1.0-or-later"),
        ("/*\n" + MIT + "\n*/" + code, "MIT"), ("# " + MIT.replace("\n", "\n# ") + code, "MIT"),
        ("// " + GPL.replace("\n", "\n// ") + code, "GPL-2.0"),
        ("A professor at MIT got a fishing license", None), ("Fahren Sie mit der Bahn", None),
    ]
    rows = [(f"{n}/file", text) for n, (text, _) in enumerate(cases)] + [("x/LICENSE", MIT), ("x/y/code", code)]
    got = {r.path: r.licence for r in licences.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {f"{n}/file": licence for n, (_, licence) in enumerate(cases)} | {"x/LICENSE": "MIT", "x/y/code": "MIT"}


def test_scores_do_not_depend_on_other_files(spark):
    rows = [("a", "Mozilla Public License Version 2.0"), ("b", "Released under the MIT License by Acme"), ("c", "see the Apache License, Version 2.0")]
    more = [(f"x{n}", f"a public domain licence for you to see, number {n}\n" * 20) for n in range(200)]
    few, many = [{r.path: (r.licence, r.score) for r in licences.notices(spark.createDataFrame(part, "path string, text string")).collect()}
                 for part in (rows, rows + more)]
    assert {path: licence for path, (licence, _) in few.items()} == {"a": "MPL-2.0", "b": "MIT", "c": "Apache-2.0"}
    assert {path: many[path] for path in few} == few


def test_no_files_and_no_notices(spark):
    empty = spark.createDataFrame([], "path string, text string")
    assert licences.scan(empty).count() == 0
    plain = spark.createDataFrame([("a/x", "nothing here")], "path string, text string")
    assert [tuple(r) for r in licences.scan(plain).collect()] == [("a/x", None, None, "none")]
