"""Own licences are recognised, and the nearest directory's one is inherited."""

from __future__ import annotations

from netgauge.llm.licences import NOTICES, STANDARD_TEXTS, file_licences

FILLER = "some made up words of a source file that say nothing about terms\n" * 5


def test_own_and_inherited_licences(spark):
    rows = [
        ("LICENSE", NOTICES["MIT"]), ("a/b.py", FILLER), ("a/c/d.py", FILLER), ("a/c/COPYING", NOTICES["GPL-3.0"]),
        ("a/c/e/f.py", FILLER), ("a/c/own.py", FILLER + NOTICES["Apache-2.0"] + "\n" + FILLER), ("a/c/notes.txt", None),
        ("a/c/x/LICENSE.txt", "nothing to see"), ("a/c/x/y.py", ""), (None, FILLER), ("a/b.py", FILLER), ("/abs/z.py", FILLER),
    ]
    df = spark.createDataFrame([(p, t, "x", "y") for p, t in rows], "path string, text string, licence string, directory string")
    got = sorted(((r.path, r.licence, r.inherited_from) for r in file_licences(df).collect()), key=str)
    gpl, mit = ("GPL-3.0", "a/c/COPYING"), ("MIT", "LICENSE")
    assert got == sorted([
        ("LICENSE", "MIT", None), ("a/b.py", *mit), ("a/b.py", *mit), ("a/c/d.py", *gpl), ("a/c/COPYING", "GPL-3.0", None),
        ("a/c/e/f.py", *gpl), ("a/c/own.py", "Apache-2.0", None), ("a/c/notes.txt", *gpl), ("a/c/x/LICENSE.txt", *gpl),
        ("a/c/x/y.py", *gpl), (None, None, None), ("/abs/z.py", None, None)], key=str)


def test_every_notice_is_nearest_to_itself(spark):
    df = spark.createDataFrame([(name, FILLER + text) for name, text in NOTICES.items()], "path string, text string")
    assert all(r.path == r.licence for r in file_licences(df).collect())


def test_standard_headers_and_whole_licence_files(spark):
    apache = """# Copyright 2020 The Authors
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
    mit = STANDARD_TEXTS["MIT"][-1]
    rows = [
        ("a.py", apache + FILLER), ("m/LICENSE", "MIT License\n\nCopyright (c) 2020 Some Author\n" + mit), ("m/x/y.py", FILLER),
        ("n/LICENSE", "Copyright (c) 2020 Some Author\n" + mit.replace("\n", " ")),
        ("g/COPYING", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n" + FILLER), ("other.py", "a license for the software\n" + FILLER),
        ("g3/COPYING", "Preamble\n\n  The GNU General Public License is a free, copyleft license for\nsoftware and other kinds of works.\n"),
    ]
    got = {r.path: r.licence for r in file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a.py": "Apache-2.0", "m/LICENSE": "MIT", "m/x/y.py": "MIT", "n/LICENSE": "MIT", "g/COPYING": "GPL-2.0",
                   "g3/COPYING": "GPL-3.0", "other.py": None}


def test_empty_table(spark):
    assert file_licences(spark.createDataFrame([], "path string, text string")).collect() == []
