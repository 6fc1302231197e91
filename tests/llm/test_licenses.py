"""Statements find their license, and files inherit from the nearest license file."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tessella.llm import license_texts
from tessella.llm.licenses import CUE, LICENSE_FILE, SIMILARITY, file_licenses, templates

FILES = [
    ("LICENSE", "MIT stuff\nReleased under the MIT License."),
    ("a.py", "# licensed under the apache license version 2.0\ncode"),
    ("b.py", "code"),
    ("lib/LICENSE.txt", "This work is licensed under the GNU General Public License, version 3."),
    ("lib/x/y/z.py", "nothing"),
    ("lib/x/y/null.py", None),
    ("lib/own.py", "Licensed under CC BY-NC 4.0."),
    ("libs/odd.py", "my dog has a license for nothing in particular, which the neighbours doubt"),
    ("a.py", "# licensed under the apache license version 2.0\ncode"),
    (None, "Released under the MIT License."),
]
WANTED = {
    "LICENSE": ("MIT", "LICENSE"), "a.py": ("Apache-2.0", "a.py"), "b.py": ("MIT", "LICENSE"), "lib/LICENSE.txt": ("GPL-3.0", "lib/LICENSE.txt"),
    "lib/x/y/z.py": ("GPL-3.0", "lib/LICENSE.txt"), "lib/x/y/null.py": ("GPL-3.0", "lib/LICENSE.txt"), "lib/own.py": ("CC-BY-NC-4.0", "lib/own.py"),
    "libs/odd.py": ("MIT", "LICENSE"),
}


def test_licenses(spark):
    rows = spark.createDataFrame([(*f, "x") for f in FILES], "path string, text string, license string")
    got = file_licenses(rows, templates(spark)).collect()
    assert len(got) == len(WANTED)
    assert {r.path: (r.license, r.from_path) for r in got} == WANTED


def test_no_license_file(spark):
    rows = spark.createDataFrame([("d/a", "x"), ("b", "")], "path string, text string")
    assert {tuple(r) for r in file_licenses(rows, templates(spark)).collect()} == {("d/a", None, None, None), ("b", None, None, None)}
    assert file_licenses(rows.limit(0), templates(spark)).count() == 0


# Openings of usual license files and headers, wrapped as such files are.
OPENINGS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software""",
    "BSD-3-Clause": """BSD 3-Clause License

Copyright (c) 2020, Some Body
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
    "ISC": """Copyright (c) 2020, Some Body

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "GPL-2.0": """                    GNU GENERAL PUBLIC LICENSE
                       Version 2, June 1991

 Copyright (C) 1989, 1991 Free Software Foundation, Inc.,
 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.""",
    "GPL-3.0": """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.""",
}
GPL_3_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.

import os
"""


def test_usual_license_files_and_headers(spark):
    whole = {name: text for name, text in license_texts.TEMPLATES if name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Unlicense") and len(text) > 200}
    files = [(f"opening/{name}/LICENSE", text) for name, text in OPENINGS.items()] + [(f"whole/{name}/COPYING", text.replace("(c)", "(c) 1999 Some Body")) for name, text in whole.items()]
    rows = spark.createDataFrame([*files, ("src/a.py", GPL_3_HEADER), ("src/b.py", GPL_3_HEADER.replace("version 3", "version 2"))], "path string, text string")
    got = {r.path: r.license for r in file_licenses(rows, templates(spark)).collect()}
    assert got == {path: path.split("/")[1] for path, _ in files} | {"src/a.py": "GPL-3.0", "src/b.py": "GPL-2.0"}


def test_templates_from_a_folder(spark, tmp_path):
    # A made-up license.
    text = "\n\n".join(f"{n}. Whoever bakes bread number {n} shall share a slice of it with neighbour {n * 7}." for n in range(200))
    (tmp_path / "Bread-1.0.txt").write_text(text)
    rows = spark.createDataFrame([("LICENSE", text.replace("slice", "crumb")), ("x/a", "bread")], "path string, text string")
    got = {r.path: r.license for r in file_licenses(rows, templates(spark, str(tmp_path))).collect()}
    assert got == {"LICENSE": "Bread-1.0", "x/a": "Bread-1.0"}


def _terms(text):
    words = re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower())
    return Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])])


def test_similarities_equal_brute_force(spark):
    texts = {path: text for path, text in FILES if path and text} | {f"{name}/LICENSE": text for name, text in OPENINGS.items()} | {"h.py": GPL_3_HEADER}
    units = {}
    for path, text in texts.items():
        parts = [p for p in re.split(r"\n[ \t\r]*\n", text) + text.split("\n") if re.search(CUE, p)]
        units[path] = {p.strip(" ") for p in parts + ([text] if re.match(LICENSE_FILE, path.split("/")[-1]) else [])}
    vectors = {u: _terms(u) for u in set().union(*units.values())}
    known = [(name, _terms(text)) for name, text in license_texts.TEMPLATES]
    df = Counter(t for _, v in known for t in v)
    n = len(known)

    def weigh(v):
        w = {t: c * (math.log((n + 1) / (df[t] + 1)) + 1) for t, c in v.items()}
        size = math.sqrt(sum(x * x for x in w.values()))
        return {t: x / size for t, x in w.items()}

    weighed = [(name, weigh(v)) for name, v in known]
    rows = spark.createDataFrame(list(texts.items()), "path string, text string")
    got = {r.path: r for r in file_licenses(rows, templates(spark)).collect()}
    for path, said in units.items():
        best = max((sum(x * v.get(t, 0) for t, x in weigh(vectors[u]).items()) for u in said for _, v in weighed), default=0)
        assert (got[path].from_path == path) == (best >= SIMILARITY)
        if best >= SIMILARITY:
            assert got[path].similarity == pytest.approx(best, abs=1e-6)
