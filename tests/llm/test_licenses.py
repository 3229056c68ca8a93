from pyspark.sql import functions as F

from wattgrid.llm.licenses import scan_licenses

SCHEMA = "path string, text string"


def test_notices_and_inheritance(spark):
    rows = [
        ("LICENSE", "Released under the MIT License."),
        ("lib/COPYING.txt", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                            "option) any later version."),
        ("lib/deep/down/a.c", "int main() {}"), ("libx/b.c", "int x;"), ("c.c", "no notice here"),
        ("lib/d.c", "// no full stop above\n// Licensed under CC BY-NC 4.0.\nint y;"),
        ("lib/e.c", "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in "
                    "compliance with the License.\nx = 1"),
        ("lib/f.txt", "the driver needs permission to enter, so ask for a licence at the gate"),
    ]
    found = {r["path"]: (r["license"], r["license_dir"]) for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        "LICENSE": ("MIT", None), "lib/COPYING.txt": ("GPL-3.0-or-later", None), "lib/deep/down/a.c": ("GPL-3.0-or-later", "lib"),
        "libx/b.c": ("MIT", ""), "c.c": ("MIT", ""), "lib/d.c": ("CC-BY-NC-4.0", None), "lib/e.c": ("Apache-2.0", None),
        "lib/f.txt": ("GPL-3.0-or-later", "lib")}


def test_close_licences_are_told_apart(spark):
    gnu = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n"
           "# the Free Software Foundation, either version {} of the\n# License, or (at your option) any later version.\n")
    old = gnu.replace("Foundation, either", "Foundation; either")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n")
    third = ("\n3. Neither the name of the copyright holder nor the names of its\ncontributors may be used to endorse or promote products "
             "derived from\nthis software without specific prior written permission.\n")
    rows = {
        "AGPL-3.0-or-later": gnu.format("Affero General Public License", 3), "GPL-2.0-or-later": old.format("General Public License", 2),
        "GPL-3.0-or-later": gnu.format("General Public License", 3), "LGPL-2.1-or-later": old.format("Lesser General Public License", 2.1),
        "BSD-2-Clause": bsd, "BSD-3-Clause": bsd + third}
    files = spark.createDataFrame([(f"{name}/COPYING", text) for name, text in rows.items()], SCHEMA)
    assert {r["path"]: r["license"] for r in scan_licenses(files).collect()} == {f"{name}/COPYING": name for name in rows}


def test_long_forms_titles_and_denials(spark):
    commons = "This work is licensed under a Creative Commons Attribution{} {} International License."
    rows = {
        "CC-BY-4.0": commons.format("", "4.0"), "CC-BY-SA-4.0": commons.format("-ShareAlike", "4.0"),
        "CC-BY-ND-4.0": commons.format("-NoDerivatives", "4.0"), "CC-BY-NC-4.0": commons.format("-NonCommercial", "4.0"),
        "CC-BY-NC-SA-4.0": commons.format("-NonCommercial-ShareAlike", "4.0"),
        "CC-BY-NC-ND-3.0": commons.format("-NonCommercial-NoDerivatives", "3.0"),
        "EPL-2.0": "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 "
                   "which is available at the address below.",
        "BSL-1.0": "// Distributed under the Boost Software License, Version 1.0.", "MPL-2.0": "Mozilla Public License Version 2.0\n\nText",
        "GPL-2.0-only": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C) 1989",
        "LGPL-2.1-only": "  GNU LESSER GENERAL PUBLIC LICENSE\n       Version 2.1, February 1999\n\n Copyright (C) 1991",
        "AGPL-3.0-only": "  GNU AFFERO GENERAL PUBLIC LICENSE\n       Version 3, 19 November 2007\n\n Copyright (C) 2007",
        None: "Not released under the MIT License."}
    found = scan_licenses(spark.createDataFrame([(f"{name}/a.txt", text) for name, text in rows.items()], SCHEMA))
    assert {r["path"]: r["license"] for r in found.collect()} == {f"{name}/a.txt": name for name in rows}


def test_odd_rows_and_an_empty_table(spark):
    rows = [(None, None), (None, "MIT License"), ("", ""), ("a//b", None), ("x" * 100_000, "y" * 1_000_000), ("same", "t"), ("same", "t")]
    files = spark.createDataFrame(rows, SCHEMA).withColumns({"dir": F.lit("own"), "file": F.lit(1), "license": F.lit("old")})
    found = scan_licenses(files).collect()
    assert len(found) == len(rows) and {r["dir"] for r in found} == {"own"}
    assert [r["license"] for r in found if r["text"] == "MIT License"] == ["MIT"]
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
