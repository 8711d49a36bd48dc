"""License notices, whole and with edits."""

from cargolens.llm.licenses import LONG_WORDS, find_licenses, license_templates


def test_notices_with_edits_and_odd_rows(spark, empty_table):
    long = ("Permission is hereby granted, free of charge, to any person obtaining one copy of this software and associated "
            "documentation files (the Software), to deal in the said Software without restriction")
    rows = [(1, "Énd of text.\nReleased under the MIT License.\nMore"), (2, f"* {long}."), (3, None), (4, ""), (5, "This is my driving license, version 3"),
            (6, "LICENSED under the Apache License, version 2.0. " * 2), (6, "Licensed under CC BY-NC 4.0 and more")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    got = sorted((r.doc_id, r.licenses) for r in find_licenses(table).collect())
    names = [(i, [x.name for x in found]) for i, found in got]
    assert sorted(names) == [(1, ["MIT"]), (2, ["MIT"]), (3, []), (4, []), (5, []), (6, ["Apache-2.0", "Apache-2.0"]), (6, ["CC-BY-NC-4.0"])]
    by_id = {i: found for i, found in got}
    assert rows[0][1][by_id[1][0].start:by_id[1][0].end] == "Released under the MIT License"
    assert 0.85 < by_id[2][0].coverage < 1
    assert find_licenses(empty_table).count() == 0


def test_similar_licenses_keep_apart(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free " \
          "Software Foundation; either version {} of the License, or (at your option) any later version."
    wanted = {
        "Licensed under CC BY 4.0": ["CC-BY-4.0"], "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "Released under the GPLv3+.": ["GPL-3.0-or-later"], gnu.format("General", "2"): ["GPL-2.0-or-later"], gnu.format("Lesser General", "2.1"): ["LGPL-2.1-or-later"],
        "SPDX-License-Identifier: ISC": ["ISC"], "Distributed under the Eclipse Public License 2.0": ["EPL-2.0"], "We read the GNU General Public License, version 3": [],
    }
    got = find_licenses(spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")).collect()
    assert {list(wanted)[r.doc_id]: [x.name for x in r.licenses] for r in got} == wanted


def test_full_texts(spark):
    texts = {t.name: t.text for t in license_templates() if len(t.text.split()) >= LONG_WORDS}
    rows = [(name, f"Some words before.\n\n{text}\nAnd some after.") for name, text in texts.items()]
    rows += [("twice", f"{texts['ISC']}\nbetween\n{texts['ISC']}"), ("longer", texts["GPL-2.0"].replace("NO WARRANTY", "added words " * 100 + "NO WARRANTY")),
             ("AGPL-3.0", texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("29 June", "19 November"))]
    got = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert [x.name for x in got.pop("twice")] == ["ISC", "ISC"] and [x.name for x in got.pop("longer")] == ["GPL-2.0"]
    assert got.pop("AGPL-3.0")[0].name == "AGPL-3.0"
    assert {name: [x.name for x in found] for name, found in got.items()} == {name: [name] for name in texts}
    assert all(found[0].coverage > 0.98 and found[0].end - found[0].start > 0.95 * len(texts[name].strip()) for name, found in got.items())
