from __future__ import annotations

import hashlib
import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import queries
from clickpulse.llm.licenses import file_licenses, license_texts
from clickpulse.llm.mixing import leaf_budgets, mix
from clickpulse.llm.sharding import read_map, rebalance, shard_records
from clickpulse.llm.web_archives import parse_record, read_archives, read_members, warc_record, write_archives
from tests.conftest import data_dir


def test_archives_keep_every_record_and_are_the_same_each_time(spark, scratch):
    draw = random.Random(1)
    large = ["<p>%s</p>" % (str(draw.random()) * 90) for _ in range(5)]
    rows = [(k, f"http://example.com/{k}\r\nx", draw.choice([*large, "small", "", None, "é" * 40_000]), "extra") for k in range(300)]
    rows += [(None, None, "without a key", None)]
    df = spark.createDataFrame(rows, "key bigint, uri string, payload string, refers_to string")
    names = []
    for run, order in enumerate((df.repartition(3), df.repartition(7, "payload"))):
        manifest = write_archives(order, f"{scratch}/{run}", range_bytes=200_000, file_bytes=5_000).collect()
        names.append(sorted(map(tuple, manifest)))
    assert names[0] == names[1] and len(names[0]) > 5
    found = {r.key: r for r in read_archives(spark, f"{scratch}/0").collect()}
    assert set(found) == {r[0] for r in rows if r[0] is not None}
    last = {}
    for key, _, payload, _ in rows[:-1]:
        last[payload or ""] = key
    for key, _, payload, _ in rows[:-1]:
        data, r = (payload or "").encode(), found[key]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        refers_to = last[payload or ""] if len(data) >= 1000 and last[payload or ""] != key else None
        assert (r.record_type, r.refers_to) == (("revisit", refers_to) if refers_to is not None else ("response", None))
        assert r.payload == (None if refers_to is not None else data)
    with pytest.raises(Exception, match="exists"):
        write_archives(df, f"{scratch}/0", range_bytes=200_000, file_bytes=5_000)


def test_empty_archive_and_damaged_record(spark, scratch):
    write_archives(spark.createDataFrame([], "key bigint, uri string, payload string"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0
    record = warc_record(1, None, b"payload", None)
    assert parse_record(record)["payload"] == b"payload"
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"payload\r\n", b"pAyload\r\n"))
    assert list(read_members(io.BytesIO(b""))) == []


def test_shards_have_nearly_equal_bytes_and_gapless_places(spark):
    rows = queries.balanced_shards(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len({(r.shard, r.slot) for r in rows})
    sizes, places = np.zeros(24), {}
    for r in rows:
        sizes[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.slot)
    assert sizes.max() < 1.05 * sizes.min()
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_rebalancing_edits_the_stored_map(spark, scratch):
    schema = "id bigint, size bigint, shard string"
    df = spark.createDataFrame([(k, 1 + k % 7, "x") for k in range(3000)] + [(None, None, None), (5, 1, "x")], schema)
    shards = lambda n: {r.id: r.shard for r in shard_records(df, ["id"], "size", n, f"{scratch}/map", 256).collect()}
    before, again, grown = shards(4), shards(4), shards(5)
    assert before == again and set(grown.values()) == set(range(5))
    assert np.mean([before[k] != grown[k] for k in before]) < 0.35
    assert {r.version for r in spark.read.parquet(f"{scratch}/map").collect()} >= {1, 2}
    assert read_map(spark, f"{scratch}/map").count() == 256
    assert shard_records(df.limit(0), ["id"], "size", 4, f"{scratch}/new").count() == 0
    assert (np.bincount(rebalance(np.zeros(8, int), np.ones(8), 4), minlength=4) == 2).all()


def test_licence_query_takes_rows_without_an_id(spark, scratch):
    rows = [(None, "SPDX-License-Identifier: MIT", "en", "web"), (1, None, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    assert {r.doc_id for r in queries.document_licenses(spark, scratch).collect()} == {None, 1}


def test_licences_of_headers_files_and_directories(spark):
    apache = "Licensed under the Apache License, Version 2.0."
    files = [("a/LICENSE", apache), ("a/b/one.py", "code\n# Released under the MIT License.\nmore"), ("a/b/two.py", "code"),
             ("a/b/c/three.py", None), ("other/four.py", "the license of a driver is under review"), ("top", ""), (None, apache),
             ("a/b/two.py", "code"), ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3.\n"),
             ("a/long", "word " * 100_000 + "\n" + apache)]
    df = spark.createDataFrame([(p, t, "x") for p, t in files], "path string, text string, license string")
    found = {r.path: (r.license, r.found_in) for r in file_licenses(df).collect()}
    assert found == {
        "a/LICENSE": ("Apache-2.0", "a/LICENSE"), "a/b/one.py": ("MIT", "a/b/one.py"), "a/b/two.py": ("Apache-2.0", "a/LICENSE"),
        "a/b/c/three.py": ("GPL-3.0", "a/b/c/COPYING"), "a/b/c/COPYING": ("GPL-3.0", "a/b/c/COPYING"),
        "other/four.py": (None, None), "top": (None, None), "a/long": ("Apache-2.0", "a/long")}
    assert file_licenses(df.limit(0)).count() == 0


def test_licence_statements_are_found_among_other_words_in_any_number_of_files(spark):
    stating = [("mit", "MIT", "This project is released under the MIT License."),
               ("apache", "Apache-2.0", "Licensed under the Apache License, Version 2.0. See LICENSE for details."),
               ("wrapped", "MPL-2.0", "x\n# This Source Code Form is subject to the terms\n# of the Mozilla Public License, v. 2.0.\ncode")]
    for n in (20, 20_000):
        others = spark.range(n).select(F.concat(F.lit("other/"), "id").alias("path"), F.lit("this project is for details see below").alias("text"))
        df = spark.createDataFrame([(f"{p}/file", t) for p, _, t in stating], "path string, text string").union(others)
        found = {r.path: r.license for r in file_licenses(df).where("license is not null").collect()}
        assert found == {f"{p}/file": name for p, name, _ in stating}


def test_licence_files_with_more_than_statements_cover_their_directory(spark):
    mit = license_texts()["MIT"][0].replace("<year> <copyright holders>", "2020 A. Person")
    files = [("whole/terms.txt", mit), ("named/COPYING.md", "Copyright A. Person\nReleased under the MIT License.\nAsk for other terms."),
             ("plain/notes.txt", "Released under the MIT License. " + "Some more words about the code. " * 9)]
    df = spark.createDataFrame(files + [(f"{p.split('/')[0]}/src/code.py", "code") for p, _ in files], "path string, text string")
    found = {r.path: r.found_in for r in file_licenses(df).where("path like '%code.py'").collect()}
    assert found == {"whole/src/code.py": "whole/terms.txt", "named/src/code.py": "named/COPYING.md", "plain/src/code.py": None}


def test_licences_are_told_apart_by_version_and_variant(spark):
    gnu = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} Public License as published by\n"
           "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\ncode")
    files = {"GPL-2.0": gnu.format("General", 2), "GPL-3.0": gnu.format("General", 3), "LGPL-2.1": gnu.format("Lesser General", 2.1),
             "AGPL-3.0": gnu.format("Affero General", 3), "MIT": "// SPDX-License-Identifier: MIT\ncode", "ISC": "# SPDX-License-Identifier: ISC",
             "CC-BY-SA-4.0": "The pictures are licensed under CC BY-SA 4.0, the rest is not.", None: "# SPDX-License-Identifier: Zlib",
             "BSD-2-Clause": "/* SPDX-License-Identifier: BSD-2-Clause */"}
    rows = [(f"{name}/header", name, text) for name, text in files.items()]
    rows += [(f"{name}/text", name, text) for name, (text,) in license_texts().items()]
    rows += [("old", None, "either version 2 of the License, or any later version"), ("apache", None, "Licensed under the Apache License, Version 1.1.")]
    others = spark.range(3000).select(F.concat(F.lit("other/"), "id").alias("path"), F.lit("words of the text by a person").alias("text"))
    df = spark.createDataFrame([(p, t) for p, _, t in rows], "path string, text string").union(others)
    found = {r.path: r.license for r in file_licenses(df).where("path not like 'other/%'").collect()}
    own = {p: name for p, name, _ in rows}
    own["None/header"] = None
    assert found == own


def test_shortages_go_to_siblings_first(spark):
    sized = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000), ("b", None, 1000)], "top string, leaf string, tokens bigint")
    found = {(r.top, r.leaf): r.budget for r in leaf_budgets(sized, ["top", "leaf"], {("b", "z"): 3.0}, 800, max_epochs=2).collect()}
    assert found == pytest.approx({("a", "x"): 20, ("a", "y"): 380, ("b", "z"): 300, ("b", None): 100})
    short = {r.leaf: r.budget for r in leaf_budgets(sized, ["top", "leaf"], {("a",): 9.0}, 2500, max_epochs=1).collect()}
    assert short == pytest.approx({"x": 10, "y": 1000, "z": 745, None: 745})


def test_leaves_read_whole_epochs_and_a_prefix(spark):
    rows = [(k, "big", 10) for k in range(2000)] + [(5000 + k, "small", 10) for k in range(20)] + [(9000, None, None), (9001, "big", 0)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, n bigint").withColumn("cut", F.lit(1)).withColumn("budget", F.lit("x"))
    taken = mix(df, ["source"], F.col("n"), {}, budget=1300, max_epochs=3)
    assert taken.columns == [*df.columns, "times"]
    got = {"big": {}, "small": {}}
    for r in taken.collect():
        got[r.source][r.doc_id] = r.times
    assert set(got["small"].values()) == {3} and len(got["small"]) == 20
    assert sum(10 * t for k, t in got["big"].items() if k < 9000) == 700
    again = {r.doc_id: r.times for r in mix(df.repartition(5), ["source"], F.col("n"), {}, budget=1300, max_epochs=3).collect()}
    assert again == got["big"] | got["small"]
    assert mix(df.limit(0), ["source"], F.col("n"), {}).count() == 0


def test_archive_keeps_every_payload_of_a_repeated_key(spark, scratch):
    large = {letter: letter * 2000 for letter in "abc"}
    rows = [(1, None, large["a"]), (1, None, large["b"]), (1, None, large["c"]), (1, None, large["a"]), (2, None, large["a"]), (3, None, large["c"])]
    write_archives(spark.createDataFrame(rows, "key bigint, uri string, payload string"), f"{scratch}/repeated")
    found = read_archives(spark, f"{scratch}/repeated").collect()
    assert len(found) == len(rows)
    assert {bytes(r.payload).decode() for r in found if r.payload is not None} == set(large.values())
    assert sorted((r.key, r.refers_to) for r in found if r.record_type == "revisit") == [(1, 2), (1, 2), (1, 3)]
