"""Licences of files, from their headers or from the directories above them.

Stretches of a file's words, across line breaks, are compared with licence statements by
the cosine of their TF-IDF vectors.  A stretch is as long as the statement and has one of
the statement's telling words in its place: without such a word the cosine cannot reach
the threshold.  Version numbers have to agree.  A file with a statement covers its directory if it is named like a licence
file, is as a whole similar to the text of a licence, or has nothing but statements.  A file
without a statement of its own inherits from the nearest covered directory above it.
Everything is DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.ordered import materialize

#: GNU licences: identifier, name, version and date.
_GNU = [("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"),
        ("LGPL-2.0", "Library General", "2", "June 1991"), ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
        ("LGPL-3.0", "Lesser General", "3", "29 June 2007"), ("AGPL-3.0", "Affero General", "3", "19 November 2007")]
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu_statements(name: str, kind: str, version: str, date: str) -> list[str]:
    full, short = f"GNU {kind} Public License", name.split("-")[0]
    published = "as published by the Free Software Foundation"
    return [f"This work is licensed under the {full}, version {version}.", f"{full} Version {version}, {date}",
            f"under the terms of the {full} {published}, either version {version} of the License, or (at your option) any later version",
            f"under the terms of the {full} {published}, version {version}", f"under the terms of the {full} version {version} {published}",
            f"Licensed under the {short}v{version}.", f"Licensed under the {short} v{version}.", f"Licensed under the {short}, version {version}."]


def _creative_commons_statements(kind: str, version: str) -> list[str]:
    long, law = _CREATIVE_COMMONS[kind], "International" if version == "4.0" else "Unported"
    return [f"Licensed under CC {kind} {version}.", f"Licensed under a Creative Commons {long} {version} {law} License.", f"{long} {version} {law}",
            f"Creative Commons {long} {version} {law} Public License"]


#: Licence statements as they stand in file headers and licence files, by SPDX identifier.
#: Sentences that several licences share are left out where they do not tell them apart.
STATEMENTS = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004",
                   "you may not use this file except in compliance with the License"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "ISC": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", *(
        f"in the documentation and/or other materials provided with the distribution. This software is provided by the {who} as is"
        for who in ("copyright holders and contributors", "copyright holder", "author", "author and contributors"))],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"],
    "CC0-1.0": ["This work is dedicated to the public domain under CC0 1.0 Universal.", "Creative Commons Legal Code CC0 1.0 Universal"],
    **{name: _gnu_statements(name, *rest) for name, *rest in _GNU},
    **{f"CC-{kind}-{version}": _creative_commons_statements(kind, version) for kind in _CREATIVE_COMMONS for version in ("3.0", "4.0")},
}
for _name, _texts in STATEMENTS.items():
    _texts.append(f"SPDX-License-Identifier: {_name}")
MIN_COSINE = 0.8
_WORDS = "[^a-z0-9]+"
#: Names of files that hold the licence of their directory.
_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]es?|copying)([-_][^/.]*)?(\.(txt|md|rst|html?|lib|lesser|mit|bsd|apache|[al]?gpl[^/]*))?$"


def _split(text: str) -> list[str]:
    return [w for w in re.split(_WORDS, text.lower()) if w]


def license_texts() -> dict[str, list[str]]:
    """Whole texts of licences, by SPDX identifier."""
    return {f.name.removesuffix(".txt"): [f.read_text(encoding="utf-8")]
            for f in sorted((resources.files("clickpulse.llm") / "license_texts").iterdir(), key=lambda f: f.name)}


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), _WORDS), "")


def _weights(statements: dict[str, list[str]], rarity: dict[str, float]) -> list[tuple[int, str, str, float]]:
    """``statement, license, word, weight`` with unit length for each statement."""
    out = []
    for k, (name, text) in enumerate((n, t) for n, texts in statements.items() for t in texts):
        raw = {w: n * rarity[w] for w, n in Counter(_split(text)).items()}
        length = math.sqrt(sum(x * x for x in raw.values()))
        out += [(k, name, w, x / length) for w, x in raw.items()]
    return out


def _naming_words(license: str, statement: list[str]) -> list[str]:
    """Words that a stretch cannot do without: numbers, as of versions, and parts of the licence's identifier."""
    return sorted({w for w in statement if re.search("[0-9]", w) or w in _split(license)})


def _needed_words(weights: list[tuple[int, str, str, float]], min_cosine: float, rarity: dict[str, float]) -> set[tuple[int, str]]:
    """Words of which a stretch must have one to reach the threshold, for each statement: few and rare ones."""
    needed = set()
    for k in {row[0] for row in weights}:
        rest = 1.0
        for _, _, word, weight in sorted((r for r in weights if r[0] == k), key=lambda r: (-r[3] ** 2 * math.exp(rarity[r[2]]), r[2])):
            if rest < min_cosine ** 2 - 1e-9:
                break
            needed.add((k, word))
            rest -= weight ** 2
    return needed


def _stretches(files: DataFrame, statements: dict[str, list[str]], needed: set[tuple[int, str]]) -> DataFrame:
    """``path, version, n_words, statement, license, start, words``: what may be similar enough to a statement."""
    split = [(k, name, _split(t)) for k, (name, t) in enumerate((n, t) for n, texts in statements.items() for t in texts)]
    reach = max(len(words) for _, _, words in split)
    places = [(w, at, k, name, len(words), _naming_words(name, words)) for k, name, words in split for at, w in enumerate(words) if (k, w) in needed]
    telling = files.sparkSession.createDataFrame(places, "telling string, place int, statement int, license string, length int, naming array<string>")
    asked = sorted({w for _, w in needed})
    first = lambda at: F.greatest(F.lit(1), at - (reach - 1))
    around = F.transform("places", lambda at: F.struct(
        at.alias("at"), F.element_at("words", at).alias("telling"), F.slice("words", first(at), 2 * reach).alias("near")))
    # Rows that repeat a path may differ in text; their words must not mix.
    return (files.select("path", F.xxhash64("text").alias("version"), _words("text").alias("words"))
            .withColumn("places", F.filter(F.transform("words", lambda w, n: F.when(w.isin(asked), n + 1)), lambda at: at.isNotNull()))
            .where(F.size("places") > 0)
            .select("path", "version", F.size("words").alias("n_words"), F.inline(around))
            .join(F.broadcast(telling), "telling")
            .withColumn("start", F.greatest(F.lit(1), F.col("at") - F.col("place")))
            .withColumn("words", F.slice("near", F.col("start") - first(F.col("at")) + 1, F.col("length")))
            .where(F.size(F.array_except("naming", "words")) == 0)
            .select("path", "version", "n_words", "statement", "license", "start", "words"))


def _whole_texts(files: DataFrame, rarities: DataFrame, weights: list[tuple[int, str, str, float]], needed: set[tuple[int, str]], min_cosine: float) -> DataFrame:
    """``path`` of the files that are as a whole similar to one of the texts with these weights."""
    numbers = sorted({k for k, *_ in weights})
    by_word: dict[str, list[float]] = {}
    for k, _, word, weight in weights:
        by_word.setdefault(word, [0.0] * len(numbers))[k] = weight
    table = F.broadcast(files.sparkSession.createDataFrame(list(by_word.items()), "word string, weights array<double>"))
    weight = lambda k: F.coalesce(F.col("weights")[k], F.lit(0.0))
    file = ["path", "version"]
    asked = sorted({w for _, w in needed})
    words = (files.select("path", F.xxhash64("text").alias("version"), _words("text").alias("words"))
             .where(F.exists("words", lambda w: w.isin(asked))))
    # No cosine is above the length of the text's vector over the words that the file has.
    possible = (words.select(*file, F.explode(F.array_distinct("words")).alias("word")).join(table, "word").groupBy(*file)
                .agg(F.greatest(*(F.sum(weight(k) ** 2) for k in numbers)).alias("most")).where(F.col("most") >= min_cosine ** 2 - 1e-9))
    counted = words.join(possible, file, "left_semi").select(*file, F.explode("words").alias("word")).groupBy(*file, "word").agg(F.count("*").alias("n"))
    value = F.col("n") * F.col("rarity")
    return (counted.join(rarities, "word").join(table, "word", "left").groupBy(*file)
            .agg((F.greatest(*(F.sum(value * weight(k)) for k in numbers)) / F.sqrt(F.sum(value ** 2))).alias("score"))
            .where(F.col("score") >= min_cosine).select("path").distinct())


def file_licenses(files: DataFrame, statements: dict[str, list[str]] = STATEMENTS, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``path, license, score, found_in`` for each distinct path of ``files`` (``path``, ``text``).

    ``found_in`` is the file itself, or the licence file it inherits from; all three are
    null when there is none.  Of several statements the most similar one counts, then the
    first by name.  Null and empty texts have no statement but inherit.  Rows that repeat a
    path are one file.  Rows with a null path are left out.
    """
    spark = files.sparkSession
    files = files.select("path", "text").where("path is not null")
    n_files = files.count()
    holding = files.select(F.explode(F.array_distinct(_words("text"))).alias("word")).groupBy("word").count()
    rarities = materialize(holding.select("word", (F.log((1 + n_files) / (1 + F.col("count"))) + 1).alias("rarity")))
    whole_texts = license_texts()
    words = {w for known in (statements, whole_texts) for texts in known.values() for t in texts for w in _split(t)}
    rarity = dict.fromkeys(words, math.log(1 + n_files) + 1) | {
        r["word"]: r["rarity"] for r in rarities.where(F.col("word").isin(sorted(words))).collect()}  # a row for each word at most
    weights = _weights(statements, rarity)

    stretch = ["path", "version", "n_words", "statement", "license", "start"]
    table = spark.createDataFrame([(k, w, x) for k, _, w, x in weights], "statement int, word string, weight double")
    # A stretch found by several telling words is counted as often, which leaves its cosine as it is.
    counted = (_stretches(files, statements, _needed_words(weights, min_cosine, rarity))
               .select(*stretch, F.size("words").alias("length"), F.explode("words").alias("word"))
               .groupBy(*stretch, "length", "word").agg(F.count("*").alias("n")))
    value = F.col("n") * F.col("rarity")
    matched = (counted.join(rarities, "word").join(F.broadcast(table), ["statement", "word"], "left")
               .groupBy(*stretch, "length").agg((F.sum(value * F.coalesce("weight", F.lit(0.0))) / F.sqrt(F.sum(value ** 2))).alias("score"))
               .withColumn("score", F.least(F.lit(1.0), F.round("score", 9))).where(F.col("score") >= min_cosine))
    best = F.min_by("license", F.struct(-F.col("score"), F.col("license")))
    stated = F.size(F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("start") + F.col("length") - 1)))))
    own = (matched.groupBy("path", "version", "n_words").agg(best.alias("license"), F.max("score").alias("score"), stated.alias("stated"))
           .groupBy("path").agg(best.alias("license"), F.max("score").alias("score"), F.bool_or(F.col("stated") >= F.col("n_words")).alias("only")))
    own = materialize(own)
    weights = _weights(whole_texts, rarity)
    texts = _whole_texts(files, rarities, weights, _needed_words(weights, min_cosine, rarity), min_cosine)
    covering = own.join(texts.withColumn("whole", F.lit(True)), "path", "left").where(F.col("only") | F.col("whole").isNotNull() | F.col("path").rlike(_LICENSE_FILE))

    folder = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    covered = covering.groupBy(folder(F.col("path")).alias("folder")).agg(
        F.min_by(F.struct("license", "score", F.col("path").alias("found_in")), F.struct(-F.col("score"), F.col("license"), F.col("path"))).alias("by"))
    paths = files.select("path").distinct().join(own.drop("only"), "path", "left")
    parts = F.split(folder(F.col("path")), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("folder")))
    inherited = (paths.where("license is null").select("path", F.explode(above).alias("a")).select("path", "a.*")
                 .join(covered, "folder").groupBy("path").agg(F.max_by("by", "depth").alias("by")))
    return paths.join(inherited, "path", "left").select(
        "path", F.coalesce("license", "by.license").alias("license"), F.coalesce("score", "by.score").alias("score"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("by.found_in")).alias("found_in"))
