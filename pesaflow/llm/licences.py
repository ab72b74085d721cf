"""Licence scan: notices, headers and whole licence texts in files are matched to templates by
sparse TF-IDF cosine, and files without one inherit from the licence file in the nearest
directory above them.

Only DataFrame operations run here. Term weights come from the templates alone, so a file gets
the same licence in every table. Texts that never speak of a licence leave before any vector is
built. Directories, not files, meet their ancestors, so a folder that holds a third of all files
counts once.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names under which notices speak of a licence, and its SPDX identifiers.
NAMES = {
    "AGPL-3.0": (["GNU Affero General Public License, version 3", "AGPL v3",
                  "GNU Affero General Public License Version 3, 19 November 2007"], ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"]),
    "Apache-2.0": (["Apache License, Version 2.0", "Apache License"], ["Apache-2.0"]),
    "BSD-2-Clause": (["2-Clause BSD License", "Simplified BSD License"], ["BSD-2-Clause"]),
    "BSD-3-Clause": (["3-Clause BSD License", "New BSD License"], ["BSD-3-Clause"]),
    "CC-BY-4.0": (["CC BY 4.0", "Creative Commons Attribution 4.0 International Public License"], ["CC-BY-4.0"]),
    "CC-BY-NC-4.0": (["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"], ["CC-BY-NC-4.0"]),
    "CC-BY-SA-4.0": (["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"], ["CC-BY-SA-4.0"]),
    "CC0-1.0": (["CC0 1.0", "CC0 1.0 Universal", "public domain under CC0 1.0"], ["CC0-1.0"]),
    # A notice without a version leaves the choice among all of them.
    "GPL-1.0-or-later": (["GNU General Public License", "GNU GPL"], ["GPL-1.0-or-later"]),
    "GPL-1.0": (["GNU General Public License, version 1", "GPL v1"], ["GPL-1.0", "GPL-1.0-only"]),
    "GPL-2.0": (["GNU General Public License, version 2", "GPL v2", "GNU General Public License Version 2, June 1991"], ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"]),
    "GPL-3.0": (["GNU General Public License, version 3", "GPL v3", "GNU General Public License Version 3, 29 June 2007"], ["GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"]),
    "LGPL-2.0-or-later": (["GNU Lesser General Public License", "GNU LGPL"], ["LGPL-2.0-or-later"]),
    "LGPL-2.0": (["GNU Library General Public License, version 2", "LGPL v2"], ["LGPL-2.0", "LGPL-2.0-only"]),
    "LGPL-2.1": (["GNU Lesser General Public License, version 2.1", "LGPL v2.1",
                  "GNU Lesser General Public License Version 2.1, February 1999"], ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"]),
    "LGPL-3.0": (["GNU Lesser General Public License, version 3", "LGPL v3",
                  "GNU Lesser General Public License Version 3, 29 June 2007"], ["LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"]),
    "MIT": (["MIT License"], ["MIT"]),
    "MPL-1.1": (["Mozilla Public License, version 1.1", "MPL 1.1"], ["MPL-1.1"]),
    "MPL-2.0": (["Mozilla Public License, version 2.0", "MPL 2.0"], ["MPL-2.0"]),
}
FORMS = ["{}", "Licensed under the {}", "Released under the {}", "This file is subject to the {}",
         "This project is licensed under the {} - see the LICENSE file for details"]
# Standard headers of source files; those of the GNU licences differ in name and version only.
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
{0} as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details.
You should have received a copy of the {0} along with this program. If not, see <https://www.gnu.org/licenses/>."""
HEADERS = {
    "AGPL-3.0": GNU_HEADER.format("GNU Affero General Public License", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.""",
    "GPL-2.0": GNU_HEADER.format("GNU General Public License", "2"),
    "GPL-3.0": GNU_HEADER.format("GNU General Public License", "3"),
    "LGPL-2.1": GNU_HEADER.format("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("GNU Lesser General Public License", "3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
# Licences whose whole text is in licence_texts. Those of Creative Commons carry their name in a line of its own.
TEXTS = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0",
         "MIT", "MPL-1.1", "MPL-2.0"]
# Words too common to tell a licence.
COMMON = ["", "a", "an", "and", "any", "are", "as", "at", "be", "by", "file", "for", "in", "is", "it", "of", "on", "or", "that", "the", "this",
          "to", "under", "version", "v", "with", "work", "you"]
# Every template has one of these.
TELLING = r"(?i)licen[cs]|gpl|mpl|\bcc0|\bcc[ -]by|redistribution"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)(-[\w.]+)?(\.(txt|md))?$"
COMMENT = r"""^\s*(#|//|/?\*|--|;|%|"|$)"""


def terms(text: Column) -> Column:
    """Telling words of a text: lower case, without marks at their ends. Spellings of 'licence' and
    of a version (2, v2, 2.0) are one word each."""
    words = F.transform(F.split(F.lower(text), r"[^a-z0-9.\-]+"), lambda word: F.regexp_replace(word, r"^[.\-]+|[.\-]+$", ""))
    words = F.transform(words, lambda word: F.regexp_replace(F.regexp_replace(word, r"^v?(\d+)(\.0)?$", "$1"), "^licen[cs](e|ed|es)$", "license"))
    return F.filter(words, lambda word: ~word.isin(COMMON))


def templates(spark: SparkSession) -> DataFrame:
    """Wordings of each licence: 'notice' for single lines, 'text' for headers and whole texts."""
    rows = [("notice", licence, form.format(name)) for licence, (names, _) in NAMES.items() for name in names for form in FORMS]
    rows += [("notice", licence, f"SPDX-License-Identifier: {name}") for licence, (_, ids) in NAMES.items() for name in ids]
    # Many files have only the first paragraph of a header.
    rows += [("text", licence, part) for licence, wording in HEADERS.items() for part in dict.fromkeys([wording, wording.split("\n\n")[0]])]
    folder = package_files("pesaflow.llm") / "licence_texts"
    rows += [("text", licence, (folder / f"{licence}.txt").read_text("utf-8")) for licence in TEXTS]
    # The Affero text is that of the GPL under its own name, but for one section.
    gpl = (folder / "GPL-3.0.txt").read_text("utf-8")
    rows.append(("text", "AGPL-3.0", re.sub(r"(?i)(GNU) (General)", r"\1 Affero \2", gpl)))
    return spark.createDataFrame(rows, "kind string, licence string, wording string")


def weights(spark: SparkSession) -> tuple[DataFrame, dict[str, float]]:
    """The weight of each term and its share in the templates of a kind, and the weight of terms
    that no template of the kind has: the average of the others."""
    found = defaultdict(list)
    for row in templates(spark).select("kind", "licence", terms(F.col("wording")).alias("terms")).collect():
        found[row.kind].append((row.licence, Counter(row.terms)))
    rows, rest = [], {}
    for kind, wordings in found.items():
        spread = Counter(term for _, counts in wordings for term in counts)
        weight = {term: 1 + math.log((1 + len(wordings)) / (1 + n)) for term, n in spread.items()}
        rest[kind] = sum(weight.values()) / len(weight)
        shares = defaultdict(list)
        for number, (licence, counts) in enumerate(wordings):
            vector = {term: (1 + math.log(n)) * weight[term] for term, n in counts.items()}
            size = math.sqrt(sum(x * x for x in vector.values()))
            for term, x in vector.items():
                shares[term].append((number, licence, x / size))
        rows += [(kind, term, weight[term], shares[term]) for term in sorted(weight)]
    return spark.createDataFrame(rows, "kind string, term string, weight double, shares array<struct<template int, licence string, share double>>"), rest


def opening(text: Column, lines: Column) -> Column:
    """The comment that a file begins with."""
    start = F.ltrim(text)
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(COMMENT)), True)
    return (F.when(start.startswith("/*"), F.substring_index(start, "*/", 1))
            .when(start.startswith("<!--"), F.substring_index(start, "-->", 1))
            .when(start.startswith('"""'), F.substring_index(start, '"""', 2))
            .otherwise(F.array_join(F.when(code > 0, F.slice(lines, 1, (code - 1).cast("int"))).otherwise(lines), "\n")))


def blocks(files: DataFrame) -> DataFrame:
    """What can hold a licence: each line alone and with the next one, the opening comment, and the
    whole text of a licence file. ``row`` and ``block`` tell them apart."""
    lines, text = F.col("lines"), F.col("text")
    pairs = F.transform(lines, lambda line, i: F.concat_ws(" ", line, F.get(lines, i + 1)))
    single = F.filter(F.concat(lines, pairs), lambda line: line.rlike(TELLING))
    whole = F.when(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE), text).otherwise(opening(text, lines))
    parts = F.concat(F.transform(single, lambda line: F.struct(F.lit("notice").alias("kind"), line.alias("part"))),
                     F.array(F.struct(F.lit("text").alias("kind"), whole.alias("part"))))
    return (files.where(text.rlike(TELLING)).select("path", "text", F.split("text", "\r?\n").alias("lines"))
            .select("path", F.monotonically_increasing_id().alias("row"), F.posexplode(parts).alias("block", "found"))
            .select("path", "row", "block", "found.*").where(F.col("part").rlike(TELLING)))


def notices(files: DataFrame, least: float = 0.75) -> DataFrame:
    """The licence that each file's words name: path, licence and score.

    A header or whole text that reaches the cosine ``least`` goes before single lines, as long texts
    also speak of other licences, and a notice with a version before one without. Files without
    either have no row. Of equal scores the longer notice counts, then the first licence by name.
    """
    known, rest = weights(files.sparkSession)
    block = ["path", "row", "block", "kind"]
    # Blocks are dealt once, as a whole; the sums below need no other shuffle.
    counts = (blocks(files).repartition("row").select(*block, F.explode(terms(F.col("part"))).alias("term"))
              .groupBy(*block, "term").agg((1 + F.log(F.count("*"))).alias("times")))
    other = F.when(F.col("kind") == "text", rest["text"]).otherwise(rest["notice"])
    value = F.col("times") * F.coalesce("weight", other)
    # Template -1 sums up the block's own squared length.
    own = F.struct(F.lit(-1).alias("template"), F.lit(None).cast("string").alias("licence"), value.alias("share"))
    products = (counts.join(F.broadcast(known), ["kind", "term"], "left")
                .select(*block, value.alias("value"), F.explode(F.concat(F.array(own), F.coalesce("shares", F.array()))).alias("with"))
                .groupBy(*block, "with.template", "with.licence").agg(F.sum(F.col("value") * F.col("with.share")).alias("product")))
    length = F.sqrt(F.max(F.when(F.col("template") == -1, F.col("product"))))
    nearest = F.min(F.when(F.col("template") >= 0, F.struct((-F.round("product", 9)).alias("order"), "licence")))
    scored = (products.groupBy(*block).agg(length.alias("length"), nearest.alias("nearest"))
              .select("path", "kind", "length", "nearest.licence", F.round(-F.col("nearest.order") / F.col("length"), 6).alias("score"))
              .where(F.col("score") >= least))
    order = F.struct((F.col("kind") != "text").alias("line"), F.col("licence").endswith("-or-later").alias("open"), (-F.col("score")).alias("order"), (-F.round("length", 6)).alias("size"), "licence")
    return scored.groupBy("path").agg(F.min(order).alias("best")).select("path", "best.licence", (-F.col("best.order")).alias("score"))


def directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan(files: DataFrame, least: float = 0.75) -> DataFrame:
    """The licence of every file of (path, text).

    Returns path, licence, score, and origin: 'notice' for the file's own words, 'inherited'
    from the nearest directory above with a licence file that was recognised, or 'none', with
    a null licence. Files with the same path count as one and have one row; a null path or
    text has no licence. Other columns are not read.
    """
    found = notices(files.select("path", "text").where("path is not null"), least)
    paths = files.select("path").distinct().withColumn("directory", directory(F.col("path")))
    granted = (found.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE)).groupBy(directory(F.col("path")).alias("above"))
               .agg(F.min(F.struct((-F.col("score")).alias("order"), "licence")).alias("grant")))
    folders = paths.select("directory").distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (folders.where("directory is not null").select("directory", F.explode(F.array_distinct(above)).alias("above")).join(granted, "above")
               .groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "grant")).alias("nearest")))
    own = found.withColumnsRenamed({"licence": "own", "score": "own_score"})
    joined = paths.join(own, "path", "left").join(nearest, "directory", "left")
    origin = F.when(F.col("own").isNotNull(), "notice").when(F.col("nearest").isNotNull(), "inherited").otherwise("none")
    return joined.select("path", F.coalesce("own", "nearest.grant.licence").alias("licence"),
                         F.coalesce("own_score", -F.col("nearest.grant.order")).alias("score"), origin.alias("origin"))
