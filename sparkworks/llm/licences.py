"""Licences of files, from licence texts and notices in them and from licence files above them.

Whole texts, single lines and runs of words are compared with licence texts, standard
headers and one-line notices by the cosine of their TF-IDF vectors. A file whose whole
text resembles one is a licence file and speaks for its directory; files that state no
licence of their own take that of the nearest directory above them that has one.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from importlib.resources import files as resources
from operator import or_

from pyspark.sql import Column, DataFrame, Window, functions as F

from sparkworks.llm.common import materialize
from sparkworks.sources.tables import bucketed

#: The usual one-line notices of common licences, by SPDX identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
GNU_HEADER = """This {what} is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version. This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.
You should have received a copy of the GNU {name} along with this {what}. If not, see https://www.gnu.org/licenses/."""
#: The headers that licences recommend for source files.
HEADERS = {
    "GPL-2.0": GNU_HEADER.format(what="program", name="General Public License", version="2"),
    "GPL-3.0": GNU_HEADER.format(what="program", name="General Public License", version="3"),
    "LGPL-2.1": GNU_HEADER.format(what="library", name="Lesser General Public License", version="2.1"),
    "LGPL-3.0": GNU_HEADER.format(what="program", name="Lesser General Public License", version="3"),
    "AGPL-3.0": GNU_HEADER.format(what="program", name="Affero General Public License", version="3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
BREAKS = r"[^\p{L}\p{N}]+"
#: Longer licence texts are looked for within other text by their first words, this many.
OPENING = 250


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), BREAKS), lambda t: t != "")


def licence_texts() -> dict[str, str]:
    """Full texts of common licences, by SPDX identifier.

    AGPL-3.0, CC-BY-4.0 and CC-BY-NC-4.0 are pieced together from GPL-3.0 and CC-BY-SA-4.0:
    close enough to compare with, but not for handing on as the licence.
    """
    folder = resources("sparkworks.llm") / "licence_texts"
    return {x.name.removesuffix(".txt"): x.read_text("utf-8") for x in folder.iterdir() if x.name.endswith(".txt")}


def templates(notices: dict[str, str]) -> list[tuple[str, bool, str]]:
    """Licence, whether it is (the opening of) the licence's own text, and wording of each template."""
    texts = licence_texts()
    openings = {k: " ".join(t.split()[:OPENING]) for k, t in texts.items() if len(t.split()) > OPENING}
    return [(licence, own, text) for own, group in ((True, texts), (True, openings), (False, HEADERS), (False, notices))
            for licence, text in sorted(group.items())]


def damped(count: str) -> Column:
    """Weight of a term's count: words that any long text repeats must not decide."""
    return 1 + F.log(count)


def weigh_templates(texts: DataFrame, known: list[tuple[str, bool, str]]) -> DataFrame:
    """Weight of each term in each template, by how few of all ``texts`` have the term.

    Returns ``template``, ``licence``, ``own``, ``n_words``, ``term``, ``places`` (in words),
    ``idf`` and ``weight`` (the template's vector has length 1).
    """
    named = texts.sparkSession.createDataFrame([(i, *t) for i, t in enumerate(known)],
                                               "template int, licence string, own boolean, text string")
    counted = (named.select("template", "licence", "own", F.posexplode(terms(F.col("text"))).alias("place", "term"))
               .groupBy("template", "licence", "own", "term")
               .agg(F.count("*").alias("tf"), F.collect_list("place").alias("places")))
    vocabulary = [r.term for r in counted.select("term").distinct().collect()]  # the templates' own words
    found = (texts.select(F.explode(F.array_intersect(terms(F.col("text")), listed(vocabulary))).alias("term"))
             .groupBy("term").agg(F.count("*").alias("df")))
    n = texts.count()
    value, vector = damped("tf") * F.col("idf"), Window.partitionBy("template")
    return (counted.join(found, "term", "left")
            .withColumn("idf", F.log((F.lit(n) + 2) / (F.coalesce("df", F.lit(0)) + 1)))
            .withColumn("n_words", F.sum("tf").over(vector))
            .withColumn("weight", value / F.sqrt(F.sum(value ** 2).over(vector)))
            .drop("tf", "df"))


def listed(words: Iterable[str]) -> Column:
    """The words as one constant array."""
    return F.split(F.lit(" ".join(sorted(words))), " ")


def may_match(weights: DataFrame, similarity: float) -> Column:
    """Whether ``text`` has enough of some template's words to reach the similarity.

    The lightest words of a template give at most half of the squared similarity, so the
    others must give the rest: at least as many of them as the heaviest ones that do.
    """
    half = similarity ** 2 / 2 - 1e-9
    by_weight = Window.partitionBy("template").orderBy("weight", "term")
    heavy = (weights.withColumn("below", F.sum(F.col("weight") ** 2).over(by_weight)).where(F.col("below") > half)
             .withColumn("above", F.sum(F.col("weight") ** 2).over(
                 Window.partitionBy("template").orderBy(F.desc("weight"), F.desc("term"))) - F.col("weight") ** 2)
             .groupBy("template").agg(F.collect_list("term").alias("terms"), F.count_if(F.col("above") < half).alias("least")))
    groups: dict[int, set[str]] = {}
    for row in heavy.collect():  # one row for each template
        groups.setdefault(min(1 << row.least.bit_length() - 1, 16), set()).update(row.terms)
    # Within exists() the text is split into terms once for all groups.
    return F.exists(F.array(terms(F.col("text"))), lambda t: reduce(or_, [
        F.size(F.array_intersect(t, listed(words))) >= least for least, words in sorted(groups.items())]))


def runs(near: DataFrame, weights: DataFrame, similarity: float) -> DataFrame:
    """Runs of words of ``near`` that are as long as a template and may resemble it, word by word.

    A run can only reach the similarity with one of the template's heavier words, so runs
    start where such a word has its place in the template. Starts of long runs are rounded to
    an eighth of the length.
    """
    light = Window.partitionBy("template").orderBy("weight", "term")
    telling = (weights.where(F.col("n_words") <= 2 * OPENING).withColumn("reach", F.sqrt(F.sum(F.col("weight") ** 2).over(light)))
               .where(F.col("reach") >= similarity - 1e-9).select("term", "n_words", F.explode("places").alias("place")))
    words = near.select("file", F.posexplode("terms").alias("at", "term"))
    step = F.greatest(F.floor(F.col("n_words") / 8), F.lit(1))
    start = F.greatest(F.round((F.col("at") - F.col("place")) / step) * step, F.lit(0)).cast("int")
    starts = (words.join(F.broadcast(telling), "term").select("file", start.alias("start"), F.col("n_words").cast("int").alias("width"))
              .distinct().groupBy("file").agg(F.collect_list(F.struct("start", "width")).alias("runs")))
    return (near.join(starts.hint("merge"), "file").select("file", "terms", F.inline("runs"))
            .select("file", F.lit(0).alias("line"), "start", "width",
                    F.explode(F.slice("terms", F.col("start") + 1, F.col("width"))).alias("term")))


def matching(words: DataFrame, weights: DataFrame, similarity: float) -> DataFrame:
    """Templates that each unit (a whole text, line or run) of ``words`` is similar to.

    A file's words lie in one bucket, so none of this shuffles them.
    """
    unit = ["file", "line", "start", "width"]
    rarity = weights.select("term", "idf").distinct()
    other = rarity.agg(F.avg("idf")).first()[0]
    counts = (words.groupBy(*unit, "term").agg(F.count("*").alias("tf"))
              .join(F.broadcast(rarity), "term", "left")
              .withColumn("value", damped("tf") * F.coalesce("idf", F.lit(other))))
    same_length = (F.col("width") == 0) | (F.col("width") == F.col("n_words"))
    known = weights.groupBy("term").agg(F.collect_list(F.struct("template", "licence", "own", "n_words", "weight")).alias("known"))
    # A unit's length is summed over all its words, its products over those that a template has.
    lengths = counts.groupBy(*unit).agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    products = (counts.select(*unit, "term", "value").join(F.broadcast(known), "term").select(*unit, "value", F.inline("known"))
                .where(same_length).groupBy(*unit, "template", "licence", "own")
                .agg(F.sum(F.col("value") * F.col("weight")).alias("product")))
    return (products.join(lengths.hint("merge"), unit)
            .withColumn("similarity", F.col("product") / F.col("length")).where(F.col("similarity") >= similarity)
            .select("file", "line", "licence", "own", "similarity"))


def scan(files: DataFrame, similarity: float = 0.6, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licence of each row of ``files`` (``path``, ``text``) that has or inherits one.

    Returns ``path``, ``licence``, ``similarity``, ``source`` (``notice``, ``file`` or
    ``inherited``) and ``licence_path``, the file that states it. Repeated rows count
    once. A text, line or run of words is like a licence text, header or notice from a cosine of
    ``similarity`` on; words outside all of them weigh as much as the average word inside.
    A licence's own text outweighs notices that name one. Of equally similar ones
    the one first by name wins, of several licence files in a directory the most similar,
    then the first path. Null texts hold no notice; null paths neither take nor give a licence.
    """
    files = files.where("path is not null").select("path", F.coalesce("text", F.lit("")).alias("text"))
    weights = materialize(weigh_templates(files, templates(notices)), "template-weights")
    has = may_match(weights, similarity)
    near = bucketed(files.where(has).distinct().withColumns({"file": F.xxhash64("path", "text"), "terms": terms(F.col("text"))}), "file")
    lines = near.select("file", F.posexplode(F.split("text", "\n")).alias("line", "text")).where(has)
    whole = [F.lit(0).alias("start"), F.lit(0).alias("width")]
    matches = reduce(DataFrame.union, [matching(words, weights, similarity) for words in (
        lines.select("file", "line", *whole, F.explode(terms(F.col("text"))).alias("term")),
        near.select("file", F.lit(-1).alias("line"), *whole, F.explode("terms").alias("term")),  # -1: the whole text
        runs(near, weights, similarity))])
    matches = materialize(matches, "licence-matches").join(near.select("file", "path"), "file")
    first = F.struct(~F.col("own"), -F.round("similarity", 9), "licence")
    own = materialize(matches.groupBy("path").agg(
        F.min_by(F.struct("licence", "similarity"), first).alias("best"),
        F.min("line").alias("first_line")), "own-licences")

    above = F.regexp_extract("path", "^(.*)/", 1)
    stated = (own.where("first_line = -1").select(above.alias("directory"), "best", "path").groupBy("directory")
              .agg(F.min_by(F.struct("best", "path"), F.struct(-F.round("best.similarity", 9), "path")).alias("stated")))
    steps = F.split(F.col("path"), "/")
    directories = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k - 1), "/"))
    inherited = (files.select("path").distinct().join(own.select("path"), "path", "left_anti")
                 .select("path", F.explode(directories).alias("directory")).join(stated, "directory")
                 .groupBy("path").agg(F.max_by("stated", F.length("directory")).alias("stated"))
                 .select("path", "stated.best.*", F.lit("inherited").alias("source"), F.col("stated.path").alias("licence_path")))
    return (own.select("path", "best.*", F.when(F.col("first_line") == -1, "file").otherwise("notice").alias("source"),
                       F.col("path").alias("licence_path")).union(inherited))
