"""Licence notices in documents, by the Dice coefficient of word pairs with licence templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.license_texts import TEMPLATES


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def word_pairs(text: Column) -> Column:
    """Hashes of a text's adjacent words in their order, ignoring case and punctuation."""
    return F.transform(F.array(text), lambda t: F.transform(F.array(_words(t)), lambda ws: F.transform(
        F.slice(ws, 2, F.size(ws)), lambda w, i: F.xxhash64(F.get(ws, i), w)))[0])[0]


def _runs(pairs: Column, template: Column, least: float) -> Column:
    """The runs of ``pairs`` that reach ``least`` with a template, as ``apart, shared, license, start, end``.

    A pair that the template holds never lowers the coefficient of a run
    beside it.  So runs need to begin and end only where the template's pairs
    do, or where their order in the template breaks off.
    """
    own, reach = template["pairs"], template["reach"]

    def of_places(places: Column) -> Column:
        def place(i):
            return F.coalesce(F.get(places, i), F.lit(0))

        def held(part):
            return F.size(F.array_intersect(part, own))

        def from_start(s: Column) -> Column:
            ends = F.filter(F.sequence(s, F.least(s + reach, F.size(pairs)) - 1),
                            lambda e: (place(e) > 0) & ((place(e + 1) == 0) | (place(e + 1) <= place(e))))

            def run(e):
                part = F.slice(pairs, s + 1, e - s + 1)
                dice = 2 * held(part) / (F.size(F.array_distinct(part)) + F.size(own))
                return F.struct((-dice).alias("apart"), (-held(part)).alias("shared"),
                                template["license"].alias("license"), s.alias("start"), e.alias("end"))
            return F.filter(F.transform(ends, run), lambda r: r["apart"] <= -least)

        starts = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda s: (place(s) > 0) & (
            (s == 0) | (place(s - 1) == 0) | (place(s - 1) >= place(s))))
        # A run has no fewer pairs than it shares.
        starts = F.filter(starts, lambda s: held(F.slice(pairs, s + 1, reach)) >= template["needed"])
        return F.flatten(F.transform(starts, from_start))

    places = F.transform(pairs, lambda p: F.array_position(own, p).cast("int"))
    return F.transform(F.array(places), of_places)[0]


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """``doc_id, line, license, dice`` for each licence notice; ``line`` is the one it begins in, from 1.

    A notice is a run of words, within a line or over several, whose distinct
    word pairs reach ``least`` with those of a template.  Of runs that overlap,
    the likest stays, then the one that shares more, then the first by name.
    Documents without notices, and null or empty texts, give no rows.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(list(dict.fromkeys(templates)), "license string, template string")
    known = known.select("license", word_pairs(F.col("template")).alias("pairs"))
    # A run of up to one and a half times the template's words may be widened by the template's pairs on either side.
    known = known.select(F.struct(
        "license", F.array_distinct("pairs").alias("pairs"), (4 * F.size("pairs")).alias("reach"),
        F.ceil(F.size(F.array_distinct("pairs")) * least / (2 - least) - 1e-9).cast("int").alias("needed")).alias("t"))
    known = known.agg(F.collect_list("t").alias("templates"))
    known = known.withColumn("every", F.array_distinct(F.flatten("templates.pairs")))

    # Everything happens within a document's row, so neither its size nor its id matters to others.
    found = docs.where("text is not null").select("doc_id", "text", word_pairs(F.col("text")).alias("pairs"))
    found = found.crossJoin(F.broadcast(known))
    found = found.select("doc_id", "text", "pairs", "templates", F.array_intersect("pairs", "every").alias("some"))
    found = found.select("doc_id", "text", "pairs", F.filter("templates", lambda t: (F.size("some") >= t["needed"]) & (
        F.size(F.array_intersect("some", t["pairs"])) >= t["needed"])).alias("alike"))
    found = found.select("doc_id", "text", F.array_sort(F.flatten(F.transform(
        "alike", lambda t: _runs(F.col("pairs"), t, least)))).alias("runs"))
    apart = F.aggregate("runs", F.slice("runs", 1, 0), lambda kept, r: F.when(
        F.exists(kept, lambda k: (k["start"] <= r["end"]) & (k["end"] >= r["start"])), kept).otherwise(
        F.concat(kept, F.array(r))))
    found = found.select("doc_id", "text", apart.alias("runs"))
    line_of_word = F.flatten(F.transform(F.split("text", "\n"), lambda line, i: F.array_repeat(
        i + 1, F.size(F.array_remove(_words(line), "")))))
    found = found.select("doc_id", F.when(F.size("runs") > 0, F.transform(F.array(line_of_word), lambda lines: F.transform(
        "runs", lambda r: F.struct(F.get(lines, r["start"]).alias("line"), r["license"].alias("license"),
                                   (-r["apart"]).alias("dice"))))[0]).alias("notices"))
    # An outer explode keeps the optimizer from computing the notices a second time in a filter of its own.
    return found.select("doc_id", F.explode_outer("notices").alias("n")).where("n is not null").select("doc_id", "n.*")
