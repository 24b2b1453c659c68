"""License scan by diagonal voting.

Every run of three words of a text is looked up among those of the license templates.  A
hit at word p of the text and word t of a template votes for the diagonal p - t.  A phrase
that stands in a text gathers all its votes on one diagonal; a notice with words added or
left out gathers them on neighbouring ones, which are merged.  A merged span is verified:
it counts when enough different runs of its template stand in the text, in their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
# Phrases that must stand word for word, and their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
# First words of common notices; part of a notice is enough.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2"),
    ("this work is licensed under a creative commons attribution noncommercial 4 0 international license", "cc-by-nc"),
)
# Share of a notice's runs that must vote, and how far neighbouring diagonals lie apart at most.
SHARE = 0.6
DRIFT = 4


def _grams(words: Column) -> Column:
    """A hash of the run of words that starts at each word; runs past the end are marked null."""
    return F.transform(words, lambda w, i: F.when(
        i <= F.size(words) - GRAM, F.xxhash64(w, *[F.get(words, i + k) for k in range(1, GRAM)])))


def _in_order(diagonals: Column, runs: Column) -> Column:
    """The most runs of a template that stand in a span in the template's order, each once.

    ``diagonals`` is an array of (diagonal, places), with a bit for each template place hit.
    """
    hits = F.array_sort(F.flatten(F.transform(diagonals, lambda d: F.transform(
        F.filter(F.sequence(F.lit(0), runs - 1), lambda at: F.getbit(d["places"], at) == 1),
        # Of hits at one word of the text, later template places go first, so only one counts.
        lambda at: F.struct((d["diagonal"] + at).alias("word"), (-at).alias("back"))))))

    def step(most: Column, hit: Column) -> Column:
        """``most`` holds, for each template place, the longest order that ends there."""
        return F.transform(most, lambda n, at: F.when(
            at == -hit["back"], F.greatest(n, F.coalesce(F.array_max(F.slice(most, F.lit(1), at)), F.lit(0)) + 1)).otherwise(n))

    return F.aggregate(hits, F.array_repeat(F.lit(0), runs), step, F.array_max)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named or quoted in each text.

    ``docs`` needs ``doc_id`` and ``text``; words are runs of letters and digits in lower
    case.  Returns a row for each row: ``doc_id``, ``n_words``, ``n_base`` (places of PHRASES),
    ``first_word`` and ``last_word`` (their first and last start, else null), ``base_labels``,
    ``labels`` (with those of NOTICES; both sorted and comma-joined) and ``score``, the largest
    share of a template found.  A null text is an empty one, with no words or labels.
    """
    rows = [(i, text, label, i < len(PHRASES)) for i, (text, label) in enumerate(PHRASES + NOTICES)]
    # A run that stands once before every text carries texts without votes through the join.
    every = docs.sparkSession.createDataFrame([(-1, "", False, 1, 0, 0)], "template int, label string, phrase boolean, runs int, at int, gram long")
    templates = (docs.sparkSession.createDataFrame(rows, "template int, text string, label string, phrase boolean")
                 .withColumn("words", F.split("text", " "))
                 .select("template", "label", "phrase", (F.size("words") - GRAM + 1).alias("runs"), F.posexplode(_grams(F.col("words"))).alias("at", "gram"))
                 .where("gram is not null").unionByName(every))

    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0)).alias("words"))
    runs = texts.select("doc_id", "row", F.size("words").cast("long").alias("n_words"),
                        F.posexplode(F.concat(F.array(F.lit(0).cast("long")), _grams(F.col("words")))).alias("place", "gram"))
    votes = runs.join(F.broadcast(templates), "gram").groupBy(
        "row", "doc_id", "n_words", "template", "label", "phrase", "runs", (F.col("place") - 1 - F.col("at")).alias("diagonal")).agg(
        F.bit_or(F.expr("shiftleft(1L, at)")).alias("places"))

    # Neighbouring diagonals of a notice merge; those of a phrase stay apart.
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.coalesce(F.lag("diagonal").over(order), F.lit(-1 << 30)) > DRIFT)
    spans = (votes.withColumn("span", F.sum(apart.cast("int")).over(order))
             .groupBy("row", "doc_id", "n_words", "template", "label", "phrase", "runs", "span")
             .agg(F.min("diagonal").alias("start"), F.bit_count(F.bit_or("places")).alias("different"),
                  F.collect_list(F.when(~F.col("phrase") & (F.col("template") >= 0), F.struct("diagonal", "places"))).alias("diagonals"))
             # A phrase has a single diagonal, where places are in order; too few places need no closer look.
             .withColumn("share", F.when(F.col("phrase") | (F.col("different") < SHARE * F.col("runs")), F.col("different"))
                         .otherwise(_in_order(F.col("diagonals"), F.col("runs"))) / F.col("runs")))
    base = F.col("phrase") & (F.col("share") == 1.0)
    found = base | (~F.col("phrase") & (F.col("template") >= 0) & (F.col("share") >= SHARE))

    def labels(which: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.collect_set(F.when(which, F.col("label")))))

    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.max(F.when(found, F.col("share")).otherwise(0.0)).alias("score")).drop("row")


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """Licenses of all documents of the folder."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
