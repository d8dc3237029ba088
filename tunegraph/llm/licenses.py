"""Find license names and notices in texts by diagonal voting.

Every run of `GRAM` words of every text is hashed and joined with the same runs of the templates. A hit
votes for its diagonal: where the template would have to begin in the text. A short phrase stands
wherever one diagonal has all its votes. A longer notice may have words more or fewer in between, so
its neighbouring diagonals are merged. Such a span is then verified: enough different places of the notice
must have been found, however often each, and the words that tell it from the notices of other licenses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.llm.words import NOT_ALPHANUMERIC, combine, signed, word_hashes

GRAM = 2
NEIGHBOURS = 4  # as in "the terms of version 2.1 of the GNU ..."
LEAST_FOUND = 0.6

# License names that count wherever their words stand together, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening words of common license notices, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
    "the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
    "public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "released under the mit license": "mit",
    "all rights reserved": "all-rights-reserved",
}
# Notices of different licenses share most of their words. One of these runs must stand in a notice with the label.
# The first is the notice's own; the others stand in its place in other wordings.
REQUIRED = {
    "apache": ["the apache", "apache license"],
    "gpl": ["gnu general", "the general", "gnu public", "gnu gpl", "the gpl", "gnu gplv2", "the gplv2", "gnu gplv3", "the gplv3"],
    "lgpl": ["gnu lesser", "lesser general", "library general", "gnu lgpl", "the lgpl"],
    "mpl": ["the mozilla", "mozilla public", "the mpl"],
    "cc-by": ["commons attribution", "attribution 4", "cc by"],
    "cc-by-sa": ["attribution sharealike", "attribution share", "by sa"],
}
# None of these may stand there: they make it the notice of another license.
BARRED = {
    "cc-by": ["attribution sharealike", "attribution share", "attribution noncommercial", "attribution non",
              "attribution noderivatives", "attribution noderivs", "attribution no", "by sa", "by nc", "by nd"],
}
# What a run of words says about its template, as bits: below these two, the place in the template that it fills.
HAS_REQUIRED, HAS_BARRED = 1 << 62, 1 << 61


def _grams(text: str) -> list[int]:
    return signed(combine(word_hashes(pa.array([text]), NOT_ALPHANUMERIC)[0], GRAM)).tolist()


def _template_grams(docs: DataFrame) -> DataFrame:
    """One row for each run of words of each template, and for those that tell it from others: a few hundred."""
    rows = []
    for number, (text, label) in enumerate((PHRASES | NOTICES).items()):
        grams, base = _grams(text), text in PHRASES
        required = grams if base or label not in REQUIRED else [_grams(run)[0] for run in REQUIRED[label]]
        barred = [] if base else [_grams(run)[0] for run in BARRED.get(label, [])]
        found = [(gram, at, 1 << at | (HAS_REQUIRED if gram in required else 0)) for at, gram in enumerate(grams)]
        place = grams.index(required[0])
        found += [(gram, place, HAS_REQUIRED) for gram in required if gram not in grams]
        found += [(gram, place, HAS_BARRED) for gram in barred]
        rows += [(gram, number, at, bits, len(grams), label, base) for gram, at, bits in found]
    return docs.sparkSession.createDataFrame(
        rows, "gram long, template int, at int, bits long, grams int, label string, base boolean")


def _text_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word count and all hashed runs of each text. The last run of a text is marked by a zero."""
    for batch in batches:
        hashes, offsets = word_hashes(batch.column(1), NOT_ALPHANUMERIC)
        grams = np.zeros(len(hashes), np.uint64)
        grams[:max(0, len(hashes) - GRAM + 1)] = combine(hashes, GRAM)
        ends = offsets[1:][offsets[1:] > offsets[:-1]]
        for back in range(1, GRAM):
            grams[np.maximum(ends - back, 0)] = 0
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(signed(grams)))
        yield pa.record_batch([batch.column(0), pa.array(np.diff(offsets)), lists], ["place", "n_words", "grams"])


def license_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What each text says about its license, one row for each row of `docs`.

    Words are runs of ASCII letters and digits and all other characters beyond ASCII; A-Z count as a-z.
    n_words; n_base: places of the phrases; first_word, last_word: their smallest and largest first
    word, counted from 0, or null; base_labels; labels: those of the phrases and notices, distinct,
    sorted and joined by commas; score: 1 with a phrase, else the found share of the best notice, else
    0. A null or empty text has no words and no labels. Repeated rows and ids are read one by one.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("place"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    read = (rows.select(F.struct("place", "id").alias("place"), "text")
            .mapInArrow(_text_grams, "place struct<place: long, id: long>, n_words long, grams array<long>"))
    votes = (read.select("place", "n_words", F.posexplode_outer("grams").alias("word", "gram"))
             .join(F.broadcast(_template_grams(docs)), "gram", "left")
             .groupBy("place", "n_words", "template", "grams", "label", "base", (F.col("word") - F.col("at")).alias("diagonal"))
             .agg(F.bit_or("bits").alias("bits")))
    in_order = Window.partitionBy("place", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(in_order)
    spans = (votes.withColumn("new", F.when(F.col("base") | gap.isNull() | (gap > NEIGHBOURS), 1).otherwise(0))
             .withColumn("span", F.sum("new").over(in_order))
             .groupBy("place", "n_words", "template", "grams", "label", "base", "span")
             .agg(F.bit_or("bits").alias("bits"), F.min("diagonal").alias("start"))
             .withColumn("found", F.bit_count(F.col("bits").bitwiseAND(HAS_BARRED - 1)) / F.col("grams")))
    phrase = F.col("base") & (F.col("found") == 1)
    told_apart = F.col("bits").bitwiseAND(HAS_REQUIRED | HAS_BARRED) == HAS_REQUIRED
    notice = ~F.col("base") & told_apart & (F.col("found") >= F.when(F.col("grams") < 5, 1.0).otherwise(LEAST_FOUND))

    def joined(condition):
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    return (spans.groupBy("place").agg(
        F.max("n_words").alias("n_words"), F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        joined(phrase).alias("base_labels"), joined(phrase | notice).alias("labels"),
        F.coalesce(F.max(F.when(phrase | notice, F.col("found"))), F.lit(0.0)).alias("score"))
        .select(F.col("place.id").alias(id_col), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))
