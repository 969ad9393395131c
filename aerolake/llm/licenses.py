"""Find licence notices in texts with a positional index of rare words.

``NOTICES`` holds the usual wording of each licence's notice.  A word's weight
is its inverse document frequency in the texts at hand, so the words that tell
licences apart weigh most.  The index keeps the heaviest words of each notice
with their positions.  A text's occurrences of these words are looked up in it;
entries that agree on where the notice would start support each other, and the
notice counts as found if enough weight agrees and a key phrase of the licence
stands in the text.

Everything runs as DataFrame operations.  Texts are lower-cased as a whole,
which differs from lower-casing A-Z alone only in letters that no notice has.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tables import small_side, stored

SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
WORD = f"[^{SEPARATORS}]++"

# Phrases that name a licence wherever they stand.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, key phrases of which one must be present, and the usual notice.
NOTICES = [
    ("gpl", ["general public license"], "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl-3", ["general public license version 3", "general public license v3"], "this work is licensed under the gnu general public license version 3"),
    ("lgpl", ["lesser general public license"], "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("apache-2.0", ["apache license version 2"], "licensed under the apache license version 2 0"),
    ("mit", ["permission is hereby granted", "mit license"], "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", ["redistribution and use"], "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", ["permission to use copy modify"], "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", ["mozilla public license"], "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by-nc", ["cc by nc"], "licensed under cc by nc 4 0"),
    ("cc-by-sa", ["cc by sa", "attribution sharealike"], "licensed under a creative commons attribution sharealike license cc by sa 4 0"),
    ("public-domain", ["released into the public domain", "dedicated to the public domain"], "this is free and unencumbered software released into the public domain"),
]
INDEXED_WORDS = 8
LEAST_SHARE = 0.6
# How far words may have moved against the notice, in words.
DRIFT = 8


def phrase_pattern(phrases: list[str]) -> str:
    """A pattern for places where the words of a phrase stand one after the other."""
    joined = "|".join(re.escape(p).replace(r"\ ", f"[{SEPARATORS}]+") for p in phrases)
    return f"(?<![^{SEPARATORS}])(?:{joined})(?![^{SEPARATORS}])"


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def notice_index(texts: DataFrame) -> DataFrame:
    """The rarest words of each notice: (notice, word, at, share of the notice's weight)."""
    vocabulary = sorted({word for *_, notice in NOTICES for word in notice.split()})
    present = F.array_intersect(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.array(*map(F.lit, vocabulary)))
    rows = texts.select(F.explode(F.array_append(present, F.lit(""))).alias("word")).groupBy("word").count().collect()
    counts = {r["word"]: r["count"] for r in rows}  # one row per word of the notices, and one for all texts
    weight = {word: math.log(1 + (counts.get("", 0) + 1) / (counts.get(word, 0) + 1)) for word in vocabulary}
    index = []
    for number, (*_, notice) in enumerate(NOTICES):
        words = notice.split()
        rarest = sorted(range(len(words)), key=lambda at: (-weight[words[at]], at))[:INDEXED_WORDS]
        total = sum(weight[words[at]] for at in rarest)
        index += [(number, words[at], at, weight[words[at]] / total) for at in rarest]
    return texts.sparkSession.createDataFrame(index, "notice int, word string, at int, share double")


def _found_notices(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, notices): labels and shares of the notices found in each text."""
    index = notice_index(texts)
    words = {r["word"] for r in index.select("word").distinct().collect()}
    supported = (
        texts.select("doc_id", "text_key", F.posexplode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("place", "word"))
        .where(F.col("word").isin(sorted(words)))
        .join(F.broadcast(index), "word")
        # Two overlapping grids, so that starts which lie close share a cell of one of them.
        .withColumn("grid", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("start", F.floor((F.col("place") - F.col("at") + F.col("grid") * DRIFT / 2) / DRIFT))
        .groupBy("doc_id", "text_key", "notice", "grid", "start", "at")
        .agg(F.first("share").alias("share"))
        .groupBy("doc_id", "text_key", "notice", "grid", "start")
        .agg(F.sum("share").alias("share"))
        .where(F.col("share") >= LEAST_SHARE)
    )
    return supported.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("notice", "share")).alias("notices"))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Return the licences named or quoted in every text of ``documents``.

    Columns: doc_id, n_words, n_base (places where one of ``NAMES`` stands),
    first_word and last_word (the first and last such place, in words from 0,
    else NULL), base_labels (labels of ``NAMES``), labels (those and the labels
    of notices found), score (the best share of a notice's weight that was
    found; at least one half where a licence is named; else 0).  Label lists
    are sorted, joined by commas, and empty if there are none.  NULL texts
    count as empty.  Rows may share a doc_id.
    """
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    texts = documents.select("doc_id", text.alias("text")).withColumn("text_key", F.xxhash64("text"))
    notices = stored(_found_notices(texts), "licenses").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "notices")

    named = phrase_pattern(list(NAMES))
    places = F.regexp_extract_all("text", F.lit(named), F.lit(0))
    parts = F.split("text", named, -1)
    plain = F.transform("places", lambda p: F.regexp_replace(p, f"[{SEPARATORS}]+", " "))
    names = F.create_map(*[F.lit(x) for pair in NAMES.items() for x in pair])
    base = F.array_sort(F.array_distinct(F.transform(plain, lambda p: names[p])))
    rules = [F.struct(F.lit(label).alias("label"), F.lit(phrase_pattern(keys)).alias("keys")) for label, keys, _ in NOTICES]
    known = F.transform("notices", lambda n: F.struct(F.get(F.array(*rules), n["notice"]).alias("rule"), n["share"].alias("share")))
    sure = F.filter(known, lambda n: F.regexp_like("text", n["rule"]["keys"]))
    any_place = F.size("places") > 0
    return (
        texts.join(small_side(notices), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
        .withColumn("places", places)
        .withColumn("n_words", _count(F.col("text"), WORD))
        .withColumn("parts", F.when(any_place, parts))
        .withColumn("base", base)
        .withColumn("sure", F.when(F.col("notices").isNotNull(), sure))
        .select(
            "doc_id",
            "n_words",
            F.size("places").cast("long").alias("n_base"),
            _count(F.get("parts", F.lit(0)), WORD).alias("first_word"),
            (F.col("n_words") - _count(F.element_at("parts", -1), WORD) - _count(F.get("places", F.size("places") - 1), WORD)).alias("last_word"),
            F.array_join("base", ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union("base", F.coalesce(F.transform("sure", lambda n: n["rule"]["label"]), F.array().cast("array<string>")))), ",").alias("labels"),
            F.greatest(F.when(any_place, 0.5).otherwise(0.0), F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("sure", lambda n: n["share"])), F.lit(0.0)))).alias("score"),
        )
    )
