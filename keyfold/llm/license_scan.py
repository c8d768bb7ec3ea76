"""Licence notices in documents: fixed phrases, and texts that contain most of a known notice.

Fuzzy notices are found by an exact set-similarity join between blocks of words and
templates. Both are sets of words in one order, rarest in the corpus first. A block that
holds enough of a template must share one of the template's first words with it (prefix
filter), have enough words (length filter), and have enough words left after the shared
one on both sides (positional filter). Whatever passes is counted exactly.

All of it is DataFrame work; only the templates, a fixed list, are broadcast.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.text import cut_lineage, read_table

#: A word of lower-cased text: digits, letters a-z and everything outside ASCII.
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

#: Openings of well-known licence texts and notices, at most ``BLOCK // 2`` words each.
TEMPLATES = {
    "apache-2": "licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by": "this work is licensed under the creative commons attribution international license",
    "cc-by-nc": "this work is licensed under a creative commons attribution noncommercial international license cc by nc",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

#: Words in a block. Blocks start every half block, so any half block of words lies in one.
BLOCK = 64
#: Share of a template's different words that a block must have.
CONTAINED = 0.8


def _places(words: Column, phrase: str) -> Column:
    """Positions, from 0, at which the phrase's words stand one after another."""
    parts = phrase.split()
    present = F.size(words) >= len(parts)
    for part in parts:
        present = present & F.array_contains(words, part)

    def here(i: Column) -> Column:
        found = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & (F.get(words, i + k) == part)
        return found

    starts = F.filter(F.sequence(F.lit(0), F.size(words) - len(parts)), here)
    return F.when(present, starts).otherwise(F.array().cast("array<int>"))


def _by_frequency(words: DataFrame, templates: dict[str, str]) -> list[str]:
    """The templates' words, those in the fewest documents first. Collects one count for each such word."""
    vocabulary = sorted({w for t in templates.values() for w in t.split()})
    used = F.array_intersect(F.array(*map(F.lit, vocabulary)), "words")
    counts = {r[0]: r[1] for r in words.select(F.explode(used).alias("word")).groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def scan(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, contained: float = CONTAINED) -> DataFrame:
    """One row per row of ``documents`` (``doc_id``, ``text``) with what was found in it.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` for all places of the phrases (null
    without any); ``base_labels`` from phrases and ``labels`` from phrases and templates, each
    distinct, sorted and joined by commas; ``score``, 1 for a phrase, else the largest contained
    share of a template, 0 if nothing was found. A null text counts as empty. Repeated rows give
    repeated results.
    """
    for label, template in templates.items():
        if len(template.split()) > BLOCK // 2:
            raise ValueError(f"the template {label} has more than {BLOCK // 2} words")
    words = documents.select("doc_id", "text", F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORDS), F.lit(0)).alias("words"))
    ordered = _by_frequency(words, templates)
    entries = []
    for label, template in templates.items():
        tokens = sorted(set(template.split()), key=ordered.index)
        need = max(1, math.ceil(contained * len(tokens) - 1e-9))
        entries += [(label, tokens, need, i, token) for i, token in enumerate(tokens[: len(tokens) - need + 1])]
    prefix = F.array(*map(F.lit, sorted({e[-1] for e in entries}))) if entries else F.array().cast("array<string>")
    every = F.array(*map(F.lit, ordered)) if ordered else prefix
    half = BLOCK // 2
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.greatest(F.size("words"), F.lit(1)) - 1) / half).cast("int")),
        lambda i: F.array_intersect(every, F.slice("words", i * half + 1, F.lit(BLOCK))),  # in the order of ``every``
    )
    places = F.array(*(F.struct(F.lit(label).alias("label"), _places(F.col("words"), p).alias("at")) for label, p in phrases.items()))
    rows = words.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.size("words").cast("long").alias("n_words"),
        places.alias("places"),
        F.when(F.arrays_overlap("words", prefix), F.filter(blocks, lambda b: F.arrays_overlap(b, prefix))).alias("blocks"),
    )
    at = F.flatten(F.transform("places", lambda p: p.at))
    rows = cut_lineage(rows.select("*", at.alias("at")))

    known = documents.sparkSession.createDataFrame(entries, "label string, tokens array<string>, need int, i int, token string")
    n = lambda c: F.size(c)
    shared = F.size(F.array_intersect("tokens", "block"))
    similar = (
        rows.where("blocks is not null")
        .select("row_key", F.explode("blocks").alias("block"))
        .select("row_key", "block", F.posexplode("block").alias("j", "token"))
        .join(F.broadcast(known), "token")  # a fixed list of templates
        .where(n("block") >= F.col("need"))
        .where(1 + F.least(n("tokens") - F.col("i") - 1, n("block") - F.col("j") - 1) >= F.col("need"))
        .where(shared >= F.col("need"))
        .groupBy("row_key")
        .agg(F.collect_set("label").alias("similar"), F.max(shared / n("tokens")).alias("share"))
    )
    base = F.transform(F.filter("places", lambda p: F.size(p.at) > 0), lambda p: p.label)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    nothing = F.array().cast("array<string>")
    return rows.join(similar, "row_key", "left").select(
        "doc_id",
        "n_words",
        F.size("at").cast("long").alias("n_base"),
        F.array_min("at").cast("long").alias("first_word"),
        F.array_max("at").cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.coalesce("similar", nothing))).alias("labels"),
        F.when(F.size("at") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels and their places for every document."""
    return scan(read_table(spark, tables_dir, "documents"))
