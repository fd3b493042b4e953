"""Licence notices found by an exact set-similarity join with whole licence headers.

A block is a row of words a quarter longer than a template.  It matches if it
holds at least a given part of the template's distinct words and the licence's
name word for word, wherever it stands; nothing but the text decides that.
To find all such blocks without comparing them all, a template's words are
ordered by how rare they are in the whole collection.  A matching block must
hold one of the few rarest (prefix filter), so only places of those are joined.
Around each, the words within reach must be enough for a match at all (length
filter); then every block that holds the place is compared (positional
filter).  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.columns import BETWEEN_WORDS, count_plain_words, join_per_document, plain_words, read_table, text_key

#: Phrases that name a licence outright: places where they stand word for word are counted.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Headers and short notices of licences: label, the name that a block must hold, and the whole wording.
NOTICES = [
    ("gpl", "gnu general public license", "licensed under the gnu general public license version"),
    (
        "gpl", "gnu general public license",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license version"),
    (
        "lgpl", "gnu lesser general public license",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public"
        " License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    ("agpl", "gnu affero general public license", "licensed under the gnu affero general public license version"),
    (
        "agpl", "gnu affero general public license",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "mpl-2", "mozilla public license",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed"
        " with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("mpl-2", "mozilla public license version 2", "subject to the terms of the mozilla public license version 2"),
    (
        "apache-2", "apache license",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the'
        " License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "mit", "hereby granted free of charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
        ' files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,'
        " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("mit", "hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    (
        "bsd", "source and binary forms",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met",
    ),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    (
        "isc", "with or without fee is hereby granted",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies.",
    ),
]
#: Length of a block, relative to the template's.
SLACK = 1.25


def template_index(words: DataFrame, phrases: list[tuple[str, str]], notices: list[tuple[str, str, str]], threshold: float) -> DataFrame:
    """One row per template and rare word that a matching block must share with it.

    ``words`` has one ``word`` per row; its counts give the order.
    """
    templates = [(label, p, p, True) for label, p in phrases] + [(label, name, p, False) for label, name, p in notices]
    split = [(label, name, [w for w in re.split(BETWEEN_WORDS, p.lower()) if w], exact) for label, name, p, exact in templates]
    spark = words.sparkSession
    vocabulary = spark.createDataFrame([(w,) for w in sorted({w for t in split for w in t[2]})], "word STRING")
    counts = dict(words.join(F.broadcast(vocabulary), "word").groupBy("word").count().collect())
    rows = []
    for label, name, places, exact in split:
        rare_first = sorted(set(places), key=lambda w: (counts.get(w, 0), w))
        need = len(rare_first) if exact else math.ceil(threshold * len(rare_first))
        reach = len(places) if exact else math.ceil(SLACK * len(places))
        for w in rare_first[: len(rare_first) - need + 1]:
            for offset in [i for i, p in enumerate(places) if p == w] if exact else [reach - 1]:
                rows.append((w, label, exact, offset, need, reach, f" {name} ", rare_first))
    return spark.createDataFrame(
        rows, "word STRING, label STRING, exact BOOLEAN, offset INT, need INT, reach INT, name STRING, distinct ARRAY<STRING>"
    )


def find_notices(
    documents: DataFrame, phrases=PHRASES, notices=NOTICES, threshold: float = 0.8
) -> DataFrame:
    """Licence labels per document (doc_id, text).

    Returns doc_id, text_key, starts (word-for-word places of ``phrases`` as
    (at, label), at from 0), labels and score (the best containment), for
    documents with any match; null and empty texts have none.
    """
    docs = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), plain_words(F.col("text")).alias("words"))
    index = template_index(docs.select(F.explode("words").alias("word")), phrases, notices, threshold)
    first = F.col("_at") - F.col("offset")
    start = F.greatest(first, F.lit(0))
    near = F.slice("words", start + 1, F.when(F.col("exact"), F.col("reach")).otherwise(F.col("_at") + F.col("reach") - start))

    def spaced(words):
        return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    def shared(at):
        block = F.slice("near", at + 1, F.col("reach"))
        return F.when(F.contains(spaced(block), F.col("name")), F.size(F.array_intersect("distinct", block))).otherwise(0)

    # An array of one element, exploded: the words nearby are cut out of the text once.
    places = (
        docs.select("doc_id", "text_key", "words", F.posexplode("words").alias("_at", "word"))
        .join(F.broadcast(index), "word")
        .filter(~F.col("exact") | (first >= 0))
        .select(
            "doc_id", "text_key", "label", "exact", "need", "reach", "name", "distinct", start.alias("at"),
            (F.col("_at") - start).alias("back"), F.explode(F.array(near)).alias("near"),
        )
        .filter((F.size(F.array_intersect("distinct", "near")) >= F.col("need")) & F.contains(spaced("near"), F.col("name")))
    )
    best = F.when(F.col("exact"), F.col("need")).otherwise(F.array_max(F.transform(F.sequence(F.lit(0), "back"), shared)))
    matches = places.select(
        "doc_id", "text_key", "label", "exact", "need", F.col("at").cast("long").alias("at"), best.alias("shared"), F.size("distinct").alias("of")
    ).filter(F.col("shared") >= F.col("need"))
    return matches.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.when(F.col("exact"), F.struct("at", "label"))).alias("starts"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.max(F.col("shared") / F.col("of")).alias("score"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document.

    Returns doc_id, n_words, n_base (word-for-word places of the phrases),
    first_word and last_word (their first and last start, null without any),
    base_labels, labels (those of all templates) and score.  Null and empty
    texts have no words and no labels; no documents give no rows.
    """
    documents = read_table(spark, folder, "documents")
    counted = documents.select(
        "doc_id", text_key(F.col("text")).alias("text_key"), count_plain_words(F.col("text")).alias("n_words")
    )
    found = find_notices(documents)
    joined = F.coalesce(F.array_join("labels", ","), F.lit(""))
    base = F.coalesce(F.array_join(F.sort_array(F.array_distinct(F.col("starts.label"))), ","), F.lit(""))
    return join_per_document(counted, found).select(
        "doc_id", "n_words",
        F.coalesce(F.size("starts"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("starts.at").alias("first_word"), F.array_max("starts.at").alias("last_word"),
        base.alias("base_labels"), joined.alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
