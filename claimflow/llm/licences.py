"""Find licence notices by comparing passages with licence templates.

Passages (each line, and each paragraph between blank lines) and templates are
brought to lower-case words, and compared by the Dice coefficient of their word
bigrams. A template can only reach the threshold for passages of about its own
size, so size bounds rule out templates before anything is compared, and a
passage with too few words that occur in any template is dropped as a whole.

Notices also stand within prose, or run over line breaks beside other words. So
each template is also compared with the words at every place that it may begin at.
An alike place has at least one of a few bigrams of the template, which show where.

The templates are a fixed list, so they are constants of the expression. All work
happens within a row: nothing is shuffled, and a long document only takes longer.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.common import documents

#: Usual notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License."],
    "all-rights-reserved": ["All rights reserved."],
}
#: Least Dice coefficient of a notice.
LIKENESS = 0.8


WORD_BREAK = r"[^\p{L}\p{N}]+"


def word_bigrams(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def licence_notices(text: Column, templates: dict[str, list[str]] = TEMPLATES, likeness: float = LIKENESS) -> Column:
    """Notices in a text: array of (licence, likeness, passage), one for each passage and template that are alike.

    Likeness is twice the number of distinct shared bigrams over the number of
    bigrams in both. A null text has none.
    """
    known = [(name, word_bigrams(one)) for name, notices in templates.items() for one in notices]
    sizes = [len(bigrams) for _, bigrams in known]
    ratio = likeness / (2 - likeness)  # of the smaller to the larger number of bigrams, at least
    least, most = math.ceil(min(sizes) * ratio - 1e-9), int(max(sizes) / ratio + 1e-9)
    vocabulary = sorted({word for _, bigrams in known for pair in bigrams for word in pair.split()})

    lines = F.split(text, r"\R")
    paragraphs = F.filter(F.split(text, r"\R\s*\R"), lambda p: p.rlike(r"\S\s*\R\s*\S"))
    # One part more than the largest size allows (and an empty one at either end) is enough to rule a passage out.
    cut = F.transform(F.concat(lines, paragraphs), lambda p: F.struct(F.split(F.lower(p), WORD_BREAK, most + 4).alias("words"), p.alias("passage")))
    sized = F.filter(cut, lambda p: F.size(p["words"]).between(least + 1, most + 3))
    # Bigrams can only be shared where both words occur in some template.
    likely = F.filter(sized, lambda p: F.size(F.filter(p["words"], lambda w: w.isin(vocabulary))) > (F.size(p["words"]) - 3) * likeness / 2)
    paired = F.transform(likely, lambda p: F.struct(_pairs(F.array_remove(p["words"], "")).alias("bigrams"), p["passage"].alias("passage")))

    def compare(found: Column, passage: Column) -> Column:
        matches = []
        for name, bigrams in known:
            fits = F.size(found).between(math.ceil(len(bigrams) * ratio - 1e-9), int(len(bigrams) / ratio + 1e-9))
            shared = F.size(F.array_intersect(found, F.array(*map(F.lit, bigrams))))
            dice = F.round(2 * shared / (F.size(found) + len(bigrams)), 6)
            matches.append(F.when(fits & (dice >= likeness), F.struct(F.lit(name).alias("licence"), dice.alias("likeness"), passage.alias("passage"))))
        return F.array_compact(F.array(*matches))

    return F.flatten(F.transform(paired, lambda p: compare(p["bigrams"], p["passage"])))


def notices_in_prose(text: Column, templates: dict[str, list[str]] = TEMPLATES, likeness: float = LIKENESS) -> Column:
    """Notices at any place of a text, also across lines: array of (licence, likeness, passage).

    A passage has as many words as its template. Of passages that overlap, the most
    alike one counts, and of equally alike ones the longest.
    """
    known = [(name, word_bigrams(one)) for name, notices in templates.items() for one in notices]
    places: dict[str, list[tuple[int, int]]] = {}
    for i, (_, bigrams) in enumerate(known):
        # An alike passage lacks fewer bigrams than these; long ones are rare in other texts.
        for pair in sorted(set(bigrams), key=lambda pair: (-len(pair), pair))[: int((1 - likeness) * 2 * len(bigrams) + 1e-9) + 1]:
            places.setdefault(pair, []).extend((i, at) for at, other in enumerate(bigrams) if other == pair)
    by_letter: dict[str, list[str]] = {}
    for pair in sorted(places):
        by_letter.setdefault(pair[0], []).append(pair[1:].replace(" ", WORD_BREAK))
    hint = r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in by_letter.items()) + r")(?![\p{L}\p{N}])"

    names, sizes, bigrams = F.lit([name for name, _ in known]), F.lit([len(pairs) for _, pairs in known]), F.lit([pairs for _, pairs in known])
    place = lambda i, at: F.struct(F.lit(i).alias("template"), F.lit(at).alias("at"))
    begins = F.create_map(*(one for pair, found in places.items() for one in (F.lit(pair), F.array(*(place(*f) for f in found)))))
    once = lambda value, use: F.transform(F.array(value), use)[0]

    def search(pieces: Column, pairs: Column) -> Column:
        hits = F.filter(F.transform(pairs, lambda pair, at: F.struct(pair.alias("pair"), at.alias("at"))), lambda hit: hit["pair"].isin(list(places)))
        starts = F.flatten(F.transform(hits, lambda hit: F.transform(begins[hit["pair"]], lambda b: F.struct(b["template"].alias("template"), F.greatest(hit["at"] - b["at"], F.lit(0)).alias("start")))))

        def compare(one: Column) -> Column:
            size = F.get(sizes, one["template"])
            window = F.slice(pairs, one["start"] + 1, size)
            dice = F.round(2 * F.size(F.array_intersect(window, F.get(bigrams, one["template"]))) / (F.size(window) + size), 6)
            return F.struct((-dice).alias("order"), (-size).alias("size"), one["start"].alias("start"), F.get(names, one["template"]).alias("licence"))

        alike = F.filter(F.transform(F.array_distinct(starts), compare), lambda one: -one["order"] >= likeness)
        none = F.array().cast("array<struct<order:double,size:int,start:int,licence:string>>")
        # A passage has one word more than bigrams.
        apart = lambda a, b: (a["start"] > b["start"] - b["size"]) | (b["start"] > a["start"] - a["size"])
        best = F.aggregate(F.array_sort(alike), none, lambda kept, one: F.when(F.forall(kept, lambda other: apart(one, other)), F.array_append(kept, one)).otherwise(kept))
        passage = lambda one: F.regexp_replace(F.array_join(F.slice(pieces, one["start"] + 1, 1 - one["size"]), ""), r"\s+$", "")
        return F.transform(best, lambda one: F.struct(one["licence"].alias("licence"), (-one["order"]).alias("likeness"), passage(one).alias("passage")))

    pieces = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
    words = lambda cut: F.transform(cut, lambda piece: F.lower(F.regexp_replace(piece, WORD_BREAK, "")))
    found = once(pieces, lambda cut: once(words(cut), lambda own: once(_pairs(own), lambda pairs: search(cut, pairs))))
    return F.when(text.rlike(hint), found).otherwise(F.array())


def _pairs(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat_ws(" ", a, b))


def with_licences(docs: DataFrame, **options) -> DataFrame:
    """`docs` with column ``notices`` (replacing any of that name): lines and paragraphs that are notices, and those in prose.

    What prose has is only added where no line or paragraph with it, or within it, is a
    notice of the same licence.
    """
    text = F.coalesce("text", F.lit(""))
    own = docs.withColumn("notices", licence_notices(text, **options))
    within = lambda a, b: a["passage"].contains(b["passage"]) | b["passage"].contains(a["passage"])
    known = lambda one: F.exists("notices", lambda other: (other["licence"] == one["licence"]) & within(other, one))
    return own.withColumn("notices", F.concat("notices", F.filter(notices_in_prose(text, **options), lambda one: ~known(one))))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the licences that its notices name, the best likeness, and the notices."""
    found = with_licences(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.array_sort(F.array_distinct("notices.licence")).alias("licences"),
        F.array_max("notices.likeness").alias("best_likeness"),
        "notices",
    )
