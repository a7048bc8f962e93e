"""Licence notices in texts, by Dice similarity of word pairs with notice templates.

A text is read as one run of words, so line breaks, comment marks and
neighbouring sentences do not matter. Wherever a telling word of a template
occurs, the stretch of the template's size that puts the word in its place is
compared with the template, both as sets of adjacent word pairs in lower case.
Stretches too short to reach the similarity are pruned by their size first.
Of overlapping finds the one that explains most of the text stays: word pairs
in common, less those on one side only. Everything is a DataFrame expression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.license_texts import LICENSE_TEXTS

SIMILARITY = 0.7

_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."

# By SPDX identifier: short licences as a whole, notices as licences recommend them or as they are commonly written,
# and the opening passages of long licences.
TEMPLATES = (
    *LICENSE_TEXTS,
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-1.0", _GNU.format("General Public License", "1")),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below."),
    ("LGPL-2.1", _GNU.replace("program", "library").format("Lesser General Public License", "2.1")),
    ("LGPL-2.0", _GNU.replace("program", "library").format("Library General Public License", "2")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) upon the creator and subsequent owner(s)"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
)


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _tokens(text: Column) -> Column:
    """array<struct(word, line)> of a text in lower case."""
    def of_line(line: Column, at: Column) -> Column:
        return F.transform(F.array_remove(F.split(line, r"[^\p{L}\p{N}]+"), ""), lambda w: F.struct(w.alias("word"), at.alias("line")))

    return F.flatten(F.transform(F.split(F.lower(text), "\n"), of_line))


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, license, similarity, line): every notice in the texts, with its best template.

    `line` is the line where the notice begins, from 0. Of equally good
    templates the most similar, the longest, then the first by identifier is given. Null and empty
    texts have no matches. Repeated rows give repeated results; other columns
    are not read.
    """
    known, anchors = [], {}
    for name, notice in dict.fromkeys(templates):
        words = _words(notice)
        pairs = list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))
        for word in _telling_words(pairs, similarity):
            anchors.setdefault(word, []).extend((len(known) + 1, at) for at, w in enumerate(words) if w == word)
        # 2 * least / (least + pairs) reaches the similarity only from this number of pairs on.
        least = math.ceil(len(pairs) * similarity / (2 - similarity) - 1e-9)
        known.append(F.struct(F.lit(name).alias("license"), F.lit(len(words)).alias("size"), F.lit(least).alias("least"), F.array(*map(F.lit, pairs)).alias("pairs")))
    known = F.array(*known)
    places = F.create_map(*(
        c for word, uses in anchors.items()
        for c in (F.lit(word), F.array(*(F.struct(F.lit(k).alias("template"), F.lit(at).alias("at")) for k, at in uses)))
    ))

    def compared(pairs: Column, tokens: Column, begin: Column, end: Column, template: Column) -> Column:
        stretch = F.array_distinct(F.slice(pairs, begin + 1, F.greatest(end - begin - 1, F.lit(0))))
        return _let(stretch, lambda s: _let(F.size(F.array_intersect(s, template["pairs"])), lambda common: F.struct(
            (F.size(s) + F.size(template["pairs"]) - 3 * common).alias("misfit"),
            (-2 * common / (F.size(s) + F.size(template["pairs"]))).alias("distance"),
            (-template["size"]).alias("size"), template["license"].alias("license"),
            begin.alias("begin"), end.alias("end"), tokens[begin]["line"].alias("line"),
        )))

    def found(tokens: Column) -> Column:
        following = F.slice(tokens, F.lit(2), F.size(tokens))
        pairs = F.zip_with(tokens, following, lambda a, b: F.concat_ws(" ", a["word"], b["word"]))
        at = F.filter(F.transform(tokens, lambda t, i: F.struct(i.alias("at"), places[t["word"]].alias("uses"))), lambda t: t["uses"].isNotNull())

        def stretch(t: Column, u: Column) -> Column:
            start = t["at"] - u["at"]
            end = F.least(start + F.element_at(known, u["template"])["size"], F.size(tokens))
            return F.struct(F.greatest(start, F.lit(0)).alias("begin"), end.alias("end"), u["template"].alias("template"))

        stretches = F.array_distinct(F.flatten(F.transform(at, lambda t: F.transform(t["uses"], lambda u: stretch(t, u)))))
        fitting = F.filter(stretches, lambda s: s["end"] - s["begin"] > F.element_at(known, s["template"])["least"])
        every = _let(pairs, lambda p: F.transform(fitting, lambda s: compared(p, tokens, s["begin"], s["end"], F.element_at(known, s["template"]))))
        near = F.array_sort(F.filter(every, lambda h: -h["distance"] >= similarity))
        none = F.array().cast("array<struct<misfit:int,distance:double,size:int,license:string,begin:int,end:int,line:int>>")
        return F.aggregate(
            near, none, lambda kept, h: F.when(F.exists(kept, lambda k: (k["begin"] < h["end"]) & (h["begin"] < k["end"])), kept).otherwise(F.concat(kept, F.array(h)))
        )

    telling = r"(?<![\p{L}\p{N}])" + _any_of(anchors) + r"(?![\p{L}\p{N}])"
    return (
        docs.select("doc_id", "text").where(F.lower("text").rlike(telling))
        .select("doc_id", F.explode(_let(_tokens(F.col("text")), found)).alias("hit"))
        .select("doc_id", "hit.license", (-F.col("hit.distance")).alias("similarity"), "hit.line")
    )


def _any_of(words: Iterable[str]) -> str:
    """A pattern for any of `words` that tries each common beginning once."""
    rest: dict[str, list[str]] = {}
    for word in sorted(words, reverse=True):
        rest.setdefault(word[:1], []).append(word[1:])
    return "(?:" + "|".join(first + _any_of(ends) if first else "" for first, ends in rest.items()) + ")"


def _telling_words(pairs: list[str], similarity: float) -> list[str]:
    """Words of which every stretch similar to a template holds at least one.

    The longest words are listed until a stretch made of the u pairs without
    them would stay below the threshold: 2u / (u + n) < t.
    """
    telling: list[str] = []
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (-len(w), w)):
        rest = sum(not set(telling) & set(p.split()) for p in pairs)
        if 2 * rest / (rest + len(pairs)) < similarity:
            break
        telling.append(word)
    return telling
