"""Recognise licences by the sentences that state them.

Texts are normalised, with marks where sentences and lines end.  Sentences known from licence texts that
stand between two marks become identifiers, and each document's sequence of identifiers is matched with
ordered rules.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifiers and the sentences that they stand for.
SENTENCES = [
    ("mit-name", "Released under the MIT License."),
    ("mit-name", "Licensed under the MIT License."),
    ("mit-name", "This project is licensed under the MIT License."),
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("apache-2-name", "Licensed under the Apache License, Version 2.0."),
    ("apache-2-name", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("apache-use", "you may not use this file except in compliance with the License."),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."),
    ("bsd-endorse", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("gpl-3-name", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-grant", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("cc-by-4-name", "Licensed under CC BY 4.0."),
    ("cc-by-4-name", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa-4-name", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc-4-name", "Licensed under CC BY-NC 4.0."),
    ("cc0-name", "Released under CC0 1.0."),
    ("gpl-2-grant", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("lgpl-grant", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("agpl-grant", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("mpl-2-name", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("unlicense-name", "This is free and unencumbered software released into the public domain."),
    ("bsl-name", "Distributed under the Boost Software License, Version 1.0."),
]

#: Licences by their identifier sequences.  The first rule that fits a run of sentences takes it.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-name"]),
    ("Apache-2.0", ["apache-2-name", "apache-use"]),
    ("Apache-2.0", ["apache-2-name"]),
    ("GPL-3.0-or-later", ["gpl-grant"]),
    ("GPL-3.0-only", ["gpl-3-name"]),
    ("CC-BY-4.0", ["cc-by-4-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-name"]),
    ("CC0-1.0", ["cc0-name"]),
    ("GPL-2.0-or-later", ["gpl-2-grant"]),
    ("LGPL-2.1-or-later", ["lgpl-grant"]),
    ("AGPL-3.0-or-later", ["agpl-grant"]),
    ("MPL-2.0", ["mpl-2-name"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense-name"]),
    ("BSL-1.0", ["bsl-name"]),
]
# Source files often name their licence by a tag alone.
_NAMES = sorted({name for name, _ in RULES})
SENTENCES += [(f"tag-{name}", f"SPDX-License-Identifier: {name}") for name in _NAMES]
RULES += [(name, [f"tag-{name}"]) for name in _NAMES]


def normalised(sentence: Column) -> Column:
    """Lower-case words, numbers and dots inside them, with single spaces; list marks and comment signs go."""
    plain = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+|\.(?!\p{N})", " ")
    return F.trim(F.regexp_replace(plain, " +", " "))


def marked(text: Column) -> Column:
    """A text normalised like a sentence, with a line break wherever a sentence or a line may end.

    Sentences end at . : ; ! ? before white space.  Lines without letters and numbers, such as bare comment
    signs, are blank and leave two line breaks.
    """
    lines = F.regexp_replace(F.concat(F.lit("\n"), text, F.lit("\n")), r"(?<=[.:;!?])\s+|\R", "\n")
    plain = F.regexp_replace(F.lower(lines), r"[^\p{L}\p{N}.\n]+|\.(?!\p{N})", " ")
    return F.regexp_replace(F.regexp_replace(plain, " +", " "), " ?\n ?", "\n")


def any_of(known: list[str]) -> str:
    """A pattern for normalised sentences in a marked text: whole lines or sentences, or runs of them without a blank line."""
    longest_first = sorted(known, key=lambda s: (-len(s), s))
    return r"(?<=\n)(?:" + "|".join(s.replace(".", "[.]").replace(" ", "[ \n]") for s in longest_first) + r")(?=\n)"


def find_licences(docs: DataFrame, known: list[tuple[str, str]] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """One row per document: doc_id, licences (distinct, in order of name), sentence_ids (in text order), unmatched.

    ``unmatched`` lists sentence identifiers that no rule took, which points to an incomplete or altered
    licence.  A known sentence counts on lines of its own whatever stands around them, and when it is
    wrapped.  Texts without known sentences, null ones too, have empty lists.  doc_id may repeat or be null.
    Other columns are ignored.
    """
    table = docs.sparkSession.createDataFrame(known, "id string, sentence string").select("id", normalised(F.col("sentence")).alias("s"))
    ids = {row.s: row.id for row in table.collect()}
    names = F.create_map(*[F.lit(x) for pair in ids.items() for x in pair])
    hits = F.regexp_extract_all(marked(F.coalesce("text", F.lit(""))), F.lit(any_of(list(ids))), F.lit(0))
    rows = docs.select("doc_id", F.transform(hits, lambda s: F.element_at(names, F.translate(s, "\n", " "))).alias("sentence_ids"))

    left, taken = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" ")), []
    for n, (_, ids) in enumerate(rules):
        rows = rows.withColumn("left", left if n == 0 else F.col("left"))
        run = "  ".join(ids)
        taken.append(F.col(f"rule{n}"))
        rows = rows.withColumn(f"rule{n}", F.contains("left", F.lit(f" {run} "))).withColumn("left", F.replace("left", F.lit(f" {run} "), F.lit("")))
    names = F.array(*[F.when(t, F.lit(name)) for t, (name, _) in zip(taken, rules, strict=True)])
    return rows.select("doc_id", F.array_sort(F.array_distinct(F.array_compact(names))).alias("licences"), "sentence_ids",
                       F.array_remove(F.split(F.trim("left"), " +"), "").alias("unmatched"))
