"""Licence notices found by their sentences.

A catalogue maps normalised licence sentences to identifiers, and a rule names
a licence by the identifiers it needs, in order.  Sentences of a text are looked
up in the catalogue, and the known ones are matched against the rules in text
order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.common import let, row_of

#: Identifier and wording of known licence sentences; wording is normalised before use.
SENTENCES = [
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions:"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software."),
    ("mit-name", "Released under the MIT License."),
    ("mit-name", "Licensed under the MIT License."),
    ("mit-name", "This project is licensed under the MIT License."),
    ("apache-name", "Licensed under the Apache License, Version 2.0."),
    ("apache-grant", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                     "except in compliance with the License."),
    ("gpl3-name", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl3-name", "Licensed under the GNU General Public License, version 3."),
    ("gpl-grant", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation, either version 3 of the "
                  "License, or (at your option) any later version."),
    ("gpl-no-warranty", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
                        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer."),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of "
                   "conditions and the following disclaimer in the documentation and/or other materials provided with "
                   "the distribution."),
    ("cc-by-nc-name", "Licensed under CC BY-NC 4.0."),
    ("cc-by-name", "Licensed under CC BY 4.0."),
    ("cc-by-sa-name", "Licensed under CC BY-SA 4.0."),
    ("bsd-endorse", "nor the names of its contributors may be used to endorse or promote products derived from this "
                    "software without specific prior written permission."),
    ("bsd-endorse", "nor the names of contributors may be used to endorse or promote products derived from this "
                    "software without specific prior written permission."),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                  "copies."),
    ("isc-grant", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee "
                  "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                  "copies."),
    # the stop in "v. 2.0" ends the sentence
    ("mpl-grant", "This Source Code Form is subject to the terms of the Mozilla Public License, v."),
    ("unlicense-grant", "This is free and unencumbered software released into the public domain."),
    ("cc0-grant", "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                  "neighboring rights to this software to the public domain worldwide."),
] + [
    (name, f"This {work} is free software{sign} you can redistribute it and/or modify it under the terms of the GNU "
           f"{kind}General Public License as published by the Free Software Foundation, either version {version} of the "
           "License, or (at your option) any later version.")
    for name, kind, version in (
        ("gpl-grant", "", "3"), ("gpl2-grant", "", "2"), ("lgpl3-grant", "Lesser ", "3"), ("lgpl21-grant", "Lesser ", "2.1"),
        ("agpl-grant", "Affero ", "3"))
    for work, sign in (("program", ":"), ("library", ";"))
] + [
    ("gpl-no-warranty", "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
                        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."),
] + [
    (name, f"{opening} the {title}.")
    for name, title in (
        ("isc-name", "ISC License"), ("mpl-name", "Mozilla Public License 2.0"), ("mpl-name", "Mozilla Public License, version 2.0"),
        ("gpl2-name", "GNU General Public License, version 2"), ("lgpl3-name", "GNU Lesser General Public License, version 3"),
        ("lgpl21-name", "GNU Lesser General Public License, version 2.1"),
        ("agpl-name", "GNU Affero General Public License, version 3"), ("unlicense-name", "Unlicense"),
        ("bsd2-name", "BSD 2-Clause License"), ("bsd3-name", "BSD 3-Clause License"))
    for opening in ("Licensed under", "Released under", "This work is licensed under", "This project is licensed under")
] + [("cc0-name", "Licensed under CC0 1.0."), ("cc0-name", "Released under CC0 1.0.")]

#: Licence and the sentence identifiers that its notice has, in this order; other text may stand between them.
#: A notice that goes on as a longer rule says has that rule's licence only.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-name"]),
    ("Apache-2.0", ["apache-name"]),
    ("Apache-2.0", ["apache-grant"]),
    ("GPL-3.0", ["gpl3-name"]),
    ("GPL-3.0", ["gpl-grant", "gpl-no-warranty"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-2-Clause", ["bsd2-name"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd3-name"]),
    ("GPL-2.0", ["gpl2-name"]),
    ("GPL-2.0", ["gpl2-grant", "gpl-no-warranty"]),
    ("LGPL-2.1", ["lgpl21-name"]),
    ("LGPL-2.1", ["lgpl21-grant", "gpl-no-warranty"]),
    ("LGPL-3.0", ["lgpl3-name"]),
    ("LGPL-3.0", ["lgpl3-grant", "gpl-no-warranty"]),
    ("AGPL-3.0", ["agpl-name"]),
    ("AGPL-3.0", ["agpl-grant", "gpl-no-warranty"]),
    ("ISC", ["isc-name"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-name"]),
    ("MPL-2.0", ["mpl-grant"]),
    ("Unlicense", ["unlicense-name"]),
    ("Unlicense", ["unlicense-grant"]),
    ("CC0-1.0", ["cc0-name"]),
    ("CC0-1.0", ["cc0-grant"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]),
    ("CC-BY-4.0", ["cc-by-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
]

#: A sentence ends at a stop before white space, or at a line without letters or digits, such as a bare comment mark.
SENTENCE_END = r"(?<=[.!?])[\x20\x09-\x0D]+|\n[^\p{L}\p{N}\n]*+\n"


def sentence_cut(sentences: list[tuple[str, str]]) -> str:
    """Pattern of the ends of sentences; a line that opens like a known sentence also ends what is before it."""
    openings = {tuple(re.findall(r"[^\W_]+", wording.lower())[:3]) for _, wording in sentences}
    gap = r"[^\p{L}\p{N}]++"
    known = "|".join(gap.join(opening) for opening in sorted(openings) if opening)
    # the holder's name before these words differs from notice to notice
    named = rf"(?<=[\p{{L}}\p{{N}}])[^\p{{L}}\p{{N}}]++(?=nor{gap}the{gap}names{gap}of)"
    return rf"(?i){SENTENCE_END}|{named}|\n(?=[^\p{{L}}\p{{N}}\n]*+(?:{known})(?![\p{{L}}\p{{N}}]))"


def sentence_key(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces; comment marks, line breaks and punctuation go."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def known_sentences(text: Column, sentences: list[tuple[str, str]]) -> Column:
    """Identifiers of the catalogue's sentences in ``text``, in text order.

    A sentence that runs over several lines and isn't known as a whole is also
    tried line by line, so a notice after a line without a stop is found.
    """
    keys = {" ".join(re.findall(r"[^\W_]+", wording.lower())): name for name, wording in sentences}
    catalogue = F.map_from_arrays(F.lit(list(keys)), F.lit(list(keys.values())))
    named = lambda part: F.try_element_at(catalogue, sentence_key(part))

    def names(part: Column) -> Column:
        lines = F.when(part.contains("\n"), F.transform(F.split(part, "\n"), named)).otherwise(
            F.array(F.lit(None).cast("string")))
        return let(named(part), lambda whole: F.when(whole.isNotNull(), F.array(whole)).otherwise(lines))

    return F.array_compact(F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), sentence_cut(sentences)), names)))


def matched_rules(sentence_ids: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """Sorted names of the rules whose identifiers all occur in ``sentence_ids`` in the rule's order."""
    def matches(needed: list[str]) -> Column:
        wanted, n = F.array(*[F.lit(x) for x in needed]), len(needed)
        longer = [ids[n] for _, ids in rules if len(ids) > n and ids[:n] == needed]

        def step(found: Column, x: Column) -> Column:
            found_next = F.when(F.get(wanted, found) == x, found + 1)
            if longer:  # the next notice's opening settles this one
                found_next = found_next.when((found == n) & x.isin(longer), 0).when((found == n) & (x == needed[0]), n + 1)
            return found_next.otherwise(found)

        return F.aggregate(sentence_ids, F.lit(0), step) >= n

    found = F.array(*[F.when(matches(needed), F.lit(name)) for name, needed in rules])
    return F.when(F.size(sentence_ids) == 0, F.array().cast("array<string>")).otherwise(
        F.array_sort(F.array_distinct(F.array_compact(found))))


def scan_licenses(
    docs: DataFrame, carry: list[str] | None = None, sentences: list[tuple[str, str]] | None = None,
    rules: list[tuple[str, list[str]]] | None = None,
) -> DataFrame:
    """``row`` (the carried columns), ``sentence_ids`` in text order and the sorted ``licenses`` of every document.

    Documents without a notice, and NULL or empty texts, get empty arrays.
    Repeated rows are scanned alike.
    """
    found = docs.select(row_of(docs, carry), let(
        known_sentences(docs["text"], sentences or SENTENCES),
        lambda ids: F.struct(ids.alias("sentence_ids"), matched_rules(ids, rules or RULES).alias("licenses")),
    ).alias("found"))
    return found.select("row", "found.*")
