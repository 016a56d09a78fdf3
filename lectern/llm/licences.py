"""Recognise licences from their sentences.

A text is cut into sentences, each is normalised (lower case, only letters and
digits, single spaces) and looked up among known licence sentences. What
remains is a short sequence of identifiers, in which ordered rules look for
whole licences: the first rule whose identifiers stand together in the sequence
names a licence and uses them up, as often as they occur. Licences have their
SPDX names, and "BSD" where a notice doesn't say which. Identifiers that no rule uses are reported,
so that an incomplete or unknown licence can be seen.

Everything is one projection over the text, without a shuffle. Null and empty
texts and texts without a licence sentence give no row; a repeated row gives a
row each time.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalised(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower().replace("licence", "license")).strip()


# Licence sentences by identifier, as the licences and their usual notices have them.
_SENTENCES = {
    "ApacheNotice": ["Licensed under the Apache License, Version 2.0.",
                     'Licensed under the Apache License, Version 2.0 (the "License");'],
    "ApacheCompliance": ["you may not use this file except in compliance with the License."],
    "ApacheCopy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                   "You may obtain a copy of the License at"],
    "MITNotice": ["Released under the MIT License.", "Licensed under the MIT License.",
                  "This project is licensed under the MIT License."],
    "MITPermission": ["Permission is hereby granted, free of charge, to any person obtaining a copy of "
                      'this software and associated documentation files (the "Software"), to deal in the '
                      "Software without restriction, including without limitation the rights to use, copy, "
                      "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
                      "and to permit persons to whom the Software is furnished to do so, subject to the "
                      "following conditions:"],
    "MITInclusion": ["The above copyright notice and this permission notice shall be included in all "
                     "copies or substantial portions of the Software."],
    "ISCPermission": ["Permission to use, copy, modify, and/or distribute this software for any purpose "
                      "with or without fee is hereby granted, provided that the above copyright notice "
                      "and this permission notice appear in all copies."],
    "BSDPermission": ["Redistribution and use in source and binary forms, with or without modification, "
                      "are permitted provided that the following conditions are met:"],
    "BSDSource": ["Redistributions of source code must retain the above copyright notice, this list of "
                  "conditions and the following disclaimer."],
    "BSDBinary": ["Redistributions in binary form must reproduce the above copyright notice, this list of "
                  "conditions and the following disclaimer in the documentation and/or other materials "
                  "provided with the distribution."],
    "BSDEndorsement": [f"Neither the name of {holder} nor the names of its contributors may be used to endorse or "
                       "promote products derived from this software without specific prior written permission."
                       for holder in ("the copyright holder", "the author", "the project", "the organization")],
    "BSDNotice": ["Licensed under the BSD License."],
    "BSD2Notice": ["Licensed under the 2-Clause BSD License."],
    "BSD3Notice": ["Licensed under the 3-Clause BSD License."],
    "MPLNotice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "PublicDomain": ["This is free and unencumbered software released into the public domain."],
}
_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License",
        "AGPL": "GNU Affero General Public License"}
_GNU_VERSIONS = {"2": "2.0", "2.1": "2.1", "3": "3.0"}
_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")
_SPDX = ("MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "GPL-2.0-only",
         "GPL-3.0-only", "GPL-2.0-or-later", "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-3.0-only",
         "AGPL-3.0-only", "CC0-1.0")

# Ordered rules: identifiers that have to stand together, and the licence they mean.
_RULES = [
    (["ApacheNotice", "ApacheCompliance", "ApacheCopy"], "Apache-2.0"),
    (["ApacheNotice", "ApacheCompliance"], "Apache-2.0"),
    (["ApacheNotice"], "Apache-2.0"),
    (["MITPermission", "MITInclusion"], "MIT"),
    (["MITNotice"], "MIT"),
    (["ISCPermission"], "ISC"),
    (["BSDPermission", "BSDSource", "BSDBinary", "BSDEndorsement"], "BSD-3-Clause"),
    (["BSDPermission", "BSDSource", "BSDBinary"], "BSD-2-Clause"),
    (["BSD3Notice"], "BSD-3-Clause"),
    (["BSD2Notice"], "BSD-2-Clause"),
    (["BSDNotice"], "BSD"),
    (["MPLNotice"], "MPL-2.0"),
    (["PublicDomain"], "Unlicense"),
]


def licence_texts() -> list[tuple[str, str]]:
    """Licence sentences with their identifiers, cut where texts are cut."""
    out = [(s, name) for name, group in _SENTENCES.items() for s in group]
    for short, full in _GNU.items():
        # What comes before, "This program is free software:", is a sentence that names no licence.
        grant = (f"you can redistribute it and/or modify it under the terms of the {full} as published by "
                 "the Free Software Foundation")
        out.append((f"{grant};", f"{short}Terms"))
        for v, full_version in _GNU_VERSIONS.items():
            for start in ("This work is licensed under the", "Licensed under the",
                          "This program is licensed under the"):
                out.append((f"{start} {full}, version {v}.", f"{short}-{full_version}-only"))
            out.append((f"{grant}, {_or_later(v)}", f"{short}-{full_version}-or-later"))
    out += [(_or_later(v), f"Version{v}OrLater") for v in _GNU_VERSIONS]
    for kind in _CREATIVE_COMMONS:
        for v in _CREATIVE_COMMONS_VERSIONS:
            for start in ("Licensed under", "This work is licensed under"):
                out.append((f"{start} CC {kind} {v}.", f"CC-{kind}-{v}"))
    return out + [(f"SPDX-License-Identifier: {name}", f"SPDX-{name}") for name in _SPDX]


def _or_later(version: str) -> str:
    return f"either version {version} of the License, or (at your option) any later version."


def known_sentences() -> dict[str, str]:
    """Identifiers by normalised sentence."""
    return {normalised(s): name for s, name in licence_texts()}


def licence_rules() -> list[tuple[list[str], str]]:
    """The ordered rules, with those for GNU notices and for identifiers that name their licence."""
    own = {name for name in known_sentences().values()
           if name.startswith(("GPL-", "LGPL-", "AGPL-", "CC-", "SPDX-"))}
    # Notices of versions 2 and 2.1 have a semicolon before the version, so it stands apart.
    apart = [([f"{short}Terms", f"Version{v}OrLater"], f"{short}-{full}-or-later")
             for short in _GNU for v, full in _GNU_VERSIONS.items()]
    return _RULES + apart + [([name], name.removeprefix("SPDX-")) for name in sorted(own)]


# Each known sentence has one of these, so texts without any are not cut into sentences.
SIGNS = ("license", "licence", "permission", "redistribution", "public domain")

# A sentence ends at its stop, at an empty line, and where a line begins like a licence notice.
# The stop in "v. 2.0" ends none.
_BOUNDARY = (r"(?<=[.!?;:])(?!(?<=\b[Vv]\.)[^A-Za-z0-9]+[0-9])\s+|\n\s*\n|\n(?=[^A-Za-z\n]*(?:Licen[cs]ed|Released|Permission|Redistribution"
             r"|This|The above|You may|SPDX)\b)")


def _word_sequence(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.replace(F.lower(sentence), F.lit("licence"), F.lit("license")),
                                   "[^a-z0-9]+", " "))


def licence_sentences(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order."""
    known = F.create_map(*[F.lit(x) for pair in known_sentences().items() for x in pair])
    lower = F.lower(text)
    possible = F.contains(lower, F.lit(SIGNS[0]))
    for sign in SIGNS[1:]:
        possible = possible | F.contains(lower, F.lit(sign))
    # A colon also ends "SPDX-License-Identifier:", which belongs to the name after it.
    whole = F.regexp_replace(text, r"(?i)(SPDX-License-Identifier):\s*", "$1 ")
    found = F.transform(F.split(whole, _BOUNDARY), lambda s: known[_word_sequence(s)])
    return F.when(possible, F.filter(found, lambda s: s.isNotNull()))


def find_licences(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Documents with licence sentences: key, licences, sentences (identifiers), unused (identifiers)."""
    rules = F.array(*[F.struct(F.lit("," + ",,".join(ids) + ",").alias("ids"), F.lit(name).alias("name"))
                      for ids, name in licence_rules()])
    start = F.struct(F.concat(F.lit(","), F.array_join("sentences", ",,"), F.lit(",")).alias("left"),
                     F.array().cast("array<string>").alias("names"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["ids"])
        return F.struct(
            F.replace(state["left"], rule["ids"], F.lit(",;,")).alias("left"),
            F.when(hit, F.array_append(state["names"], rule["name"]))
            .otherwise(state["names"]).alias("names"))

    found = (documents.select(F.col(key).alias(key), licence_sentences(F.col(text)).alias("sentences"))
             .where(F.size("sentences") > 0)
             .withColumn("state", F.aggregate(rules, start, apply)))
    unused = F.filter(F.split("state.left", "[,;]+"), lambda s: s != "")
    return found.select(key, F.array_distinct("state.names").alias("licences"), "sentences",
                        unused.alias("unused"))
