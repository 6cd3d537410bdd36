"""Licences of documents, recognised by whole sentences in order.

A text is cut into sentences, each is normalised and looked up among known
licence sentences, and the sequence of their ids is matched against rules. It all
happens in expressions of the scan that reads the documents, without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.quality_rules import let

# Id and wording of each known sentence, as the licences state them. A word ``*`` stands for any words, or
# none, such as the holder's name. At most one in a sentence, so that matching takes linear time.
SENTENCES = (
    ("mit-name", "Released under the MIT License"),
    ("mit-name", "Licensed under the MIT License"),
    ("mit-name", "This * is licensed under the MIT License"),
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("mit-notice", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("apache-name", "Licensed under the Apache License, Version 2.0"),
    ("apache-name", "Licensed under the Apache License, Version 2.0 (the \"License\")"),
    ("apache-name", "This * is licensed under the Apache License, Version 2.0"),
    ("apache-use", "you may not use this file except in compliance with the License"),
    ("gpl3-name", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl3-name", "Licensed under the GNU General Public License, version 3"),
    ("gpl-terms", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("gpl2-terms", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version"),
    ("lgpl21-terms", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version"),
    ("lgpl3-terms", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("agpl3-terms", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("zlib-grant", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("bsd-names", "* nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-names", "The name of * may not be used to endorse or promote products derived from this software without specific prior written permission"),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl-terms", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc-name", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc-name", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-name", "Licensed under CC BY 4.0"),
    ("cc-by-name", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa-name", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa-name", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
)

# Licences that an SPDX line may name, also with "-only", "-or-later" or "+" after the name.
SPDX_NAMES = (
    "0BSD", "AGPL-3.0", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0",
    "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "CDDL-1.0", "EPL-1.0", "EPL-2.0", "EUPL-1.2", "GPL-2.0", "GPL-3.0",
    "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "OFL-1.1", "PostgreSQL", "Unlicense", "Zlib",
)
SPDX_LINE = "spdx license identifier"

# Licence and the sentences that state it, in this order; others may stand between them.
RULES = (
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-name",)),
    ("GPL-3.0", ("gpl3-name",)),
    ("GPL-3.0", ("gpl-terms",)),
    ("GPL-2.0", ("gpl2-terms",)),
    ("LGPL-2.1", ("lgpl21-terms",)),
    ("LGPL-3.0", ("lgpl3-terms",)),
    ("AGPL-3.0", ("agpl3-terms",)),
    ("Zlib", ("zlib-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("MPL-2.0", ("mpl-terms",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-name",)),
    ("CC-BY-4.0", ("cc-by-name",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-name",)),
    *((name, (f"spdx-{name}",)) for name in SPDX_NAMES),
)
# A licence whose rule holds makes the rules of these licences void: its text contains theirs.
REPLACES = {"BSD-3-Clause": "BSD-2-Clause"}

# Every known sentence holds one of these, so texts with none of them need no look at their sentences.
SIGNS = ("licen", "redistribut", "permission")
# A sentence ends at a mark followed by white space; a comma starts the second half of common notices.
ENDS = r"[.;:!?]+(?:[\s*/#]+|$)|(?<=\"License\"\)),?[ ]"


def normal(text: Column) -> Column:
    """Lower-cased words and numbers, single spaces between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def plain(text: str) -> str:
    """As ``normal``, for a known wording."""
    return " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())


def spdx_parts(expression: Column) -> Column:
    """The licences a normalised SPDX expression names, each as a sentence; exceptions after "with" are left out."""
    names = F.split(F.regexp_replace(expression, r" with .*?(?= and | or |$)", ""), r" (?:and|or(?! later)) ")
    return F.transform(names, lambda name: F.concat(F.lit(f"{SPDX_LINE} "), name))


def sentence_ids(text: Column) -> Column:
    """Ids of the known sentences of a text, in order, for sentences that may run over several lines.

    A known sentence with a mark inside is cut there like the text, so the pieces that follow its first are joined again.
    """
    wordings = {f"{SPDX_LINE} {plain(name + end)}": f"spdx-{name}" for name in SPDX_NAMES for end in ("", "-only", "-or-later")}
    heads, patterns = {}, []
    for i, sentence in SENTENCES:
        if "*" in sentence:
            before, after = (plain(part) for part in sentence.split("*"))
            patterns.append((f"^{before + ' ' if before else ''}(?:.* )?{after}$", i))
            continue
        pieces = [piece for piece in map(plain, re.split(ENDS, sentence)) if piece]
        wordings[" ".join(pieces)] = i
        if len(pieces) > 1:
            heads.setdefault(len(pieces), set()).add(pieces[0])
    ids = F.create_map(*[F.lit(x) for pair in wordings.items() for x in pair])

    def whole(pieces: Column) -> Column:
        def joined(s: Column, i: Column) -> Column:
            after_spdx = F.get(pieces, i - 1) == SPDX_LINE
            sentence = s
            for size, first in heads.items():
                sentence = F.when(s.isin(*sorted(first)), F.array_join(F.slice(pieces, i + 1, F.lit(size)), " ")).otherwise(sentence)
            return F.when(after_spdx, spdx_parts(s)).otherwise(F.array(sentence))
        return F.flatten(F.transform(pieces, joined))

    def id_of(s: Column) -> Column:
        return F.coalesce(F.try_element_at(ids, s), *[F.when(s.rlike(pattern), F.lit(i)) for pattern, i in patterns])

    known = "|".join(pattern for pattern, _ in patterns)
    found = F.filter(let(F.transform(F.split(text, ENDS), normal), whole), lambda s: s.isin(*wordings) | s.rlike(known))
    return F.transform(found, id_of)


def matches(ids: Column) -> Column:
    """Licences whose rules the ids fulfil, sorted."""
    line = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    held = {}
    for name, sentences in RULES:
        test = line.rlike(".*".join(f" {re.escape(s)} " for s in sentences))
        held[name] = held[name] | test if name in held else test
    for name, other in REPLACES.items():
        held[other] = held[other] & ~held[name]
    return F.array_compact(F.array(*[F.when(held[name], F.lit(name)) for name in sorted(held)]))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences each document states.

    Returns ``doc_id``, ``licenses`` (sorted names, empty if none), ``sentences`` (ids of
    the known sentences, in order) and ``n_licenses``, one row per row of ``docs``. A null
    text counts as empty. Sentences are read twice, across line breaks and line
    by line, since a notice may follow a line that has no full stop.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    both = let(text, lambda t: let(
        F.array(sentence_ids(F.regexp_replace(F.regexp_replace(
            t, r"\n[ \t*/#]*(?=\n)", "."), r"\n[\s*/#]*", " ")), sentence_ids(F.regexp_replace(t, "\n", ".\n"))),
        lambda x: F.struct(
            F.array_sort(F.array_union(matches(x[0]), matches(x[1]))).alias("licenses"),
            F.when(F.size(x[0]) >= F.size(x[1]), x[0]).otherwise(x[1]).alias("sentences"))))
    none = F.from_json(F.lit('{"licenses":[],"sentences":[]}'), "licenses array<string>, sentences array<string>")
    signs = F.lower(text).rlike("|".join(SIGNS))
    return (docs.select("doc_id", F.explode(F.array(F.when(signs, both).otherwise(none))).alias("found"))
            .select("doc_id", "found.licenses", "found.sentences", F.size("found.licenses").alias("n_licenses")))
