"""Licence statements in texts, recognised sentence by sentence.

Every sentence is normalised and looked up in a table of known licence
sentences.  The identifiers found, in text order, are then matched against
rules: each names a licence and the sentences that grant it, in their order.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import map_rows

#: Names under which notices grant a licence, in normalised form (see :func:`normalise`).
NAMES = {
    "Apache-2.0": ("apache license version 2.0", "apache license 2.0", "apache license v2.0", "apache 2.0 license", "apache 2.0"),
    "MIT": ("mit license", "mit"),
    "ISC": ("isc license", "isc"),
    "BSD-2-Clause": ("bsd 2 clause license", "2 clause bsd license", "simplified bsd license"),
    "BSD-3-Clause": ("bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"),
    "GPL-2.0-only": ("gnu general public license version 2", "gnu general public license v2.0", "gnu gpl v2", "gplv2", "gpl 2.0"),
    "GPL-3.0-only": ("gnu general public license version 3", "gnu general public license v3.0", "gnu gpl v3", "gplv3", "gpl 3.0"),
    "LGPL-2.1-only": ("gnu lesser general public license version 2.1", "gnu lesser general public license v2.1", "gnu lgpl v2.1", "lgplv2.1", "lgpl 2.1"),
    "LGPL-3.0-only": ("gnu lesser general public license version 3", "gnu lesser general public license v3.0", "gnu lgpl v3", "lgplv3", "lgpl 3.0"),
    "AGPL-3.0-only": ("gnu affero general public license version 3", "gnu affero general public license v3.0", "gnu agpl v3", "agplv3", "agpl 3.0"),
    "MPL-2.0": ("mozilla public license version 2.0", "mozilla public license v 2.0", "mozilla public license 2.0", "mpl 2.0"),
    "EPL-1.0": ("eclipse public license version 1.0", "eclipse public license v1.0", "eclipse public license 1.0", "epl 1.0"),
    "EPL-2.0": ("eclipse public license version 2.0", "eclipse public license v2.0", "eclipse public license v 2.0", "eclipse public license 2.0", "epl 2.0"),
    "CC0-1.0": ("cc0 1.0 universal", "cc0 1.0", "cc0 license", "cc0"),
    "Unlicense": ("unlicense",),
    "CC-BY-4.0": ("creative commons attribution 4.0 international license", "cc by 4.0 license", "cc by 4.0"),
    "CC-BY-SA-4.0": ("creative commons attribution sharealike 4.0 international license", "cc by sa 4.0 license", "cc by sa 4.0"),
    "CC-BY-NC-4.0": ("creative commons attribution noncommercial 4.0 international license", "cc by nc 4.0 license", "cc by nc 4.0"),
}
_GRANTED = ("licensed", "released", "distributed", "available", "made available", "published", "provided")
_NOTICES = {
    f"{licence.lower()}-notice": (
        f"spdx license identifier {licence}",
        *(f"{verb} under {lead}{name}" for verb in _GRANTED for lead in ("", "the ", "the terms of the ") for name in names),
    )
    for licence, names in NAMES.items()
}

#: GNU licences: kind, version and date of the full text.
_GNU = {
    "GPL-2.0": ("general", "2", "june 1991"),
    "GPL-3.0": ("general", "3", "29 june 2007"),
    "LGPL-2.1": ("lesser general", "2.1", "february 1999"),
    "LGPL-3.0": ("lesser general", "3", "29 june 2007"),
    "AGPL-3.0": ("affero general", "3", "19 november 2007"),
}


def _gnu_sentences() -> dict[str, str]:
    found = {}
    for licence, (kind, version, date) in _GNU.items():
        key = licence.lower().removesuffix(".0")
        found[f"{key}-title"] = f"gnu {kind} public license version {version} {date}"
        found[f"{key}-free"] = (
            f"free software you can redistribute it and or modify it under the terms of the gnu {kind} public license as "
            f"published by the free software foundation either version {version} of the license or at your option any later version"
        )
        found[f"spdx-{key}-later"] = f"spdx license identifier {licence} or later"
    return found


def _gnu_rules() -> list[tuple[str, tuple[str, ...]]]:
    rules = []
    for licence in _GNU:
        key = licence.lower().removesuffix(".0")
        rules += [(f"{licence}-only", (f"{key}-title",)), (f"{licence}-or-later", (f"spdx-{key}-later",))]
        # Full texts end with the notice to be put into programs.
        for notice in (f"{key}-free", f"{key}-program"):
            rules += [(f"{licence}-or-later", ids) for ids in ((notice,), (f"{key}-title", notice))]
    return rules


#: Known sentences by identifier, one or several, in normalised form; of equal ones the last counts.
SENTENCES = _NOTICES | _gnu_sentences() | {
    "isc-grant": tuple(
        f"permission to use copy modify and {either}distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies"
        for either in ("or ", "")
    ),
    "mpl-2-form": "this source code form is subject to the terms of the mozilla public license v 2.0",
    "mpl-2-title": "mozilla public license version 2.0 1 definitions",
    "epl-1-title": "eclipse public license v 1.0 the accompanying program is provided under the terms of this eclipse public license agreement",
    "epl-2-title": "eclipse public license v 2.0 the accompanying program is provided under the terms of this eclipse public license agreement",
    "cc0-title": "creative commons legal code cc0 1.0 universal",
    "cc0-waiver": "waived all copyright and related or neighboring rights",
    "unlicense-grant": "free and unencumbered software released into the public domain",
    "bsd-endorse-author": "the name of the author may not be used to endorse or promote products derived from this software "
    "without specific prior written permission",
    "apache-2-short": "licensed under the apache license version 2.0",
    "apache-2-defined": "licensed under the apache license version 2.0 the license",
    "apache-2-compliance": "you may not use this file except in compliance with the license",
    "apache-2-copy": "you may obtain a copy of the license at http www.apache.org licenses license 2.0",
    "mit-short": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including without "
    "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
    "and to permit persons to whom the software is furnished to do so subject to the following conditions the above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "gpl-3-work": "this work is licensed under the gnu general public license version 3",
    "gpl-3-program": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation either version 3 of the license or at your "
    "option any later version",
    "gpl-2-program": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation either version 2 of the license or at your "
    "option any later version",
    "gpl-warranty": "this program is distributed in the hope that it will be useful but without any warranty without "
    "even the implied warranty of merchantability or fitness for a particular purpose",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission",
    "cc-by-nc-4": "licensed under cc by nc 4.0",
    "cc-by-4": "licensed under cc by 4.0",
    "cc-by-sa-4": "licensed under cc by sa 4.0",
}

#: Licences by the sentences that must follow one another; longer rules win.
RULES = (
    *((licence, (f"{licence.lower()}-notice",)) for licence in NAMES),
    *_gnu_rules(),
    ("ISC", ("isc-grant",)),
    ("MPL-2.0", ("mpl-2-form",)),
    ("MPL-2.0", ("mpl-2-title",)),
    ("EPL-1.0", ("epl-1-title",)),
    ("EPL-2.0", ("epl-2-title",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("Unlicense", ("unlicense-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorse-author")),
    ("Apache-2.0", ("apache-2-short", "apache-2-compliance", "apache-2-copy")),
    ("Apache-2.0", ("apache-2-defined", "apache-2-compliance", "apache-2-copy")),
    ("Apache-2.0", ("apache-2-short",)),
    ("Apache-2.0", ("apache-2-defined",)),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-licensed",)),
    ("GPL-3.0-or-later", ("gpl-3-program", "gpl-warranty")),
    ("GPL-3.0-or-later", ("gpl-3-program",)),
    ("GPL-3.0-only", ("gpl-3-work",)),
    ("GPL-2.0-or-later", ("gpl-2-program", "gpl-warranty")),
    ("GPL-2.0-or-later", ("gpl-2-program",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
)

#: A sentence ends at a stop before white space, and at a line break that ends
#: a paragraph; other line breaks may be wrapping.  What a notice is about, and
#: where to read more, are cut off like sentences.
_ENDS = re.compile(
    r"(?<=[.!?;:])\s+|\n\s*\n"
    rf"|(?:(?<=\bis)|(?<=\bare))\s+(?=(?:{'|'.join(_GRANTED).replace(' ', r'\s+')})\s+under\b|free\s+(?:software|and\s+unencumbered)\b)"
    r"|[\s(]+(?=(?:see|which)\s)",
    re.IGNORECASE,
)
#: Wording with names of holders or works, and the known wording in its place.
_VARIABLE = (
    (
        re.compile(r"\bneither\s+the\s+names?\s+of\s.{1,200}?\snor\s+the\s+names\s+of\s+(?:(?:its|any|other)\s+)*contributors\b", re.IGNORECASE | re.DOTALL),
        "neither the name of the copyright holder nor the names of its contributors",
    ),
    (
        re.compile(r"\bwaived\s+all\s+copyright\s+and\s+related\s+or\s+neighbou?ring\s+rights\s+to\b", re.IGNORECASE),
        "\n\nwaived all copyright and related or neighboring rights\n\n",
    ),
)
_NO_WORD = re.compile(r"[^\w.]+|\.(?!\w)|(?<!\w)\.")


def normalise(sentence: str) -> str:
    """Lower case, with single spaces in place of everything between words."""
    return " ".join(_NO_WORD.sub(" ", sentence.lower()).replace("licence", "license").split())


class Sentences:
    """Finds known sentences in a text, also where wrapping or stops cut them."""

    def __init__(self, sentences: dict[str, str | tuple[str, ...]]):
        self.known = {
            normalise(text): name for name, texts in sentences.items() for text in ([texts] if isinstance(texts, str) else texts)
        }
        # What may be left of a known sentence once its first words are read.
        self.open = {" ".join(words[:n]) for words in map(str.split, self.known) for n in range(1, len(words))}
        openings = sorted({r"[\W_]+".join(map(re.escape, text.split()[:2])) for text in self.known})
        self.cues = re.compile("|".join(openings), re.IGNORECASE)

    def find(self, text: str) -> list[str]:
        if not self.cues.search(text):
            return []
        for wording, known in _VARIABLE:
            text = wording.sub(known, text)
        parts = [p for chunk in _ENDS.split(text) for p in map(normalise, chunk.split("\n")) if p]
        found, at = [], 0
        while at < len(parts):
            joined, end, name = parts[at], at + 1, self.known.get(parts[at])
            while joined in self.open and end < len(parts):
                joined, end = f"{joined} {parts[end]}", end + 1
                name = self.known.get(joined, name)
            if name:
                found.append(name)
                at = end if self.known.get(joined) else at + 1
            else:
                at += 1
        return found


def match_rules(found: list[str], rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> list[str]:
    """Licences whose sentences follow one another in ``found``, each once, in text order."""
    ordered = sorted(rules, key=lambda rule: -len(rule[1]))
    licences, at = [], 0
    while at < len(found):
        name, size = next(
            ((name, len(ids)) for name, ids in ordered if tuple(found[at : at + len(ids)]) == ids), (None, 1)
        )
        if name and name not in licences:
            licences.append(name)
        at += size
    return licences


def scan_licences(docs: DataFrame, sentences: dict[str, str | tuple[str, ...]] = SENTENCES, rules=RULES) -> DataFrame:
    """``doc_id, sentence_ids array<string>, licences array<string>``, one row per input row.

    Missing, empty and unlicensed texts have empty lists.  Repeated rows are
    scanned like any other; columns besides ``doc_id`` and ``text`` are ignored.
    """

    def start():
        known = Sentences(sentences)

        def scan(doc_id, text):
            found = known.find(text or "")
            return [(doc_id, found, match_rules(found, rules))]

        return scan

    names = pa.list_(pa.string())
    schema = pa.schema([("doc_id", pa.int64()), ("sentence_ids", names), ("licences", names)])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_rows(rows, ["doc_id", "text"], "doc_id long, sentence_ids array<string>, licences array<string>", schema, start)
