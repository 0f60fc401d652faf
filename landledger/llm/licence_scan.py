"""Recognising licences by their sentences.

A text is cut into sentences; each is reduced to its words and looked up among the
known licence sentences, if need be without its lead-in and the name of its organisation.  A licence is found where
the identifiers of the known sentences, in the order of the text, hold one of its rules: a
rule lists identifiers that must follow each other, other text in between being allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Known sentences by identifier, reduced to lower-case words and numbers.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-notice-2": "licensed under the mit license",
    "mit-name": "the mit license",
    "mit-name-2": "mit license",
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
        " and associated documentation files the software to deal in the software without restriction"
        " including without limitation the rights to use copy modify merge publish distribute sublicense"
        " and or sell copies of the software and to permit persons to whom the software is furnished to"
        " do so subject to the following conditions"
    ),
    "mit-condition": (
        "the above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the software"
    ),
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-duty": "you may not use this file except in compliance with the license",
    "gpl2-notice": "this work is licensed under the gnu general public license version 2",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-grant-2": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu"
        " general public license as published by the free software foundation either version 2 of the"
        " license or at your option any later version"
    ),
    "gpl-grant-3": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu"
        " general public license as published by the free software foundation either version 3 of the"
        " license or at your option any later version"
    ),
    "gpl-free": "this program is free software",
    "gpl-terms-2": (
        "you can redistribute it and or modify it under the terms of the gnu general public license as"
        " published by the free software foundation"
    ),
    "gpl-version-2": "either version 2 of the license or at your option any later version",
    "gpl-version-3": "either version 3 of the license or at your option any later version",
    "bsd-grant": (
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met"
    ),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice this list of conditions"
        " and the following disclaimer"
    ),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions"
        " and the following disclaimer in the documentation and or other materials provided with the"
        " distribution"
    ),
    "bsd-names": (
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse"
        " or promote products derived from this software without specific prior written permission"
    ),
    "bsd-author": (
        "the name of the author may not be used to endorse or promote products derived from this software"
        " without specific prior written permission"
    ),
    "mpl-header": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "gpl-version-2.1": "either version 2 1 of the license or at your option any later version",
    "gpl-only-2": (
        "you can redistribute it and or modify it under the terms of the gnu general public license version 2"
        " as published by the free software foundation"
    ),
    "isc-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee"
        " is hereby granted provided that the above copyright notice and this permission notice appear in"
        " all copies"
    ),
    "isc-grant-2": (
        "permission to use copy modify and distribute this software for any purpose with or without fee is"
        " hereby granted provided that the above copyright notice and this permission notice appear in all"
        " copies"
    ),
    "apache-foundation": "the asf licenses this file to you under the apache license version 2 0 the license",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "lgpl2.1-title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "zlib-grant": (
        "permission is granted to anyone to use this software for any purpose including commercial"
        " applications and to alter it and redistribute it freely subject to the following restrictions"
    ),
    "boost-title": "boost software license version 1 0 august 17th 2003",
    "cc-by-4": "licensed under cc by 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-nc-sa-4": "licensed under cc by nc sa 4 0",
    "cc-by-nd-4": "licensed under cc by nd 4 0",
    "cc0-notice": "licensed under cc0 1 0",
    "spdx-mit": "spdx license identifier mit",
    "spdx-apache": "spdx license identifier apache 2 0",
    "spdx-gpl2": "spdx license identifier gpl 2 0 only",
    "spdx-gpl3": "spdx license identifier gpl 3 0 only",
    "spdx-bsd2": "spdx license identifier bsd 2 clause",
    "spdx-bsd3": "spdx license identifier bsd 3 clause",
}

#: Licences with their rules; a longer rule of the same start is listed first.
RULES = (
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-notice",)), ("MIT", ("mit-notice-2",)), ("MIT", ("spdx-mit",)),
    ("Apache-2.0", ("apache-header", "apache-duty")),
    ("Apache-2.0", ("apache-notice",)), ("Apache-2.0", ("spdx-apache",)),
    ("GPL-2.0-only", ("gpl2-notice",)), ("GPL-2.0-only", ("spdx-gpl2",)),
    ("GPL-3.0-only", ("gpl3-notice",)), ("GPL-3.0-only", ("spdx-gpl3",)),
    ("GPL-2.0-or-later", ("gpl-grant-2",)), ("GPL-3.0-or-later", ("gpl-grant-3",)),
    ("GPL-2.0-or-later", ("gpl-free", "gpl-terms-2", "gpl-version-2")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-terms-2", "gpl-version-3")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-2.0-only", ("gpl-free", "gpl-only-2")), ("MPL-2.0", ("mpl-header",)),
    ("BSD-2-Clause", ("spdx-bsd2",)), ("BSD-3-Clause", ("spdx-bsd3",)),
    ("ISC", ("isc-grant",)), ("ISC", ("isc-grant-2",)), ("Apache-2.0", ("apache-foundation", "apache-duty")),
    ("GPL-2.0-only", ("gpl2-title",)), ("GPL-3.0-only", ("gpl3-title",)), ("LGPL-2.1-only", ("lgpl2.1-title",)),
    ("LGPL-3.0-only", ("lgpl3-title",)), ("AGPL-3.0-only", ("agpl3-title",)),
    ("Unlicense", ("unlicense-grant",)), ("Zlib", ("zlib-grant",)), ("BSL-1.0", ("boost-title",)),
    ("CC-BY-4.0", ("cc-by-4",)), ("CC-BY-SA-4.0", ("cc-by-sa-4",)), ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa-4",)), ("CC-BY-ND-4.0", ("cc-by-nd-4",)), ("CC0-1.0", ("cc0-notice",)),
)

#: Names that follow "licensed under", without an article.
NAMES = {
    "MIT": ("mit license", "mit licence", "mit", "expat license"),
    "Apache-2.0": (
        "apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache 2 0 license", "apache 2 0",
    ),
    "BSD-2-Clause": ("bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "bsd 2 clause"),
    "BSD-3-Clause": (
        "bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license", "bsd 3 clause",
    ),
    "ISC": ("isc license", "isc"),
    "MPL-2.0": (
        "mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0", "mpl 2 0",
    ),
    "EPL-1.0": ("eclipse public license version 1 0", "eclipse public license v1 0", "eclipse public license v 1 0", "epl 1 0"),
    "EPL-2.0": (
        "eclipse public license version 2 0", "eclipse public license v 2 0", "eclipse public license 2 0", "epl 2 0",
    ),
    "BSL-1.0": ("boost software license version 1 0", "boost software license 1 0"),
    "Zlib": ("zlib license", "zlib"),
    "Unlicense": ("unlicense", "unlicense license"),
    "CC-BY-3.0": ("creative commons attribution 3 0 unported license", "cc by 3 0"),
    "CC-BY-SA-3.0": ("creative commons attribution sharealike 3 0 unported license", "cc by sa 3 0"),
    "CC-BY-NC-3.0": ("creative commons attribution noncommercial 3 0 unported license", "cc by nc 3 0"),
    "CC-BY-NC-SA-3.0": ("creative commons attribution noncommercial sharealike 3 0 unported license", "cc by nc sa 3 0"),
    "CC-BY-ND-3.0": ("creative commons attribution noderivs 3 0 unported license", "cc by nd 3 0"),
    "CC0-1.0": ("cc0 1 0 universal", "creative commons zero v1 0 universal"),
    "CC-BY-4.0": ("creative commons attribution 4 0 international license",),
    "CC-BY-SA-4.0": ("creative commons attribution sharealike 4 0 international license",),
    "CC-BY-NC-4.0": ("creative commons attribution noncommercial 4 0 international license",),
    "CC-BY-NC-SA-4.0": ("creative commons attribution noncommercial sharealike 4 0 international license",),
    "CC-BY-ND-4.0": ("creative commons attribution noderivatives 4 0 international license",),
}


def _gnu_licences() -> tuple[dict[str, str], list[tuple[str, tuple[str, ...]]]]:
    """Sentences and rules of the notices of the GNU licences, and their ``NAMES``."""
    sentences, rules = {}, []
    for short, title, versions in (
        ("gpl", "general public license", ("2.0", "3.0")),
        ("lgpl", "lesser general public license", ("2.1", "3.0")),
        ("agpl", "affero general public license", ("3.0",)),
    ):
        terms = (
            f"you can redistribute it and or modify it under the terms of the gnu {title} as published by the"
            " free software foundation"
        )
        ends = "gpl-terms-2" if short == "gpl" else f"{short}-terms"
        sentences[ends] = terms
        for version in versions:
            number = version.removesuffix(".0")
            spoken = number.replace(".", " ")
            whole, later = f"{short}-terms-{number}-whole", f"{short.upper()}-{version}-or-later"
            sentences[whole] = f"{terms} either version {spoken} of the license or at your option any later version"
            rules += [(later, ("gpl-free", whole)), (later, ("gpl-free", ends, f"gpl-version-{number}"))]
            full = version.replace(".", " ")
            alone = (
                f"{terms} version {spoken} of the license", f"{terms} version {spoken}",
                f"{terms} either version {spoken} of the license",
                terms.replace(" as published", f" version {spoken} as published"),
            )
            for i, words in enumerate(alone):
                sentences[f"{short}-only-{number}-{i}"] = words
                rules.append((f"{short.upper()}-{version}-only", ("gpl-free", f"{short}-only-{number}-{i}")))
            names = [f"{name} {v}" for name in (f"gnu {title}", short, f"gnu {short}") for v in (
                f"version {spoken}", f"version {full}", f"v{spoken}", f"v{full}", spoken, full)]
            names += [f"{short}v{spoken}", f"{short}v{full}", f"gnu {short}v{spoken}"]
            NAMES[f"{short.upper()}-{version}-only"] = tuple(dict.fromkeys(names))
            NAMES[later] = tuple(dict.fromkeys(f"{n} {end}" for n in names for end in ("or later", "or any later version")))
    return sentences, rules


def _add_notices() -> None:
    """Complete the sentences and rules by the GNU notices, the names and the SPDX tags."""
    global RULES
    sentences, rules = _gnu_licences()
    for licence, names in NAMES.items():
        tag = " ".join(_WORDS.findall(licence.lower()))
        for i, name in enumerate(names):
            sentences[f"notice-{licence}-{i}"] = f"licensed under {name}"
            rules.append((licence, (f"notice-{licence}-{i}",)))
        sentences[f"tag-{licence}"] = f"spdx license identifier {tag}"
        rules.append((licence, (f"tag-{licence}",)))
    known = set(SENTENCES.values())
    SENTENCES.update({name: words for name, words in sentences.items() if words not in known})
    RULES += tuple(rule for rule in rules if rule not in RULES and all(name in SENTENCES for name in rule[1]))


_WORDS = re.compile(r"[a-z0-9]+")
_add_notices()
_IDS = {words: name for name, words in SENTENCES.items()}
_LONGEST = max(map(len, _IDS)) * 2
#: Sentences end at stops, at lines without a word, and around a copyright line.  The colon of
#: an SPDX tag, the stop of "v. 2.0" and that of a company's "Inc. nor" end none.
_ENDS = re.compile(
    r"(?<!Identifier)(?<!\bv)[.;:!?]+(?=\s|$)(?!\s+(?:[^\w\s]+\s+)?nor\b)|\n[^\w\n]*(?=\n)"
    r"|^[^\w\n]*[Cc]opyright\s(?:\([Cc]\)|©|\d{4})[^\n]*$",
    re.MULTILINE,
)
#: Ways to say the same, with what the known sentences say.
_SAME = (
    (re.compile(
        r"(?:(?!no |not |none |nothing |neither |if )(?:\w+ ){1,8}?(?:is|are) (?:also |now |hereby )?)?"
        r"(?:licensed|released|distributed|published|available|made available) under (?:the terms of )?(?:the |an? )?"
        r"(.+?)(?: (?:see|which) .*)?"
    ), r"licensed under \1"),
    (re.compile(r"(?:\d )?neither the names? of .+? nor the names of (?:its|the|their|any) contributors may (.+)"),
     r"neither the name of the copyright holder nor the names of its contributors may \1"),
    (re.compile(r"(?:\w+ ){1,6}is free software"), "this program is free software"),
)


def _lookup(sentence: str) -> str | None:
    if len(sentence) > _LONGEST:  # longer than any known sentence with its line marks
        return None
    words = " ".join(_WORDS.findall(sentence.lower()))
    name = _IDS.get(words)
    if name or not ("under" in words or "neither the name" in words or words.endswith("is free software")):
        return name
    for said, known in _SAME:
        match = said.fullmatch(words)
        if match:
            return _IDS.get(match.expand(known))
    return None


#: A tag, or a notice, that names several licences to choose from or to keep together.
_TAG = re.compile(r"(.*SPDX-License-Identifier:)(.*\s(?:OR|AND)\s.*)", re.DOTALL)
_CHOICE = re.compile(r"(.*\bunder )(?:either|both)(?: of)?(?: the)? (.+?)(?:,? at your option)?\s*", re.DOTALL | re.IGNORECASE)


def _lookup_all(sentence: str) -> list[str]:
    """The known sentences that ``sentence`` says; more than one if it names several licences."""
    tag, choice = _TAG.fullmatch(sentence), None if len(sentence) > _LONGEST else _CHOICE.fullmatch(sentence)
    if tag:
        said = [tag[1] + name for name in re.split(r"\s(?:OR|AND)\s|[()]", tag[2])]
    elif choice:
        said = [choice[1] + name for name in re.split(r"\s(?:or|and)\s+(?:the\s+)?(?!later|any later)", choice[2])]
    else:
        said = [sentence]
    return list(filter(None, map(_lookup, said)))


def known_sentences(text: str) -> list[str]:
    """Identifiers of the known licence sentences of ``text``, in its order.

    A sentence may run over lines, behind comment marks.  A line that ends without a
    full stop may be a notice of its own, so the lines of unknown sentences are tried too.
    """
    found = []
    for sentence in _ENDS.split(text):
        names = _lookup_all(sentence)
        if not names and "\n" in sentence:
            names = [name for line in sentence.split("\n") for name in _lookup_all(line)]
        found += names
    return found


def matched_licences(ids: list[str]) -> list[str]:
    """Licences whose rules the sequence holds, in the order of their first sentence.

    Sentences that one rule has used are not used by a rule listed after it.
    """
    free, found = dict(enumerate(ids)), []
    for licence, rule in RULES:
        while True:
            taken, at = [], 0
            for position, name in free.items():
                if at < len(rule) and name == rule[at]:
                    taken.append(position)
                    at += 1
            if at < len(rule):
                break
            found.append((taken[0], licence))
            for position in taken:
                del free[position]
    return list(dict.fromkeys(licence for _, licence in sorted(found)))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.string())
    for batch in batches:
        ids = [known_sentences(t or "") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(ids, kind), pa.array(map(matched_licences, ids), kind)],
            ["doc_id", "sentences", "licences"],
        )


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, sentences, licences`` for each row of ``docs`` (``doc_id, text``).

    Both lists are empty for texts without a licence and for null texts.  Each row is read on
    its own, repeated ones too, and an empty table gives an empty one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {kind}, sentences array<string>, licences array<string>"
    )
