"""Licence notices in texts, recognised by their sentences.

Texts are cut at line ends and sentence ends, and words are normalised: lower case, letters, digits and inner
dots only.  Pieces are joined for as long as they begin a known sentence, so wrapped lines are read as one.
Known sentences become identifiers, and the sequence of identifiers is matched against ordered rules, longest
first: a licence is its sentences in their order, with any other text between them.

Rows: null and empty texts hold no notice.  Repeated rows give their notices again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sentences of public licence texts and of the usual short notices, by identifier.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-basis": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "unlicense-notice": "This is free and unencumbered software released into the public domain",
    "epl2-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

# Other wordings of known sentences, as in the published file headers.
WORDINGS = {
    'Licensed under the Apache License, Version 2.0 (the "License")': "apache-notice",
    'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License")': "apache-notice",
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache-copy",
    "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0": "apache-copy",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
}

# Names of licences in short notices such as "Released under the MIT License", by SPDX identifier.
NAMES = {
    "MIT": ["MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD"],
    "ISC": ["ISC"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPL 2.0", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPL 3.0", "GPLv3"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "LGPL 2.1", "LGPLv2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPL 3.0", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPL 3.0", "AGPLv3"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"],
}
SUBJECTS = ["", *(f"This {thing} is " for thing in ("project", "software", "program", "library", "package", "code", "file", "work"))]
VERBS = ["licensed", "released", "distributed", "made available"]
POINTERS = ["", " see the LICENSE file for details", " see LICENSE for details", " see the [LICENSE](LICENSE) file for details", " see the [LICENSE.md](LICENSE.md) file for details"]

# File headers of the GNU licences: identifier, name and versions.
GNU = [
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
]

# Ordered rules: licence, then the identifiers it consists of.
RULES = [
    ("Apache-2.0", ("apache-notice", "apache-comply", "apache-copy", "apache-basis")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-keep")),
    ("Apache-2.0", ("apache-notice",)),
    ("ISC", ("isc-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("Unlicense", ("unlicense-notice",)),
    ("EPL-2.0", ("epl2-notice",)),
    ("MPL-2.0", ("mpl2-notice",)),
]

WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
PIECE = re.compile(r"(?:[^\n.!?;:]|[.!?;:](?!\s|$))+")
HINT = "licen[sc]e|redistribut|permission|copyright|public domain|released under|distributed under|available under"  # every known sentence has one
UNSAID = {"the", "a", "an", "version", "v"}  # words that notices use or leave out at will


def normalised(text: str) -> tuple[str, ...]:
    words = (word[1:] if word[0] == "v" and word[1:2].isdigit() else word for word in WORD.findall(text.lower().replace("licence", "license")))
    return tuple(word for word in words if word not in UNSAID)


def short_notices() -> Iterator[tuple[str, str]]:
    """Sentences that name a licence, each with its SPDX identifier."""
    for licence, names in NAMES.items():
        for name in {f"{name}{end}" for name in names for end in ("", " License")}:
            for subject in SUBJECTS:
                for verb in VERBS:
                    yield from ((f"{subject}{verb} under {name}{pointer}", licence) for pointer in POINTERS)
    for family, name, versions in GNU:
        for version in versions:
            full = f"{family}-{version if '.' in version else version + '.0'}"
            for thing in ("program", "library", "file"):
                start = f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the {name}"
                yield f"{start} as published by the Free Software Foundation, either version {version} of the License", f"{full}-only"
                yield f"{start} version {version} as published by the Free Software Foundation", f"{full}-only"
                for option in ("(at your option) any later version", "any later version"):
                    yield f"{start} as published by the Free Software Foundation, either version {version} of the License, or {option}", f"{full}-or-later"
    families = {licence.removesuffix("-only") for licence in NAMES if licence.endswith("-only")}
    licences = {*NAMES, *(licence for licence, _ in RULES), *(f"{family}-or-later" for family in families)}
    yield from ((f"SPDX-License-Identifier: {licence}", licence) for licence in sorted(licences))
    yield from ((f"SPDX-License-Identifier: {family}", f"{family}-only") for family in sorted(families))  # their older form


NAMED = dict(short_notices())
RULES += [(licence, (f"named {licence}",)) for licence in sorted(set(NAMED.values()))]
KNOWN = {normalised(text): f"named {licence}" for text, licence in NAMED.items()}
KNOWN |= {normalised(text): name for name, text in [*SENTENCES.items(), *((name, text) for text, name in WORDINGS.items())]}
BEGUN = {words[:k] for words in KNOWN for k in range(1, len(words) + 1)}
OPENING = re.compile(rf"[^a-z0-9]*(?:(?:{'|'.join(sorted(UNSAID))})[^a-z0-9]+)*(?:{'|'.join(sorted({words[0] for words in KNOWN}))})", re.I)


def known_sentences(text: str) -> list[tuple[str, int, int]]:
    """Identifier, first and end character of each known sentence, in order."""
    pieces, found, at = list(PIECE.finditer(text)), [], 0
    while at < len(pieces):
        words, best = (), None
        for k in range(at, len(pieces) if OPENING.match(pieces[at][0]) else at):
            more = normalised(pieces[k][0])
            words += more
            if words not in BEGUN:
                break
            if more and words in KNOWN:
                best = (k, KNOWN[words])
        if best:
            found.append((best[1], pieces[at].end() - len(pieces[at][0].lstrip()), pieces[best[0]].end()))
        at = best[0] + 1 if best else at + 1
    return found


def notices(text: str) -> list[tuple[str, int, int]]:
    """Licence, first and end character of each notice, in order."""
    sentences, found, at = known_sentences(text), [], 0
    names = tuple(name for name, _, _ in sentences)
    while at < len(names):
        rule = next(((licence, ids) for licence, ids in RULES if names[at : at + len(ids)] == ids), None)
        if rule:
            found.append((rule[0], sentences[at][1], sentences[at + len(rule[1]) - 1][2]))
        at += len(rule[1]) if rule else 1
    return found


def licence_notices(docs: DataFrame) -> DataFrame:
    """One row for each notice in ``docs``: ``doc_id``, ``licence``, ``first_char`` and ``end_char``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *n) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)) for n in notices(text.as_py())]
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "licence", "first_char", "end_char"])

    hinted = docs.where(F.col("text").rlike(f"(?i){HINT}"))
    return hinted.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, licence string, first_char long, end_char long")
