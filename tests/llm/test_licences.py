from blockwatch.llm import licences


def test_notices_in_documents(spark):
    grant, keep = licences.SENTENCES["mit-grant"], licences.SENTENCES["mit-keep"]
    short = "Some text.\nLicensed under CC BY-NC 4.0.\nMore text, released under the MIT license too. Released under the MIT License."
    wrapped = f"{grant[:70]}\n{grant[70:]}:\n\nUnrelated line\n{keep.upper()}."
    apache = ". ".join(licences.SENTENCES[k] for k in ("apache-notice", "apache-comply", "apache-copy", "apache-basis"))
    rows = [(1, short), (2, wrapped), (3, apache), (4, None), (5, ""), (6, "a licence to wander"), (1, short), (7, "x " * 99999 + "\nReleased under the MIT License.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as licence")
    got = sorted((r.doc_id, r.licence, dict(rows)[r.doc_id][r.first_char : r.end_char][:12]) for r in licences.licence_notices(docs).collect())
    assert [(i, name) for i, name, _ in got] == [(1, "CC-BY-NC-4.0")] * 2 + [(1, "MIT")] * 2 + [(2, "MIT"), (3, "Apache-2.0"), (7, "MIT")]
    assert {text.strip() for i, _, text in got if i == 1} == {"Licensed und", "Released und"}
    assert licences.licence_notices(docs.where("false")).count() == 0


def test_every_known_sentence_passes_the_first_filter():
    import re

    assert all(re.search(licences.HINT, text, re.I) for text in [*licences.SENTENCES.values(), *licences.WORDINGS, *licences.NAMED])


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""

FOUNDATION = """Licensed to the Apache Software Foundation (ASF) under one or more
contributor license agreements.  See the NOTICE file distributed with
this work for additional information regarding copyright ownership.
The ASF licenses this file to You under the Apache License, Version 2.0
(the "License"); you may not use this file except in compliance with
the License.  """ + APACHE[APACHE.index("You may obtain") :]

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""

MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""


def test_headers_as_published():
    for text, licence, last in [(APACHE, "Apache-2.0", "implied"), (FOUNDATION, "Apache-2.0", "implied"), (BSD, "BSD-3-Clause", "permission"), (MOZILLA, "MPL-2.0", "2.0")]:
        for shown in (text, "".join(f" * {line}\n" for line in text.splitlines()), text.replace("License at\n\n    http", "License at http")):
            assert [(name, shown[:end].split()[-1]) for name, _, end in licences.notices(shown)] == [(licence, last)]


GPL2 = """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
"""

LGPL21 = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
"""

GPL2_ONLY = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation.
"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
"""

UNLICENSE = "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish"


def test_licence_families_and_versions():
    for text, licence in [
        (GPL2, "GPL-2.0-or-later"),
        (LGPL21, "LGPL-2.1-or-later"),
        (GPL2_ONLY, "GPL-2.0-only"),
        (ISC, "ISC"),
        (UNLICENSE, "Unlicense"),
        ("This project is licensed under the MIT License", "MIT"),
        ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.", "MIT"),
        ("Distributed under the MIT License. See `LICENSE` for more information.", "MIT"),
        ("Released under MIT", "MIT"),
        ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        ("/* SPDX-License-Identifier: GPL-2.0 */\nint x;", "GPL-2.0-only"),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        ("This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Licence.", "CC-BY-NC-SA-4.0"),
        ("This software is distributed under the GNU General Public License v3.0.", "GPL-3.0-only"),
        ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
    ]:
        for shown in (text, "".join(f" * {line}\n" for line in text.splitlines())):
            assert [name for name, _, _ in licences.notices(shown)] == [licence], text


def test_texts_about_licences_are_no_notices():
    for text in ("The MIT License is short.", "A driver released under caution.", "Licensed under the", "We do not know if this is licensed under the MIT License", "SPDX-License-Identifier: unknown"):
        assert licences.notices(text) == []
