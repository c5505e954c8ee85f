"""Licence scan: normalised texts are looked up by digest among those of known licences.

Two texts count as the same if they differ only in case, punctuation,
white space, copyright lines or equivalent spellings.  The scan looks up
each whole document, each of its paragraphs and each of its lines, so it
finds documents that are a licence and notices inside other text.
Everything runs as SQL expressions and one hash join with the table of
known digests, whose size doesn't depend on the documents.  The join is by
the beginnings of the texts, so only texts that begin like a known one are
digested as a whole.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licences use for the same word.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "organisation": "organization", "favour": "favor", "non commercial": "noncommercial", "v": "version",
    "ver": "version", "gpl": "gnu general public license", "lgpl": "gnu lesser general public license",
    "cc": "creative commons", "by": "attribution", "nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives",
    "https": "http",
}

# Names by which notices refer to a licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPL 2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPL 3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL 3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
}
# Ways to begin a notice, which all mean "licensed under".
OPENING = r"^ (this \w+ is )?(licensed|released|distributed|available|published) under (the terms of )?(the |a )?"

WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
    "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
BSD_TERMS = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
]
BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY "
    "OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
# Short licence texts, without title and copyright line, by paragraph. The long ones are files in LONG_TEXTS.
TEXTS = {
    "MIT": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        WARRANTY,
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
        "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF "
        "USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
        "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ],
    "BSD-2-Clause": [*BSD_TERMS, BSD_WARRANTY],
    "BSD-3-Clause": [*BSD_TERMS, BSD_NAMES, BSD_WARRANTY],
}
TITLES = {
    "MIT": ["", "MIT License\n\n", "The MIT License (MIT)\n\n"], "ISC": ["", "ISC License\n\n"],
    "BSD-2-Clause": ["", "BSD 2-Clause License\n\n", 'BSD 2-Clause "Simplified" License\n\n', "Simplified BSD License\n\n"],
    "BSD-3-Clause": ["", "BSD 3-Clause License\n\n", 'BSD 3-Clause "New" or "Revised" License\n\n', "New BSD License\n\n"],
}
# Paragraphs that name their licence by themselves; others, such as warranties, are shared.
TELLING = {"MIT": TEXTS["MIT"][0], "ISC": TEXTS["ISC"][0], "BSD-3-Clause": BSD_NAMES}
LONG_TEXTS = Path(__file__).with_name("licence_texts")
# Where the terms of a long text end; instructions may follow.
END_OF_TERMS = re.compile("(?s)(.*END OF TERMS AND CONDITIONS)")
# The terms of a Creative Commons text stand between remarks that aren't part of them.
CC_TERMS = re.compile(r"(?s)=\n\n(Creative Commons Attribution.*?)\n=====")
# Passages that copies of one text word differently.
WORDINGS = [
    ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
     ["59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "<https://fsf.org/>"]),
    ("COPYRIGHT HOLDER OR CONTRIBUTORS", ["COPYRIGHT OWNER OR CONTRIBUTORS"]),
    ("the copyright holder nor", ["the copyright holders nor"]),
]

APACHE_HEADER = [
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at",
    "http://www.apache.org/licenses/LICENSE-2.0",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
    'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
    "specific language governing permissions and limitations under the License.",
]
APACHE_GRANT = (
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE "
    "file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file "
    'to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
    "the License. You may obtain a copy of the License at"
)
MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
)
GNU_HEADER = [
    "This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the {name} as published "
    "by the Free Software Foundation{version}",
    "This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.",
    "You should have received a copy of the {name} along with this {work}{address}",
]
GNU_NAMES = {
    "GPL-2.0": ("GNU General Public License", 2), "GPL-3.0": ("GNU General Public License", 3),
    "LGPL-3.0": ("GNU Lesser General Public License", 3), "AGPL-3.0": ("GNU Affero General Public License", 3),
}
GNU_VERSIONS = [
    ", either version {n} of the License, or (at your option) any later version.", ", version {n} of the License.",
    ", version {n}.", "; either version {n} of the License, or (at your option) any later version.",
]
GNU_ADDRESSES = [
    ". If not, see <http://www.gnu.org/licenses/>.",
    "; if not, see <http://www.gnu.org/licenses/>.",
    "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
    "; if not, write to the Free Software Foundation, Inc., 59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
]
CC_HEADERS = [
    "To view a copy of this license, visit http://creativecommons.org/licenses/{path}/4.0/",
    "To view a copy of this license, visit http://creativecommons.org/licenses/{path}/4.0/ or send a letter to Creative "
    "Commons, PO Box 1866, Mountain View, CA 94042, USA.",
]
CC0_HEADER = (
    "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
    "this software to the public domain worldwide. This software is distributed without any warranty."
)
CC0_COPY = (
    "You should have received a copy of the CC0 Public Domain Dedication along with this software. If not, see "
    "<http://creativecommons.org/publicdomain/zero/1.0/>."
)

# Texts are joined by this many characters of their beginnings, which HEAD characters always suffice to spell.
START, HEAD = 40, 400


def plain(text: Column) -> Column:
    """``text`` in lower case, without copyright lines and punctuation.

    Creative Commons texts cite a copyright treaty with its year, which may begin a line.
    """
    line = r"(copyright\b(?!\s+treaty\b).*(\d{4}|\(c\)|©)|\(c\) *\d{4}|©|all rights reserved)"
    kept = F.regexp_replace(text, rf"(?im)^\W*{line}.*$", "")
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(kept), F.lit(" ")), r"[^\p{L}\p{N}]+", " ")


def usual(plain_text: Column) -> Column:
    """A plain text with one spelling for equivalent words and openings."""
    for spelling, word in SPELLINGS.items():
        plain_text = F.replace(plain_text, F.lit(f" {spelling} "), F.lit(f" {word} "))
    plain_text = F.regexp_replace(plain_text, OPENING, " licensed under ")
    return F.regexp_replace(plain_text, " version | license (?=[0-9])", " ")


def digest(plain_text: Column) -> Column:
    """Digest of a plain text in its usual spelling."""
    return F.sha2(usual(plain_text), 256)


def beginning(plain_text: Column) -> Column:
    """The first characters of a plain text in its usual spelling."""
    return F.substring(usual(F.substring(plain_text, 1, HEAD)), 1, START)


def headers() -> list[tuple[str, str]]:
    """The notices that licences recommend for files, as a whole and by the paragraph that names the licence."""
    grants = [APACHE_HEADER[0], APACHE_GRANT]
    found = [("Apache-2.0", text) for grant in grants for text in (grant, "\n\n".join([grant, *APACHE_HEADER[1:]]))]
    found += [("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'), ("MPL-2.0", MPL_HEADER)]
    found += [("CC0-1.0", CC0_COPY), ("CC0-1.0", f"{CC0_HEADER}\n\n{CC0_COPY}")]
    for licence, (name, n) in GNU_NAMES.items():
        for work in ("program", "library", "file", "software"):
            for mark in (":", "; "):
                for version in GNU_VERSIONS:
                    fill = {"work": work, "mark": mark, "name": name, "version": version.format(n=n)}
                    found.append((licence, GNU_HEADER[0].format(**fill)))
                    found += [(licence, "\n\n".join(GNU_HEADER).format(**fill, address=address))
                              for address in GNU_ADDRESSES]
    for licence, names in NAMES.items():
        if licence.startswith("CC-"):
            path = licence.removeprefix("CC-").removesuffix("-4.0").lower()
            found += [(licence, f"Licensed under {name}. {header.format(path=path)}")
                      for name in names for header in CC_HEADERS]
    return found


def long_texts() -> list[tuple[str, str]]:
    """The long licence texts, with and without what surrounds their terms."""
    found = []
    for file in sorted(LONG_TEXTS.glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        terms = [part[1] for part in (END_OF_TERMS.match(text), CC_TERMS.search(text)) if part]
        found += [(file.stem, part) for part in (text, *terms)]
    return found


def known_texts() -> list[tuple[str, str]]:
    """Every known notice, header, licence text and telling paragraph of a licence, with its licence."""
    notices = [(licence, f"Licensed under {name}") for licence, names in NAMES.items() for name in names]
    identifiers = [(licence, f"SPDX-License-Identifier: {licence}") for licence in NAMES]
    texts = [(licence, title + "\n\n".join(TEXTS[licence])) for licence, titles in TITLES.items() for title in titles]
    known = notices + identifiers + headers() + texts + long_texts() + list(TELLING.items())
    for usual_words, others in WORDINGS:
        known += [(licence, text.replace(usual_words, other)) for licence, text in known if usual_words in text
                  for other in others]
    # BSD conditions are numbered or have bullets.
    known += [(licence, re.sub(r"(?m)^[123]\. ", "", text)) for licence, text in known if licence.startswith("BSD")]
    # Copyright lines are left out, and lines may be broken elsewhere.
    known += [(licence, re.sub(r"(?<!\n)\n(?!\s*\n)", " ", text)) for licence, text in known]
    return list(dict.fromkeys(known))


def known_licences(spark: SparkSession) -> DataFrame:
    """``start, known``: digests and licences of the known texts by their beginnings."""
    part = plain(F.col("text"))
    return spark.createDataFrame(known_texts(), "licence string, text string") \
        .select(beginning(part).alias("start"), F.struct(digest(part).alias("known_digest"), "licence").alias("known")) \
        .groupBy("start").agg(F.collect_set("known").alias("known"))


def scan(documents: DataFrame) -> DataFrame:
    """Licences found in ``documents`` (doc_id, text): one row per document.

    ``licences`` holds the licences found, in alphabetical order, and is
    empty if there are none or the text is null; ``whole_text`` tells
    whether the document as a whole is a licence text or notice; ``places``
    counts the paragraphs and lines that match.
    """
    text = F.col("text")
    unit = lambda kind: lambda part: F.struct(F.lit(kind).alias("unit"), part.alias("part"))
    paragraphs = F.when(text.rlike(r"\n\s*\n"), F.split(text, r"\n\s*\n")).otherwise(F.array().cast("array<string>"))
    units = F.concat(
        F.transform(F.array(text), unit("text")),
        F.transform(paragraphs, unit("paragraph")),
        F.transform(F.split(text, "\n"), unit("line")),
    )
    parts = documents.where(text.isNotNull()).select("doc_id", F.inline(units)) \
        .select("doc_id", "unit", plain(F.col("part")).alias("part")).withColumn("start", beginning(F.col("part")))
    alike = parts.join(F.broadcast(known_licences(documents.sparkSession)), "start") \
        .select("doc_id", "unit", digest(F.col("part")).alias("digest"), F.inline("known"))
    found = alike.where(F.col("digest") == F.col("known_digest")).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("licence")).alias("licences"),
        F.max(F.col("unit") == "text").alias("whole_text"),
        F.count(F.when(F.col("unit") != "text", 1)).alias("places"),
    )
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("whole_text", F.lit(False)).alias("whole_text"),
        F.coalesce("places", F.lit(0).cast("bigint")).alias("places"))
