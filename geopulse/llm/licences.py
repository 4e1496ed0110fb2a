"""Licence scanning by canonical digest.

Texts that differ only in case, punctuation, copyright lines or spelling are
the same licence. Both the known texts and the documents are brought to one
canonical form, and their digests are joined. A document is looked up whole
and line by line, since a notice usually stands on a line of its own. All
steps are DataFrame operations.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal: the second replaces the first.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "organisation": "organization",
    "favour": "favor",
    "merchantibility": "merchantability",
    "https": "http",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies."
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

#: Whole licence texts by SPDX identifier.
TEXTS = {
    "MIT": (_MIT, f"MIT License\n{_MIT}", f"The MIT License\n{_MIT}", f"The MIT License (MIT)\n{_MIT}"),
    "ISC": (f"{_ISC_GRANT}{_ISC_NOTICE}\n{_ISC_WARRANTY}", f"ISC License\n{_ISC_GRANT}{_ISC_NOTICE}\n{_ISC_WARRANTY}"),
    "0BSD": (f"{_ISC_GRANT}.\n{_ISC_WARRANTY}", f"BSD Zero Clause License\n{_ISC_GRANT}.\n{_ISC_WARRANTY}"),
}

#: Names under which notices refer to a licence.
NAMES = {
    "MIT": ["the MIT License", "MIT License", "MIT"],
    "ISC": ["the ISC License", "ISC License", "ISC"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "BSD-3-Clause"],
    **{
        f"{short}-{version}{suffix}": [
            f"the GNU {long} License, version {version.removesuffix('.0')}{words}",
            f"GNU {long} License v{version}{words}",
            f"the GNU {long} License v{version}{words}",
            f"{short}-{version}{suffix}",
        ]
        for short, long, versions in (
            ("GPL", "General Public", ("2.0", "3.0")),
            ("AGPL", "Affero General Public", ("3.0",)),
            ("LGPL", "Lesser General Public", ("2.1", "3.0")),
        )
        for version in versions
        for suffix, words in (("", ""), ("-only", " only"), ("-or-later", " or later"))
    },
    **{
        f"CC-{terms}-{version}": [f"CC {terms} {version}", f"CC-{terms}-{version}"]
        for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    },
}
PHRASES = [
    f"{subject}{verb} under "
    for subject in ("", "This work is ", "This project is ", "This software is ", "This file is ")
    for verb in ("licensed", "released", "distributed")
] + ["SPDX-License-Identifier: "]


def stored_texts() -> list[tuple[str, str]]:
    """Licence ids with the texts of the package's folder, each also without what follows its terms."""
    found = []
    for file in files("geopulse.llm").joinpath("licence_texts").iterdir():
        text, end = file.read_text("utf-8"), "END OF TERMS AND CONDITIONS"
        terms = text.partition(end)[0]
        licence = file.name.removesuffix(".txt").partition("_")[0]
        found += [(licence, variant) for variant in {text, terms, terms + end}] if end in text else [(licence, text)]
        if licence.startswith("BSD"):
            # The line may follow the copyright line or be missing, and a title may come first.
            grant = text[text.index("Redistribution and use") :]
            title = f"BSD {licence[4]}-Clause License\n"
            found += [(licence, first + rights + grant) for first in ("", title) for rights in ("", "All rights reserved.\n")]
    return found


def known_licences(spark: SparkSession) -> DataFrame:
    """Licence ids with the texts and notices that stand for them."""
    rows = [(name, text) for name, texts in TEXTS.items() for text in texts] + stored_texts()
    rows += [(licence, phrase + name) for licence, names in NAMES.items() for name in names for phrase in PHRASES]
    return spark.createDataFrame(rows, "licence string, text string")


def canonical(text: Column) -> Column:
    """Lower-case words in one spelling, without punctuation and copyright lines."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}\n]*(copyright|\(c\)|©)(?=[\s:(]*(\(c\)|©|\d{4}|<|\[))[^\n]*$", " ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    for spelling, equal in SPELLINGS.items():
        text = F.replace(text, F.lit(f"{spelling} "), F.lit(f"{equal} ")) if " " in spelling else F.replace(text, F.lit(spelling), F.lit(equal))
    return F.trim(text)


def find_licences(docs: DataFrame, licences: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences whose text is a whole document or a whole line of one.

    ``licences`` has the columns licence and text. Returns doc_id, licence and
    ``line``: its number from 1, or 0 where the whole document matches; a
    document of a single line is only looked up whole. Texts without
    letters or digits match nothing, null ones included. A licence listed
    twice is reported once per place.
    """
    digest = F.sha2("canonical", 256).alias("digest")
    known = licences.select("licence", canonical(F.col("text")).alias("canonical")).filter("canonical <> ''")
    known = known.select("licence", digest).distinct()
    pieces = F.split(F.col(text), "\r?\n", -1)
    pieces = F.when(F.size(pieces) > 1, F.concat(F.array(F.col(text)), pieces)).otherwise(F.array(F.col(text)))
    places = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(pieces).alias("line", "piece"))
    places = places.select("doc_id", "line", canonical(F.col("piece")).alias("canonical")).filter("canonical <> ''")
    return places.select("doc_id", "line", digest).join(known, "digest").select("doc_id", "licence", "line")
