"""Licences in documents, found by the digest of their canonical text.

A text is made canonical: copyright lines go, letters are lower-cased,
equivalent spellings are made one, and punctuation and white space become single
spaces.  Its SHA-256 digest is joined with the digests of known licences.  The
texts looked up are each whole document and each of its lines, since licence
notices stand on lines of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import text_or_empty

# A line that says who holds the copyright, and the reservation of rights on the
# next.  Wrapped licence texts have other lines that begin with "copyright" or "(c)".
COPYRIGHT_LINE = (
    r"(?im)^[^\w\n(©]*+(copyright\b(?=.*(\(c\)|©|\d{4}|<|\[|\bauthors\b|all rights reserved))|©"
    r"|\(c\)(?=[^\w\n]*(\d{4}|copyright\b|<|\[)|.*\b\d{4}[^\w\n]*$)).*$(\R[^\w\n]*+all rights reserved[^\w\n]*$)?"
)
# Spellings that licence matching treats as equal: (pattern, one spelling).
SPELLINGS = (
    (r"\b(sub)?licence", "$1license"),
    (r"\bsub license", "sublicense"),
    (r"\bnon (commercial|infringement)", "non$1"),
    (r"\bcopyright (owner|holder)", "copyright holder"),
    (r"\bmerchantibility", "merchantability"),
    (r"\brecognis", "recogniz"),
    (r"\bfavour", "favor"),
    (r"\bper cent\b", "percent"),
    (r"\bhttps (www )?(gnu|fsf|apache|mozilla|creativecommons|unlicense)\b", "http $1$2"),
    (r"\b(licensed|released|distributed|available|published) under (the terms of )?(the |an? )?", "licensed under "),
    (r"\bneither the names? .{1,100}? nor the names", "neither the name of the copyright holder nor the names"),
)
# What notices call each licence.  Those of the GNU family can add "or later".
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL version 3", "GNU AGPLv3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache Software License 2.0", "Apache 2.0"),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-SA-3.0": ("CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 3.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v2.0"),
    "GFDL-1.2": ("GNU Free Documentation License, version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, version 1.3",),
    "GPL-1.0": ("GNU General Public License, version 1",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2", "GNU GPL version 2", "GNU GPLv2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL version 3", "GNU GPLv3", "GPLv3"),
    "ISC": ("ISC",),
    "LGPL-2.0": ("GNU Library General Public License, version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL version 2.1", "GNU LGPLv2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL version 3", "GNU LGPLv3", "LGPLv3"),
    "MIT": ("MIT", "Expat"),
    "MPL-1.1": ("Mozilla Public License, version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "OFL-1.1": ("SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib",),
}
THINGS = ("work", "project", "software", "program", "library", "code", "file", "document")
# Whole notices in words of their own.
NOTICES = {
    "all rights reserved": ("All rights reserved.",),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License");',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
}
GNU_NOTICE = (
    "This {thing} is free software: you can redistribute it and/or modify it under the terms of the {name} as published"
    " by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# Texts up to this length often stand under a title that isn't part of them.
SHORT_TEXT = 3000


def notices_of(licence: str) -> Iterator[str]:
    """The one-line notices that name a licence instead of quoting it."""
    names = [*NAMES[licence], licence]
    if "GPL" in licence or licence.startswith("GFDL"):
        names += [f"{n}.0" for n in names if re.search(r"(version |v)\d$", n)]
        names += [f"{n}{later}" for n in names for later in (" only", " or later", " or any later version", " or (at your option) any later version")]
        name, _, version = NAMES[licence][0].partition(", version ")
        yield from (GNU_NOTICE.format(thing=thing, name=name, version=version) for thing in THINGS)
    names += [f"{n} International" for n in names if n.startswith("Creative Commons") and n.endswith("4.0")]
    names += [f"{n} License" for n in names if "License" not in n]
    for name in names:
        yield from (f"{lead}{name}" for lead in ("SPDX-License-Identifier: ", "License: ", "Licensed under "))
        yield from (f"This {thing} is licensed under {name}" for thing in THINGS)


def forms_of(licence: str, text: str) -> Iterator[str]:
    """A licence text as it is handed on: with or without the advice after its
    terms, the numbers of its clauses and a title."""
    yield text
    terms, end, _ = text.partition(END_OF_TERMS)
    if end:
        yield from (terms, terms + end)
    if len(text) <= SHORT_TEXT:
        titles = [f"{the}{name}{more}" for name in NAMES.get(licence, ()) for the in ("", "The ") for more in ("", " License", f" License ({licence})")]
        for form in (text, re.sub(r"(?m)^\s*\d\.\s", "", text)):
            yield from (f"{title}\n\n{form}" for title in ("", *titles))


def known_licences() -> list[tuple[str, str]]:
    """(licence, text) for the licence texts and notices that come with the
    library.  What follows ``~`` in a file's name tells apart wordings of one
    licence."""
    files = sorted((Path(__file__).parent / "licences").glob("*.txt"))
    texts = [(p.stem.partition("~")[0], p.read_text(encoding="utf-8")) for p in files]
    return [
        *((name, form) for name, text in texts for form in forms_of(name, text)),
        *((name, notice) for name in NAMES for notice in notices_of(name)),
        *((name, notice) for name, notices in NOTICES.items() for notice in notices),
    ]


def canonical(text: Column) -> Column:
    """``text`` without the differences that do not matter to a licence."""
    text = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def digest_of(plain: Column) -> Column:
    """The digest of a canonical text in one spelling.  Few texts have a word
    with several spellings, so most are searched once for all of them."""
    spelled = plain
    for pattern, spelling in SPELLINGS:
        spelled = F.regexp_replace(spelled, pattern, spelling)
    several = plain.rlike("|".join(pattern for pattern, _ in SPELLINGS))
    # Never null: a null check before the join would compute it twice.
    return F.coalesce(F.sha2(F.when(several, spelled).otherwise(plain), 256), F.lit(""))


def find_licences(docs: DataFrame, known: Mapping[str, str] | None = None) -> DataFrame:
    """One row per licence text found: ``doc_id``, ``scope`` (``document`` or
    ``line``), ``line_no`` (from 1; 0 for the document), ``licence`` and
    ``digest`` of the canonical text.

    ``known`` maps licence names to texts and is a list that people keep, so it
    goes to every task; the default is :func:`known_licences`.  Documents
    without a licence, null and empty texts, and texts of copyright lines alone
    give no rows.  Repeated rows each give theirs.  Other columns are ignored.
    """
    spark = docs.sparkSession
    pairs = known_licences() if known is None else list(known.items())
    licences = (
        spark.createDataFrame(pairs, "licence string, known string")
        .select("licence", canonical(F.col("known")).alias("plain"))
        .where("plain != ''")
        .select("licence", digest_of(F.col("plain")).alias("digest"))
        .groupBy("digest")
        .agg(F.min("licence").alias("licence"))
    )
    # The whole text, then its lines.
    texts = F.concat(F.array(text_or_empty()), F.split(text_or_empty(), "\\R"))
    pieces = docs.select("doc_id", F.posexplode(texts).alias("line_no", "piece"))
    plain = pieces.select("doc_id", "line_no", canonical(F.col("piece")).alias("plain"))
    found = plain.select("doc_id", "line_no", digest_of(F.col("plain")).alias("digest")).join(F.broadcast(licences), "digest")
    scope = F.when(F.col("line_no") == 0, "document").otherwise("line")
    return found.select("doc_id", scope.alias("scope"), "line_no", "licence", "digest")
