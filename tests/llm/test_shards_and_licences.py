"""Bounded-load shards, and licences by canonical digest."""

import textwrap
import zlib
from collections import Counter, defaultdict

from clickweave.llm import licence_scan, sharding
from tests.llm.rows import ODD_TEXTS, documents


def test_shards_are_even_and_slots_gapless(spark):
    texts = [*ODD_TEXTS, *("copy" for _ in range(400)), *(f"text {i}" for i in range(800))]
    shards = defaultdict(list)
    for r in sharding.shard_documents(documents(spark, texts), 16).collect():
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        shards[r["shard"]].append(r["slot"])
    assert sum(map(len, shards.values())) == len(texts)
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sharding.shard_documents(documents(spark, []), 16).count() == 0


def test_no_document_is_lost_with_many_shards():
    for shards, counts in ((2000, dict.fromkeys(range(1 << sharding.cell_bits(2000)), 3)), (3000, {7: 10_000})):
        placed = [0] * shards
        for _, first, end, shard, _ in sharding.bounded_loads(counts, shards):
            placed[shard] += end - first
        assert sum(placed) == sum(counts.values())
        assert max(placed) - min(placed) <= 1


def test_overflow_alone_leaves_its_shard():
    counts = {cell: 3 + cell % 5 for cell in range(1 << sharding.cell_bits(16))}
    total, owner = sum(counts.values()), sharding.ring(16)
    own = Counter()
    for cell, n in counts.items():
        own[owner[cell]] += n
    overflow = sum(max(0, n - total // 16 - 1) for n in own.values())
    moved = sum(end - first for cell, first, end, shard, _ in sharding.bounded_loads(counts, 16) if shard != owner[cell])
    assert overflow <= moved <= overflow + 16
    before, after = sharding.ring(16), sharding.ring(17)
    assert all(b == a or a == 16 for b, a in zip(before, after, strict=True))


def test_licences_are_found_in_other_spellings(spark):
    mit = dict(licence_scan.known_licences())["MIT"]
    texts = dict(enumerate([
        (licence_scan.Path(licence_scan.__file__).parent / "licences" / "MIT.txt").read_text(),
        "Some prose.\nReleased under the MIT Licence\nMore prose.",
        "LICENSED UNDER CC BY-NC 4.0!",
        "Nothing here but the word license.",
        "Copyright (c) 2020 Somebody",
        *ODD_TEXTS,
    ]))
    assert mit
    whole = texts[0].replace("<year> <copyright holders>", "1999 Somebody").replace("sublicense", "sub-licence").upper()
    found = {
        (r["doc_id"], r["scope"], r["line_no"], r["licence"])
        for r in licence_scan.find_licences(documents(spark, [whole, *list(texts.values())[1:]])).collect()
    }
    assert found == {
        (0, "document", 0, "MIT"), (1, "line", 2, "MIT"), (2, "document", 0, "CC-BY-NC-4.0"), (2, "line", 1, "CC-BY-NC-4.0"),
    }


def test_common_licences_are_known(spark):
    folder = licence_scan.Path(licence_scan.__file__).parent / "licences"
    whole = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-3-Clause", "CC-BY-SA-4.0"]
    texts = [(folder / f"{name}.txt").read_text() for name in whole]
    lines = {
        'Licensed under the Apache License, Version 2.0 (the "License");': "Apache-2.0",
        "# SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "All rights reserved.": "all rights reserved",
    }
    docs = documents(spark, [*texts, *(f"Some prose.\n{line}" for line in lines)])
    found = {(r["doc_id"], r["scope"], r["licence"]) for r in licence_scan.find_licences(docs).collect()}
    assert {(i, "document", name) for i, name in enumerate(whole)} <= found
    assert {f for f in found if f[0] >= len(whole)} == {(i, "line", name) for i, name in enumerate(lines.values(), len(whole))}


def test_whole_licences_are_found_however_wrapped_and_titled(spark):
    folder = licence_scan.Path(licence_scan.__file__).parent / "licences"
    apache, bsd, mit = ((folder / f"{name}.txt").read_text() for name in ("Apache-2.0", "BSD-3-Clause", "MIT"))
    narrow = ["\n".join(textwrap.fill(p, width) for p in apache.split("\n\n")[:-4]) for width in range(40, 60)]
    terms = [text.partition("END OF TERMS")[0] for text in narrow]
    named = bsd.replace("<year> <owner>", "2020, Somebody\nAll rights reserved.").replace("name of the copyright holder", "name of Somebody")
    docs = documents(spark, [*terms, f"BSD 3-Clause License\n\n{named}", f"MIT License\n\n{mit}"])
    found = {r["doc_id"]: r["licence"] for r in licence_scan.find_licences(docs).where("scope = 'document'").collect()}
    assert found == dict(enumerate(["Apache-2.0"] * len(terms) + ["BSD-3-Clause", "MIT"]))


def test_no_licences_in_an_empty_table(spark):
    assert licence_scan.find_licences(documents(spark, [])).count() == 0
