"""Licences recognised despite other layout, holders and spellings."""

from __future__ import annotations

from claimscore.llm.licenses import MIT, find_licenses, known_texts
from tests.llm.texts import ODD, documents


def test_whole_texts_and_lines(spark):
    other = "/* Copyright (c) 2020 A. Person */\n\n" + MIT.upper().replace("SUBLICENSE", "sub-licence").replace(", ", " ,\n * ")
    notice = "Some words.\nLicenced under the *Apache Licence*, version 2.0\nMore; released under the MIT License."
    texts = [*ODD, MIT, other, MIT + " But not on Sundays.", notice, "Released under the MIT License.", "\n" * 20_000]
    got = {r.doc_id: r for r in find_licenses(documents(spark, texts).selectExpr("*", "1 AS license")).collect()}
    n = len(ODD)
    assert [got[n + i].text_license for i in range(6)] == ["MIT", "MIT", None, None, "MIT", None]
    assert got[n + 3].line_licenses == ["Apache-2.0"] and got[n + 4].line_licenses == ["MIT"]
    assert all(got[i].text_license is None and not got[i].line_licenses for i in [*range(n), None]) and len(got) == len(texts) + 1
    assert find_licenses(documents(spark, []).where("false")).count() == 0


def test_common_licences_with_headings_and_holders(spark):
    texts = {name: text for name, text in known_texts() if len(text) > 600}
    bsd = next(text for name, text in known_texts() if name == "BSD-3-Clause" and text.startswith("Redistribution"))
    # Made-up holders.
    given = [
        ("MIT", "The MIT License (MIT)\n\nCopyright Acme Inc. 2020\n\n" + MIT),
        ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2021, A. Person\nAll rights reserved.\n\n" + bsd.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")),
        *texts.items(),
    ]
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0", "ISC", "BSD-2-Clause"} <= set(texts)
    got = {r.doc_id: r.text_license for r in find_licenses(documents(spark, [text for _, text in given])).collect()}
    assert [got[i] for i in range(len(given))] == [name for name, _ in given]


def test_a_filled_in_appendix_is_recognised(spark):
    apache = max((text for name, text in known_texts() if name == "Apache-2.0"), key=len)
    template = "Copyright [yyyy] [name of copyright owner]"
    assert template in apache
    # Made-up holders.
    given = [apache.replace(template, line) for line in (template, "Copyright 2019 A. Person", "Copyright (c) Acme Inc. 2020-2021")]
    got = {r.doc_id: r.text_license for r in find_licenses(documents(spark, [*given, given[1] + " No."])).collect()}
    assert [got[i] for i in range(4)] == ["Apache-2.0"] * 3 + [None]
