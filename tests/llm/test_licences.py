from acrewatch.llm import reports
from acrewatch.llm.licences import scan_licences
from tests.llm.corpus import (
    diff_rows,
    make_documents_df,
    generate_text,
    read_rows,
    collect_tuples,
)

# The copyright holders in these notices are fictional.
BSD = """/* Copyright (c) 2011 Example Mills, Inc. and friends.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
ENDORSEMENT = " * 3. Our name may not be used to endorse or promote products\n *    derived from this software.\n"
ADVERTISING = " * 3. All advertising materials mentioning features or use of this software must say so.\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
GPL = (
    "# This program is free software; you can redistribute it and/or modify it under the terms of the GNU\n"
    "# General Public License as published by the Free Software Foundation; either version 2 of the License"
)
APACHE = """# Copyright 2019 Example Mills. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
"""

NOTICES = {
    APACHE: (["Apache-2.0"], "permissive"),
    "    Apache License\n  Version 2.0, January 2004\n\nTERMS AND CONDITIONS": (
        ["Apache-2.0"],
        "permissive",
    ),
    "  GNU LESSER GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n": (
        ["LGPL-3.0-only"],
        "copyleft",
    ),
    "// All rights reserved.\n// Use of this code is governed by a BSD-style\n// license.": (
        ["BSD"],
        "permissive",
    ),
    "/* SPDX-License-Identifier: GPL-2.0+ */": (["GPL-2.0-or-later"], "copyleft"),
    "# SPDX-License-Identifier: MIT OR Apache-2.0\nif isc or gpl: pass": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "SPDX-License-Identifier: (GPL-2.0 WITH a-note OR MIT) AND ISC": (
        ["GPL-2.0-only", "ISC", "MIT"],
        "copyleft",
    ),
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD + ADVERTISING + ENDORSEMENT: (["BSD-4-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_GRANT
    + 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY.': (["MIT-0"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], None),
    MIT_GRANT + "Except on Sundays. " + MIT_NOTICE: ([], None),
    GPL
    + ", or\n# (at your option) any later version.": (["GPL-2.0-or-later"], "copyleft"),
    GPL + ".": (["GPL-2.0-only"], "copyleft"),
    "int x\n// SPDX-License-Identifier: LGPL-2.1-or-later\nint y": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "This Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 Licence": (
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "© 2020 Example. All rights reserved. RELEASED UNDER THE MIT LICENCE.": (
        ["MIT"],
        "permissive",
    ),
    "Text: CC0. Pictures follow. All rights reserved.": (
        ["All-Rights-Reserved", "CC0-1.0"],
        "reserved",
    ),
    "This file is not licensed under the MIT License.": ([], None),
    "They studied at MIT and lost their driving licence.": ([], None),
    generate_text(0, 50_000)
    + ". This text is in the public domain": (["Public-Domain"], "public_domain"),
}


def test_classifies_notices_by_sentence_content_and_order(spark):
    scanned_df = scan_licences(make_documents_df(spark, list(enumerate(NOTICES))))
    assert [
        row[1:]
        for row in sorted(collect_tuples(scanned_df, "doc_id", "licences", "category"))
    ] == list(NOTICES.values())


def test_evidence_lists_sentence_numbers_and_identifiers(spark):
    scanned_df = scan_licences(
        make_documents_df(
            spark,
            [(1, "Hello. Copyright 1999 Example.\n\nAsk about the licence. Bye.")],
        )
    )
    evidence = [
        {"number": 1, "identifier": "copyright"},
        {"number": 2, "identifier": "unknown"},
    ]
    assert collect_tuples(scanned_df, "evidence", "n_unknown", "_found0") == [
        (evidence, 1, "mine")
    ]


def test_report_detects_sample_licences_without_false_positives(
    spark, corpus, empty_corpus
):
    licence_phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0-only": "under the gnu general public license, version 3",
        "MIT": "under the mit license",
    }
    expected = [
        (
            doc_id,
            ",".join(
                licence
                for licence, phrase in licence_phrases.items()
                if phrase in (text or "").lower()
            ),
        )
        for doc_id, text, *_ in read_rows(corpus)
    ]
    assert any(licences for _, licences in expected)
    assert not diff_rows(
        collect_tuples(reports.licence_report(spark, corpus), "doc_id", "licences"),
        expected,
    )
    assert collect_tuples(reports.licence_report(spark, empty_corpus)) == []
