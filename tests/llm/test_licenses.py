"""Tests for license detection, using synthetic files that quote abridged public license notices."""

from orderkiln.llm.license_rules import SENTENCES
from orderkiln.llm.licenses import scan_licenses
from tests.llm.corpus import TextGenerator, make_documents
from tests.support import collect_sorted

BSD_GRANT = """/* Copyright (c) 2020 Made Up Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or
 * without modification, are permitted provided that:
 * 1. Redistributions of source code must retain this notice.
"""
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce this notice.\n"
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software without permission.\n"
MIT = """# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software.
# The above copyright notice and this permission notice shall be included in all copies."""
GNU = "Use it under the terms of the GNU {}General Public License as published by the Free Software Foundation; {}"

CASES = {
    BSD_GRANT + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_BINARY_CLAUSE + BSD_GRANT: (["All-Rights-Reserved"], "proprietary"),
    BSD_GRANT
    + " * Redistribution for money is forbidden.\n"
    + BSD_BINARY_CLAUSE: (["All-Rights-Reserved"], "proprietary"),
    MIT: (["MIT"], "permissive"),
    "RELEASED UNDER THE MIT LICENCE": (["MIT"], "permissive"),
    "// SPDX-License-Identifier: Apache-2.0 OR MIT": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    GNU.format("", "either version 2 of the License, or any later version."): (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    GNU.format("Lesser ", "version 2.1."): (["LGPL-2.1-only"], "copyleft"),
    GNU.format("Affero ", "version 3."): (["AGPL-3.0-only"], "copyleft"),
    "Licensed under GPLv3.": (["GPL-3.0-only"], "copyleft"),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Code under the MIT license. Text under CC BY-NC-SA 4.0.": (
        ["CC-BY-NC-SA", "MIT"],
        "restricted",
    ),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "This file is distributed under the GNU GPL v3.": (["GPL-3.0-only"], "copyleft"),
    "Released under Apache 2.0.": (["Apache-2.0"], "permissive"),
    "Released under MIT.": (["MIT"], "permissive"),
    "This is not released under MIT.": ([], "unknown"),
    "They studied under a chemist at MIT. Sooner or later it rains.": ([], "none"),
    "We met at MIT. Copyright 2020.": ([], "none"),
    TextGenerator().text(100_000)
    + "\nLicensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "": ([], "none"),
    None: ([], "none"),
}

EXAMPLES = {
    "mit_grant": "Permission is hereby granted, free of charge, to any person obtaining a copy.",
    "mit_condition": "The above copyright notice and this permission notice shall be included in all copies.",
    "isc_grant": "Permission to use, copy, modify and distribute this software for any purpose with or without fee.",
    "bsd_grant": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "bsd_source": "Redistributions of source code must retain this.",
    "bsd_binary": "Redistributions in binary form must reproduce this.",
    "bsd_advertising": "All advertising\n * materials mentioning features or use of this software must say so.",
    "bsd_endorsement": "No name may be used to endorse or promote products derived from this software.",
    "mit_notice": "Released under MIT.",
    "isc_notice": "Governed by ISC.",
    "bsd2_notice": "Subject to BSD-2-Clause.",
    "bsd3_notice": "Released under the new BSD terms.",
    "apache2_notice": "Released under Apache 2.0.",
    "mpl2_notice": "Released under MPL 2.0.",
    "affero": "Released under AGPLv3.",
    "lesser": "Released under the LGPL.",
    "gpl2_notice": "Released under GPLv2.",
    "gpl21_notice": "Released under LGPL 2.1.",
    "gpl3_notice": "Released under the GNU GPL v3.",
    "or_later": "Released under GPLv2 or later.",
    "cc_by": "Creative\nCommons Attribution 4.0",
    "cc_nc": "CC_BY_NC",
    "cc_sa": "CC\nBY-SA",
    "cc_nd": "(CC) BY-ND",
    "cc_zero": "Creative-Commons Zero",
    "unlicense": "This is free and unencumbered software released into the public\n# domain.",
    "rights_reserved": "All rights reserved.",
    "disclaimer": "In no event shall the authors be liable.",
    "pointer": "You should have received a copy of the GPL.",
    "copyright": "Copyright 2020.",
}


def test_detects_licenses_from_sentence_sequences(spark):
    actual = collect_sorted(
        scan_licenses(make_documents(spark, CASES)),
        "doc_id",
        "license_scan.licenses",
        "license_scan.category",
    )
    assert [row[1:] for row in actual] == list(CASES.values())


def test_detects_each_known_sentence_in_isolation(spark):
    docs = make_documents(spark, [EXAMPLES[name] for name in SENTENCES])
    actual = collect_sorted(scan_licenses(docs), "doc_id", "license_scan.sentence_ids")
    assert [
        name
        for name, (_, sentence_ids) in zip(SENTENCES, actual, strict=True)
        if name not in sentence_ids
    ] == []


def test_detects_custom_sentences_without_legal_keywords(spark):
    docs = make_documents(spark, ["Hello. Do as you please.", "Hello.", "", None])
    scanned = scan_licenses(docs, SENTENCES | {"anything": "do as you please"})
    assert collect_sorted(scanned, "doc_id", "license_scan.sentence_ids") == [
        (0, ["anything"]),
        (1, []),
        (2, []),
        (3, []),
    ]


def test_handles_edge_case_rows(spark):
    docs = make_documents(spark, [f"{MIT}\n{MIT}"] * 3, [1, 1, None])
    scanned = scan_licenses(scan_licenses(docs))
    assert scanned.columns == [*docs.columns, "license_scan"]
    assert (
        collect_sorted(scanned, "license_scan.*")
        == [(["MIT"], "permissive", ["mit_grant", "mit_condition"] * 2)] * 3
    )
    assert scan_licenses(make_documents(spark, [])).collect() == []
