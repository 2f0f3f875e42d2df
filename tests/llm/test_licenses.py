"""Test license detection on realistic notices and on license mentions that should not match."""

import pytest

from lexitally.llm import queries
from lexitally.llm.licenses import scan_licenses
from tests.helpers import assert_rows
from tests.llm.inputs import collect_by_id, documents, uses_python_workers

COPYRIGHT_NOTICE = "Copyright (c) 2019, Example Inc. All rights reserved.\n"
BSD_PREAMBLE = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:\n"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and these conditions.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice and these conditions.\n"
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
GNU_NOTICE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Lesser General Public License as published by
# the Free Software Foundation, either version 2.1 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."""
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software.
The above copyright notice and this permission notice shall be included in all copies.
THE SOFTWARE IS PROVIDED "AS IS"."""
LONG_TEXT = (
    "Many words. " * 100_000
    + "All rights reserved. " * 3_000
    + "Released under AGPLv3."
)

CASES = [
    (
        COPYRIGHT_NOTICE
        + BSD_PREAMBLE
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        COPYRIGHT_NOTICE + BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [], None),
    (GNU_NOTICE, ["LGPL-2.1-or-later"], "copyleft"),
    ("MIT License\n\n" + COPYRIGHT_NOTICE + MIT_TEXT, ["MIT"], "permissive"),
    (
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nPreamble",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: GPL-2.0+ OR BSD-3-Clause",
        ["BSD-3-Clause", "GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        "Dual licenced under the MIT licence or the Apache License, Version 2.0.",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("no full stop\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under the Creative Commons Attribution-ShareAlike 3.0 License.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("License: CC0", ["CC0-1.0"], "public_domain"),
    (COPYRIGHT_NOTICE, ["All-Rights-Reserved"], "restricted"),
    ("We compared the GPL with the MIT License at length.", [], None),
    ("This is not licensed under the GPLv3.", [], None),
    (LONG_TEXT, ["AGPL-3.0-only", "All-Rights-Reserved"], "restricted"),
    ("", [], None),
    (None, [], None),
]


@pytest.fixture(scope="module")
def scanned(spark):
    result_df = scan_licenses(documents(spark, enumerate(text for text, *_ in CASES)))
    assert not uses_python_workers(result_df)
    return collect_by_id(result_df)


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_expected_licenses_and_terms(scanned, number):
    _, licenses, terms = CASES[number]
    assert (scanned[number].licenses, scanned[number].terms) == (licenses, terms)


def test_sentences_are_identified_in_order(scanned):
    assert scanned[1].sentence_ids == [
        "COPYRIGHT",
        "RIGHTS-RESERVED",
        "BSD-PERMISSION",
        "BSD-SOURCE",
        "BSD-BINARY",
    ]
    assert scanned[14].sentence_ids == ["UNKNOWN"]


def test_sample_detections_match_documents_with_notices(
    spark, sample_dir, sample_texts
):
    rows_by_id = collect_by_id(queries.document_licenses(spark, sample_dir))
    expected_ids = {
        doc_id
        for doc_id, text in sample_texts.items()
        if "sed under " in text or "rights reserved" in text
    }
    assert expected_ids and expected_ids == {
        doc_id for doc_id, row in rows_by_id.items() if row.licenses
    }


def test_handles_duplicates_null_ids_and_empty_input(spark):
    rows = [(None, "License: MIT"), (1, "License: MIT"), (1, "License: MIT")]
    assert_rows(
        scan_licenses(documents(spark, rows)).select("doc_id", "licenses"),
        [(doc_id, ["MIT"]) for doc_id, _ in rows],
    )
    assert scan_licenses(documents(spark, [])).count() == 0
