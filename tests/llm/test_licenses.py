"""Tests for license detection. The notices are synthetic, based on the public license texts."""

import pytest

from silverpay.llm.license_rules import RULES, SENTENCES
from silverpay.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_tuples

BSD = """/* Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
ADVERTISING_CLAUSE = "All advertising materials mentioning features or use of this software must say so. "
ENDORSEMENT_CLAUSE = """Neither the name of Example nor its contributors may be used to endorse or promote
 products derived from this software without specific prior written permission. """
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it.\n"
MIT_NOTICE = (
    "The copyright notice and this permission notice shall be included in all copies. "
)
GNU = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("LICENCED UNDER THE GPLv2", ["GPL-2.0"], "copyleft"),
    ("Distributed under the GPL.", ["GPL"], "copyleft"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "noncommercial"),
    ("Licensed under CC BY 4.0", ["CC-BY-4.0"], "permissive"),
    (
        "Available under Creative Commons Attribution-ShareAlike 3.0.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"], "permissive"),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"], "copyleft"),
    (GNU.format("", "3"), ["GPL-3.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", "2.1"), ["LGPL-2.1-or-later"], "copyleft"),
    (GNU.format("Affero ", "3"), ["AGPL-3.0-or-later"], "copyleft"),
    (BSD + WARRANTY_DISCLAIMER, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT_CLAUSE + WARRANTY_DISCLAIMER, ["BSD-3-Clause"], "permissive"),
    (
        BSD + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE + WARRANTY_DISCLAIMER,
        ["BSD-4-Clause"],
        "permissive",
    ),
    (
        BSD + "3. Redistribution for a fee is forbidden. " + WARRANTY_DISCLAIMER,
        [],
        "unknown",
    ),
    (MIT_GRANT + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, [], "unknown"),
    ("no stop here\nAll rights reserved", ["All-Rights-Reserved"], "reserved"),
    (
        "All rights reserved. Released under ISC.",
        ["All-Rights-Reserved", "ISC"],
        "permissive",
    ),
    (
        "Licensed under MIT. Images licensed under CC BY-ND.",
        ["MIT", "CC-BY-ND"],
        "no_derivatives",
    ),
    (
        "This text is released into the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    (
        "Er kam mit dem Rad. Apache helicopters flew under the clouds near MIT.",
        [],
        "none",
    ),
    (
        f"{generate_text(1, 200_000)}\nReleased under the MIT License. " * 2,
        ["MIT"],
        "permissive",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    notices_df = documents(spark, [(n, text) for n, (text, *_) in enumerate(CASES)])
    return collect_tuples(scan_licenses(notices_df), "doc_id", "licenses", "usage")


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_licenses_and_usage(scanned, case):
    assert scanned[case] == (case, *CASES[case][1:])


def test_detects_short_license_names_with_every_grant_phrase(spark):
    verbs = "licensed, released, distributed, published, available, provided, modify it".split(
        ", "
    )
    phrases = [f"{verb} under" for verb in verbs]
    phrases += ["subject to the terms of", "license identifier", "governed by"]
    spdx_ids = {"the GPLv3": "GPL-3.0", "CC BY-NC 4.0": "CC-BY-NC-4.0", "MIT": "MIT"}
    expected = {
        f"This file: {phrase} {name}.": [spdx_ids[name]]
        for phrase in phrases
        for name in spdx_ids
    }
    result_df = scan_licenses(documents(spark, list(enumerate(expected))))
    licenses = dict(collect_tuples(result_df, "doc_id", "licenses"))
    assert [
        text for n, text in enumerate(expected) if licenses[n] != expected[text]
    ] == []


def test_reports_standalone_or_later_clause(spark):
    result_df = scan_licenses(documents(spark, [(1, "GPL-2.0-or-later")]))
    assert collect_tuples(result_df, "usage", "sentence_ids") == [
        ("unknown", ["OrLater"])
    ]


def test_rules_use_known_sentences_and_do_not_shadow_later_rules():
    sequences = [rule.sentences.split() for rule in RULES]
    assert {name for sequence in sequences for name in sequence} <= set(SENTENCES)
    for i, rule in enumerate(RULES):
        assert not any(
            f" {rule.sentences} " in f" {later_rule.sentences} "
            for later_rule in RULES[i + 1 :]
        )


def test_edge_case_rows_pass_through(spark):
    result_df = scan_licenses(with_clashing_columns(documents(spark, EDGE_CASE_ROWS)))
    assert collect_tuples(result_df.drop("doc_id")) == [([], "none", [])] * len(
        EDGE_CASE_ROWS
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_plan_has_no_shuffles_or_python_udfs(spark, data_dir):
    plan = get_physical_plan(
        scan_licenses(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
