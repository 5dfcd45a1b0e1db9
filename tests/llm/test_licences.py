"""The notices here are abridged from the public licence texts, with fictitious copyright holders."""

from pyspark.sql import functions as F

from raceline.llm.licence_rules import FALLBACK_RULE, LICENCE_RULES, SENTENCE_PATTERNS
from raceline.llm.licences import scan_licences
from raceline.session import create_local_dataframe
from tests.llm.corpus import documents, prose
from tests.support import assert_same_rows, get_executed_plan

BSD_GRANT = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software must say so.\n"
BSD_ENDORSEMENT_CLAUSE = " * 4. No name may be used to endorse or promote products derived from this software.\n"
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE HOLDERS "AS IS" WITHOUT WARRANTY. IN NO EVENT SHALL THEY BE LIABLE.\n'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software.\n"
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies.\n"
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
GNU_NOTICE_TEMPLATE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""

NOTICE_CASES = {
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + WARRANTY_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE
    + WARRANTY_DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ADVERTISING_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-4-Clause"], "permissive"),
    MIT_GRANT + MIT_CONDITION + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    f"{ISC_GRANT}{ISC_CONDITION}. {WARRANTY_DISCLAIMER}": (["ISC"], "permissive"),
    f"{ISC_GRANT}. {WARRANTY_DISCLAIMER}": (["0BSD"], "permissive"),
    GNU_NOTICE_TEMPLATE.format("", 3): (["GPL-3.0-or-later"], "copyleft"),
    GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1): (["LGPL-2.1-or-later"], "copyleft"),
    GNU_NOTICE_TEMPLATE.format("Affero ", 3): (["AGPL-3.0-or-later"], "copyleft"),
    "This work is licensed under the GNU General Public Licence, version 2.": (
        ["GPL-2.0-only"],
        "copyleft",
    ),
    "License: GPLv2+": (["GPL-2.0-or-later"], "copyleft"),
    "Distributed under the GPL.": (["GPL"], "copyleft"),
    "// SPDX-License-Identifier: Apache-2.0": (["Apache-2.0"], "permissive"),
    "LICENSED!! UNDER!! THE!! APACHE!! LICENSE,!! VERSION!! 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0. See there.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Released under the MIT License. Art is licensed under CC BY-NC 4.0.": (
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 License.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public_domain",
    ),
    "© 2021 Example Ltd. All rights reserved.": (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    MIT_CONDITION + MIT_GRANT: ([], "unknown"),
    MIT_GRANT + "This license is void on Sundays. " + MIT_CONDITION: ([], "unknown"),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "Er kam mit dem Zug. The Apache lived under open skies.": ([], "none"),
}


def test_classifies_notices_by_sentence_sequence(spark):
    scanned = scan_licences(documents(spark, enumerate(NOTICE_CASES))).collect()
    assert {row.text: (row.licences, row.usage) for row in scanned} == NOTICE_CASES
    sentence_ids = next(row.sentence_ids for row in scanned if row.doc_id == 0)
    assert sentence_ids == [
        "copyright",
        "all_rights",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
        "as_is",
        "no_liability",
    ]


def test_handles_edge_case_rows(spark):
    notice = "\nReleased under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, notice * 2),
        (3, notice * 2),
        (None, prose("long", 100_000) + notice),
    ]
    scanned_df = scan_licences(documents(spark, rows).withColumn("licences", F.lit(0)))
    expected = [
        (1, [], "none"),
        (2, [], "none"),
        *[(doc_id, ["MIT"], "permissive") for doc_id in (3, 3, None)],
    ]
    assert_same_rows(
        scanned_df.where("key = 'own key'")
        .select("doc_id", "licences", "usage")
        .collect(),
        expected,
    )
    assert scan_licences(documents(spark, [])).collect() == []


def test_scan_plan_has_no_shuffle_or_python_udf(spark, tmp_path):
    create_local_dataframe(spark, [("text",)], "text string").write.parquet(
        str(tmp_path / "docs")
    )
    plan = get_executed_plan(scan_licences(spark.read.parquet(str(tmp_path / "docs"))))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        step.rstrip("?")
        for rule in (*LICENCE_RULES, FALLBACK_RULE)
        for step in rule.sequence.split()
    } <= set(SENTENCE_PATTERNS)
