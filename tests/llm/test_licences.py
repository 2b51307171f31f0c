"""Tests for licence detection based on matched sentences and their order."""

from shelflake.llm.licences import scan_licences
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    generate_text,
    has_no_python_udfs,
)

BSD_HEADER = """Copyright (c) 2020 Example Inc. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_NON_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software."
MIT_PERMISSION_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies. "
GNU_HEADER_TEMPLATE = """# You can redistribute it and/or modify it under the terms of the GNU {}General Public
# License as published by the Free Software Foundation; either version {} of the License."""

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("Licensed under the Apache Licence, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "Released under the GNU General Public License (GPL) v2.",
        ["GPL-2.0"],
        "copyleft",
    ),
    ("Distributed under the GPL.", ["GPL"], "copyleft"),
    (GNU_HEADER_TEMPLATE.format("", "2"), ["GPL-2.0"], "copyleft"),
    (GNU_HEADER_TEMPLATE.format("Lesser ", "2.1"), ["LGPL-2.1"], "copyleft"),
    (GNU_HEADER_TEMPLATE.format("Affero ", "3"), ["AGPL-3.0"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("LICENSED UNDER CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non-commercial"),
    ("Available under CC BY 3.0", ["CC-BY-3.0"], "permissive"),
    (
        "Available under Creative Commons Attribution-ShareAlike.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: LGPL-3.0-or-later", ["LGPL-3.0"], "copyleft"),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"], "permissive"),
    (BSD_HEADER, ["BSD-2-Clause"], "permissive"),
    (BSD_HEADER + BSD_NON_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (MIT_PERMISSION_GRANT + MIT_NOTICE_CLAUSE, ["MIT"], "permissive"),
    (MIT_NOTICE_CLAUSE + MIT_PERMISSION_GRANT, [], "none"),
    (MIT_PERMISSION_GRANT + "One. Two. Three. " + MIT_NOTICE_CLAUSE, [], "none"),
    ("All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    (
        "Released under CC0. All rights reserved.",
        ["CC0-1.0", "All-Rights-Reserved"],
        "proprietary",
    ),
    (f"{generate_text(1, 40_000)}.\nReleased under MIT. " * 2, ["MIT"], "permissive"),
    ("This is not licensed under the MIT License.", [], "none"),
    ("She studied at MIT, and has a driving licence. The GPL is a topic.", [], "none"),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_known_licence_notices(spark):
    rows = [(n, text) for n, (text, _, _) in enumerate(CASES)]
    scanned_df = scan_licences(documents(spark, [*rows, rows[0], (None, CASES[0][0])]))
    actual = scanned_df.collect()
    assert [row[1:3] for row in actual] == [
        case[1:] for case in [*CASES, CASES[0], CASES[0]]
    ]
    assert actual[16].sentences == ["mit-permission", "mit-notice"]
    assert has_no_python_udfs(scanned_df) and "Exchange" not in get_executed_plan(
        scanned_df
    )


def test_handles_empty_input(spark):
    assert scan_licences(documents(spark, [])).collect() == []
