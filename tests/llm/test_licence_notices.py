"""Standard notices as they stand in real files, and prose that only resembles them."""

import pytest

from landledger.llm import licence_scan

ASF = """/*
 * Licensed to the Apache Software Foundation (ASF) under one or more
 * contributor license agreements.  See the NOTICE file distributed with
 * this work for additional information regarding copyright ownership.
 * The ASF licenses this file to You under the Apache License, Version 2.0
 * (the "License"); you may not use this file except in compliance with
 * the License.  You may obtain a copy of the License at
 */"""
ISC = """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
GPL3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, version 3 of the License."""
ZLIB = """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:"""
EPL = """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/"""


@pytest.mark.parametrize(("text", "licences"), [
    (ASF, ["Apache-2.0"]), (ISC, ["ISC"]), (GPL3, ["GPL-3.0-only"]), (ZLIB, ["Zlib"]), (EPL, ["EPL-2.0"]),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
    ("# SPDX-License-Identifier: (GPL-2.0-or-later AND BSD-3-Clause)\n\nint x;", ["GPL-2.0-or-later", "BSD-3-Clause"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007",
     ["GPL-3.0-only"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("Distributed under the Boost Software License, Version 1.0.\n(See accompanying file LICENSE_1_0.txt)", ["BSL-1.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ("They lived under either of the two bridges or the old mill.", []),
    ("It is not licensed under the MIT license OR anything else.", []),
])
def test_notice(text, licences):
    assert licence_scan.matched_licences(licence_scan.known_sentences(text)) == licences
