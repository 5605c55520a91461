"""Licence notices in documents; the texts around them are made up."""

import textwrap

from indicata.llm import license_scan

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software."""
GNU = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public
License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: * Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. * Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS WARRANTIES ARE DISCLAIMED."""
THIRD = """* Neither the name of Example Ltd nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission. """

CASES = [
    (MIT, {"MIT"}),
    ("\n".join(f" * {line}" for line in textwrap.wrap(MIT, 70)), {"MIT"}),
    (GNU.format("", 2), {"GPL-2.0"}),
    ("\n".join(f"# {line}" for line in textwrap.wrap(GNU.format("", 3), 70)), {"GPL-3.0"}),
    (GNU.format("Lesser ", "2.1"), {"LGPL-2.1"}),
    (GNU.format("Lesser ", 3), {"LGPL-3.0"}),
    (GNU.format("Affero ", 3), {"AGPL-3.0"}),
    (BSD.format(""), {"BSD-2-Clause"}),
    (BSD.format(THIRD), {"BSD-3-Clause"}),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"CC-BY-4.0"}),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"}),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.", {"ISC"}),
    ("To the extent possible under law, Ann Lee has waived all copyright and related or neighboring rights to this work.", {"CC0-1.0"}),
    ("This is free and unencumbered software released into the public domain.", {"Unlicense"}),
    ("Licensed under CC BY 4.0. Released under the MIT License.", {"CC-BY-4.0", "MIT"}),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted.", {"BSD-3-Clause"}),
    ("A driving license is issued by the office and a copy of the form is kept for more details.", set()),
    ("Licensed under the Apache License, Version 1.1.", set()),
    ("Licensed under the Apache License, Version 2.0.", {"Apache-2.0"}),
    ("This is subject to the terms of the Mozilla Public License, v. 1.1.", set()),
    ("This is subject to the terms of the Mozilla Public License, v. 2.0.", {"MPL-2.0"}),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007", {"GPL-3.0"}),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright (C) 2007", {"LGPL-3.0"}),
    ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", {"Apache-2.0"}),
    ("Distributed under the Boost Software License, Version 1.0.", {"BSL-1.0"}),
    ("\n// SPDX-License-Identifier: Apache-2.0\n", {"Apache-2.0"}),
    ("\n/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */\n", {"GPL-2.0", "MIT"}),
    (None, set()),
]


def test_customary_notices_are_told_apart(spark):
    around = "An invented text about boats and rivers stands here. {} The boats went on down the river after that."
    rows = [(k, text and around.format(text)) for k, (text, _) in enumerate(CASES)]
    got = license_scan.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len({(r.doc_id, r.license) for r in got})
    assert {k: {r.license for r in got if r.doc_id == k} for k in range(len(CASES))} == {k: names for k, (_, names) in enumerate(CASES)}
