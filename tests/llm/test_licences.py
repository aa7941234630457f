"""Licence notices are given their own family or none, never another one.

The texts around the notices are invented for the tests.
"""

from __future__ import annotations

import random

import pytest

from viewpulse.llm import licences

NOTICES = {
    "Licensed under CC BY-ND 4.0.": "CC-BY-ND", "Licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND",
    "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA", "Licensed under CC BY 4.0.": "CC-BY", "Licensed under CC BY-SA 4.0": "CC-BY-SA",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND",
    "Licensed under the Eclipse Public License 2.0": "EPL", "Licensed under the Mozilla Public License 2.0": "MPL-2.0",
    "Licensed under the Apache License, Version 1.1": "Apache-1.1", "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: GPL-2.0-only": "GPL", "SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL", "SPDX-License-Identifier: CC-BY-NC-4.0": "CC-BY-NC",
    "MIT License": "MIT", "The MIT License": "MIT", "BSD 3-Clause License": "BSD", "GNU General Public License": "GPL",
    "Licensed under the GNU Lesser General Public License, version 3": "LGPL",
    "Licensed under the GNU Affero General Public License, version 3": "AGPL"}
OTHERS = ["SPDX-License-Identifier: ISC", "Licensed under the Artistic License 2.0", "SPDX-License-Identifier: Zlib"]


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(600)]
    return licences.train([" ".join(rng.choices(words, k=20)).encode() for _ in range(400)])


def test_families(model):
    got = {notice: (model.classify(notice.encode()) or (None,))[0] for notice in NOTICES}
    assert got == NOTICES


def test_licences_without_templates_get_no_family(model):
    assert {(model.classify(n.encode()) or (licences.UNKNOWN,))[0] for n in OTHERS} == {licences.UNKNOWN}


def test_codes_in_other_text_do_not_count(model):
    assert model.classify("Sa nc la Released under the MIT License. nd sa".encode())[0] == "MIT"
