"""Licence passages against a plain scan; fingerprints against their texts."""

import hashlib
import random

from tillroll.llm import licenses, merkle


def plain_scan(text, threshold):
    passages, tokens = [], licenses.words(text)
    known = {w for _, t, _ in licenses.TEMPLATES for w in licenses.words(t)}
    tokens = [w if w in known else None for w in tokens]
    pairs = list(zip(tokens, tokens[1:]))
    for name, template, needed in licenses.TEMPLATES:
        needed = set(licenses.words(needed))
        if not needed <= set(tokens):
            continue
        want = licenses.words(template)
        want_pairs, n = set(zip(want, want[1:])), min(len(want), len(tokens))
        if len(want_pairs & set(pairs)) < threshold * len(want_pairs) / 2:
            continue
        for i in range(len(tokens) - n + 1):
            have = set(pairs[i : i + n - 1])
            common = len(have & want_pairs)
            if have and needed <= set(tokens[i : i + n]) and 2 * common / (len(have) + len(want_pairs)) >= threshold:
                passages.append((-common, -2 * common / (len(have) + len(want_pairs)), i, name, n))
    best, used = {}, set()
    for _, score, i, name, n in sorted(passages):
        if used.isdisjoint(range(i, i + n)):
            used.update(range(i, i + n))
            best |= {one: max(best.get(one, 0), -score) for one in name.split(" AND ")}
    return best


def test_licenses_match_plain_scan(documents):
    rng = random.Random(4)
    pool = [w for _, t, _ in licenses.TEMPLATES for w in t.split()] + ["cat", "the", "of"]
    texts = [None, "", "MIT", "Foo. Licensed under the\nApache license version 2.0! Bar"]
    for _ in range(150):
        _, template, _ = rng.choice(licenses.TEMPLATES)
        noise = [" ".join(rng.choices(pool, k=rng.randint(0, 30))) for _ in range(2)]
        cut = template.split()[: rng.randint(2, 40)]
        texts.append(f"{noise[0]} {' '.join(cut)} {noise[1]}")
    got = {}
    for r in licenses.scan_licenses(documents(enumerate(texts)), threshold=0.8).collect():
        got.setdefault(r.doc_id, {})[r.license] = r.score
    assert got == {i: best for i, t in enumerate(texts) if (best := plain_scan(t, 0.8))}
    assert "Apache-2.0" in got[3]


def test_one_licence_for_a_passage():
    scanner = licenses.LicenseScanner(licenses.TEMPLATES, 0.8)
    gpl = "This work is licensed under the GNU General Public License, version {}."
    by = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    assert set(scanner.scan("Foo. " + gpl.format(3) + " Bar")) == {"GPL-3.0-only"}
    assert set(scanner.scan(by.format(""))) == {"CC-BY-4.0"}
    assert set(scanner.scan(by.format("-ShareAlike"))) == {"CC-BY-SA-4.0"}
    assert set(scanner.scan(gpl.format(3) + " Some words between. " + gpl.format(2))) == {"GPL-3.0-only", "GPL-2.0-only"}


def test_usual_notices():
    scanner = licenses.LicenseScanner(licenses.TEMPLATES, 0.8)
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        free: "GPL-3.0-or-later",
        free.replace("program", "library").replace("GNU", "GNU Lesser"): "LGPL-3.0-or-later",
        "Released under the BSD 2-Clause License.": "BSD-2-Clause",
        "It is made available under the terms of the Eclipse Public License 2.0": "EPL-2.0",
        "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License 4.0": "CC-BY-SA-4.0",
        "Creative Commons Attribution-ShareAlike License 4.0": "CC-BY-SA-4.0",
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\nCopyright (C) 2007 Free Software Foundation, Inc.": "GPL-3.0-only",
        "Eclipse Public License - v 2.0\nTHE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE": "EPL-2.0",
    }
    assert {text: set(scanner.scan(text)) for text in notices} == {text: {name} for text, name in notices.items()}
    # Each notice is recognised as its own licence and no other.
    wrong = {(name, text, *scanner.scan(text)) for name, text, _ in licenses.TEMPLATES if set(scanner.scan(text)) != set(name.split(" AND "))}
    assert not wrong


def test_notices_of_two_licences():
    scanner = licenses.LicenseScanner(licenses.TEMPLATES, 0.8)
    for text in ("Dual licensed under MIT and Apache 2.0", "either of Apache License, Version 2.0 or MIT license", "Licensed under the MIT license or the Apache License 2.0, as you like"):
        assert set(scanner.scan(text)) == {"MIT", "Apache-2.0"}


def test_no_licence_without_its_name():
    """The ordinary words of a notice around something else are no notice."""
    scanner = licenses.LicenseScanner(licenses.TEMPLATES, 0.8)
    assert not scanner.scan("She ran the shop under the terms of the lease")
    for _, text, needed in licenses.TEMPLATES:
        if needed:
            naming = set(licenses.words(needed))
            prose = " ".join("lease" if w in naming else w for w in licenses.words(text))
            assert not scanner.scan(f"She ran the shop {prose} of her aunt"), prose


def test_tree_locates_an_edit():
    rng = random.Random(6)
    text = "\n".join(" ".join(rng.choices(["one", "two", "third", "cats", "dog"], k=30)) for _ in range(60))
    changed = text[:4000] + "XYZ" + text[4003:]
    (stretch,) = merkle.edits(merkle.tree(text), merkle.tree(changed))
    assert stretch[0] <= 4000 < 4003 <= stretch[1] and stretch[1] - stretch[0] < 250
    assert merkle.edits(merkle.tree(text), merkle.tree(text)) == []


def test_only_equal_texts_are_wholly_alike():
    rng = random.Random(9)
    text = "\n".join(" ".join("".join(rng.choices("abcdens", k=5)) for _ in range(40)) for _ in range(2000))
    whole = merkle.fingerprint(merkle.tree(text))
    assert merkle.likeness(whole, whole) == 1 and merkle.likeness(*(merkle.fingerprint(merkle.tree(t)) for t in ("", "a"))) < 1
    for _ in range(20):  # thousands of pieces, one letter changed
        at = rng.randrange(len(text))
        changed = text[:at] + "#" + text[at + 1 :]
        assert 0.9 < merkle.likeness(whole, merkle.fingerprint(merkle.tree(changed))) < 1


def test_fingerprint_edits(documents):
    rng = random.Random(7)
    texts = [None, "", "That it.", "x"] + [" ".join("".join(rng.choices("abcdens", k=5)) for _ in range(rng.randint(20, 900))) for _ in range(80)]
    texts += texts[10:14]
    got = {r.doc_id: r for r in merkle.fingerprint_edits(documents(enumerate(texts))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        n = len(text) // 3
        changed = text[: len(text) - n] + after[:n]
        assert got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert got[i].n_chars == len(text)
        if len(text) > 100:
            assert got[i].near_edited > 0.45 and got[i].near_next < 0.2
            assert got[i].first_edit <= len(text) - n + 1
    assert got[10].fingerprint == got[84].fingerprint != got[11].fingerprint
    assert merkle.fingerprint_edits(documents([])).count() == 0
    assert merkle.fingerprint_edits(documents([(5, "alone here")])).count() == 1
