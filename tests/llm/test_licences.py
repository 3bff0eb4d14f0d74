"""Tests of licence detection on synthetic notices based on standard licence wording."""

import random

import pytest

from terranest.llm import licences, queries
from terranest.llm.licence_rules import RULES, SENTENCE_PATTERNS, TERMS
from terranest.llm.licences import scan_licences
from tests.llm.support import EDGE_CASE_TEXTS, read_column, corpus, random_text

BSD = """Copyright (c) 2020 Nobody Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without modification, are permitted
 * provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must
 *    reproduce the above copyright notice.
"""
ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software must say so.\n"
ENDORSEMENT_CLAUSE = " * No name may be used to endorse or promote products derived from this software.\n"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software. The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
GNU = """# This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
# Public License as published by the Free Software Foundation, either version {} of the License, or (at your
# option) any later version. You should have received a copy of the GNU General Public License."""
NOTICES = [
    (BSD, "BSD-2-Clause", "permissive"),
    (BSD + ENDORSEMENT_CLAUSE, "BSD-3-Clause", "permissive"),
    (BSD + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE, "BSD-4-Clause", "permissive"),
    (ENDORSEMENT_CLAUSE + BSD, "BSD-2-Clause", "permissive"),
    (MIT, "MIT", "permissive"),
    (GNU.format("", 3), "GPL-3.0-or-later", "copyleft"),
    (GNU.format("Lesser ", 2.1), "LGPL-2.1-or-later", "weak_copyleft"),
    (GNU.format("Affero ", 3), "AGPL-3.0-or-later", "copyleft"),
    ("Distributed under GPLv2.", "GPL-2.0-only", "copyleft"),
    ("Available under MIT or Apache 2.0.", "Apache-2.0 MIT", "permissive"),
    ("Released under the GPL.", "LicenseRef-GPL", "copyleft"),
    ("RELEASED UNDER THE\nMIT LICENCE", "MIT", "permissive"),
    (
        'Licensed under the Apache License, Version 2.0 (the "License").',
        "Apache-2.0",
        "permissive",
    ),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        "MPL-2.0",
        "weak_copyleft",
    ),
    (
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported.",
        "CC-BY-NC-SA-3.0",
        "non_commercial",
    ),
    ("See https://creativecommons.org/licenses/by/4.0/", "CC-BY-4.0", "permissive"),
    (
        "Code is under the MIT license. Pictures: CC BY-ND 4.0.",
        "CC-BY-ND-4.0 MIT",
        "no_derivatives",
    ),
    (
        "// SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Some-exception)\ncode",
        "GPL-2.0-only MIT",
        "copyleft",
    ),
    (
        "This text is dedicated to the public domain.",
        "LicenseRef-Public-Domain",
        "public_domain",
    ),
    (
        "© 2020 Personne. Tous droits réservés.",
        "LicenseRef-All-Rights-Reserved",
        "reserved",
    ),
    ("This is not licensed under the MIT License.", "", "unknown"),
    ("Use it under the Example Corporation License.", "", "unknown"),
    (
        "Copyright 2020. Er kam mit dem Hund, and the Apache saw version 2 of it.",
        "",
        "none",
    ),
    ("Released under MPL 2.0.", "MPL-2.0", "weak_copyleft"),
    ("Distributed under the EPL-2.0.", "EPL-2.0", "weak_copyleft"),
    ("Released under\n * the MIT terms.", "MIT", "permissive"),
    ("Pictures: CC BY 4.0.", "CC-BY-4.0", "permissive"),
    ("It needs Python 3 or later.", "", "none"),
]
# Minimal example phrases for each known sentence pattern, separated by "|".
PHRASE_PATTERNS = {
    "copyright": "copyright 2020",
    "reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
    "mit_named": "under mit|under the mit|licence mit|or expat license|mit licensed",
    "mit_notice": "this permission notice shall be included in all copies or substantial portions",
    "isc_grant": "permission to use copy modify and distribute this software for any purpose with or without",
    "bsd2_named": "under bsd 2 clause|under 2 clause bsd|under simplified bsd",
    "bsd3_named": "under bsd 3 clause|under 3 clause bsd|under new bsd",
    "boost_named": "boost software license 1.0",
    "apache_named": "under apache 2.0|apache license version 2",
    "mozilla_named": "under mpl 2.0|under mpl v2|under mozilla public license 2",
    **{
        f"eclipse{n}_named": f"under epl {n}.0|under eclipse public license v{n}"
        for n in "12"
    },
    "gnu_copy": "you should have received a copy of the gnu|see the gnu terms for more details",
    "AGPL_named": "under agpl|gnu affero general public license",
    "LGPL_named": "under lgplv3|gnu library general public license",
    "GPL_named": "under gpl|gnu general public license",
    **{
        f"gnu_{n}": f"gplv{n}|general public license version {n}"
        for n in ("1", "2", "2.1", "3")
    },
    "or_later": "any later version|2 or later|2 or newer",
    "commons_named": "cc by|creative commons attribution|creativecommons org licenses by",
    **{
        f"commons_{part}": f"cc by {part}"
        for part in ("NC", "ND", "SA", "2", "2.5", "3", "4")
    },
    "cc0_named": "under cc0|under creative commons zero|cc0 1.0|creativecommons org publicdomain zero",
    "dedication": "is in the public domain",
    "as_is": "provided as is|on an as is basis|without warranty",
}


@pytest.fixture(scope="module")
def scanned(spark) -> dict:
    return {
        row.doc_id: row
        for row in scan_licences(
            corpus(spark, [text for text, _, _ in NOTICES])
        ).collect()
    }


@pytest.mark.parametrize("number", range(len(NOTICES)))
def test_detects_licences_and_terms(scanned, number):
    assert (" ".join(scanned[number].licences), scanned[number].terms) == NOTICES[
        number
    ][1:]


def test_reports_matched_sentences_in_order(scanned):
    assert scanned[1].sentences == [
        "copyright",
        "reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
        "bsd_endorsement",
    ]


def test_keyword_prefilter_does_not_change_results(spark, monkeypatch):
    """Sentences missing from ``PHRASE_PATTERNS`` have literal patterns, which serve as their own example phrases."""
    cases = [
        (sentence_id, phrase.replace(" ", separator))
        for sentence_id, phrases in (
            SENTENCE_PATTERNS
            | PHRASE_PATTERNS
            | {"unknown": "licensor|redistributed|warranties"}
        ).items()
        for phrase in phrases.split("|")
        for separator in (" ", "\n", " ", "-", "_", "\r\n * ")
    ]
    documents = corpus(spark, [text for _, text in cases])
    with_prefilter = sorted(scan_licences(documents).collect())
    monkeypatch.setattr(licences, "CUES", ("",))
    assert with_prefilter == sorted(scan_licences(documents).collect())
    assert [
        case for case, row in zip(cases, with_prefilter) if case[0] not in row.sentences
    ] == []


def test_rules_reference_only_known_sentences_and_terms():
    assert all(
        rule.terms in TERMS
        and set(rule.sentences.split()) <= {*SENTENCE_PATTERNS, "..."}
        for rule in RULES
    )


def test_handles_edge_case_rows_and_notice_inside_long_sentence(spark):
    filler = random_text(random.Random(1), 50_000, "and or under ka")
    texts = [*EDGE_CASE_TEXTS, f"{filler} released under the MIT License {filler}"] * 2
    rows = scan_licences(corpus(spark, texts, [None] * len(texts))).collect()
    assert (
        sorted(row.terms for row in rows)
        == ["none"] * 2 * len(EDGE_CASE_TEXTS) + ["permissive"] * 2
    )


def test_query_detects_corpus_licences_without_false_positives(spark, sample_dir):
    licence_by_marker = {
        "Apache Lic": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0-only",
        "MIT Lic": "MIT",
    }
    actual = {
        row.doc_id: row.licences
        for row in queries.document_licences(spark, sample_dir).collect()
    }
    for doc_id, text in zip(
        *(read_column(sample_dir, "documents", name) for name in ("doc_id", "text"))
    ):
        expected = " ".join(
            licence for marker, licence in licence_by_marker.items() if marker in text
        )
        assert actual[doc_id] == (
            expected
            or "LicenseRef-All-Rights-Reserved" * ("All rights reserved" in text)
        )
