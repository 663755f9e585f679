"""Tests for text-based license detection and inheritance from parent directories. All files are synthetic."""

import math
from collections import Counter

import pytest

from tastemap.llm.license_templates import TEMPLATES
from tastemap.llm.licenses import scan_licenses
from tastemap.runtime import create_small_df
from tests.llm.support import collect_by_id, prose

FILES_SCHEMA = "doc_id BIGINT, path STRING, text STRING"
LONGEST_TEMPLATES = {
    spdx: text
    for spdx, text in sorted(TEMPLATES, key=lambda template: len(template[1]))
}
NOTICES = {
    "This project is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
    "SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1",
    "This project is licensed under the terms of the MIT license.": "MIT",
    "This source code is licensed under the MIT license found in the\n"
    "LICENSE file in the root directory of this source tree.": "MIT",
    "Widgets may be shared under the terms of the GNU General Public License\nversion 3, as shipped here.": "GPL-3.0",
    "Our parser comes to you under the GNU Lesser General Public License v3.0 or newer.": "LGPL-3.0",
    "The whole toolkit is available under GPLv2 from our home page.": "GPL-2.0",
    "Released under CC-BY-SA 4.0": "CC-BY-SA-4.0",
    "CC-BY-NC-4.0": "CC-BY-NC-4.0",
    "Icons were drawn by Someone and are offered under CC BY-NC-SA 4.0 to everybody.": "CC-BY-NC-SA-4.0",
    "Distributed under the Apache 2.0 licence, like our other tools.": "Apache-2.0",
    "Author: Someone. License: ISC. Status: stable": "ISC",
    "They studied at the MIT campus and got a driving license there.": None,
    "Our old tools came under the Apache License, Version 1.1, many years ago.": None,
    "The license server answers on port 3, in version 2.0 of the protocol.": None,
    "Kaffee mit Milch? Mit. Die Software kommt\nmit": None,
}


def make_source_with_header(text):
    return (
        "".join(
            f"# {line}\n" for line in ["Copyright 2020 Someone", "", *text.splitlines()]
        )
        + "\nprint(1)\n"
    )


def test_files_use_declared_license_or_inherit_from_nearest_ancestor(
    spark, no_python_in_tasks
):
    cases_by_path = {
        "a/LICENSE": (
            f"Copyright (c) 2019 Someone\n\n{LONGEST_TEMPLATES['MIT']}",
            "MIT",
            0,
            "license_file",
        ),
        "a/main.py": ("print(1)", "MIT", 0, "inherited"),
        "a/x/y/z/deep.py": (None, "MIT", 0, "inherited"),
        "a/vendor/COPYING.txt": (
            LONGEST_TEMPLATES["BSD-3-Clause"],
            "BSD-3-Clause",
            3,
            "license_file",
        ),
        "a/vendor//./lib/code.c": ("", "BSD-3-Clause", 3, "inherited"),
        "a/vendor/own.py": (
            make_source_with_header(LONGEST_TEMPLATES["Apache-2.0"]),
            "Apache-2.0",
            5,
            "header",
        ),
        "a/vendored/license_check.py": (
            "a driving licence gives permission to drive",
            "MIT",
            0,
            "inherited",
        ),
        "a/closed/LICENSE.md": (
            "All rights reserved.",
            "NOASSERTION",
            7,
            "license_file",
        ),
        "a/closed/secret.py": ("pass", "NOASSERTION", 7, "inherited"),
        "b/readme": (prose(0, 50), None, None, "none"),
        "b/two.c": (
            make_source_with_header(LONGEST_TEMPLATES["BSD-2-Clause"]),
            "BSD-2-Clause",
            10,
            "header",
        ),
        "b/long.txt": (
            f"{prose(1, 200_000)}\nLicensed under CC BY-NC 4.0.\nmore",
            "CC-BY-NC-4.0",
            11,
            "header",
        ),
        "b/tag.rs": (
            "// SPDX-License-Identifier: GPL-2.0\r\nfn main() {}",
            "GPL-2.0",
            12,
            "header",
        ),
        "b/gnu.c": (
            make_source_with_header(LONGEST_TEMPLATES["LGPL-2.1"]),
            "LGPL-2.1",
            13,
            "header",
        ),
        "c/LICENSE-MIT": ("MIT License", "MIT", 14, "license_file"),
        "c/LICENSE-ISC": ("ISC License", "ISC", 15, "license_file"),
        "c/tie.py": ("", "ISC", 15, "inherited"),
        "c/inline": (
            f"{prose(2, 40)}. Licensed under the MIT license. {prose(3, 40)}",
            "MIT",
            17,
            "header",
        ),
        None: ("no path", None, None, "none"),
    }
    rows = [
        (doc_id, path, case[0])
        for doc_id, (path, case) in enumerate(cases_by_path.items())
    ]
    files_df = create_small_df(
        spark, [*rows, rows[0], (None, "b/LICENSE", "MIT License")], FILES_SCHEMA
    )
    result_df = scan_licenses(
        files_df.selectExpr("*", "1 AS license", "2 AS directory", "3 AS origin")
    )
    expected = {doc_id: case[1:] for doc_id, case in enumerate(cases_by_path.values())}
    assert collect_by_id(result_df, "license", "declared_in", "origin") == expected


def test_distinguishes_each_template_from_related_licenses(spark):
    rows = [
        (doc_id, f"{doc_id}/LICENSE", text)
        for doc_id, (_, text) in enumerate(TEMPLATES)
    ]
    result_df = scan_licenses(create_small_df(spark, rows, FILES_SCHEMA))
    assert collect_by_id(result_df, "license") == {
        doc_id: spdx for doc_id, (spdx, _) in enumerate(TEMPLATES)
    }


def test_detects_each_template_in_source_file_header(spark):
    rows = [
        (doc_id, f"{doc_id}/main.py", make_source_with_header(text))
        for doc_id, (_, text) in enumerate(TEMPLATES)
    ]
    expected = {doc_id: (spdx, "header") for doc_id, (spdx, _) in enumerate(TEMPLATES)}
    assert (
        collect_by_id(
            scan_licenses(create_small_df(spark, rows, FILES_SCHEMA)),
            "license",
            "origin",
        )
        == expected
    )


def test_matches_against_custom_templates(spark):
    templates_df = create_small_df(
        spark,
        [("open", "share and enjoy"), ("closed", "Hush")],
        "license STRING, text STRING",
    )
    rows = [
        (1, "a/b", "Dear friends from far away, share-and-enjoy our little gift"),
        (2, "a/c", "hush"),
    ]
    assert collect_by_id(
        scan_licenses(create_small_df(spark, rows, FILES_SCHEMA), templates_df),
        "license",
    ) == {1: "open", 2: "closed"}


def test_all_rights_reserved_blocks_inheritance_but_explicit_license_takes_precedence(
    spark,
):
    copyright_notice = "Copyright 2020 Someone. All rights reserved."
    bsd_text = (
        LONGEST_TEMPLATES["BSD-3-Clause"]
        .replace("THIS SOFTWARE IS", "\n\nTHIS SOFTWARE IS")
        .replace("holder nor", "Acme nor")
    )
    cases_by_path = {
        "a/LICENSE": (
            f"{copyright_notice} {LONGEST_TEMPLATES['MIT']}".replace("merge", "blend"),
            "MIT",
            "license_file",
        ),
        "a/COPYING": (copyright_notice, "NOASSERTION", "license_file"),
        "a/closed.py": (
            make_source_with_header("All rights reserved."),
            "NOASSERTION",
            "header",
        ),
        "a/inline.py": (
            "# (c) Someone and Partners Ltd, all rights reserved worldwide",
            "NOASSERTION",
            "header",
        ),
        "a/open.py": (
            f"{copyright_notice}\n\nOur tools come under the ISC license for now",
            "ISC",
            "header",
        ),
        "a/long.c": (
            f"{copyright_notice}\n\n{bsd_text}\n\nThe documentation {prose(4, 2000)}",
            "BSD-3-Clause",
            "header",
        ),
        "a/pointing.go": (
            f"// {copyright_notice}\n// Its terms can be found in the LICENSE file.",
            "MIT",
            "inherited",
        ),
    }
    rows = [
        (doc_id, path, case[0])
        for doc_id, (path, case) in enumerate(cases_by_path.items())
    ]
    expected = {doc_id: case[1:] for doc_id, case in enumerate(cases_by_path.values())}
    assert (
        collect_by_id(
            scan_licenses(create_small_df(spark, rows, FILES_SCHEMA)),
            "license",
            "origin",
        )
        == expected
    )


def test_detects_notices_within_surrounding_text(spark, no_python_in_tasks):
    rows = [
        (doc_id, f"{doc_id}/main.py", make_source_with_header(text))
        for doc_id, text in enumerate(NOTICES)
    ]
    assert collect_by_id(
        scan_licenses(create_small_df(spark, rows, FILES_SCHEMA)), "license"
    ) == dict(enumerate(NOTICES.values()))


def test_ties_resolve_to_first_license_in_file(spark):
    rows = [
        (
            1,
            "a/LICENSE",
            "MIT License\n\nThis package bundles another one.\n\nISC License",
        )
    ]
    assert collect_by_id(
        scan_licenses(create_small_df(spark, rows, FILES_SCHEMA)), "license"
    ) == {1: "MIT"}


def test_similarity_matches_tfidf_cosine(spark, nothing_fits_a_broadcast):
    templates = {
        "open": "licence to share and share alike",
        "closed": "licence to look",
    }
    text = "a licence to share and share again"

    def compute_tfidf(document):
        def extract_terms(words):
            return [*words, *map(" ".join, zip(words, words[1:]))]

        doc_freq = Counter(
            term
            for template in templates.values()
            for term in set(extract_terms(template.split()))
        )
        term_freq = Counter(extract_terms(document.split()))
        weights = {
            term: (1 + math.log(n)) * math.log(3 / max(doc_freq[term], 1))
            for term, n in term_freq.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tfidf(text).get(term, 0)
        for term, weight in compute_tfidf(templates["open"]).items()
    )
    templates_df = create_small_df(
        spark, templates.items(), "license STRING, text STRING"
    )
    files_df = create_small_df(
        spark, [(1, "LICENSE", text), (2, "a/b", "")], FILES_SCHEMA
    )
    result_df = scan_licenses(files_df, templates_df, min_similarity=0.1)
    assert collect_by_id(result_df, "license", "similarity") == dict.fromkeys(
        [1, 2], ("open", pytest.approx(cosine, abs=1e-6))
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_small_df(spark, [], FILES_SCHEMA)).collect() == []
