import math
import random
import re
from collections import Counter

from rillwork.llm.license_templates import TEMPLATES
from rillwork.llm.licenses import UNRECOGNISED, match_licenses, scan_licenses
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

MIT = "Released under the MIT License."
GPL = "This work is licensed under the GNU General Public License, version 3."


def longest_template(license_id: str) -> str:
    return max((text for spdx_id, text in TEMPLATES if spdx_id == license_id), key=len)


def test_detects_license_notices_at_any_position(spark):
    def make_header_comment(text):
        return (
            "/*\n * Copyright 2020 Nobody. All rights reserved.\n *\n * "
            + text.replace("\n", "\n * ")
            + "\n */\n\n"
        )

    cases = [
        ("MIT", f"{generate_text(1, 20_000)}\n{MIT}"),
        ("GPL-3.0", f"{generate_text(2, 50)}\n# {GPL.upper()}\n{generate_text(3, 50)}"),
        ("GPL-2.0", GPL.replace("3", "2")),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
        ("CC-BY-4.0", "This text is licensed under CC BY 4.0"),
        ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0\nint main() {}"),
        *(
            (name, make_header_comment(longest_template(name)) + generate_text(4, 300))
            for name in ("BSD-3-Clause", "LGPL-2.1", "MIT")
        ),
        (
            "BSD-2-Clause",
            "All rights reserved.\n\n"
            + longest_template("BSD-2-Clause").replace(". ", ".\n\n"),
        ),
    ]
    unlicensed_rows = [
        *make_edge_case_rows(),
        (
            900,
            "She lost her driving license under the public stairs, in version 2 of the story.",
        ),
    ]
    docs_df = documents(
        spark, [(100 + n, text) for n, (_, text) in enumerate(cases)] + unlicensed_rows
    )
    assert collect_sorted_rows(match_licenses(docs_df), "doc_id", "license") == [
        (100 + n, name) for n, (name, _) in enumerate(cases)
    ]


def test_candidate_filters_preserve_all_brute_force_cosine_matches(spark):
    rng = random.Random(0)
    terms = ["a" * size + letter for size in (1, 2, 3) for letter in "bcdefg"]
    templates = [
        (f"T{n}", " ".join(rng.choices(terms[:14], k=rng.randint(1, 9))))
        for n in range(6)
    ]
    rows = [(n, " ".join(rng.choices(terms, k=rng.randint(0, 8)))) for n in range(400)]
    doc_freq = Counter(term for _, text in templates for term in set(text.split()))
    idf = {term: 1 + math.log(7 / (1 + n)) for term, n in doc_freq.items()}
    mean_idf = sum(idf[term] for term in doc_freq.elements()) / doc_freq.total()

    def vectorize(text):
        counts = Counter(re.findall(r"\w+", text))
        vector = {
            term: (1 + math.log(n)) * idf.get(term, mean_idf)
            for term, n in counts.items()
        }
        return Counter(
            {
                term: weight / math.hypot(*vector.values())
                for term, weight in vector.items()
            }
        )

    def find_best_match(text):
        candidates = [
            (name, vectorize(template))
            for name, template in templates
            if len(vectorize(template).keys() & vectorize(text)) >= 2
        ]
        similarities = [
            (
                sum(weight * vector[term] for term, weight in vectorize(text).items()),
                name,
            )
            for name, vector in candidates
        ]
        return max(similarities, default=(0, None))

    expected = [
        (doc_id, name, similarity)
        for doc_id, text in rows
        for similarity, name in [find_best_match(text)]
        if similarity >= 0.6
    ]
    assert len(expected) > 30
    assert_same_rows(
        collect_sorted_rows(match_licenses(documents(spark, rows), templates, 0.6)),
        expected,
    )


def test_files_inherit_from_nearest_license_file(spark):
    cases = [
        (MIT, "app/LICENSE.md", "MIT", "own", "app/LICENSE.md"),
        ("code", "app/main.c", "MIT", "inherited", "app/LICENSE.md"),
        (None, "/app//a/b/c/deep.c", "MIT", "inherited", "app/LICENSE.md"),
        (GPL, "app/a/borrowed.c", "GPL-3.0", "own", "app/a/borrowed.c"),
        (GPL, "app/vendor/COPYING", "GPL-3.0", "own", "app/vendor/COPYING"),
        ("see above", "app/vendor/LICENSE", UNRECOGNISED, "own", "app/vendor/LICENSE"),
        ("", "app/vendor/x/lib.c", "GPL-3.0", "inherited", "app/vendor/COPYING"),
        (
            "Ask us first.",
            "app/closed/licence.txt",
            UNRECOGNISED,
            "own",
            "app/closed/licence.txt",
        ),
        (
            "code",
            "app/closed/license.py",
            UNRECOGNISED,
            "inherited",
            "app/closed/licence.txt",
        ),
        ("code", "application/main.c", None, None, None),
        ("code", "", None, None, None),
        ("code", None, None, None, None),
    ]
    cases_with_ids = [*enumerate(cases), (1, cases[1]), (None, cases[3])]
    files_df = documents(
        spark,
        [(doc_id, text, path) for doc_id, (text, path, *_) in cases_with_ids],
        "path",
    )
    actual = collect_sorted_rows(
        scan_licenses(files_df), "doc_id", "path", "license", "origin", "declared_in"
    )
    assert_same_rows(actual, [(doc_id, *row[1:]) for doc_id, row in cases_with_ids])


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [], "path")).count() == 0
