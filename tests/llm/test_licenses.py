from random import Random

import pytest

from tenderlake.llm.license_templates import TEMPLATES
from tenderlake.llm.licenses import _WORD_PATTERN, _Match, _Scanner, scan_licenses
from tests.llm.documents import documents, edge_case_rows, random_text

MIT_GRANT = max((template for name, template in TEMPLATES if name == "MIT"), key=len)


def collect_license_matches(spark, texts, **options):
    result = scan_licenses(documents(spark, list(enumerate(texts))), **options)
    return sorted(result.collect())


def test_identifies_each_template_at_any_position(spark):
    rng, cases = Random(0), []
    for name, template in TEMPLATES:
        for before, after in [(0, 0), (200, 0), (0, 200), (30, 30)]:
            notice = (
                template.upper().replace(" ", "\n# ") if before == after else template
            )
            cases.append(
                (
                    name,
                    notice,
                    f"{random_text(rng, before)} {notice} {random_text(rng, after)}",
                )
            )
    for (name, notice, text), row in zip(
        cases, collect_license_matches(spark, [text for _, _, text in cases])
    ):
        assert [
            (match.license, text[match.start : match.end], match.changes)
            for match in row.notices
        ] == [(name, notice.rstrip("."), [])]


def test_reports_minor_edits_and_rejects_changes_in_meaning(spark):
    # Synthetic test data: deliberately altered or misleading license notices.
    reworded, *rejected = collect_license_matches(
        spark,
        [
            MIT_GRANT.replace("any person", "any company").replace("merge, ", ""),
            MIT_GRANT.replace("is hereby granted", "is not hereby granted"),
            "Licensed under the Apache License, Version 1.1.",
            "This work is licensed under the GNU General Public License, version 7.",
            "She lost her driving license and all rights to the car were reserved for her son.",
        ],
    )
    assert [tuple(change) for change in reworded.notices[0].changes] == [
        ("person", "company"),
        ("merge", ""),
    ]
    assert [row.licenses for row in rejected] == [[]] * 4


def test_one_line_notices_allow_one_noncritical_word_edit(spark):
    # Synthetic test data: deliberately altered or misleading license notices.
    cases = {
        "Distributed under the MIT License": [("MIT", [("released", "distributed")])],
        "Released under MIT License": [("MIT", [("the", "")])],
        "Released here under the MIT License": [("MIT", [("", "here")])],
        "Licensed under the CC BY-SA 4.0": [("CC-BY-SA-4.0", [("", "the")])],
        "Released under the Acme License": [],
        "Not under the MIT License": [],
        "Released under the non-MIT License": [],
        "Licensed under the MIT campus rules": [],
        "Ask about the MIT License": [],
        "Licensed under CC 4.0": [],
        "Licensed under CC BY 5.0": [],
        "All rights waived": [],
    }
    actual = [
        [(notice.license, list(map(tuple, notice.changes))) for notice in row.notices]
        for row in collect_license_matches(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases
    assert not any(
        row.notices for row in collect_license_matches(spark, cases, max_changed=0)
    )


def test_finds_all_notices_in_order_in_long_text(spark):
    notices = [
        "All rights reserved.",
        "Licensed under CC BY-NC 4.0.",
        "All rights reserved.",
    ]
    (row,) = collect_license_matches(
        spark,
        [
            f"😀 {notices[0]} {notices[1]} {random_text(Random(0), 100_000)} {notices[2]}"
        ],
    )
    assert row.licenses == ["CC-BY-NC-4.0", "LicenseRef-all-rights-reserved"]
    assert [notice.start for notice in row.notices[:2]] == [2, 23] and len(
        row.notices
    ) == 3
    assert all(notice.saved_bytes > 0 for notice in row.notices)


def test_edge_case_rows_have_no_notices(spark):
    rows = edge_case_rows()
    assert [row.notices for row in scan_licenses(documents(spark, rows)).collect()] == [
        []
    ] * len(rows)


def test_supports_custom_templates(spark):
    templates = [("house", "Uso permitido somente para pesquisa acadêmica.")]
    (row,) = collect_license_matches(
        spark, [templates[0][1].upper()], templates=templates
    )
    assert row.licenses == ["house"]
    with pytest.raises(ValueError, match="needs a word"):
        collect_license_matches(spark, [], templates=[("house", "...")])


def test_offsets_are_correct_for_distant_and_nearby_notices(spark):
    rng, text, expected = Random(3), "", []
    for name, template in TEMPLATES:
        text += f"{random_text(rng, rng.choice([1, 40, 20_000]))} é—license… -- "
        text += f"{random_text(rng, rng.choice([3, 5_000]))}\n"
        expected.append((name, len(text), len(text) + len(template.rstrip("."))))
        text += f"{template}\n"
    (row,) = collect_license_matches(spark, [text])
    assert [
        (notice.license, notice.start, notice.end) for notice in row.notices
    ] == expected


def test_matching_respects_negation_and_sentence_context(spark):
    # Synthetic test data: deliberately altered or misleading license notices.
    reserved = "LicenseRef-all-rights-reserved"
    cases = {
        "This file is not licensed under the MIT License.": [],
        "This image is NOT\nlicensed under CC BY 4.0.": [],
        "The code isn't, and never was, released under the MIT License.": [],
        "It is no  longer licensed under the MIT License.": [],
        "This work isn't licensed under the GNU General Public License, version 3.": [],
        "SPDX-License-Identifier: MIT does not apply here.": [],
        "Unlicensed under the MIT License": [],
        MIT_GRANT.replace("granted", "denied"): [],
        "SPDX-License-Identifier: EPL-2.0": [],
        "Not all rights reserved.": [],
        "Do not copy, all rights reserved.": [reserved],
        "It is not finished. Licensed under the MIT License, not the GPL.": ["MIT"],
        "It is not in the public domain but licensed under the MIT License.": ["MIT"],
        "SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "Licensed under CC BY-SA 3.0.": ["CC-BY-SA-3.0"],
        "\x00 Available under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "This work is marked with CC0 1.0 Universal.": ["CC0-1.0"],
        "Copyright (c) 2020 Somebody. All rights reserved.\n\nRedistribution and use in source and "
        "binary forms, with or without\nmodification, are permitted provided that the following "
        "conditions are met:": ["LicenseRef-BSD-style", reserved],
    }
    assert (
        dict(
            zip(cases, (row.licenses for row in collect_license_matches(spark, cases)))
        )
        == cases
    )


def test_scan_matches_brute_force_alignment_on_edited_notices(spark):
    rng = Random(4)
    scanner = _Scanner(TEMPLATES, max_changed=0.15)
    texts = []
    for _, template in TEMPLATES * 4:
        words = _WORD_PATTERN.findall(template.lower())
        for _ in range(rng.randint(1, max(1, len(words) // 7))):
            position = rng.randrange(len(words))
            replacement = rng.choice([[], ["available"], ["zz"]])
            words[position : position + rng.randrange(2)] = replacement
        texts.append(" ".join(["lorem", "ipsum", *words, "dolor", "sit"]))

    def find_best_alignment(text):
        matches = (
            scanner._confirm(n, text.split(), 0, 0) for n in range(len(TEMPLATES))
        )
        best = min(filter(None, matches), key=_Match.rank, default=None)
        return best and (
            TEMPLATES[best.template][0],
            " ".join(text.split()[best.first : best.end]),
        )

    expected = list(map(find_best_alignment, texts))
    assert sum(map(bool, expected)) > len(texts) / 2
    for text, best, row in zip(texts, expected, collect_license_matches(spark, texts)):
        actual = [
            (notice.license, text[notice.start : notice.end]) for notice in row.notices
        ]
        assert actual == ([best] if best else [])
