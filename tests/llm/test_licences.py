import textwrap

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    create_numbered_documents,
    create_edge_case_documents,
    generate_text,
)
from tonewire.llm.licence_texts import ALL_RIGHTS_RESERVED, TEXTS
from tonewire.llm.licences import read_catalogue, scan_licences


def as_comment(text, width):
    return textwrap.indent(textwrap.fill(text, width), " * ").replace("\n", "\r\n")


def test_matching_ignores_formatting_and_spelling_variants_but_not_wording(spark):
    # The copyright holders are fictional.
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    mit_variant = mit.replace("sublicense", "sub-licence").replace(
        "and associated", "& associated"
    )
    bsd_variant = bsd.replace("1.", "*").replace("2.", "*").replace("HOLDER", "OWNER")
    gpl = "This work is licensed under the GNU General Public License, version 3."
    full_text_cases = {
        f"The MIT License (MIT)\n\nCopyright (c) 2031 Ada Example\n\n{mit}\n": "MIT",
        f"/* © Bo Example\n{as_comment(mit_variant.upper(), 31)}\n */": "MIT",
        f"Copyright 1999 X\nAll rights reserved.\n{bsd_variant}": "BSD-3-Clause",
        TEXTS["BSD-2-Clause"]: "BSD-2-Clause",
        f"Copyright [yyyy] [name]\n{TEXTS['Apache-2.0'].replace('http', 'https')}": "Apache-2.0",
    }
    line_level_cases = {
        mit.replace("free of charge", "for a fee"): [],
        f"{mit} Not for military use.": [],
        "Not licensed under the Apache License, Version 2.0.": [],
        "Licensed under CC BY-NC 4.0.\nreleased under the MIT Licence": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        f"{gpl}\n{generate_text(2)}": ["GPL-3.0"],
        f"{generate_text(3)}\nAll rights reserved.": [ALL_RIGHTS_RESERVED],
    }
    expected = [(text, licence, [licence]) for text, licence in full_text_cases.items()]
    expected += [(text, None, licences) for text, licences in line_level_cases.items()]
    scanned = scan_licences(
        create_numbered_documents(spark, *full_text_cases, *line_level_cases)
    )
    assert_rows(scanned, "text licence licences", expected)


def test_scans_edge_cases_with_custom_catalogue(spark, tmp_path):
    for name, text in {
        "Own-1.0.txt": generate_text(2),
        "Alias": generate_text(2).upper(),
        "Blank": "...",
    }.items():
        (tmp_path / name).write_text(text, "utf-8")
    scanned = scan_licences(
        create_edge_case_documents(spark), read_catalogue(spark, str(tmp_path))
    )
    scanned = scanned.withColumn("hashed", scanned.canonical_digest.isNotNull())
    expected = [
        (
            doc_id,
            bool(text and text.strip()),
            ["Alias", "Own-1.0"] if text == generate_text(2) else [],
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(scanned, "doc_id hashed licences", expected)


def test_empty_input(spark):
    assert scan_licences(create_numbered_documents(spark)).collect() == []
