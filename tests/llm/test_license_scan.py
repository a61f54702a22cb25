import textwrap
from pathlib import Path

import pytest

from shopwarden.llm.known_licenses import LICENSE_DIGESTS, LICENSE_TEXTS
from shopwarden.llm.license_scan import license_scan, read_license_texts, scan_licenses
from tests.llm.corpora import documents
from tests.support import assert_same_rows

MIT = max((text for name, text in LICENSE_TEXTS if name == "MIT"), key=len)
APACHE_LICENSE_TEXT = max(
    (text for name, text in LICENSE_TEXTS if name == "Apache-2.0"), key=len
)
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
NOTICES = {
    "All rights reserved.": "LicenseRef-Proprietary",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def run_license_scan(spark, texts, extra_licenses=None):
    return [
        tuple(row)[1:]
        for row in scan_licenses(documents(spark, texts), extra_licenses)
        .sort("doc_id")
        .collect()
    ]


def test_detects_all_notices_without_false_positives(spark, corpus, texts):
    expected = []
    for doc_id, text in texts:
        license_ids = {
            NOTICES[line] for line in (text or "").split("\n") if line in NOTICES
        }
        expected.append((doc_id, ",".join(sorted(license_ids))))
    assert_same_rows(license_scan(spark, corpus).select("doc_id", "licenses"), expected)


def test_matching_ignores_case_layout_copyright_lines_and_spelling_variants(spark):
    # The copyright holders are fictional.
    variants = [
        MIT.upper(),
        f"MIT Licence\r\n\r\nCopyright (c) 2031 Quill Ltd\r\nAll rights reserved.\r\n{MIT}",
        "© Someone Else\n" + textwrap.indent(textwrap.fill(MIT, 30), " * "),
        MIT.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace('"', "”"),
        MIT.replace(" and ", " & "),
    ]
    assert run_license_scan(spark, variants) == [(["MIT"], "MIT", "permissive")] * len(
        variants
    )


def test_modified_or_negated_license_text_does_not_match(spark):
    texts = [
        MIT.replace("free of charge", "for a fee"),
        "Not released under the MIT License.",
        "...",
        None,
    ]
    assert run_license_scan(spark, texts) == [([], None, None)] * len(texts)


def test_detects_headers_and_notices_anywhere_in_long_text(spark):
    header = textwrap.indent(
        APACHE_LICENSE_TEXT.replace("License at\n", "License at\n\n"),
        "# ",
        lambda _: True,
    )
    text = header + "\nx = 1\n" * 50_000 + "// SPDX-License-Identifier: GPL-2.0-only"
    assert run_license_scan(spark, [text]) == [
        (["Apache-2.0", "GPL-2.0"], None, "copyleft")
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.exists(), reason="needs Debian's licence texts"
)
def test_identifies_long_licenses_by_digest(spark):
    results = run_license_scan(
        spark, [path.read_text() for path in SYSTEM_LICENSES_DIR.iterdir()]
    )
    assert {full_match for _, full_match, _ in results if full_match} == {
        name for name, _ in LICENSE_DIGESTS
    }


def test_loads_extra_licenses_from_directory(spark, tmp_path):
    (tmp_path / "Tea-1.0.txt").write_text(
        "Copyright <year> <name>\n\nUse it.\n\nBring tea."
    )
    extra_licenses = read_license_texts(spark, str(tmp_path))
    texts = ["Copyright 2030 Nobody\nUSE IT; BRING TEA!", "Use it."]
    assert run_license_scan(spark, texts, extra_licenses) == [
        (["Tea-1.0"], "Tea-1.0", "other"),
        ([], None, None),
    ]
