from dataclasses import replace

from pyspark.sql import functions as F

from mendwood.llm import jobs
from mendwood.llm.license_rules import COMMON_LICENSES
from mendwood.llm.licenses import scan_licenses
from tests.helpers import explain_plan, sorted_rows
from tests.llm.corpus import documents, make_numbered_documents, make_prose

# The copyright holders are fictional; the sentences come from the public license texts.
COPYRIGHT_HEADER = "Copyright (c) 2020 Example Org. All rights reserved.\n\n"
BSD = [
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
    "the following conditions are met:\n",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions.\n",
    "2. Redistributions in binary form must reproduce the above copyright notice in the documentation.\n",
    "3. Neither the name of the holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.\n",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES '
    "ARE DISCLAIMED.\n",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it:\n\n",
    "The above copyright notice and this permission notice shall be included in all copies of the Software.\n\n",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
GNU = (
    "/* You can redistribute it and/or modify it under the terms of the GNU {}General\n * Public License as published "
    "by the Free Software Foundation; either version {} of the License, or (at your option) any later version. */"
)
CASES = {
    COPYRIGHT_HEADER + "".join(BSD): "BSD-3-Clause",
    "".join(BSD[:3] + BSD[4:]): "BSD-2-Clause",
    "".join(reversed(BSD)): None,
    "".join([*BSD[:2], "Military use needs a separate license. ", *BSD[2:]]): None,
    COPYRIGHT_HEADER + "".join(MIT): "MIT",
    MIT[0] + MIT[2]: "MIT-0",
    MIT[1]: None,
    GNU.format("", "2"): "GPL-2.0-or-later",
    GNU.format("Lesser ", "2.1"): "LGPL-2.1-or-later",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Distributed under the GPLv2. Parts are under the GNU LGPL.": "GPL-2.0 AND LGPL",
    "This Form is subject to the terms of the Mozilla Public\n# License, v. 2.0.": "MPL-2.0",
    "no stop here\nLICENCED under the Apache Licence, Version 2.0": "Apache-2.0",
    "// SPDX-License-Identifier: Apache-2.0\nint x;": "Apache-2.0",
    "// SPDX-License-Identifier: MIT\nint x;": "MIT",
    "Released under the MIT License. Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Under a Creative\nCommons Attribution-NonCommercial-ShareAlike 3.0 deed.": "CC-BY-NC-SA-3.0",
    "Shared under CC BY-SA.": "CC-BY-SA",
    COPYRIGHT_HEADER: "LicenseRef-All-Rights-Reserved",
    "This is not licensed under the MIT License.": None,
    "They studied at MIT and lost a driving license.": None,
}


def test_rules_use_only_known_sentences():
    sentence_ids = {
        token.removesuffix("?")
        for _, rule in COMMON_LICENSES.rules
        for token in rule.split()
    }
    assert sentence_ids <= COMMON_LICENSES.sentences.keys()


def test_license_match_requires_sentences_in_order(spark):
    actual = sorted_rows(
        scan_licenses(make_numbered_documents(spark, CASES)).select("doc_id", "license")
    )
    assert dict(zip(CASES, (name for _, name in actual))) == CASES


def test_known_sentences_match_without_legal_keywords(spark):
    spdx_by_name = {
        "MIT": "MIT",
        "Expat": "MIT",
        "ISC": "ISC",
        "zlib": "Zlib",
        "Apache 2.0": "Apache-2.0",
        "MPL 2.0": "MPL-2.0",
        "EPL-2.0": "EPL-2.0",
        "BSL-1.0": "BSL-1.0",
        "the BSD 3-Clause": "BSD-3-Clause",
        "the terms of the Simplified BSD": "BSD-2-Clause",
        "Zero v1.0": "CC0-1.0",
    }
    prefixes = ("Released under", "Subject\n * to", "Governed  by")
    cases = {
        f"{prefix} {name}.": spdx
        for prefix in prefixes
        for name, spdx in spdx_by_name.items()
    } | {
        "All rights\u00a0reserved.": "all-rights-reserved",
        "Placed in the public-domain.": "LicenseRef-Public-Domain",
        "CC_BY_4.0": "CC-BY-4.0",
        "You should have received a copy of the GNU terms.": "gnu-copy",
        BSD[3].replace("permission", "consent"): "bsd-endorsement",
        "Not released under MIT.": "unknown",
        "An Apache flew under the bridge. Tea is not available under the tree.": "",
    }
    docs = make_numbered_documents(spark, [*cases, *CASES])
    actual = sorted_rows(scan_licenses(docs))
    assert dict(zip(cases, (" ".join(row[3]) for row in actual))) == cases
    assert [row[1] for row in actual[: len(spdx_by_name)]] == list(
        spdx_by_name.values()
    )
    assert actual == sorted_rows(
        scan_licenses(docs, replace(COMMON_LICENSES, hints=("",)))
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = (
        f"{make_prose(1, 200_000)} Ask for a license. Released under the MIT License."
    )
    rows = [
        (None, "© 2001 Someone"),
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit(1) for name in ("license", "licenses", "sentence_ids")}
    )
    matched_row = (3, "MIT", ["MIT"], ["unknown", "MIT"], 1)
    unmatched_rows = [
        (None, None, [], ["copyright"], 0),
        (1, None, [], [], 0),
        (2, None, [], [], 0),
    ]
    assert sorted_rows(scan_licenses(docs)) == [
        *unmatched_rows,
        matched_row,
        matched_row,
    ]
    assert scan_licenses(docs.limit(0)).collect() == []


def test_job_detects_all_license_notices_without_udfs_or_shuffles(spark, sample_dir):
    result_df = jobs.scan_document_licenses(spark, sample_dir)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected_df = docs.filter(F.col("text").rlike("[Ll]icense|rights reserved"))
    assert sorted_rows(
        result_df.filter("license IS NOT NULL").select("doc_id")
    ) == sorted_rows(expected_df.select("doc_id"))
    assert not any(
        node in explain_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
