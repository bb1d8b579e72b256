"""Test license scanning against a reference cosine similarity and hand-written inheritance cases."""

import re
from collections import Counter
from math import hypot, log
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from milepost.llm.license_templates import FULL_TEXTS, LICENSE_TEXTS, PROPRIETARY
from milepost.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.support import make_text
from tests.support import rows_of

SCHEMA = "number int, repository string, path string, text string"

# All files are synthetic test data.
APACHE_SOURCE = (
    re.sub("(?m)^", "# ", LICENSE_TEXTS["Apache-2.0"]) + "\n\nprint('hello')\n"
)
BSD_FILE = "Copyright Acme. All rights reserved.\n\n" + LICENSE_TEXTS["BSD-3-Clause"]
LONG_FILE = f"{make_text(1, 100_000)}. LICENSED UNDER CC BY-NC 4.0. {make_text(2, 50)}"
NO_LICENSE = (None, "none", None)
FILES = [
    ("a", "LICENSE", LICENSE_TEXTS["MIT"], ("MIT", "own", "LICENSE")),
    ("a", "README", "Mit dem Zug.", ("MIT", "inherited", "LICENSE")),
    ("a", "src/deep/down/x.py", None, ("MIT", "inherited", "LICENSE")),
    ("a", "src/deep/down/x.py", None, ("MIT", "inherited", "LICENSE")),
    ("a", "src/license.py", "", ("MIT", "inherited", "LICENSE")),
    ("a", "src/y.py", APACHE_SOURCE, ("Apache-2.0", "own", "src/y.py")),
    ("a", "lib/COPYING.txt", BSD_FILE, ("BSD-3-Clause", "own", "lib/COPYING.txt")),
    ("a", "./lib//sub/z.c", "int z;", ("BSD-3-Clause", "inherited", "lib/COPYING.txt")),
    ("a", "library/z.c", "int z;", ("MIT", "inherited", "LICENSE")),
    ("a", "odd/LICENCE", "Ask us first.", (UNRECOGNISED, "own", "odd/LICENCE")),
    ("a", "odd/w", "w", (UNRECOGNISED, "inherited", "odd/LICENCE")),
    ("a", None, "no path", NO_LICENSE),
    ("b", "lib/v", "We talked about the license for a while.", NO_LICENSE),
    ("b", "book", LONG_FILE, ("CC-BY-NC-4.0", "own", "book")),
    ("c", "LICENSE-B", LICENSE_TEXTS["GPL-2.0"], ("GPL-2.0", "own", "LICENSE-B")),
    ("c", "LICENSE-A", LICENSE_TEXTS["LGPL-3.0"], ("LGPL-3.0", "own", "LICENSE-A")),
    ("c", "u", "u", ("LGPL-3.0", "inherited", "LICENSE-A")),
    (None, "LICENSE", "Notes\nAll rights reserved.", (PROPRIETARY, "own", "LICENSE")),
    (None, "t", "t", NO_LICENSE),
]


@pytest.fixture(scope="module")
def scanned(spark):
    files_df = spark.createDataFrame(
        [(n, *file[:3]) for n, file in enumerate(FILES)], SCHEMA
    )
    return scan_licenses(
        files_df.withColumns({"license": lit("old"), "directory": lit("kept")})
    )


def test_in_file_notice_overrides_nearest_license_file(scanned):
    actual = rows_of(
        scanned.select("number", "directory", "license", "origin", "license_path")
    )
    assert actual == [(number, "kept", *file[3]) for number, file in enumerate(FILES)]


def test_similarity_matches_tf_idf_cosine(scanned):
    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+(?:\.[0-9]+)?", (text or "").lower()))

    doc_freqs = Counter(term for file in FILES for term in count_terms(file[2]))

    def compute_tf_idf(text):
        idf = {
            term: 1 + log((1 + len(FILES)) / (1 + doc_freqs[term]))
            for term in count_terms(text)
        }
        return {
            term: (1 + log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }

    file_vector = compute_tf_idf(BSD_FILE)
    template_vector = compute_tf_idf(LICENSE_TEXTS["BSD-3-Clause"])
    dot_product = sum(
        weight * file_vector[term] for term, weight in template_vector.items()
    )
    cosine = (
        dot_product / hypot(*file_vector.values()) / hypot(*template_vector.values())
    )
    assert scanned.filter(
        "path = 'lib/COPYING.txt'"
    ).first().similarity == pytest.approx(cosine)
    assert cosine < 0.999


def test_detects_multi_paragraph_headers_in_long_files(spark):
    layouts = [
        lambda header, body: f"{header}\n\n{body}",
        lambda header, body: f'"""Copyright Acme\n\n{header}\n"""\n{body}',
        lambda header, body: "/*\n" + re.sub("(?m)^", " * ", header) + f"\n */\n{body}",
        lambda header, body: f"{body}.\n{header}\n{body}".replace("\n\n", "\n"),
        lambda header, body: f"{body}\n{header}\n{body}".replace("\n", "\r\n\r\n"),
    ]
    license_ids = ["MIT", "Apache-2.0", "BSD-3-Clause", "BSD-2-Clause", "ISC"]
    cases = [(license_id, layout) for license_id in license_ids for layout in layouts]
    files = [
        (n, "a", f"{n}.py", layout(LICENSE_TEXTS[license_id], make_text(n, 2_000)))
        for n, (license_id, layout) in enumerate(cases)
    ]
    result_df = scan_licenses(spark.createDataFrame(files, SCHEMA))
    assert rows_of(
        result_df.select("number", "license", "origin", F.round("similarity", 6))
    ) == [(n, license_id, "own", 1.0) for n, (license_id, _) in enumerate(cases)]


def assert_inherited(spark, texts_by_license):
    """Use each text as a COPYING file and assert that a nested file inherits its license ID."""
    files = [
        (0, license_id, "COPYING", text)
        for license_id, text in texts_by_license.items()
    ]
    files += [
        (1, license_id, "src/x.c", make_text(1, 50)) for license_id in texts_by_license
    ]
    inherited_df = scan_licenses(spark.createDataFrame(files, SCHEMA)).filter(
        "origin = 'inherited'"
    )
    assert dict(rows_of(inherited_df.select("repository", "license"))) == {
        name: name for name in texts_by_license
    }


def test_detects_system_license_files(spark):
    filenames = {"GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3", "LGPL-3.0": "LGPL-3"}
    filenames |= {
        name: name for name in ("Apache-2.0", "MPL-2.0", "LGPL-2.1", "CC0-1.0")
    }
    paths = {
        license_id: Path("/usr/share/common-licenses", name)
        for license_id, name in filenames.items()
    }
    if not all(path.exists() for path in paths.values()):
        pytest.skip("this system does not ship the common licences")
    assert_inherited(
        spark,
        {license_id: path.read_text("utf-8") for license_id, path in paths.items()},
    )


def test_distinguishes_edited_full_texts_from_similar_licenses(spark):
    gpl_terms = FULL_TEXTS["GPL-3.0"].partition("END OF TERMS")[0]
    # The Affero and NonCommercial texts are synthetic, adapted from GPL-3.0 and CC-BY-SA-4.0.
    title = "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\n"
    texts_by_license = {
        "GPL-3.0": gpl_terms,
        "AGPL-3.0": title
        + gpl_terms.partition("\n\n")[2].replace("GNU General", "GNU Affero General"),
        "CC-BY-NC-4.0": FULL_TEXTS["CC-BY-SA-4.0"].replace(
            "ShareAlike", "NonCommercial"
        ),
        "CC0-1.0": " ".join(FULL_TEXTS["CC0-1.0"].split()),
        "LGPL-3.0": f"Copyright Acme\n\n{FULL_TEXTS['LGPL-3.0']}\n{make_text(2, 2_000)}",
    }
    assert_inherited(spark, texts_by_license)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).isEmpty()
