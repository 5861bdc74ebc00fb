"""Recognise licence texts by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines and
spelling. All of that is removed before hashing, so each known licence has one digest and
finding it among any number of documents is one equality join.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.rows import MOST_SENT

#: Phrases that mean the same in a licence, and the one kept.
EQUIVALENT_PHRASES = {"sub license": "sublicense", "non infringement": "noninfringement", "per cent": "percent",
                      "copyright owner": "copyright holder"}

#: Words that mean the same in a licence, and the one kept.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "authorisation": "authorization",
    "authorised": "authorized", "behaviour": "behavior", "favour": "favor", "fulfil ": "fulfill ",
    "organisation": "organization", "recognised": "recognized", "whilst": "while", "wilful ": "willful ",
}

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions:\n"
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "Software.\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
    "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    "{}.\nTHE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING "
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
    "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
    "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
    "THIS SOFTWARE.")

#: Licence identifier and text of common short licences and of notices that stand for a licence.
KNOWN_LICENCES = [
    ("MIT", _MIT_GRANT),
    ("MIT", "MIT License\n" + _MIT_GRANT),
    ("ISC", _ISC_GRANT.format(", provided that the above copyright notice and this permission notice appear in all copies")),
    ("0BSD", _ISC_GRANT.format("")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]


#: Addresses of the Free Software Foundation in copies of its licences.
_FSF_ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA"
_OLD_ADDRESSES = ["59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
                  "675 Mass Ave, Cambridge, MA 02139, USA"]
_BSD_TITLES = ["", "BSD {}-Clause License\n", "The {}-Clause BSD License\n", "BSD License\n"]


def usual_forms(licence: str, text: str) -> set[str]:
    """Forms in which a full licence text is passed on: with or without its title or appendix, other addresses, links or list marks."""
    forms = {text}
    if licence.startswith("BSD"):
        forms |= {re.sub(r"(?m)^\d\. ", "* ", text)}
        forms |= {x.replace("HOLDER OR", "HOLDERS OR") for x in forms}
        return {title.format(licence[4]) + x for title in _BSD_TITLES for x in forms}
    forms |= {re.sub(_FSF_ADDRESS, address, text) for address in _OLD_ADDRESSES}
    end = "END OF TERMS AND CONDITIONS"
    forms |= {x[:x.index(end)] + tail for x in forms if end in x for tail in ("", end)}
    return forms | {x.replace("https:", "http:") for x in forms} | {x.replace("http:", "https:") for x in forms}


def full_texts() -> list[tuple[str, str]]:
    """Licence identifier and text of the files in ``licence_texts``, in their usual forms."""
    files = [f for f in resources.files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    return [(name, form) for f in files for name in [f.name[:-4]] for form in sorted(usual_forms(name, f.read_text("utf-8")))]


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text`` of :data:`KNOWN_LICENCES` and of :func:`full_texts`."""
    return spark.createDataFrame(KNOWN_LICENCES + full_texts(), "licence string, text string")


def _one_spelling(text: Column, spellings: dict[str, str]) -> Column:
    for other, kept in spellings.items():
        text = F.replace(text, F.lit(other), F.lit(kept))
    return text


#: A copyright line, but no line of a licence that happens to break before that word or an item (c).
_COPYRIGHT_LINE = (
    r"(?m)^[ \t]*(?:copyright(?!ed|able|[-,;:.\"]|[ \t\r]*$|[ \t]+(?:(?:owner|holder|notice|license|licence|statement|disclaimer|interest|law|doctrine)s?|"
    r"permission|treaty|ownership|on|are|if|the(?: software| library|[ \t\r]*$))(?!\w))|©|\(c\)(?![ \t]+(?:you|under)\b)|all rights reserved\.?[ \t\r]*$).*$")


def canonical_lines(text: Column) -> Column:
    """Lower-cased words of each line with single spaces, in one spelling; copyright lines are empty."""
    plain = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    plain = F.replace(F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " "), F.lit("\n"), F.lit(" \n "))
    return F.transform(F.split(_one_spelling(plain, EQUIVALENT_SPELLINGS | EQUIVALENT_PHRASES), "\n"), lambda x: F.trim(x))


def canonical_text(lines: Column) -> Column:
    """The whole text of :func:`canonical_lines`, however its lines were broken; some phrases are complete only here."""
    return _one_spelling(F.array_join(F.filter(lines, lambda x: x != ""), " "), EQUIVALENT_PHRASES)


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences that a document is, or states on a line of its own.

    ``docs`` has ``doc_id`` and ``text``, ``known`` has ``licence`` and ``text``. The entire text
    and each entire line are looked up by the SHA-256 of their canonical form. Returns ``doc_id, scope
    ('text' or 'line'), licence, digest, times``, one row for each distinct match. Documents without a match, with
    NULL or with empty text give none; a text of one line counts as 'text' only. Repeated rows of a document add to ``times``.
    """
    digests = (known.select("licence", F.sha2(canonical_text(canonical_lines(F.col("text"))), 256).alias("digest")).distinct())
    if known.limit(MOST_SENT // 10 + 1).count() <= MOST_SENT // 10:  # 10 times as long as ids; sent to all tasks, a common line needs no shuffle
        digests = F.broadcast(digests)
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    single = F.size(F.filter("lines", lambda x: x != "")) < 2
    pieces = lines.select("doc_id", F.posexplode(F.concat(
        F.array(canonical_text(F.col("lines"))), F.when(single, F.array().cast("array<string>")).otherwise(F.col("lines")))).alias("n", "piece"))
    found = (pieces.filter("piece <> ''").select("doc_id", F.when(F.col("n") == 0, "text").otherwise("line").alias("scope"),
                                                 F.sha2("piece", 256).alias("digest")).join(digests, "digest"))
    return found.groupBy("doc_id", "scope", "licence", "digest").agg(F.count("*").alias("times"))
