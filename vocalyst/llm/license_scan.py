"""Find licence notices with ordered signature rules.

Each licence comes with the forms in which texts name it: an identifier tag, a grant
("licensed under ..."), its web address, its title and a bare mention. That gives a few
hundred regular expressions. They run only where keywords allow it: a text without any
root keyword is done at once, and a licence's rules run only if its own keyword occurs.

Detections can overlap: "GNU Lesser General Public License" contains "General Public
License". A detection is suppressed when its interval lies inside that of another one
with at least its priority. Plain phrases are always reported as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocalyst.llm.common import map_batches, texts_of

GAP = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"  # what separates words once A-Z are lower-cased
EDGE, END = rb"(?<![0-9a-z\x80-\xff])", rb"(?![0-9a-z\x80-\xff])"

#: Phrases that are reported at every place, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Identifier, keywords, title as words ("|" separates variants), web address. Each way to name the licence holds
#: a keyword; keywords are single words, since line breaks and comment marks can stand between words.
LICENCES = [
    ("MIT", "mit|expat", "mit|mit expat|expat|mit x11", "opensource.org/licenses/mit"),
    ("Apache-2.0", "apache", "apache 2 0|apache version 2 0|apache software 2 0", "apache.org/licenses/license-2.0"),
    ("Apache-1.1", "apache", "apache 1 1|apache software 1 1", "apache.org/licenses/license-1.1"),
    ("GPL-2.0", "gpl|general", "gpl v2|gplv2|gpl 2 0|gnu general public license version 2",
     "gnu.org/licenses/old-licenses/gpl-2.0"),
    ("GPL-3.0", "gpl|general", "gpl v3|gplv3|gpl 3 0|gnu general public license version 3",
     "gnu.org/licenses/gpl-3.0"),
    ("LGPL-2.1", "lgpl|lesser", "lgpl 2 1|lgplv2 1|gnu lesser general public license version 2 1",
     "gnu.org/licenses/old-licenses/lgpl-2.1"),
    ("LGPL-3.0", "lgpl|lesser", "lgpl v3|lgplv3|gnu lesser general public license version 3",
     "gnu.org/licenses/lgpl-3.0"),
    ("LGPL", "lgpl|lesser", "lgpl|gnu lesser general public|lesser general public", "gnu.org/licenses/lgpl"),
    ("AGPL-3.0", "agpl|affero", "agpl|agpl v3|agplv3|gnu affero general public", "gnu.org/licenses/agpl"),
    ("GPL", "gpl|general", "gpl|gnu gpl|gnu general public", "gnu.org/licenses/gpl"),
    ("GFDL", "fdl|documentation", "gfdl|gnu free documentation", "gnu.org/licenses/fdl"),
    ("BSD-2-Clause", "bsd", "bsd 2 clause|simplified bsd|freebsd", "opensource.org/licenses/bsd-2-clause"),
    ("BSD-3-Clause", "bsd", "bsd 3 clause|new bsd|revised bsd|modified bsd", "opensource.org/licenses/bsd-3-clause"),
    ("BSD-4-Clause", "bsd", "bsd 4 clause|original bsd", "spdx.org/licenses/bsd-4-clause"),
    ("0BSD", "bsd", "0bsd|zero clause bsd", "opensource.org/licenses/0bsd"),
    ("BSD", "bsd", "bsd|bsd style", "opensource.org/licenses/bsd"),
    ("MPL-2.0", "mpl|mozilla", "mpl 2 0|mozilla public license 2 0|mozilla public license version 2 0",
     "mozilla.org/mpl/2.0"),
    ("MPL-1.1", "mpl|mozilla", "mpl 1 1|mozilla public license 1 1|mozilla public license version 1 1",
     "mozilla.org/mpl/mpl-1.1"),
    ("MPL", "mpl|mozilla", "mpl|mozilla public", "mozilla.org/mpl"),
    ("EPL-2.0", "epl|eclipse", "epl 2 0|eclipse public license 2 0", "eclipse.org/legal/epl-2.0"),
    ("EPL-1.0", "epl|eclipse", "epl 1 0|eclipse public license 1 0", "eclipse.org/legal/epl-v10"),
    ("CDDL-1.0", "cddl|development", "cddl|common development and distribution", "opensource.org/licenses/cddl"),
    ("CPL-1.0", "cpl|common", "cpl|common public", "opensource.org/licenses/cpl"),
    ("EUPL-1.2", "eupl|european", "eupl|european union public", "joinup.ec.europa.eu/collection/eupl"),
    ("ISC", "isc", "isc", "opensource.org/licenses/isc"),
    ("Zlib", "zlib", "zlib|zlib libpng", "opensource.org/licenses/zlib"),
    ("BSL-1.0", "bsl|boost", "boost software|boost", "boost.org/license"),
    ("BUSL-1.1", "busl|bsl|business", "business source", "mariadb.com/bsl"),
    ("SSPL-1.0", "sspl|server", "sspl|server side public", "mongodb.com/licensing/server-side"),
    ("Elastic-2.0", "elastic", "elastic", "elastic.co/licensing"),
    ("Artistic-2.0", "artistic", "artistic|artistic 2 0", "opensource.org/licenses/artistic"),
    ("Python-2.0", "python|psf", "python software foundation|psf", "docs.python.org/3/license"),
    ("PHP-3.01", "php", "php", "php.net/license"),
    ("Ruby", "ruby", "ruby", "ruby-lang.org/en/about/license"),
    ("OpenSSL", "openssl", "openssl", "openssl.org/source/license"),
    ("Unlicense", "unlicense", "unlicense", "unlicense.org"),
    ("WTFPL", "wtfpl|fuck", "wtfpl|do what the fuck you want to public", "wtfpl.net"),
    ("OFL-1.1", "ofl|font", "ofl|sil open font", "scripts.sil.org/ofl"),
    ("MS-PL", "ms|microsoft", "ms pl|microsoft public", "opensource.org/licenses/ms-pl"),
    ("NCSA", "ncsa", "ncsa|university of illinois ncsa open source", "opensource.org/licenses/ncsa"),
    ("PostgreSQL", "postgresql", "postgresql", "postgresql.org/about/licence"),
    ("ODbL-1.0", "odbl|database", "odbl|open database", "opendatacommons.org/licenses/odbl"),
    ("CC0-1.0", "cc0|creative", "cc0|creative commons zero", "creativecommons.org/publicdomain/zero"),
    ("CC-BY-4.0", "creative|creativecommons|cc", "cc by 4 0|creative commons attribution 4 0",
     "creativecommons.org/licenses/by/4.0"),
    ("CC-BY-SA-4.0", "creative|creativecommons|cc", "cc by sa|creative commons attribution share alike|"
     "creative commons attribution sharealike", "creativecommons.org/licenses/by-sa"),
    ("CC-BY-NC-4.0", "creative|creativecommons|cc", "cc by nc|creative commons attribution noncommercial",
     "creativecommons.org/licenses/by-nc"),
    ("CC-BY-ND-4.0", "creative|creativecommons|cc", "cc by nd|creative commons attribution noderivatives",
     "creativecommons.org/licenses/by-nd"),
    ("CC-BY", "creative|creativecommons|cc", "cc by|creative commons attribution|creative commons",
     "creativecommons.org/licenses/by"),
]

#: The words that grant a licence, as in "released under the GPL".
GRANTS = (b"licensed", b"released", b"distributed", b"available", b"published")

#: Every rule's text holds one of these.
ROOTS = (b"licen", b"spdx", b"://", b"www.", *GRANTS[1:])


@dataclass(frozen=True)
class Rule:
    name: str
    label: str
    keywords: tuple[bytes, ...]
    pattern: bytes
    priority: int
    score: float
    phrase: bool = False


NOUN = rb"licen[cs]e"


def _words(titles: str, noun: bool = False) -> bytes:
    """Any of the titles, longest first; with ``noun`` each must name a licence. "version 3" also matches "v3" and "3"."""
    out = []
    for title in sorted(titles.split("|"), key=len, reverse=True):
        words = GAP.join(re.escape(w.encode()) for w in title.split())
        words = words.replace(b"version" + GAP, b"(?:version" + GAP + b"|v)?")
        out.append(words + (GAP + NOUN if noun and "license" not in title else b""))
    return b"(?:" + b"|".join(out) + b")"


def rules() -> list[Rule]:
    """All rules, from the highest priority down."""
    out = [Rule(p, label, (p.split()[0].encode(),), EDGE + _words(p) + END, 0, 0.5, True)
           for p, label in PHRASES.items()]
    grant = b"(?:" + b"|".join(GRANTS) + b")" + GAP + rb"(?:under|on|by)" + GAP
    terms = rb"(?:the" + GAP + rb")?(?:terms" + GAP + rb"(?:and" + GAP + rb"conditions" + GAP + rb")?of" + GAP + rb")?(?:the" + GAP + rb")?"
    for name, keyword, title, address in LICENCES:
        keys, words = tuple(k.encode() for k in keyword.split("|")), _words(title)
        forms = [
            ("tag", rb"spdx-license-identifier:[ \t(]*" + re.escape(name.lower().encode()), 6, 0.99),
            ("address", rb"(?:https?://|www\.)(?:www\.)?" + re.escape(address.encode()), 5, 0.95),
            ("grant", EDGE + grant + terms + words + b"(?:" + GAP + NOUN + b")?" + END, 4, 0.9),
            ("version", EDGE + _words(title, noun=True) + GAP + rb"(?:version" + GAP + rb"|v)?[0-9]+(?:\.[0-9]+)?" + END, 2, 0.8),
            ("title", EDGE + _words(title, noun=True) + END, 2, 0.7),
            ("field", EDGE + NOUN + rb"[ \t]*[:=][ \t\"']*" + words + END, 1, 0.6),
        ]
        exact = name[-1].isdigit()  # a licence with its version says more than its family
        out += [Rule(f"{name} {form}", name, keys, pattern, 2 * rank + exact, sure) for form, pattern, rank, sure in forms]
    return sorted(out, key=lambda r: -r.priority)


def resolve(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule, bool]]:
    """Mark each detection (start, end, rule) as kept, or suppressed by one that contains it."""
    kept: list[tuple[int, int]] = []
    out = []
    for start, end, rule in sorted(found, key=lambda d: (-d[2].priority, d[0] - d[1], d[0], d[2].name)):
        inside = not rule.phrase and any(a <= start and end <= b for a, b in kept)
        if not inside and not rule.phrase:
            kept.append((start, end))
        out.append((start, end, rule, not inside))
    return out


WORD_BYTE = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``n_words`` and ``detections``, in text order.

    A detection has ``rule``, ``label``, ``word`` (number of its first word, from 0), ``score``, ``phrase`` and
    ``kept``. Null and empty texts have no words and no detections.
    """
    rows = texts_of(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()
    detection = pa.struct([("rule", pa.string()), ("label", pa.string()), ("word", pa.int64()),
                           ("score", pa.float64()), ("phrase", pa.bool_()), ("kept", pa.bool_())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordered = [(r, re.compile(r.pattern)) for r in rules()]
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                text = text.lower()  # of bytes: A-Z only
                inside = WORD_BYTE[np.frombuffer(text, np.uint8)]
                starts = inside.copy()
                starts[1:] &= ~inside[:-1]
                counts.append(int(np.count_nonzero(starts)))
                hits = []
                if any(root in text for root in ROOTS):
                    present = {k: k in text for k in {k for r, _ in ordered for k in r.keywords}}
                    hits = resolve([(m.start(), m.end(), r) for r, pattern in ordered
                                    if any(present[k] for k in r.keywords) for m in pattern.finditer(text)])
                if hits:
                    at = np.flatnonzero(starts)
                    hits = [{"rule": r.name, "label": r.label, "word": int(np.searchsorted(at, a)), "score": r.score,
                             "phrase": r.phrase, "kept": ok} for a, _, r, ok in sorted(hits, key=lambda h: h[:2])]
                found.append(hits)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(found, pa.list_(detection))],
                ["id", "n_words", "detections"])

    return map_batches(rows, scan, f"id {id_type}, n_words long, detections array<struct<rule: string, label: string, "
                       "word: long, score: double, phrase: boolean, kept: boolean>>").withColumnRenamed("id", id_col)


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    found = scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    phrases = F.filter("detections", lambda d: d["phrase"])
    kept = F.filter("detections", lambda d: d["kept"])

    def labels(of):
        return F.array_join(F.sort_array(F.array_distinct(F.transform(of, lambda d: d["label"]))), ",")

    places = F.transform(phrases, lambda d: d["word"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), labels(phrases).alias("base_labels"), labels(kept).alias("labels"),
        F.coalesce(F.array_max(F.transform(kept, lambda d: d["score"])), F.lit(0.0)).alias("score"))
