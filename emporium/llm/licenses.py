"""Licences named or quoted in documents, recognised sentence by sentence.

Sentences that may speak of a licence are normalised, and the known licence
sentences and names in them are mapped to identifiers, in the order of the
text. The sequence of identifiers is then matched against licence rules in
order, from full texts to short notices; what a rule matches is used up, so
that a quoted licence is not reported again by a weaker rule.

Software licences have their SPDX names, with the version that the text states.
Creative Commons licences are named without their version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts without any of these speak of no licence. Every sentence below contains one.
CUES = (
    r"(?i)licen[cs]|copyright|permi(?:ssion|tted)|redistribut|warrant|rights[^a-z0-9.]+reserved|public[^a-z0-9.]+domain"
    r"|cc0|cc[^a-z0-9.]+by|creative[^a-z0-9.]+commons|endorse|later[^a-z0-9.]+version|obtain[^a-z0-9.]+a[^a-z0-9.]+copy"
    r"|apache|gpl|bsd|attribution|wtfpl|\b(?:mpl|epl|cddl|eupl|bsl|artistic|ms-pl)\b"
)

#: Stands between sentences while they are searched together.
_BREAK = "\x1e"
_GNU = r"(?<=<(?:gpl|lgpl|agpl)>)(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
_USE = "permission to use copy modify and(?: or)? distribute this software(?: and its documentation)? for any purpose"

#: Identifier of a licence sentence or name -> what the normalised text has there.
#: Text given an identifier is used up; later patterns see ``<identifier>`` in its place.
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice shall be included",
    "as-is": r"provided as is without warrant(?:y|ies) of any kind|provided by the .{1,80} as is and any express or implied warranties",
    "mit-name": r"\b(?:mit|expat) licen[cs]ed?\b(?: mit\b)?",
    "0bsd": rf"{_USE} with or without fee is hereby granted(?! provided)|\b0bsd\b|\bzero clause bsd\b",
    "isc-grant": _USE,
    "isc-name": r"\bisc licen[cs]ed?\b",
    "zlib": r"permission is granted to anyone to use this software for any purpose including commercial applications|\bzlib licen[cs]e\b",
    "bsl-1": r"\bboost software licen[cs]e\b(?: (?:version |v ?)?1\.0)?|\bbsl 1\.0"
    r"|permission is hereby granted free of charge to any person or organization obtaining a copy",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": r"may be used to endorse or promote products derived from this software",
    "bsd-3-name": r"\b(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)\b",
    "bsd-2-name": r"\b(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd licen[cs]e)\b",
    "bsd-name": r"\bbsd licen[cs]ed?\b",
    "apache-2-name": r"\bapache(?: software)?(?: licen[cs]e)? (?:version |v ?)?2(?:\.0)?(?![0-9.])",
    "apache-copy": r"you may obtain a copy of the license at",
    "apache-as-is": r"distributed on an as is basis without warranties or conditions of any kind",
    "agpl": r"\b(?:gnu )?affero general public licen[cs]e\b(?: agpl\b)?|\b(?:gnu )?agpl(?![a-uw-z])",
    "lgpl": r"\b(?:gnu )?(?:lesser|library) general public licen[cs]e\b(?: lgpl\b)?|\b(?:gnu )?lgpl(?![a-uw-z])",
    "gpl": r"\b(?:gnu )?general public licen[cs]e\b(?: gpl\b)?|\b(?:gnu )?gpl(?![a-uw-z])",
    "version-2.1": _GNU + r"2\.1(?![0-9.])|\bversion 2\.1(?= of the licen[cs]e)",
    "version-2.0": _GNU + r"2(?:\.0)?(?![0-9.])|\bversion 2(?:\.0)?(?= of the licen[cs]e)",
    "version-3.0": _GNU + r"3(?:\.0)?(?![0-9.])|\bversion 3(?:\.0)?(?= of the licen[cs]e)",
    "or-later": r"(?<=>)(?:\+| or (?:later|newer)\b(?: versions?\b)?)|\bor(?: at your option)?(?: any)? later version\b",
    "only": r"(?<=<version-[0-9.]{3}>) only\b",
    "mpl-2": r"\bmozilla public licen[cs]e(?: mpl)? (?:version |v ?)?2\.0|\bmpl (?:version |v ?)?2\.0",
    "epl-2": r"\beclipse public licen[cs]e(?: epl)? (?:version |v ?)?2\.0|\bepl (?:version |v ?)?2\.0",
    "epl-1": r"\beclipse public licen[cs]e(?: epl)? (?:version |v ?)?1\.0|\bepl (?:version |v ?)?1\.0",
    "cddl-1.0": r"\bcommon development and distribution licen[cs]e(?: cddl)? (?:version |v ?)?1\.0|\bcddl (?:version |v ?)?1\.0",
    "eupl-1.2": r"\beuropean union public licen[cs]e(?: eupl)? (?:version |v ?)?1\.2|\beupl (?:version |v ?)?1\.2",
    "artistic-2": r"\bartistic(?: licen[cs]e)? (?:version |v ?)?2(?:\.0)?(?![0-9.])",
    "ms-pl": r"\bmicrosoft public licen[cs]e\b|\bms pl\b",
    "wtfpl": r"\bdo what the fuck you want to public licen[cs]e\b|\bwtfpl\b",
    "cc0": r"\bcc0\b(?: 1\.0)?|creative commons zero",
    "cc-by-nc-sa": r"\bcc by nc sa\b|attribution non ?commercial share ?alike",
    "cc-by-nc-nd": r"\bcc by nc nd\b|attribution non ?commercial no ?deriv",
    "cc-by-nc": r"\bcc by nc\b|attribution non ?commercial",
    "cc-by-sa": r"\bcc by sa\b|attribution share ?alike",
    "cc-by-nd": r"\bcc by nd\b|attribution no ?deriv",
    "cc-by": r"\bcc by\b|creative commons attribution",
    "unlicense": r"free and unencumbered software released into the public domain|\bunlicense\b",
    "public-domain": r"(?:released into|dedicated to|placed in|in) the public domain",
    "all-rights": r"\ball rights reserved\b",
    "no-copying": r"without (?:the )?(?:prior |express )*(?:written )?permission",
}

#: Names that are also common words or products. They count after the word
#: licence, and where "or" or "and" joins them to another licence.
_SHORT = "mit|isc|zlib"
_LISTED = (
    rf"(\blicen[cs]ed?(?: identifier| under| is)?(?: the)? |\G(?!^) (?:or|and) (?:the )?|\b(?=(?:{_SHORT}) (?:or|and) (?:the )?<))"
    rf"(?:((?:<[a-z0-9.-]+>)+)|({_SHORT})\b)"
)

#: (licence, identifiers that show it in this order), the most specific first.
RULES = [
    ("MIT", "mit-grant mit-notice as-is"),
    ("MIT", "mit-grant mit-notice"),
    ("ISC", "isc-grant as-is"),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse as-is"),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary as-is"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"),
    ("Apache-2.0", "apache-2-name apache-copy apache-as-is"),
    ("Apache-2.0", "apache-2-name"),
    *[
        (f"{family}-{version}{ending}", f"{family.lower()} version-{version} {last}".strip())
        for family, versions in (("AGPL", ["3.0"]), ("LGPL", ["3.0", "2.1", "2.0"]), ("GPL", ["3.0", "2.0"]))
        for version in versions
        for ending, last in (("-or-later", "or-later"), ("-only", "only"), ("", ""))
    ],
    ("AGPL-or-later", "agpl or-later"),
    ("AGPL", "agpl"),
    ("LGPL-or-later", "lgpl or-later"),
    ("LGPL", "lgpl"),
    ("GPL-or-later", "gpl or-later"),
    ("GPL", "gpl"),
    ("MPL-2.0", "mpl-2"),
    ("EPL-2.0", "epl-2"),
    ("EPL-1.0", "epl-1"),
    ("CDDL-1.0", "cddl-1.0"),
    ("EUPL-1.2", "eupl-1.2"),
    ("Artistic-2.0", "artistic-2"),
    ("MS-PL", "ms-pl"),
    ("WTFPL", "wtfpl"),
    ("BSL-1.0", "bsl-1"),
    ("Zlib", "zlib"),
    ("0BSD", "0bsd"),
    ("CC0-1.0", "cc0"),
    ("CC-BY-NC-SA", "cc-by-nc-sa"),
    ("CC-BY-NC-ND", "cc-by-nc-nd"),
    ("CC-BY-NC", "cc-by-nc"),
    ("CC-BY-SA", "cc-by-sa"),
    ("CC-BY-ND", "cc-by-nd"),
    ("CC-BY", "cc-by"),
    ("MIT", "mit-name"),
    ("MIT", "mit"),
    ("MIT", "mit-grant"),
    ("ISC", "isc-name"),
    ("ISC", "isc"),
    ("ISC", "isc-grant"),
    ("BSD-3-Clause", "bsd-3-name"),
    ("BSD-2-Clause", "bsd-2-name"),
    ("BSD", "bsd-name"),
    ("Unlicense", "unlicense"),
    ("Public-Domain", "public-domain"),
    ("Proprietary", "all-rights no-copying"),
    ("Proprietary", "all-rights"),
]
#: Licences without their version; they are left out where the text states it elsewhere.
FAMILIES = ["AGPL", "LGPL", "GPL", "BSD"]


def sentence_ids(text: Column | str) -> Column:
    """Identifiers of the licence sentences of a text, in its order.

    Sentences end at a full stop or semicolon before white space. Case, line
    breaks and signs between words do not matter.
    """
    text = F.col(text) if isinstance(text, str) else text
    sentences = F.filter(F.split(text, r"(?<!\b[vV])[.;][^\p{L}\p{N}]*\s"), lambda s: s.rlike(CUES))
    plain = F.lower(F.array_join(sentences, _BREAK))
    plain = F.regexp_replace(plain, r"(?<=\bmit) ?/ ?|/ ?(?=mit\b)", " or ")
    # Full stops stay inside version numbers, and plus signs after them.
    plain = F.regexp_replace(plain, rf"(?:[^a-z0-9.+{_BREAK}]|\.(?![0-9])|(?<![0-9])\+)+", " ")
    for id_, what in SENTENCES.items():
        plain = F.regexp_replace(plain, what, f"<{id_}>")
        if id_ == "gpl":  # "version 2 of the GPL" reads as "GPL version 2"
            plain = F.regexp_replace(
                plain, r"\bversion ([23](?:\.[01])?)( or (?:any )?later(?: version)?)? of the (<[al]?gpl>)", "$3 $1$2"
            )
    plain = F.regexp_replace(plain, _LISTED, "$1$2<$3>")
    ids = F.regexp_extract_all(plain, F.lit("<([a-z0-9.-]+)>"), F.lit(1))
    return F.when(text.rlike(CUES), ids).otherwise(F.array().cast("array<string>"))


def match_rules(ids: Column | str) -> Column:
    """Distinct licences whose rules match a sequence of identifiers, in the order of ``RULES``.

    Reserved rights alone make a text proprietary; beside a licence they say nothing.
    """

    def marked(ids_: str) -> str:
        return "".join(f"<{id_}>" for id_ in ids_.split())

    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(marked(ids_)).alias("ids")) for name, ids_ in RULES])
    sequence = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    begin = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("found"))
    matched = F.aggregate(
        rules,
        begin,
        lambda state, rule: F.struct(
            F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"),
            F.when(F.contains(state["left"], rule["ids"]), F.array_append(state["found"], rule["name"]))
            .otherwise(state["found"])
            .alias("found"),
        ),
        lambda state: F.array_distinct(state["found"]),
    )

    def restated(name: Column, found: Column) -> Column:
        versioned = name.isin(FAMILIES) & F.exists(found, lambda other: other.startswith(F.concat(name, F.lit("-"))))
        return versioned | ((name == "Proprietary") & (F.size(found) > 1))

    # As the variable of a function, the licences are matched once a text and not once a name.
    return F.transform(F.array(matched), lambda found: F.filter(found, lambda name: ~restated(name, found)))[0]


def scan(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``license_sentences`` (identifiers) and ``licenses``.

    Both are empty arrays for texts that are null, empty or name no known
    licence. Columns of these names are replaced; all rows and other columns
    stay.
    """
    found = docs.withColumn("license_sentences", F.coalesce(sentence_ids(text_column), F.array().cast("array<string>")))
    licenses = F.when(F.size("license_sentences") > 0, match_rules("license_sentences"))
    return found.withColumn("licenses", F.coalesce(licenses, F.array().cast("array<string>")))
