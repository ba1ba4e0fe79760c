"""Licences named in texts, recognised by their sentences.

The known licence sentences are looked for wherever a sentence or a line starts,
and "licensed under" within sentences too, whatever their case, punctuation and line breaks. What remains of a text is a
short sequence of sentence names, which is matched against rules: a licence and
the sentences that state it, in order. Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What licences are called after "licensed under the", without case and punctuation. Parts in (...)? may be missing.
NAMES = {
    "apache-2.0-name": "apache( license)? (version |v( )?)?2.0",
    "mit-name": "mit",
    "isc-name": "isc",
    "bsd-2-name": "bsd 2 clause|2 clause bsd|simplified bsd",
    "bsd-3-name": "bsd 3 clause|3 clause bsd|(new|modified) bsd",
    "mpl-2.0-name": "(mozilla public license|mpl) (version |v( )?)?2.0",
    "cc0-name": "(creative commons )?(cc0|zero)( (version |v( )?)?1.0)?( universal)?( public domain dedication)?",
    "unlicense-name": "unlicense",
}

#: Other sentences that licence notices are made of, written alike.
SENTENCES = {
    "apache-2.0-notice": "licensed under the apache license version 2.0 the license you may not use this file except in compliance with the license",
    "apache-obtain": "you may obtain a copy of the license at http(s)? www apache org licenses license 2.0",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-keep-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-no-endorsement": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "mpl-2.0-notice": "this source code form is subject to the terms of the mozilla public license v 2.0",
    "unlicense-domain": "this is free and unencumbered software released into the public domain",
    "cc0-waiver": "waived all copyright and related or neighboring rights",
    "cc0-dedication": "to the extent possible under law the author(s)? (have|has) dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "all-rights-reserved": "all rights reserved",
}

#: Licences and the sentences that state them in this order; earlier rules take their sentences first.
RULES = [
    ("Apache-2.0", ("apache-2.0-notice", "apache-obtain", "apache-as-is")),
    ("Apache-2.0", ("apache-2.0-notice",)),
    ("Apache-2.0", ("apache-2.0-name",)),
    ("MIT", ("mit-grant", "mit-keep-notice")),
    ("MIT", ("mit-name",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-name",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement")),
    ("BSD-3-Clause", ("bsd-3-name",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-2-Clause", ("bsd-2-name",)),
    ("MPL-2.0", ("mpl-2.0-notice",)),
    ("MPL-2.0", ("mpl-2.0-name",)),
    ("CC0-1.0", ("cc0-name",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC0-1.0", ("cc0-dedication",)),
    ("Unlicense", ("unlicense-domain",)),
    ("Unlicense", ("unlicense-name",)),
]

for _key, _kind, _short, _versions in (
    ("gpl", "", "gpl", ("2", "3")),
    ("lgpl", "(lesser|library) ", "lgpl", ("2", "2.1", "3")),
    ("agpl", "affero ", "agpl", ("3",)),
):
    for _version in _versions:
        _licence = f"{_key.upper()}-{_version if '.' in _version else _version + '.0'}"
        _number = _version if "." in _version else _version + "(.0)?"
        _name = f"(gnu )?({_kind}general public license( {_short})?|{_short})( )?(version |v( )?)?{_number}"
        _free = f"this [a-z]+ is free software you can redistribute it and or modify it under the terms of the gnu {_kind}general public license"
        _by = "as published by the free software foundation"
        _later = "or (at your option )?(any )?later( version)?"
        NAMES[f"{_key}-{_version}-later-name"] = f"{_name} {_later}"
        NAMES[f"{_key}-{_version}-name"] = f"{_name}( only)?"
        SENTENCES[f"{_key}-{_version}-free-software"] = f"{_free} {_by} either version {_number} of the license {_later}"
        SENTENCES[f"{_key}-{_version}-only-free-software"] = f"{_free} (version {_number} {_by}|{_by} version {_number}( of the license)?)"
        RULES += [
            (f"{_licence}-or-later", (f"{_key}-{_version}-free-software",)),
            (f"{_licence}-or-later", (f"{_key}-{_version}-later-name",)),
            (_licence, (f"{_key}-{_version}-only-free-software",)),
            (_licence, (f"{_key}-{_version}-name",)),
        ]

_ELEMENTS = {"by": "attribution", "nc": "noncommercial|non commercial", "sa": "sharealike|share alike", "nd": "noderivatives|noderivs|no derivatives"}
for _key in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"):
    _long = " ".join(f"({_ELEMENTS[element]})" for element in _key.split("-"))
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"cc-{_key}-{_version}-name"] = f"(cc|creative commons) ({_key.replace('-', ' ')}|{_long}) {_version}( (international|unported|generic))?"
        RULES.append((f"CC-{_key.upper()}-{_version}", (f"cc-{_key}-{_version}-name",)))

#: What texts under no licence state. Right before a licence, the reservation belongs to that licence's notice.
RESERVED = "all-rights-reserved"
PROPRIETARY = "Proprietary"

#: What may stand between two words of a sentence: the full stop of "v. 2.0" and a line break with comment marks too.
GAP = r"[^\p{L}\p{N}]++"
#: A sentence starts after a mark or a line break, and ends before one.
START = r"(?:^|[\n.!?:])[^\p{L}\p{N}\n.!?:]*+"
END = r"(?=[^\p{L}\p{N}\n.!?:]*+(?:\n|[.!?:](?![\p{L}\p{N}])|\z)|[^\p{L}\p{N}\n.!?:,;(]*+(?:[,;(]|(?:and|or|to)\b))"
#: These words also start a notice within a sentence, unless they are denied.
WITHIN = (
    r"(?=(?:licensed|released|distributed|published|available|waived|all)[^\p{L}\p{N}]{1,9}(?:under|all|rights)\b)"
    r"(?<![\p{L}\p{N}])(?<!\b(?:not|never|longer)\s{1,2})(?<!n['’]t\s{1,2})"
)
#: Right after a notice, another licence may follow.
ALSO = r"(?!\A)\G[^\p{L}\p{N}\n.!?:]++(?:and|or)\s++(?:the\s++)?"
#: What stands before a licence's name where nothing says "licensed under".
NAMED = r"(?<=\b(?:licen[cs]e[ \t]{0,9}:[ \t]{0,9}|(?:and|or)\s{1,9}(?:the\s{1,9})?))"


UNDER = "(this [a-z]+ is )?(licensed|released|distributed|published|available) under (the terms of )?(either (of )?)?(an |a |the )?"
#: A tag that names licences by their SPDX identifiers, such as "(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)".
TAG = "spdx-license-identifier:"
_ID = r"[a-z0-9]++(?:[.:-][a-z0-9]++)*+\+?"
_EXPRESSION = rf"[ \t(]*+{_ID}(?:[ \t)]++(?:and|or|with)[ \t(]++{_ID})*+"


def _pattern(sentence: str) -> str:
    return sentence.replace(".", r"\.").replace("(", "(?:").replace(" ", GAP)


def sentence_names(text: Column) -> Column:
    """The names of the known licence sentences in ``text``, in order, with repeats.

    A line break may end a sentence or lie within it, so a notice is found on
    lines of its own, whatever stands before and after, and wrapped at any word.
    The name of an SPDX tag is "spdx" and what it says. Null and empty texts have no names.
    """
    # Whole notices and longer names first: a line break can also end the shorter sentence that they start with.
    notices = {name: _pattern(sentence) for name, sentence in SENTENCES.items()}
    called = {name: f"(?:{_pattern(words)})" for name, words in NAMES.items()}
    under, after = _pattern(UNDER), _pattern("( license)?")
    known = f"(?:{'|'.join(notices.values())}|(?:{under}|{NAMED})(?:{'|'.join(called.values())}){after}){END}"
    found = F.regexp_extract_all(
        text, F.lit(f"(?i)(?:{START}|(?={TAG})|{WITHIN}|{ALSO})({known}|{TAG}{_EXPRESSION})"), F.lit(1)
    )
    patterns = notices | {name: f"(?:{under})?{words}{after}" for name, words in called.items()}

    def name_of(sentence):
        tag = F.concat(F.lit("spdx "), F.trim(F.substring(sentence, len(TAG) + 1, 1 << 30)))
        names = (F.when(sentence.rlike(f"(?i)^(?:{pattern})$"), name) for name, pattern in patterns.items())
        return F.coalesce(F.when(sentence.rlike(f"(?i)^{TAG}"), tag), *names)

    return F.coalesce(F.transform(found, name_of), F.array().cast("array<string>"))


def _tagged(names: Column) -> Column:
    """The licences that SPDX tags name, without exceptions; known ones in their usual case."""
    usual = F.create_map(*(F.lit(x) for licence in dict(RULES) for x in (licence.lower(), licence)))
    tags = F.transform(F.filter(names, lambda name: name.startswith("spdx ")), lambda name: F.substring(name, 6, 1 << 30))
    plain = F.regexp_replace(F.array_join(tags, " and "), r"(?i)[\s()]+with[\s(]+[^\s()]+", " ")
    ids = F.filter(F.split(plain, r"(?i)[\s()]+(?:(?:and|or)[\s()]+)?"), lambda x: x != "")
    return F.transform(ids, lambda x: F.coalesce(F.try_element_at(usual, F.lower(x)), x))


def licenses(names: Column) -> Column:
    """The licences that a sequence of sentence names states, each once.

    Rules apply in order, and each takes the sentences that it matches. Then
    come the licences of SPDX tags, and "Proprietary" where all rights are
    reserved other than right before a licence.
    """
    marked = [(name, "".join(f"[{sentence}]" for sentence in sentences)) for name, sentences in RULES]
    rules = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(marks).alias("marks")) for name, marks in marked))
    marks = F.array_join(F.transform(names, lambda name: F.concat(F.lit("["), name, F.lit("]"))), "")
    rest = F.regexp_replace(marks, r"\[spdx [^\]]*\]", "|")
    none = F.array().cast("array<string>")
    matched = F.aggregate(
        rules,
        F.struct(rest.alias("rest"), none.alias("found")),
        lambda state, rule: F.when(
            F.contains(state["rest"], rule["marks"]),
            F.struct(
                F.replace(state["rest"], rule["marks"], F.lit("|")).alias("rest"),
                F.array_append(state["found"], rule["license"]).alias("found"),
            ),
        ).otherwise(state),
        lambda state: F.concat(
            state["found"],
            _tagged(names),
            F.when(state["rest"].rlike(rf"\[{RESERVED}\](?!\||\[{RESERVED}\])"), F.array(F.lit(PROPRIETARY))).otherwise(none),
        ),
    )
    return F.when(F.size(names) > 0, F.array_distinct(matched)).otherwise(none)
