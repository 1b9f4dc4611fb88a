"""Find the licences that texts carry, with DataFrame functions only.

Known sentences are looked up wherever a sentence or a line begins, whatever their case, punctuation,
line breaks and comment marks. The sequence of their identifiers is matched against rules: a licence
is present when all sentences of its rule occur in order. Other sentences may stand between them,
such as the holder's name.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table

#: Stands for the name of a holder or work, of up to 12 words.
ANYONE = "<anyone>"
#: Known licence sentences by identifier, as their licences or the usual notices word them. Those that
#: begin with "Licensed under" also count with other openings, such as "This file is released under the terms of".
SENTENCES = {
    "mit-name": ["Released under the MIT License", "Licensed under the MIT License",
                 "This project is licensed under the MIT License"],
    "mit-grant": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""],
    "mit-notice": ["""The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software."""],
    "isc-grant": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""],
    "bsd-grant": ["""Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met:"""],
    "bsd-source": ["""Redistributions of source code must retain the above copyright notice, this list of conditions and
        the following disclaimer."""],
    "bsd-binary": ["""Redistributions in binary form must reproduce the above copyright notice, this list of conditions
        and the following disclaimer in the documentation and/or other materials provided with the distribution."""],
    "bsd-names": ["""Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission."""] + [
        f"""{names} be used to endorse or promote products derived from this software without specific prior written
        permission.""" for names in (
            f"Neither the name of {ANYONE} nor the names of its contributors may",
            f"Neither the name of {ANYONE} nor the names of their contributors may",
            f"Neither the name of {ANYONE} nor the names of contributors may",
            f"Neither the names of {ANYONE} nor the names of its contributors may",
            f"Neither the name of {ANYONE} nor the names of any contributors may",
            "The name of the author may not", f"The name of {ANYONE} may not", f"The names of {ANYONE} may not")],
    "apache-name": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License, Version 2.0",
                    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
                    in compliance with the License."""],
    "gpl3-name": ["This work is licensed under the GNU General Public License, version 3",
                  "Licensed under the GNU General Public License, version 3",
                  "Released under the GNU General Public License, version 3"],
    "gpl-notice": ["""This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version."""],
    "gpl-warranty": ["""This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""],
    "cc-by-nc-name": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0",
                      """This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International
                      License."""],
    "cc-by-name": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0",
                   "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "zlib-grant": ["""Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following restrictions:"""],
    "cc0-waiver": [f"""To the extent possible under law, {ANYONE} has waived all copyright and related or neighboring rights
        to {ANYONE}.""", f"""To the extent possible under law, {ANYONE} have waived all copyright and related or neighboring
        rights to {ANYONE}."""],
    "apache-heading": ["Apache License Version 2.0, January 2004"],
    "mpl-heading": ["Mozilla Public License Version 2.0"],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
}

#: Sentences that together, in this order, make up a licence or name it (SPDX identifiers).
RULES = {
    "MIT": [["mit-name"], ["mit-grant", "mit-notice"]],
    "ISC": [["isc-grant"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "Apache-2.0": [["apache-name"], ["apache-heading"]],
    "GPL-3.0-only": [["gpl3-name"]],
    "GPL-3.0-or-later": [["gpl-notice", "gpl-warranty"]],
    "CC-BY-NC-4.0": [["cc-by-nc-name"]],
    "CC-BY-4.0": [["cc-by-name"]],
    "MPL-2.0": [["mpl-heading"]],
    "Zlib": [["zlib-grant"]],
    "CC0-1.0": [["cc0-waiver"]],
    "Unlicense": [["unlicense-grant"]],
}
#: Texts that go on with this sentence are under another licence.
UNLESS = {"BSD-2-Clause": "bsd-names"}

#: What notices call a licence, besides its SPDX identifier.
TITLES = {
    "MIT": ["MIT License", "MIT Licence", "Expat License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache 2.0"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal",
                "Creative Commons CC0 1.0 Universal Public Domain Dedication"],
}


#: The GNU licences: SPDX name, title, version, and how the heading of the whole text dates it.
GNU = [("GPL", "General Public License", "2.0", "Version 2, June 1991"),
       ("GPL", "General Public License", "3.0", "Version 3, 29 June 2007"),
       ("LGPL", "Library General Public License", "2.0", "Version 2, June 1991"),
       ("LGPL", "Lesser General Public License", "2.1", "Version 2.1, February 1999"),
       ("LGPL", "Lesser General Public License", "3.0", "Version 3, 29 June 2007"),
       ("AGPL", "Affero General Public License", "3.0", "Version 3, 19 November 2007")]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CREATIVE_COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}


def _add(licence: str, name: str, sentences: list[str]) -> None:
    """Let these sentences, each on its own, stand for a licence."""
    SENTENCES.setdefault(name, []).extend(sentences)
    rules = RULES.setdefault(licence, [])
    if [name] not in rules:
        rules.append([name])


def _add_gnu(short: str, title: str, version: str, dated: str) -> None:
    """Names and notices of a GNU licence, of this version alone and with later ones."""
    number, key = version.removesuffix(".0"), f"{short.lower()}{version.removesuffix('.0')}"
    numbers = sorted({number, version})
    names = [f"{short}-{version}", *[f"{short}v{n}" for n in numbers], *[
        f"{name}{by}{n}" for name in (f"GNU {title}", title, f"GNU {short}", short) for by in (" version ", " v", " ") for n in numbers]]
    free = [f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {title}"
            for work in ("program", "library", "file", "software", "package", "project")]
    issued = "as published by the Free Software Foundation"
    _add(f"{short}-{version}-only", f"{key}-name", [f"Licensed under the {name}{only}" for name in names for only in ("", " only")])
    _add(f"{short}-{version}-only", f"{key}-name", [f"GNU {title} {dated}"])
    _add(f"{short}-{version}-only", f"{key}-only-notice", [f"{start} {text}." for start in free for text in (
        f"version {number} {issued}", f"{issued}; version {number} of the License", f"{issued}; version {number}")])
    _add(f"{short}-{version}-or-later", f"{key}-later-name", [
        f"Licensed under the {name} {later}" for name in names
        for later in ("or later", "or any later version", "or (at your option) any later version")])
    _add(f"{short}-{version}-or-later", "gpl-notice" if key == "gpl3" else f"{key}-notice", [
        f"{start} {issued}; either version {number}{of}, or (at your option) any later version."
        for start in free for of in (" of the License", "")])


def _add_all() -> None:
    for parts in GNU:
        _add_gnu(*parts)
    for licence, titles in TITLES.items():
        name = "apache-name" if licence == "Apache-2.0" else f"{licence.lower()}-name"
        _add(licence, name, [f"Licensed under the {title}" for title in [*titles, licence]])
    for short, title in CREATIVE_COMMONS.items():
        for version, scope in CREATIVE_COMMONS_VERSIONS.items():
            key = f"cc-{short.lower()}-name" if version == "4.0" else f"cc-{short.lower()}-{version}-name"
            _add(f"CC-{short}-{version}", key, [
                f"Licensed under {kind} {version}{where}{end}" for kind in (f"CC {short}", f"Creative Commons {title}", f"Creative Commons {short}")
                for where in ("", f" {scope}") for end in ("", " License")])


_add_all()

#: Every known sentence has one of these, so texts without them need no splitting.
CUES = ("licens", "permission", "redistribut", "copyright", "warranty", "released", "distributed", "published", "available", "subject to")

_SEPARATORS = r"[^a-z0-9]+"
#: A sentence or line begins here, after marks such as those of a comment or a list.
_BEGIN = r"(?<=(?:^|\n|[.:!?)][^a-z0-9\s]{0,3}\s)[^a-z0-9\n]{0,20})(?<![a-z0-9])"
#: A sentence or line ends here.
_END = r"(?![a-z0-9])(?=[^a-z0-9\s]*+(?:\s*+$|[^\S\n]*+\n)|[^a-z0-9\s]*[.:!?][^a-z0-9\s]*+\s)"

#: How notices begin that name a licence.
_OPENING = (r"(?:(?:(?:[a-z0-9]++(?:\.[a-z0-9]++)*+[^a-z0-9.:!?]++){1,8}?(?:is|are) )?(?:made )?"
            r"(?:(?:licensed|released|distributed|published|available) under|subject to) (?:the terms of )?(?:(?:the|an?) )?"
            r"|spdx license identifier )")


def plain(sentence: str) -> str:
    """A sentence in lower case with single blanks between its words and numbers."""
    return re.sub(_SEPARATORS, " ", sentence.lower()).strip()


def _pattern(sentences: list[list[str]], before: str = "") -> str:
    """An expression for any of the sentences, given as words; longer ones go first."""
    tails: dict[str, list[list[str]]] = {}
    for words in sentences:
        if words:
            tails.setdefault(words[0], []).append(words[1:])
    options = [(r"(?: [a-z0-9]++){1,12}?" if word == plain(ANYONE) else before + word) + _pattern(rest, " ")
               for word, rest in tails.items()]
    if len(options) == 1 and [] not in sentences:
        return options[0]
    return f"(?:{'|'.join(options)}){'?' if [] in sentences else ''}" if options else ""


def _identifiers(text: Column) -> Column:
    """Identifiers of the known sentences of a text in lower case, in order."""
    named = "licensed under "
    known = {re.sub(f"^{_OPENING}", named, plain(text)): name for name, texts in SENTENCES.items() for text in texts}
    titles = _pattern([text.removeprefix(named).split() for text in known if text.startswith(named)])
    others = _pattern([text.split() for text in known if not text.startswith(named)])
    every = f"(?:{_OPENING}{titles}|{others})".replace(" ", "[^a-z0-9]++")
    later = F.regexp_replace(text, r"(?<=[0-9])\+", " or later")
    found = F.regexp_extract_all(later, F.lit(f"(?=[a-z]){_BEGIN}{every}{_END}"), F.lit(0))
    names = F.from_json(F.lit(json.dumps(known)), "map<string,string>")
    open_ended = [(_pattern([text.split()]), name) for text, name in known.items() if plain(ANYONE) in text.split()]

    def identifier(part: Column) -> Column:
        words = F.regexp_replace(F.trim(F.regexp_replace(part, _SEPARATORS, " ")), f"^{_OPENING}", named)
        return F.coalesce(F.try_element_at(names, words), *[F.when(words.rlike(f"^{text}$"), F.lit(name)) for text, name in open_ended])

    return F.transform(found, identifier)


def _in_order(rule: list[str], unless: str | None) -> str:
    """An expression for the sentences of a rule, not followed by ``unless`` before the rule starts anew."""
    order = ".*".join(f" {name}(?= )" for name in rule)
    return f"{order}(?!(?:(?! {rule[0]} ).)* {unless} )" if unless and len(rule) > 1 else order


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, sentences`` for each row of ``docs``.

    ``licenses`` holds the licences found, sorted by name, and ``sentences`` the identifiers of the
    known sentences in the order of the text; both are empty for texts without any, null and empty
    texts included. Notices count on a line of their own or within running text. Other columns are
    ignored.
    """
    text = F.lower(F.col("text"))
    cued = F.lit(False)
    for cue in CUES:
        cued = cued | F.contains(text, F.lit(cue))
    found = docs.select("doc_id", F.when(cued, text).alias("text")).select(
        "doc_id", F.coalesce(_identifiers(F.col("text")), F.array().cast("array<string>")).alias("sentences"))
    sequence = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    matches = {name: F.greatest(*[sequence.rlike(_in_order(rule, UNLESS.get(name))) for rule in rules], F.lit(False))
               for name, rules in RULES.items()}
    licenses = F.array_compact(F.array(*[F.when(match, F.lit(name)) for name, match in sorted(matches.items())]))
    return found.select("doc_id", licenses.alias("licenses"), "sentences")


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Licences in the ``documents`` table."""
    return scan_licenses(read_table(spark, tables, "documents"))
