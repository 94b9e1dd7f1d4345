"""Licence scans by sentence rules, in built-in expressions only.

Texts are compared in lower case and without punctuation.  A known sentence must
start and end where a line or a sentence of the text does; in between, lines may
be wrapped anywhere, also in the comments of source files.  What is left of the
text is a sequence of sentence identifiers.  Licence rules are sequences too,
tried in order: a rule that matches takes its sentences, so a full licence text
is not also reported under a shorter rule.  A licence's name also counts where it
stands on its own, as a title does, or after words such as "Licensed under the", and
so does its identifier after ``SPDX-License-Identifier:``.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: GNU licences by the start of their sentences' identifiers: SPDX name, name in notices and version.
_GNU = {
    "gpl3": ("GPL-3.0", "General", "3"),
    "gpl2": ("GPL-2.0", "General", "2"),
    "lgpl3": ("LGPL-3.0", "Lesser General", "3"),
    "lgpl21": ("LGPL-2.1", "Lesser General", "2.1"),
    "lgpl2": ("LGPL-2.0", "Library General", "2"),
    "agpl3": ("AGPL-3.0", "Affero General", "3"),
}

#: The sentences of each GNU licence.  The program's name comes before "free software:", so the first three start after it.
_GNU_SENTENCES = {
    "later": (
        "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, "
        "either version {} of the License, or (at your option) any later version"
    ),
    "only": "you can redistribute it and/or modify it under the terms of the GNU {} Public License version {} as published by the Free Software Foundation",
    "version": (
        "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, "
        "version {} of the License"
    ),
    "under": "Licensed under the GNU {} Public License, version {}",
}

_CC_TERMS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Names of public licences, as their titles and notices have them, by SPDX identifier.
NAMES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "AFL-3.0": ("Academic Free License version 3.0", "Academic Free License v. 3.0"),
    "Apache-1.1": ("Apache Software License, Version 1.1",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License Version 2.0, January 2004"),
    "APSL-2.0": ("Apple Public Source License 2.0", "Apple Public Source License Version 2.0"),
    "Artistic-1.0": ("Artistic License 1.0",),
    "Artistic-2.0": ("Artistic License 2.0", "The Artistic License 2.0"),
    "BlueOak-1.0.0": ("Blue Oak Model License 1.0.0", "Blue Oak Model License Version 1.0.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License"),
    "BSD-4-Clause": ("BSD 4-Clause License", 'BSD 4-Clause "Original" or "Old" License'),
    "BSL-1.0": ("Boost Software License 1.0", "Boost Software License, Version 1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    "BUSL-1.1": ("Business Source License 1.1",),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0"),
    "CDDL-1.0": ("Common Development and Distribution License 1.0", "Common Development and Distribution License (CDDL) Version 1.0"),
    "CDDL-1.1": ("Common Development and Distribution License 1.1", "Common Development and Distribution License (CDDL) Version 1.1"),
    "CECILL-2.1": ("CeCILL Free Software License Agreement v2.1", "CeCILL v2.1"),
    "CPL-1.0": ("Common Public License 1.0", "Common Public License Version 1.0"),
    "ECL-2.0": ("Educational Community License v2.0", "Educational Community License, Version 2.0"),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License - v 1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License - v 2.0"),
    "EUPL-1.1": ("European Union Public Licence v. 1.1", "European Union Public License 1.1"),
    "EUPL-1.2": ("European Union Public Licence v. 1.2", "European Union Public License 1.2"),
    "GFDL-1.3-only": ("GNU Free Documentation License, Version 1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    "GPL-2.0-only": ("GNU General Public License Version 2, June 1991", "GNU GPL v2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License Version 3, 29 June 2007", "GNU GPL v3", "GPLv3"),
    "LGPL-2.1-only": ("GNU Lesser General Public License Version 2.1, February 1999", "GNU LGPL v2.1", "LGPLv2.1"),
    "LGPL-3.0-only": ("GNU Lesser General Public License Version 3, 29 June 2007", "GNU LGPL v3", "LGPLv3"),
    "AGPL-3.0-only": ("GNU Affero General Public License Version 3, 19 November 2007", "GNU AGPL v3", "AGPLv3"),
    "IPL-1.0": ("IBM Public License Version 1.0",),
    "ISC": ("ISC License", "The ISC License"),
    "LPPL-1.3c": ("LaTeX Project Public License v1.3c", "LPPL Version 1.3c"),
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT/Expat License"),
    "MIT-0": ("MIT No Attribution", "MIT No Attribution License"),
    "MPL-1.1": ("Mozilla Public License 1.1", "Mozilla Public License Version 1.1"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License, v. 2.0"),
    "MS-PL": ("Microsoft Public License", "Microsoft Public License (Ms-PL)"),
    "MS-RL": ("Microsoft Reciprocal License", "Microsoft Reciprocal License (Ms-RL)"),
    "MulanPSL-2.0": ("Mulan Permissive Software License, Version 2", "Mulan PSL v2"),
    "NCSA": ("University of Illinois/NCSA Open Source License",),
    "ODbL-1.0": ("Open Database License (ODbL) v1.0", "Open Data Commons Open Database License v1.0"),
    "ODC-By-1.0": ("Open Data Commons Attribution License v1.0",),
    "OFL-1.1": ("SIL Open Font License 1.1", "SIL Open Font License, Version 1.1", "SIL Open Font License Version 1.1 - 26 February 2007"),
    "OSL-3.0": ("Open Software License version 3.0", 'Open Software License ("OSL") v. 3.0'),
    "PDDL-1.0": ("Open Data Commons Public Domain Dedication and License 1.0", "ODC Public Domain Dedication and Licence (PDDL)"),
    "PHP-3.01": ("PHP License v3.01", "The PHP License, version 3.01"),
    "PostgreSQL": ("PostgreSQL License", "The PostgreSQL Licence"),
    "PSF-2.0": ("Python Software Foundation License Version 2",),
    "QPL-1.0": ("Q Public License 1.0", "The Q Public License Version 1.0"),
    "SSPL-1.0": ("Server Side Public License, v 1", "Server Side Public License Version 1, October 16, 2018"),
    "Unlicense": ("The Unlicense",),
    "UPL-1.0": ("Universal Permissive License v1.0", "The Universal Permissive License (UPL), Version 1.0"),
    "Vim": ("Vim License",),
    "X11": ("X11 License",),
    "Zlib": ("zlib License", "The zlib/libpng License"),
    "ZPL-2.1": ("Zope Public License 2.1", "Zope Public License (ZPL) Version 2.1"),
    **{
        f"CC-{terms}-{version}": (
            f"CC {terms} {version}", f"Creative Commons {words} {version} {reach} License", f"Creative Commons {words} {version} {reach} Public License",
            f"{words} {version} {reach} (CC {terms} {version})",
        )
        for (terms, words), (version, reach) in product(_CC_TERMS.items(), (("3.0", "Unported"), ("4.0", "International")))
    },
}

#: Words before a name that make it a statement.  A name of its own is one, too.
LEADS = (
    "Licensed under", "Released under", "Distributed under", "Made available under", "Published under", "License", "Licence",
    *(f"This {thing} is {verb} under" for thing, verb in product(("project", "software", "work", "file", "library", "program"), ("licensed", "released", "distributed"))),
)

#: Sentences of public licences and licence notices, by identifier.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-file": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-use": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-name": "This project is licensed under the Apache License 2.0",
    "mit-notice": "Released under the MIT License",
    "mit-under": "Licensed under the MIT License",
    "mit-name": "This project is licensed under the MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions"
    ),
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "isc-and": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    ),
    "bsd-name": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission"
    ),
    "bsd-advert": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "boost-grant": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        'documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, '
        "and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, "
        "all subject to the following"
    ),
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, subject to the following restrictions"
    ),
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "postgres-grant": (
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a "
        "written agreement is hereby granted, provided that the above copyright notice and this paragraph and the following two paragraphs "
        "appear in all copies"
    ),
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    **{f"{key}-{kind}": text.format(name, version) for key, (_, name, version) in _GNU.items() for kind, text in _GNU_SENTENCES.items()},
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "mpl-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-title": "Creative Commons Attribution 4.0 International Public License",
    "cc-by-sa-title": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "cc-by-nc-title": "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    "cc0": "To the extent possible under law, the author has dedicated all copyright to this work to the public domain",
    "cc0-long": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software "
        "to the public domain worldwide"
    ),
    "cc0-title": "CC0 1.0 Universal",
}

#: Licences and the sentences that show them, in the order in which they are tried.
RULES = (
    ("Apache-2.0", ("apache-file", "apache-use", "apache-copy")),
    ("Apache-2.0", ("apache-file",)),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-name",)),
    ("MIT", ("mit-grant", "mit-keep")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-under",)),
    ("MIT", ("mit-name",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("PostgreSQL", ("postgres-grant",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-advert", "bsd-name")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-advert")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-name")),
    ("BSD-2-Clause", ("bsd-grant",)),
    *((f"{spdx}-or-later", (f"{key}-later",)) for key, (spdx, *_) in _GNU.items()),
    ("GPL-3.0-only", ("gpl3-notice",)),
    *((f"{spdx}-only", (f"{key}-{kind}",)) for key, (spdx, *_) in _GNU.items() for kind in ("only", "version", "under")),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("MPL-2.0", ("mpl-form",)),
    ("Unlicense", ("unlicense",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-long",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-title",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-long",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-title",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-4.0", ("cc-by-long",)),
    ("CC-BY-4.0", ("cc-by-title",)),
    ("CC0-1.0", ("cc0",)),
    ("CC0-1.0", ("cc0-long",)),
    ("CC0-1.0", ("cc0-title",)),
    *((spdx, (f"name-{spdx}",)) for spdx in (*NAMES, *(f"{gnu}-or-later" for gnu, *_ in _GNU.values()), "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")),
)

#: A known sentence may start or end at a line break, and at these marks before white space.
_BREAK = r"[.?;:]\s+|[\r\n]+"

#: Where licences name the holder, in words after a blank or line feed, and what then stands for any name.
_HOLDER = (r"neither[ \n]the[ \n]name[ \n]of(?=[ \n])", r"nor[ \n]the[ \n]names(?=[ \n])")
_SOME_HOLDER = "neither the name of the copyright holder nor the names"


def _plain(sentence: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _identifiers() -> dict[str, str]:
    """Licence names and SPDX lines in plain words, with the identifier of the rule for them."""
    spdx = {licence: needed[0] for licence, needed in RULES if needed[0].startswith("name-")}
    lines = {_plain(f"SPDX-License-Identifier: {licence}"): found for licence, found in spdx.items()}
    return lines | {_plain(name).removeprefix("the "): f"name-{licence}" for licence, names in NAMES.items() for name in names}


#: Words that may come before a licence's name.
_LEAD = "(?:(?:" + "|".join(sorted(map(_plain, LEADS), key=len, reverse=True)) + ") )?(?:the )?(?:terms of )?(?:the )?(?:the )?"


def _known_sentences() -> str:
    """A pattern for every known sentence or name between two breaks, the longest first."""
    longest = lambda found: "|".join(sorted(found, key=len, reverse=True))
    return rf"\n(?:{longest(map(_plain, SENTENCES.values()))}|{_LEAD}(?:{longest(_identifiers())}))(?=\n)".replace(" ", r"[ \n]")


def _with_breaks(text: Column) -> Column:
    """The words of a text in lower case, each after a blank, or after a line feed where there is a break."""
    lines = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), _BREAK, "\n")
    words = F.regexp_replace(F.regexp_replace(lines, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[ \n]*", "\n")
    # Marks on both sides of a holder's name find it in one pass, however long it is.
    begin, end = _HOLDER
    marked = F.regexp_replace(F.regexp_replace(words, begin, "\x01"), end, "\x02")
    named = F.regexp_replace(marked, "\x01[^\x01\x02]*\x02", _SOME_HOLDER)
    return F.when(words.rlike(begin), named).otherwise(words)


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find the licences that whole texts state.

    Returns every row of ``docs`` with ``licence_sentences`` (identifiers of
    the known sentences, in order) and ``licences`` (names in order of the
    rules, each once).  Both are empty arrays for a null or empty text.
    Columns of these names are replaced.  Each row is scanned on its own.
    """
    known = F.create_map(*[F.lit(x) for name, sentence in SENTENCES.items() for x in (_plain(sentence), name)])
    matches = F.regexp_extract_all(_with_breaks(F.coalesce(F.col(text).cast("string"), F.lit(""))), F.lit(_known_sentences()), F.lit(0))
    named = F.create_map(*[F.lit(x) for pair in _identifiers().items() for x in pair])
    plain = lambda match: F.trim(F.translate(match, "\n", " "))
    names = F.transform(matches, lambda match: F.coalesce(
        F.try_element_at(known, plain(match)), F.try_element_at(named, plain(match)), F.try_element_at(named, F.regexp_replace(plain(match), f"^{_LEAD}", ""))
    ))

    rules = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit(f" {'  '.join(needed)} ").alias("needed")) for licence, needed in RULES])
    sequence = F.concat(F.lit(" "), F.array_join("licence_sentences", "  "), F.lit(" "))
    start = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("licences"))

    def apply(state: Column, rule: Column) -> Column:
        # A mark takes the place of matched sentences, so that those around it don't become neighbours.
        taken = F.struct(
            F.replace(state["left"], rule["needed"], F.lit(" | ")).alias("left"), F.array_append(state["licences"], rule["licence"]).alias("licences")
        )
        return F.when(F.contains(state["left"], rule["needed"]), taken).otherwise(state)

    found = F.when(F.size("licence_sentences") > 0, F.array_distinct(F.aggregate(rules, start, apply)["licences"]))
    scanned = docs.withColumn("licence_sentences", names)
    return scanned.withColumn("licences", F.coalesce(found, F.array().cast("array<string>")))
