"""Licence statements in texts, recognised by their sentences.

Texts become plain lower-case words with marks where a line, sentence or
paragraph ends.  Known licence sentences that lie between two marks become
identifiers; ordered rules over the identifiers name the licences.  Licence
texts are mostly wrapped, often inside comments, so a sentence may run over
line breaks, but not over a blank line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence -> names that notices such as "released under the MIT license" give it, without "license" at the end.
NAMES = {
    "MIT": ("mit", "mit x11", "expat"),
    "MIT-0": ("mit no attribution", "mit 0"),
    "Apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache 2 0", "apache 2", "apache version 2 0"),
    "GPL-2.0": ("gnu general public license version 2", "gnu general public license v2 0", "gnu gpl version 2", "gnu gpl v2", "gpl version 2", "gplv2", "gpl v2", "gpl 2 0"),
    "GPL-3.0": ("gnu general public license version 3", "gnu general public license v3 0", "gnu gpl version 3", "gnu gpl v3", "gpl version 3", "gplv3", "gpl v3", "gpl 3 0"),
    "LGPL-2.1": ("gnu lesser general public license version 2 1", "gnu lesser general public license v2 1", "gnu lgpl version 2 1", "lgplv2 1", "lgpl v2 1", "lgpl 2 1"),
    "LGPL-3.0": ("gnu lesser general public license version 3", "gnu lesser general public license v3 0", "gnu lgpl version 3", "lgplv3", "lgpl v3", "lgpl 3 0"),
    "AGPL-3.0": ("gnu affero general public license version 3", "gnu affero general public license v3 0", "gnu agpl version 3", "agplv3", "agpl v3", "agpl 3 0"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd"),
    "BSD-4-Clause": ("bsd 4 clause", "4 clause bsd", "original bsd"),
    "0BSD": ("0bsd", "zero clause bsd", "bsd zero clause"),
    "ISC": ("isc",),
    "MPL-2.0": ("mozilla public license version 2 0", "mozilla public license v2 0", "mozilla public license 2 0", "mpl 2 0"),
    "EPL-2.0": ("eclipse public license version 2 0", "eclipse public license v2 0", "eclipse public license 2 0", "epl 2 0"),
    "BSL-1.0": ("boost software license version 1 0", "boost software license 1 0", "boost software"),
    "Zlib": ("zlib", "zlib libpng"),
    "Unlicense": ("unlicense",),
    "WTFPL": ("wtfpl",),
    "PostgreSQL": ("postgresql",),
    "NCSA": ("university of illinois ncsa open source", "ncsa open source"),
    "Artistic-2.0": ("artistic license 2 0", "artistic license version 2 0"),
    "CC0-1.0": ("cc0", "cc0 1 0", "cc0 1 0 universal", "creative commons zero v1 0 universal"),
    "CC-BY-NC-4.0": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0 international"),
    "CC-BY-SA-4.0": ("cc by sa 4 0", "creative commons attribution sharealike 4 0 international"),
    "CC-BY-ND-4.0": ("cc by nd 4 0", "creative commons attribution noderivatives 4 0 international"),
    "CC-BY-4.0": ("cc by 4 0", "creative commons attribution 4 0 international"),
}
#: What stands before and after the name in a notice.
NOTICE_START = "(?:(?:this [a-z]+|it) is )?(?:free software )?(?:released|licensed|distributed|published|provided|available|made available) under (?:the )?(?:terms of the )?"
NOTICE_END = "(?: license| licence)?(?: the license)?(?: or (?:at your option )?(?:any )?later(?: version)?)?(?: see (?:the )?license(?: md| txt)?(?: file)?(?: for (?:more )?details)?)?"

#: The grant that several licences share word for word.
MIT_GRANT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense "
    "and or sell copies of the software and to permit persons to whom the software is furnished to do so"
)
ISC_GRANT = "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
#: Normalised sentence -> identifier.
SENTENCES = {
    f"{MIT_GRANT} subject to the following conditions": "mit-grant",
    MIT_GRANT: "mit-0-grant",
    f"{MIT_GRANT} subject to the following conditions".replace("deal in", "deal with"): "ncsa-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-condition",
    f"{ISC_GRANT} provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    ISC_GRANT: "0bsd-grant",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "apache license version 2 0 january 2004": "apache-title",
    "gnu general public license version 2 june 1991": "gpl2-title",
    "gnu general public license version 3 29 june 2007": "gpl3-title",
    "gnu lesser general public license version 2 1 february 1999": "lgpl2-title",
    "gnu lesser general public license version 3 29 june 2007": "lgpl3-title",
    "gnu affero general public license version 3 19 november 2007": "agpl3-title",
    "mozilla public license version 2 0": "mpl2-title",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl2-grant",
    "eclipse public license v 2 0": "epl2-title",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorsement",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "bsd-advertising",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions": "zlib-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "boost software license version 1 0 august 17th 2003": "bsl-title",
    "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted provided that the above copyright notice and this paragraph and the following two paragraphs appear in all copies": "postgresql-grant",
    "do what the fuck you want to public license": "wtfpl-title",
    "cc0 1 0 universal": "cc0-title",
    "all rights reserved": "reserved",
} | {
    f"this {work} is free software you can redistribute it and or modify it under the terms of the gnu {family}general public license as published by the free software foundation "
    f"either version {version} of the license or at your option any later version": f"{name}-grant"
    for work in ("program", "library")
    for name, family, version in (("gpl2", "", "2"), ("gpl3", "", "3"), ("lgpl2", "lesser ", "2 1"), ("lgpl3", "lesser ", "3"), ("agpl3", "affero ", "3"))
}
#: Licence -> identifiers that must follow each other, other sentences between them allowed.
RULES = {
    "MIT": (("mit-grant", "mit-condition"),),
    "MIT-0": (("mit-0-grant",),),
    "Apache-2.0": (("apache-title",),),
    "GPL-2.0": (("gpl2-title",), ("gpl2-grant",)),
    "GPL-3.0": (("gpl3-title",), ("gpl3-grant",)),
    "LGPL-2.1": (("lgpl2-title",), ("lgpl2-grant",)),
    "LGPL-3.0": (("lgpl3-title",), ("lgpl3-grant",)),
    "AGPL-3.0": (("agpl3-title",), ("agpl3-grant",)),
    "BSD-4-Clause": (("bsd-grant", "bsd-advertising"),),
    "BSD-3-Clause": (("bsd-grant", "bsd-endorsement"),),
    "BSD-2-Clause": (("bsd-grant",),),
    "0BSD": (("0bsd-grant",),),
    "ISC": (("isc-grant",),),
    "MPL-2.0": (("mpl2-title",), ("mpl2-grant",)),
    "EPL-2.0": (("epl2-title",),),
    "BSL-1.0": (("bsl-title",),),
    "Zlib": (("zlib-grant",),),
    "Unlicense": (("unlicense-grant",),),
    "WTFPL": (("wtfpl-title",),),
    "PostgreSQL": (("postgresql-grant",),),
    "NCSA": (("ncsa-grant",),),
    "CC0-1.0": (("cc0-title",),),
    "proprietary": (("reserved",),),
}
#: A licence gives way where a fuller one is found.
YIELDS = {"BSD-2-Clause": "BSD-3-Clause", "BSD-3-Clause": "BSD-4-Clause"}
#: The holder whom a licence sentence names; P marks the end of a paragraph.
HOLDER = "(neither the name of )(?:(?!nor )[^ P]+ ){1,20}(?=nor )"
#: A line break before a blank line; comment marks leave a line blank.
PARAGRAPH_END = r"\n(?=[^\p{L}\p{N}\n]*+\n)"
#: A space after a stop, or a line break with the comment mark that follows it.
SENTENCE_END = r"(?<=[.;:!?])\x20|\n(?:[^\p{L}\p{N}\n]*+(?:rem|dnl)(?![\p{L}\p{N}]))?+"


def plain_words(text: Column) -> Column:
    """Lower-case words between single spaces, with ``P`` and ``S`` at the ends of paragraphs and sentences.

    Capitals can't be mistaken for words of the text.
    """
    lines = F.concat(F.lit("\n"), F.lower(text), F.lit("\n"))
    marked = F.regexp_replace(F.regexp_replace(lines, PARAGRAPH_END, " P "), SENTENCE_END, " S ")
    return F.regexp_replace(marked, r"[^\p{L}\p{N}]+", " ")


def wrapped(pattern: str) -> str:
    """The pattern with marks of line and sentence ends allowed between its words.

    Stops within a sentence, as in "free software: you can", count no more than line breaks.
    """
    return pattern.replace(" ", " (?:S )*+")


def scan_licenses(
    docs: DataFrame, sentences: Mapping[str, str] = SENTENCES, rules: Mapping[str, tuple] = RULES, names: Mapping[str, tuple] = NAMES
) -> DataFrame:
    """doc_id, the licence ``sentences`` found (in order) and the ``licenses`` they state.

    A notice that names a licence states it by itself and is listed as
    ``notice:`` and the licence.  Whoever is named as holder in a licence
    sentence counts as "the copyright holder".  Both arrays are empty for texts
    without a known sentence, NULL and empty ones included.
    """
    notices = {name: f"notice:{licence}" for licence, given in names.items() for name in given}
    known = F.create_map(*(F.lit(x) for pair in (notices | dict(sentences)).items() for x in pair))
    either = lambda forms: "|".join(sorted(forms, key=len, reverse=True))
    notice = f"{NOTICE_START}(?:{either(notices)}){NOTICE_END}"
    words = F.regexp_replace(plain_words(F.coalesce(F.col("text").cast("string"), F.lit(""))), wrapped(HOLDER), "$1the copyright holder ")
    stretches = F.regexp_extract_all(words, F.lit(f"(?<=[PS] )(?:{wrapped(either(sentences))}|{wrapped(notice)})(?= [PS] )"), F.lit(0))

    def identified(stretch: Column) -> Column:
        sentence = F.replace(stretch, F.lit("S "), F.lit(""))
        name = F.regexp_extract(sentence, f"^{NOTICE_START}({either(notices)}){NOTICE_END}$", 1)
        return F.coalesce(F.try_element_at(known, sentence), F.try_element_at(known, name))

    scanned = docs.select("doc_id", F.transform(stretches, identified).alias("sentences"))
    scanned = scanned.withColumn("sequence", F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" ")))

    def stated(licence: str) -> Column:
        orders = "|".join(" .*".join(f"(?<= ){part}(?= )" for part in order) for order in rules.get(licence, ()))
        named = F.array_contains("sentences", f"notice:{licence}")
        return named | F.regexp_like("sequence", F.lit(orders)) if orders else named

    found = [
        F.when(stated(licence) & ~(stated(YIELDS[licence]) if licence in YIELDS else F.lit(False)), F.lit(licence))
        for licence in [*rules, *(n for n in names if n not in rules)]
    ]
    return scanned.select("doc_id", "sentences", F.array_sort(F.array_compact(F.array(*found))).alias("licenses"))
