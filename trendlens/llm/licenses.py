"""Licence scan: known licence sentences are recognised first, then their order is matched with licence rules.

A text is cut into sentences, and each is normalised to lower-case words.  The
known ones leave a sequence of names, and a rule asks for some names in order,
with anything between them.  All of it is column expressions on one row, so
nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licence texts and notices, by name.
SENTENCES = {
    "mit-notice": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License",
                   "SPDX-License-Identifier: MIT"],
    "apache-notice": ["Licensed under the Apache License, Version 2.0", "Licensed under the Apache License, Version 2.0 (the \"License\")",
                      "Released under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "gpl3-notice": ["This work is licensed under the GNU General Public License, version 3",
                    "Licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-only",
                    "SPDX-License-Identifier: GPL-3.0-or-later"],
    "gpl2-notice": ["Licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0-only",
                    "SPDX-License-Identifier: GPL-2.0-or-later"],
    "cc-by-nc-notice": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa-notice": ["Licensed under CC BY-SA 4.0", "This work is licensed under CC BY-SA 4.0",
                        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-notice": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0",
                     "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "mpl-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "bsd-notice": ["SPDX-License-Identifier: BSD-3-Clause", "Licensed under the BSD 3-Clause License"],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions"],
    "mit-condition": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met"],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution"],
    "bsd-names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission"],
    "compliance": ["You may not use this file except in compliance with the License"],
    "mpl11-notice": ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")",
                     "SPDX-License-Identifier: MPL-1.1"],
    "cddl-notice": ["The contents of this file are subject to the terms of the Common Development and Distribution License (the \"License\")",
                    "The contents of this file are subject to the terms of the Common Development and Distribution License, Version 1.0 only "
                    "(the \"License\")", "SPDX-License-Identifier: CDDL-1.0"],
    "lgpl21-grant": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
        "SPDX-License-Identifier: LGPL-2.1-only", "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "gpl-grant": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "gpl2-grant": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain"],
}

#: Licence and the sentences that it needs, in order.  A sentence that several licences share, such as "compliance", decides nothing by itself.  A rule that starts with all of another's sentences stands before it.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]), ("MIT", ["mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]), ("BSD-3-Clause", ["bsd-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0", ["gpl3-notice"]), ("GPL-3.0", ["gpl-grant"]),
    ("GPL-2.0", ["gpl2-notice"]), ("GPL-2.0", ["gpl2-grant"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]), ("CC-BY-SA-4.0", ["cc-by-sa-notice"]), ("CC-BY-4.0", ["cc-by-notice"]),
    ("MPL-2.0", ["mpl-notice"]), ("MPL-1.1", ["mpl11-notice"]), ("CDDL-1.0", ["cddl-notice"]), ("LGPL-2.1", ["lgpl21-grant"]),
    ("Unlicense", ["unlicense-grant"]),
]

#: A sentence ends at a mark before white space, or at an empty line; "v. 2.0" doesn't end one.
SENTENCE_END = r"(?<!\bv)[.;:!?]+(?=\s)|\n\s*\n"


def normalised(text: Column) -> Column:
    """Lower-case letters and digits with one space between words."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _plain(sentence: str) -> list[str]:
    """The normalised parts that a known sentence is cut into when it stands in a text."""
    parts = re.split(SENTENCE_END, sentence)
    return [p for p in (re.sub(r"[\W_]+", " ", part.lower()).strip() for part in parts) if p]


def _marks() -> tuple[dict[str, str], dict[str, str]]:
    """A character for each part of the known sentences, none for blank parts, and the sentence that a run of characters names."""
    marks, names = {"": ""}, {}
    for name, known in SENTENCES.items():
        for sentence in known:
            names["".join(marks.setdefault(part, chr(0xE000 + len(marks))) for part in _plain(sentence))] = name
    return marks, names


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``sentences`` and ``licenses``, one row per input row.

    ``sentences`` names the known sentences in the order in which they stand in
    the text; ``licenses`` lists the licences whose rules they fulfil.  Both are
    empty where nothing is found, as for null and empty texts.  Of a sentence
    with marks inside, such as a colon, all parts must follow each other.  It may
    run over several lines or fill one line; a title before it on a line of its
    own does no harm.  Repeated rows stay, other columns are left out.
    """
    marks, names = _marks()
    known, signs = F.array(*map(F.lit, marks)), F.array(*map(F.lit, marks.values()))
    runs, labels = F.array(*map(F.lit, names)), F.array(*map(F.lit, names.values()))
    sign_of = lambda text: F.get(signs, F.array_position(known, normalised(text)).cast("int") - 1)
    # First the whole part; if it isn't known, its lines. Unknown ones leave a space, so that known parts on both sides don't meet.
    lines = lambda part: F.array_join(F.transform(F.split(part, "\n"), lambda line: F.coalesce(sign_of(line), F.lit(" "))), "")
    found = lambda part: F.coalesce(sign_of(part), F.when(F.contains(part, F.lit("\n")), lines(part)), F.lit(" "))
    signed = F.array_join(F.transform(F.split(F.coalesce("text", F.lit("")), SENTENCE_END), found), "")
    whole = F.regexp_extract_all(signed, F.lit("|".join(sorted(names, key=len, reverse=True))), F.lit(0))
    sentences = F.transform(whole, lambda run: F.get(labels, F.array_position(runs, run).cast("int") - 1))
    scanned = docs.select("doc_id", sentences.alias("sentences"))

    line = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    fulfilled = [(license, line.rlike(".*".join(f" {name} " for name in needed)), set(needed)) for license, needed in RULES]
    licenses = []
    for at, (license, fits, needed) in enumerate(fulfilled):
        for _, longer, more in fulfilled[:at]:
            fits = fits & ~longer if needed < more else fits
        licenses.append(F.when(fits, F.lit(license)))
    return scanned.select("doc_id", "sentences", F.array_distinct(F.array_compact(F.array(*licenses))).alias("licenses"))
