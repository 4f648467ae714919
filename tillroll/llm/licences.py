"""Licence scan by sentences: known licence sentences are identified, and their order names the licence."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licences and of the notices that refer to them, by identifier, as
# `normalised_sentence` leaves them.
SENTENCES = {
    "mit_notice": "released under the mit license",
    "mit_notice_2": "licensed under the mit license",
    "mit_title": "the mit license",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions",
    "mit_keep_notice": "the above copyright notice and this permission notice shall be included in all copies or "
                       "substantial portions of the software",
    "as_is": "the software is provided as is without warranty of any kind express or implied including but not "
             "limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "apache_notice": "licensed under the apache license version 2.0",
    "apache_notice_long": "licensed under the apache license version 2.0 the license",
    "apache_comply": "you may not use this file except in compliance with the license",
    "gpl3_notice": "this work is licensed under the gnu general public license version 3",
    "gpl2_notice": "this work is licensed under the gnu general public license version 2",
    "gpl_terms": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                 "published by the free software foundation",
    "lgpl_terms": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as "
                  "published by the free software foundation",
    "agpl_terms": "you can redistribute it and or modify it under the terms of the gnu affero general public license as "
                  "published by the free software foundation",
    "later_than_2": "either version 2 of the license or at your option any later version",
    "later_than_2_1": "either version 2.1 of the license or at your option any later version",
    "later_than_3": "either version 3 of the license or at your option any later version",
    "mpl_form": "this source code form is subject to the terms of the mozilla public license v",
    "isc_grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                 "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc_grant_2": "permission to use copy modify and distribute this software for any purpose with or without fee is "
                   "hereby granted provided that the above copyright notice and this permission notice appear in all "
                   "copies",
    "rights_reserved": "all rights reserved",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of conditions and "
                  "the following disclaimer",
    "cc_by_nc": "licensed under cc by nc 4.0",
    "cc_by": "licensed under cc by 4.0",
    "cc_by_sa": "licensed under cc by sa 4.0",
}
# Licences and the sentences that show them, in the order in which these must appear; other sentences
# may stand between.
RULES = (
    ("MIT", ("mit_grant", "mit_keep_notice", "as_is")),
    ("MIT", ("mit_grant",)),
    ("MIT", ("mit_notice",)),
    ("MIT", ("mit_notice_2",)),
    ("MIT", ("mit_title",)),
    ("Apache-2.0", ("apache_notice_long", "apache_comply")),
    ("Apache-2.0", ("apache_notice",)),
    ("Apache-2.0", ("apache_notice_long",)),
    ("GPL-3.0", ("gpl3_notice",)),
    ("GPL-3.0-or-later", ("gpl_terms", "later_than_3")),
    ("GPL-2.0", ("gpl2_notice",)),
    ("GPL-2.0-or-later", ("gpl_terms", "later_than_2")),
    ("LGPL-3.0-or-later", ("lgpl_terms", "later_than_3")),
    ("LGPL-2.1-or-later", ("lgpl_terms", "later_than_2_1")),
    ("AGPL-3.0-or-later", ("agpl_terms", "later_than_3")),
    ("MPL-2.0", ("mpl_form",)),
    ("ISC", ("isc_grant",)),
    ("ISC", ("isc_grant_2",)),
    ("BSD", ("bsd_grant", "bsd_source")),
    ("CC-BY-NC-4.0", ("cc_by_nc",)),
    ("CC-BY-SA-4.0", ("cc_by_sa",)),
    ("CC-BY-4.0", ("cc_by",)),
    ("All rights reserved", ("rights_reserved",)),
)
# A line break that ends no sentence: before a small letter, within capitals, or within the name of a licence.
WRAPPED = (r"\r?\n(?:(?<=[A-Za-z,] {0,9}\r?\n)[ *#/]*(?=\(?[a-z])|(?<=[A-Z][A-Z,] {0,9}\r?\n)[ *#/]*(?=[A-Z]{2})"
           r"|(?<=\b(?:the|of|GNU|General|Public|Lesser|Affero|Mozilla|Free|Apache) {0,9}\r?\n)[ *#/]*(?=[A-Z])"
           r"|(?<=Free Software {0,9}\r?\n)[ *#/]*(?=Foundation))")
# The Free Software Foundation's notices have a semicolon or a comma before the version.
BREAK = r"(?<=[.!?;:])\s+|[\r\n]+|\s(?=either )(?<=Software Foundation,\s)"


def telling_words(sentences: Iterable[str]) -> str:
    """A pattern of few words, one of which each sentence has; it spares other sentences the full treatment."""
    left, chosen = list(sentences), []
    while left:
        counts = Counter(w for s in left for w in set(s.split()) if len(w) > 5 or len(w) == max(map(len, s.split())))
        chosen.append(max(counts, key=lambda w: (counts[w], len(w), w)))
        left = [s for s in left if chosen[-1] not in s]
    return "(?iu)" + "|".join(w.replace(".", r"\.") for w in chosen)


def normalised_sentence(sentence: Column) -> Column:
    """Lower case, letters, digits and inner dots only, single spaces."""
    plain = F.regexp_replace(F.lower(sentence), r"[^a-z0-9.]+|\.(?![0-9])", " ")
    return F.trim(F.regexp_replace(plain, " +", " "))


def licence_scan(docs: DataFrame, text: str = "text", sentences: dict[str, str] | None = None,
                 rules: tuple = RULES) -> DataFrame:
    """Add ``licence_sentences`` and ``licences`` to every document.

    Sentences end at a stop, colon, semicolon or line break; a line break
    within a sentence doesn't end it. ``sentences`` maps identifiers to
    sentences as :func:`normalised_sentence` leaves them. ``licence_sentences``
    holds the identifiers of the known ones in order of appearance,
    ``licences`` the licences whose rule they satisfy, each once, in the
    order of ``rules``. Both are empty for null and empty texts. Input
    columns with these names are replaced. Nothing is shuffled: a text is
    scanned where it is read.
    """
    known = SENTENCES if sentences is None else sentences
    names = F.create_map(*[F.lit(x) for name, words in known.items() for x in (words, name)])
    unwrapped = F.regexp_replace(F.coalesce(text, F.lit("")), WRAPPED, " ")
    words = telling_words(known.values())
    telling = F.filter(F.split(unwrapped, BREAK), lambda s: s.rlike(words))
    found = F.filter(F.transform(telling, lambda s: F.try_element_at(names, normalised_sentence(s))),
                     lambda name: name.isNotNull())
    order = F.concat(F.lit(","), F.array_join("licence_sentences", ","), F.lit(","))
    matches = [F.when(order.rlike("," + ",(?:.*,)?".join(parts) + ","), F.lit(licence)) for licence, parts in rules]
    return (docs.withColumn("licence_sentences", found)
            .withColumn("licences", F.array_distinct(F.array_compact(F.array(*matches)))))
