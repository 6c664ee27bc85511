"""Licences of texts, recognised from known sentences in order.

A text is reduced to its letters and digits, with a mark wherever a line or a sentence ends. A known
sentence starts and ends at such marks and may run over others, so it does not matter how a notice is
wrapped or commented out. Known sentences become identifiers; the sequence of identifiers in a text is
then held against the licence rules, the most specific first. Sentences that belong to no licence do
not interrupt a sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDER = "(?:(?:this|the)(?: [a-z0-9]+){1,4} is )?(?:licensed|released|distributed) under (?:the terms of )?(?:the |a )?"


def _gpl_grant(version: int) -> str:
    later, by = "(?: or (?:at your option )?any later version)?", "as published by the free software foundation"
    return ("(?:this program is free software )?you can redistribute it and or modify it under the terms of the gnu general public license "
            f"(?:{by} (?:either )?version {version}(?: of the license)?|version {version} {by}){later}")


#: Identifiers and their sentences: patterns of reduced text, in which a space also stands for a mark.
SENTENCES = {
    "apache-grant": UNDER + "apache license version 2 0(?: the license)?",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "mit-name": f"(?:{UNDER}mit license|the mit license mit)",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"
                 "(?: including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"
                 " and to permit persons to whom the software is furnished to do so subject to the following conditions)?",
    "mit-notice": "the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies or substantial portions of the software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-endorse": "neither the name of(?: [a-z0-9]+){1,12} nor the names of (?:its )?contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl2-name": UNDER + "gnu general public license version 2",
    "gpl3-name": UNDER + "gnu general public license version 3",
    "gpl2-grant": _gpl_grant(2),
    "gpl3-grant": _gpl_grant(3),
    "mpl-grant": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by": UNDER + "(?:cc by 4 0|creative commons attribution 4 0 international license)",
    "cc-by-sa": UNDER + "(?:cc by sa 4 0|creative commons attribution sharealike 4 0 international license)",
    "cc-by-nc": UNDER + "(?:cc by nc 4 0|creative commons attribution noncommercial 4 0 international license)",
}

#: Licence, the identifiers that must follow each other, and whether it allows any use; tried in this order.
RULES = [
    ("Apache-2.0", ["apache-grant", "apache-comply", "apache-copy"], True),
    ("Apache-2.0", ["apache-grant"], True),
    ("MIT", ["mit-name", "mit-grant", "mit-notice"], True),
    ("MIT", ["mit-grant", "mit-notice"], True),
    ("MIT", ["mit-name"], True),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-endorse"], True),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source"], True),
    ("GPL-2.0", ["gpl2-grant"], False),
    ("GPL-2.0", ["gpl2-name"], False),
    ("GPL-3.0", ["gpl3-grant"], False),
    ("GPL-3.0", ["gpl3-name"], False),
    ("MPL-2.0", ["mpl-grant"], False),
    ("CC-BY-NC-4.0", ["cc-by-nc"], False),
    ("CC-BY-SA-4.0", ["cc-by-sa"], False),
    ("CC-BY-4.0", ["cc-by"], True),
]


def _known(sentences: str) -> str:
    """Pattern of whole sentences, after a list number and before a link or reference if there is one."""
    return "(?m)^(?:[0-9a-z] )?(?:{})(?= (?:see|https?) |$)".format(sentences).replace(" ", r"[ \n]")


def reduced(text: Column) -> Column:
    """Letters and digits of a text in lower case; other characters become a space, ends of lines and sentences a line break."""
    for pattern, mark in [(r"[.:;?!]\s+|[\r\n]+", "\n"), (r"[^a-z0-9\n]+", " "), (r" ?\n[ \n]*", "\n")]:
        text = F.regexp_replace(F.lower(text), pattern, mark)
    return F.trim(text)


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per text of ``docs (doc_id, text)`` that holds a known licence sentence.

    ``sentences`` lists the identifiers in order, ``licenses`` the licences whose rule they meet, and
    ``permissive`` says whether all of these allow any use (null if no rule is met). Each identifier
    counts for one rule only. Sentences end at a line break or at a full stop, colon, semicolon,
    question or exclamation mark before white space; comment marks and punctuation do not count. Null
    and empty texts give no row; repeated rows and other columns change nothing for a text.
    """
    found = F.regexp_extract_all(reduced(F.col("text").cast("string")), F.lit(_known("|".join(SENTENCES.values()))), F.lit(0))
    identified = F.transform(found, lambda s: F.coalesce(*[F.when(s.rlike(_known(pattern)), name) for name, pattern in SENTENCES.items()]))
    sequences = "|".join(" ".join(ids) for _, ids, _ in RULES)
    matched = F.regexp_extract_all(F.array_join("sentences", " "), F.lit(rf"(?<!\S)(?:{sequences})(?!\S)"), F.lit(0))
    met = F.array(*[F.when(F.array_contains("_matched", " ".join(ids)), F.struct(F.lit(name).alias("name"), F.lit(free).alias("free")))
                    for name, ids, free in RULES])
    met = F.filter(met, lambda rule: rule.isNotNull())
    return (docs.select("doc_id", identified.alias("sentences")).where(F.size("sentences") > 0)
            .withColumn("_matched", matched).withColumn("_met", met)
            .select("doc_id", "sentences", F.array_distinct("_met.name").alias("licenses"),
                    F.when(F.size("_met") > 0, F.forall("_met", lambda rule: rule["free"])).alias("permissive")))
