"""Recognise software and content licences stated in texts.

A text is cut into sentences. Each normalised sentence (lower case, words only) that says something
known about licensing gets an identifier for each such thing, in the order of their places in it. The
sequence of identifiers is matched against ordered licence rules. A rule consumes the sentences it matches, so a notice that is part of a longer
licence is not reported again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import let

_NAMES = r"\b(?:apache|mozilla|mpl|lesser general|affero general|general public|[al]?gpl|mit|bsd|isc)\b"


def _version(pattern: str) -> str:
    """The version after a licence name, with no other licence named between the two."""
    return rf"\b(?:(?!{_NAMES}|{pattern}).)*+{pattern}"


# Sentence identifiers, each with the pattern that the normalised sentence contains.
SENTENCES = [
    ("MitGrant", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("NoticeKept", "above copyright notice and this permission notice shall be included in all copies"),
    ("IscGrant", "permission to use copy modify and (or )?distribute this software for any purpose with or without fee"),
    ("AsIs", "(software|work) is provided (by .*)?as is"),
    ("BsdUse", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("BsdSource", "redistributions of source code must retain the above copyright"),
    ("BsdBinary", "redistributions in binary form must reproduce the above copyright"),
    ("BsdNames", "neither the names? of .* may be used to endorse or promote"),
    ("ApacheTerms", "may not use this file except in compliance with the licen[sc]e"),
    ("Agpl3", rf"\baffero general public licen[sc]e{_version(r'\b(?:version|v) ?3')}|\bagpl ?(v ?)?3"),
    ("Lgpl3", rf"\blesser general public licen[sc]e{_version(r'\b(?:version|v) ?3')}|\blgpl ?(v ?)?3"),
    ("Lgpl21", rf"\blesser general public licen[sc]e{_version(r'\b(?:version|v) ?2 1')}|\blgpl ?(v ?)?2 1"),
    ("Gpl3", rf"\bgnu general public licen[sc]e{_version(r'\b(?:version|v) ?3')}|\bgpl ?(v ?)?3"),
    ("Gpl2", rf"\bgnu general public licen[sc]e{_version(r'\b(?:version|v) ?2')}|\bgpl ?(v ?)?2"),
    ("Apache2", rf"\bapache licen[sc]e{_version(r'\b2 0\b')}|\bapache 2 0\b"),
    ("Mpl2", rf"\bmozilla public licen[sc]e{_version(r'\b2 0\b')}|\bmpl 2 0\b"),
    ("MitName", r"\bmit licen[sc]e\b|\blicen[sc]e(d under)?( the)?( identifier)? mit\b|\b(apache licen[sc]e|2 0|gpl( ?v?[23])?|clause|bsd) (or|and)( the)? mit\b"),
    ("Bsd3Name", r"\bbsd 3 clause\b|\b(3|three) clause bsd\b"),
    ("Bsd2Name", r"\bbsd 2 clause\b|\b(2|two) clause bsd\b"),
    ("IscName", r"\bisc licen[sc]e\b"),
    ("CcByNcSa", r"\bcc by nc sa\b|\battribution non ?commercial share ?alike\b"),
    ("CcByNcNd", r"\bcc by nc nd\b|\battribution non ?commercial no ?deriv"),
    ("CcByNc", r"(\bcc by nc|\battribution non ?commercial)\b(?! (sa|nd|share ?alike|no ?deriv))"),
    ("CcBySa", r"\bcc by sa\b|\battribution share ?alike\b"),
    ("CcByNd", r"\bcc by nd\b|\battribution no ?deriv"),
    ("CcBy", r"(\bcc by|\bcreative commons attribution)\b(?! (nc|sa|nd|non ?commercial|share ?alike|no ?deriv))"),
    ("Cc0", r"\bcc0\b"),
    ("PublicDomain", r"\bfree and unencumbered software released into the public domain\b"),
    ("ApacheBasis", "software distributed under the licen[sc]e is distributed on an as is basis"),
]
# This one counts only in a sentence without any of the others.
OTHER = ("LicenceOther", r"\b(released|licen[sc]ed|distributed|available) under (the |an? )?(terms of )?.*licen[sc]e\b")

# Licences in order of trial, each with the sentence sequence that states it.
LICENCES = [
    ("MIT", "MitGrant (NoticeKept )?(AsIs )?"),
    ("ISC", "IscGrant (AsIs )?"),
    ("BSD-3-Clause", "BsdUse BsdSource BsdBinary BsdNames (AsIs )?"),
    ("BSD-2-Clause", "BsdUse BsdSource BsdBinary (AsIs )?"),
    ("Apache-2.0", "Apache2 (ApacheTerms )?(Apache2 )?(ApacheBasis )?"),
    ("AGPL-3.0", "Agpl3 "),
    ("LGPL-3.0", "Lgpl3 "),
    ("LGPL-2.1", "Lgpl21 "),
    ("GPL-3.0", "Gpl3 "),
    ("GPL-2.0", "Gpl2 "),
    ("MPL-2.0", "Mpl2 "),
    ("MIT", "MitName "),
    ("BSD-3-Clause", "Bsd3Name "),
    ("BSD-2-Clause", "Bsd2Name "),
    ("ISC", "IscName "),
    ("CC-BY-NC-SA", "CcByNcSa "),
    ("CC-BY-NC-ND", "CcByNcNd "),
    ("CC-BY-NC", "CcByNc "),
    ("CC-BY-SA", "CcBySa "),
    ("CC-BY-ND", "CcByNd "),
    ("CC-BY", "CcBy "),
    ("CC0-1.0", "Cc0 "),
    ("Unlicense", "PublicDomain "),
    ("other", "(LicenceOther|ApacheBasis) "),
]

# Every pattern of the sentence table needs one of these words or, for "CC BY", the pattern below.
# Plain substrings are found much faster than patterns, and most texts have none.
HINTS = ["licen", "permission", "redistribution", "endorse", "provided", "gpl", "bsd", "apache", "mpl", "cc0", "attribution", "unencumbered"]
CC_BY = r"cc[^\p{L}\p{N}]+by"


def _may_state_licence(text: Column) -> Column:
    """Whether a lower-case text can hold a sentence of the table."""
    return reduce(Column.__or__, (text.contains(hint) for hint in HINTS)) | (text.contains("cc") & text.rlike(CC_BY))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the licence sentences of a lower-case text, in order; other sentences are left out."""
    sentences = F.split(text, r"(?<=[.!?])\s+|\n\s*\n")
    normal = F.transform(sentences, lambda s: F.trim(F.regexp_replace(s, r"[^\p{L}\p{N}]+", " ")))

    def identify(sentence: Column) -> Column:
        places = (F.struct(F.regexp_instr(sentence, F.lit(pattern)).alias("place"), F.lit(name).alias("name")) for name, pattern in SENTENCES)
        other = F.when(sentence.rlike(OTHER[1]), F.array(F.lit(OTHER[0]))).otherwise(F.array().cast("array<string>"))
        known = F.array_sort(F.filter(F.array(*places), lambda found: found["place"] > 0))
        return let(known, lambda found: F.when(F.size(found) > 0, found["name"]).otherwise(other))

    return F.flatten(F.transform(F.filter(normal, _may_state_licence), identify))


def match_licences(ids: Column) -> Column:
    """Licences that a sequence of sentence identifiers states, in the order of the rules."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(rf"\b{sequence}").alias("pattern")) for name, sequence in LICENCES))
    start = F.struct(
        F.concat(F.array_join(ids, " "), F.lit(" ")).alias("rest"), F.array().cast("array<string>").alias("found")
    )

    def apply(state: Column, rule: Column) -> Column:
        pattern = rule["pattern"]
        return F.struct(
            F.call_function("regexp_replace", state["rest"], pattern, F.lit("")).alias("rest"),
            F.when(F.call_function("rlike", state["rest"], pattern), F.array_append(state["found"], rule["name"]))
            .otherwise(state["found"])
            .alias("found"),
        )

    return F.array_distinct(F.aggregate(rules, start, apply, lambda state: state["found"]))


def scan_licences(docs: DataFrame, text_col: str = "text", output: str = "licensing") -> DataFrame:
    """``docs`` with a column ``output``: ``sentences`` (identifiers in order) and ``licences``.

    Both arrays are empty for a null or empty text and for one that states no licence. Whole texts
    are read; repeated rows are judged alike; a column already named ``output`` is replaced.
    """
    none = F.array().cast("array<string>")
    found = let(F.lower(text_col), lambda text: F.when(_may_state_licence(text), sentence_ids(text)).otherwise(none))
    licences = lambda ids: F.when(F.size(ids) > 0, match_licences(ids)).otherwise(none)
    return docs.withColumn(output, let(found, lambda ids: F.struct(ids.alias("sentences"), licences(ids).alias("licences"))))
