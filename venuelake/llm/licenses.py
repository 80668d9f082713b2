"""Sentence-level licence detection using only native Spark expressions.

Each text is split into sentences, each sentence is normalised and replaced by the identifiers of the known
licence sentences it contains, and ordered rules map identifier sequences to licences (German, Manabe and
Inoue, "A Sentence-Matching Method for Automatic License Identification of Source Code Files", 2010).
Merely mentioning a licence is not a match, and the clauses of a licence must appear in order.

A grant is a sentence with fixed slots: a subject, a verb, the terms and the licence. The last three accept
only listed words, and text that follows a negation or condition in the same sentence is not a grant.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from venuelake.functions.columns import let

# Prefilter: every known sentence contains one of these keywords, so other sentences and texts can be skipped.
_KEYWORD_PATTERN = r"(?i)licen[cs]|right|under|permi|distribut|warrant|liab|endorse|advertis|domain|misrepresent|governed|subject|cc0"
# An unrecognised sentence containing one of these terms is flagged for manual review.
_LEGAL_TERMS = r"\b(licens\w+|copyright\w*|redistribut\w+|warrant(y|ies))\b"
# A notice on its own line starts a new sentence, regardless of how the previous line ends.
_SENTENCE_END = r"(?<=[.!?;])(?<!\b[vV]\.)\s+|\n\s*\n|\n(?=[^\p{L}\n]*+(?:This|Licen[cs]ed|Released|Distributed) )"
# A tag such as "SPDX-License-Identifier: MIT" has no full stop, so its line is treated as a separate sentence.
_TAG_LINE = r"(?im)^[^\p{L}\v]*+((?:spdx-)?licen[cs]e(?:-identifier)?:\h*+\S.*)"

# The patterns below match normalised sentences: lower case, with single spaces in place of punctuation.
_NEGATION_OR_HEDGE = (
    r"\b(not|no(?! attribution| ?deriv)|never|nothing|none|neither|nor|cannot|\w+n t|if(?! not otherwise)|whether"
    r"|would|could|might|formerly|previously|false\w*|wrongly)\b(?! otherwise)"
)
# The slots of a grant. The subject is implicit, a copyright line, or linked to the verb by a form of "to be".
_SUBJECT = (
    r"(^|\bcopyright( \w+){1,12} "
    r"|\b(is|are|be|been)( also| now| hereby| freely| made| dual| free software| open source| and){0,3} )"
)
_VERB = r"(licensed|released|distributed|available|published|provided|offered|shared) under|governed by|subject to"
_GRANT_FILLER_WORDS = (
    r"((the|an?|either|both|terms|and|conditions|provisions|of|gnu) ){0,9}"
)
_OTHER_LICENSES = (
    r"((apache|mit|bsd|isc|zlib|[al]?gpl|[em]pl|cc0?|unlicense)(v\d)?( \d+| clause| license| version| only| or later)*"
    rf" (or|and) {_GRANT_FILLER_WORDS}){{0,4}}?"
)
_GRANT = rf"({_SUBJECT}({_VERB})|modify it under|license identifier|^license) {_GRANT_FILLER_WORDS}{_OTHER_LICENSES}"
_GPL = r"(?<!lesser )(?<!library )(?<!affero )(general public license|gpl)"
_LGPL = r"((lesser|library) (general public license|gpl)|lgpl)"
_AGPL = r"(affero (general public license|gpl)|agpl)"
_VERSION = r"( \w?[gm]pl| license)?( as published by the free software foundation)?( either)? ?(version |v ?)?"
_CC_BY = r"(cc by|creative commons attribution)"
_NC = r"(nc|non ?commercial)"
_SA = r"(sa|share ?alike)"
_ND = r"(nd|no ?deriv\w*)"

SENTENCE_PATTERNS = {
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MitNotice": r"the above copyright notice and this permission notice( \w+){0,4} shall be included in all copies",
    "IscGrant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee",
    "IscNotice": r"provided that the above copyright notice and this permission notice appear in all copies",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "ZlibGrant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "ZlibOrigin": r"the origin of this software must not be misrepresented",
    "BoostGrant": r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    "Unencumbered": r"free and unencumbered software released",
    "AsIs": r"(provided|distributed)( \w+){0,12} as is( \w+){0,8} warrant(y|ies)",
    "NoLiability": r"in no event (shall|will)( \w+){1,12} liable",
    "NoWarranty": r"distributed in the hope that it will be useful|without even the implied warranty",
    "SeeLicense": r"see the( \w+){0,4} license for|(obtain|received) a copy of the( \w+){0,4} license",
    "Version2": r"version 2 of the license",
    "Version21": r"version 2 1 of the license",
    "Version3": r"version 3 of the license",
    "MplPortions": r"^portions created by( \w+){0,8} are copyright",
    # Title lines of the full licence texts.
    "TitleGpl2": r"^gnu general public license version 2 june 1991$",
    "TitleGpl3": r"^gnu general public license version 3 29 june 2007$",
    "TitleLgpl21": r"^gnu lesser general public license version 2 1 february 1999$",
    "TitleLgpl3": r"^gnu lesser general public license version 3 29 june 2007$",
    "TitleAgpl": r"^gnu affero general public license version 3 19 november 2007$",
    "TitleApache2": r"^apache license version 2 0 january 2004",
    "TitleMozilla11": r"^mozilla public license version 1 1$",
    "TitleMozilla2": r"^mozilla public license version 2 0$",
    "TitleCc0": r"^cc0 1 0 universal$",
    "Copyright": r"copyright( c)? \d{4}",
    "AllRights": r"(?<!not )all rights (are )?reserved",
}
# These patterns are matched only against the part of a sentence before the first ``_NEGATION_OR_HEDGE``.
GRANT_PATTERNS = {
    "UnderGpl": _GRANT + _GPL + rf"(?!{_VERSION}[23])",
    "UnderGpl2": _GRANT + _GPL + _VERSION + "2",
    "UnderGpl3": _GRANT + _GPL + _VERSION + "3",
    "UnderLgpl": _GRANT + _LGPL + rf"(?!{_VERSION}(2 1|3))",
    "UnderLgpl21": _GRANT + _LGPL + _VERSION + "2 1",
    "UnderLgpl3": _GRANT + _LGPL + _VERSION + "3",
    "UnderAgpl": _GRANT + _AGPL + "(v3)?",
    "UnderApache2": _GRANT + r"apache( software)?" + _VERSION + "2",
    "UnderMozilla11": _GRANT + r"(mozilla public|mpl)" + _VERSION + "1 1",
    "UnderMozilla2": _GRANT + r"(mozilla public|mpl)" + _VERSION + "2",
    "UnderEclipse2": _GRANT + r"(eclipse public|epl)" + _VERSION + "2",
    "UnderMit": _GRANT + r"mit(?= license| style| or | and |$)",
    "UnderMit0": _GRANT + r"mit (0|no attribution)",
    "UnderIsc": _GRANT + r"isc(?= license| or | and |$)",
    "UnderZlib": _GRANT + r"zlib(?= license| or | and |$)",
    "UnderBoost": _GRANT + r"(boost software license|bsl 1 0)",
    "UnderUnlicense": _GRANT + r"unlicense",
    "UnderBsd0": _GRANT + r"(0bsd|bsd zero clause|zero clause bsd)",
    "UnderBsd2": _GRANT + r"(bsd 2 clause|(2 clause|simplified) bsd)",
    "UnderBsd3": _GRANT + r"(bsd 3 clause|(3 clause|new|modified) bsd)",
    "UnderBsd4": _GRANT + r"(bsd 4 clause|(4 clause|original) bsd)",
    "UnderCc0": _GRANT + r"(cc0|creative commons zero)",
    "UnderCcBy": _GRANT + rf"{_CC_BY}(?! ({_NC}|{_SA}|{_ND})\b)",
    "UnderCcBySa": _GRANT + rf"{_CC_BY} {_SA}",
    "UnderCcByNd": _GRANT + rf"{_CC_BY} {_ND}",
    "UnderCcByNc": _GRANT + rf"{_CC_BY} {_NC}(?! ({_SA}|{_ND})\b)",
    "UnderCcByNcSa": _GRANT + rf"{_CC_BY} {_NC} {_SA}",
    "UnderCcByNcNd": _GRANT + rf"{_CC_BY} {_NC} {_ND}",
    "PublicDomain": r"(is|placed|released|dedicated) (in|into|to) the public domain",
}

# (licence, category, pattern of consecutive identifiers). Each rule consumes its match, so a licence that
# extends another must be listed first. Creative Commons licences are named without a version.
LICENSE_RULES = (
    (
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement|UnderBsd4",
    ),
    (
        "BSD-3-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdEndorsement|UnderBsd3",
    ),
    ("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary|UnderBsd2"),
    ("MIT", "permissive", "MitGrant MitNotice|UnderMit"),
    ("MIT-0", "permissive", "MitGrant AsIs|UnderMit0"),
    ("ISC", "permissive", "IscGrant IscNotice|UnderIsc"),
    ("0BSD", "permissive", "IscGrant AsIs|UnderBsd0"),
    ("Zlib", "permissive", "ZlibGrant ZlibOrigin|UnderZlib"),
    ("BSL-1.0", "permissive", "BoostGrant|UnderBoost"),
    ("Apache-2.0", "permissive", "UnderApache2|TitleApache2"),
    ("AGPL-3.0", "copyleft", "UnderAgpl|TitleAgpl"),
    ("LGPL-3.0", "copyleft", "UnderLgpl Version3|UnderLgpl3|TitleLgpl3"),
    ("LGPL-2.1", "copyleft", "UnderLgpl Version21|UnderLgpl21|TitleLgpl21"),
    ("LGPL", "copyleft", "UnderLgpl"),
    ("GPL-3.0", "copyleft", "UnderGpl Version3|UnderGpl3|TitleGpl3"),
    ("GPL-2.0", "copyleft", "UnderGpl Version2|UnderGpl2|TitleGpl2"),
    ("GPL", "copyleft", "UnderGpl"),
    ("MPL-2.0", "copyleft", "UnderMozilla2|TitleMozilla2"),
    ("MPL-1.1", "copyleft", "UnderMozilla11|TitleMozilla11"),
    ("EPL-2.0", "copyleft", "UnderEclipse2"),
    ("CC-BY-NC-SA", "restricted", "UnderCcByNcSa"),
    ("CC-BY-NC-ND", "restricted", "UnderCcByNcNd"),
    ("CC-BY-NC", "restricted", "UnderCcByNc"),
    ("CC-BY-ND", "restricted", "UnderCcByNd"),
    ("CC-BY-SA", "copyleft", "UnderCcBySa"),
    ("CC-BY", "permissive", "UnderCcBy"),
    ("CC0-1.0", "public_domain", "UnderCc0|TitleCc0"),
    ("Unlicense", "public_domain", "Unencumbered PublicDomain|UnderUnlicense"),
    ("Public-Domain", "public_domain", "PublicDomain"),
    # This phrase often precedes an open licence or appears in its notice, so those cases are excluded.
    (
        "All-Rights-Reserved",
        "reserved",
        "(?<!MplPortions )(?<!MplPortions Copyright )AllRights(?!(?: Copyright| AllRights| Unknown)*+ <)",
    ),
)
# Ordered from most to least restrictive.
LICENSE_CATEGORIES = (
    "reserved",
    "restricted",
    "copyleft",
    "permissive",
    "public_domain",
)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Detect the licences in each document's full text, returning one row per input row with its ``doc_id``.

    ``licenses`` lists the matches in order of appearance, and ``terms`` is their most restrictive category in
    ``LICENSE_CATEGORIES``. With no match, ``terms`` is ``unknown`` if the text has legal sentences, else ``none``.
    ``sentence_ids`` lists the matched sentences, with ``Unknown`` for an unrecognised legal sentence.

    Null or empty text has no licence. Rows are processed independently, with no shuffle, so ids may be null
    or duplicated. Extra columns are ignored.
    """

    def normalise(sentence: Column) -> Column:
        words = trim(regexp_replace(lower(sentence), r"[^\p{L}\p{N}]+", " "))
        return when(
            sentence.rlike(_KEYWORD_PATTERN),
            replace(words, lit("licenc"), lit("licens")),
        )

    def find_match_ends(patterns: dict[str, str], sentence: Column) -> Column:
        def get_end_offset(pattern: Column) -> Column:
            return length(regexp_substr(sentence, pattern)) + regexp_instr(
                sentence, pattern
            )

        ends = {
            name: get_end_offset(lit(rf"\b(?:{pattern})\b"))
            for name, pattern in patterns.items()
        }
        return array(
            [
                struct(offset.alias("end"), lit(name).alias("name"))
                for name, offset in ends.items()
            ]
        )

    def classify_sentence(sentence: Column) -> Column:
        # Lines without closing punctuation are merged, so one sentence may match several patterns.
        affirmative_prefix = regexp_replace(sentence, rf" ?{_NEGATION_OR_HEDGE}.*", "")
        matches = concat(
            find_match_ends(SENTENCE_PATTERNS, sentence),
            let(
                affirmative_prefix,
                lambda prefix: find_match_ends(GRANT_PATTERNS, prefix),
            ),
        )
        names = sort_array(F.filter(matches, lambda match: match["end"].isNotNull()))[
            "name"
        ]
        fallback = when(sentence.rlike(_LEGAL_TERMS), "Unknown")
        return when(
            sentence.isNotNull(),
            coalesce(nullif(array_join(names, " "), lit("")), fallback),
        )

    padded_text = regexp_replace("text", _TAG_LINE, "\n\n$1\n\n")
    # Drop list numbers. Other unmatched sentences become a "." placeholder so that rules cannot match across them.
    sentences = F.filter(
        split(padded_text, _SENTENCE_END), lambda sentence: sentence.rlike(r"\p{L}{2}")
    )
    identifiers = array_join(
        transform(transform(sentences, normalise), classify_sentence),
        " ",
        null_replacement=".",
    )
    sequence = when(col("text").rlike(_KEYWORD_PATTERN), identifiers).otherwise("")

    tagged_sequence = col("sequence")
    for name, _, rule in LICENSE_RULES:
        tagged_sequence = regexp_replace(
            tagged_sequence, rf"\b(?:{rule})\b", f"<{name}>"
        )

    category_matches = [
        when(
            arrays_overlap(
                "licenses",
                lit(
                    [
                        name
                        for name, rule_category, _ in LICENSE_RULES
                        if rule_category == category
                    ]
                ),
            ),
            category,
        )
        for category in LICENSE_CATEGORIES
    ]
    default_category = when(size("sentence_ids") > 0, "unknown").otherwise("none")
    return (
        documents.select("doc_id", sequence.alias("sequence"))
        .select(
            "doc_id",
            array_distinct(regexp_extract_all(tagged_sequence, lit("<([^>]+)>"))).alias(
                "licenses"
            ),
            regexp_extract_all("sequence", lit(r"(\w+)")).alias("sentence_ids"),
        )
        .select(
            "doc_id",
            "licenses",
            coalesce(*category_matches, default_category).alias("terms"),
            "sentence_ids",
        )
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, their most restrictive category, and the matched sentence ids."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
