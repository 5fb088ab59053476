"""License notices in documents by ordered signature rules.

Most texts are settled by a few keywords. The rest are brought to plain words (A–Z as
a–z, everything between words as one space) and searched with the rules whose own
keyword they contain. A rule is made of a license's name and the way it is used: named,
granted, or tagged; or of words from the license itself. Where detections overlap, one
that lies within another is dropped; of two over the same words the rule of higher
priority stays. Four short base phrases are counted separately and are never dropped.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.tables import read
from stockroom.session import saved


class Signature(NamedTuple):
    label: str
    keyword: str  # plain words that every match contains
    pattern: str  # over plain words, without the space before
    priority: int
    score: float
    base: bool = False


BASE = (
    Signature("gpl", "gnu general public license", "gnu general public license", 0, 0.6, True),
    Signature("apache", "apache license", "apache license", 0, 0.6, True),
    Signature("cc-by", "cc by", "cc by", 0, 0.6, True),
    Signature("mit", "mit license", "mit license", 0, 0.6, True),
)

# Label, keyword and name of each license; a dot in a version reads as a space.
_V = "( as published by the free software foundation)?( either)?( version| v)? ?"
NAMES = (
    ("0bsd", "bsd", "(zero clause bsd|bsd zero clause)( license)?"),
    ("0bsd", "0bsd", "0bsd( license)?"),
    ("afl-3.0", "academic free", f"academic free license{_V}3 0"),
    ("agpl-3.0", "affero", f"gnu affero general public license{_V}3( 0)?"),
    ("agpl", "affero", "(gnu )?affero general public license"),
    ("apache-1.1", "apache", f"apache( software)? license{_V}1 1"),
    ("apache-2.0", "apache", f"apache( software)? license{_V}2( 0)?"),
    ("apache-2.0", "apache 2", "apache 2( 0)?( license)?"),
    ("apsl-2.0", "apple public", f"apple public source license{_V}2 0"),
    ("artistic-1.0", "artistic", f"artistic license{_V}1 0"),
    ("artistic-2.0", "artistic", f"artistic license{_V}2 0"),
    ("beerware", "beer", "beer ?ware license"),
    ("blueoak-1.0.0", "blue oak", "blue oak model license( 1 0 0)?"),
    ("bsd-2-clause", "bsd", "(bsd 2 clause|2 clause bsd|simplified bsd)( license)?"),
    ("bsd-2-clause", "freebsd", "freebsd license"),
    ("bsd-3-clause", "bsd", "(bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)( license)?"),
    ("bsd-4-clause", "bsd", "(bsd 4 clause|4 clause bsd|original bsd)( license)?"),
    ("bsd", "bsd", "bsd( style)? license"),
    ("bsl-1.0", "boost", "boost software license( version)?( 1 0)?"),
    ("busl-1.1", "business source", "business source license( version)?( 1 1)?"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?( universal)?"),
    ("cc-by-4.0", "cc by", "cc by 4 0"),
    ("cc-by-3.0", "cc by", "cc by 3 0"),
    ("cc-by-sa-4.0", "cc by", "cc by sa 4 0"),
    ("cc-by-sa-3.0", "cc by", "cc by sa 3 0"),
    ("cc-by-nc-4.0", "cc by", "cc by nc 4 0"),
    ("cc-by-nc-3.0", "cc by", "cc by nc 3 0"),
    ("cc-by-nd-4.0", "cc by", "cc by nd 4 0"),
    ("cc-by-nc-sa-4.0", "cc by", "cc by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "cc by", "cc by nc nd 4 0"),
    ("cc-by-sa", "cc by", "cc by sa"),
    ("cc-by-nc", "cc by", "cc by nc"),
    ("cc-by-nd", "cc by", "cc by nd"),
    ("cc-by", "creative commons", "creative commons attribution( [1-4] [05])?( international| unported| generic)?( public)?( license)?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike( [1-4] [05])?( international| unported| generic)?( public)?( license)?"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial( [1-4] [05])?( international| unported| generic)?( public)?( license)?"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(s|atives)( [1-4] [05])?( international| unported| generic)?( public)?( license)?"),
    ("cddl-1.0", "common development", f"common development and distribution license{_V}1 0"),
    ("cecill-2.1", "cecill", "cecill( free software license agreement)?( version| v)? 2 1"),
    ("cpl-1.0", "common public", f"common public license{_V}1 0"),
    ("ecl-2.0", "educational community", f"educational community license{_V}2 0"),
    ("elastic-2.0", "elastic license", "elastic license( version| v)? 2 0"),
    ("epl-1.0", "eclipse public", f"eclipse public license{_V}1 0"),
    ("epl-2.0", "eclipse public", f"eclipse public license{_V}2 0"),
    ("eupl-1.2", "european union public", f"european union public licen[cs]e{_V}1 2"),
    ("gfdl-1.3", "free documentation", f"gnu free documentation license{_V}1 3"),
    ("gfdl", "free documentation", "gnu free documentation license"),
    ("gpl-1.0", "general public", f"gnu general public license{_V}1( 0)?"),
    ("gpl-2.0", "general public", f"gnu general public license{_V}2( 0)?"),
    ("gpl-3.0", "general public", f"gnu general public license{_V}3( 0)?"),
    ("gpl-2.0", "gpl", "(gnu )?gpl( version| v)? ?2( 0)?"),
    ("gpl-3.0", "gpl", "(gnu )?gpl( version| v)? ?3( 0)?"),
    ("isc", "isc", "isc license"),
    ("lgpl-2.1", "general public", f"gnu lesser general public license{_V}2 1"),
    ("lgpl-3.0", "general public", f"gnu lesser general public license{_V}3( 0)?"),
    ("lgpl-2.0", "general public", f"gnu library general public license{_V}2( 0)?"),
    ("lgpl-2.1", "lgpl", "(gnu )?lgpl( version| v)? ?2 1"),
    ("lgpl-3.0", "lgpl", "(gnu )?lgpl( version| v)? ?3( 0)?"),
    ("lppl-1.3c", "latex project", f"latex project public license{_V}1 3c?"),
    ("mit", "mit", "(mit|mit x11|mit expat) license"),
    ("mit", "expat", "expat license"),
    ("mit-0", "mit", "mit no attribution( license)?"),
    ("mpl-1.1", "mozilla public", f"mozilla public license{_V}1 1"),
    ("mpl-2.0", "mozilla public", f"mozilla public license{_V}2 0"),
    ("ms-pl", "microsoft public", "microsoft public license"),
    ("ncsa", "ncsa", "(university of illinois )?ncsa open source license"),
    ("odbl-1.0", "open database", "open (data commons open )?database license( version| v)?( 1 0)?"),
    ("ofl-1.1", "open font", f"(sil )?open font license{_V}1 1"),
    ("openssl", "openssl", "openssl license"),
    ("osl-3.0", "open software", f"open software license{_V}3 0"),
    ("postgresql", "postgresql", "postgresql license"),
    ("psf-2.0", "python software", "python software foundation license( version)?( 2)?"),
    ("public-domain", "public domain", "(in|into|to) the public domain"),
    ("ruby", "ruby", "ruby license"),
    ("sspl-1.0", "server side public", "server side public license( version| v)?( 1)?"),
    ("unlicense", "unlicense", "(the )?unlicense"),
    ("upl-1.0", "universal permissive", f"universal permissive license{_V}1 0"),
    ("vim", "vim", "vim license"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib( libpng)? license"),
    ("zpl-2.1", "zope public", f"zope public license{_V}2 1"),
    ("bitstream-vera", "bitstream vera", "bitstream vera( fonts?)? license"),
    ("cal-1.0", "cryptographic autonomy", f"cryptographic autonomy license{_V}1 0"),
    ("cern-ohl", "cern open", "cern open hardware licen[cs]e"),
    ("confluent", "confluent community", "confluent community license( agreement)?"),
    ("cpal-1.0", "common public attribution", f"common public attribution license{_V}1 0"),
    ("efl-2.0", "eiffel forum", f"eiffel forum license{_V}2"),
    ("erlpl-1.1", "erlang public", f"erlang public license{_V}1 1"),
    ("eudatagrid", "datagrid", "eu datagrid software license"),
    ("fair", "fair license", "the fair license"),
    ("frameworx-1.0", "frameworx", "frameworx open license( 1 0)?"),
    ("ftl", "freetype", "freetype( project)? license"),
    ("hippocratic", "hippocratic", "hippocratic license"),
    ("imagemagick", "imagemagick", "imagemagick license"),
    ("info-zip", "info zip", "info zip license"),
    ("intel", "intel open", "intel open source license"),
    ("ipl-1.0", "ibm public", f"ibm public license{_V}1 0"),
    ("lal-1.3", "free art", "free art license( 1 3)?"),
    ("llama", "community license", "llama [23]( [1-3])? community license( agreement)?"),
    ("lpl-1.02", "lucent public", f"lucent public license{_V}1 02"),
    ("miros", "miros", "miros licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal license"),
    ("ngpl", "nethack", "nethack general public license"),
    ("npl-1.1", "netscape public", f"netscape public license{_V}1 1"),
    ("odc-by-1.0", "data commons attribution", "open data commons attribution license"),
    ("ogl-uk-3.0", "open government", "open government licen[cs]e( v3 0)?"),
    ("opubl-1.0", "open publication", "open publication license"),
    ("parity", "parity public", "parity public license"),
    ("pddl-1.0", "data commons public", "open data commons public domain dedication( and)? license"),
    ("php-3.01", "php license", f"php license{_V}3 01"),
    ("polyform", "polyform", "polyform (noncommercial|shield|strict|perimeter|small business|free trial|internal use) license"),
    ("prosperity", "prosperity public", "prosperity public license"),
    ("qpl-1.0", "q public", "q public license"),
    ("rpl-1.5", "reciprocal public", f"reciprocal public license{_V}1 5"),
    ("rpsl-1.0", "realnetworks public", "realnetworks public source license"),
    ("sgi-b-2.0", "sgi free", "sgi free software license b"),
    ("simpl-2.0", "simple public", "simple public license( 2 0)?"),
    ("sissl", "sun industry", "sun industry standards source license"),
    ("sleepycat", "sleepycat", "sleepycat license"),
    ("solderpad", "solderpad", "solderpad hardware licen[cs]e"),
    ("spl-1.0", "sun public", f"sun public license{_V}1 0"),
    ("tapr-ohl-1.0", "tapr open", "tapr open hardware license"),
    ("vsl-1.0", "vovida", "vovida software license"),
    ("w3c", "w3c", "w3c software( notice and| and document)? license"),
    ("watcom-1.0", "open watcom", "sybase open watcom public license"),
)

# Label, keyword and wording of licenses whose text may stand without its title.
_FREE = "permission is hereby granted free of charge to any person"
_COPY = f"{_FREE} obtaining a copy of this software and associated documentation files"
_USE = "permission to use copy modify and( or)? distribute this software"
_AGAIN = "you can redistribute it and or modify it under the terms of"
_PROGRAM = "the accompanying program is provided under the terms of this"
_MATERIALS = "the accompanying materials are made available under the terms of"
_RIGHTS = "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons"
WORDINGS = (
    ("mit", "hereby granted free", _COPY),
    ("mit-0", "hereby granted free", f"{_COPY} the software to deal in the software without restriction including without limitation the rights "
     "to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
     "furnished to do so the software is provided as is"),
    ("ncsa", "hereby granted free", f"{_COPY} the software to deal with the software without restriction"),
    ("bsl-1.0", "hereby granted free", f"{_FREE} or organization obtaining a copy of the software and accompanying documentation"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "to endorse or promote", "contributors may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "all advertising materials", "all advertising materials mentioning features or use of this software must display"),
    ("isc", "with or without fee is hereby granted", f"{_USE} for any purpose with or without fee is hereby granted provided that the above"),
    ("0bsd", "with or without fee is hereby granted", f"{_USE} for any purpose with or without fee is hereby granted the software is provided"),
    ("postgresql", "without a written agreement is hereby granted",
     f"{_USE} and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("apache-2.0", "each contributor hereby grants to you",
     "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("zlib", "held liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "public domain", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck", "you just do what the fuck you want to"),
    ("gpl", "program is free software", f"this program is free software {_AGAIN} the gnu general public license"),
    ("agpl", "program is free software", f"this program is free software {_AGAIN} the gnu affero general public license"),
    ("lgpl", "library is free software", f"this library is free software {_AGAIN} the gnu (lesser|library) general public license"),
    ("gpl-1.0", "software companies", "the license agreements of most software companies try to keep users at the mercy of those companies"),
    ("gpl-1.0", "by contrast", "by contrast our general public license is intended to guarantee your freedom to share and change free software"),
    ("gpl-2.0", "by contrast", "by contrast the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("gpl-2.0", "any part thereof", "is derived from the program or any part thereof to be licensed as a whole at no charge to all third parties"),
    ("gpl-3.0", "by contrast", "by contrast the gnu general public license is intended to guarantee your freedom to share and change all versions of a program"),
    ("gpl-3.0", "free copyleft license", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "by contrast", "by contrast our general public licenses are intended to guarantee your freedom to share and change all versions of a program"),
    ("agpl-3.0", "free copyleft license", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "must prominently offer", "of this license if you modify the program your modified version must prominently offer all users interacting with it remotely"),
    ("lgpl-2.0", "specially designated", "this license the library general public license applies to some specially designated free software foundation software"),
    ("lgpl-2.1", "specially designated", "this license the lesser general public license applies to some specially designated software packages"),
    ("lgpl-3.0", "incorporates the terms", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("gfdl", "functional and useful document", "the purpose of this license is to make a manual textbook or other functional and useful document free"),
    ("gfdl", "permission is granted to copy", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("apache-2.0", "sections 1 through 9", "license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 through 9 of this document"),
    ("mpl-1.1", "subject to the mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "source code form is subject", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "covered software is provided", "covered software is provided under this license on an as is basis"),
    ("npl-1.1", "subject to the netscape", "the contents of this file are subject to the netscape public license version 1 1"),
    ("epl", "this eclipse public", f"{_PROGRAM} eclipse public license"),
    ("cpl-1.0", "this common public", f"{_PROGRAM} common public license"),
    ("ipl-1.0", "this ibm public", f"{_PROGRAM} ibm public license"),
    ("epl-1.0", "accompanying materials", f"{_MATERIALS} the eclipse public license v ?1 0"),
    ("epl-2.0", "accompanying materials", f"{_MATERIALS} the eclipse public license( v| v )? ?2 0"),
    ("cddl", "subject to the terms", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("apsl-2.0", "original code", "modifications of original code as defined in and that are subject to the apple public source license version 2 0"),
    ("artistic-1.0", "artistic control", "such that the copyright holder maintains some semblance of artistic control over the development of the package"),
    ("artistic-2.0", "free software package", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("perl", "terms as perl", "redistribute it and or modify it under the same terms as perl( itself)?"),
    ("zlib", "plainly marked", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("bsd-3-clause-clear", "patent rights", "no express or implied licenses to any party s patent rights are granted by this license"),
    ("bsd-2-clause-patent", "those receiving rights", "each copyright holder and contributor hereby grants to those receiving rights under this license a perpetual"),
    ("hpnd", "hereby granted provided", f"{_USE} and its documentation for any purpose( and)? without fee is hereby granted provided that the above copyright notice appear"),
    ("mit", "substantial portions", "this permission notice shall be included in all copies or substantial portions of the software"),
    ("json", "not evil", "the software shall be used for good not evil"),
    ("w3c", "you the licensee", "by obtaining using and or copying this work you the licensee agree that you have read understood and will comply"),
    ("unicode-dfs", "unicode data files", f"{_FREE} obtaining a copy of the unicode data files"),
    ("bitstream-vera", "fonts accompanying", f"{_FREE} obtaining a copy of the fonts accompanying this license"),
    ("upl-1.0", "hereby granted to any person", "permission is hereby granted to any person obtaining a copy of this software associated documentation and or data"),
    ("beerware", "with this stuff", "you can do whatever you want with this stuff if we meet some day and you think this stuff is worth it"),
    ("unlicense", "anyone is free", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("cc0-1.0", "neighboring rights", "has waived all copyright and related or neighboring rights to"),
    ("cc0-1.0", "public domain by waiving", "has dedicated the work to the public domain by waiving all of his or her rights to the work"),
    ("cc-by-4.0", "exercising the licensed", f"{_RIGHTS} attribution 4 0 international public license"),
    ("cc-by-sa-4.0", "exercising the licensed", f"{_RIGHTS} attribution sharealike 4 0 international public license"),
    ("cc-by-nc-4.0", "exercising the licensed", f"{_RIGHTS} attribution noncommercial 4 0 international public license"),
    ("cc-by-nd-4.0", "exercising the licensed", f"{_RIGHTS} attribution noderivatives 4 0 international public license"),
    ("cc-by-nc-sa-4.0", "exercising the licensed", f"{_RIGHTS} attribution noncommercial sharealike 4 0 international public license"),
    ("cc-by-nc-nd-4.0", "exercising the licensed", f"{_RIGHTS} attribution noncommercial noderivatives 4 0 international public license"),
    ("ofl-1.1", "font projects", "the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects"),
    ("psf-2.0", "python software foundation psf", "this license agreement is between the python software foundation psf and the individual or organization licensee"),
    ("php-3.01", "php license", "this source file is subject to version 3 01 of the php license"),
    ("openssl", "openssl toolkit", "the openssl toolkit stays under a (dual|double) license"),
    ("busl-1.1", "non production use", "redistribute and make non production use of the licensed work"),
    ("busl-1.1", "fourth anniversary", "the fourth anniversary of the first publicly available distribution of a specific version of the licensed work"),
    ("elastic-2.0", "license key functionality", "you may not move change disable or circumvent the license key functionality in the software"),
    ("sspl-1.0", "service source code", "the service source code available via network download to everyone at no charge under the terms of this license"),
    ("eupl", "eupl", "licensed under the eupl"),
    ("eupl", "eupl", "this european union public licence the eupl applies to the work"),
    ("cecill", "under french law", "this software is governed by the cecill license under french law"),
    ("cecill-b", "under french law", "this software is governed by the cecill b license under french law"),
    ("cecill-c", "under french law", "this software is governed by the cecill c license under french law"),
    ("ms-rl", "source code to that file", "you must provide recipients the source code to that file along with a copy of this license"),
    ("lppl", "latex project", "this work may be distributed and or modified under the conditions of the latex project public license"),
    ("odbl-1.0", "database contents", "any rights in individual contents of the database are licensed under the database contents license"),
    ("blueoak-1.0.0", "as much permission", "this license gives everyone as much permission to work with this software as possible"),
    ("ftl", "original freetype", "this license applies to all files distributed in the original freetype project"),
    ("ijg", "jpeg group", "this software is based in part on the work of the independent jpeg group"),
    ("vim", "copies of vim", "there are no restrictions on distributing unmodified copies of vim except that they must include this license text"),
    ("zpl", "zope public", "this software is subject to the provisions of the zope public license"),
    ("commons-clause", "right to sell", "the license does not grant to you the right to sell the software"),
    ("mulanpsl-2.0", "mulan", "licensed under( the)? mulan psl v2"),
    ("openrail", "use based restrictions", "use based restrictions as referenced in paragraph 5 must be included as an enforceable provision by you in any type of legal agreement e g a license"),
)
GRANT = "(licensed|released|distributed|available|published|provided|redistributed) under( the)?( terms( and conditions)? of)?( the| a| an)? "


def signatures() -> list[Signature]:
    """All rules: the base phrases, and each license named, granted, tagged by its identifier, or given in its own words."""
    rules = list(BASE)
    for label, keyword, name in NAMES:
        rules += [
            Signature(label, keyword, name, 1, 0.8),
            Signature(label, keyword, GRANT + name, 2, 0.95),
            Signature(label, "spdx license", "spdx license identifier " + label.replace("-", " ").replace(".", " ") + "( only| or later)?", 3, 1.0),
        ]
    rules += [Signature(label, keyword, wording, 2, 0.95) for label, keyword, wording in WORDINGS]
    return list(dict.fromkeys(rules))


#: One of these stands in every text that a rule can match, in lower case: plain
#: text first, then what may have other signs than a space between its words.
KEYWORDS = ("licen", "gpl", "wtfpl", "bsd", "cecill", "cc0")
KEYWORD_PAIRS = ("cc by", "public domain", "creative commons", "apache 2", "mit no",
                 "hereby grant", "redistribution and use", "to endorse", "advertising materials", "held liable", "what the fuck",
                 "artistic control", "terms as perl", "plainly marked", "substantial portions", "not evil", "this stuff",
                 "anyone is free", "neighboring rights", "jpeg group")
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """The words of a text, each with a space before it, and a space at the end."""
    low = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.concat(F.lit(" "), low, F.lit(" ")), _BETWEEN, " ")


def _count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def may_match(text: Column) -> Column:
    """Whether a text has any keyword, so that the rules are worth trying."""
    low = F.lower(text)
    found = F.lit(False)
    for word in KEYWORDS:
        found |= F.contains(low, F.lit(word))
    pairs = "|".join(pair.replace(" ", _BETWEEN) for pair in KEYWORD_PAIRS)
    return found | low.rlike(pairs)


def detect(notices: DataFrame, rules: list[Signature]) -> DataFrame:
    """Every place where a rule matches ``words`` (from :func:`plain_words`):
    row_id, rule fields, ``start`` and ``stop`` as word positions from 0."""
    table = F.array(*(
        F.struct(*(F.lit(v).alias(n) for n, v in r._replace(pattern=f" {r.pattern}(?= )", keyword=f" {r.keyword}")._asdict().items()))
        for r in rules
    ))
    tried = notices.select(
        "row_id", "words", F.explode(F.filter(table, lambda r: F.contains(F.col("words"), r["keyword"]))).alias("rule")
    ).where("regexp_like(words, rule.pattern)")
    # A text falls into matches and what stands before each; their word counts give the positions.
    pieces = tried.select(
        "row_id", "rule",
        F.posexplode(F.arrays_zip(
            F.expr("split(words, rule.pattern)").alias("before"), F.expr("regexp_extract_all(words, rule.pattern, 0)").alias("match")
        )).alias("at", "piece"),
    ).where("piece.match is not null")
    so_far = Window.partitionBy("row_id", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    length = _count(F.col("piece.match"))
    return pieces.withColumn("stop", F.sum(_count(F.col("piece.before")) + length).over(so_far)).select(
        "row_id", "rule.label", "rule.priority", "rule.score", "rule.base", (F.col("stop") - length).alias("start"), "stop"
    )


def without_contained(found: DataFrame) -> DataFrame:
    """Drop detections that lie within another one of the same row; of equal
    ones the one of highest priority stays."""
    before = Window.partitionBy("row_id").orderBy("start", F.desc("stop"), F.desc("priority"), "label").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return found.withColumn("reach", F.max("stop").over(before)).where("reach is null or stop > reach").drop("reach")


def license_notices(docs: DataFrame, rules: list[Signature] | None = None) -> DataFrame:
    """License labels of whole texts, one row per row of ``docs``: ``doc_id``,
    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    for the places of base phrases (positions of first words from 0, NULL
    without any); ``labels`` (those and the labels of other rules, sorted and
    joined by commas), ``score`` (of the surest rule, 0 without any) and
    ``notices`` (label, start and stop of what the other rules found).

    A NULL text counts as empty. Other columns are ignored.
    """
    rules = signatures() if rules is None else rules
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Only texts with a keyword are kept for the second look.
    measured = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"), "doc_id", F.regexp_count("text", F.lit(_WORD)).cast("bigint").alias("n_words"),
            F.when(may_match(F.col("text")), F.col("text")).alias("text"),
        ),
        "licenses",
    )
    found = saved(detect(measured.where("text is not null").select("row_id", plain_words(F.col("text")).alias("words")), rules), "licenses")
    base = found.where("base").groupBy("row_id").agg(
        F.count(F.lit(1)).alias("n_base"), F.min("start").alias("first_word"), F.max("start").alias("last_word"),
        F.collect_set("label").alias("base_labels"), F.max("score").alias("base_score"),
    )
    other = without_contained(found.where("not base")).groupBy("row_id").agg(
        F.collect_set("label").alias("other_labels"), F.max("score").alias("other_score"),
        F.sort_array(F.collect_list(F.struct("start", "stop", "label"))).alias("notices"),
    )
    none = F.array().cast("array<string>")
    joined = lambda *names: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.coalesce(n, none) for n in names)))), ",")
    return (
        measured.drop("text").join(base, "row_id", "left").join(other, "row_id", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"), "first_word", "last_word",
            joined("base_labels").alias("base_labels"), joined("base_labels", "other_labels").alias("labels"),
            F.coalesce(F.greatest("base_score", "other_score"), F.lit(0.0)).alias("score"), "notices",
        )
    )


def license_notices_job(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document."""
    return license_notices(read(spark, root, "documents"))
