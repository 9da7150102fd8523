"""Signature rules that recognise licenses in running text.

Texts are matched in lower case with every run of other characters than
letters and digits replaced by one blank, so ``BSD-3-Clause`` reads
``bsd 3 clause``.  ``NAMES`` are hand-written patterns for the names of
licenses; each also gives rules for notices and tags that contain the name.
``SHORT_NAMES`` are identifiers and abbreviations, which give only such rules.
"""

from __future__ import annotations

from dataclasses import dataclass

#: What notices put between the name of a GNU license and its version.
PUBLISHED = "(?: as published by the free software foundation)?(?: either)?"


def version(number: int) -> str:
    """A version after a name; a bare number can also be that of the next section."""
    return rf"(?:(?: version ?| v ?){number}(?: 0)?| {number} 0)"


#: (label, pattern of the name, words of which every match contains one; joined spellings such as gpl3 are words of their own)
NAMES = [
    ("0bsd", r"(?:0bsd|bsd zero clause(?: license)?|zero clause bsd)", "0bsd bsd"),
    ("afl-3.0", r"academic free license(?: v| version)?(?: 3(?: 0)?)?", "academic"),
    ("agpl-3.0", rf"(?:agpl ?v?3(?: 0)?|(?:gnu )?affero general public license(?:{PUBLISHED}{version(3)})?)", "agpl agpl3 agplv3 affero"),
    ("apache-1.1", r"apache(?: software)? license(?: v| version)? 1 1", "apache"),
    ("apache-2.0", r"apache(?: software)?(?: license)?(?: v| version)? ?2(?: 0)?", "apache apache2"),
    ("artistic-1.0", r"artistic license(?: v| version)? 1(?: 0)?", "artistic"),
    ("artistic-2.0", r"artistic(?: license)?(?: v| version)? 2(?: 0)?", "artistic"),
    ("blueoak-1.0", r"blue ?oak model license(?: 1 0 0)?", "blueoak blue"),
    ("bsd-1-clause", r"(?:bsd 1 clause|1 clause bsd)", "bsd"),
    ("bsd-2-clause", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd license)", "bsd freebsd"),
    ("bsd-3-clause", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)", "bsd"),
    ("bsd-4-clause", r"(?:bsd 4 clause|4 clause bsd|original bsd)", "bsd"),
    ("bsl-1.0", r"(?:bsl 1 0|boost software license(?: v| version)?(?: 1 0)?)", "bsl boost"),
    ("busl-1.1", r"(?:busl 1 1|business source license(?: v| version)?(?: 1 1)?)", "busl business"),
    ("cc0-1.0", r"(?:cc0(?: 1 0)?|creative commons zero(?: 1 0)?)", "cc0 creative"),
    ("cddl-1.0", r"(?:cddl(?: 1 [01])?|common development and distribution license)", "cddl distribution"),
    ("cecill-2.1", r"cecill(?: 2 1)?", "cecill"),
    ("cpl-1.0", r"common public license(?: v| version)?(?: 1 0)?", "common"),
    ("ecl-2.0", r"educational community license(?: v| version)?(?: 2 0)?", "educational"),
    ("epl-1.0", r"(?:epl|eclipse public license)(?: v| version)? ?1(?: 0)?", "epl epl1 eclipse"),
    ("epl-2.0", r"(?:epl|eclipse public license)(?: v| version)? ?2(?: 0)?", "epl epl2 eclipse"),
    ("eupl-1.2", r"(?:eupl(?: 1 [12])?|european union public licen[cs]e)", "eupl european"),
    ("gfdl-1.3", r"(?:gfdl(?: 1 [123])?|gnu free documentation license)", "gfdl documentation"),
    ("gpl-1.0", rf"(?:gpl ?v?1(?: 0)?|general public license{PUBLISHED}{version(1)})", "gpl gpl1 gplv1 general"),
    ("gpl-2.0", rf"(?:gpl ?v?2(?: 0)?|general public license{PUBLISHED}{version(2)})", "gpl gpl2 gplv2 general"),
    ("gpl-3.0", rf"(?:gpl ?v?3(?: 0)?|general public license{PUBLISHED}{version(3)})", "gpl gpl3 gplv3 general"),
    ("hpnd", r"historical permission notice and disclaimer", "historical"),
    ("ipl-1.0", r"ibm public license(?: v| version)?(?: 1 0)?", "ibm"),
    ("isc", r"isc license", "isc"),
    ("lgpl-2.0", rf"(?:lgpl ?v?2(?: 0)?|library general public license(?:{PUBLISHED}{version(2)})?)", "lgpl lgpl2 lgplv2 library"),
    ("lgpl-2.1", rf"(?:lgpl ?v?2 1|lesser general public license{PUBLISHED}(?: version ?| v ?| )2 1)", "lgpl lgpl2 lgplv2 lesser"),
    ("lgpl-3.0", rf"(?:lgpl ?v?3(?: 0)?|lesser general public license{PUBLISHED}{version(3)})", "lgpl lgpl3 lgplv3 lesser"),
    ("lgpl", r"lesser general public license", "lesser"),
    ("lppl-1.3", r"(?:lppl(?: 1 3c?)?|latex project public license)", "lppl latex"),
    ("mit-0", r"(?:mit 0|mit no attribution)", "mit"),
    ("mit", r"(?:mit license|expat license|x11 license)", "license"),
    ("mpl-1.1", r"(?:mpl|mozilla public license)(?: v| version)? ?1 [01]", "mpl mpl1 mozilla"),
    ("mpl-2.0", r"(?:mpl|mozilla public license)(?: v| version)? ?2(?: 0)?", "mpl mpl2 mozilla"),
    ("ms-pl", r"(?:ms pl|microsoft public license)", "microsoft ms"),
    ("ms-rl", r"(?:ms rl|microsoft reciprocal license)", "microsoft ms"),
    ("mulan-2.0", r"mulan(?: permissive software license| psl)(?: v| version)?(?: ?2(?: 0)?)?", "mulan"),
    ("ncsa", r"(?:university of illinois )?ncsa open source license", "ncsa"),
    ("odbl-1.0", r"(?:odbl(?: 1 0)?|open database license)", "odbl database"),
    ("odc-by-1.0", r"(?:odc by(?: 1 0)?|open data commons attribution license)", "odc commons"),
    ("ofl-1.1", r"(?:ofl(?: 1 1)?|sil open font license)(?: v| version)?(?: 1 1)?", "ofl sil"),
    ("openssl", r"openssl license", "openssl"),
    ("osl-3.0", r"open software license(?: v| version)?(?: 3 0)?", "open"),
    ("php-3.01", r"php license(?: v| version)?(?: 3 01)?", "php"),
    ("postgresql", r"postgresql licen[cs]e", "postgresql"),
    ("python-2.0", r"(?:psf license|python software foundation license|python license)", "psf python"),
    ("qpl-1.0", r"q public license", "q"),
    ("ruby", r"ruby license", "ruby"),
    ("sspl-1.0", r"(?:sspl(?: v?1)?|server side public license)", "sspl server"),
    ("unicode", r"unicode(?: inc)? license agreement", "unicode"),
    ("unlicense", r"(?:the )?unlicense", "unlicense"),
    ("upl-1.0", r"universal permissive license(?: v| version)?(?: 1 0)?", "universal"),
    ("vim", r"vim license", "vim"),
    ("w3c", r"w3c(?: software notice and)? license", "w3c"),
    ("wtfpl", r"(?:wtfpl|do what the fuck you want to public license)", "wtfpl fuck"),
    ("zlib", r"(?:zlib(?: libpng)? license|zlib libpng)", "zlib"),
    ("zpl-2.1", r"(?:zpl(?: 2 [01])?|zope public license)", "zpl zope"),
]

#: The licenses of Creative Commons that share their versions: (label without version, short name, full name).
CREATIVE_COMMONS = [
    ("cc-by", "by", "attribution"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"),
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nd", "by nd", "attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "by sa", "attribution share ?alike"),
]
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def creative_commons() -> list[tuple[str, str, str]]:
    """Names like ``NAMES``; one without version or further terms means the newest version."""
    rules = []
    for label, short, full in CREATIVE_COMMONS:
        name = f"(?:cc {short}|creative commons {full})(?: licen[cs]e)?"
        for number in CREATIVE_COMMONS_VERSIONS:
            major, minor = number.split(".")
            rest = "(?: 0|(?! [0-9]))" if minor == "0" else f" {minor}"
            rules.append((f"{label}-{number}", f"{name}(?: version| v)? ?{major}{rest}", "cc creative"))
        rules.append((f"{label}-{number}", f"{name}(?!(?: version)? v?[0-9]| nc| nd| sa| non| no ?deriv| share)", "cc creative"))
    return rules


#: (label, SPDX identifier without its version and usual short names, version).  Many are ordinary words, so they
#: count only in tags and notices.  A short name without version means the last license listed under it.
SHORT_NAMES = [
    ("0bsd", "0bsd", ""),
    ("afl-3.0", "afl", "3 0"),
    ("agpl-3.0", "agpl", "3 0"),
    ("apache-1.1", "apache|asl", "1 1"),
    ("apache-2.0", "apache|asl", "2 0"),
    ("artistic-1.0", "artistic", "1 0"),
    ("artistic-2.0", "artistic", "2 0"),
    ("blueoak-1.0", "blueoak|blue oak", "1 0 0"),
    ("bsd-1-clause", "bsd 1 clause|bsd 1", ""),
    ("bsd-2-clause", "bsd 2 clause|bsd 2", ""),
    ("bsd-3-clause", "bsd 3 clause|bsd 3", ""),
    ("bsd-4-clause", "bsd 4 clause|bsd 4", ""),
    ("bsd", "bsd", ""),
    ("bsl-1.0", "bsl|boost", "1 0"),
    ("busl-1.1", "busl", "1 1"),
    ("cc0-1.0", "cc0|cc zero", "1 0"),
    ("cddl-1.0", "cddl", "1 0"),
    ("cecill-2.1", "cecill", "2 1"),
    ("cpl-1.0", "cpl", "1 0"),
    ("ecl-2.0", "ecl", "2 0"),
    ("epl-1.0", "epl", "1 0"),
    ("epl-2.0", "epl", "2 0"),
    ("eupl-1.2", "eupl", "1 2"),
    ("gfdl-1.3", "gfdl|fdl", "1 3"),
    ("gpl-1.0", "gpl", "1 0"),
    ("gpl-2.0", "gpl", "2 0"),
    ("gpl-3.0", "gpl", "3 0"),
    ("gpl", "gpl", ""),
    ("hpnd", "hpnd", ""),
    ("ipl-1.0", "ipl", "1 0"),
    ("isc", "isc", ""),
    ("lgpl-2.0", "lgpl", "2 0"),
    ("lgpl-2.1", "lgpl", "2 1"),
    ("lgpl-3.0", "lgpl", "3 0"),
    ("lgpl", "lgpl", ""),
    ("lppl-1.3", "lppl", "1 3[ac]?"),
    ("mit-0", "mit 0", ""),
    ("mit", "mit|expat|x11", ""),
    ("mpl-1.1", "mpl", "1 1"),
    ("mpl-2.0", "mpl", "2 0"),
    ("ms-pl", "ms pl|mspl", ""),
    ("ms-rl", "ms rl|msrl", ""),
    ("mulan-2.0", "mulanpsl|mulan psl", "2 0"),
    ("ncsa", "ncsa|uiuc", ""),
    ("odbl-1.0", "odbl", "1 0"),
    ("odc-by-1.0", "odc by", "1 0"),
    ("ofl-1.1", "ofl|sil ofl", "1 1"),
    ("openssl", "openssl", ""),
    ("osl-3.0", "osl", "3 0"),
    ("php-3.01", "php", "3 01"),
    ("postgresql", "postgresql", ""),
    ("python-2.0", "python|psf", "2 0"),
    ("qpl-1.0", "qpl", "1 0"),
    ("ruby", "ruby", ""),
    ("sspl-1.0", "sspl", "1 0"),
    ("unicode", "unicode 3 0|unicode dfs 2015|unicode dfs 2016|unicode tou|unicode", ""),
    ("unlicense", "unlicense", ""),
    ("upl-1.0", "upl", "1 0"),
    ("vim", "vim", ""),
    ("w3c", "w3c", ""),
    ("wtfpl", "wtfpl", ""),
    ("zlib", "zlib", ""),
    ("zpl-2.1", "zpl", "2 1"),
]

#: Names of software, under which other things are available too; they need the word "licensed".
SOFTWARE = {"openssl", "php", "postgresql", "python", "ruby", "unicode", "vim"}

#: A word of a normalized text, whose letters beyond ASCII take several bytes.
WORD = r"[\w\x80-\xff]+"

#: (label, characteristic sentence of the license's own text, a word of it)
TEXTS = [
    ("apache-2.0", r"you may not use this file except in compliance with the license", "compliance"),
    ("bsd-2-clause", r"redistribution and use in source and binary forms with or without modification are permitted", "redistribution"),
    ("bsd-3-clause", rf"(?:redistribution and use in source and binary forms (?:{WORD} ){{20,120}}?)?neither the name of (?:{WORD} ){{1,12}}"
                     r"nor the names of its contributors may be used to endorse", "endorse"),
    ("bsl-1.0", r"permission is hereby granted free of charge to any person or organization obtaining a copy", "organization"),
    ("cc0-1.0", rf"to the extent possible under law (?:{WORD} ){{1,12}}waived all copyright", "waived"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose with or without fee", "fee"),
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby"),
    ("mpl-2.0", r"this source code form is subject to the terms of the mozilla public license", "mozilla"),
    ("public-domain", r"(?:released into|dedicated to|placed in) the public domain", "domain"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered"),
    ("zlib", r"this software is provided as is without any express or implied warranty in no event will the authors", "implied"),
    ("proprietary", rf"(?:no part of this (?:{WORD} ){{1,3}}may be reproduced|proprietary and confidential)", "reproduced confidential"),
]

#: Like ``TEXTS``, but also part of other licenses' texts and notices: they count only where nothing else is found.
LAST_RESORT = [("proprietary", r"all rights reserved", "reserved")]

#: Phrases whose every place is reported, whatever other rules find.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Signature:
    """Rules of higher priority come first, those below zero count only alone; ``keywords``: a text without any of them cannot match."""

    label: str
    pattern: str
    keywords: tuple[str, ...]
    priority: int
    score: float


def short_names() -> list[tuple[str, str, tuple[str, ...], bool]]:
    """(label, pattern, keywords, whether it also names software) of every short name."""
    newest = {name: label for label, names, _ in SHORT_NAMES for name in names.split("|")}
    found = []
    for label, names, version in SHORT_NAMES:
        for name in names.split("|"):
            major = version.split(" ")[0]
            # "2 0" is also written "2"; another version than the listed ones is another license.
            exact = rf" ?v?{version.removesuffix(' 0')}{'(?: 0)?' * version.endswith(' 0')}"
            bare = r"(?! v?[0-9]{1,2}(?![^ ]))"
            forms = [exact] * bool(version) + [bare] * (newest[name] == label)
            first = name.split(" ")[0]
            joined = (f"{first}{major}", f"{first}v{major}") if version and first == name else ()
            found.append((label, f"{name}(?:{'|'.join(forms)})", (first, *joined), name in SOFTWARE))
    return found


def signatures() -> list[Signature]:
    """All rules in order of priority: license texts, tags, notices, plain names, last resorts."""
    tag = r"(?:spdx license identifier|license identifier|license field) {}"
    under = r"(?: to you)? under(?: the)?(?: terms of)?(?: the)?(?: gnu| creative commons)? {}(?: licen[cs]e)?"
    notice = r"(?:licensed|released|distributed|available|published|provided|made available)" + under
    rules = [Signature(label, text, tuple(words.split()), 3, 1.0) for label, text, words in TEXTS]
    for priority, form, score in ((2, tag, 0.95), (1, notice, 0.9), (0, "{}", 0.6)):
        rules += [Signature(label, form.format(name), tuple(words.split()), priority, score) for label, name, words in NAMES + creative_commons()]
        if priority:
            rules += [Signature(label, (f"licensed{under}" if software and priority == 1 else form).format(name), words, priority, score)
                      for label, name, words, software in short_names()]
    return rules + [Signature(label, text, tuple(words.split()), -1, 0.6) for label, text, words in LAST_RESORT]
