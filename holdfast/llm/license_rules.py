"""License detection rules that match license text, identifiers, URLs and names.

Patterns match whole words in normalized text (lowercase words separated by single spaces), so "Apache-2.0" becomes
"apache 2 0". A rule is only evaluated on texts containing one of its keywords, so every match must include a keyword.
Labels are lowercase SPDX identifiers, or the license family name when the text specifies no version.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Signature priority, also used as a confidence percentage. Decoys suppress known false positives."""

    HINT = 40
    NAME = 75
    VERSION = 90
    LINK = 95
    WORDING = 100
    DECOY = 101

    @property
    def confidence(self) -> float:
        return self / 100


class Rule(NamedTuple):
    label: str
    keywords: str
    pattern: str
    priority: Priority


LICENSE = "licen[sc]e"
ANY_LICENSE = "license licence"
# Optional version prefix between a license name and its version number.
V = "(?:version |ver |v |v)?"
GNU_PUBLIC = f"general public {LICENSE}"
PUBLISHED = "as published by the free software foundation (?:either )?version"
HOST = "(?:https? )?(?:www )?"


def _word_gap_pattern(max_words: int) -> str:
    """Return a regex matching up to ``max_words`` space-terminated words, such as a copyright holder's name."""
    return f"(?:[^ ]+ ){{0,{max_words}}}?"


_DECOY_SIGNATURES = (
    ("", "cc", "cc by (?:e ?mail|mistake|accident|default|post|fax|hand)"),
    (
        "",
        ANY_LICENSE,
        f"(?:driver s|drivers?|driving|fishing|hunting|marriage|liquor|poetic) {LICENSE}",
    ),
    ("", "artistic", f"(?:takes?|took|taken|taking|some|of) artistic {LICENSE}"),
    ("", "domain", "public domain names?"),
    ("", "domain", "(?:not|never|no longer) (?:in|part of) the public domain"),
    (
        "",
        "not",
        f"not (?:licensed|released|available|distributed) under (?:the |an? )?{_word_gap_pattern(4)}{LICENSE}",
    ),
)

# Excerpts from license texts and their standard notices.
_WORDING_SIGNATURES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "advertising",
        f"except as contained in this notice the names? {_word_gap_pattern(10)}shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted the software is",
    ),
    (
        "hpnd",
        "fee",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions (?:of source code must retain|in binary form must reproduce)",
    ),
    (
        "bsd-3-clause",
        "endorse",
        f"neither the names? of {_word_gap_pattern(16)}may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licen[sc]es to any party s patent rights are granted",
    ),
    ("apache-2.0", "apache", f"licensed under the apache {LICENSE} {V}2 0"),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation (?:asf )?under one or more contributor",
    ),
    ("apache-2.0", "apache", f"apache {LICENSE} version 2 0 january 2004"),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    ("gpl-1.0", "gnu", f"gnu {GNU_PUBLIC} version 1 february 1989"),
    ("gpl-2.0", "gnu", f"gnu {GNU_PUBLIC} version 2 june 1991"),
    ("gpl-3.0", "gnu", f"gnu {GNU_PUBLIC} version 3 29 june 2007"),
    ("lgpl-2.1", "lesser", f"gnu lesser {GNU_PUBLIC} version 2 1 february 1999"),
    ("agpl-3.0", "affero", f"gnu affero {GNU_PUBLIC} version 3 19 november 2007"),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "classpath-exception-2.0",
        "independent",
        "permission to link this library with independent modules to produce",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla public {LICENSE} {V}2 0",
    ),
    (
        "mpl-1.1",
        "mozilla",
        f"the contents of this file are subject to the mozilla public {LICENSE} {V}1 1",
    ),
    ("cddl", "cddl", "when distributing covered code include this cddl header"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "cc0-1.0",
        "dedicated",
        "dedicated all copyright and related and neighbou?ring rights",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    (
        "bsl-1.0",
        "organization",
        "to any person or organization obtaining a copy of the software",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "ofl",
        "font",
        "free of charge to any person obtaining a copy of the font software",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "disclaims", "the author disclaims copyright to this source code"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php (?:software )?freely available from"),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    (
        "artistic-1.0-perl",
        "perl",
        f"under the same terms as (?:the )?perl {_word_gap_pattern(4)}itself",
    ),
    ("ruby", "ruby", f"under the same (?:terms|{LICENSE}) as ruby"),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    (
        "commons-clause",
        "sell",
        f"the {LICENSE} does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    ("ogl-uk", "sector", "contains public sector information licen[sc]ed under"),
    (
        "proprietary",
        "copying",
        f"unauthori[sz]ed copying of this {_word_gap_pattern(6)}is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work|document|website) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
)

_URL_SIGNATURES = (
    ("apache-2.0", "apache", f"{HOST}apache org licenses license 2 0"),
    ("apache-1.1", "apache", f"{HOST}apache org licenses license 1 1"),
    ("mit", "opensource", f"{HOST}opensource org licenses? mit"),
    ("mit", "mit", f"{HOST}mit license org"),
    ("isc", "opensource", f"{HOST}opensource org licenses? isc"),
    ("zlib", "opensource", f"{HOST}opensource org licenses? zlib"),
    ("gfdl", "gnu", f"{HOST}gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gnu", f"{HOST}gnu org (?:licenses|copyleft) gpl (?:html|txt)"),
    (
        "lgpl",
        "gnu",
        f"{HOST}gnu org (?:licenses|copyleft) (?:lgpl|lesser) (?:html|txt)",
    ),
    ("agpl", "gnu", f"{HOST}gnu org licenses agpl (?:html|txt)"),
    ("mpl-2.0", "mozilla", f"{HOST}mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", f"{HOST}eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", f"{HOST}eclipse org legal epl (?:2 0|v20)"),
    ("bsd-3-clause", "eclipse", f"{HOST}eclipse org org documents edl v10"),
    ("bsl-1.0", "boost", f"{HOST}boost org license 1 0"),
    ("unlicense", "unlicense", f"{HOST}unlicense org"),
    ("wtfpl", "wtfpl", f"{HOST}wtfpl net"),
    (
        "cc0-1.0",
        "creativecommons",
        f"{HOST}creativecommons org publicdomain zero(?: 1 0)?",
    ),
    (
        "cc-pdm-1.0",
        "creativecommons",
        f"{HOST}creativecommons org publicdomain mark(?: 1 0)?",
    ),
    ("odbl-1.0", "opendatacommons", f"{HOST}opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", f"{HOST}opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", f"{HOST}opendatacommons org licenses pddl"),
    (
        "ofl",
        "sil openfontlicense",
        f"{HOST}(?:scripts sil org ofl|openfontlicense org)",
    ),
    ("lppl", "lppl", f"{HOST}latex project org lppl"),
    ("blueoak-1.0.0", "blueoakcouncil", f"{HOST}blueoakcouncil org license 1 0 0"),
    ("php-3.01", "php", f"{HOST}php net license 3 01"),
    ("w3c", "w3", f"{HOST}w3 org consortium legal (?:[0-9]{{4}} )?copyright software"),
    ("psf-2.0", "python", f"{HOST}python org psf license"),
    ("unicode", "unicode", f"{HOST}unicode org (?:copyright html|license txt)"),
)

_VERSION_SIGNATURES = (
    ("apache-2.0", "apache", f"apache (?:software )?{LICENSE} {V}2(?: 0)?"),
    (
        "apache-2.0",
        "apache apache2 apachev2",
        "apache 2 0(?! [0-9])|apache ?v2(?: 0)?|apache2 licen[sc]ed?",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {V}1 1"),
    ("apache-1.0", "apache", f"apache (?:software )?{LICENSE} {V}1 0"),
    ("mit-0", "mit", f"mit no attribution(?: {LICENSE})?|mit 0 {LICENSE}"),
    ("0bsd", "0bsd bsd", f"(?:0bsd|bsd zero clause|zero clause bsd)(?: {LICENSE})?"),
    (
        "bsd-1-clause",
        "bsd",
        f"(?:bsd (?:1|one) clause|(?:1|one) clause bsd)(?: {LICENSE})?",
    ),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd)(?: {LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    (
        "bsd-2-clause-patent",
        "bsd",
        f"bsd (?:2 clause )?(?:plus )?patent(?: {LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {LICENSE}(?: {V}1 0)?"),
    (
        "bsd-3-clause-clear",
        "bsd",
        f"bsd 3 clause clear(?: {LICENSE})?|clear bsd {LICENSE}",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {LICENSE})?|original bsd {LICENSE}",
    ),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {V}2(?: 0)?"),
    ("mpl-2.0", "mpl2 mplv2", "mplv?2(?: 0)?"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {V}1 1"),
    ("mpl-1.0", "mozilla mpl", f"(?:mozilla public {LICENSE}|mpl) {V}1 0"),
    ("npl-1.1", "netscape npl", f"(?:netscape public {LICENSE}|npl) {V}1 1"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {V}2 0"),
    ("epl-1.0", "eclipse epl", f"(?:eclipse public {LICENSE}|epl) {V}1 0"),
    ("cpl-1.0", "common cpl", f"(?:common public {LICENSE}|cpl) {V}1 0"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}(?: {V}1 0)?"),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {LICENSE}|cddl) {V}1 0",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {LICENSE}|cddl) {V}1 1",
    ),
    (
        "cpal-1.0",
        "attribution cpal",
        f"common public attribution {LICENSE}(?: {V}1 0)?|cpal 1 0",
    ),
    ("eupl-1.1", "european eupl", f"(?:european union public {LICENSE}|eupl) {V}1 1"),
    ("eupl-1.2", "european eupl", f"(?:european union public {LICENSE}|eupl) {V}1 2"),
    ("cecill-2.1", "cecill", f"cecill (?:free software {LICENSE} agreement )?{V}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("artistic-1.0", "artistic", f"artistic (?:{LICENSE} )?{V}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{LICENSE} )?{V}2 0"),
    ("afl-2.1", "academic afl", f"(?:academic free {LICENSE}|afl) {V}2 1"),
    ("afl-3.0", "academic afl", f"(?:academic free {LICENSE}|afl) {V}3 0"),
    ("osl-2.1", "software osl", f"(?:open software {LICENSE}|osl) {V}2 1"),
    ("osl-3.0", "software osl", f"(?:open software {LICENSE}|osl) {V}3 0"),
    ("ecl-2.0", "educational ecl", f"(?:educational community {LICENSE}|ecl) {V}2 0"),
    ("bsl-1.0", "boost bsl", f"boost software {LICENSE}(?: {V}1 0)?|bsl 1 0"),
    ("busl-1.1", "business busl", f"business source {LICENSE}(?: {V}1 1)?|busl 1 1"),
    (
        "sspl-1.0",
        "server sspl",
        f"server side public {LICENSE}(?: {V}1)?|sspl {V}1(?: 0)?",
    ),
    ("elastic-2.0", "elastic elv2", f"elastic {LICENSE} {V}2(?: 0)?|elv2"),
    (
        "upl-1.0",
        "permissive upl",
        f"universal permissive {LICENSE}(?: {V}1 0)?|upl 1 0",
    ),
    ("apsl-2.0", "apple apsl", f"(?:apple public source {LICENSE}|apsl) {V}2 0"),
    ("zpl-2.1", "zope zpl", f"(?:zope public {LICENSE}|zpl) {V}2 1"),
    ("qpl-1.0", "q qpl", f"q public {LICENSE}(?: {V}1 0)?|qpl 1 0"),
    ("rpl-1.5", "reciprocal rpl", f"(?:reciprocal public {LICENSE}|rpl) {V}1 5"),
    ("lppl-1.3c", "latex lppl", f"(?:latex project public {LICENSE}|lppl) {V}1 3c"),
    ("php-3.01", "php", f"php {LICENSE} {V}3 01|version 3 01 of the php {LICENSE}"),
    (
        "psf-2.0",
        "python psf",
        f"(?:python software foundation|psf) {LICENSE}(?: {V}2(?: 0)?)?",
    ),
    ("ofl-1.1", "font ofl", f"(?:sil )?(?:open font {LICENSE}|ofl) {V}1 1"),
    (
        "mulanpsl-2.0",
        "mulan mulanpsl",
        f"(?:mulan permissive software {LICENSE}|mulan ?psl) {V}2(?: 0)?",
    ),
    (
        "blueoak-1.0.0",
        "oak blueoak",
        f"blue oak model {LICENSE}(?: 1 0 0)?|blueoak 1 0 0",
    ),
    ("nasa-1.3", "nasa", f"nasa open source agreement(?: {V}1 3)?"),
    (
        "cc0-1.0",
        "cc0 cc commons",
        "(?:cc0|cc zero|creative commons zero)(?: v?1 0)?(?: universal)?",
    ),
    ("cc-pdm-1.0", "domain", "public domain mark(?: 1 0)?"),
    ("odbl-1.0", "database odbl", f"(?:open database {LICENSE}|odbl)(?: {V}1 0)?"),
    (
        "odc-by-1.0",
        "commons odc",
        f"(?:open data commons attribution {LICENSE}|odc by)(?: {V}1 0)?",
    ),
    (
        "pddl-1.0",
        "dedication pddl",
        f"public domain dedication (?:and )?{LICENSE}|pddl 1 0",
    ),
    (
        "cdla-permissive-1.0",
        "permissive",
        f"(?:community data {LICENSE} agreement|cdla) permissive {V}1 0",
    ),
    (
        "cdla-permissive-2.0",
        "permissive",
        f"(?:community data {LICENSE} agreement|cdla) permissive {V}2 0",
    ),
    (
        "cdla-sharing-1.0",
        "sharing",
        f"(?:community data {LICENSE} agreement|cdla) sharing(?: {V}1 0)?",
    ),
    ("c-uda-1.0", "computational uda", "computational use of data agreement|c uda 1 0"),
    ("o-uda-1.0", "agreement uda", "open use of data agreement|o uda 1 0"),
    (
        "ogl-uk-3.0",
        "government ogl",
        f"(?:open government {LICENSE}|ogl(?: uk)?) {V}3(?: 0)?",
    ),
    ("ogl-canada-2.0", "canada", f"(?:open government {LICENSE}|ogl) canada"),
    (
        "dl-de-by-2.0",
        "datenlizenz dl",
        "datenlizenz deutschland namensnennung|dl de by 2 0",
    ),
    ("dl-de-zero-2.0", "datenlizenz dl", "datenlizenz deutschland zero|dl de zero 2 0"),
    ("etalab-2.0", "ouverte etalab", f"(?:licence ouverte|etalab) {V}2 0"),
    (
        "nlod-2.0",
        "norwegian nlod",
        f"norwegian {LICENSE} for open government data|nlod 2 0",
    ),
    (
        "polyform-noncommercial-1.0.0",
        "polyform",
        f"polyform non ?commercial(?: {LICENSE})?",
    ),
    (
        "polyform-small-business-1.0.0",
        "polyform",
        f"polyform small business(?: {LICENSE})?",
    ),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("classpath-exception-2.0", "classpath", "classpath exception"),
    ("gcc-exception-3.1", "gcc", "gcc runtime library exception"),
)

_NAME_SIGNATURES = (
    ("mit", "mit", f"mit (?:x11 |expat |open source |style )?{LICENSE}d?"),
    (
        "mit",
        "mit",
        f"(?:{LICENSE}|{LICENSE} identifier|licen[sc]ed under(?: the)?|released under(?: the)?) mit",
    ),
    ("mit", "lizenz licencia licenza", "unter der mit lizenz|licen(?:cia|za) mit"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}d?|{LICENSE}(?: identifier)? isc"),
    ("apache", "apache", f"apache (?:software )?{LICENSE}d?"),
    ("apache", "apache", "apache lizenz|licen(?:ce|cia|za) apache"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?|{LICENSE} bsd"),
    ("gpl", "general", f"(?:gnu )?{GNU_PUBLIC}"),
    ("gpl", "gpl", f"gnu gpl|gpl {LICENSE}d?|(?:{LICENSE}|under the) gpl"),
    (
        "gpl",
        "gnu",
        f"gnu public {LICENSE}|licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    (
        "lgpl",
        "lesser library lgpl",
        f"(?:gnu )?(?:(?:lesser|library) {GNU_PUBLIC}|lesser gpl|lgpl)",
    ),
    ("agpl", "affero agpl", f"(?:gnu )?(?:affero {GNU_PUBLIC}|affero gpl|agpl)"),
    (
        "gfdl",
        "documentation gfdl fdl",
        f"(?:gnu )?(?:free documentation {LICENSE}|gfdl)|gnu fdl",
    ),
    ("mpl", "mozilla mpl", f"(?:mozilla public|mpl) {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    (
        "cddl",
        "distribution cddl",
        f"(?:common development and distribution|cddl) {LICENSE}",
    ),
    ("eupl", "european eupl", f"european union public {LICENSE}|eupl"),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic", f"(?:the|perl) artistic {LICENSE}"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("osl", "software", f"open software {LICENSE}"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE}"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {LICENSE}"),
    ("ms-pl", "microsoft ms", f"microsoft public {LICENSE}|ms pl"),
    ("ms-rl", "microsoft ms", f"microsoft reciprocal {LICENSE}|ms rl"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}|{LICENSE}(?: identifier)? zlib"),
    ("libpng", "libpng", f"libpng {LICENSE}"),
    ("curl", "curl", f"curl {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("oldap", "openldap", f"openldap public {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    ("ruby", "ruby", f"ruby {LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("icu", "icu", f"icu {LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:notice )?(?:and (?:document )?)?{LICENSE}",
    ),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", f"beerware|beer ware {LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    ("fsl", "functional", f"functional source {LICENSE}"),
    ("openrail", "openrail rail", "openrail(?: m)?|open rail m"),
    ("openrail", "responsible", f"responsible ai {LICENSE}"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("opubl", "publication", f"open publication {LICENSE}"),
    ("open-game", "game", f"open game {LICENSE}"),
    ("lal", "art", f"free art {LICENSE}|licence art libre"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|donated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|software|image|text|document) is in the public domain",
    ),
    (
        "proprietary",
        "proprietary",
        f"proprietary and confidential|confidential and proprietary|proprietary {LICENSE}",
    ),
    ("eula", "agreement", f"end user {LICENSE} agreement"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous (?:les )?droits r[éÉe]serv[éÉe]s"),
    (
        "all-rights-reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
)

_HINT_SIGNATURES = (
    ("creative-commons", "commons", f"creative commons(?: {LICENSE})?"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "public domain"),
    (
        "public-domain",
        "gemeinfrei domaine dominio",
        "gemeinfrei|domaine public|dominio público",
    ),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("copyleft", "copyleft", "copyleft"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for non ?commercial (?:use|purposes) only|not for commercial use",
    ),
    (
        "research-only",
        "only",
        "for (?:academic|research|educational) (?:use|purposes) only",
    ),
    ("personal-use-only", "personal", "for (?:your )?personal use only"),
    (
        "no-redistribution",
        "redistribute redistributed",
        "do not redistribute|(?:may|must) not be redistributed",
    ),
    (
        "no-ai-training",
        "train training",
        "not be used (?:to train|for training) (?:ai|machine learning|llms?)",
    ),
    ("dual-license", "dual", f"dual {LICENSE}d?"),
    (
        "see-license-file",
        "see",
        f"see (?:the )?(?:accompanying )?(?:file )?(?:{LICENSE}|copying) (?:file|txt|md|for)",
    ),
)

# GNU licenses as (abbreviation, keyword from the full name, full name pattern, versions).
_GNU_LICENSES = (
    ("gpl", "general", GNU_PUBLIC, ("1.0", "2.0", "3.0")),
    ("lgpl", "general", f"(?:lesser|library) {GNU_PUBLIC}", ("2.0", "2.1", "3.0")),
    ("agpl", "affero", f"affero {GNU_PUBLIC}", ("1.0", "3.0")),
    ("gfdl", "documentation", f"free documentation {LICENSE}", ("1.1", "1.2", "1.3")),
)

# Creative Commons licenses: term combinations, the full name pattern of each term, and versions.
_CC_COMBINATIONS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
_CC_TERMS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _build_gnu_rules() -> list[Rule]:
    rules = []
    or_later = f"(?:of the {LICENSE} )?or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
    for abbr, keyword, name, versions in _GNU_LICENSES:
        for version in versions:
            major, minor = version.split(".")
            version_pattern = f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}"
            pattern = f"(?:gnu )?(?:{name} (?:{abbr} )?(?:{PUBLISHED} |{V})|{abbr} {V}|{abbr}v?){version_pattern}"
            keywords = f"{keyword} {abbr} {abbr}{major} {abbr}v{major}"
            rules.append(Rule(f"{abbr}-{version}", keywords, pattern, Priority.VERSION))
            rules.append(
                Rule(
                    f"{abbr}-{version}-or-later",
                    keywords,
                    f"{pattern} {or_later}",
                    Priority.VERSION,
                )
            )
    return rules


def _build_creative_commons_rules() -> list[Rule]:
    rules = []
    for terms in _CC_COMBINATIONS:
        label = "cc-" + terms.replace(" ", "-")
        full_name = " ".join(_CC_TERMS[term] for term in terms.split())
        pattern = f"(?:(?:cc|creative commons) (?:{terms}|{full_name})|{HOST}creativecommons org licenses {terms})"
        keywords = "cc commons creativecommons"
        rules.append(Rule(label, keywords, pattern, Priority.NAME))
        for version in _CC_VERSIONS:
            versioned_pattern = (
                f"{pattern} (?:{LICENSE} )?{V}{version.replace('.', ' ')}"
            )
            rules.append(
                Rule(
                    f"{label}-{version}", keywords, versioned_pattern, Priority.VERSION
                )
            )
    return rules


_SIGNATURES_BY_PRIORITY = {
    Priority.DECOY: _DECOY_SIGNATURES,
    Priority.WORDING: _WORDING_SIGNATURES,
    Priority.LINK: _URL_SIGNATURES,
    Priority.VERSION: _VERSION_SIGNATURES,
    Priority.NAME: _NAME_SIGNATURES,
    Priority.HINT: _HINT_SIGNATURES,
}

RULES = (
    *[
        Rule(*signature, priority)
        for priority, table in _SIGNATURES_BY_PRIORITY.items()
        for signature in table
    ],
    *_build_gnu_rules(),
    *_build_creative_commons_rules(),
)
