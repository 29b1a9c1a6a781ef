"""Rules for detecting licenses and rights statements, ordered by descending priority.

Each pattern is a regular expression matched against normalised text: lowercase words separated by single spaces. For
example, "Apache License, Version 2.0" becomes ``apache license version 2 0``. Patterns match whole words only. Angle
brackets mark one or more alternative keywords used as a pre-filter: a pattern only runs on texts that contain one.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A detection rule. ``priority`` (1 to 100) resolves overlapping matches and is also the confidence percentage."""

    label: str
    pattern: str
    priority: int

    def __post_init__(self) -> None:
        if self.pattern.count("<") != 1 or not 1 <= self.priority <= 100:
            raise ValueError(
                f"a rule needs one <keyword> and a priority from 1 to 100: {self}"
            )

    @property
    def keywords(self) -> list[bytes]:
        return re.search("<(.+)>", self.pattern)[1].encode().split(b"|")

    def compile(self) -> re.Pattern[bytes]:
        """Compile the pattern for normalised text padded with a space at each end. "license" also matches "licence"."""
        pattern = (
            self.pattern.replace("<", "(")
            .replace(">", ")")
            .replace("license", "licen[sc]e")
        )
        return re.compile(f" (?:{pattern})(?= )".encode())


TAG = 100
WORDING = 95
VERSIONED_NAME = 90
NAME = 75
STATEMENT = 60
PHRASE = 40

VERSION_PREFIX = "(version |ver |v ?)?"
GNU_PUBLIC = "general public license"

# Generic phrases that are reported wherever they occur, even if the surrounding text does not confirm a license.
BASE_PHRASES = (
    ("cc-by", "<cc> by"),
    ("gpl", "<general> public licen[s]e"),
    ("reserved", "all rights <reserved>"),
)

# Sentences that are unique to the text of a single license.
LICENSE_TEXT_PATTERNS = (
    (
        "mit",
        "permission is <hereby> granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "and this permission notice shall be included in all copies or <substantial> portions of the software",
    ),
    ("x11", "the name of the x <consortium> shall not be used in advertising"),
    (
        "isc",
        "distribute this software for any purpose with or without <fee> is hereby granted provided that",
    ),
    (
        "0bsd",
        "this software for any purpose with or without <fee> is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "this software and its documentation for any purpose and without <fee> is hereby granted",
    ),
    (
        "bsd",
        "<redistribution> and use in source and binary forms with or without modification are permitted",
    ),
    ("bsd", "<redistributions> of source code must retain the above copyright notice"),
    (
        "bsd-3-clause",
        r"neither the names? of( \S+){1,16} may be used to <endorse> or promote products",
    ),
    (
        "bsd-3-clause-clear",
        "no express or implied licenses to any party s <patent> rights are granted",
    ),
    (
        "bsd-4-clause",
        "all <advertising> materials mentioning features or use of this software must display",
    ),
    (
        "apache-2.0",
        "terms and conditions for use <reproduction> and distribution 1 definitions",
    ),
    (
        "apache-2.0",
        "licensed to the <apache> software foundation asf under one or more contributor",
    ),
    ("apache-1.1", "products derived from this software may not be called <apache>"),
    (
        "gpl-2.0",
        "the licenses for most software are designed to take away your <freedom> to share and change it",
    ),
    (
        "gpl-3.0",
        "is a free <copyleft> license for software and other kinds of works the licenses for most",
    ),
    (
        "agpl-3.0",
        "specifically designed to ensure <cooperation> with the community in the case of network server",
    ),
    (
        "lgpl-2.1",
        "applies to some specially <designated> software packages typically libraries",
    ),
    ("lgpl-3.0", "<supplemented> by the additional permissions listed below"),
    (
        "gfdl",
        "with no <invariant> sections no front cover texts and no back cover texts",
    ),
    (
        "fsfap",
        "with or without modification are permitted in any medium without <royalty> provided the copyright",
    ),
    ("fsful", "the free software foundation gives <unlimited> permission to copy"),
    ("mpl-2.0", "if a copy of the <mpl> was not distributed with this file"),
    (
        "bsl-1.0",
        "permission is <hereby> granted free of charge to any person or organization obtaining a copy",
    ),
    ("zlib", "the origin of this software must not be <misrepresented>"),
    ("zlib", "altered source versions must be <plainly> marked as such"),
    (
        "unlicense",
        "this is free and <unencumbered> software released into the public domain",
    ),
    ("cc0-1.0", "has <waived> all copyright and related or neighbou?ring rights"),
    (
        "ofl-1.1",
        "permission is <hereby> granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "postgresql",
        "for any purpose without <fee> and without a written agreement is hereby granted",
    ),
    ("json", "the software shall be used for good not <evil>"),
    ("beerware", "you think this stuff is worth it you can buy me a <beer> in return"),
    ("blessing", "in place of a legal notice here is a <blessing>"),
    (
        "openssl",
        "includes software developed by the <openssl> project for use in the openssl toolkit",
    ),
    ("php-3.01", "products derived from this software may not be called <php>"),
    (
        "python-2.0",
        "this license agreement is between the <python> software foundation",
    ),
    (
        "artistic-1.0",
        "maintains some <semblance> of artistic control over the development of the package",
    ),
    (
        "artistic-2.0",
        "this license <establishes> the terms under which a given free software package may be copied",
    ),
    ("unicode", "to any person obtaining a copy of (the )?<unicode> data files"),
    ("ncsa", "to deal with the software without <restriction>"),
    (
        "fair",
        "usage of the works is permitted provided that this <instrument> is retained",
    ),
    (
        "blueoak-1.0.0",
        "this license gives <everyone> as much permission to work with this software as possible",
    ),
    (
        "elastic-2.0",
        "you may not provide the software to third parties as a <hosted> or managed service",
    ),
    (
        "commons-clause",
        "the license does not grant to you the right to <sell> the software",
    ),
    ("ogl-uk", "contains public <sector> information licensed under"),
    (
        "ietf-trust",
        "this document is subject to <bcp> 78 and the ietf trust s legal provisions",
    ),
    ("gutenberg", "this <ebook> is for the use of anyone anywhere"),
)

# Versioned license families, as (label prefix, name pattern, space-separated versions).
LICENSE_FAMILIES = (
    ("agpl", f"(gnu )?<affero> (gnu )?({GNU_PUBLIC}|gpl)", "1.0 3.0"),
    ("agpl", "(gnu )?<agpl>", "1.0 3.0"),
    ("lgpl", f"(gnu )?<lesser|library> (gnu )?({GNU_PUBLIC}|gpl)", "2.1 2.0 3.0"),
    ("lgpl", "(gnu )?<lgpl>", "2.1 2.0 3.0"),
    ("gpl", f"<gnu> ({GNU_PUBLIC}|public license)", "1.0 2.0 3.0"),
    ("gpl", "(gnu )?<gpl>", "1.0 2.0 3.0"),
    ("gfdl", "(gnu )?free <documentation> license", "1.1 1.2 1.3"),
    ("gfdl", "<gfdl>", "1.1 1.2 1.3"),
    ("apache", "<apache> (software |public )?license", "1.1 1.0 2.0"),
    ("apache", "<apache> org licenses license", "1.1 1.0 2.0"),
    ("mpl", "<mozilla> (public license|org mpl)", "1.1 1.0 2.0"),
    ("npl", "<netscape> public license", "1.1 1.0"),
    ("epl", "<eclipse> (public license|org legal epl)", "1.0 2.0"),
    ("edl", "<eclipse> distribution license", "1.0"),
    ("cpl", "<common> public license", "1.0"),
    ("cpal", "common public <attribution> license", "1.0"),
    ("cddl", "common development and <distribution> license( cddl)?", "1.1 1.0"),
    ("cddl", "<cddl>", "1.1 1.0"),
    ("eupl", "<european> union public license", "1.1 1.2 1.0"),
    ("eupl", "<eupl>", "1.1 1.2 1.0"),
    ("cecill", "<cecill>( free software)?( license)?", "1.1 2.1 2.0"),
    ("artistic", "<artistic> license", "1.0 2.0"),
    ("afl", "<academic> free license", "2.1 2.0 3.0"),
    ("osl", "open <software> license", "2.1 2.0 3.0"),
    ("ecl", "<educational> community license", "1.0 2.0"),
    ("bsl", "<boost> software license", "1.0"),
    ("busl", "<business> source license", "1.1"),
    ("sspl", "<server> side public license", "1.0"),
    ("elastic", "<elastic> license", "2.0"),
    ("fsl", "<functional> source license", "1.1"),
    ("upl", "universal <permissive> license", "1.0"),
    ("ofl", "(sil )?open <font> license", "1.1 1.0"),
    ("ufl", "<ubuntu> font license", "1.0"),
    ("lppl", "<latex> project public license", "1.2 1.3 1.3c"),
    ("apsl", "<apple> public source license", "1.2 2.0"),
    ("ipl", "<ibm> public license", "1.0"),
    ("spl", "<sun> public license", "1.0"),
    ("sissl", "sun industry <standards> source license", "1.1 1.2"),
    ("lpl", "<lucent> public license", "1.02 1.0"),
    ("qpl", "<q> public license", "1.0"),
    ("zpl", "<zope> public license( zpl)?", "2.1 2.0"),
    ("erlpl", "<erlang> public license", "1.1"),
    ("oldap", "<openldap> public license", "2.8"),
    ("rpl", "<reciprocal> public license", "1.1 1.5"),
    ("rpsl", "<realnetworks> public source license", "1.0"),
    ("nasa", "<nasa> open source agreement", "1.3"),
    ("php", "<php> license", "3.01 3.0"),
    ("python", "<python> (software foundation )?license", "2.0"),
    ("mulanpsl", "<mulan> (psl|permissive software license)", "1.0 2.0"),
    ("cern-ohl", "<cern> (ohl|open hardware license)", "1.1 1.2 2.0"),
    ("shl", "<solderpad> hardware license", "0.51 2.1 2.0"),
    ("cal", "cryptographic <autonomy> license", "1.0"),
    ("hippocratic", "<hippocratic> license", "2.1 3.0"),
    ("odbl", "open <database> license( odbl)?", "1.0"),
    ("odbl", "<odbl>", "1.0"),
    ("odc-by", "open data <commons> attribution license", "1.0"),
    ("pddl", "public domain <dedication> and license", "1.0"),
    (
        "cdla-permissive",
        "(cdla|community data license agreement) <permissive>",
        "1.0 2.0",
    ),
    ("cdla-sharing", "(cdla|community data license agreement) <sharing>", "1.0"),
    ("ogl", "open <government> license", "1.0 2.0 3.0"),
    ("opl-uk", "open <parliament> license", "3.0"),
    ("nlod", "<norwegian> license for open government data", "1.0 2.0"),
    ("etalab", "license <ouverte>( open license)?", "1.0 2.0"),
    ("dl-de-by", "<datenlizenz> deutschland( –)? namensnennung( –)?", "2.0"),
    ("dl-de-zero", "<datenlizenz> deutschland( –)? zero( –)?", "2.0"),
    ("iodl", "<italian> open data license", "1.0 2.0"),
    ("lal", "free <art> license", "1.2 1.3"),
    ("lal", "license art <libre>", "1.2 1.3"),
    ("opubl", "open <publication> license", "1.0"),
    ("open-game", "open <game|gaming> license", "1.0a 1.0"),
    ("cc0", "<cc0>", "1.0"),
    ("cc0", "creative <commons> zero", "1.0"),
    ("cc0", "<creativecommons> org publicdomain zero", "1.0"),
    ("cc-pdm", "<creativecommons> org publicdomain mark", "1.0"),
    ("cc-pdm", "public <domain> mark", "1.0"),
)

# Unversioned licenses, and aliases that combine the name and version.
LICENSE_NAME_PATTERNS = (
    ("mit-0", "<mit> no attribution"),
    ("mit", "<mit|expat> (x11 |style |open source )?licensed?"),
    (
        "mit",
        "(licensed|released|distributed|available) under (the terms of )?(the )?<mit>",
    ),
    ("mit", "licenses? <mit>"),
    ("x11", "<x11> license"),
    ("bsd-2-clause", "<bsd> (2|two) clause"),
    ("bsd-2-clause", "((2|two) clause|simplified) <bsd>( license)?"),
    ("bsd-2-clause", "<freebsd> license"),
    ("bsd-3-clause", "<bsd> (3|three) clause"),
    ("bsd-3-clause", "((3|three) clause|new|modified|revised) <bsd>( license)?"),
    ("bsd-4-clause", "<bsd> (4|four) clause"),
    ("bsd-4-clause", "((4|four) clause|original) <bsd> license"),
    ("0bsd", "<bsd> zero clause"),
    ("0bsd", "zero clause <bsd>( license)?"),
    ("bsd", "<bsd> (style |like )?licensed?"),
    ("apache-2.0", "<apache> (v ?)?2( 0)? licensed?"),
    ("apache-2.0", "(license|licensed under( the)?) <apache> 2 0"),
    ("gpl-2.0", "(gnu )?<gplv2|gpl2>"),
    ("gpl-3.0", "(gnu )?<gplv3|gpl3>"),
    ("lgpl-2.1", "(gnu )?<lgplv2|lgpl2> 1"),
    ("lgpl-2.0", "(gnu )?<lgplv2|lgpl2>"),
    ("lgpl-3.0", "(gnu )?<lgplv3|lgpl3>"),
    ("agpl-3.0", "(gnu )?<agplv3|agpl3>"),
    ("gpl", "license publique générale <gnu>"),
    ("gpl", "licencia pública general (de )?<gnu>"),
    ("mpl-2.0", "<mpl> (v ?)?2 0"),
    ("mpl-1.1", "<mpl> (v ?)?1 1"),
    ("isc", "<isc> licensed?"),
    ("zlib", "<zlib> (libpng )?license"),
    ("libpng", "<libpng> license"),
    ("unlicense", "the <unlicense>"),
    ("unlicense", "<unlicense> org"),
    ("wtfpl", "<wtfpl>"),
    ("beerware", "<beer> ware license"),
    ("ms-pl", "<microsoft> public license"),
    ("ms-rl", "<microsoft> reciprocal license"),
    ("ncsa", "<ncsa> open source license"),
    ("postgresql", "<postgresql> license"),
    ("openssl", "<openssl|ssleay> license"),
    ("sleepycat", "<sleepycat> (public )?license"),
    ("ruby", "<ruby> license"),
    ("vim", "<vim> license"),
    ("curl", "<curl> license"),
    ("ftl", "<freetype> (project )?license"),
    ("imagemagick", "<imagemagick> license"),
    ("icu", "<icu> license"),
    ("unicode", "<unicode> (inc )?license"),
    ("w3c", "<w3c> (software |document )(notice and |and document )?license"),
    ("perl", "under the same terms as <perl> itself"),
    ("cecill-b", "<cecill> b"),
    ("cecill-c", "<cecill> c"),
    ("blueoak-1.0.0", "blue <oak> model license"),
    ("polyform-noncommercial", "<polyform> noncommercial"),
    ("polyform-shield", "<polyform> shield"),
    ("polyform-small-business", "<polyform> small business"),
    ("commons-clause", "<commons> clause"),
    ("openrail", "<openrail>"),
    ("openrail", "<creativeml|bigscience|bigcode> open rail"),
    ("llama", r"<llama> (\d ){1,2}community license"),
    ("classpath-exception", "<classpath> exception"),
    ("gcc-exception", "<gcc> runtime library exception"),
    ("llvm-exception", "<llvm> exceptions?"),
    ("ogl-canada", "open government license( –)? <canada>"),
    ("gutenberg", "project <gutenberg> (tm )?license"),
)

# Rights statements that do not name a specific license.
RIGHTS_STATEMENT_PATTERNS = (
    ("reserved", r"(copyright|©)( \S+){1,12}? all rights <reserved>"),
    ("reserved", "tous <droits> r(é|É|e)serv(é|É|e)s"),
    ("reserved", "alle rechte <vorbehalten>"),
    ("reserved", "todos los derechos <reservados>"),
    ("reserved", "<reservados> todos los derechos"),
    ("reserved", "todos os direitos <reservados>"),
    ("reserved", "tutti i diritti (sono )?<riservati>"),
    ("reserved", "alle rechten <voorbehouden>"),
    ("reserved", "<wszelkie> prawa zastrzeżone"),
    ("reserved", "(В|в)се права <защищены>"),
    ("reserved", r"no part of this \S+ may be <reproduced>"),
    ("reserved", "may not be published broadcast <rewritten> or redistributed"),
    (
        "reserved",
        r"<unauthorized|unauthorised> (copying|reproduction|distribution)( \S+){0,8}? prohibited",
    ),
    ("reserved", r"reproduction( \S+){0,6}? <interdite>"),
    ("reserved", r"<nachdruck>( \S+){0,4}? (verboten|nur mit)"),
    ("reserved", "<prohibida> (su|la) reproducción"),
    ("proprietary", "<proprietary> and confidential"),
    ("proprietary", "confidential and <proprietary>"),
    ("proprietary", "end user license <agreement>"),
    ("non-commercial", "for (personal (and )?)?non <commercial> (use|purposes) only"),
    ("non-commercial", "not for <commercial> use"),
    ("non-commercial", "for <research|educational|academic> (use|purposes) only"),
    (
        "no-ai-training",
        "(may|must|shall) not be used (to|for) <train|training> (ai|artificial|machine learning)",
    ),
    ("no-ai-training", r"reserved including( \S+){1,4}? text and data <mining>"),
    ("no-ai-training", "<noai|noimageai>"),
    ("public-domain", "(released|placed|dedicated) (in|into|to) the public <domain>"),
    (
        "public-domain",
        "this (work|file|text|code|image|document) is in the public <domain>",
    ),
    ("public-domain", "no known <copyright> restrictions"),
    ("public-domain", "no rights <reserved>"),
    ("public-domain", "<gemeinfrei>"),
    ("crown-copyright", "<crown> copyright"),
    ("cc", "creative <commons> (license|lizenz)"),
    ("cc", "(license|licencia) creative <commons>"),
    ("cc", "some rights <reserved>"),
)

# Full-name patterns for the conditions that a Creative Commons license can add to attribution.
CC_CONDITIONS = {
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(s|atives|ative works)",
}
CC_VARIANTS = ("by nc sa", "by nc nd", "by nc", "by sa", "by nd", "by")
CC_VERSIONS = "1.0 2.5 2.0 3.0 4.0"


def _generate_cc_families() -> Iterator[tuple[str, str, str]]:
    for variant in CC_VARIANTS:
        conditions_pattern = "".join(
            f" {CC_CONDITIONS[condition]}" for condition in variant.split()[1:]
        )
        for name_pattern in (
            f"<cc> {variant}",
            f"creative <commons> (attribution{conditions_pattern}|{variant})",
            f"<creativecommons> org licenses {variant}",
        ):
            yield f"cc-{variant.replace(' ', '-')}", name_pattern, CC_VERSIONS


def _generate_rules() -> Iterator[LicenseRule]:
    families = (*LICENSE_FAMILIES, *_generate_cc_families())
    optional_suffix = (
        "( license)?( as published by the free software foundation( either)?)?"
    )
    versioned_patterns = [
        (
            f"{family}-{version}",
            f"{name_pattern}{optional_suffix} {VERSION_PREFIX}{re.sub(r'[.]0$', '( 0)?', version).replace('.', ' ')}",
        )
        for family, name_pattern, versions in families
        for version in versions.split()
    ]
    spdx_patterns = [
        (label, f"<spdx> license identifier {re.sub('[-.]', ' ', label)}")
        for label in dict.fromkeys(
            label for label, _ in (*versioned_patterns, *LICENSE_NAME_PATTERNS)
        )
    ]
    for priority, patterns in (
        (TAG, spdx_patterns),
        (WORDING, LICENSE_TEXT_PATTERNS),
        (VERSIONED_NAME, versioned_patterns),
        (
            NAME,
            [
                *LICENSE_NAME_PATTERNS,
                *((family, name_pattern) for family, name_pattern, _ in families),
            ],
        ),
        (STATEMENT, RIGHTS_STATEMENT_PATTERNS),
        (PHRASE, BASE_PHRASES),
    ):
        yield from (
            LicenseRule(label, pattern, priority) for label, pattern in patterns
        )


RULES = tuple(_generate_rules())
