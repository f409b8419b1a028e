"""Signatures of software and content licences, in order of precedence.

Patterns meet text as lower-case words with single blanks, so "CC BY-SA 4.0"
reads "cc by sa 4 0".  Each line has the label, a keyword that any match holds,
and a pattern.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

# Names that tell a licence wherever they stand.
NAMES = """
agpl-3.0 | affero | gnu affero general public licen[cs]e(?: (?:version|v) ?3(?: 0)?)?
agpl-3.0 | agpl | (?:gnu )?agpl ?(?:v ?)?3(?: 0)?(?: only| or later)?
agpl-3.0 | agpl | (?:gnu )?agpl
lgpl-3.0 | lesser | gnu lesser general public licen[cs]e (?:version|v) ?3(?: 0)?
lgpl-2.1 | lesser | gnu lesser general public licen[cs]e (?:version|v) ?2 1
lgpl-2.0 | library general | gnu library general public licen[cs]e(?: (?:version|v) ?2(?: 0)?)?
lgpl | lesser | (?:gnu )?lesser general public licen[cs]e
lgpl-3.0 | lgpl | (?:gnu )?lgpl ?(?:v ?)?3(?: 0)?(?: only| or later)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl ?(?:v ?)?2 1(?: only| or later)?
lgpl-2.0 | lgpl | (?:gnu )?lgpl ?(?:v ?)?2(?: 0)?(?: only| or later)?
lgpl | lgpl | (?:gnu )?lgpl
gfdl | documentation licen | gnu free documentation licen[cs]e
gfdl | gfdl | (?:gnu )?gfdl(?: ?v?1 [123])?
gpl-3.0 | general public licen | gnu general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version|v) ?3(?: 0)?
gpl-2.0 | general public licen | gnu general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version|v) ?2(?: 0)?
gpl-1.0 | general public licen | gnu general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version|v) ?1(?: 0)?
gpl | general public licen | gnu general public licen[cs]e
gpl-3.0 | gpl | (?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?
gpl-2.0 | gpl | (?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?(?: only| or later)?
gpl | gnu gpl | gnu gpl
gpl | the gpl | the gpl
apache-2.0 | apache | apache (?:software |public )?licen[cs]e (?:version |v ?)?2(?: 0)?
apache-2.0 | apache | apache (?:version |v ?)?2 0
apache-2.0 | asl 2 0 | asl 2 0
apache-1.1 | apache | apache (?:software )?licen[cs]e (?:version |v ?)?1 1
apache-1.0 | apache | apache (?:software )?licen[cs]e (?:version |v ?)?1 0
apache | apache | apache (?:software )?licen[cs]e
mit-0 | mit no attribution | mit no attribution(?: licen[cs]e)?
mit | mit licen | mit licen[cs]e
mit | mit x11 | mit x11(?: licen[cs]e)?
mit | expat licen | expat licen[cs]e
x11 | x11 licen | x11 licen[cs]e
bsd-4-clause | bsd 4 clause | bsd 4 clause(?: licen[cs]e)?
bsd-4-clause | clause bsd | (?:4|four) clause bsd(?: licen[cs]e)?
bsd-4-clause | original bsd | original bsd(?: licen[cs]e)?
bsd-3-clause | bsd 3 clause | bsd 3 clause(?: licen[cs]e)?
bsd-3-clause | clause bsd | (?:3|three) clause bsd(?: licen[cs]e)?
bsd-3-clause | bsd licen | (?:new|modified|revised) bsd licen[cs]e
bsd-2-clause | bsd 2 clause | bsd 2 clause(?: licen[cs]e)?
bsd-2-clause | clause bsd | (?:2|two) clause bsd(?: licen[cs]e)?
bsd-2-clause | bsd licen | (?:simplified|freebsd) bsd licen[cs]e
bsd-1-clause | bsd 1 clause | bsd 1 clause(?: licen[cs]e)?
bsd-1-clause | clause bsd | (?:1|one) clause bsd(?: licen[cs]e)?
0bsd | clause bsd | zero clause bsd(?: licen[cs]e)?
0bsd | 0bsd | 0bsd
bsd | bsd licen | bsd licen[cs]e
bsd | bsd style licen | bsd style licen[cs]e
isc | isc licen | isc licen[cs]e
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng licen | libpng licen[cs]e
bsl-1.0 | boost software licen | boost software licen[cs]e(?: (?:version )?1 0)?
busl-1.1 | business source licen | business source licen[cs]e(?: (?:version )?1 1)?
mpl-2.0 | mozilla public licen | mozilla public licen[cs]e (?:version |v ?)?2 0
mpl-1.1 | mozilla public licen | mozilla public licen[cs]e (?:version |v ?)?1 1
mpl-1.0 | mozilla public licen | mozilla public licen[cs]e (?:version |v ?)?1 0
mpl | mozilla public licen | mozilla public licen[cs]e
epl-2.0 | eclipse public licen | eclipse public licen[cs]e (?:version |v ?)?2 0
epl-1.0 | eclipse public licen | eclipse public licen[cs]e (?:version |v ?)?1 0
epl | eclipse public licen | eclipse public licen[cs]e
edl-1.0 | eclipse distribution licen | eclipse distribution licen[cs]e(?: (?:version |v ?)?1 0)?
cddl-1.1 | common development | common development and distribution licen[cs]e (?:cddl )?(?:version |v ?)?1 1
cddl-1.0 | common development | common development and distribution licen[cs]e (?:cddl )?(?:version |v ?)?1 0
cddl | common development | common development and distribution licen[cs]e
cpl | common public licen | common public licen[cs]e
cpal-1.0 | common public attribution licen | common public attribution licen[cs]e
ipl-1.0 | ibm public licen | ibm public licen[cs]e
ms-pl | microsoft public licen | microsoft public licen[cs]e
ms-rl | microsoft reciprocal licen | microsoft reciprocal licen[cs]e
eupl | european union public licen | european union public licen[cs]e
cecill | cecill | cecill(?: [abc])? licen[cs]e
artistic-2.0 | artistic licen | artistic licen[cs]e (?:version )?2 0
artistic-1.0 | artistic licen | artistic licen[cs]e (?:version )?1 0
artistic | artistic licen | artistic licen[cs]e
python-2.0 | python software foundation licen | python software foundation licen[cs]e
psf-2.0 | psf licen | psf licen[cs]e
php-3.01 | php licen | php licen[cs]e (?:version |v ?)?3 01
php | php licen | php licen[cs]e
ruby | ruby licen | ruby licen[cs]e
postgresql | postgresql licen | postgresql licen[cs]e
openssl | openssl licen | openssl licen[cs]e
vim | vim licen | vim licen[cs]e
w3c | w3c | w3c software (?:notice and|and document) licen[cs]e
ncsa | ncsa | (?:university of illinois )?ncsa open source licen[cs]e
afl-3.0 | academic free licen | academic free licen[cs]e (?:version |v ?)?3 0
afl | academic free licen | academic free licen[cs]e
osl-3.0 | open software licen | open software licen[cs]e (?:version |v ?)?3 0
osl | open software licen | open software licen[cs]e
ecl-2.0 | educational community licen | educational community licen[cs]e
upl-1.0 | universal permissive licen | universal permissive licen[cs]e
sspl-1.0 | server side public licen | server side public licen[cs]e
elastic-2.0 | elastic licen | elastic licen[cs]e (?:version |v ?)?2 0
elastic | elastic licen | elastic licen[cs]e
blueoak-1.0.0 | blue oak | blue oak model licen[cs]e
mulan-psl-2.0 | mulan | mulan permissive software licen[cs]e
json | json licen | json licen[cs]e
beerware | beerware licen | beerware licen[cs]e
beerware | beer ware licen | beer ware licen[cs]e
lppl | latex project | latex project public licen[cs]e
qpl-1.0 | q public licen | q public licen[cs]e
sleepycat | sleepycat licen | sleepycat licen[cs]e
openrail | openrail | (?:bigscience |creativeml )?openrail(?: m)?(?: licen[cs]e)?
llama | llama | llama (?:[234] )?(?:[123] )?community licen[cs]e
ofl-1.1 | open font licen | (?:sil )?open font licen[cs]e(?: (?:version )?1 1)?
unlicense | unlicense | the unlicense
wtfpl | wtfpl | wtfpl
odbl | database licen | open (?:data commons open )?database licen[cs]e
odc-by | commons attribution licen | open data commons attribution licen[cs]e
pddl | public domain dedication | public domain dedication and licen[cs]e
ogl-uk | open government licen | open government licen[cs]e
etalab | licence ouverte | licence ouverte(?: etalab)?
etalab | etalab open licen | etalab open licen[cs]e
cc-by-nc-nd | cc by | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | cc by | cc by nc sa(?: [1-4] [05])?
cc-by-nc | cc by | cc by nc(?: [1-4] [05])?
cc-by-nd | cc by | cc by nd(?: [1-4] [05])?
cc-by-sa | cc by | cc by sa(?: [1-4] [05])?
cc-by | cc by | cc by(?: [1-4] [05])?
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike
cc-by-nc | creative commons | creative commons attribution non ?commercial
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative)?s
cc-by-sa | creative commons | creative commons attribution share ?alike
cc-by | creative commons | creative commons attribution
cc-by-nc-nd | creativecommons org | creativecommons org licenses by nc nd
cc-by-nc-sa | creativecommons org | creativecommons org licenses by nc sa
cc-by-nc | creativecommons org | creativecommons org licenses by nc
cc-by-nd | creativecommons org | creativecommons org licenses by nd
cc-by-sa | creativecommons org | creativecommons org licenses by sa
cc-by | creativecommons org | creativecommons org licenses by
cc0-1.0 | creativecommons org | creativecommons org publicdomain zero
cc0-1.0 | cc0 | cc0(?: 1 0)?
cc0-1.0 | creative commons | creative commons zero
apache-2.0 | apache org | apache org licenses license 2 0
mit | opensource org licen | opensource org licen[cs]es? mit
all-rights-reserved | all rights reserved | all rights reserved
proprietary | proprietary and | proprietary and confidential
"""

# Short names and identifiers that tell a licence only where one is declared.
# The word after the first bar stands in every match.
SHORT_NAMES = """
mit-0 | mit | mit 0
mit-cmu | mit | mit cmu
mit | mit | mit
mit | expat | expat
x11 | x11 | x11
gpl | gpl | gpl
gpl-1.0 | gpl | gpl ?v?1(?: 0)?(?: only| or later)?
apache-1.0 | apache | apache 1 0
apache-1.1 | apache | apache 1 1
apache-2.0 | apache | apache ?v?2
apache | apache | apache
bsd-4-clause | bsd | bsd 4 clause(?: uc)?
bsd-3-clause | bsd | bsd ?3(?: clause(?: clear| lbnl)?)?
bsd-2-clause | bsd | bsd ?2(?: clause(?: patent| views)?)?
bsd-3-clause | bsd | (?:new|modified|revised) bsd
bsd-2-clause | bsd | simplified bsd
bsd | bsd | bsd
isc | isc | isc
zlib | zlib | zlib(?: acknowledgement)?
libpng | libpng | libpng(?: 2 0)?
bsl-1.0 | bsl | bsl 1 0
bsl-1.0 | boost | boost(?: 1 0)?
busl-1.1 | busl | busl 1 1
mpl-2.0 | mpl | mpl ?(?:v ?)?2(?: 0)?(?: no copyleft exception)?
mpl-1.1 | mpl | mpl ?(?:v ?)?1 1
mpl-1.0 | mpl | mpl ?(?:v ?)?1 0
mpl | mpl | mpl
epl-2.0 | epl | epl ?(?:v ?)?2(?: 0)?
epl-1.0 | epl | epl ?(?:v ?)?1(?: 0)?
epl | epl | epl
cddl-1.1 | cddl | cddl ?(?:v ?)?1 1
cddl-1.0 | cddl | cddl ?(?:v ?)?1 0
cddl | cddl | cddl
cpl | cpl | cpl(?: 1 0)?
cpal-1.0 | cpal | cpal 1 0
ipl-1.0 | ipl | ipl 1 0
ms-pl | ms pl | ms pl
ms-rl | ms rl | ms rl
eupl | eupl | eupl(?: ?v?1 [012])?
cecill | cecill | cecill(?: [abc])?(?: [12] [01])?
artistic-2.0 | artistic | artistic 2 0
artistic-1.0 | artistic | artistic 1 0(?: perl| cl8)?
python-2.0 | python | python 2 0(?: 1)?
psf-2.0 | psf | psf(?: 2 0)?
php-3.01 | php | php 3 01
php | php | php 3 0
ruby | ruby | ruby
postgresql | postgresql | postgresql
openssl | openssl | openssl
vim | vim | vim
w3c | w3c | w3c
ncsa | ncsa | ncsa
afl-3.0 | afl | afl 3 0
afl | afl | afl(?: [12] [012])?
osl-3.0 | osl | osl 3 0
osl | osl | osl(?: [12] [01])?
ecl-2.0 | ecl | ecl 2 0
upl-1.0 | upl | upl 1 0
sspl-1.0 | sspl | sspl(?: 1 0)?
elastic-2.0 | elastic | elastic 2 0
blueoak-1.0.0 | blueoak | blueoak 1 0 0
mulan-psl-2.0 | mulanpsl | mulanpsl 2 0
json | json | json
beerware | beerware | beerware
lppl | lppl | lppl(?: 1 [0123]c?)?
qpl-1.0 | qpl | qpl 1 0
sleepycat | sleepycat | sleepycat
hpnd | hpnd | hpnd
ntp | ntp | ntp
curl | curl | curl
icu | icu | icu
unicode | unicode | unicode (?:3 0|dfs 201[56])
ofl-1.1 | ofl | (?:sil )?ofl(?: 1 [01])?
unlicense | unlicense | unlicense
odbl | odbl | odbl(?: 1 0)?
odc-by | odc by | odc by(?: 1 0)?
pddl | pddl | pddl(?: 1 0)?
cdla-permissive | cdla | cdla permissive [12] 0
cdla-sharing | cdla | cdla sharing 1 0
ogl-uk | ogl | ogl uk [123] 0
etalab | etalab | etalab 2 0
"""

# Distinctive sentences of the licence texts themselves.
SENTENCES = """
mit-0 | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
bsl-1.0 | permission is hereby | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
mit | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy of this software
json | for good not evil | the software shall be used for good not evil
x11 | except as contained in | except as contained in this notice the name of (?:the )?x consortium shall not be used in advertising
isc | with or without fee | permission to use copy modify (?:and )?(?:or )?distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | with or without fee | permission to use copy modify (?:and )?(?:or )?distribute this software for any purpose with or without fee is hereby granted the software is provided
postgresql | without a written agreement | for any purpose without fee and without a written agreement is hereby granted
hpnd | its documentation for any purpose | permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation for any purpose (?:and )?(?:without fee )?is hereby granted
zlib | this software must not be misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib | altered source versions | altered source versions must be plainly marked as such
unlicense | free and unencumbered | this is free and unencumbered software released into the public domain
wtfpl | you just do what | you just do what the fuck you want to
beerware | buy me a beer | you can buy me a beer in return
bsd-4-clause | all advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledg?e?ment
bsd-3-clause | endorse or promote products | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-2-clause | redistributions in binary | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution this software is provided
bsd | redistributions of source | redistributions of source code must retain the above copyright notice
apache-2.0 | perpetual worldwide | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of
apache-2.0 | except in compliance | you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0
gpl-3.0 | free copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
gpl-2.0 | take away your freedom | the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license is intended to guarantee your freedom to share and change free software
agpl-3.0 | free copyleft | the gnu affero general public license is a free copyleft license for software and other kinds of works
lgpl-3.0 | incorporates the terms | this version of the gnu lesser general public license incorporates the terms and conditions of version 3
lgpl-2.1 | successor of the gnu library | this is the first released version of the lesser gpl it also counts as the successor of the gnu library public license
gfdl | functional and useful document | make a manual textbook or other functional and useful document free
mpl-2.0 | this source code form | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | subject to the mozilla | the contents of this file are subject to the mozilla public license version 1 1
epl | accompanying program | the accompanying program is provided under the terms of this eclipse public license
cddl | subject to the terms of the common | the contents of this file are subject to the terms of the common development and distribution license
artistic-2.0 | artistic control | the copyright holder maintains some artistic control over the development of that package
artistic-1.0 | semblance of artistic | the copyright holder maintains some semblance of artistic control
ofl-1.1 | may be sold by itself | neither the font software nor any of its individual components in original or modified versions may be sold by itself
ms-pl | if you use the software you accept | if you use the software you accept this license if you do not accept the license do not use the software
python-2.0 | python software foundation | this license agreement is between the python software foundation psf and the individual or organization
openssl | openssl toolkit | this product includes software developed by the openssl project for use in the openssl toolkit
upl-1.0 | licensable by each licensor | any and all copyright rights owned or freely licensable by each licensor hereunder covering either i the unmodified software
cc0-1.0 | associated a work with this deed | the person who associated a work with this deed has dedicated the work to the public domain
cc0-1.0 | affirmer | affirmer hereby overtly fully permanently irrevocably and unconditionally waives
fsf-all-permissive | are permitted in any medium | copying and distribution of this file with or without modification are permitted in any medium without royalty
public-domain | public domain | (?:released into|placed in|dedicated to|is in) the public domain
proprietary | prior written permission of | no part of this (?:publication|book|work|document) may be reproduced (?:[a-z]{1,20} ){0,40}without the prior written permission of
proprietary | strictly prohibited | unauthori[sz]ed copying of this file via any medium is strictly prohibited
"""

_VERBS = ("licensed", "released", "distributed", "published", "available", "provided", "shared", "covered")
_GRANT = f"(?:{'|'.join(_VERBS)}) (?:to you )?(?:under|by) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?"
_IDENTIFIER = "spdx license identifier"

# How a licence is stated, from the plainest grant to a mere mention, with the
# certainty that the text is really under it and a fragment of every such statement.
STATEMENTS = [
    (f"{_IDENTIFIER} {{name}}", 1.0, _IDENTIFIER),
    (f"{_GRANT}{{name}}", 1.0, ""),
    ("(?:subject to|under|governed by) (?:the )?terms (?:and conditions )?of (?:the )?{name}", 0.9, "terms "),
    ("(?:see|read|copy of) (?:the )?{name}", 0.7, ""),
    ("{name}", 0.5, ""),
]

# How a short name is declared.  "Published by MIT" names a publisher, so a grant has
# to say "under".  An identifier may follow others in an expression such as "MIT OR Apache-2.0".
DECLARATIONS = [
    (f"{_IDENTIFIER} {{name}}", 1.0, _IDENTIFIER),
    (f"(?={{name}} )(?<= {_IDENTIFIER} [a-z0-9 ]{{{{1,80}}}} (?:or|and) ){{name}}", 1.0, _IDENTIFIER),
    (f"{_GRANT.replace('(?:under|by)', 'under')}{{name}}", 1.0, "under "),
    ("licen[cs]e {name}", 0.9, "licen"),
    ("{name} licen[cs]ed?", 0.5, "licen"),
]


def _lines(table: str) -> list[tuple[str, ...]]:
    return [tuple(part.strip() for part in line.split("|", 2)) for line in table.strip().splitlines()]


def signature_rules() -> dict[str, list[tuple[int, str, str, str, float]]]:
    """Priority, label, context, pattern and certainty of every rule by keyword; a lower priority wins.

    What a rule matches holds the keyword at the start of a word, and the context.
    """
    forms = [("{name}", 0.9, "", SENTENCES), *((*form, NAMES) for form in STATEMENTS), *((*form, SHORT_NAMES) for form in DECLARATIONS)]
    stated = [
        (keyword, label, context, f" {form.format(name=f'(?:{name})')}(?= )", sure)
        for form, sure, context, names in forms for label, keyword, name in _lines(names)]
    rules: dict[str, list[tuple[int, str, str, str, float]]] = {}
    for priority, (keyword, *rule) in enumerate(stated):
        rules.setdefault(keyword, []).append((priority, *rule))
    return rules


def telling_pattern(phrases: Iterable[str]) -> str:
    """A pattern that finds a word start in every text that a rule or one of the phrases matches.

    Fragments are sorted under their first letter, so that most words are left after one look.
    """
    declared = {"licen", *(f"{verb} {link}" for verb in _VERBS for link in ("under", "to you under"))}
    every = sorted({keyword for _, keyword, _ in _lines(NAMES) + _lines(SENTENCES)} | declared | {*phrases})
    needed = [f for f in every if not any(other != f and f" {other}" in f" {f}" for other in every)]
    return f" (?:{'|'.join(f'{letter}(?:{'|'.join(f[1:] for f in some)})' for letter, some in groupby(needed, itemgetter(0)))})"
