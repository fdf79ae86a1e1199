"""License detection rules, ordered from highest to lowest priority.

Each table line has the format ``label : keywords : pattern``. The pattern is a regular expression matched against the
text's lowercased words joined by single spaces, so "GPL-2.0+" is normalized to ``gpl 2 0``. It is evaluated only if the
text contains one of the keywords. In a pattern, ``license`` also matches "licence", ``~`` matches up to eight arbitrary
words, and ``#`` matches an optional "version" or "v" before a number.
"""

import re
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license detection rule. A rule without a label identifies no license and only suppresses overlapping matches."""

    label: str | None
    priority: int
    confidence: float
    keywords: tuple[str, ...]
    pattern: str


def parse_rules(table: str, priority: int, confidence: float) -> list[LicenseRule]:
    """Parse a rule table in the format described in the module docstring. The label ``-`` is parsed as ``None``."""
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = re.split(" +: ", line)
        keywords = (
            *keywords.split(),
            *(
                word.replace("nse", "nce")
                for word in keywords.split()
                if "license" in word
            ),
        )
        pattern = pattern.replace("license", "licen[cs]e").replace(
            " ~", "(?: [^ ]+){0,8}?"
        )
        pattern = pattern.replace("#", "(?:version |v ?)?")
        rules.append(
            LicenseRule(
                None if label == "-" else label, priority, confidence, keywords, pattern
            )
        )
    return rules


# False positives to suppress: negations, comparisons and unrelated uses of the same words.
_NON_GRANT_RULES = """
- : licensed released distributed : (not|never|no longer) (licensed|released|distributed) under ~ license
- : incompatible compatible : (in)?compatible with the ~ license
- : incompatible compatible : [al]?gpl(v[23])? (in)?compatible
- : unlike : unlike the ~ license
- : domain : (not|never|no longer) in the public domain
- : domain : public domain (name|names|registry|registrar|suffix)
- : reserved : (not|instead of) all rights reserved
"""

_SPDX_TAG_RULES = """
mit          : spdx : spdx license identifier mit
mit-0        : spdx : spdx license identifier mit 0
apache-1.1   : spdx : spdx license identifier apache 1 1
apache-2.0   : spdx : spdx license identifier apache 2 0
gpl-1.0      : spdx : spdx license identifier gpl 1 0( only| or later)?
gpl-2.0      : spdx : spdx license identifier gpl 2 0( only| or later)?
gpl-3.0      : spdx : spdx license identifier gpl 3 0( only| or later)?
lgpl-2.0     : spdx : spdx license identifier lgpl 2 0( only| or later)?
lgpl-2.1     : spdx : spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0     : spdx : spdx license identifier lgpl 3 0( only| or later)?
agpl-3.0     : spdx : spdx license identifier agpl 3 0( only| or later)?
gfdl         : spdx : spdx license identifier gfdl 1 [123]
0bsd         : spdx : spdx license identifier 0bsd
bsd-2-clause : spdx : spdx license identifier bsd 2 clause
bsd-3-clause : spdx : spdx license identifier bsd 3 clause
bsd-4-clause : spdx : spdx license identifier bsd 4 clause
isc          : spdx : spdx license identifier isc
mpl-1.1      : spdx : spdx license identifier mpl 1 1
mpl-2.0      : spdx : spdx license identifier mpl 2 0
epl-1.0      : spdx : spdx license identifier epl 1 0
epl-2.0      : spdx : spdx license identifier epl 2 0
cddl         : spdx : spdx license identifier cddl 1 [01]
eupl         : spdx : spdx license identifier eupl 1 [012]
boost        : spdx : spdx license identifier bsl 1 0
busl         : spdx : spdx license identifier busl 1 1
zlib         : spdx : spdx license identifier zlib
unlicense    : spdx : spdx license identifier unlicense
cc0          : spdx : spdx license identifier cc0 1 0
artistic     : spdx : spdx license identifier artistic [12] 0
ofl          : spdx : spdx license identifier ofl 1 [01]
psf          : spdx : spdx license identifier (psf|python) 2 0
postgresql   : spdx : spdx license identifier postgresql
ms-pl        : spdx : spdx license identifier ms pl
ncsa         : spdx : spdx license identifier ncsa
upl          : spdx : spdx license identifier upl 1 0
sspl         : spdx : spdx license identifier sspl 1 0
custom       : spdx : spdx license identifier licenseref [^ ]+
"""

# Phrases from the license texts and their standard headers.
_LICENSE_TEXT_RULES = """
mit          : hereby : permission is hereby granted free of charge to any person obtaining a copy of this software
mit          : substantial : permission notice shall be included in all copies or substantial portions
ofl          : font : permission is hereby granted free of charge to any person obtaining a copy of the font software
boost        : organization : permission is hereby granted free of charge to any person or organization obtaining
unicode      : unicode : to any person obtaining a copy of the unicode data files
ncsa         : deal : to deal with the software without restriction
isc          : fee : for any purpose with or without fee is hereby granted provided that
0bsd         : fee : for any purpose with or without fee is hereby granted the software is provided
postgresql   : fee : for any purpose without fee and without a written agreement is hereby granted
hpnd         : fee : its documentation for any purpose and without fee is hereby granted
bsd          : redistribution : redistribution and use in source and binary forms with or without modification
bsd-3-clause : endorse : neither the name of ~ nor the names of its contributors may be used to endorse
bsd-4-clause : advertising : all advertising materials mentioning features or use of this software
apache-2.0   : asf : licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0   : apache : apache license version 2 0 january 2004
gpl-2.0      : gnu : gnu general public license as published by the free software foundation (either )?version 2
gpl-3.0      : gnu : gnu general public license as published by the free software foundation (either )?version 3
lgpl-2.0     : gnu : gnu library general public license as published by ~ version 2
lgpl-2.1     : lesser : lesser general public license as published by ~ version 2 1
lgpl-3.0     : lesser : lesser general public license as published by ~ version 3
agpl-3.0     : affero : affero general public license as published by ~ version 3
gfdl         : invariant : with no invariant sections no front cover texts
fsfap        : royalty : are permitted in any medium without royalty provided the copyright notice
mpl-2.0      : mpl : if a copy of the mpl was not distributed with this file
mpl-1.1      : mozilla : contents of this file are subject to the mozilla public license version 1 1
zlib         : misrepresented : the origin of this software must not be misrepresented
unlicense    : unencumbered : free and unencumbered software released into the public domain
cc0          : waived : has waived all copyright and related or neighbou?ring rights
beerware     : beer : you think this stuff is worth it you can buy me a beer
json         : evil : the software shall be used for good not evil
blessing     : blessing : in place of a legal notice here is a blessing
openssl      : openssl : includes software developed by the openssl project
proprietary  : unauthorized unauthorised : unauthori[sz]ed (copying|reproduction|distribution) ~ prohibited
proprietary  : reproduced : no part of this ~ may be reproduced
"""

_URL_RULES = """
apache-2.0   : apache : apache org licenses license 2 0
mit          : opensource : opensource org licenses? mit( license)?
bsd-2-clause : opensource : opensource org licenses? bsd 2 clause
bsd-3-clause : opensource : opensource org licenses? bsd 3 clause
isc          : opensource : opensource org licenses? isc
gpl-2.0      : gnu : gnu org licenses (old licenses )?gpl 2 0
gpl-3.0      : gnu : gnu org licenses gpl 3 0
lgpl-2.1     : gnu : gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0     : gnu : gnu org licenses lgpl 3 0
agpl-3.0     : gnu : gnu org licenses agpl( 3 0)?
gfdl         : gnu : gnu org (licenses|copyleft) fdl
mpl-2.0      : mozilla : mozilla org (en us )?mpl 2 0
epl-1.0      : eclipse : eclipse org legal epl v10
epl-2.0      : eclipse : eclipse org legal epl (2 0|v20)
boost        : boost : boost org license 1 0
ofl          : sil : scripts sil org ofl
unlicense    : unlicense : unlicense org
cc0          : creativecommons : creativecommons org publicdomain zero
public-domain : creativecommons : creativecommons org publicdomain mark
cc-by        : creativecommons : creativecommons org licenses by [1-4]
cc-by-sa     : creativecommons : creativecommons org licenses by sa
cc-by-nd     : creativecommons : creativecommons org licenses by nd
cc-by-nc     : creativecommons : creativecommons org licenses by nc
cc-by-nc-sa  : creativecommons : creativecommons org licenses by nc sa
cc-by-nc-nd  : creativecommons : creativecommons org licenses by nc nd
odbl         : opendatacommons : opendatacommons org licenses odbl
odc-by       : opendatacommons : opendatacommons org licenses by
pddl         : opendatacommons : opendatacommons org licenses pddl
ogl          : nationalarchives : nationalarchives gov uk doc open government license
"""

# License names that specify a version or variant.
_EXACT_NAME_RULES = """
apache-1.1   : apache : apache (software )?license #1 1
apache-2.0   : apache : apache (software )?license #2( 0)?
apache-2.0   : apache : apache #2( 0)? licensed?
apache-2.0   : apache : (lizenz|license|licencia|licenza) apache #2 0|apache lizenz #2 0
gpl-1.0      : general : general public license (gpl )?#1( 0)?
gpl-2.0      : general : general public license (gpl )?#2( 0)?
gpl-3.0      : general : general public license (gpl )?#3( 0)?
gpl-2.0      : gnu : version 2 of the gnu general public license
gpl-3.0      : gnu : version 3 of the gnu general public license
gpl-2.0      : gpl gplv2 gpl2 : gpl ?#2( 0)?
gpl-3.0      : gpl gplv3 gpl3 : gpl ?#3( 0)?
lgpl-2.0     : library : library general public license (lgpl )?#2( 0)?
lgpl-2.0     : lesser : lesser general public license (lgpl )?#2( 0)?
lgpl-2.1     : lesser : lesser general public license (lgpl )?#2 1
lgpl-3.0     : lesser : lesser general public license (lgpl )?#3( 0)?
lgpl-2.1     : lgpl lgplv2 lgpl2 : lgpl ?#2 1
lgpl-3.0     : lgpl lgplv3 lgpl3 : lgpl ?#3( 0)?
agpl-1.0     : affero : affero general public license (agpl )?#1( 0)?
agpl-3.0     : affero : affero general public license (agpl )?#3( 0)?
agpl-3.0     : agpl agplv3 agpl3 : agpl ?#3( 0)?
mit-0        : mit : mit (no attribution|0 license)
0bsd         : bsd : bsd zero clause( license)?|zero clause bsd( license)?
bsd-2-clause : bsd : bsd (2|two) clause|(2|two) clause bsd
bsd-2-clause : bsd freebsd : (simplified bsd|freebsd) license
bsd-3-clause : bsd : bsd (3|three) clause|(3|three) clause bsd
bsd-3-clause : bsd : (new|modified|revised) bsd license
bsd-4-clause : bsd : bsd (4|four) clause|(4|four) clause bsd|original bsd license
mpl-1.1      : mozilla mpl : (mozilla public license|mpl) #1 1
mpl-2.0      : mozilla mpl : (mozilla public license|mpl) #2( 0)?
epl-1.0      : eclipse epl : (eclipse public license|epl) #1 0
epl-2.0      : eclipse epl : (eclipse public license|epl) #2 0
cddl         : cddl : cddl #1 [01]
eupl         : eupl : eupl #1 [012]
cecill-b     : cecill : cecill b
cecill-c     : cecill : cecill c
cc0          : cc0 : cc0 (1 0|license|universal|public domain)|under cc0
cc0          : commons : creative commons (zero|cc0)
cc-by        : cc : cc by ([1-4] [05]|license)|under cc by
cc-by-sa     : cc : (under )?cc by sa
cc-by-nd     : cc : (under )?cc by nd
cc-by-nc     : cc : (under )?cc by nc
cc-by-nc-sa  : cc : (under )?cc by nc sa
cc-by-nc-nd  : cc : (under )?cc by nc nd
cc-by        : commons : creative commons (attribution|namensnennung|atribución|reconocimiento|attribuzione)
cc-by-sa     : commons : creative commons attribution share ?alike
cc-by-nd     : commons : creative commons attribution no ?deriv(s|atives|ative works)
cc-by-nc     : commons : creative commons attribution non ?commercial
cc-by-nc-sa  : commons : creative commons attribution non ?commercial share ?alike
cc-by-nc-nd  : commons : creative commons attribution non ?commercial no ?deriv(s|atives|ative works)
cc-by-sa     : namensnennung : (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nd     : namensnennung : (creative commons )?namensnennung keine bearbeitung(en)?
cc-by-nc     : namensnennung : (creative commons )?namensnennung nicht ?kommerziell
cc-by-sa     : partage : (creative commons )?attribution partage dans les mêmes conditions
cc-by-nc     : commerciale : (creative commons )?attribution pas d.{1,3}utilisation commerciale
cc-by-sa     : atribución reconocimiento : (creative commons )?(atribución|reconocimiento) compartir ?igual
cc-by-nc     : atribución reconocimiento : (creative commons )?(atribución|reconocimiento) no ?comercial
dl-de-by     : datenlizenz : datenlizenz deutschland namensnennung
dl-de-zero   : datenlizenz : datenlizenz deutschland zero
cdla-permissive : cdla community : (cdla|community data license agreement) permissive
cdla-sharing : cdla community : (cdla|community data license agreement) sharing
polyform-nc  : polyform : polyform noncommercial
"""

_GENERIC_NAME_RULES = """
lgpl         : lesser library : (lesser|library) general public license
agpl         : affero : affero (general public license|gpl)
gpl          : gpl : gnu gpl|under the gpl|gpl licensed?
lgpl         : lgpl : gnu lgpl|under the lgpl|lgpl licensed?
agpl         : agpl : gnu agpl|under the agpl|agpl licensed?
gpl          : gnu : license publique générale gnu|licencia pública general (de )?gnu
gpl          : licence : general public licence
gfdl         : gnu gfdl : gnu free documentation license|under the gfdl
mit          : mit : mit (licence|licensed|lizenz)|(sous license|licencia|licenza|licença) mit
mit          : expat x11 : (expat|x11) license
apache       : apache : apache (licence|licensed|lizenz|software license)
bsd          : bsd : bsd (style |like )?(licensed?|lizenz)
isc          : isc : isc licensed?
mpl          : mozilla : mozilla public license
epl          : eclipse : eclipse public license
edl          : eclipse : eclipse distribution license
cddl         : distribution : common development and distribution license
cpl          : common : common public license
cpal         : attribution : common public attribution license
eupl         : european : european union public license
cecill       : cecill : cecill (free software )?license|license cecill
boost        : boost : boost software license
zlib         : zlib : zlib (libpng )?license
artistic     : artistic : (perl|under the|clarified) artistic license|artistic license #[12] 0
artistic     : perl : same terms as perl itself
psf          : python psf : (python software foundation|psf) license
php          : php : php license #3
ruby         : ruby : under (the )?ruby (s )?license
postgresql   : postgresql : postgresql license
openssl      : openssl : openssl license
vim          : vim : vim license
ncsa         : ncsa : ncsa open source license
afl          : academic : academic free license
osl          : software : open software license
ecl          : educational : educational community license
upl          : permissive : universal permissive license
ms-pl        : microsoft : microsoft public license
ms-rl        : microsoft : microsoft reciprocal license
apsl         : apple : apple public source license
ipl          : ibm : ibm public license
npl          : netscape : netscape public license
spl          : sun : sun public license
qpl          : q : q public license
zpl          : zope : zope public license
lppl         : latex : latex project public license
nasa         : nasa : nasa open source agreement
w3c          : w3c : w3c (software|document) (and document )?(notice and )?license
mulan        : mulan : mulan (psl|permissive software license)
blueoak      : oak : blue oak model license
sleepycat    : sleepycat : sleepycat license
ofl          : font : open font license
cern-ohl     : cern : cern (open hardware license|ohl)
wtfpl        : wtfpl : wtfpl
beerware     : beerware beer : beer ?ware license
unlicense    : unlicense : the unlicense
hippocratic  : hippocratic : hippocratic license
sspl         : server : server side public license
busl         : business : business source license
fsl          : functional : functional source license
elastic      : elastic : elastic license
commons-clause : commons : commons clause
openrail     : openrail rail : openrail|open rail m|rail license
odbl         : database odbl : open database license|odbl
odc-by       : commons odc : open data commons attribution license|odc by
pddl         : dedication : public domain dedication and license
ogl          : government : open government license
etalab       : ouverte : license ouverte
free-art     : art : free art license|license art libre
opl          : publication : open publication license
"""

_HINT_RULES = """
cc           : commons : creative commons (license|lizenz)|(license|licencia) creative commons
public-domain : domain : (released|placed|dedicated|is|are) (in|into|to) the public domain
public-domain : gemeinfrei : gemeinfrei
public-domain : domaine dominio : dans le domaine public|de dominio público
all-rights-reserved : reserved : all rights reserved
all-rights-reserved : vorbehalten : alle rechte vorbehalten
all-rights-reserved : droits : tous droits r(é|É|e)serv(é|É|e)s
all-rights-reserved : reservados : todos (los derechos|os direitos) reservados
all-rights-reserved : riservati : tutti i diritti (sono )?riservati
all-rights-reserved : voorbehouden : alle rechten voorbehouden
proprietary  : proprietary : proprietary and confidential|confidential and proprietary
proprietary  : agreement : end user license agreement
non-commercial : commercial noncommercial : for (personal (and )?)?non ?commercial (use|purposes) only
research-only : research : for (academic |non ?commercial )?research (use|purposes) only
no-training  : train training : (may|must) not be used (to train|for training) ~ models?
"""

# Plain names of the three base license families. They have the lowest priority, and every match is always reported.
BASE_PRIORITY = 0
BASE_RULES = (
    LicenseRule("mit", BASE_PRIORITY, 0.7, ("mit",), "mit license"),
    LicenseRule("apache", BASE_PRIORITY, 0.7, ("apache",), "apache license"),
    LicenseRule("gpl", BASE_PRIORITY, 0.7, ("general",), "general public license"),
)

RULES = (
    *parse_rules(_NON_GRANT_RULES, 70, 0.0),
    *parse_rules(_SPDX_TAG_RULES, 60, 1.0),
    *parse_rules(_LICENSE_TEXT_RULES, 50, 0.95),
    *parse_rules(_URL_RULES, 40, 0.9),
    *parse_rules(_EXACT_NAME_RULES, 30, 0.85),
    *parse_rules(_GENERIC_NAME_RULES, 20, 0.7),
    *parse_rules(_HINT_RULES, 10, 0.5),
    *BASE_RULES,
)
