"""Signatures of software and content licences.

Patterns are matched against texts in which words in lower case are parted by
single spaces, so `2.0` reads `2 0`. `FAMILIES` says how each licence is named and
`FORMS` how texts refer to a licence; every family in every form is one rule.
"""

from __future__ import annotations

import re
from typing import NamedTuple

VERSION = r"(?: (?:version |v)?\d+(?: \d+)?)?"
"""An optional version number after a name."""

# Label, keyword that every full name holds, full name, short name (as in licence tags).
FAMILIES = (
    ("agpl", "affero", r"gnu affero general public license" + VERSION, r"agpl" + VERSION),
    ("agpl", "affero gpl", r"affero gpl" + VERSION, r"agpl" + VERSION),
    ("apache", "apache", r"apache (?:software )?license" + VERSION, r"apache(?: 1 1| 2 0| 2)?"),
    ("apsl", "apple", r"apple public source license" + VERSION, r"apsl" + VERSION),
    ("artistic", "artistic", r"(?:perl )?artistic license" + VERSION, r"artistic" + VERSION),
    ("beerware", "beerware", r"beerware license" + VERSION, r"beerware"),
    ("blueoak", "blue oak", r"blue oak model license" + VERSION, r"blueoak" + VERSION),
    ("bsd", "bsd", r"(?:(?:new|modified|revised|simplified|original|[0234] clause) )?bsd(?: [0234] clause)? license", r"bsd(?: [0234] clause)?"),
    ("bsl", "boost", r"boost software license" + VERSION, r"bsl" + VERSION),
    ("busl", "business source", r"business source license" + VERSION, r"busl" + VERSION),
    ("cc-by", "cc by", r"cc by" + VERSION, r"cc by" + VERSION),
    ("cc-by", "creative commons", r"creative commons attribution" + VERSION + r"(?: international)?", r"cc by" + VERSION),
    ("cc-by-nc", "cc by nc", r"cc by nc" + VERSION, r"cc by nc" + VERSION),
    ("cc-by-nc", "noncommercial", r"creative commons attribution noncommercial" + VERSION, r"cc by nc" + VERSION),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd" + VERSION, r"cc by nc nd" + VERSION),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa" + VERSION, r"cc by nc sa" + VERSION),
    ("cc-by-nd", "cc by nd", r"cc by nd" + VERSION, r"cc by nd" + VERSION),
    ("cc-by-sa", "cc by sa", r"cc by sa" + VERSION, r"cc by sa" + VERSION),
    ("cc-by-sa", "attribution share", r"creative commons attribution share ?alike" + VERSION, r"cc by sa" + VERSION),
    ("cc0", "cc0", r"cc0(?: universal)?" + VERSION, r"cc0" + VERSION),
    ("cc0", "creative commons zero", r"creative commons zero" + VERSION, r"cc0" + VERSION),
    ("cddl", "common development", r"common development and distribution license" + VERSION, r"cddl" + VERSION),
    ("cecill", "cecill", r"cecill(?: [bc])? license" + VERSION, r"cecill(?: [bc])?" + VERSION),
    ("cpal", "common public attribution", r"common public attribution license" + VERSION, r"cpal" + VERSION),
    ("cpl", "common public license", r"common public license" + VERSION, r"cpl" + VERSION),
    ("ecl", "educational community", r"educational community license" + VERSION, r"ecl" + VERSION),
    ("efl", "eiffel", r"eiffel forum license" + VERSION, r"efl" + VERSION),
    ("elastic", "elastic", r"elastic license" + VERSION, r"elastic" + VERSION),
    ("epl", "eclipse", r"eclipse public license" + VERSION, r"epl" + VERSION),
    ("eupl", "european union", r"european union public license" + VERSION, r"eupl" + VERSION),
    ("gfdl", "free documentation", r"gnu free documentation license" + VERSION, r"gfdl" + VERSION),
    ("gpl", "general public", r"gnu general public license" + VERSION, r"gpl" + VERSION),
    ("gpl", "gpl", r"gnu gpl" + VERSION, r"gpl" + VERSION),
    ("hpnd", "historical permission", r"historical permission notice and disclaimer", r"hpnd"),
    ("ipl", "ibm", r"ibm public license" + VERSION, r"ipl" + VERSION),
    ("isc", "isc", r"isc license", r"isc"),
    ("lgpl", "lesser general", r"gnu lesser general public license" + VERSION, r"lgpl" + VERSION),
    ("lgpl", "library general", r"gnu library general public license" + VERSION, r"lgpl" + VERSION),
    ("lgpl", "lgpl", r"gnu lgpl" + VERSION, r"lgpl" + VERSION),
    ("lppl", "latex", r"latex project public license" + VERSION, r"lppl" + VERSION),
    ("mit", "mit", r"mit license", r"mit"),
    ("mit-0", "no attribution", r"mit no attribution license", r"mit 0"),
    ("mpl", "mozilla", r"mozilla public license" + VERSION, r"mpl" + VERSION),
    ("ms-pl", "microsoft", r"microsoft public license", r"ms pl"),
    ("ms-rl", "reciprocal", r"microsoft reciprocal license", r"ms rl"),
    ("mulan", "mulan", r"mulan permissive software license" + VERSION, r"mulanpsl" + VERSION),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license", r"ncsa"),
    ("odbl", "open database", r"open (?:data commons open )?database license" + VERSION, r"odbl" + VERSION),
    ("ofl", "open font", r"sil open font license" + VERSION, r"ofl" + VERSION),
    ("osl", "open software", r"open software license" + VERSION, r"osl" + VERSION),
    ("php", "php", r"php license" + VERSION, r"php" + VERSION),
    ("postgresql", "postgresql", r"postgresql license", r"postgresql"),
    ("psf", "python", r"python software foundation license" + VERSION, r"psf" + VERSION),
    ("qpl", "q public", r"q public license" + VERSION, r"qpl" + VERSION),
    ("ruby", "ruby", r"ruby license", r"ruby"),
    ("sspl", "server side", r"server side public license" + VERSION, r"sspl" + VERSION),
    ("unlicense", "unlicense", r"the unlicense", r"unlicense"),
    ("upl", "universal permissive", r"universal permissive license" + VERSION, r"upl" + VERSION),
    ("w3c", "w3c", r"w3c software (?:notice and )?license", r"w3c"),
    ("wtfpl", "wtfpl", r"wtfpl license" + VERSION, r"wtfpl" + VERSION),
    ("zlib", "zlib", r"zlib(?: libpng)? license", r"zlib"),
    ("zpl", "zope", r"zope public license" + VERSION, r"zpl" + VERSION),
)

# Priority (0 wins), confidence, and the pattern around a full name {0} or a short name {1}.
FORMS = (
    (0, 1.0, r"spdx license identifier {1}(?: only| or later)?"),
    (1, 0.95, r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?{0}"),
    (1, 0.95, r"(?:subject to|governed by|covered by) (?:the )?(?:terms of (?:the )?)?{0}"),
    (1, 0.9, r"(?:licensed|released|distributed) under (?:the )?{1}(?: license)?"),
    (2, 0.7, r"{0}"),
    (3, 0.5, r"license {1}"),
)

ROOTS = ("licen", "gpl", "released under", "distributed under", "cc by", "creative commons", "cc0", "historical permission")
"""Every match of a rule or base phrase holds one of these, so a text without any needs no rule."""

BASE_PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
"""Phrases whose every place is reported, whatever other signature covers it."""


class Rule(NamedTuple):
    pattern: str
    label: str
    priority: int
    confidence: float


def rules_by_keyword() -> dict[str, list[Rule]]:
    """All rules, in order, under the keyword that a text must hold for them to apply."""
    out: dict[str, list[Rule]] = {}
    for label, name_keyword, name, short in FAMILIES:
        # Forms have a word before a short name, and what may follow its fixed words begins with a space.
        short_keyword = " " + re.split(r"\(", short)[0] + " "
        for priority, confidence, form in FORMS:
            keyword = short_keyword if "{1}" in form else name_keyword
            # Words are whole: a match begins after a space or at the start, and takes the space at its end.
            rule = Rule(r"(?<![^ ])" + form.replace("{0}", name).replace("{1}", short) + " ", label, priority, confidence)
            if rule not in out.setdefault(keyword, []):
                out[keyword].append(rule)
    return out
