"""Signatures of licences, as regular expressions over plain words.

The texts that they read hold only lower-case words with one space between them, so
``CC BY-NC 4.0`` reads ``cc by nc 4 0``. A signature has a keyword that each of its matches
contains; it is tried only where the keyword occurs. Signatures come in the order of their
priority: tags made for machines, sentences of a licence's own text, grants that name a licence,
bare names, and last hints that do not say which licence is meant.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    """A pattern with its label, the keyword that admits it, its priority (0 first) and certainty (0 to 1)."""

    label: str
    keyword: str
    pattern: str
    priority: int
    certainty: float


#: Phrases whose every place is reported.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_L = "licen[sc]e"

#: Label, public short identifier (SPDX), a keyword of the name, and the name as people write it.
LICENCES = (
    ("0bsd", "0bsd", "bsd", rf"(0bsd|(zero clause|0 clause) bsd( {_L})?|bsd (zero clause|0 clause)( {_L})?)"),
    ("afl-3", "afl-3.0", "academic free", rf"academic free {_L}( (version |v ?)?3( 0)?)?"),
    ("agpl-3", "agpl-3.0", "affero", rf"(gnu )?affero (general )?public {_L}(( as published by the free software foundation)?( either)? (version |v ?)?3( 0)?)?"),
    ("agpl-3", "agpl-3.0-or-later", "agpl", r"(gnu )?agpl( ?v?3( 0)?)?"),
    ("apache-1", "apache-1.1", "apache", rf"apache (software )?{_L} (version |v ?)?1( [01])?"),
    ("apache-2", "apache-2.0", "apache", rf"(apache (software )?{_L} (version |v ?)?2( 0)?|apache ?2( 0)?( {_L})?|asl ?2( 0)? apache)"),
    ("apsl-2", "apsl-2.0", "apple public", rf"apple public source {_L}( (version )?2( 0)?)?"),
    ("artistic-1", "artistic-1.0", "artistic", rf"artistic {_L} (version )?1( 0)?"),
    ("artistic-2", "artistic-2.0", "artistic", rf"artistic {_L} (version )?2( 0)?"),
    ("beerware", "beerware", "beer", rf"beer ?ware {_L}"),
    ("blueoak-1", "blueoak-1.0.0", "blue oak", rf"blue oak model {_L}( 1 0 0)?"),
    ("bsd-2", "bsd-2-clause", "bsd", rf"(simplified |freebsd |2 clause |two clause )bsd( {_L})?|bsd (2|two) clause( {_L})?"),
    ("bsd-3", "bsd-3-clause", "bsd", rf"(new |revised |modified |3 clause |three clause )bsd( {_L})?|bsd (3|three) clause( {_L})?"),
    ("bsd-4", "bsd-4-clause", "bsd", rf"(original |4 clause |four clause )bsd( {_L})?|bsd (4|four) clause( {_L})?"),
    ("bsl-1", "bsl-1.0", "boost", rf"boost software {_L}( (version )?1( 0)?)?"),
    ("busl-1", "busl-1.1", "business source", rf"business source {_L}( (version )?1( 1)?)?"),
    ("cc-by", "cc-by-4.0", "cc by", r"cc by( [1-4] [05])?"),
    ("cc-by", "cc-by-3.0", "commons attribution", rf"creative commons attribution( [1-4] [05])?( international| unported)?( public)?( {_L})?"),
    ("cc-by-nc", "cc-by-nc-4.0", "by nc", r"cc by nc( [1-4] [05])?"),
    ("cc-by-nc", "cc-by-nc-3.0", "noncommercial", rf"creative commons attribution noncommercial( [1-4] [05])?( international| unported)?( public)?( {_L})?"),
    ("cc-by-nc", "cc-by-nc-2.5", "non commercial", rf"creative commons attribution non commercial( [1-4] [05])?( international| unported)?( public)?( {_L})?"),
    ("cc-by-nc-nd", "cc-by-nc-nd-4.0", "nc nd", r"cc by nc nd( [1-4] [05])?"),
    ("cc-by-nc-nd", "cc-by-nc-nd-3.0", "commercial no", r"creative commons attribution non ?commercial no ?deriv(ative|ative work)?s?( [1-4] [05])?"),
    ("cc-by-nc-sa", "cc-by-nc-sa-4.0", "nc sa", r"cc by nc sa( [1-4] [05])?"),
    ("cc-by-nc-sa", "cc-by-nc-sa-3.0", "commercial share", r"creative commons attribution non ?commercial share ?alike( [1-4] [05])?"),
    ("cc-by-nd", "cc-by-nd-4.0", "by nd", r"cc by nd( [1-4] [05])?"),
    ("cc-by-nd", "cc-by-nd-3.0", "attribution no", r"creative commons attribution no ?derivatives?( [1-4] [05])?"),
    ("cc-by-sa", "cc-by-sa-4.0", "by sa", r"cc by sa( [1-4] [05])?"),
    ("cc-by-sa", "cc-by-sa-3.0", "attribution share", r"creative commons attribution share ?alike( [1-4] [05])?"),
    ("cc0", "cc0-1.0", "cc0", r"cc0( 1( 0)?)?( universal)?"),
    ("cc0", "cc-pddc", "commons zero", r"creative commons zero( v?1( 0)?)?( universal)?"),
    ("cddl-1", "cddl-1.0", "common development", rf"common development and distribution {_L}( (version )?1( [01])?)?"),
    ("cecill-2", "cecill-2.1", "cecill", rf"cecill( free software)?( {_L})?( (version |v ?)?2( [01])?)?"),
    ("cpal-1", "cpal-1.0", "common public attribution", rf"common public attribution {_L}( (version )?1( 0)?)?"),
    ("cpl-1", "cpl-1.0", "common public", rf"common public {_L}( (version )?1( 0)?)?"),
    ("ecl-2", "ecl-2.0", "educational community", rf"educational community {_L}( (version )?2( 0)?)?"),
    ("elastic-2", "elastic-2.0", "elastic", rf"elastic {_L}( (version |v ?)?2( 0)?)?"),
    ("epl-1", "epl-1.0", "eclipse", rf"eclipse public {_L} (version |v ?)?1( 0)?"),
    ("epl-2", "epl-2.0", "eclipse", rf"eclipse public {_L} (version |v ?)?2( 0)?"),
    ("eupl-1", "eupl-1.2", "european union", rf"european union public {_L}( (version |v ?)?1( [0-2])?)?"),
    ("gfdl", "gfdl-1.3", "free documentation", rf"(gnu )?free documentation {_L}( (version )?1( [1-3])?)?"),
    ("gpl", "gpl-1.0", "general public", rf"gnu general public {_L}"),
    ("gpl-2", "gpl-2.0", "general public", rf"(gnu )?general public {_L}( as published by the free software foundation)?( either)? (version |v ?)2( 0)?"),
    ("gpl-2", "gpl-2.0-only", "gpl", r"(gnu )?gpl ?v?2( 0)?( only)?"),
    ("gpl-3", "gpl-3.0", "general public", rf"(gnu )?general public {_L}( as published by the free software foundation)?( either)? (version |v ?)3( 0)?"),
    ("gpl-3", "gpl-3.0-only", "gpl", r"(gnu )?gpl ?v?3( 0)?( only)?"),
    ("gpl-3-or-later", "gpl-3.0-or-later", "gpl", r"(gnu )?gpl ?v?3( 0)? or (any )?later( version)?"),
    ("gpl-2-or-later", "gpl-2.0-or-later", "gpl", r"(gnu )?gpl ?v?2( 0)? or (any )?later( version)?"),
    ("hpnd", "hpnd", "historical permission", rf"historical permission notice and disclaimer( {_L})?"),
    ("ijg", "ijg", "jpeg group", rf"independent jpeg group {_L}"),
    ("ipl-1", "ipl-1.0", "ibm public", rf"ibm public {_L}( (version )?1( 0)?)?"),
    ("isc", "isc", "isc licen", rf"isc {_L}"),
    ("lgpl-2", "lgpl-2.1", "general public", rf"(gnu )?(lesser|library) general public {_L}( as published by the free software foundation)?( either)?( (version |v ?)?2( [01])?)?"),
    ("lgpl-2", "lgpl-2.0", "lgpl", r"(gnu )?lgpl ?v?2( [01])?( or (any )?later( version)?)?"),
    ("lgpl-3", "lgpl-3.0", "lesser general", rf"(gnu )?lesser general public {_L}( as published by the free software foundation)?( either)? (version |v ?)3( 0)?"),
    ("lgpl-3", "lgpl-3.0-only", "lgpl", r"(gnu )?lgpl ?v?3( 0)?( or (any )?later( version)?)?"),
    ("llama", "llama", "community licen", rf"llama [23]( [0-9])? community {_L}( agreement)?"),
    ("lppl-1", "lppl-1.3c", "latex project", rf"latex project public {_L}( (version )?1( [0-3]c?)?)?"),
    ("mit", "mit", "mit licen", rf"mit {_L}"),
    ("mit", "x11", "x11 licen", rf"(mit )?x11 {_L}"),
    ("mit-0", "mit-0", "no attribution", rf"mit( {_L})? no attribution( {_L})?"),
    ("mpl-1", "mpl-1.1", "mozilla", rf"mozilla public {_L} (version |v ?)?1( [01])?"),
    ("mpl-2", "mpl-2.0", "mozilla", rf"mozilla public {_L} (version |v ?)?2( 0)?"),
    ("ms-pl", "ms-pl", "microsoft public", rf"microsoft public {_L}"),
    ("ms-rl", "ms-rl", "microsoft reciprocal", rf"microsoft reciprocal {_L}"),
    ("mulan-2", "mulanpsl-2.0", "mulan", rf"mulan (permissive software|psl)( {_L})?( v ?2)?"),
    ("ncsa", "ncsa", "ncsa", rf"(university of illinois )?ncsa( open source)? {_L}"),
    ("odbl-1", "odbl-1.0", "open database", rf"open database {_L}( v?1( 0)?)?"),
    ("odc-by-1", "odc-by-1.0", "commons attribution", rf"open data commons attribution {_L}( v?1( 0)?)?"),
    ("ofl-1", "ofl-1.1", "open font", rf"(sil )?open font {_L}( (version )?1( 1)?)?"),
    ("ogl-3", "ogl-uk-3.0", "open government", rf"open government {_L}( v ?[1-3]( 0)?)?"),
    ("openssl", "openssl", "openssl", rf"openssl {_L}"),
    ("osl-3", "osl-3.0", "open software", rf"open software {_L}( (version |v ?)?3( 0)?)?"),
    ("pddl-1", "pddl-1.0", "public domain dedication", rf"public domain dedication and {_L}( v?1( 0)?)?"),
    ("php-3", "php-3.01", "php licen", rf"php {_L}( (version )?3( 01)?)?"),
    ("postgresql", "postgresql", "postgresql", rf"postgresql {_L}"),
    ("psf-2", "psf-2.0", "python software", rf"python software foundation {_L}( (agreement )?(version )?2)?"),
    ("rail", "rail", "rail", rf"(creativeml )?open ?rail( m)?( {_L})?|responsible ai {_L}"),
    ("ruby", "ruby", "ruby licen", rf"ruby {_L}"),
    ("sspl-1", "sspl-1.0", "server side", rf"server side public {_L}( (version |v ?)?1)?"),
    ("unlicense", "unlicense", "unlicense", r"the unlicense|unlicense license"),
    ("upl-1", "upl-1.0", "universal permissive", rf"universal permissive {_L}( (version |v ?)?1( 0)?)?"),
    ("vim", "vim", "vim licen", rf"vim {_L}"),
    ("w3c", "w3c", "w3c", rf"w3c software( notice)?( and)?( document)? {_L}"),
    ("wtfpl", "wtfpl", "wtfpl", r"wtfpl( (version )?2)?"),
    ("zlib", "zlib", "zlib", rf"zlib( libpng)? {_L}"),
    ("zpl-2", "zpl-2.1", "zope", rf"zope public {_L}( (version )?2( [01])?)?"),
)

#: Sentences of licence texts and of the notices that they prescribe.
SENTENCES = (
    ("afl-3", "academic free", r"licensed under the academic free license"),
    ("agpl-3", "remote network interaction", r"remote network interaction use with the gnu general public license"),
    ("apache-2", "compliance with the licen", r"you may not use this file except in compliance with the license"),
    ("apache-2", "contributor hereby grants", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free"),
    ("artistic-2", "standard version", r"distribute verbatim copies of the source form of the standard version of this package"),
    ("beerware", "buy me a beer", r"if we meet some day and you think this stuff is worth it you can buy me a beer"),
    ("bsd-2", "source and binary forms", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3", "endorse or promote", r"neither the name of [^ ]+( [^ ]+){0,12} may be used to endorse or promote products"),
    ("bsd-4", "advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("bsl-1", "obtaining a copy of the software and accompanying", r"obtaining a copy of the software and accompanying documentation covered by this license"),
    ("busl-1", "change date", r"(on the change date|change date change license)"),
    ("cc-by", "share copy and redistribute", r"share copy and redistribute the material in any medium or format"),
    ("cc-by-nc", "commercial purposes", r"you may not use the material for commercial purposes"),
    ("cc-by-nd", "distribute the modified material", r"you may not distribute the modified material"),
    ("cc-by-sa", "same license as the original", r"you must distribute your contributions under the same license as the original"),
    ("cc0", "waived all copyright", r"has (dedicated the work to the public domain by waiving|waived all copyright)"),
    ("cddl-1", "common development", r"subject to the terms of the common development and distribution license"),
    ("epl-2", "eclipse", r"made available under the terms of the eclipse public license 2 0"),
    ("gfdl", "invariant sections", r"with no invariant sections no front cover texts"),
    ("gpl", "free software foundation", r"you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "without even the implied warranty", r"without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public license"),
    ("gpl-2", "version 2", r"gnu general public license( as published by the free software foundation)? either version 2 of the license"),
    ("gpl-3", "version 3", r"gnu general public license( as published by the free software foundation)? either version 3 of the license"),
    ("isc", "copy modify and", r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl-2", "library general", r"redistribute it and or modify it under the terms of the gnu library general public license"),
    ("lgpl-2", "lesser general", r"redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mit", "permission is hereby granted free", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "substantial portions", r"this permission notice shall be included in all copies or substantial portions of the software"),
    ("mpl-1", "mozilla", r"contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("ncsa", "deal with the software", r"to deal with the software without restriction"),
    ("odbl-1", "open database", r"made available under the open database license"),
    ("ofl-1", "reserved font name", r"reserved font names?"),
    ("postgresql", "written agreement", r"without fee and without a written agreement is hereby granted"),
    ("psf-2", "psf", r"psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("sspl-1", "program as a service", r"offering the program as a service"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck", r"you just do what the fuck you want to"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
)

#: Hints that something is licensed, without the name of a licence.
HINTS = (
    ("all-rights-reserved", "all rights reserved", r"all rights reserved"),
    ("public-domain", "public domain", r"(dedicated|released|placed|donated) (to|into|in) the public domain"),
    ("unnamed", "license file", r"see (the )?(accompanying |included )?license file"),
    ("unnamed", "licensed under", r"licensed under (the )?(terms|conditions) of"),
)

_GRANT = r"(licensed|released|distributed|available|published|provided|covered|issued|shared)( to you)? (under|by)( the)?( terms of)?( the)?( an?)? "


def _words(identifier: str) -> str:
    return identifier.replace("-", " ").replace(".", " ")


SIGNATURES = (
    *(Signature(label, _words(tag), f"spdx license identifier {_words(tag)}", 0, 1.0) for label, tag, _, _ in LICENCES),
    *(Signature(label, keyword, pattern, 1, 0.95) for label, keyword, pattern in SENTENCES),
    *(Signature(label, keyword, f"{_GRANT}({name})", 2, 0.9) for label, _, keyword, name in LICENCES),
    *(Signature(label, phrase, phrase, 2, 0.9) for phrase, label in PHRASES.items()),
    *(Signature(label, keyword, name, 3, 0.6) for label, _, keyword, name in LICENCES),
    *(Signature(label, keyword, pattern, 4, 0.3) for label, keyword, pattern in HINTS),
)
