"""Licence notices to look for: short phrases that settle a label, usual notices, and whole licences in parts."""

from __future__ import annotations

import re
from importlib.resources import files

#: Paragraphs are joined to parts of at least this many words, as shorter ones occur in other texts too.
PART_WORDS = 30
#: Files with the whole texts.
TEXTS = {
    "MIT": "mit", "ISC": "isc", "BSD": "bsd", "Apache-2.0": "apache-2", "MPL-2.0": "mpl", "CC0-1.0": "cc0",
    "GPL-2": "gpl", "GPL-3": "gpl", "LGPL-2.1": "lgpl", "LGPL-3": "lgpl",
}


def parts(text: str) -> list[str]:
    """The text in parts of whole paragraphs, so that a quotation of any part can be found."""
    found, held = [], ""
    for paragraph in re.split(r"\n\s*\n", text):
        held = f"{held}\n{paragraph}"
        if len(re.findall(r"\w+", held)) >= PART_WORDS:
            found.append(held)
            held = ""
    return [*found[:-1], found[-1] + held] if found else [held]


#: Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices as authors put them into files; a document may quote them in part.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
     "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
     "of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
     "in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
     "that the following conditions are met: Redistributions of source code must retain the above copyright notice, "
     "this list of conditions and the following disclaimer"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
     "General Public License as published by the Free Software Foundation"),
    ("gpl", "licensed under the GNU General Public License"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
     "Lesser General Public License as published by the Free Software Foundation"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
     "Affero General Public License as published by the Free Software Foundation"),
    ("agpl", "licensed under the GNU Affero General Public License"),
    ("agpl", "if you modify the Program, your modified version must prominently offer all users interacting with it "
     "remotely through a computer network (if your version supports such interaction) an opportunity to receive the "
     "Corresponding Source of your version"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
     "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"),
    ("mpl", "licensed under the Mozilla Public License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc-sa", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nd", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-nd", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
     "to this work"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    *((label, part) for name, label in TEXTS.items() for part in parts((files("shopcast.llm") / "licenses" / f"{name}.txt").read_text("utf-8"))),
]
