"""Licence notices and grants that texts are compared with: SPDX identifier and wording.

Families whose notices differ only in a name and a version are built from both.
"""

#: Wordings of single licences.
NOTICES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

#: GNU licences: SPDX name, name in words, version, and the date that heads the full text.
GNU = [
    ("GPL-1.0", "General Public License", "1", "February 1989"),
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
]
GNU_WORDINGS = [
    ("only", "This work is licensed under the GNU {name}, version {version}."),
    ("only", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} version {version} as published by the Free Software Foundation."),
    ("only", "GNU {name} Version {version}, {date}"),
    ("or-later", "This work is licensed under the GNU {name}, version {version} or later."),
    ("or-later", "This work is licensed under the GNU {name}, version {version} or any later version."),
    ("or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."),
]

#: Creative Commons licences: code and name in words; versions with the word that follows them.
CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
CREATIVE_COMMONS_VERSIONS = [("2.0", "Generic"), ("3.0", "Unported"), ("4.0", "International")]

TEMPLATES: list[tuple[str, str]] = [
    *NOTICES,
    *[(f"{spdx}-{extent}", wording.format(name=name, version=version, date=date))
      for spdx, name, version, date in GNU for extent, wording in GNU_WORDINGS],
    *[(f"CC-{code}-{version}", wording)
      for code, name in CREATIVE_COMMONS for version, scope in CREATIVE_COMMONS_VERSIONS
      for wording in (f"Licensed under CC {code} {version}.", f"This work is licensed under a Creative Commons {name} {version} {scope} License.")],
]
# Without the tag's first word, which would make the bare tag similar to each of these.
TEMPLATES += [(license, f"License-Identifier: {license}") for license in sorted({x for x, _ in TEMPLATES})]

#: Words that tell apart licences with otherwise similar notices.
QUALIFIERS = ["affero", "lesser", "later", "nc", "noncommercial", "nd", "noderivatives", "sa", "sharealike"]
#: Numbers in the versions of licences.
VERSION_NUMBERS = ["1", "2", "3", "4", "5"]
