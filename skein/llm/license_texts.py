"""Licence names, tags and notices that the licence scan looks for, as ``(label, text)``."""

#: Names of the licences whose places are counted.
PHRASES = [
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
]

#: Other names of licences.
NAMES = [
    ("agpl", "Affero General Public License"),
    ("artistic", "Artistic License"),
    ("boost", "Boost Software License"),
    ("bsd", "BSD License"),
    ("bsd", "BSD 2-Clause License"),
    ("bsd", "BSD 3-Clause License"),
    ("bsd", "New BSD License"),
    ("cc0", "CC0 1.0"),
    ("cc0", "Creative Commons Zero"),
    ("epl", "Eclipse Public License"),
    ("isc", "ISC License"),
    ("lgpl", "Lesser General Public License"),
    ("mpl", "Mozilla Public License"),
    ("zlib", "zlib License"),
]

#: Identifiers that follow ``SPDX-License-Identifier:``.
IDENTIFIERS = [
    ("agpl", "AGPL-3.0"), ("apache", "Apache-2.0"), ("artistic", "Artistic-2.0"), ("boost", "BSL-1.0"), ("bsd", "BSD-2-Clause"),
    ("bsd", "BSD-3-Clause"), ("cc-by", "CC-BY-4.0"), ("cc-by-sa", "CC-BY-SA-4.0"), ("cc0", "CC0-1.0"), ("epl", "EPL-2.0"), ("gpl", "GPL-2.0"),
    ("gpl", "GPL-3.0"), ("isc", "ISC"), ("lgpl", "LGPL-2.1"), ("lgpl", "LGPL-3.0"), ("mit", "MIT"), ("mpl", "MPL-2.0"), ("unlicense", "Unlicense"),
    ("zlib", "Zlib"),
]

#: Notices and licence texts, found also with words changed, added or left out.
NOTICES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice."""),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("cc0", """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to
this software to the public domain worldwide. This software is distributed without any warranty."""),
    ("unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary."""),
]
