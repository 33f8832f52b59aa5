"""Default templates for the license scan: key phrases and standard license notices."""

# Every occurrence of these phrases is reported.
PHRASES = {
    "cc-by": ("cc by",),
    "gpl": ("general public license",),
    "reserved": ("all rights reserved",),
}

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {0} General Public License as published by the Free Software Foundation, either
    version of the License, or (at your option) any later version. This program is distributed in
    the hope that it will be useful, but without any warranty; without even the implied warranty of
    merchantability or fitness for a particular purpose. See the GNU {0} General Public License for
    more details."""

_WARRANTY_DISCLAIMER = """The software is provided "as is", without warranty of any kind, express or
    implied, including but not limited to the warranties of merchantability, fitness for a
    particular purpose and noninfringement. In no event shall the {0} be liable for any claim,
    damages or other liability, whether in an action of contract, tort or otherwise, arising from,
    out of or in connection with the software or the use or other dealings in the software."""

# Short licenses are split into paragraphs so that the full text or any one paragraph can match.
_BSD = (
    """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.""",
    """This software is provided by the copyright holders and contributors "as is" and any express
    or implied warranties, including, but not limited to, the implied warranties of merchantability
    and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage.""",
)
_ISC = (
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.""",
    """The software is provided "as is" and the author disclaims all warranties with regard to this
    software including all implied warranties of merchantability and fitness. In no event shall the
    author be liable for any special, direct, indirect, or consequential damages or any damages
    whatsoever resulting from loss of use, data or profits, whether in an action of contract,
    negligence or other tortious action, arising out of or in connection with the use or
    performance of this software.""",
)
_MIT = (
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software
    without restriction, including without limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
    to whom the Software is furnished to do so, subject to the following conditions""",
    """The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.""",
    _WARRANTY_DISCLAIMER.format("authors or copyright holders"),
)
_UNLICENSE = (
    """This is free and unencumbered software released into the public domain. Anyone is free to
    copy, modify, publish, use, compile, sell, or distribute this software, either in source
    code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
    means.""",
    """In jurisdictions that recognize copyright laws, the author or authors of this software
    dedicate any and all copyright interest in the software to the public domain. We make this
    dedication for the benefit of the public at large and to the detriment of our heirs and
    successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all
    present and future rights to this software under copyright law.""",
    _WARRANTY_DISCLAIMER.format("authors"),
)
_UNLICENSE_LINK = "For more information, please refer to <{0}://unlicense.org/>"

# Long notices are fuzzy-matched, allowing inserted, changed or deleted words.
NOTICES = {
    "agpl": (_GNU_NOTICE.format("Affero"), "GNU Affero General Public License"),
    "apache-2.0": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        """Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "as is" basis, without warranties or conditions of any kind,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.""",
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        *_BSD,
        " ".join(_BSD),
        f"{_BSD[0]} {_BSD[2]}",
        "under the BSD License",
        "SPDX-License-Identifier: BSD",
    ),
    "cc-by": ("Creative Commons Attribution 4.0", "Creative Commons Attribution 3.0"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0",),
    "gpl": (
        _GNU_NOTICE.format(""),
        "GNU General Public License",
        "SPDX-License-Identifier: GPL",
    ),
    "isc": (*_ISC, " ".join(_ISC)),
    "lgpl": (_GNU_NOTICE.format("Lesser"), "GNU Lesser General Public License"),
    "mit": (
        *_MIT,
        " ".join(_MIT),
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl-2.0": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
        "Mozilla Public License Version 2.0",
    ),
    "unlicense": (
        *_UNLICENSE,
        " ".join(_UNLICENSE),
        *(
            " ".join([*_UNLICENSE, _UNLICENSE_LINK.format(scheme)])
            for scheme in ("http", "https")
        ),
    ),
}
