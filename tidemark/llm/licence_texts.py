"""Known licence texts, by SPDX identifier: whole texts of short licences, and
the notices with which longer ones are declared. Copyright lines are left out,
since they differ from project to project."""

_GRANT_BSD = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that \
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the \
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the \
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_NO_ENDORSEMENT = """\
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote \
products derived from this software without specific prior written permission.
"""
_DISCLAIMER_BSD = """\
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED \
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR \
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, \
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE \
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF \
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT \
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_DISCLAIMER_ISC = """\
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL \
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, \
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN \
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR \
PERFORMANCE OF THIS SOFTWARE."""

LICENCES: list[tuple[str, str]] = [
    ("MIT", """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated \
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the \
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit \
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the \
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE \
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR \
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR \
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("BSD-2-Clause", _GRANT_BSD + _DISCLAIMER_BSD),
    ("BSD-3-Clause", _GRANT_BSD + _NO_ENDORSEMENT + _DISCLAIMER_BSD),
    ("ISC", """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby \
granted, provided that the above copyright notice and this permission notice appear in all copies.
""" + _DISCLAIMER_ISC),
    ("0BSD", """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
""" + _DISCLAIMER_ISC),
    ("Zlib", """\
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held \
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter \
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If \
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not \
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""),
    ("Apache-2.0", """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with \
the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the \
specific language governing permissions and limitations under the License."""),
    ("GPL-3.0-or-later", """\
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public \
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later \
version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied \
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not, see \
<https://www.gnu.org/licenses/>."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MPL-2.0", """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not \
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]

# Full texts of the longer licences, as licences.digests() gives them: first words
# below the title, length and digest of the rest. Where a text has an appendix on
# how to apply it, the terms alone are listed too. The text does not say whether
# later versions are allowed, so it stands for the version itself.
FULL_TEXTS: list[tuple[str, str, int, str]] = [
    ("Apache-2.0", " terms and conditions for use", 9790, "6c23cccc0ad3521b281d77c05ebe4bff6ffa60ff4ad05ea3e92e07efe7c14d2f"),
    ("Apache-2.0", " terms and conditions for use", 8774, "b6d2ede9e08138443b2fc196dadaaf41a9ff8e59231b74ae99832f27ff7cd28f"),
    ("GPL-2.0-only", " everyone is permitted to copy", 16986, "961129d2887d2409c38efcb4ec5f248e41044b54306ce1db256797907436edb3"),
    ("GPL-2.0-only", " everyone is permitted to copy", 14352, "7521f8f8d917eccadc7b2a4060cd7c2b258644088abbbc44a706e573ac8aef0f"),
    ("GPL-3.0-only", " everyone is permitted to copy", 33328, "83cbc7090b47e5d60e2c47420e7373a62ae65555761e5a90cf5902ab59f4b197"),
    ("GPL-3.0-only", " everyone is permitted to copy", 30890, "72c1ca8574f9687e0f90e665ab586be9c52fbeba9336533df1b2c3a57f045fbe"),
    ("LGPL-2.0-only", " everyone is permitted to copy", 23991, "8cd7c71e6ea3914a0d6e3d141f416b99742e69fbaafa1034b97df6dde5f0d7de"),
    ("LGPL-2.0-only", " everyone is permitted to copy", 22138, "f58bb9a5e11992779d2c88825261c584ed6f404ea70d45fd65be23ac6143815f"),
    ("LGPL-2.1-only", " everyone is permitted to copy", 25073, "a506c592e2ea31b21833b0f07166e738fc56690face1df227df30e7fe05389ae"),
    ("LGPL-2.1-only", " everyone is permitted to copy", 23221, "67e2e23649077d8e34d07ae684070242e3882f0ae8456b84f2241c5a643c9812"),
    ("LGPL-3.0-only", " everyone is permitted to copy", 7019, "ff99071445bb62d4de75142520c082faa2f8a88e08b706e3e2eb2597d5ff8abe"),
    ("MPL-2.0", " 1 definitions 1 1 contributor", 14209, "39def2db67f8dfca905b52b67877fafbfe60bef6f6b841600c124280555123fa"),
    ("CC0-1.0", " creative commons corporation is not", 6611, "d84ec60e93c9ecec82f7b24240f87c44b1d91ee3bcf0de7c22bbcda7313d9c16"),
]
