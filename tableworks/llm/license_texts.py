"""Notices and names of common licences, as authors put them into their texts."""

from __future__ import annotations

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
MIT_GRANT = MIT[: MIT.index("The above copyright")]

APACHE_2 = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

GPL = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.
"""

LGPL = GPL.replace("General Public", "Lesser General Public")
AGPL = GPL.replace("General Public", "Affero General Public")

MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

CC_BY_NC = """
This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License. To view a copy of
this license, visit http://creativecommons.org/licenses/by-nc/4.0/
"""

CC_BY = CC_BY_NC.replace("-NonCommercial", "").replace("by-nc", "by")
CC_BY_SA = CC_BY_NC.replace("NonCommercial", "ShareAlike").replace("by-nc", "by-sa")
CC_BY_NC_SA = CC_BY_NC.replace("NonCommercial", "NonCommercial-ShareAlike").replace("by-nc", "by-nc-sa")

# Short names stand beside the notices: many texts only name their licence.
TEMPLATES = {
    "mit": (MIT, MIT_GRANT, "under the MIT license", "MIT license"),
    "apache-2": (APACHE_2, "Apache License, Version 2", "Apache 2 license"),
    "cc-by-nc": (CC_BY_NC, "CC BY-NC", "Creative Commons Attribution-NonCommercial", "Creative Commons Attribution Non-Commercial"),
    "gpl": (GPL, "GNU General Public License", "GPL", "GPLv2", "GPLv3"),
    "lgpl": (LGPL, "GNU Lesser General Public License", "LGPL"),
    "agpl": (AGPL, "GNU Affero General Public License", "AGPL"),
    "mpl": (MPL, "Mozilla Public License", "MPL 2.0"),
    "bsd": (BSD, "Redistribution and use in source and binary forms", "BSD license", "BSD 2-Clause", "BSD 3-Clause"),
    "cc-by": (CC_BY, "Creative Commons Attribution"),
    "cc-by-sa": (CC_BY_SA, "CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc-by-nc-sa": (CC_BY_NC_SA, "CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"),
}
