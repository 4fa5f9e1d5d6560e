"""Names and wording of common licences: how files refer to them, the notices they carry and the openings of licence files."""

# Official names, with the dates under some of them in the licence's own text.
TITLES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License, version 3, 19 November 2007"],
    "Apache-2.0": ["Apache License, version 2.0", "Apache License, version 2.0, January 2004"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD 2-Clause Simplified License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD 3-Clause New or Revised License"],
    "BSL-1.0": ["Boost Software License, version 1.0", "Boost Software License, version 1.0, August 17th, 2003"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International", "CC BY 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International", "CC BY-NC 4.0"],
    "CC-BY-NC-ND-4.0": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International", "CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International", "CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International", "CC BY-ND 4.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International", "CC BY-SA 4.0"],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal", "CC0 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License, version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License, version 3, 29 June 2007"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License, version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License, version 3, 29 June 2007"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
}

# Sentences by which files name their licence.
REFERENCES = ["{}", "{} License", "This file is under the {}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}",
              "This work is licensed under a {} License", "This program is distributed under the terms of the {}"]

TAG = "spdx-license-identifier"

_GNU = """This {0} is free software: you can redistribute it and/or modify it under the terms of the {1} as published by the Free Software
Foundation, either version {2} of the License, or (at your option) any later version."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""

# Public licence notices, in the wording their publishers recommend.
NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions
and limitations under the License.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that
the above copyright notice and this permission notice appear in all copies.""",
    "GPL-2.0": _GNU.format("program", "GNU General Public License", "2"),
    "GPL-3.0": _GNU.format("program", "GNU General Public License", "3"),
    "AGPL-3.0": _GNU.format("program", "GNU Affero General Public License", "3"),
    "LGPL-2.1": _GNU.format("library", "GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU.format("library", "GNU Lesser General Public License", "3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file,
You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.""",
}


def common_templates() -> dict[str, list[str]]:
    """Every licence's references, notice and identifier tags, GNU tags with their endings included."""
    endings = lambda name: ["", "-only", "-or-later"] if "GPL" in name else [""]
    return {name: [r.format(t) for t in titles for r in REFERENCES] + [f"{TAG}: {name}{e}" for e in endings(name)] + [n for n in [NOTICES.get(name)] if n]
            for name, titles in TITLES.items()}
