"""Default notice templates and matching rules for the license scanner."""

# The preamble and the three clauses of the BSD licenses.
_BSD_PREAMBLE = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met."
)
_BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission.",
)


def _build_bsd_template(num_clauses: int, bullet: str) -> str:
    clauses = (
        f"{bullet.format(n)} {text}"
        for n, text in enumerate(_BSD_CLAUSES[:num_clauses], 1)
    )
    return " ".join([_BSD_PREAMBLE, *clauses])


# Typical one-line statements and standard notices of common licenses, by SPDX identifier.
_NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    *(
        (f"BSD-{n}-Clause", _build_bsd_template(n, bullet))
        for n in (2, 3)
        for bullet in ("{}.", "*")
    ),
    ("LicenseRef-BSD-style", _BSD_PREAMBLE),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *(
        (spdx_id, template.format(name=name, version=version))
        for spdx_id, name, version in (
            ("GPL-2.0", "General", "2"),
            ("GPL-3.0", "General", "3"),
            ("LGPL-2.1", "Lesser General", "2.1"),
            ("LGPL-3.0", "Lesser General", "3"),
            ("AGPL-3.0", "Affero General", "3"),
        )
        for template in (
            "This work is licensed under the GNU {name} Public License, version {version}.",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU {name} Public License as published by the Free Software Foundation, "
            "either version {version} of the License, or (at your option) any later version.",
        )
    ),
    *(
        (f"CC-{terms}-{version}", template)
        for version, jurisdiction in (
            ("4.0", "International"),
            ("3.0", "Unported"),
            ("2.5", "Generic"),
            ("2.0", "Generic"),
        )
        for no_derivatives in ["NoDerivatives" if version == "4.0" else "NoDerivs"]
        for terms, name in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", f"Attribution-{no_derivatives}"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", f"Attribution-NonCommercial-{no_derivatives}"),
        )
        for template in (
            f"Licensed under CC {terms} {version}.",
            f"This work is licensed under a Creative Commons {name} {version} {jurisdiction} License.",
        )
    ),
    ("CC0-1.0", "Licensed under CC0."),
    ("CC0-1.0", "Released under CC0."),
    ("CC0-1.0", "CC0 1.0 Universal."),
    ("CC0-1.0", "CC0 Public Domain Dedication."),
    ("CC0-1.0", "Dedicated to the public domain under CC0."),
    (
        "CC0-1.0",
        "Has waived all copyright and related or neighboring rights to this work.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# The only notice that reserves rights instead of granting them.
ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

TEMPLATES = (
    *_NOTICES,
    *(
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in dict(_NOTICES)
        if "Ref-" not in spdx_id
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)

# Words that change what a notice grants. Any word containing a digit is also significant.
SIGNIFICANT_WORDS = frozenset(
    "not no non never without except only mit apache bsd gnu gpl lgpl agpl mpl mozilla lesser "
    "affero cc nc nd sa noncommercial noderivatives noderivs sharealike waived".split()
)

# Granting verbs used in the templates, and the synonyms accepted in their place.
GRANTING_VERBS = frozenset(
    {"licensed", "released", "granted", "permitted", "dedicated"}
)
GRANTING_SYNONYMS = GRANTING_VERBS | frozenset(
    "licenced relicensed distributed available published provided offered shared given "
    "allowed".split()
)

# Negations that invalidate a notice, either earlier in its sentence or immediately after it.
NEGATION_BEFORE_PATTERN = (
    r"\b(?:not|never|neither|nor|none|nothing|cannot|no longer|formerly)\b|n['’]t\b"
)
NEGATION_AFTER_PATTERN = (
    r"\W*(?:does not apply|no longer applies|(?:is|was|has been) (?:revoked|withdrawn))"
)

# License names whose second word is significant only as part of the bigram.
SIGNIFICANT_BIGRAMS = frozenset({("cc", "by"), ("mit", "license")})
