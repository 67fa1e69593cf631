"""Notice templates for common licenses, keyed by SPDX id."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License names that follow "under the" in a one-line notice.
_LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License", "terms of the MIT License"],
    "MPL-2.0": [
        "Mozilla Public License 2.0",
        "terms of the Mozilla Public License, v. 2.0",
    ],
}
_CREATIVE_COMMONS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_CONDITIONS = dict(
    BY="Attribution", SA="ShareAlike", NC="NonCommercial", ND="NoDerivatives"
)
_GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as"
    " published by the Free Software Foundation, either version {} of the License"
)
# A distinctive excerpt from each license's text or standard header.
_LICENSE_EXCERPTS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "BSD-3-Clause": "nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with"
    " or without fee is hereby granted, provided that the above copyright notice",
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
    ' software and associated documentation files (the "Software"), to deal in the Software'
    " without restriction",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    ALL_RIGHTS_RESERVED: "All rights reserved",
}


def standard_notices() -> list[tuple[str, str]]:
    notices = list(_LICENSE_EXCERPTS.items())
    for license_id, names in _LICENSE_NAMES.items():
        notices += [(license_id, f"under the {name}") for name in names]
        notices.append((license_id, f"SPDX-License-Identifier: {license_id}"))
    for code in _CREATIVE_COMMONS:
        name = "-".join(_CC_CONDITIONS[part] for part in code.split("-"))
        for version in ("3.0", "4.0"):
            notices.append((f"CC-{code}-{version}", f"CC {code} {version}"))
            notices.append(
                (f"CC-{code}-{version}", f"Creative Commons {name} {version}")
            )
    return notices


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return a ``(license_id, text)`` DataFrame, with several templates for most licenses."""
    columns = list(map(list, zip(*standard_notices())))
    return spark.createDataFrame(pa.table(columns, ["license_id", "text"]))
