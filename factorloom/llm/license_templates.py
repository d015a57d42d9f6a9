"""Default phrases and notice templates for licence detection."""

# Phrases that explicitly name a licence, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Distinctive sentences from public licence texts and their standard notices, keyed by label.
TEMPLATES = {
    "agpl": (
        "licensed under the GNU Affero General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
    ),
    "bsd": (
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "cc-by": (
        "Licensed under CC BY",
        "licensed under a Creative Commons Attribution International License",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC",
        "licensed under a Creative Commons Attribution-NonCommercial International License",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND",
        "licensed under a Creative Commons Attribution-NoDerivatives International License",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA",
        "licensed under a Creative Commons Attribution-ShareAlike International License",
    ),
    "cc0": (
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "gpl": (
        "licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "lgpl": (
        "licensed under the GNU Lesser General Public License",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "mpl": (
        "licensed under the Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "proprietary": ("All rights reserved",),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
