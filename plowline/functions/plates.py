"""Licence-plate normalization.

Cameras read plates with stray case and spacing, and Kazakh plates mix
Cyrillic letters that look like Latin ones.  Two plates name the same truck
when their normalized forms are equal: upper-case (Unicode), all white space
removed, then each look-alike Cyrillic capital mapped to its Latin twin.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cyrillic capitals that look like Latin capitals, and the Latin letters they map to,
# position by position: А В С Е Н К М О Р Т Х У -> A B C E H K M O P T X Y.
CYRILLIC_LOOKALIKES = "АВСЕНКМОРТХУ"
LATIN_TWINS = "ABCEHKMOPTXY"

# Any Unicode white space or separator character.
_WHITESPACE = r"[\s\p{Z}]+"


def normalize_plate(plate: str | Column) -> Column:
    """The comparison key of a plate; NULL stays NULL."""
    c = F.col(plate) if isinstance(plate, str) else plate
    return F.translate(F.regexp_replace(F.upper(c), _WHITESPACE, ""), CYRILLIC_LOOKALIKES, LATIN_TWINS)
