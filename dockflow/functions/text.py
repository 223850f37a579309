"""Station-name text functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from a station name when forming its slug, and the two
# that become an underscore (comma and space).
SLUG_TO_UNDERSCORE = ", "
SLUG_DELETED = ".()&'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip white space (any Unicode white space) at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def station_slug(c) -> Column:
    """Slug used to join station names across sources.

    Trim, lower-case, turn each comma and each space into ``_`` and delete
    ``. ( ) & '``. Runs of ``_`` are kept, so ``"Wenlock Road , Hoxton"``
    becomes ``wenlock_road___hoxton``. Other characters, accents included,
    are kept as they are.
    """
    return F.translate(F.lower(trim_ws(c)), SLUG_TO_UNDERSCORE + SLUG_DELETED, "__")


def display_name(slug) -> Column:
    """Readable name from a slug: ``__`` to ``, ``, ``_`` to a space, words capitalised."""
    return F.initcap(F.replace(F.replace(_col(slug), F.lit("__"), F.lit(", ")), F.lit("_"), F.lit(" ")))
