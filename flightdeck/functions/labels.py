"""Text labels for aircraft and report rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def type_label(manufacturer: str | Column = "manufacturer", model: str | Column = "model") -> Column:
    """Aircraft type label ``<manufacturer> <model>``, case kept; null if either is null."""
    return F.concat(_col(manufacturer), F.lit(" "), _col(model))


def cessna_family_label(model: str | Column = "model") -> Column:
    """Cessna model family: the first 10 characters of ``'Cessna ' + model``.

    Ten characters leave the first three of the model, so ``172S`` and
    ``172M`` both become ``Cessna 172`` and ``T210N`` becomes ``Cessna T21``.
    """
    return F.substring(F.concat(F.lit("Cessna "), _col(model)), 1, 10)


def family_label(manufacturer: str | Column = "manufacturer", model: str | Column = "model") -> Column:
    """Model family of any maker: capitalised maker, a space, first 3 model characters.

    Only the maker's first character is upper-cased and the rest lower-cased,
    so for ``CESSNA`` this equals ``cessna_family_label``.
    """
    m = _col(manufacturer)
    return F.concat(
        F.upper(F.substring(m, 1, 1)),
        F.lower(F.substring(m, 2, 1 << 30)),
        F.lit(" "),
        F.substring(_col(model), 1, 3),
    )


def canonical_manufacturer(manufacturer: str | Column = "manufacturer") -> Column:
    """Maker name with surrounding spaces removed and letters upper-cased."""
    return F.upper(F.trim(_col(manufacturer)))


def render_list(values: str | Column) -> Column:
    """Render an array of strings as ``[a, b, c]`` for report files."""
    return F.concat(F.lit("["), F.array_join(_col(values), ", "), F.lit("]"))
