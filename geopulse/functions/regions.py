"""Country-to-continent lookups.

The ranking job's historical lookup holds these 46 upper-case country codes,
all mapped to Europe.  It is kept as published so rankings stay comparable:
it has ``PO`` but not Poland's ``PL``, and it counts AM, CY, GE, RU and TR as
Europe while RS, ME, MD and LI are missing.  Callers who want a real map pass a
lookup table instead (see operators.geo.lookup_continent).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country codes the published ranking treats as Europe (46 entries, as listed).
EUROPE_CODES = (
    "AD AL AM AT BA BE BG BY CH CY CZ DE DK EE ES FI FO FR GB GE GI GR HR "
    "HU IE IS IT LT LU LV MC MK MT NL NO PO PT RO RU SE SI SK SM TR UA VA"
).split()

EUROPE = "Europe"
UNKNOWN_CONTINENT = "n/a"

# Continent names used by lookups, including the unknown marker.
CONTINENTS = (
    "n/a", "Europe", "NorthAmerica", "SouthAmerica", "Antarctica", "Asia", "Africa", "Australia",
)


def is_european(country: Column | str, codes=EUROPE_CODES) -> Column:
    """True when the normalised country code is in ``codes`` (exact match)."""
    col = F.col(country) if isinstance(country, str) else country
    return col.isin(list(codes))


def continent_of(country: Column | str, codes=EUROPE_CODES) -> Column:
    """``Europe`` for the fixed code list, ``n/a`` otherwise."""
    return F.when(is_european(country, codes), F.lit(EUROPE)).otherwise(F.lit(UNKNOWN_CONTINENT))
