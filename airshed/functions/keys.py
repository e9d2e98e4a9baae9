"""Station group key used to keep stations whole in spatial folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EDGE_SPACE = r"^\s+|\s+$"


def trimmed(c: Column | str) -> Column:
    """Text with leading and trailing white space (tabs included) removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, EDGE_SPACE, "")


def _site_part(site: Column) -> Column:
    s = trimmed(site)
    # All-digit sites are read as integers, so 0001, 1 and ' 0001' are one site.
    as_int = F.regexp_replace(s, r"^0+(?=[0-9])", "")
    return F.when(s.rlike(r"^[0-9]+$"), as_int).otherwise(s)


def _coordinate_part(c: Column) -> Column:
    # Round half-to-even to 6 places and print exactly 6 decimals.
    return F.bround(c, 6).try_cast("decimal(12,6)").cast("string")


def station_key(site: Column | str, latitude: Column | str, longitude: Column | str) -> Column:
    """``site|latitude|longitude``; a missing part reads ``nan``; never null."""
    s, la, lo = (F.col(x) if isinstance(x, str) else x for x in (site, latitude, longitude))
    nan = F.lit("nan")
    return F.concat_ws(
        "|",
        F.coalesce(_site_part(s), nan),
        F.coalesce(_coordinate_part(la), nan),
        F.coalesce(_coordinate_part(lo), nan),
    )
