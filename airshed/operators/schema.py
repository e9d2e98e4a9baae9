"""Feature-set resolution and up-front column validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed import config as C


class MissingColumnsError(ValueError):
    """Raised with the full list of required columns that an input lacks."""


def canonical_feature_set(name: str) -> str:
    """``tempo`` -> ``TEMPO``; ``notempo``, ``no_tempo``, ``no-tempo`` -> ``noTEMPO``.

    Names are trimmed and case-blind; anything else is an error.
    """
    key = str(name).strip().lower()
    if key not in C.FEATURE_SET_ALIASES:
        raise ValueError(f"no feature set is called {name!r}; there are {sorted(set(C.FEATURE_SET_ALIASES.values()))}")
    return C.FEATURE_SET_ALIASES[key]


def feature_list(feature_sets: DataFrame | None, name: str = "TEMPO") -> list[str]:
    """Ordered features of a set, from the feature-set table when given.

    The lookup table is tiny (one row per feature), so it is read to the driver.
    """
    canonical = canonical_feature_set(name)
    if feature_sets is None:
        return list(C.FEATURE_SETS[canonical])
    rows = feature_sets.where(F.col("feature_set") == canonical).select("position", "feature").collect()
    if not rows:
        raise ValueError(f"Feature set {canonical} has no rows in the feature-set table")
    by_position = {int(r["position"]): r["feature"] for r in rows}
    return [by_position[p] for p in sorted(by_position)]


def require_columns(df: DataFrame, names, what: str = "required") -> None:
    """Fail once, naming every missing column (exact, case-sensitive match)."""
    present = set(df.columns)
    missing = [n for n in dict.fromkeys(names) if n not in present]
    if missing:
        raise MissingColumnsError(f"the table lacks {len(missing)} {what} column(s): {', '.join(missing)}")


def feature_set_rows(feature_sets: DataFrame, observations: DataFrame, name: str = "TEMPO") -> DataFrame:
    """The rows of one feature set (canonical name, position, feature), after checking
    that the observation table has every feature and the target."""
    canonical = canonical_feature_set(name)
    features = feature_list(feature_sets, canonical)
    require_columns(observations, [*features, C.TARGET], "feature/target")
    return (
        feature_sets.where(F.col("feature_set") == canonical)
        .select(F.lit(canonical).alias("feature_set"), F.col("position").cast("int"), "feature")
        .dropDuplicates(["feature_set", "position"])
    )
