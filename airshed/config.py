"""Column names, feature sets, model presets and other fixed settings."""

from __future__ import annotations

from dataclasses import dataclass, field

TARGET = "ozone"
ROW_ID = "row_index"
SEED = 42

# Station metadata columns of the observation table.
SITE = "site_num"
LATITUDE = "latitude"
LONGITUDE = "longitude"
DATE_TEXT = "date_gmt"
TIME_TEXT = "time_gmt"
RECEIVED_AT = "received_at"
STATION_COLUMNS = (SITE, LATITUDE, LONGITUDE, DATE_TEXT, TIME_TEXT)

# The satellite feature that distinguishes the two feature sets.
SATELLITE_FEATURE = "column_amount_o3"

# Model order of the 31 features of the satellite feature set, as stored in the
# observation table. The 30-feature set is the same list without SATELLITE_FEATURE.
# The feature_sets table carries the same lists; these are used when it is absent.
TEMPO_FEATURES = (
    "t2m", "sp", "u10", "v10", "humidity", "tcc", "hcc", "lcc", "mcc", "vis",
    "veg", "mstav", "sr", "sh2", "lhtfl", "shtfl", "dlwrf", "column_amount_o3",
    "o3", "population", "road_dis_km", "ntl_radiance", "bc", "nh3", "agriculture",
    "forest", "grassland", "wetland", "urban", "bare", "water",
)
NOTEMPO_FEATURES = tuple(f for f in TEMPO_FEATURES if f != SATELLITE_FEATURE)
FEATURE_SETS = {"TEMPO": TEMPO_FEATURES, "noTEMPO": NOTEMPO_FEATURES}

# Weather features that change from hour to hour; surface roughness does not.
WEATHER_FEATURES = tuple(f for f in TEMPO_FEATURES[: TEMPO_FEATURES.index("dlwrf") + 1] if f != "sr")

# Headers of CSV deliveries that differ from the column names.
CSV_HEADERS = {
    SITE: "Site Num", LATITUDE: "Latitude", LONGITUDE: "Longitude", DATE_TEXT: "Date GMT", TIME_TEXT: "Time GMT",
    "o3": "O3", "ntl_radiance": "NTL_Radiance", "bc": "BC", "nh3": "NH3"}

# Accepted spellings of the two feature-set names, after trimming and lower-casing.
FEATURE_SET_ALIASES = {
    "tempo": "TEMPO",
    "notempo": "noTEMPO",
    "no_tempo": "noTEMPO",
    "no-tempo": "noTEMPO",
}

# Extreme-value weighting: rows strictly above this quantile of the target get
# EXTREME_WEIGHT, the others weight 1.
EXTREME_QUANTILE = 0.97
EXTREME_WEIGHT = 3.0

# Holdout fractions and fold count.
TEST_FRACTION = 0.10
VALIDATION_FRACTION = 0.10
N_FOLDS = 10

# A run of this many or more identical consecutive hourly readings is a stalled sensor.
STALLED_RUN_LENGTH = 8

# Diagnostics: the plot shows at most this many pairs; the axis limit is this
# quantile of observed and predicted values pooled, times a margin.
MAX_PLOT_POINTS = 120_000
PLOT_QUANTILE = 0.998
PLOT_MARGIN = 1.05
TOP_IMPORTANCE_SHOWN = 30


@dataclass(frozen=True)
class TreeParams:
    """Boosted-tree settings in the usual gradient-boosting vocabulary.

    reg_alpha and reg_lambda (L1/L2 leaf penalties) have no MLlib counterpart;
    they are carried along and reported as unsupported, never silently dropped.
    """

    n_estimators: int = 1200
    learning_rate: float = 0.05
    max_depth: int = 12
    min_child_weight: float = 10.0
    subsample: float = 0.85
    colsample_bytree: float = 0.85
    reg_alpha: float = 0.05
    reg_lambda: float = 1.0
    max_bins: int = 256

    def replace(self, **changes) -> "TreeParams":
        values = {**self.__dict__, **changes}
        return TreeParams(**values)


DEFAULT_TREE_PARAMS = TreeParams()

# Tuned settings used by cross-validation for each feature set (up to 3000 rounds,
# 50 rounds of patience).
PRESET_TREE_PARAMS = {
    "TEMPO": TreeParams(
        n_estimators=3000,
        learning_rate=0.03717737029030374,
        max_depth=15,
        min_child_weight=52,
        subsample=0.9512931329577369,
        colsample_bytree=0.7763683358720174,
        reg_alpha=0.6151794129810663,
        reg_lambda=0.23229476721807496,
    ),
    "noTEMPO": TreeParams(
        n_estimators=3000,
        learning_rate=0.05055914716388915,
        max_depth=14,
        min_child_weight=21,
        subsample=0.9550837928984293,
        colsample_bytree=0.8862077221731585,
        reg_alpha=0.001961782350122121,
        reg_lambda=0.02094436231205362,
    ),
}

# Random-search ranges: (low, high, log scale) for each tuned parameter.
SEARCH_SPACE = {
    "learning_rate": (0.01, 0.12, True),
    "max_depth": (5, 18, False),
    "min_child_weight": (1, 80, False),
    "subsample": (0.55, 1.0, False),
    "colsample_bytree": (0.55, 1.0, False),
    "reg_alpha": (1e-4, 10.0, True),
    "reg_lambda": (1e-3, 20.0, True),
}


@dataclass(frozen=True)
class Budget:
    """How much boosting work a job may do.

    max_rounds caps the trees of an early-stopped fit, patience is the number of
    rounds without a better validation error before stopping and n_trials is the
    number of tuning trials. Tree depth always follows the parameters.
    """

    max_rounds: int = 3000
    patience: int = 50
    n_trials: int = 100
    extra: dict = field(default_factory=dict)


# Up to 3000 rounds, 50 rounds of patience and 100 tuning trials.
FULL_BUDGET = Budget()
