"""Each deterministic job against its reference SQL, run in DuckDB on the same tables."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from airshed.plans import cleaning, deliveries, diagnostics, folds, series, streams, weighting
from airshed.plans.reference_sql import BY_QUERY

MODULES = (cleaning, series, folds, weighting, diagnostics, streams, deliveries)
TABLES = ("station_hours", "rejoined_hours", "feature_sets", "feature_labels", "scoring_hours", "scoring_feed")


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") and not isinstance(s.dropna().iloc[0], str):
            df[c] = pd.to_datetime(s)
    return df


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, name: str):
    assert list(got.columns) == list(want.columns), name
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    got, want = normalise(got), normalise(want)
    keys = [c for c in got.columns if got[c].dtype.kind not in "f"] or list(got.columns)
    got = got.sort_values(keys, kind="mergesort", na_position="first").reset_index(drop=True)
    want = want.sort_values(keys, kind="mergesort", na_position="first").reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            a, b = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            assert np.array_equal(np.isnan(a), np.isnan(b)), f"{name}.{c}: nulls differ"
            m = ~np.isnan(a)
            assert np.allclose(a[m], b[m], rtol=1e-9, atol=1e-9), f"{name}.{c}: values differ"
        else:
            assert (a.isna() == b.isna()).all(), f"{name}.{c}: nulls differ"
            assert (a.dropna().astype(str) == b.dropna().astype(str)).all(), f"{name}.{c}: values differ"


@pytest.fixture(scope="module")
def duck_by_folder(data_dir):
    cons = {}
    for folder in folders(data_dir):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        con.execute("SET TimeZone = 'UTC'")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference_sql(spark, data_dir, duck_by_folder, name):
    for folder in folders(data_dir):
        got = job(name)(spark, folder).toPandas()
        want = duck_by_folder[folder].sql(BY_QUERY[name]).df()
        frames_equal(got, want, f"{name}@{os.path.basename(folder)}")
