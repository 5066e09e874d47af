"""Properties of incremental refreshes on the generated tables.

With append-only input delivered in load order, any split into runs must
give the same target as one full build, and a rerun with no new rows must
change nothing.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from row_sets import as_set

from tidemark.plans import marts, staging
from tidemark.plans.refresh import refresh
from tidemark.plans.warehouse import lifetime_value_sources, raw
from tidemark.sources.tables import read_table


def _sources(spark, folder, cut):
    def feed(table):
        df = raw(spark, folder, table).where(F.col("load_dts").isNotNull())
        return df if cut is None else df.where(F.col("load_dts") <= F.lit(cut))

    return lifetime_value_sources(
        staging.dim_vendors(staging.stg_vendors(feed("erp_vendors"))),
        staging.dim_vendors(staging.stg_vendors(feed("pilot_vendors"))),
        staging.fct_orders(staging.stg_orders(feed("erp_orders"))),
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_into_runs_equals_a_full_build(spark, small, workdir, seed):
    rng = random.Random(seed)
    days = sorted(rng.sample(range(0, 900), 2))
    cuts = [dt.date(2023, 1, 1) + dt.timedelta(days=d) for d in days] + [None]
    common = dict(
        target_name="vendor_lifetime_value",
        target_path=f"{workdir}/target",
        ledger_path=f"{workdir}/ledger",
        transform=marts.lifetime_value_changes,
        keys=["vendor_id"],
        buckets=4 if seed % 2 else None,
    )
    modes = [refresh(spark, sources=_sources(spark, small, cut), **common).mode for cut in cuts]
    assert modes == ["full", "incremental", "incremental"]
    whole = {s.name: s.frame for s in _sources(spark, small, None)}
    rebuilt = marts.lifetime_value(whole[marts.DIM_VENDORS], whole[marts.DIM_VENDORS_PILOT], whole[marts.FCT_ORDERS])
    stored = read_table(spark, f"{workdir}/target").select("vendor_id", "lifetime_spend")
    assert as_set(stored) == as_set(rebuilt)
    # A rerun with nothing new recomputes only the keys at the marks and changes nothing.
    refresh(spark, sources=_sources(spark, small, None), **common)
    assert as_set(read_table(spark, f"{workdir}/target").select("vendor_id", "lifetime_spend")) == as_set(rebuilt)
