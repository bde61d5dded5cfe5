"""Every report against its DuckDB reference SQL, under several scopes, ranges and grains."""

from __future__ import annotations

import datetime as dt

import pytest

from plowline.catalog import REPORTS
from plowline.functions.reference_sql import render
from plowline.plans.params import JobParams
from plowline.plans.scope import Scope
from plowline.sources.tables import Tables
from support import assert_same

UTC = dt.timezone.utc

AGENCY = 11000001007
SMALL_AGENCY = 11000001014
CONTRACTOR = 11000001028
HOT_CONTRACTOR = 11000001035
DRIVER = 12000001063

VARIANTS = {
    "agency_week": JobParams(
        role="KGU_ZKH_USER", org_id=AGENCY, start=dt.datetime(2026, 1, 5, 12, tzinfo=UTC),
        end=dt.datetime(2026, 2, 28, tzinfo=UTC), as_of=dt.datetime(2026, 2, 28, tzinfo=UTC),
        grain="week", contractor_id=HOT_CONTRACTOR),
    "contractor_month": JobParams(
        role="CONTRACTOR_ADMIN", org_id=CONTRACTOR, start=dt.datetime(2025, 12, 1, 6, 30, tzinfo=UTC),
        end=dt.datetime(2026, 1, 15, tzinfo=UTC), as_of=dt.datetime(2026, 1, 15, tzinfo=UTC),
        grain="month", driver_id=DRIVER),
    "small_agency_long_range": JobParams(
        role="KGU_ZKH_ADMIN", org_id=SMALL_AGENCY, start=dt.datetime(2025, 11, 1, tzinfo=UTC),
        end=dt.datetime(2026, 3, 31, 23, tzinfo=UTC), as_of=dt.datetime(2026, 3, 1, tzinfo=UTC),
        grain="quarter"),
    "landfill": JobParams(role="LANDFILL_USER", org_id=11000001021,
                          end=dt.datetime(2026, 2, 1, tzinfo=UTC),
                          as_of=dt.datetime(2026, 2, 1, tzinfo=UTC)),
    "technical": JobParams(scope_override=Scope.technical(), start=dt.datetime(2026, 1, 1, tzinfo=UTC),
                           end=dt.datetime(2026, 1, 31, tzinfo=UTC),
                           as_of=dt.datetime(2026, 1, 31, tzinfo=UTC)),
}

WITH_SQL = sorted(name for name, r in REPORTS.items() if r.sql)
PARAMETERIZED = sorted(name for name, r in REPORTS.items() if r.sql and r.parameterized)


@pytest.mark.parametrize("name", WITH_SQL)
def test_default_parameters(spark, sf001, name):
    report = REPORTS[name]
    assert_same(report.job(spark, sf001, JobParams()), sf001, render(report.sql))


@pytest.mark.parametrize("variant", sorted(VARIANTS))
@pytest.mark.parametrize("name", PARAMETERIZED)
def test_scoped_parameters(spark, sf001, name, variant):
    params = VARIANTS[variant]
    report = REPORTS[name]
    rng = params.time_range(Tables(spark, sf001))
    sql = render(report.sql, params.scope(), rng, params.as_of, params.grain, params.contractor_id,
                 params.driver_id)
    assert_same(report.job(spark, sf001, params), sf001, sql)


@pytest.mark.parametrize("name", WITH_SQL)
def test_odd_rows(spark, odd_dir, name):
    """Nulls, repeated rows and repeated keys change nothing in the agreement."""
    report = REPORTS[name]
    assert_same(report.job(spark, odd_dir, JobParams()), odd_dir, render(report.sql))


@pytest.mark.parametrize("name", PARAMETERIZED)
def test_odd_rows_under_an_agency_scope(spark, odd_dir, name):
    params = VARIANTS["agency_week"]
    report = REPORTS[name]
    rng = params.time_range(Tables(spark, odd_dir))
    sql = render(report.sql, params.scope(), rng, params.as_of, params.grain, params.contractor_id,
                 params.driver_id)
    assert_same(report.job(spark, odd_dir, params), odd_dir, sql)
