"""Tests for the query plan properties needed to scale to large inputs."""

import re
from unittest.mock import Mock

import pytest
from hearthstat.jobs import parcels, workbooks
from hearthstat.sources.workbooks import open_workbooks
from tests.support.compare import physical_plan


def find_plan_lines(plan, prefix):
    return re.findall(rf"^{prefix}.*", plan, re.MULTILINE)


def find_shuffles_by_key(plan, key_pattern):
    return [
        line
        for line in find_plan_lines(plan, "Arguments: hashpartitioning")
        if re.search(key_pattern, line)
    ]


def test_annual_change_shuffles_facts_three_times(spark, sample_dir, without_broadcast):
    exchange_inputs = re.findall(
        r"\) Exchange\n(.*)",
        physical_plan(parcels.parcel_annual_change(spark, sample_dir)),
    )
    assert (
        sum(bool(re.search("pop#|sum#", columns)) for columns in exchange_inputs) == 3
    )


@pytest.mark.parametrize(
    "job",
    [
        workbooks.population_trend_from_workbooks,
        workbooks.housing_stock_trend_from_workbooks,
    ],
)
def test_workbook_report_does_not_recompute_edition_selection(
    spark, sample_dir, without_broadcast, job
):
    assert "max_by(workbook_id" not in physical_plan(job(spark, sample_dir))


def test_each_edition_batch_is_decoded_once_with_filter_pushdown(
    spark, sample_dir, monkeypatch
):
    decode_spy = Mock(wraps=open_workbooks)
    monkeypatch.setattr("hearthstat.sources.workbooks.open_workbooks", decode_spy)
    workbooks.workbook_edition_upsert(spark, sample_dir, batches=2)
    pushed_filters = [
        find_plan_lines(physical_plan(call.args[0]), "PushedFilters")
        for call in decode_spy.call_args_list
    ]
    assert len(pushed_filters) == 2
    assert all(
        re.search(r"(LessThanOrEqual|GreaterThan)\(received_at", filters)
        for (filters,) in pushed_filters
    )


def test_top_parcels_applies_partial_limit_before_county_shuffle(spark, sample_dir):
    assert "row_number(), 25, Partial" in physical_plan(
        parcels.top_growth_parcels(spark, sample_dir)
    )
