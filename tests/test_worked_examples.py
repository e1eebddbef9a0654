"""Tests that check reports on small datasets against hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import udf

from lotwatch.plans import (
    buildings,
    diagnostics,
    exploration,
    maps,
    quality,
    steps,
    timing,
)
from lotwatch.plans.inputs import read_tickets
from tests.support import (
    BUILDING_A,
    BUILDING_B,
    BUILDING_C,
    BUILDING_D,
    OUT_OF_BOUNDS_POINT,
    DEFAULT_EVENT_TIME,
    A,
    B,
    C,
    D,
    add_records,
    address,
    make_call,
    make_crime,
    make_permit,
    collect_sorted_rows,
    make_ticket,
)

PLACEHOLDER_TIME = datetime(1970, 1, 1, 5)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, records: collect_sorted_rows(
        job(spark, add_records(tmp_path, records))
    )


def time_at_day(days):
    return DEFAULT_EVENT_TIME + timedelta(days=days)


def make_tickets_with_judgments(street_number, *judgments):
    return [
        make_ticket(
            1,
            OUT_OF_BOUNDS_POINT,
            violation_street_number=street_number,
            judgment_amt=amount,
        )
        for amount in judgments
    ]


def make_ticket_at_address(ticket_id, point, street_number, street_name="Elm"):
    return make_ticket(
        ticket_id,
        point,
        violation_street_number=street_number,
        violation_street_name=street_name,
    )


def test_street_number_mean_requires_six_parseable_judgments(run):
    records = make_tickets_with_judgments(
        5, *["$9"] * 5, "$1,000", None
    ) + make_tickets_with_judgments(6, *["$10"] * 5, "$70")
    assert [
        (row[0], row[-1]) for row in run(exploration.street_number_means, records)
    ] == [(6, 20.0)]


def test_ranking_breaks_ties_nulls_first_and_is_limited_to_200_rows(run):
    tied_records = [
        record
        for street_number in [*range(199), None]
        for record in make_tickets_with_judgments(street_number, *["$10"] * 6)
    ]
    ranking = run(
        exploration.top_street_numbers,
        tied_records + make_tickets_with_judgments(999, *["$11"] * 6),
    )
    assert ranking[:4] == [(1, 999, 11.0), (2, None, 10.0), (3, 0, 10.0), (4, 1, 10.0)]
    assert ranking[199:] == [(200, 197, 10.0)]


def test_owner_is_absentee_at_1001_metres_or_more(run):
    def address_north_of_a(metres):
        return address((round(A[0] + math.degrees(metres / 6_371_000), 9), A[1]))

    mailing_addresses = [
        address_north_of_a(0),
        address_north_of_a(1000.4),
        address_north_of_a(1000.6),
        address((91, 0)),
        "PO BOX 7",
    ]
    records = [
        *(make_ticket(1, A, mailing_address=text) for text in mailing_addresses),
        make_ticket(2, C),
    ]
    assert run(buildings.owner_distance, records) == [
        (BUILDING_A, 5, 3, 1, 667, 1001),
        (BUILDING_C, 1, 0, 0, None, None),
    ]


def test_coarser_grid_joins_permit_to_adjacent_ticket(run):
    sweep = run(
        buildings.grid_width_sweep,
        [
            make_ticket(1, A),
            make_permit(1, B),
            make_call(1, A),
            make_call(1, A),
            make_crime(1, C),
        ],
    )
    assert [row[0] for row in sweep] == [
        "0.00005",
        "0.0001",
        "0.0002",
        "0.0005",
        "0.001",
    ]
    assert (sweep[1], sweep[4]) == (("0.0001", 2, 1, 0, 2, 0), ("0.001", 1, 1, 1, 2, 0))


def test_tile_indices_round_down_including_at_boundaries(run):
    records = [
        make_ticket(1, (42.33, -83.045), "$10"),
        make_ticket(2, (42.3309, -83.0441), None),
        make_crime(1, (42.3299, -83.0451)),
    ]
    assert run(maps.density_tiles, records) == [
        (1, 423, -831, 2, 0, 0, 1, 10),
        (2, 4232, -8305, 0, 0, 0, 1, 0),
        (2, 4233, -8305, 2, 0, 0, 0, 10),
        (3, 42329, -83046, 0, 0, 0, 1, 0),
        (3, 42330, -83045, 2, 0, 0, 0, 10),
    ]


def test_mailing_values_are_compared_exactly(run):
    records = [
        make_ticket(
            1, A, mailing_state="MI", mailing_city="", mailing_zip_code="01234"
        ),
        make_ticket(
            2,
            OUT_OF_BOUNDS_POINT,
            mailing_state="MI",
            mailing_city=None,
            mailing_zip_code="1234",
        ),
        make_ticket(3, A, mailing_state="OH", violation_address="no point"),
    ]
    assert run(exploration.mailing_frequencies, records) == [
        ("mailing_city", "", 1),
        ("mailing_city", None, 1),
        ("mailing_state", "MI", 2),
        ("mailing_zip_code", "01234", 1),
        ("mailing_zip_code", "1234", 1),
    ]


def test_fees_with_null_code_are_grouped_as_unknown(run):
    records = [
        make_ticket(
            1, A, "$100", violation_code=None, admin_fee="$20", judgment_amt="$1,200"
        ),
        make_ticket(
            2,
            A,
            None,
            violation_code="unknown",
            admin_fee="-$5",
            state_fee="10",
            late_fee="$2.50",
        ),
        make_ticket(
            3, A, "n/a", violation_code="UNKNOWN", clean_up_cost="$7", judgment_amt="$8"
        ),
    ]
    assert run(exploration.fee_totals_by_code, records) == [
        ("UNKNOWN", 1, 0, 0, 0, 0, 7, 8),
        ("unknown", 2, 100, 25, 10, 2.5, 0, 0),
    ]


def test_feature_profile_includes_zero_filled_values(run):
    records = [
        make_ticket(1, A, "$10"),
        make_ticket(2, B, "$20"),
        make_ticket(3, C, None),
        make_permit(1, D),
    ]
    profile = run(diagnostics.feature_profile, records)
    assert len(profile) == 24
    assert [row for row in profile if row[1] == "fine_sum"] == [
        (0, "fine_sum", 3, 1, pytest.approx(10), pytest.approx(10), 0, 20),
        (1, "fine_sum", 1, 1, 0, None, 0, 0),
    ]


def test_unparseable_values_are_reported_but_missing_values_are_not(run):
    records = [
        make_ticket(1, A, "$1,500.00", admin_fee="n/a", mailing_address="PO BOX 7"),
        make_ticket(2, A, mailing_address="(REAR) (42.3, -83.1)"),
        make_permit(3, A, site_location="(42.3)"),
        make_permit(4, A, site_location="(42.3,\n-83.1)"),
    ]
    assert run(quality.unreadable_values, records) == [
        ("demolition_permits", 3, "site_location", "(42.3)"),
        ("violations", 1, "fine_amt", "$1,500.00"),
        ("violations", 2, "mailing_address", "(REAR) (42.3, -83.1)"),
    ]


def test_address_mapped_to_multiple_buildings_is_reported(run):
    same_address_tickets = [
        make_ticket_at_address(1, A, 7),
        make_ticket_at_address(2, A, 7, "ELM "),
        make_ticket_at_address(3, B, 7, "elm"),
    ]
    other_tickets = [
        make_ticket_at_address(4, C, 8),
        make_ticket_at_address(5, OUT_OF_BOUNDS_POINT, 8),
        make_ticket_at_address(6, C, 0),
        make_ticket_at_address(7, D, 0),
    ]
    assert run(buildings.scattered_addresses, same_address_tickets + other_tickets) == [
        (7, "ELM", 2, 3, 1)
    ]


def test_entry_delays_are_bucketed_by_whole_weeks(run):
    records = [
        *(
            make_crime(1, A, recorded_at=time_at_day(delay_days))
            for delay_days in (0, 6, 7, -1)
        ),
        make_call(1, A, at=None),
    ]
    assert run(quality.entry_delays, records) == [
        ("crimes", -1, 1),
        ("crimes", 0, 2),
        ("crimes", 1, 1),
        ("service_calls", None, 1),
    ]


def test_record_versions_are_distinguished_from_exact_duplicates(run):
    records = [
        make_ticket(1, A),
        make_ticket(1, A),
        make_ticket(1, A),
        make_ticket(1, A, "$9"),
        make_ticket(2, A),
        make_crime(1, A),
    ]
    assert run(quality.repeated_records, records) == [
        ("crimes", 1, 0, 0),
        ("demolition_permits", 0, 0, 0),
        ("service_calls", 0, 0, 0),
        ("violations", 2, 1, 2),
    ]


def test_unparseable_charges_remain_in_unexplained_balance(run):
    records = [
        make_ticket(1, A, "$100", admin_fee="$20", late_fee="1,5", judgment_amt="$135"),
        make_ticket(2, A, None),
    ]
    assert run(steps.ticket_balances, records) == [
        (1, 135, 120, 15),
        (2, None, 0, None),
    ]


def test_payment_statuses_parses_each_ticket_once_across_both_passes(
    spark, run, monkeypatch
):
    parse_count = spark.sparkContext.accumulator(0)
    instrumented_col = udf(lambda amount: parse_count.add(1) or amount, "double")(
        "judgment_amt"
    )
    monkeypatch.setattr(
        steps,
        "read_tickets",
        lambda *args: read_tickets(*args).withColumn("judgment_amt", instrumented_col),
    )
    records = [
        make_ticket(1, A, payment_status=status, judgment_amt=amount)
        for status, amount in zip("yyn", "159")
    ]
    assert run(steps.payment_statuses, records) == [("n", 1, 1), ("y", 2, 0)]
    assert parse_count.value == 3


def test_survival_probability_decreases_only_on_demolition_and_can_reach_zero(run):
    sites = [(42.3 + i / 100, -83.1) for i in range(5)]
    records = [
        *(make_ticket(1, site, at=time_at_day(0)) for site in sites[:3]),
        make_ticket(2, sites[0], at=PLACEHOLDER_TIME),
        make_permit(1, sites[0], at=time_at_day(-0.4)),
        make_permit(2, sites[1], at=time_at_day(10)),
        make_permit(3, sites[1], at=None),
        make_permit(4, sites[2], at=time_at_day(-1)),
        make_ticket(3, sites[3], at=time_at_day(6)),
        make_ticket(4, sites[4], at=time_at_day(10)),
        make_crime(1, sites[4], at=time_at_day(99)),
    ]
    assert run(timing.time_to_demolition, records) == [
        (0, 4, 1, 1, pytest.approx(0.75)),
        (4, 2, 0, 1, pytest.approx(0.75)),
        (10, 1, 1, 0, 0),
    ]


def test_crime_counts_include_outer_bounds_of_zones_and_time_windows(run):
    def point_north_of_c(cells):
        return round(C[0] + cells / 10_000, 5), C[1]

    permits = [
        make_permit(1, C),
        make_permit(2, C, at=time_at_day(50)),
        make_permit(3, D, at=time_at_day(2)),
        make_permit(4, A, at=PLACEHOLDER_TIME),
    ]
    time_boundary_crimes = [
        make_crime(1, C, at=time_at_day(days))
        for days in (-181, -180, -1, -1, 0, 1, 180, 181)
    ]
    zone_boundary_crimes = [
        make_crime(2, point_north_of_c(cells), at=time_at_day(9))
        for cells in (5, 6, 10, -10, 11)
    ]
    assert run(
        timing.crime_after_demolition,
        permits + time_boundary_crimes + zone_boundary_crimes,
    ) == [
        (BUILDING_D, date(2023, 6, 3), 0, 0, 0, 0, False),
        (BUILDING_C, date(2023, 6, 1), 3, 3, 0, 3, True),
    ]


def test_building_recovery_requires_majority_and_fallback_detection_requires_21_addresses(
    run,
):
    fallback_threshold_tickets = [
        make_ticket_at_address(0, point, 100 + i)
        for point, address_count in ((C, 21), (D, 20))
        for i in range(address_count)
    ]
    reference_tickets = [
        make_ticket_at_address(0, A, 1, "ÉLM"),
        make_ticket_at_address(0, A, 1, " élm "),
        make_ticket_at_address(0, B, 1, "élm"),
    ]
    reference_tickets += [
        make_ticket_at_address(0, A, 2),
        make_ticket_at_address(0, B, 2),
        make_ticket_at_address(0, A, 0),
    ]
    tickets_to_resolve = [
        make_ticket_at_address(1, C, 1, "Élm"),
        make_ticket_at_address(2, OUT_OF_BOUNDS_POINT, 2),
        make_ticket_at_address(3, OUT_OF_BOUNDS_POINT, 0),
        make_ticket_at_address(4, C, None),
        make_ticket_at_address(5, D, None),
        make_ticket_at_address(6, B, 1, "élm\t"),
    ]
    result = run(
        buildings.recover_ticket_buildings,
        fallback_threshold_tickets + reference_tickets + tickets_to_resolve,
    )
    assert len(result) == 53 and result[-6:] == [
        (1, True, "recovered", BUILDING_A),
        (2, False, "ambiguous", None),
        (3, False, "unmatched", None),
        (4, True, "unmatched", None),
        (5, False, "located", BUILDING_D),
        (6, False, "located", BUILDING_B),
    ]
