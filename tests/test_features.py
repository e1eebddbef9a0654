"""Tests for the feature table against hand-computed expected values."""

from datetime import datetime

from lotwatch import Box, City, Grid
from lotwatch.plans.buildings import building_features, features_as_of
from lotwatch.plans.diagnostics import label_index
from tests.support import (
    BUILDING_A,
    BUILDING_B,
    BUILDING_C,
    OUT_OF_BOUNDS_POINT,
    A,
    B,
    C,
    D,
    add_records,
    make_call,
    make_crime,
    make_permit,
    collect_sorted_rows,
    make_ticket,
)

CUTOFF = datetime(2024, 1, 1)


def test_includes_only_buildings_with_ticket_or_permit(spark, tmp_path):
    tickets = [
        make_ticket(1, A, "$100.00"),
        make_ticket(2, A, "$300.00"),
        make_ticket(3, B, None),
        make_ticket(4, OUT_OF_BOUNDS_POINT),
    ]
    permits = [make_permit(1, A), make_permit(1, A), make_permit(2, C)]
    calls = [
        make_call(1, A, "2"),
        make_call(2, A, "5"),
        make_call(3, A, None),
        make_call(4, B, None),
        make_call(5, D),
    ]
    crimes = [make_crime(1, B), make_crime(1, B), make_crime(2, D)]
    assert collect_sorted_rows(
        building_features(
            spark, add_records(tmp_path, tickets + permits + calls + crimes)
        )
    ) == [
        (BUILDING_B, 42.3314, -83.0457, 0, 1, 0, 0, 0, 0, 1, 0, 0, 0, 2),
        (BUILDING_A, 42.33145, -83.04565, 1, 2, 400, 200, 100, 300, 3, 3.5, 2, 5, 0),
        (BUILDING_C, 42.40005, -83.09995, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_supports_custom_city_bounding_box_and_grid(spark, tmp_path):
    data_dir = add_records(
        tmp_path,
        [
            make_ticket(1, (-33.8682, 151.2091)),
            make_permit(1, (-33.8679, 151.2089)),
            make_ticket(2, A),
        ],
    )
    city = City(Box(south=-34, north=-33, west=151, east=152), Grid("0.001", "floor"))
    features_df = building_features(spark, data_dir, city)
    assert collect_sorted_rows(
        features_df, "building", "label", "violations_count"
    ) == [("[(-33.8680,151.2090)]", 1, 1)]


def test_features_as_of_does_not_leak_future_data(spark, tmp_path):
    records = [
        *(
            make_ticket(1, A, "$100.00"),
            make_permit(1, A, at=CUTOFF),
            make_call(1, A),
            make_crime(1, A, at=None),
        ),
        *(make_ticket(2, A, recorded_at=CUTOFF), make_ticket(3, A, at=CUTOFF)),
        *(make_ticket(4, B), make_permit(2, B, at=None)),
        *(
            make_ticket(5, C),
            make_permit(3, C, recorded_at=CUTOFF),
            make_permit(4, C, at=CUTOFF),
        ),
        make_permit(5, D, at=CUTOFF),
    ]
    features_df = features_as_of(spark, add_records(tmp_path, records))
    assert collect_sorted_rows(
        features_df, "building", "label", "fine_sum", "calls_count", "crimes_count"
    ) == [
        (BUILDING_B, 0, 50, 0, 0),
        (BUILDING_A, 1, 100, 1, 0),
    ]


def test_label_index_flips_only_when_positive_class_is_majority(spark, tmp_path):
    data_dir = add_records(tmp_path, [make_permit(1, A), make_ticket(1, B)])
    assert collect_sorted_rows(
        label_index(spark, data_dir), "label", "indexed_label"
    ) == [(0, 0), (1, 1)]
    add_records(tmp_path, [make_permit(2, C)])
    assert collect_sorted_rows(
        label_index(spark, data_dir), "label", "indexed_label"
    ) == [(0, 1), (1, 0), (1, 0)]
