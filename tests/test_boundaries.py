"""Boundary-value tests for audit checks, reports and maps, using synthetic rows."""

import hashlib
import unicodedata
from fractions import Fraction

from tallyard.audit.stations import (
    draw_audit_sample,
    compute_ballot_completeness,
    find_duplicate_results,
    find_outliers,
)
from tallyard.geography import maps, surroundings
from tallyard.operators.tables import create_local_dataframe
from tallyard.reports import parties, people
from tallyard.schemas import POSTCODE_SHAPES
from tests.support.rows import assert_same_rows, collect_rows
from tests.support.shapes import box, encode_geometry

VOTE_SCHEMA = (
    "kieskring_id string, gemeente_id string, bureau_id string, party_id int, candidate_nr int, "
    "votes int"
)
CANDIDATE_SCHEMA = (
    "kieskring_id int, party_id int, candidate_nr int, candidate_id string, first_name string, "
    "infix string, last_name string"
)
INT32_MAX = 2**31 - 1


def make_vote_df(spark, stations: dict):
    """Build votes for one municipality in region 1 from (party, position, votes) tuples per station."""
    rows = [
        ("01", "0001", bureau_id, *result)
        for bureau_id, results in stations.items()
        for result in results
    ]
    return create_local_dataframe(spark, rows, VOTE_SCHEMA)


def make_candidates_df(spark, slots):
    rows = [
        (1, party, nr, f"{party}-{nr}", f"No. {nr}", None, None) for party, nr in slots
    ]
    return create_local_dataframe(spark, rows, CANDIDATE_SCHEMA)


def make_map_inputs(spark, sites):
    """Build vote and shape DataFrames for one-hectare postcodes.

    Each site is (x, y, inhabitants, party, votes), where (x, y) is the south-west corner.
    """
    vote_rows, shape_rows = [], []
    for fid, (x, y, inhabitants, party, votes) in enumerate(sites):
        vote_rows.append((f"(postcode: {1000 + fid} AA)", party, votes))
        geometry = encode_geometry([box(x, y, x + 100, y + 100)])
        shape_rows.append((fid, f"{1000 + fid}AA", inhabitants, geometry))
    staged_df = create_local_dataframe(
        spark, vote_rows, "bureau string, party_id int, votes int"
    )
    return staged_df, create_local_dataframe(spark, shape_rows, POSTCODE_SHAPES)


def test_duplicate_detection_ignores_order_and_repeated_rows_but_not_nulls(spark):
    original = [(1, 1, 5), (1, 2, 0), (1, None, 2)]
    vote_df = make_vote_df(
        spark,
        {
            "original": original,
            "copy": original[::-1] * 2,
            "null for zero": [(1, 1, 5), (1, 2, None), (1, None, 2)],
            "null moved": [(1, 1, 5), (1, 2, 0), (None, 1, 2)],
            "64 places down": [(1, 65, 5), (1, 2, 0), (1, None, 2)],
            "no votes": [(1, 1, 0)],
            "no votes either": [(1, 1, 0)],
            None: original,
        },
    )
    assert_same_rows(
        find_duplicate_results(vote_df), [("copy", "copy", 2), ("original", "copy", 2)]
    )


def test_completeness_counts_distinct_positions_including_large_and_negative(spark):
    positions = [1, 1, 63, 64, 65, 0, -1, INT32_MAX, None]
    vote_df = make_vote_df(
        spark, {"a": [(1, nr, 10) for nr in positions], "b": [(None, 1, 3)]}
    )
    candidates_df = make_candidates_df(
        spark, [(1, 1), (1, 1), (1, 2), (1, 64), (None, 1)]
    )
    assert_same_rows(
        compute_ballot_completeness(vote_df, candidates_df),
        [("01", "a", 7, 3, 1, 5, 50), ("01", "b", 0, 3, 3, 0, 0)],
    )


def test_share_difference_at_threshold_is_not_an_outlier(spark):
    # In floating point, 0.4 - 0.3 is greater than 0.1. The products also overflow 64 bits.
    scale = INT32_MAX // 10
    shares = {"a": (4, 6), "b": (3, 7)}
    stations = {
        name: [(1, 1, x * scale), (2, 1, y * scale)] * 9
        for name, (x, y) in shares.items()
    }
    assert find_outliers(make_vote_df(spark, stations)).count() == 0
    stations["a"].append((1, 1, 1))
    assert find_outliers(make_vote_df(spark, stations)).count() == 4


def test_audit_sample_selects_lowest_hashes_in_large_municipality(spark):
    names = [f"station {number}" for number in range(10_001)]
    sorted_by_hash = sorted(
        names, key=lambda name: hashlib.sha256(f"dice:{name}".encode()).digest()
    )
    sample_df = draw_audit_sample(
        make_vote_df(spark, dict.fromkeys(names, [(1, 1, None)])), 10, "dice"
    )
    expected = [(name, rank, 0) for rank, name in enumerate(sorted_by_hash[:1001], 1)]
    assert_same_rows(sample_df.select("bureau_id", "draw_nr", "votes"), expected)


def test_ties_are_broken_by_lowest_party_id(spark):
    vote_df = make_vote_df(
        spark, {"a": [(3, 1, 5), (2, 1, 5), (1, 1, 0), (None, 1, 9)]}
    )
    assert collect_rows(parties.find_municipal_winners(vote_df)) == [
        ("0001", 10, 2, 3, 0.5, 0, 2.0)
    ]
    national_df = parties.allocate_seats_by_area(vote_df, seats=3).filter(
        "level = 'nation'"
    )
    assert_same_rows(national_df.select("party_id", "seats"), [(2, 2), (3, 1)])


def test_preference_votes_must_exceed_the_threshold(spark):
    # With three seats the electoral quota is 40 votes, so the threshold is 10.
    votes_by_position = {1: 96, 2: 1, 3: 2, 4: 10, 5: 11}
    vote_df = make_vote_df(
        spark, {"a": [(1, nr, votes) for nr, votes in votes_by_position.items()]}
    )
    candidates_df = make_candidates_df(spark, [(1, nr) for nr in votes_by_position])
    elected_df = people.select_elected_candidates(
        vote_df, candidates_df, seats=3, threshold=Fraction(1, 4)
    )
    assert_same_rows(
        elected_df.select("seat_nr", "best_position", "by_preference"),
        [(1, 1, False), (2, 5, True), (3, 2, False)],
    )


def test_votes_are_summed_across_whitespace_and_unicode_name_variants(spark):
    names = [
        "Leider",
        "Tweede",
        "Derde",
        "Zoë",
        "Zoë ",
        unicodedata.normalize("NFD", "Zoë"),
    ]
    vote_counts = [105, 0, 0, 5, 5, 5]
    vote_df = make_vote_df(
        spark, {"a": [(1, nr, votes) for nr, votes in enumerate(vote_counts, 1)]}
    )
    candidate_rows = [
        (1, 1, nr, None, "A", None, name)
        for nr, name in [*enumerate(names, 1), (4, "Zoë ")]
    ]
    elected_df = people.select_elected_candidates(
        vote_df,
        create_local_dataframe(spark, candidate_rows, CANDIDATE_SCHEMA),
        seats=3,
    )
    assert_same_rows(
        elected_df.select("seat_nr", "last_name", "votes", "by_preference"),
        [(1, "Leider", 105, False), (2, "Zoë", 15, True), (3, "Tweede", 0, False)],
    )


def test_radius_and_distance_band_upper_bounds_are_exclusive(spark):
    sites = [
        (0, 0, 1, 1, 4),
        (500, 0, 1, 2, 8),
        (-1000, 0, 1, 1, 2),
        (9000, 0, 1, 1, 0),
    ]
    inputs = make_map_inputs(spark, sites)
    assert_same_rows(
        surroundings.estimate_party_shares(*inputs).drop("postcode"),
        [
            (1, 2, 0.5),
            (2, 2, 0.5),
            (1, 2, 0.2),
            (2, 2, 0.8),
            (1, 1, 1.0),
            (None, 0, None),
        ],
    )
    assert_same_rows(
        surroundings.compute_spatial_autocorrelation(*inputs).filter("party_id = 1"),
        [(1, 1, 3, 0, None), (1, 2, 3, 1, -1.0), (1, 3, 3, 1, 0.5), (1, 4, 3, 1, -1.0)],
    )
    assert (
        surroundings.compute_spatial_autocorrelation(
            inputs[0].limit(0), inputs[1]
        ).collect()
        == []
    )


def test_density_band_lower_bound_is_inclusive(spark):
    bands = {
        0: "under_500",
        4: "under_500",
        5: "500_to_2500",
        25: "2500_to_10000",
        100: "10000_up",
    }
    bands |= {-99997: "unknown", -99995: "unknown"}
    inputs = make_map_inputs(
        spark, [(0, 0, inhabitants, inhabitants, 1) for inhabitants in bands]
    )
    assert_same_rows(
        maps.compute_shares_by_density(*inputs).select("party_id", "band"),
        bands.items(),
    )


def test_strongholds_require_edge_adjacency_including_negative_coordinates(spark):
    sites = [
        (-500, 0, 1, 1, 3),
        (0, 0, 1, 1, 4),
        (950, 950, 1, 1, 5),
        (1500, 0, 1, 2, 0),
    ]
    strongholds_df = maps.find_strongholds(
        maps.build_vote_grid(*make_map_inputs(spark, sites))
    )
    assert_same_rows(strongholds_df, [(-1, 0, 1, 2, 7), (1, 1, 1, 1, 5)])


def test_spread_is_numerically_stable_for_large_coordinates(spark):
    offset = 1e9
    sites = [
        (offset, offset, 1, 1, 7),
        (offset + 2, offset, 1, 1, 7),
        (offset, offset, 1, 2, 3),
    ]
    assert_same_rows(
        maps.compute_vote_centres(*make_map_inputs(spark, sites)),
        [(1, 14, offset + 51, offset + 50, 1.0), (2, 3, offset + 50, offset + 50, 0.0)],
    )
