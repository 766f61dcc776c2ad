"""Test single reads, batch reads and analyses against a persisted warehouse."""

import hashlib
import json
import shutil
from base64 import urlsafe_b64encode
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SKEW_SETTINGS,
    assert_same_rows,
    run_expected_sql,
    input_table,
    new_session,
    records,
    stored,
    write_inputs,
)
from wardstar.errors import InvalidRequestError
from wardstar.jobs import find_jobs
from wardstar.plans.analysis.boarding import boarding_finding
from wardstar.plans.analysis.dashboards import dashboard_extracts
from wardstar.plans.reads import fingerprints, lists, profiles, single
from wardstar.plans.reads.requests import LIST_COLUMNS, rejected_requests
from wardstar.plans.warehouse.star import MART, StarSchema
from wardstar.sources.tables import table_path
from wardstar.vocabulary import BOARDING, TIER, TOTAL_SCORE, VOLUME


@pytest.fixture(scope="module")
def star(spark, odd_warehouse):
    return StarSchema.open(spark, odd_warehouse)


@pytest.fixture(scope="module")
def hospitals(odd_warehouse):
    return stored(odd_warehouse, MART)


def sorted_ccns(hospitals, sort):
    field = sort.removeprefix("-")
    descending = sort.startswith("-")
    sort_keys = [
        (row[field], row["ccn"]) for row in hospitals if row[field] is not None
    ]
    null_value_ccns = [row["ccn"] for row in hospitals if row[field] is None]
    return [ccn for _, ccn in sorted(sort_keys, reverse=descending)] + sorted(
        null_value_ccns, reverse=descending
    )


@pytest.mark.parametrize(
    "sort", ["ccn", "-hospital_name", "state", BOARDING, f"-{TOTAL_SCORE}"]
)
def test_pagination_returns_each_hospital_once_with_nulls_last(star, hospitals, sort):
    page = single.list_hospitals(star.hospital_mart, sort=sort, limit=8)
    fetched_rows = list(page.rows)
    while page.has_more:
        page = single.list_hospitals(
            star.hospital_mart, sort=sort, limit=8, after=page.resume_point
        )
        assert page.rows
        fetched_rows += page.rows
    assert [row["ccn"] for row in fetched_rows] == sorted_ccns(hospitals, sort)


def test_all_filters_must_match_and_values_are_treated_as_literals(star, hospitals):
    page = single.list_hospitals(
        star.hospital_mart, {"state": "tx", VOLUME: "low", TIER: None}
    )
    matching_rows = [
        row for row in hospitals if (row["state"], row[VOLUME]) == ("TX", "low")
    ]
    assert [row["ccn"] for row in page.rows] == sorted_ccns(matching_rows, "ccn") != []
    assert list(page.rows[0]) == list(LIST_COLUMNS)
    # Simulate a SQL injection attempt.
    assert single.list_hospitals(star.hospital_mart, {VOLUME: "' OR ''='"}).rows == []


@pytest.mark.parametrize(
    "parameters",
    [
        {"sort": "city"},
        {"sort": "--ccn"},
        {"limit": 0},
        {"limit": 501},
        {"filters": {"city": "Ashby"}},
        {"filters": {"state": "TEX"}},
        {"sort": "-state", "after": single.PageCursor("state", {}, "OH", "007001")},
        {"after": single.PageCursor("ccn", {"state": "OH"}, "007001", "007001")},
    ],
)
def test_list_hospitals_rejects_invalid_parameters(star, parameters):
    with pytest.raises(InvalidRequestError):
        single.list_hospitals(star.hospital_mart, **parameters)


def test_batch_pagination_resumes_from_cursors(spark, star, hospitals):
    sorts = [f"-{TOTAL_SCORE}", BOARDING, "-state"]

    def fetch_pages(cursors):
        base_request = {"endpoint": "list", "row_limit": 60}
        requests = [
            {
                **base_request,
                "request_id": request_id,
                "sort_by": sort,
                "page_cursor": cursors.get(request_id),
            }
            for request_id, sort in enumerate(sorts)
        ]
        requests_df = spark.createDataFrame(input_table("read_requests", requests))
        response_rows = records(
            lists.answer_list_requests(requests_df, star.hospital_mart)
        )
        return sorted(response_rows, key=lambda row: row["page_position"])

    first_pages = fetch_pages({})
    second_pages = fetch_pages(
        {
            row["request_id"]: row["next_cursor"]
            for row in first_pages
            if row["next_cursor"]
        }
    )
    assert not any(row["has_more"] or row["next_cursor"] for row in second_pages)
    for request_id, sort in enumerate(sorts):
        actual_ccns = [
            row["ccn"]
            for row in first_pages + second_pages
            if row["request_id"] == request_id
        ]
        assert actual_ccns == sorted_ccns(hospitals, sort)


def test_single_reads_match_batch_results(star, odd_dir):
    profile = max(
        run_expected_sql(odd_dir, "serve_profile_requests"),
        key=lambda row: len(row["measures"]),
    )
    del profile["request_id"]
    assert single.get_profile(star, profile["ccn"]).asDict(recursive=True) == profile

    peers = max(
        run_expected_sql(odd_dir, "serve_peer_requests"),
        key=lambda row: len(row["state_peers"]),
    )
    limits = {
        row["request_id"]: row["row_limit"] or 10
        for row in stored(odd_dir, "read_requests")
    }
    limit = limits[peers.pop("request_id")]
    assert (
        single.get_peers(star.hospital_mart, peers["ccn"], limit).asDict(recursive=True)
        == peers
    )


def test_single_reads_return_none_for_unknown_hospital(star):
    assert single.get_profile(star, "7001") is None
    assert single.get_peers(star.hospital_mart, "7001") is None


@pytest.mark.parametrize(
    "name",
    [
        "validate_requests",
        "serve_list_requests",
        "serve_profile_requests",
        "serve_peer_requests",
    ],
)
def test_requests_are_served_from_persisted_warehouse(
    spark, odd_dir, odd_warehouse, tmp_path, name
):
    shutil.copy(table_path(odd_dir, "read_requests"), tmp_path)
    responses_df = find_jobs()[name](spark, str(tmp_path), warehouse_dir=odd_warehouse)
    assert_same_rows(responses_df, run_expected_sql(odd_dir, name))


@pytest.mark.parametrize(
    "name",
    [
        "boarding_quartiles",
        "correlation_by_peer_group",
        "hospital_measures",
        "impact_rollup",
    ],
)
def test_analyses_require_only_persisted_warehouse(spark, odd_dir, odd_warehouse, name):
    assert_same_rows(
        find_jobs()[name](spark, odd_warehouse), run_expected_sql(odd_dir, name)
    )


def test_profiles_are_unchanged_above_broadcast_threshold(
    spark, odd_dir, odd_warehouse, monkeypatch
):
    monkeypatch.setattr(profiles, "MAX_BROADCAST_KEYS", 1)
    session = new_session(spark, SKEW_SETTINGS)
    responses_df = profiles.serve_profile_requests(
        session, odd_dir, warehouse_dir=odd_warehouse
    )
    assert_same_rows(responses_df, run_expected_sql(odd_dir, "serve_profile_requests"))


def test_boarding_finding_requires_only_persisted_mart(spark, odd_dir, odd_warehouse):
    finding_df = boarding_finding(
        spark, "unused", mart_path=table_path(odd_warehouse, MART)
    )
    assert_same_rows(finding_df, run_expected_sql(odd_dir, "boarding_finding"))


def test_dashboard_extracts_reconcile_with_mart_and_facts(
    spark, odd_dir, hospitals, tmp_path
):
    manifest = (
        dashboard_extracts(spark, odd_dir, str(tmp_path))
        .select("extract_name", "row_count")
        .collect()
    )
    assert dict(manifest) == {name: len(stored(tmp_path, name)) for name, _ in manifest}

    ed_hospitals = [row for row in hospitals if row["present_in_ed"]]
    extract = stored(tmp_path, "emergency_hospitals")
    assert_same_rows(
        extract, [{name: row[name] for name in extract[0]} for row in ed_hospitals]
    )
    peer_groups = stored(tmp_path, "emergency_peer_groups")
    group_sizes = {(row["state"], row[VOLUME]): row["hospitals"] for row in peer_groups}
    assert group_sizes == Counter((row["state"], row[VOLUME]) for row in ed_hospitals)
    assert dict(manifest)["financial_hospital_years"] == len(
        stored(odd_dir, "hospital_scores")
    )
    assert_same_rows(
        stored(tmp_path, "financial_subtotals"),
        run_expected_sql(odd_dir, "impact_rollup"),
    )


def fingerprint(payload):
    return hashlib.sha256(
        json.dumps(payload, sort_keys=True, separators=(",", ":")).encode()
    ).hexdigest()


def to_list_entry(row):
    return {name: row[name] for name in LIST_COLUMNS}


def test_entry_fingerprints_hash_canonical_json(spark, odd_dir, hospitals):
    expected = [
        {"ccn": row["ccn"], "fingerprint": fingerprint(to_list_entry(row))}
        for row in hospitals
    ]
    assert_same_rows(fingerprints.hospital_fingerprints(spark, odd_dir), expected)


def test_peer_fingerprints_hash_response_without_request_id(spark, odd_dir):
    expected = [
        {
            "request_id": response.pop("request_id"),
            "ccn": response["ccn"],
            "fingerprint": fingerprint(response),
        }
        for response in run_expected_sql(odd_dir, "serve_peer_requests")
    ]
    assert_same_rows(fingerprints.peer_answer_fingerprints(spark, odd_dir), expected)


def test_page_fingerprints_hash_entries_and_pagination_state(spark, odd_dir, hospitals):
    rows = sorted(
        run_expected_sql(odd_dir, "serve_list_requests"),
        key=lambda row: row["page_position"],
    )
    statuses = {
        row["request_id"]: row["request_status"]
        for row in run_expected_sql(odd_dir, "validate_requests")
    }

    def build_expected_row(request):
        page = [row for row in rows if row["request_id"] == request["request_id"]]
        cursor = None
        if page and page[-1]["has_more"]:
            sort = request["sort_by"] or "ccn"
            field, (last_row,) = sort.lstrip("-"), [
                row for row in hospitals if row["ccn"] == page[-1]["ccn"]
            ]
            cursor_payload = {
                "v": 1,
                "f": field,
                "d": sort != field,
                "lv": last_row[field],
                "lc": last_row["ccn"],
            }
            cursor = (
                urlsafe_b64encode(
                    json.dumps(cursor_payload, separators=(",", ":")).encode()
                )
                .decode()
                .rstrip("=")
            )
        pagination = {
            "has_more": bool(cursor),
            "limit": request["row_limit"] or 50,
            "next_cursor": cursor,
        }
        response = {
            "data": [to_list_entry(row) for row in page],
            "pagination": pagination,
        }
        return (
            request["request_id"],
            len(page),
            bool(cursor),
            cursor,
            fingerprint(response),
        )

    list_requests = [
        row for row in stored(odd_dir, "read_requests") if row["endpoint"] == "list"
    ]
    expected = [
        build_expected_row(request)
        for request in list_requests
        if statuses[request["request_id"]] == "ok"
    ]
    assert (
        sorted(fingerprints.list_page_fingerprints(spark, odd_dir).collect())
        == expected
    )


def test_profile_fingerprint_depends_on_value_order_but_not_dates(star):
    def collect_digests(values_df):
        return set(
            fingerprints.compute_profile_digests(
                star.hospital_mart, values_df
            ).collect()
        )

    df = profiles.get_warehouse_measure_values(star)
    assert collect_digests(
        df.withColumn("start_date", F.date_sub("start_date", 1))
    ) == collect_digests(df)
    reversed_end_date = F.date_from_unix_date(-F.unix_date("end_date"))
    assert collect_digests(
        df.withColumn("end_date", reversed_end_date)
    ) != collect_digests(df)


def test_rejections_report_parameter_value_and_constraints(spark, tmp_path):
    requests = [
        {"endpoint": None},
        {"endpoint": "list", "row_limit": 501, "state": " tx", "sort_by": "city"},
        {"endpoint": "list", "sort_by": "--ccn", "page_cursor": {}},
        {"endpoint": "list", "sort_by": "", "page_cursor": {"sort_by": "-ccn"}},
        {"endpoint": "list", "page_cursor": {"sort_by": "ccn"}},
        {"endpoint": "peers", "row_limit": 0, "state": "TEX"},
        {"endpoint": "profile", "ccn": "7001", "row_limit": 0},
        {"endpoint": "peers", "ccn": "007001", "row_limit": 50, "sort_by": "city"},
    ]
    batch = [
        {"request_id": request_id, **request}
        for request_id, request in enumerate(requests)
    ]
    data_dir = write_inputs(
        tmp_path, read_requests=batch, hospital_reference=[{"facility_id": "007001"}]
    )
    sort_fields = ["ccn", "hospital_name", "state", TOTAL_SCORE, BOARDING]
    assert sorted(rejected_requests(spark, data_dir).drop("details").collect()) == [
        (
            0,
            "endpoint",
            "unknown_endpoint",
            None,
            ["list", "profile", "peers"],
            None,
            None,
        ),
        (1, "row_limit", "invalid_parameter", "501", None, 1, 500),
        (1, "state", "invalid_parameter", " tx", None, 2, 2),
        (2, "sort_by", "invalid_parameter", "--ccn", sort_fields, None, None),
        (3, "page_cursor.sort_by", "invalid_cursor", "-ccn", ["ccn"], None, None),
        (4, "page_cursor.last_ccn", "invalid_cursor", None, None, None, None),
        (5, "row_limit", "invalid_parameter", "0", None, 1, 50),
        (6, "ccn", "not_found", "7001", None, None, None),
    ]


def test_fingerprints_change_only_for_modified_profiles(spark, odd_dir, star):
    before_rows = fingerprints.profile_fingerprints(spark, odd_dir).collect()
    measure_counts = Counter(
        row["ccn"] for row in run_expected_sql(odd_dir, "hospital_measures")
    )
    assert (
        Counter({row.ccn: row.measure_values for row in before_rows}) == measure_counts
    )

    updated_city = F.when(F.col("ccn") == "007002", "Elsewhere").otherwise(
        F.col("city")
    )
    is_restated = F.col("hospital_key") == hashlib.md5(b"007001").hexdigest()
    restated_score = F.when(is_restated, "1").otherwise(F.col("score_raw"))
    values_df = profiles.get_warehouse_measure_values(star).withColumn(
        "score_raw", restated_score
    )
    after_df = fingerprints.compute_profile_digests(
        star.hospital_mart.withColumn("city", updated_city), values_df
    )
    assert {row.ccn for row in set(before_rows) ^ set(after_df.collect())} == {
        "007001",
        "007002",
    }


def test_slice_fingerprints_differ_exactly_where_merge_changes_rows(spark, odd_dir):
    slices = records(fingerprints.changed_score_slices(spark, odd_dir))
    for row in slices:
        before = row.pop("fingerprint_before")
        after = row.pop("fingerprint_after")
        assert (before != after) == row["changed"]
        assert (before is None, after is None) == (
            row["rows_before"] == 0,
            row["rows_after"] == 0,
        )
    assert_same_rows(slices, run_expected_sql(odd_dir, "score_slice_changes"))
