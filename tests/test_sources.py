"""Tests for CSV downloads and identifier mapping calls, using synthetic and often deliberately malformed inputs."""

import csv
import io
import json
from datetime import date, datetime
from shortbook.sources.identifier_service import (
    get_latest_mappings,
    build_mapping_requests,
    parse_mapping_responses,
    find_invalid_calls,
)
from tests.made_up import make_df


def test_mapping_requests_use_sorted_batches_of_100(spark, as_if_large):
    isins = [f"DE{i:010}" for i in range(201)]
    requests = sorted(
        build_mapping_requests(
            make_df(spark, "isin string", [(isin,) for isin in isins[::-1]])
        ).collect()
    )
    assert [request[:2] for request in requests] == [(0, 100), (1, 100), (2, 1)]
    assert [
        job["idValue"] for request in requests for job in json.loads(request.request)
    ] == isins
    assert requests[2].request == (
        '[{"idType":"ID_ISIN","idValue":"DE0000000200","exchCode":"GY","securityType":"Common Stock"}]'
    )


def test_invalid_calls_are_rejected_with_a_reason(spark):
    request = '[{"idValue": "DE1"}]'
    valid_response = '[{"data": [{"ticker": "AAA"}]}]'
    malformed_responses = [
        None,
        "busy",
        valid_response[:-2],
        valid_response[1:-1],
        valid_response + "]",
        valid_response.replace('"', "'"),
        "[null]",
        "[1]",
    ]
    cases = [
        (503, request, valid_response, "status"),
        (200, "{}", valid_response, "request"),
        (200, request, "[]", "result_count"),
    ]
    cases += [(200, request, response, "response") for response in malformed_responses]
    calls_df = make_df(
        spark,
        "mapping_calls",
        [
            (call_id, datetime(2013, 1, 1), *case[:3])
            for call_id, case in enumerate(cases)
        ],
    )
    assert [
        row.reason for row in find_invalid_calls(calls_df).orderBy("call_id").collect()
    ] == [case[3] for case in cases]
    assert parse_mapping_responses(calls_df).isEmpty()


def test_latest_mapping_is_used_even_if_empty(spark):
    request = '[{"idValue": "DE1"}, {"idValue": "DE2"}]'
    match = '{"data": [{"ticker": "AAA", "name": "AERO AG"}, {"ticker": "AA2"}]}'
    calls = [
        (2, datetime(2013, 1, 1), 200, request, f'[{match}, {{"data": []}}]'),
        (1, datetime(2013, 1, 2), 200, request, f'[{{"error": "not found"}}, {match}]'),
    ]
    mappings_df = get_latest_mappings(
        parse_mapping_responses(make_df(spark, "mapping_calls", calls))
    )
    assert sorted(mappings_df.collect()) == [
        ("DE1", None, None),
        ("DE2", "AAA", "AERO AG"),
    ]


def test_first_match_is_parsed_when_later_matches_are_malformed(spark):
    response = '[{"data": [{"ticker": "X", "name": "Y", "other": [1]}, 5, [], "text"]}]'
    calls_df = make_df(
        spark,
        "mapping_calls",
        [(1, datetime(2013, 1, 1), 200, '[{"idValue": "DE1"}]', response)],
    )
    assert parse_mapping_responses(calls_df).select(
        "isin", "ticker", "name"
    ).collect() == [("DE1", "X", "Y")]
