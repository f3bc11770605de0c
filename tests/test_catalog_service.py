"""Tests for fetching and ingesting catalog service responses, without network access.

The API key and the corrupted payloads are made up for these tests.
"""

import io
import json
import re
import urllib.request
from datetime import date, datetime
from urllib.error import HTTPError

import pytest

from seasongap.operators.audit import audit_findings, incomplete_report
from seasongap.operators.responses import validate_responses
from seasongap.plans import catalogs
from seasongap.schemas import MissingColumnsError
from seasongap.sources import service
from seasongap.sources.service import CatalogService, http_get
from seasongap.sources.store import KeyedTable
from seasongap.sources.tables import Tables, scan_catalog
from tests.shelf import AS_OF, SeasonSpec, build_sample_tables
from tests.support import bag, read_rows, write_tables

URL = "https://catalog.invalid/series/{series_id}/{lang}"


def answer(*episodes: dict) -> str:
    return json.dumps({"seasons": [{"season": 1, "episodes": list(episodes)}]})


def make_responses_df(spark, *rows):
    """Build a responses DataFrame from (fetch id, series id, day of August, status, payload)."""
    records = [
        (n, series, "en", datetime(2020, 8, day), *rest)
        for n, series, day, *rest in rows
    ]
    return spark.createDataFrame(records, catalogs.RESPONSES_SCHEMA)


def brute_force_episodes(responses: list[dict]) -> list[tuple]:
    def parse_date(text):
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        except (TypeError, ValueError):
            return None

    latest_by_key = {}
    for row in sorted(responses, key=lambda row: (row["fetched_at"], row["fetch_id"])):
        try:
            seasons = json.loads(row["payload"])["seasons"]
        except (TypeError, ValueError, KeyError):
            continue
        if row["http_status"] == 200 and isinstance(seasons, list):
            latest_by_key[row["series_id"], row["lang"]] = row["fetch_id"], seasons
    return [
        (
            *key,
            fetch_id,
            season.get("season"),
            entry.get("episode"),
            parse_date(entry.get("first_aired")),
        )
        for key, (fetch_id, seasons) in latest_by_key.items()
        for season in filter(None, seasons)
        for entry in (entry or {} for entry in season.get("episodes") or [])
    ]


def test_ingest_matches_brute_force(spark, data_dir):
    expected = brute_force_episodes(read_rows(data_dir, "catalog_responses"))

    assert bag(catalogs.catalog_response_ingest(spark, data_dir).collect()) == bag(
        expected
    )


def test_validation_assigns_expected_rejection_reasons(spark):
    payloads_by_reason = {
        None: [
            ' {"seasons": []}\r\n',
            '{"seasons": [null, {}], "first_aired": 5, "_unparsed": "x"}',
            answer(None, {"first_aired": None, "rating": [1]}, {"first_aired": "TBA"}),
        ],
        "not_a_json_object": [
            None,
            "",
            "null",
            '{"seasons": [',
            '{"seasons": []} and more',
            '{"seasons": []}{"seasons": []}',
            '{"seasons": []},{"seasons": []}',
            '{"seasons": []}]',
            '{"seasons": []},1] junk }',
            '{"seasons": []},"x"]{}',
            '{"seasons": []}}',
            '[{"seasons": []}]',
            '{"seasons": [], "score": NaN}',
        ],
        "wrong_shape": [
            "{'seasons': []}",
            '{"seasons": "unavailable"}',
            '{"seasons": {"season": 1}}',
            '{"seasons": [1]}',
            '{"seasons": [{"season": "1"}]}',
            answer({"episode": 1.5}),
            answer({"episode": 2**31}),
            answer({"first_aired": 2013}),
        ],
        "no_seasons": [
            '{"error": "try later"}',
            '{"seasons": null}',
            '{"Seasons": []}',
        ],
    }
    cases = [
        (200, payload, reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    cases += [(None, None, "no_answer"), (500, answer(), "error_status")]
    responses_df = make_responses_df(
        spark, *((n, 1, 1, *case[:2]) for n, case in enumerate(cases))
    )

    actual_reasons = dict(
        validate_responses(responses_df).select("fetch_id", "reason").collect()
    )

    assert [(*case[:2], actual_reasons[n]) for n, case in enumerate(cases)] == cases


def test_only_newer_valid_response_replaces_series(spark, tmp_path):
    one_episode = answer({"episode": 1})
    two_episodes = answer({"episode": 1}, {"episode": 2})
    first_batch_df = make_responses_df(
        spark, *((series, series, 10, 200, two_episodes) for series in range(1, 6))
    )
    second_batch_df = make_responses_df(
        spark,
        (11, 1, 11, 200, one_episode),
        (12, 2, 9, 200, one_episode),
        (13, 3, 11, 200, one_episode[:-1]),
        (13, 3, 11, 200, one_episode[:-1]),
        (14, 4, 11, 200, '{"seasons": []}'),
    )

    for batch_df in (first_batch_df, second_batch_df, second_batch_df, first_batch_df):
        stored_df = catalogs.ingest_responses(batch_df, tmp_path)

    counts_df = stored_df.filter("is_episode").groupBy("series_id", "fetch_id").count()
    assert bag(counts_df.collect()) == bag(
        [(1, 11, 1), (2, 2, 2), (3, 3, 2), (5, 5, 2)]
    )
    quarantine = KeyedTable(
        spark, tmp_path / "bad_responses", catalogs.BAD_RESPONSES_SCHEMA, ["fetch_id"]
    )
    quarantined_df = quarantine.read().select("fetch_id", "payload", "reason")
    assert quarantined_df.collect() == [(13, one_episode[:-1], "not_a_json_object")]


def test_fetch_deduplicates_series_and_skips_fresh_ones(spark, tmp_path):
    seasons = [
        SeasonSpec("Alpha", "101", "1", [1]),
        SeasonSpec("Alpha HD", " 101", "2", [1]),
        SeasonSpec("Bravo", "102", "1", [1]),
        SeasonSpec("Specials only", "103", "0", [1]),
        SeasonSpec("Unidentified", "-1", "1", [1]),
    ]
    library = Tables(
        spark, write_tables(tmp_path / "in", **build_sample_tables(seasons))
    ).library()
    payload = answer(*({"episode": n, "first_aired": f"2020-01-0{n}"} for n in (1, 2)))
    request_log = tmp_path / "requests.log"

    def fake_transport(request, timeout):
        with request_log.open("a") as log:
            log.write(f"{request.selector}\n")
        return (200, payload) if "/101/" in request.selector else (404, "{}")

    client = CatalogService(
        URL, connections=2, requests_per_second=1000, transport=fake_transport
    )

    catalog_df = catalogs.load_live_catalog(library, client, tmp_path)
    report_df = incomplete_report(audit_findings(library, catalog_df, AS_OF))
    assert report_df.collect() == [("Alpha", "1 (1/2)", "[2]")]
    assert sorted(request_log.read_text().split()) == [
        "/series/101/en",
        "/series/102/en",
    ]

    responses_df = catalogs.fetch_catalog(library, client, tmp_path, fresh_from=AS_OF)
    statuses = responses_df.select("series_id", "http_status").collect()
    assert bag(statuses) == bag([(101, 200), (102, 404), (102, 404)])


def test_interrupted_fetch_resumes_and_old_responses_are_not_reparsed(
    spark, tmp_path, monkeypatch
):
    seasons = [SeasonSpec(f"Show {n}", str(n), "1", [1]) for n in range(1, 13)]
    library = Tables(
        spark, write_tables(tmp_path / "in", **build_sample_tables(seasons))
    ).library()
    request_log = tmp_path / "requests.log"
    payload = answer({"episode": 1})

    def fake_transport(request, timeout):
        with request_log.open("a") as log:
            log.write(f"{request.selector}\n")
        return 200, payload

    client = CatalogService(
        URL, requests_per_second=1e6, series_per_commit=6, transport=fake_transport
    )
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        fetch_once = iter([catalogs.fetch_responses])
        patch.setattr(
            catalogs, "fetch_responses", lambda *args: next(fetch_once)(*args)
        )
        catalogs.load_live_catalog(library, client, tmp_path)
    assert 0 < len(request_log.read_text().split()) < 12

    assert catalogs.load_live_catalog(library, client, tmp_path).count() == 12
    assert bag(zip(request_log.read_text().split())) == bag(
        [f"/series/{n}/en"] for n in range(1, 13)
    )

    monkeypatch.setattr(
        catalogs, "ingest_responses", lambda responses_df, _: responses_df
    )
    assert catalogs.load_live_catalog(library, client, tmp_path).count() == 12
    assert len(request_log.read_text().split()) == 24


@pytest.mark.parametrize(
    ("statuses", "waits"),
    [([404], []), ([None, 429, 200], [1, 2]), ([503, 503, 503, 503], [1, 2, 4])],
)
def test_transient_errors_are_retried_with_exponential_backoff(
    monkeypatch, statuses, waits
):
    sleep_calls, status_iter = [], iter(statuses)
    monkeypatch.setattr(service.time, "sleep", sleep_calls.append)

    def fake_transport(request, timeout):
        assert request.get_header("Authorization") == "Bearer made-up-key"
        return next(status_iter), "body"

    client = CatalogService(
        URL, "made-up-key", requests_per_second=1e12, transport=fake_transport
    )

    assert client.ask(7, "en") == (statuses[-1], "body")
    assert sleep_calls == waits
    assert "made-up-key" not in repr(client)


def test_rate_limit_is_shared_across_connections(monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(service.time, "sleep", sleep_calls.append)
    client = CatalogService(
        URL, connections=4, requests_per_second=2, transport=lambda *_: (200, "")
    )

    client.ask(7, "en")

    assert sleep_calls == [pytest.approx(2, abs=0.5)]


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (
            HTTPError(URL, 429, "Too Many Requests", {}, io.BytesIO(b"wait")),
            (429, "wait"),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_failures_as_responses(monkeypatch, failure, expected):
    def failing_urlopen(request, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)

    assert http_get(urllib.request.Request(URL), timeout=1) == expected


def test_scan_catalog_reads_json_lines_and_rejects_missing_fields(spark, tmp_path):
    payload = json.loads(answer({"episode": 1, "first_aired": "2020-01-01"}))
    lines = (
        json.dumps({"series_id": 7, "lang": lang, **payload}) for lang in ("en", "de")
    )
    (tmp_path / "catalog.jsonl").write_text("\n".join(lines))
    incomplete_df = spark.sql(
        "SELECT 7 AS series_id, 'en' AS lang, array(struct(1 AS season)) AS seasons"
    )
    incomplete_df.write.parquet(str(tmp_path / "bare"))

    flattened_df = scan_catalog(spark, tmp_path / "catalog.jsonl")

    assert flattened_df.collect() == [(7, 1, 1, date(2020, 1, 1), True)]
    with pytest.raises(MissingColumnsError, match="seasons.episodes.first_aired"):
        scan_catalog(spark, tmp_path / "bare")
