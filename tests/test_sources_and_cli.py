"""Tests for HTTP, JDBC and the CLI. Feed responses are mocked, so no server is required."""

from __future__ import annotations

import io
import urllib.error
import urllib.request
from urllib.response import addinfourl

import pytest
from coppice.sources import http


def test_poll_retries_until_success_or_three_attempts(spark, tmp_path):
    def fake_transport(poll, attempt):
        if (poll["group_number"], attempt) == (2, 1):
            raise TimeoutError
        return (400, "refused") if poll["group_number"] == 3 else (200, "{}")

    def record_sleep(seconds):
        with open(tmp_path / "waits", "a") as sleep_log:
            sleep_log.write(str(seconds))

    responses = http.execute_polls(
        http.build_polls(spark, [1, 2, 3], tick=9), fake_transport, record_sleep
    ).collect()
    assert sorted(
        (row.group_number, row.attempt, row.http_status) for row in responses
    ) == [
        (1, 1, 200),
        (2, 1, None),
        (2, 2, 200),
        (3, 1, 400),
        (3, 2, 400),
        (3, 3, 400),
    ]
    assert len({row.response_id for row in responses}) == 6
    assert sorted((tmp_path / "waits").read_text()) == ["2", "2", "3"]


def test_http_transport_returns_http_errors_as_responses(monkeypatch):
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        if len(calls) == 1:
            raise urllib.error.HTTPError(url, 503, "busy", {}, io.BytesIO(b"later"))
        return addinfourl(io.BytesIO("más".encode()), {}, url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = http.HttpTransport("http://feed.invalid/")
    assert [transport({"group_number": 6}, attempt) for attempt in (1, 2)] == [
        (503, "later"),
        (200, "más"),
    ]
    assert calls == [("http://feed.invalid/data?group_number=6", 30)] * 2
