"""The event jobs. The corrupted events are made up for the tests."""

import json
import os
import random
from datetime import date
from pathlib import Path

import pytest

from tests.support.builders import event, create_df, write_lines
from tests.support.compare import collect_rows
from tillworks.streaming import events, queries
from tillworks.streaming.feeds import json_lines_feed, table_feed
from tillworks.streaming.running import start_foreach_batch, await_all


def read_json_lines(directory):
    files = sorted(Path(directory).rglob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_validate_events_assigns_first_matching_rejection_reason(spark):
    parse_error = "Invalid quantity, amount or event_time"
    expected_reasons = {
        event("T1", quantity=2.9, amount=0, customer_id=" "): None,
        event(7, quantity="3", amount=True, event_time="1970-01-01"): None,
        event("T1")[:-1]: "Malformed JSON",
        event("", without=["quantity"], amount=None): (
            "Missing required fields: amount, quantity, transaction_id"
        ),
        event("T1", quantity="2.9", amount=-1): parse_error,
        event("T1", quantity=0.9, amount="abc"): "Quantity must be greater than zero",
        event("T1", amount="NaN"): parse_error,
        event("T1", amount=-0.01, event_time="soon"): "Amount cannot be negative",
        event("T1", event_time=1790000000): parse_error,
    }
    validated_df = events.validate_events(
        create_df(spark, [(line,) for line in expected_reasons], "payload string")
    )
    assert (
        dict(validated_df.select("payload", "rejection_reason").collect())
        == expected_reasons
    )


def test_streaming_scan_matches_batch_scan(spark, inbox, tmp_path):
    inbox.deliver(event("T1", quantity=True), "", "[]")
    streamed_rows = []
    stream_df = events.scan_events(table_feed(spark, inbox.path))
    await_all(
        start_foreach_batch(
            stream_df,
            lambda batch_df, _: streamed_rows.extend(collect_rows(batch_df)),
            str(tmp_path),
        )
    )
    assert streamed_rows == collect_rows(
        events.scan_events(spark.read.parquet(inbox.path))
    )
    assert len(streamed_rows) == 2


class TestJsonLinesFeed:
    def test_raises_on_missing_input(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            json_lines_feed(spark, str(tmp_path / "nothing"), str(tmp_path / "intake"))

    @pytest.mark.parametrize("batch_files", [1, 3, 100])
    def test_lines_follow_file_arrival_order(
        self, spark, tmp_path, configure, batch_files
    ):
        configure({"spark.sql.files.maxPartitionBytes": "200"})
        source, received_rows = tmp_path / "source", []
        lines_by_file = {name: [f"{name} {i}" for i in range(100)] for name in "cbda"}

        def collect_batch(batch_df, _):
            received_rows.extend(collect_rows(batch_df, "arrival_seq", "payload"))

        for mtimes in ({"d": 2, "c": 1, "b": 2}, {"a": 3}):
            for name, mtime in mtimes.items():
                os.utime(
                    write_lines(source / f"{name}.jsonl", lines_by_file[name]),
                    (mtime, mtime),
                )
            intake_dir = str(tmp_path / "intake")
            feed = json_lines_feed(
                spark, str(source), intake_dir, maxFilesPerTrigger=batch_files
            )
            await_all(
                start_foreach_batch(feed, collect_batch, str(tmp_path / "checkpoint"))
            )
        assert received_rows == sorted(received_rows)
        assert [payload for _, payload in received_rows] == sum(
            lines_by_file.values(), []
        )
