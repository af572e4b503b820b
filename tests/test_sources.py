import gzip
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support.builders import (
    HEADER,
    list_data_files,
    create_df,
    make_sale,
    write_csv,
    write_lines,
)
from tests.support.compare import collect_column, collect_rows
from tests.support.failures import failing
from tests.support.plans import max_partition_fraction
from tillworks import storage
from tillworks.operators.constraints import ConstraintError
from tillworks.plans.execution import materialize
from tillworks.schemas import INT, LONG, schema
from tillworks.sources import csv_files, paged_api
from tillworks.sources.journal import Journal, Summary
from tillworks.sources.parquet_table import ParquetTable, gather_partitions
from tillworks.sources.text_lines import (
    number_matching_lines,
    read_lines,
    read_numbered_lines,
)

AMOUNT_SCHEMA = schema(amount=LONG, part=INT)


class TestWorkFolder:
    def test_is_created_under_checkpoint_dir(self, spark):
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
        )
        (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
        assert checkpoint_dir.removeprefix("file:") in file

    def test_requires_checkpoint_dir_on_cluster(self, spark, monkeypatch):
        monkeypatch.setattr(
            spark.conf, "get", lambda key, *_: {"spark.master": "yarn"}.get(key)
        )
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            storage.create_work_folder(spark, "rows")


class TestCsvFiles:
    def test_line_numbers_are_independent_of_input_splits(
        self, spark, tmp_path, configure
    ):
        configure({"spark.sql.files.maxPartitionBytes": "500"})
        lines = [f"line {line_no}" if line_no % 10 else "" for line_no in range(1, 400)]
        write_lines(tmp_path / "plain.csv", lines)
        (tmp_path / "packed.csv.gz").write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
        numbered_df = read_numbered_lines(spark, str(tmp_path))
        configure({"spark.sql.files.maxPartitionBytes": "700"})
        assert collect_rows(numbered_df, "line_no", "line_text") == sorted(
            [*enumerate(lines, 1)] * 2
        )

    def test_matching_lines_keep_original_line_numbers(
        self, spark, tmp_path, configure, as_if_large
    ):
        configure({"spark.sql.files.maxPartitionBytes": "200"})
        line_numbers = [1, 2, 150, *range(300, 380), 399]
        lines = [
            "this" if line_no in line_numbers else "no" for line_no in range(1, 400)
        ]
        for name in ("a.csv", "b.csv"):
            write_lines(tmp_path / name, lines)
        matched_df = number_matching_lines(
            read_lines(spark, str(tmp_path)), col("line_text") == "this"
        )
        assert collect_column(matched_df, "line_no") == sorted(line_numbers * 2)

    def test_handles_bom_quotes_and_ragged_rows(self, spark, tmp_path):
        lines = [
            f"\ufeff{HEADER}\r",
            '"T""1"," a,b ",""\r',
            "\r",
            "T2,,,,,,,Cash,extra\r",
        ]
        df = csv_files.read_csv(spark, write_lines(tmp_path / "a.csv", lines))
        assert collect_rows(df) == [
            ('T"1', " a,b ", *[None] * 6),
            ("T2", *[None] * 6, "Cash"),
        ]

    def test_strict_header_check_reports_file_and_missing_columns(
        self, spark, tmp_path
    ):
        write_csv(tmp_path / "good.csv", [make_sale("T1")])
        write_csv(
            tmp_path / "bad.csv", [], header=HEADER.replace("region_id", "Region_Id")
        )
        with pytest.raises(ConstraintError, match=r"bad\.csv.*'region_id'") as exc_info:
            csv_files.require_headers(spark, str(tmp_path))
        assert "good.csv" not in str(exc_info.value)


@pytest.mark.parametrize(("status", "requests"), [(503, 3), (429, 3), (404, 1)])
def test_api_retries_only_transient_errors(spark, monkeypatch, status, requests):
    requested_urls = []

    def raise_http_error(request, timeout):
        requested_urls.append(request.full_url)
        raise HTTPError(request.full_url, status, "made up for the test", None, None)

    monkeypatch.setattr(paged_api, "urlopen", raise_http_error)
    api = paged_api.PagedApi(
        "https://shop.invalid/sales?after={after}&page={page}", pauses=(0, 0)
    )
    with pytest.raises(HTTPError):
        api.read(spark, AMOUNT_SCHEMA, "a&b", connections=1)
    assert (
        requested_urls == ["https://shop.invalid/sales?after=a%26b&page=1"] * requests
    )


@pytest.mark.parametrize(
    "task_load", ["1k", "1m"], ids=["large write", "middling write"]
)
def test_skewed_partition_write_is_split_across_tasks(
    spark, as_if_large, configure, task_load
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_load})
    partition_col = when(col("id") % 2 == 0, 0).otherwise(col("id") % 50)
    skewed_df = spark.range(20_000, numPartitions=8).withColumn("part", partition_col)
    assert max_partition_fraction(gather_partitions(skewed_df, ("part",))) < 0.2


class TestJournal:
    @pytest.fixture
    def journal(self, spark, tmp_path):
        """Return a journal seeded with amounts 10 to 40 in partitions 1 to 4."""

        def update_totals(totals_df, new_df):
            return (
                totals_df.unionByName(new_df)
                .groupBy("part")
                .agg(F.sum("amount").alias("amount"))
            )

        table, summary_table = (
            ParquetTable(spark, str(tmp_path / name), AMOUNT_SCHEMA, ("part",))
            for name in ("rows", "sums")
        )
        journal = Journal(table, Summary(summary_table, update_totals))
        journal.commit(
            create_df(
                spark,
                [(10 * partition, partition) for partition in (1, 2, 3, 4)],
                AMOUNT_SCHEMA,
            )
        )
        return journal

    @staticmethod
    def change(journal):
        """Overwrite partition 1 with its amounts doubled, empty partition 2, and append to 3 and 5."""
        doubled_df = journal.table.read_below(1).withColumn("amount", col("amount") * 2)
        new_df = create_df(journal.table.spark, [(3, 3), (5, 5)], AMOUNT_SCHEMA)
        return journal.commit(doubled_df.union(new_df), [(1,), (2,)], marks={"feed": 7})

    @staticmethod
    def assert_changed(journal):
        assert journal.recover() == {"feed": 7}
        assert collect_rows(journal.table.read()) == [
            (3, 3),
            (5, 5),
            (20, 1),
            (30, 3),
            (40, 4),
        ]
        assert collect_rows(journal.summary.table.read()) == [
            (5, 5),
            (20, 1),
            (33, 3),
            (40, 4),
        ]

    def test_commit_modifies_only_target_partitions(self, journal):
        original_files = list_data_files(journal.table.path)
        assert self.change(journal) == {(1,), (2,), (3,), (5,)}
        self.assert_changed(journal)
        retained_files = original_files & list_data_files(journal.table.path)
        assert {Path(file).parent.name for file in retained_files} == {
            "part=3",
            "part=4",
        }

    @pytest.mark.parametrize("after", [False, True])
    @pytest.mark.parametrize("step", ["set_aside", "take_files"])
    def test_recovery_applies_interrupted_commit_exactly_once(
        self, journal, step, after
    ):
        with failing(ParquetTable, step, after=after):
            self.change(journal)
        self.assert_changed(journal)

    @pytest.mark.parametrize(
        "target", ["/rows/part=2", "/rows/part=3/", "/sums/part=5"]
    )
    def test_recovers_from_failure_between_renames(self, journal, target):
        with failing(
            storage, "move", lambda _, source, destination: target in destination
        ):
            self.change(journal)
        self.assert_changed(journal)

    def test_each_row_is_written_once(self, spark, journal, tmp_path):
        original_names = {Path(file).name for file in list_data_files(tmp_path)}
        self.change(journal)
        new_files = [
            file
            for file in list_data_files(tmp_path)
            if Path(file).name not in original_names
        ]
        assert {Path(file).parts[0] for file in new_files} == {"rows", "sums"}

    def test_interrupted_commit_blocks_next_commit(self, journal):
        with failing(ParquetTable, "take_files"):
            self.change(journal)
        with pytest.raises(RuntimeError, match="Recover"):
            self.change(journal)

    def test_commit_without_journal_record_has_no_effect(self, journal):
        with failing(storage, "write_record"):
            self.change(journal)
        assert journal.recover() == {}
        assert collect_column(journal.table.read(), "amount") == [10, 20, 30, 40]

    def test_append_ignores_temporary_files_from_aborted_write(self, spark, journal):
        stale_temp_path = (
            f"{journal.table.path}/_temporary/0/task_1_0001_m_000000/part=1"
        )
        spark.range(1).toDF("amount").write.parquet(stale_temp_path)
        self.change(journal)
        self.assert_changed(journal)
