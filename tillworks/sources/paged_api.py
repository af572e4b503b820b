"""Read transactions from a paginated JSON API.

Each page is an object such as ``{"pages": 12, "records": [{"transaction_id": ...}, ...]}``.
"""

import json
import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    from_json,
    inline,
    try_parse_json,
    udf,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tillworks.functions import json_text
from tillworks.plans.execution import materialize
from tillworks.schemas import TEXT, TRANSACTION_COLUMNS, schema

log = logging.getLogger(__name__)

_TIMEOUT_SECONDS = 60
_TOO_MANY_REQUESTS = 429


@dataclass(frozen=True)
class PagedApi:
    """An API client whose ``url`` template has a 1-based ``{page}`` and an optional ``{after}``.

    The API must return the oldest records first, so that new records do not shift page boundaries.
    Transient failures are retried using the backoff delays in ``pauses``, in seconds.
    """

    url: str
    records_field: str = "records"
    pages_field: str = "pages"
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    pauses: tuple[float, ...] = (1, 2, 4, 8, 16)

    def read(
        self,
        spark: SparkSession,
        columns: StructType,
        after: str | None,
        connections: int,
    ) -> DataFrame:
        """Read the records following the cursor ``after``, or all records if it is None.

        Executors fetch up to ``connections`` pages concurrently. Responses are materialized, so
        reusing the result sends no further requests.
        """
        page_count = json.loads(self._fetch(1, after))[self.pages_field]
        fetch_udf = udf(lambda page: self._fetch(page, after), TEXT)
        page_numbers = spark.range(1, page_count + 1, numPartitions=connections)
        responses = materialize(page_numbers.select(fetch_udf("id").alias("body")))
        page_schema = schema(**{self.records_field: ArrayType(columns)})
        page = from_json("body", page_schema, {"mode": "FAILFAST"})
        return responses.select(inline(page[self.records_field]))

    def _fetch(self, page: int, after: str | None) -> str:
        url = self.url.format(page=page, after=quote(after or ""))
        request = Request(url, headers=dict(self.headers))
        for delay in self.pauses:
            try:
                return _fetch_response(request)
            except OSError as error:
                if not _is_retryable(error):
                    raise
            time.sleep(delay)
        return _fetch_response(request)


def extract_records(pages: DataFrame) -> DataFrame:
    """Explode stored responses into records of strings, keeping all page columns except ``body``.

    Numbers keep their original formatting, and non-object records have all-null fields. Responses
    without a records array are counted and logged.
    """

    def parse_records(body: Column) -> Column:
        return json_text.field(try_parse_json(body), "records", "array<variant>")

    def extract_field(name: str) -> Column:
        is_number = (
            json_text.json_type(json_text.field(col("record"), name)) == "number"
        )
        source = when(is_number, col("as_written")).otherwise(col("record"))
        return json_text.field(source, name, "string").alias(name)

    body = col("body")
    if malformed_count := pages.filter(parse_records(body).isNull()).count():
        log.warning("%d responses hold no list of records", malformed_count)
    raw_records = parse_records(json_text.quote_json_numbers(body)).alias("as_written")
    exploded_df = pages.select(
        "*", inline(arrays_zip(parse_records(body).alias("record"), raw_records))
    )
    return exploded_df.select(
        *pages.drop("body").columns, *map(extract_field, TRANSACTION_COLUMNS)
    )


def _fetch_response(request: Request) -> str:
    with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return response.read().decode()


def _is_retryable(error: OSError) -> bool:
    if isinstance(error, HTTPError):
        return error.code >= 500 or error.code == _TOO_MANY_REQUESTS
    return True
