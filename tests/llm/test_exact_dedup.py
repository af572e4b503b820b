import hashlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    create_df,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import sort_rows, collect_rows
from tillworks.llm import documents, exact_dedup
from tillworks.llm.exact_dedup import deduplicate_documents, find_duplicates
from tillworks.llm.hash_directory import HashDirectory

LONG_TEXT = generate_text(1, 40_000)
ROWS = [
    *enumerate(
        [
            "Same",
            "sAME",
            "same ",
            "É A",
            "é a",
            "É a",
            None,
            "",
            LONG_TEXT,
            LONG_TEXT,
            LONG_TEXT + ".",
        ]
    ),
    *[(20, "twice"), (20, "twice"), (20, "one id, another text")],
    *[(None, "same"), (None, "no id"), (None, "no id")],
    *((doc_id, f"text {doc_id % 70}") for doc_id in range(100, 200)),
    *((doc_id, "a third of all rows") for doc_id in range(200, 260)),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    return groups


def max_doc_id(ids):
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.mark.parametrize(
    "settings",
    [{}, {"bucket_bytes": 2000}, {"bucket_bytes": 4000, "key_bits": 2}],
    ids=["one bucket", "split buckets and overflow pages", "long chains"],
)
def test_find_duplicates_matches_reference_grouping(spark, settings):
    results = find_duplicates(
        with_conflicting_columns(create_df(spark, ROWS)), **settings
    ).collect()
    expected = [
        (doc_id, max_doc_id(ids), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in group_duplicates(ROWS).items()
        for doc_id in ids
    ]
    actual = [
        (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in results
    ]
    assert sort_rows(actual) == sort_rows(expected)
    retained_rows = [row for row in results if row.kept]
    assert (
        len(retained_rows)
        == len({row.text_sha256 for row in retained_rows})
        == len(group_duplicates(ROWS))
    )
    assert all(row.doc_id == row.keep_id for row in retained_rows)


@pytest.mark.parametrize("broadcast_keys", [1000, 0])
def test_keeps_one_row_per_group_and_preserves_columns(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_KEYS", broadcast_keys)
    docs_df = with_conflicting_columns(create_df(spark, ROWS))
    deduped_df = deduplicate_documents(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = [
        (doc_id, lower_ascii(text))
        for doc_id, text in collect_rows(deduped_df, "doc_id", "text")
    ]
    expected = [(max_doc_id(ids), text) for text, ids in group_duplicates(ROWS).items()]
    assert sort_rows(actual) == sort_rows(expected)


def test_hot_key_is_spread_across_index_pages(spark):
    rows = [
        (doc_id, "copy" if doc_id % 3 else f"text {doc_id}") for doc_id in range(600)
    ]
    index_df = exact_dedup.build_index(create_df(spark, rows), bucket_bytes=6000)
    assert max(Counter(collect_rows(index_df, "bucket", "page")).values()) < 100


def test_hash_directory_splits_only_buckets_over_capacity():
    assert HashDirectory.grow([1] * 8, capacity=8).buckets() == [0]
    directory = HashDirectory.grow([1, 1, 1, 1, 2, 2, 4, 4], capacity=4)
    assert directory.local_depths == (1, 1, 1, 1, 2, 2, 3, 3)
    assert directory.buckets() == [0, 0, 0, 0, 4, 4, 6, 7]
