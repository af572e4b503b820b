from collections import Counter
from itertools import pairwise, product

import pytest

from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support.compare import sort_rows, collect_rows
from tillworks.llm import line_dedup
from tillworks.llm.line_dedup import (
    ChunkingConfig,
    split_into_chunks,
    remove_repeated_chunks,
)


def lines(prefix, count):
    return [f"{prefix}, line {i}" for i in range(count)]


PASSAGE = lines("shared", 60)
TEXTS = [
    *(None, "", "\n" * 40, "\n" * 40, "one line", "one line"),
    *(
        "\n".join(lines(offset, offset) + PASSAGE + lines(-offset, 3))
        for offset in range(1, 6)
    ),
    "\n".join(line.upper() for line in PASSAGE),
    "\n".join(lines("refrain", 20) * 3) + "\n",
    *["\n".join(lines("long", 20_000))] * 2,
]
ROWS = [*enumerate(TEXTS), (6, TEXTS[6]), (7, TEXTS[7]), (None, TEXTS[6])]


def iter_line_pairs():
    for doc_id, text in ROWS:
        doc_lines = (text or "").split("\n")
        for first, last in pairwise(
            i for i, line in enumerate(doc_lines) if line.strip()
        ):
            yield doc_id, first + 1, last - first + 1, "\n".join(
                doc_lines[first : last + 1]
            )


def brute_force_dedup(chunks, keep_first):
    """Deduplicate by scanning all chunks and line pairs in order, tracking the texts seen."""
    chunks = {*((row.document.doc_id, *row[1:]) for row in chunks), *iter_line_pairs()}
    chunks = sorted(chunks, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    occurrences = Counter(chunk for *_, chunk in chunks)
    seen = set()
    removed_spans = {}
    for doc_id, first_line, n_lines, chunk in chunks:
        if chunk in seen or (occurrences[chunk] > 1 and not keep_first):
            removed_spans.setdefault(doc_id, []).append(
                range(first_line, first_line + n_lines)
            )
        seen.add(chunk)
    for doc_id, text in ROWS:
        removed = set().union(*removed_spans.get(doc_id, []))
        retained_lines = (
            line
            for i, line in enumerate((text or "").split("\n"), 1)
            if i not in removed
        )
        yield doc_id, text and "\n".join(retained_lines), sum(
            i - 1 not in removed for i in removed
        ), len(removed)


@pytest.mark.parametrize("keep_first", [True, False])
def test_chunk_removal_matches_brute_force(spark, keep_first):
    docs_df = with_conflicting_columns(create_df(spark, ROWS))
    expected = brute_force_dedup(split_into_chunks(docs_df).collect(), keep_first)
    deduped_df = remove_repeated_chunks(docs_df, keep_first=keep_first)
    assert collect_rows(deduped_df) == sort_rows(expected)


def test_detects_duplicate_passage_at_any_offset(spark, as_if_large):
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_chunks(create_df(spark, ROWS)).collect()
    }
    assert all(
        rows_by_id[doc_id].text == TEXTS[doc_id] for doc_id in (*range(7), 11, 13)
    )
    for offset in range(2, 6):
        retained_lines = set(rows_by_id[5 + offset].text.split("\n"))
        assert len(retained_lines & set(PASSAGE)) < len(PASSAGE) / 3
        assert retained_lines - set(PASSAGE) == {
            *lines(offset, offset),
            *lines(-offset, 3),
        }


def test_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "repeated_rows", lambda rows, key: rows)
    docs_df = create_df(spark, ROWS)
    expected = brute_force_dedup(split_into_chunks(docs_df).collect(), keep_first=True)
    assert collect_rows(remove_repeated_chunks(docs_df)) == sort_rows(expected)


def test_chunks_reconstruct_original_text(spark):
    chunks_df = split_into_chunks(
        create_df(spark, [(1, TEXTS[6])]), ChunkingConfig(window=3, min_lines=1)
    )
    assert (
        "\n".join(chunk for _, chunk in collect_rows(chunks_df, "first_line", "chunk"))
        == TEXTS[6]
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_short_duplicate_passages_are_fully_removed_in_any_context(spark, keep_first):
    rows, expected = [], []
    for case, (length, offset, separator) in enumerate(
        product(range(2, 7), range(4), ("\n", "\n \n"))
    ):
        # The paragraphs are synthetic test data.
        passage = separator.join(
            generate_text(10 * case + i, 30) for i in range(length)
        ).split("\n")
        for doc_id, n_before, n_after in (
            (2 * case, 2, 2),
            (2 * case + 1, offset, 3 - offset),
        ):
            before = lines(f"head {doc_id}", n_before)
            after = lines(f"tail {doc_id}", n_after)
            rows.append((doc_id, "\n".join(before + passage + after)))
            if keep_first and doc_id == 2 * case:
                expected.append((*rows[-1], 0, 0))
            else:
                expected.append((doc_id, "\n".join(before + after), 1, len(passage)))
    deduped_df = remove_repeated_chunks(create_df(spark, rows), keep_first=keep_first)
    assert collect_rows(deduped_df) == sort_rows(expected)


def test_overlapping_or_adjacent_duplicate_spans_are_merged(spark):
    texts = ["abc", "de", "abcdexbcyaz", "rrrr"]
    deduped_df = remove_repeated_chunks(
        create_df(spark, enumerate(map("\n".join, texts)))
    )
    assert collect_rows(deduped_df) == sort_rows(
        [
            (0, "a\nb\nc", 0, 0),
            (1, "d\ne", 0, 0),
            (2, "x\ny\na\nz", 2, 7),
            (3, "r", 1, 3),
        ]
    )


def generate_padded_texts(min_lines):
    """Generate texts of at least ``min_lines`` lines, with optional blank padding and separators."""
    layouts = product(
        range(min_lines, 9), ("", "\n \n"), ("\n", "\n\n"), ("", "\n", "\n\t\n\n")
    )
    return [
        prefix + separator.join(lines(case, length)) + suffix
        for case, (length, prefix, separator, suffix) in enumerate(layouts)
    ]


def test_removes_all_lines_from_duplicate_document(spark):
    texts = generate_padded_texts(2)
    expected_originals = [(doc_id, text, 0, 0) for doc_id, text in enumerate(texts)]
    expected_duplicates = [
        (doc_id, "", 1, text.count("\n") + 1)
        for doc_id, text in enumerate(texts, len(texts))
    ]
    deduped_df = remove_repeated_chunks(create_df(spark, enumerate(texts * 2)))
    assert collect_rows(deduped_df) == sort_rows(
        expected_originals + expected_duplicates
    )


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(min_lines=3), ChunkingConfig(1, 1, 1)]
)
def test_short_chunks_are_merged_with_adjacent_chunk(spark, chunking):
    texts = generate_padded_texts(chunking.min_lines)
    chunks = split_into_chunks(create_df(spark, enumerate(texts)), chunking).collect()
    chunks_by_doc = [[] for _ in texts]
    for row in sorted(chunks, key=lambda row: row.first_line):
        assert (
            sum(bool(line.strip()) for line in row.chunk.split("\n"))
            >= chunking.min_lines
        )
        chunks_by_doc[row.document.doc_id].append(row.chunk)
    assert ["\n".join(doc_chunks) for doc_chunks in chunks_by_doc] == texts
