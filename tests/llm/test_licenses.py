import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalogspark.llm.licenses import NOTICES, Notice, NoticeFinder, find_notices
from catalogspark.llm.queries import license_labels
from catalogspark.sources.tables import table_path
from tests.llm.corpora import (
    LOWER_CASE,
    collect_by_id,
    create_documents_df,
    edge_case_texts,
    with_dirty_data,
)
from tests.support import read_stored_rows

LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def find_exact_matches(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_CASE)
    )
    matches = [
        (pos, label)
        for phrase, label in LICENSE_LABELS.items()
        for pos, word in enumerate(words)
        if phrase.startswith(word)
        and words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def assert_exact_matches(rows_by_id, texts):
    assert {doc_id: row[1:6] for doc_id, row in rows_by_id.items()} == {
        doc_id: find_exact_matches(text) for doc_id, text in texts.items()
    }
    for row in rows_by_id.values():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")


@st.composite
def misspelt(draw, phrase):
    """Generate a deliberately misspelt phrase by applying up to four random edits."""
    for _ in range(draw(st.integers(0, 4))):
        pos = draw(st.integers(0, len(phrase)))
        num_deleted = draw(st.integers(0, 1))
        inserted = draw(st.sampled_from(["", " ", "e", "é", "l"]))
        phrase = phrase[:pos] + inserted + phrase[pos + num_deleted :]
    return phrase


@settings(deadline=None, database=None, max_examples=400, derandomize=True)
@given(st.sampled_from(NOTICES), st.data())
def test_seeded_search_covers_all_brute_force_matches(notice, data):
    parts = misspelt(notice.phrase) | st.sampled_from(
        ["a", "e l", *notice.phrase.split()]
    )
    words = " ".join(data.draw(st.lists(parts, max_size=3))).split()
    span_distances = {
        (start, end): edit_distance(" ".join(words[start:end]), notice.phrase)
        for start, end in combinations(range(len(words) + 1), 2)
        if abs(len(" ".join(words[start:end])) - len(notice.phrase)) <= notice.max_edits
    }
    _, matches = NoticeFinder([notice]).scan(" ".join(words).encode())
    actual = {
        (pos, pos + len(excerpt.split())): edits
        for _, _, edits, pos, _, _, excerpt in matches
    }
    assert all(
        span_distances[span] == edits <= notice.max_edits
        for span, edits in actual.items()
    )
    for (start, end), edits in span_distances.items():
        if edits <= notice.max_edits:
            assert any(
                a < end and start < b and actual[a, b] <= edits for a, b in actual
            )


def test_finds_exact_license_names_in_sample_data(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }
    assert_exact_matches(collect_by_id(license_labels(spark, data_dir)), texts)


def test_fuzzy_match_offsets_refer_to_original_text(spark):
    # The misspellings are intentional.
    text = (
        "\U0001f600 Under the GNU Genral\n * Public Licence, v3. All rights reserved."
    )
    (row,) = find_notices(create_documents_df(spark, [text])).collect()
    assert [(m.label, m.edits, m.first_word, m.excerpt) for m in row.matches] == [
        ("gpl", 2, 3, "GNU Genral\n * Public Licence"),
        ("proprietary", 0, 8, "All rights reserved"),
    ]
    assert all(text[match.start : match.end] == match.excerpt for match in row.matches)


def test_edge_case_rows(spark, tmp_path):
    texts = [
        "Mit licence",
        "permit license, submit licenses",
        "CC_BY cc-by cc cc by by\x00MIT\x7fLICENSE",
        "mit license éapache license",
        "apache license " * 300,
        edge_case_texts()[-1] + " (MIT License)",
        *edge_case_texts(),
    ]
    with_dirty_data(create_documents_df(spark, texts)).write.parquet(
        table_path(tmp_path, "documents")
    )
    rows_by_id = collect_by_id(license_labels(spark, str(tmp_path)))
    assert_exact_matches(rows_by_id, dict(enumerate(texts)))
    assert (rows_by_id[0].labels, rows_by_id[0].score) == (
        "mit",
        pytest.approx(10 / 11),
    )
    assert rows_by_id[1].labels == ""


def test_rejects_notice_no_longer_than_max_edits(spark):
    with pytest.raises(ValueError, match="longer than its edits"):
        find_notices(create_documents_df(spark, []), [Notice("short", "cc", 2)])


def test_empty_input(spark):
    assert find_notices(create_documents_df(spark, [])).collect() == []
