"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import queries
from roadledger.llm.line_dedup import remove_duplicate_lines, is_within_edit_distance
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    prose,
)


def edit_distance(source: list, target: list) -> int:
    costs = list(range(len(target) + 1))
    for i, source_item in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_item in enumerate(target, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (source_item != target_item),
                )
            )
    return costs[-1]


def brute_force_dedup(
    texts: dict[int, str], max_edits: int = 1, min_words: int = 8
) -> dict[int, tuple]:
    seen, lines_by_length, result = set(), {}, {}

    def is_duplicate(words: tuple) -> bool:
        if words in seen or len(words) < min_words:
            return words in seen
        word_set = set(words)
        lengths = range(
            max(len(words) - max_edits, min_words), len(words) + max_edits + 1
        )
        candidates = (
            other
            for size in lengths
            for other, other_set in lines_by_length.get(size, ())
            if len(word_set - other_set) <= max_edits
        )
        return any(edit_distance(words, other) <= max_edits for other in candidates)

    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), []
        for index, words in enumerate(tuple(line.encode().split()) for line in lines):
            if words and is_duplicate(words):
                removed.append(index)
            if words not in seen:
                seen.add(words)
                lines_by_length.setdefault(len(words), []).append((words, set(words)))
        result[doc_id] = (
            "\n".join(line for index, line in enumerate(lines) if index not in removed),
            removed,
        )
    return result


def results_by_doc_id(df) -> dict[int, tuple]:
    return {
        doc_id: (row.text, row.removed_lines) for doc_id, row in index_by_id(df).items()
    }


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_reference(source, target, max_edits):
    assert is_within_edit_distance(source, target, max_edits) == (
        edit_distance(source, target) <= max_edits
    )


def test_query_matches_brute_force_on_sample_corpus(spark, folders, given_texts):
    assert results_by_doc_id(
        queries.deduplicated_lines(spark, folders["given"])
    ) == brute_force_dedup(given_texts)


@pytest.mark.parametrize(("max_edits", "min_words"), [(0, 1), (1, 4), (2, 5)])
def test_dedup_matches_brute_force_on_randomly_edited_lines(
    unbroadcast, max_edits, min_words
):
    rng = random.Random(max_edits)
    originals = [rng.choices("abcdefghé", k=rng.randint(2, 14)) for _ in range(250)]

    def generate_edited_line() -> str:
        words = list(rng.choice(originals))
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 1)] = rng.choices(
                "abxy", k=rng.randint(0, 1)
            )
        return rng.choice([" ", " ", " \t"]).join(words) + rng.choice(
            ["", "", "\r", "\n"]
        )

    texts = {
        doc_id: "\n".join(generate_edited_line() for _ in range(4))
        for doc_id in rng.sample(range(-500, 500), 150)
    }
    result_df = remove_duplicate_lines(
        documents(unbroadcast, texts.items()), max_edits, min_words
    )
    assert results_by_doc_id(result_df) == brute_force_dedup(
        texts, max_edits, min_words
    )


def test_deduplicates_boilerplate_and_very_long_lines(unbroadcast):
    long_line = prose(random.Random(0), 60_000)
    texts = {
        key: f"posted by user{key} in the road safety forum\nown {key}\nrights reserved"
        for key in range(3000)
    }
    texts |= {
        5000: long_line,
        5001: f"{long_line} more",
        5002: f"two {long_line} others",
    }
    actual = results_by_doc_id(
        remove_duplicate_lines(documents(unbroadcast, texts.items()))
    )
    expected = {key: (f"own {key}", [0, 2]) for key in range(1, 3000)} | {
        5001: ("", [0])
    }
    assert actual == expected | {key: (texts[key], []) for key in (0, 5000, 5002)}


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a\nb\na"),
        (20, "a\nb\na"),
        (None, "b"),
        (None, None),
        (21, " \n\nx\n"),
    ]
    actual = remove_duplicate_lines(documents(spark, rows)).collect()
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a"),
        (20, "a"),
        (None, "b"),
        (None, None),
        (21, " \n\n"),
    ]
    assert sorted(((row.doc_id, row.text) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert {row[name] for row in actual for name in CONFLICTING_COLUMN_NAMES} == {
        "extra"
    }
    assert remove_duplicate_lines(documents(spark, [])).collect() == []
