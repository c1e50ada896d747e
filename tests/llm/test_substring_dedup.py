import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest

from tallyfall.llm import queries
from tallyfall.llm.hashing import GOLDEN_RATIO_64
from tallyfall.llm.substring_dedup import remove_repeated_strings
from tallyfall.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    generate_text,
    write_corpus,
)


def reference_substring_dedup(rows, length):
    """Yield each row's doc_id, byte count, removed ranges and retained bytes by counting every sliding window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        ranges = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, len(text), ranges.tolist(), np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def test_substring_dedup_matches_brute_force_reference(
    spark, tmp_path, mixed_documents
):
    letters = "".join(random.Random(0).choices("abcdefgh", k=700))
    at_limit = letters[:200]
    below_limit = letters[200:399]
    cross_doc = letters[400:]
    edge_cases = [
        f"x{at_limit}é",
        f"y{at_limit}è",
        f"1{below_limit}2",
        f"3{below_limit}4",
        cross_doc,
        cross_doc[:150],
        cross_doc[150:],
    ]
    rows = mixed_documents + [
        (20_000 + i, text) for i, text in enumerate([*edge_cases, "z" * 200, "w" * 201])
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(ranges),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, ranges, kept_bytes in reference_substring_dedup(rows, 200)
    ]
    assert [row[2] for row in expected[-9:]] == [201, 201, 0, 0, 0, 0, 0, 0, 201]
    assert_same_rows(
        queries.substring_dedup(spark, write_corpus(tmp_path, rows)), expected
    )


@pytest.mark.parametrize(("length", "max_group"), [(16, 6), (60, 12)])
def test_splitting_skewed_anchors_does_not_affect_results(
    shuffling_spark, length, max_group
):
    rng = random.Random(length)
    passage = generate_text(5, 6)

    def generate_noise(max_length):
        return "".join(rng.choices("ab", k=rng.randint(0, max_length)))

    rows = [
        (
            doc_id,
            generate_noise(40)
            + passage
            + generate_noise(40)
            + generate_noise(5) * rng.randint(0, 20),
        )
        for doc_id in range(150)
    ]
    rows += [(doc_id, generate_text(6, 30)) for doc_id in range(150, 180)]
    result_df = remove_repeated_strings(
        make_documents_df(shuffling_spark, rows), min_bytes=length, max_group=max_group
    )
    actual = [
        (row.doc_id, row.n_bytes, list(map(list, row.removed)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert sorted(actual) == list(reference_substring_dedup(rows, length))


@pytest.mark.parametrize(
    "base", [GOLDEN_RATIO_64, 1], ids=["good hash", "colliding hash"]
)
@pytest.mark.parametrize("depth", [1, 13, 40])
def test_suffix_sort_is_stable_under_hash_collisions(base, depth):
    text = bytes(random.Random(depth).choices(b"ab", weights=[9, 1], k=3000))
    starts = np.arange(len(text) - depth + 1)
    keys = [(start % 3, text[start : start + depth]) for start in starts]
    order, is_duplicate = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % 3, depth, base
    )
    assert order.tolist() == sorted(starts, key=keys.__getitem__)
    assert is_duplicate.tolist() == [
        False,
        *(keys[prev] == keys[curr] for prev, curr in pairwise(order)),
    ]
