import random

import pyarrow.parquet as pq
import regex

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.llm import queries
from tallyfall.llm.decontamination import Search, drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_same_rows,
    make_documents_df,
    generate_text,
    read_documents,
)


def brute_force_overlaps(rows, items):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())

    def get_shingles(text, n):
        tokens = tokenize(text)
        return {tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)}

    item_shingles = [
        (item_id, n, get_shingles(text, n))
        for item_id, text in items
        if (n := min(5, len(tokenize(text))))
    ]
    for doc_id, text in set(rows):
        doc_shingles = {
            n: get_shingles(text, n) for n in {n for _, n, _ in item_shingles}
        }
        overlaps = (
            (item_id, len(shingles & doc_shingles[n]) / len(shingles))
            for item_id, n, shingles in item_shingles
        )
        yield from {
            (doc_id, item_id, overlap)
            for item_id, overlap in overlaps
            if overlap >= 0.8
        }


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def test_matches_brute_force_on_sample_data(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    rows = read_documents(corpus_dir)
    items = [
        (item["item_id"], item["text"])
        for item in pq.read_table(corpus_dir / "benchmark.parquet").to_pylist()
    ]
    matches = list(brute_force_overlaps(rows, items))

    def build_expected_row(doc_id):
        overlaps = {
            item_id: overlap
            for matched_doc_id, item_id, overlap in matches
            if matched_doc_id == doc_id
        }
        return (
            doc_id,
            bool(overlaps),
            sorted(overlaps),
            max(overlaps.values(), default=0.0),
        )

    assert matches
    assert_same_rows(
        queries.decontamination(spark, str(corpus_dir)),
        [build_expected_row(doc_id) for doc_id, _ in rows],
    )


def test_detects_partial_overlap_across_item_sizes_and_blocks(spark):
    rng = random.Random(0)
    items = [
        (size, generate_text(1000 + size, size))
        for size in (3, 5, 6, 9, 14, 24, 54, 200, 700)
    ]
    rows = list(EDGE_CASE_DOCUMENTS)
    for doc_id in range(100, 300):
        words = rng.choice(items)[1].split()
        passage = " * ".join(
            words[: round(len(words) * rng.uniform(0.75, 1.05))]
        ).upper()
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.choice([0, 30, 400, 5000]))} «{passage}» {generate_text(-doc_id, 5)}",
            )
        )
    items += [items[3], (None, items[4][1]), (0, None), (1, " ... ")]
    expected = list(brute_force_overlaps(rows, items))
    assert any(overlap == 0.8 for _, _, overlap in expected)
    actual = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        block_bytes=4000,
    )
    assert_same_rows(actual.drop("text_hash"), expected)


def test_multiple_blocks_share_one_document_scan(spark):
    items = [
        (item_id, generate_text(item_id, 3 if item_id % 3 == 0 else 20))
        for item_id in range(10)
    ]
    rows = [
        (item_id, f"{generate_text(100 + item_id, 30)} {text}")
        for item_id, text in items
    ]
    actual = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        block_bytes=1,
        blocks_per_scan=4,
    )
    assert_same_rows(actual.drop("text_hash"), brute_force_overlaps(rows, items))
    assert len({path.rpartition("/")[0] for path in actual.inputFiles()}) == 3


def test_shared_template_is_not_flagged_as_contamination(spark):
    template = "Which of the following statements is true"
    items = [
        (item_id, f"{template} {generate_text(item_id, 20)}") for item_id in range(300)
    ]
    items += [(300, f"{template} " * 6), (301, f"{template} or false")]
    rows = [
        (doc_id, f"{generate_text(1000 + doc_id, 40)} {template}")
        for doc_id in range(30)
    ]
    rows += [(30, items[7][1]), (31, f"{template} " * 2), (32, f"{template} or not")]
    expected = list(brute_force_overlaps(rows, items))
    assert sorted(expected) == [(30, 7, 1.0), (31, 300, 1.0), (32, 301, 0.8)]
    assert_same_rows(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        ).drop("text_hash"),
        expected,
    )


def test_detects_items_throughout_long_document(spark):
    words = generate_text(5, 40_000).split()
    items = [
        (start, " ".join(words[start : start + 50]))
        for start in range(0, len(words), 50)
    ]
    actual = find_contamination(
        make_documents_df(spark, [(1, " ".join(words))]),
        make_benchmark_df(spark, items),
    )
    assert_same_rows(
        actual.drop("text_hash"), [(1, item_id, 1.0) for item_id, _ in items]
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    benchmark_text = generate_text(7, 20)
    clean_text = generate_text(8, 20)
    rows = [
        (1, benchmark_text),
        (1, clean_text),
        (None, benchmark_text),
        (None, clean_text),
        (2, None),
        (3, clean_text),
        (3, clean_text),
    ]
    actual = drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(0, benchmark_text)])
    )
    assert_same_rows(actual, [row for row in rows if row[1] != benchmark_text])


def test_slot_bits_increase_with_document_size_and_decrease_with_item_size():
    assert (
        Search().slot_bits(14, 8) < Search().slot_bits(14, 4) > Search().slot_bits(8, 4)
    )
