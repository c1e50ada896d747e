import random
import string
from collections import defaultdict
from hashlib import sha256

import numpy as np

from tallyfall.llm import queries
from tallyfall.llm.cuckoo import CuckooFilter
from tallyfall.llm.line_dedup import LineIndex, LineDedupSettings
from tests.llm.corpus import (
    assert_same_rows,
    make_documents_df,
    generate_text,
    write_corpus,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_line_dedup(rows, min_docs=5):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_TABLE)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        key: max(ids) for key, ids in doc_ids_by_line.items() if len(ids) >= min_docs
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id in (None, max_id_by_line.get(normalize(line), doc_id))
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_keeps_common_lines_only_in_highest_doc_id(spark, tmp_path, mixed_documents):
    banner = "Exactly forty code points in this liné.."
    variants = [
        banner,
        f" \t{banner}\r",
        banner.replace("forty", "FORTY"),
        f"{banner}\n{banner}",
        f"\n{banner}\n",
    ]
    rows = mixed_documents + [
        (20_000 + i, text)
        for i, text in enumerate([*variants, banner.upper(), variants[3]])
    ]
    rows += [(21_000 + i, "é" * 39) for i in range(6)] + [(None, banner)]
    rows += [(22_000 + i % 4, f"{generate_text(9, 12)}\n{i}") for i in range(8)]
    expected = list(reference_line_dedup(rows))
    assert [row[3] for row in expected if 20_000 <= (row[0] or 0) < 21_000] == [
        1,
        1,
        1,
        2,
        1,
        0,
        0,
    ]
    assert_same_rows(
        queries.line_dedup(spark, write_corpus(tmp_path, rows)),
        [
            (doc_id, n_lines, n_dropped, sha256(text.encode()).hexdigest())
            for doc_id, text, n_lines, n_dropped in expected
        ],
    )


def test_incremental_inserts_and_deletes_match_full_recompute(
    shuffling_spark, tmp_path
):
    rng = random.Random(0)
    lines = [generate_text(seed, 12) for seed in range(150)]
    rows = [
        (doc_id, "\n".join([lines[0], *rng.sample(lines, 4)])) for doc_id in range(120)
    ]
    initial_rows = rows[:20]
    deleted_rows = rows[30::2] + [rows[-1], (999, None)]
    remaining_rows = [row for row in rows if row not in deleted_rows]

    def to_df(batch):
        return make_documents_df(shuffling_spark, batch)

    initial_index = LineIndex.empty(
        shuffling_spark, LineDedupSettings(min_docs=3, shards=2)
    ).insert(to_df(initial_rows))
    full_index = initial_index.insert(to_df(rows[10:])).save(str(tmp_path / "index"))
    assert sum(len(row.content) for row in full_index.filters.collect()) > sum(
        len(row[1]) for row in initial_index.filters.collect()
    )
    assert_same_rows(full_index.deduplicate(to_df(rows)), reference_line_dedup(rows, 3))

    reduced_index = full_index.delete(to_df(deleted_rows))
    assert_same_rows(
        reduced_index.deduplicate(to_df(remaining_rows)),
        reference_line_dedup(remaining_rows, 3),
    )
    empty_index = reduced_index.delete(to_df(rows))
    assert empty_index.counts.isEmpty() and not any(
        any(row.content) for row in empty_index.filters.collect()
    )


def test_index_reshards_on_growth_and_still_supports_deletes(spark, tmp_path):
    rows = [
        (
            doc_id,
            "\n".join(generate_text(10 * (doc_id // 2) + i, 12) for i in range(10)),
        )
        for doc_id in range(24)
    ]
    settings = LineDedupSettings(min_docs=2, shards=1, keys_per_shard=20)
    initial_index = LineIndex.empty(spark, settings).insert(
        make_documents_df(spark, rows[:4])
    )
    assert (initial_index.n_common, initial_index.settings.shards) == (20, 1)

    resharded_index = initial_index.insert(make_documents_df(spark, rows[4:])).save(
        str(tmp_path / "index")
    )
    assert (resharded_index.n_common, resharded_index.settings.shards) == (120, 12)
    assert max(len(row.content) for row in resharded_index.filters.collect()) <= len(
        initial_index.filters.head().content
    )

    reduced_index = resharded_index.delete(make_documents_df(spark, rows[:3]))
    assert reduced_index.n_common == 100
    assert_same_rows(
        reduced_index.deduplicate(make_documents_df(spark, rows[3:])),
        reference_line_dedup(rows[3:], 2),
    )


def test_cuckoo_filter_membership_after_insert_and_delete():
    retained_keys, deleted_keys, unseen_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63 - 1, (3, 5000)
    )
    cuckoo_filter = CuckooFilter.of(retained_keys)
    assert (
        cuckoo_filter.insert(deleted_keys)
        and cuckoo_filter.may_hold(deleted_keys).all()
    )
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    cuckoo_filter.delete(deleted_keys)
    assert cuckoo_filter.may_hold(retained_keys).all()
    assert (
        cuckoo_filter.may_hold(np.concatenate([deleted_keys, unseen_keys])).mean()
        < 0.001
    )
    assert not CuckooFilter.of(retained_keys[:10]).insert(unseen_keys[:100])
