"""Small test corpora and helpers. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyfall.functions.frames import create_small_dataframe

Document = tuple[int | None, str | None]

_SYLLABLES = "an be chi do é fu ga hin jo ka lu mö ne or pi qua re so tu vi".split()


def generate_text(seed: int, num_words: int, per_line: int = 14) -> str:
    """Generate lines of random pseudo-words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]).capitalize() + "."
        for i in range(0, num_words, per_line)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "word",
    "  two  spaces ",
    "a" + " " * 47 + "b" + " " * 15,
    "tab\tand\r\nline\x0bbreaks\x1c\x85\xa0 of all kinds",
    "<s> </s> <unk> <0x41> <|endoftext|>x<|startoftext|>",
    "marker▁inside ▁ and ▁▁ apart",
    "ΟΔΟΣ İstanbul STRASSE é ́x it's 'll 12345",
    "日本語のテキスト \U0001f600\U0001f9ec \U00020000 nul\x00l",
    "a" * 3000,
    "ab " * 900,
    generate_text(0, 25_000),
]

# Edge-case texts, followed by a duplicate row, one ID with two different texts, and rows with null IDs.
EDGE_CASE_DOCUMENTS: list[Document] = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, generate_text(1, 80))] * 2,
    (51, generate_text(2, 60)),
    (51, generate_text(3, 70)),
    (None, generate_text(4, 60)),
    (None, None),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(2)


def write_corpus(
    output_dir: Path,
    rows: Iterable[Document],
    items: Iterable[tuple[int | None, str | None]] = (),
    labels: Iterable[tuple[int | None, int | None]] = (),
) -> str:
    """Write the three corpus tables. Documents get null metadata and columns that collide with internal names."""

    def write_table(name: str, records: Iterable[tuple], **types: pa.DataType) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(types, row, strict=False)) for row in records], pa.schema(types)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    string, int64 = pa.string(), pa.int64()
    colliding_cols = dict.fromkeys(
        "kept ids n_lines fingerprint text_hash identity row original key a.b".split(),
        string,
    )
    write_table(
        "documents",
        rows,
        doc_id=int64,
        text=string,
        lang=string,
        source=string,
        n_chars=int64,
        **colliding_cols,
    )
    write_table("benchmark", items, item_id=int64, text=string)
    write_table("labels", labels, doc_id=int64, quality=pa.int32())
    return str(output_dir)


def read_documents(corpus_dir: Path | str) -> list[Document]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)
