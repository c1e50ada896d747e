from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tallyfall.llm.queries import PIECE_MODEL_FILE, get_vocabulary_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, Document, read_documents, write_corpus


@pytest.fixture(scope="session")
def mixed_documents(data_dir: Path) -> list[Document]:
    """Return the smallest sample dataset plus the edge-case documents, with IDs offset to avoid collisions."""
    edge_cases = [
        (None if doc_id is None else doc_id + 10_000, text)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    return read_documents(data_dir / "sf0.001") + edge_cases


@pytest.fixture(scope="session")
def mixed_dir(
    tmp_path_factory: pytest.TempPathFactory, mixed_documents: list[Document]
) -> str:
    return write_corpus(tmp_path_factory.mktemp("mixed-corpus"), mixed_documents)


@pytest.fixture(scope="session")
def piece_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_vocabulary_path(PIECE_MODEL_FILE))
