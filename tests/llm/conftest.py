import base64
from pathlib import Path

import pytest
import tiktoken

from reelkin.llm.byte_bpe import SPLIT_PATTERN, Tokenizer
from reelkin.llm.jobs import RANK_FILE, tokenizer_file


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_rank_file(tokenizer_file(RANK_FILE))


@pytest.fixture(scope="session")
def expected_ids():
    """Return a tiktoken encode function with the same BPE ranks, as an independent reference."""
    lines = map(bytes.split, Path(tokenizer_file(RANK_FILE)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
