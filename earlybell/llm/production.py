"""Production configuration for the corpus queries and the corpus pipeline."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import SparkSession

from earlybell.llm.columns import ascii_lower
from earlybell.llm.exact_dedup import ExactDedupPolicy
from earlybell.llm.piece_model import SentencePieceModel
from earlybell.llm.simhash import NearDedupPolicy
from earlybell.llm.tokens import Vocabulary
from earlybell.llm.url_filters import ALLOW, BLOCK

EXACT_DEDUP_POLICY = ExactDedupPolicy(normalise=ascii_lower, keep="largest")
NEAR_DEDUP_POLICY = NearDedupPolicy(shingle_words=4, max_distance=4)

# Minimum score for a document to be considered good quality.
QUALITY_THRESHOLD = 0.3

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

# Spark redacts a config value from its logs if the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.earlybell.pseudonymSecret"
_INSECURE_DEFAULT_KEY = "a public key for trial runs, which protects nothing"


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key, or log a warning and use the insecure default if it is unset."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can undo the pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()


def load_piece_model(tokenizer_dir: str | None = None) -> SentencePieceModel:
    """Load the SentencePiece model."""
    return SentencePieceModel.load(
        _tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    )


def load_shard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used for token shards."""
    return Vocabulary.load(
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"), end_id=0
    )


def load_packing_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used for packed sequences."""
    return Vocabulary.load(
        _tokenizer_file(tokenizer_dir, "word_bpe_49k.json"), end_id=2
    )


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"name the folder that holds {filename}, as an argument or in TOKENIZER_DIR"
        )
    return Path(tokenizer_dir, filename)
