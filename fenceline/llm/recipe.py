"""Production configuration shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from fenceline.llm.exact_dedup import ExactDedupConfig
from fenceline.llm.hamming import HammingIndex
from fenceline.llm.mixing import MixingConfig
from fenceline.llm.simhash import SimHashConfig
from fenceline.llm.tokens import Vocabulary
from fenceline.llm.url_filter import UrlRule, UrlPolicy

URL_POLICY = UrlPolicy(
    rules=(
        UrlRule("allow", "com", "/"),
        UrlRule("block", "example.com", "/en/"),
        UrlRule("allow", "www.example.com", "/en/"),
        UrlRule("block", "net", "/es/"),
        UrlRule("block", "net", "/fr/"),
    )
)
EXACT_DEDUP = ExactDedupConfig(keep="largest")
NEAR_DEDUP = SimHashConfig(shingle_words=3, seed=42, index=HammingIndex(max_distance=2))
SOURCE_WEIGHTS = (1, 2, 3)
MIXING = MixingConfig(budget=1.0, max_copies=3)
SEQUENCE_LENGTH = 2048


def get_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the word-level BPE vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary(
        os.path.join(vocab_dir, "word_bpe_49k.json"), end_id=0, by_word=True
    )
