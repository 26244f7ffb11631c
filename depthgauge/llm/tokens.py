"""Token ids of texts by a public tokenizer file, with a word memory that a Python worker keeps between tasks."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from depthgauge.llm.words import WordEncoder


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordEncoder:
    """Encoder by a ``tokenizers`` file whose tokens never span white space; special strings are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], np.zeros(len(words), np.int64)
        for i in range(0, len(words), 10_000):
            texts = [w.decode("utf-8", "replace") for w in words[i:i + 10_000]]
            found = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes[i:i + len(found)] = [len(x) for x in found]
            ids.append(np.fromiter((t for x in found for t in x), np.int32))
        return np.concatenate(ids), sizes

    return WordEncoder(encode)
