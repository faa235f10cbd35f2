import base64
import hashlib
import os
import random

import pytest
import tiktoken

from citaflow.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, decode_tokens, default_vocabulary, encode_texts


@pytest.fixture(scope="module")
def vocabulary():
    return default_vocabulary()


def _reference():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts():
    rng = random.Random(6)
    alphabet = "etaoin shrdlu ETA 0123 .,!?'\n\té漢字🙂ß"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 300))) for _ in range(150)]
    texts += [None, "", " ", "   \n\n  a", "it's we'll I'd", "<|endoftext|>", "a" * 5000, "ab" * 700, " " * 900 + "x", "abcabcabd" * 60, "\x00\x01"]
    return texts + texts[:3]


def test_tokens_equal_the_reference_and_decode_back(spark, vocabulary):
    texts, reference = _texts(), _reference()
    documents = spark.createDataFrame([(key, text, "x") for key, text in enumerate(texts)], "doc_id long, text string, tokens string")
    rows = decode_tokens(encode_texts(documents, vocabulary, ["doc_id", "tokens"]), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.document.doc_id] or ""
        assert row.tokens == reference.encode_ordinary(text), text[:80]
        assert hashlib.sha256(row.decoded).digest() == hashlib.sha256(text.encode()).digest()
    assert encode_texts(documents.limit(0), vocabulary, ["doc_id"]).count() == 0
