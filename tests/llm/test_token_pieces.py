import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dialmerge.llm.tokens import Encoder, load_spec

PARTS = ["a", "B", "the", " ", "  ", "\n", "\t", "'s", "'S", ",", "...", "5", "½", "²", "é", "é", "ß", "Σ", "İ", "😀", " ",
         " ", "<|endoftext|>", "<|startoftext|>", "_", "-", "日本", "ก็", "\x1c", "\0", "don't", " \n ", " x", "ǅ"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_the_tokenizers_own(name):
    spec, rng = load_spec(os.path.join(os.environ["TOKENIZER_DIR"], name)), random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(8000)] + ["word " * 5000]
    encoder, plain = Encoder(spec), Tokenizer.from_str(spec)
    for part in (texts, texts[:50], [""], []):
        ids, counts = encoder.encode(pa.array(part, pa.string()))
        at = 0
        for text, n, whole in zip(part, counts, plain.encode_batch(part, add_special_tokens=False), strict=True):
            assert ids[at:at + n].tolist() == whole.ids, text
            at += n
        assert at == len(ids)
