"""Token ids put together from words equal those of whole texts."""

import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from requestmart.llm.packing import WordTokens


def test_ids_equal_those_of_whole_texts():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    # Made-up texts: signs next to letters, contractions, special tokens, the separator itself, combining marks.
    texts = ["a|b | c", "|", "<|endoftext|> x<|endoftext|>y <|ENDOFTEXT|>", "it's 'tis we'll-go a'-b $'s",
             "foo-bar_baz 12,3.5% é,à-b …a, a—b;c", "áb, x́,́ ≠ ;;", "", None, " "]
    rng, signs = random.Random(1), "aZ9'|<>,-.$é́  —Σ\n"
    texts += ["".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(5000)]
    ids, first = WordTokens(path).encode(pa.array(texts, pa.string()), 1)
    whole = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [e.ids + [1] for e in whole]
