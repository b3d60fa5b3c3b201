import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from paylake.llm.packing import WordEncoder, _packed, best_fit, pack, pack_documents


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def test_words_have_the_ids_of_the_whole_text(tokenizer, tokenizer_file):
    words, draws = WordEncoder(tokenizer_file), random.Random(3)
    letters = "abzABZéÉüßñÑłŁİıſµªŉǅσΣςЖж09²½'.,;!-_|<>@#́̊  ‍\x00\x1f  \n\t中あ한😀"
    texts = ["It's, the end... 3.5, ẘ W̊", "<|endoftext|> x", "ΟΔΟΣ ΣΟΦΟΣ.", "it's. they'll, o'clock"]
    texts += ["<|startoftext|>", "a<|startoftext|>b. <|endoftext|>, <|STARTOFTEXT|>.", "x<|endoftext|><|endoftext|>y"]
    texts += ["".join(draws.choices(letters, k=draws.randrange(40))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_words_are_remembered_without_punctuation(tokenizer_file):
    words = WordEncoder(tokenizer_file)
    words.encode("paper paper, paper. paper... stone.")
    assert set(words) == {b"paper", b"stone", b",", b".", b"..."}


def test_rows_are_handed_over_a_few_megabytes_at_a_time():
    ids = bytes(4 * 4096)
    batches = list(_packed([(i, 0, 0, 4096, ids) for i in range(1024)], 4096, 0))
    assert sum(map(len, batches)) == 1024
    assert max(b.nbytes for b in batches) < 5 << 20


def check(rows, docs, tokenizer, capacity):
    """Sequences are gapless and within capacity; pieces put together give back every document's ids."""
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.ids))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    wanted = defaultdict(list)
    for d in docs:
        ids = np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        wanted[d.doc_id] += [(k, k * capacity, ids[i : i + 4 * capacity]) for k, i in enumerate(range(0, len(ids), 4 * capacity))]
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in wanted.items()}
    return len(sequences)


def first_fit_decreasing(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        for i, fill in enumerate(fills):
            if fill + length <= capacity:
                fills[i] += length
                break
        else:
            fills.append(length)
    return len(fills)


@pytest.mark.parametrize("table", ["documents", "odd_documents", "clashing_documents", "no_documents"])
def test_pieces_and_sequences(request, table, tokenizer, tokenizer_file):
    docs = request.getfixturevalue(table)
    rows = pack_documents(docs, tokenizer_file, capacity=1000).collect()
    used = check(rows, docs.collect(), tokenizer, 1000)
    assert used <= first_fit_decreasing([r.length for r in rows], 1000)
    assert used <= math.ceil(1.02 * sum(r.length for r in rows) / 1000) + 4


def test_search_empties_bins_that_best_fit_leaves():
    draws = random.Random(5)
    lengths = [draws.choice([draws.randrange(1, 300), draws.randrange(300, 1001)]) for _ in range(1500)]
    bins = pack(lengths, 1000)
    assert np.bincount(bins, lengths).max() <= 1000
    before, after = best_fit(lengths, 1000).max() + 1, len(set(bins.tolist()))
    assert after < before and after <= math.ceil(sum(lengths) / 1000) * 1.02
