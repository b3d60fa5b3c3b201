import os
import random

import pytest

from paylake.llm.token_trees import LEAF_CHARS, TokenTree, apply_edits, count_tokens, masking_edits, token_counter


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_edits_give_the_count_of_the_whole_text(rank_file):
    count, draws = token_counter(rank_file), random.Random(2)
    letters = "ab é9.'s \n\t \x1f😀"
    for _ in range(300):
        text = "".join(draws.choices(["word ", "it's", "\n\n", *letters], k=draws.randrange(2500)))
        tree = TokenTree(text, count)
        for _ in range(8):
            start, new = draws.randrange(len(text) + 1), "".join(draws.choices(letters, k=draws.randrange(9)))
            end = min(len(text), start + draws.choice([0, 1, 3, 900]))
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.text == text and tree.total == count(text)
            tree = TokenTree(text, count, (tree.chars, tree.tokens))


def test_an_edit_encodes_only_its_surroundings(rank_file):
    tree = TokenTree("some plain words here. " * 5000, token_counter(rank_file))
    before = tree.encoded
    tree.replace(50_000, 50_010, "other")
    assert tree.encoded - before <= 2 * LEAF_CHARS


@pytest.mark.parametrize("table", ["documents", "odd_documents", "clashing_documents", "no_documents"])
def test_tables(request, table, rank_file):
    count = token_counter(rank_file)
    docs = request.getfixturevalue(table).drop("edits")
    counted = count_tokens(docs, rank_file)
    assert all(r.n_tokens == count(r.text or "") for r in counted.collect())
    after = apply_edits(counted.withColumn("edits", masking_edits(counted.text)), rank_file).collect()
    assert len(after) == docs.count() and all(r.n_tokens == count(r.text or "") for r in after)


def test_masked_personal_data(spark, rank_file):
    text = "Write to jane.doe@example.org or call +1 (555) 010-0199 now."  # made up for the test
    counted = count_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), rank_file)
    edited = apply_edits(counted.withColumn("edits", masking_edits(counted.text)), rank_file).first()
    assert edited.text == "Write to <email> or call <number> now."
