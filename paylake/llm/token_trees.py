"""Token counts that follow edits without encoding whole texts again.

A document is cut into leaves where a word ends and white space begins. No token
reaches over such a place, so the document's count is the sum over its leaves. A
segment tree keeps characters and tokens of all leaves; an edit encodes again only
the leaves it touches, with their neighbours where a cut no longer holds, and
corrects the sums on the way to the root.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Split pattern that belongs to the byte-level rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CUT = re.compile(r"(?<=\S)(?=[ \t\n\r])")
LEAF_CHARS = 400
TREE = "struct<chars: array<int>, tokens: array<int>>"

#: Personal data and what takes its place.
PERSONAL = (
    (re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"), "<email>"),
    (re.compile(r"(?<!\w)\+?\d[\d ().-]{7,}\d(?!\w)"), "<number>"),
)

_ENCODINGS: dict[str, Callable[[str], int]] = {}


def token_counter(rank_file: str) -> Callable[[str], int]:
    """Number of tokens of a text under a byte-level rank file; loaded once per worker."""
    if rank_file not in _ENCODINGS:
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        _ENCODINGS[rank_file] = lambda text: len(encoding.encode_ordinary(text))
    return _ENCODINGS[rank_file]


def leaves_of(text: str) -> list[str]:
    leaves, at = [], 0
    while (cut := _CUT.search(text, at + LEAF_CHARS)) is not None:
        leaves.append(text[at : cut.start()])
        at = cut.start()
    return [*leaves, text[at:]]


def _sums(leaves: list[int]) -> list[int]:
    """A segment tree as an array: the root at 1, the children of i at 2i and 2i + 1, leaves in the second half."""
    size = 1 << (len(leaves) - 1).bit_length()
    tree = [0] * size + leaves + [0] * (size - len(leaves))
    for i in range(size - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


class TokenTree:
    """Leaves of one text under sums of their characters and tokens."""

    def __init__(self, text: str, count: Callable[[str], int], saved: tuple[list[int], list[int]] | None = None):
        self.count, self.encoded = count, 0
        if saved is None:
            self.leaves = leaves_of(text)
            self.chars, self.tokens = _sums([*map(len, self.leaves)]), _sums([*map(count, self.leaves)])
            self.encoded = len(text)
        else:
            self.chars, self.tokens = (list(map(int, s)) for s in saved)
            self.leaves, at = [], 0
            for size in self.chars[len(self.chars) // 2 :]:
                self.leaves.append(text[at : at + size])
                at += size

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _find(self, at: int) -> tuple[int, int]:
        """Leaf that holds the character at a position, and the place in it; the last leaf with text for the end."""
        node, half = 1, len(self.chars) // 2
        at = min(at, self.chars[1])
        while node < half:
            node *= 2
            if at > self.chars[node] or at == self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - half, at

    def _set(self, leaf: int, text: str) -> None:
        tokens = self.count(text) if text else 0
        self.leaves[leaf : leaf + 1] = [text]
        node = leaf + len(self.chars) // 2
        more_chars, more_tokens = len(text) - self.chars[node], tokens - self.tokens[node]
        while node and (more_chars or more_tokens):
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2
        self.encoded += len(text)

    def _neighbour(self, leaf: int, step: int) -> int | None:
        leaf += step
        while 0 <= leaf < len(self.leaves) and not self.leaves[leaf]:
            leaf += step
        return leaf if 0 <= leaf < len(self.leaves) else None

    def replace(self, start: int, end: int, new: str) -> None:
        """Put new in place of the characters from start to end."""
        (first, head), (last, tail) = self._find(start), self._find(end)
        text = self.leaves[first][:head] + new + self.leaves[last][tail:]
        while (left := self._neighbour(first, -1)) is not None and not _holds(self.leaves[left], text):
            first, text = left, self.leaves[left] + text
        while (right := self._neighbour(last, 1)) is not None and not _holds(text, self.leaves[right]):
            last, text = right, text + self.leaves[right]
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._set(leaf, "")
        self._set(first, text)


def _holds(left: str, right: str) -> bool:
    """Whether no token can reach from left into right."""
    return bool(left) and bool(right) and not left[-1].isspace() and right[0] in " \t\n\r"


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """docs with n_tokens and tree, the sums that later edits start from.

    NULL text counts as empty and has no tokens. Every row is kept; input columns
    named n_tokens or tree are replaced.
    """

    @F.pandas_udf(TREE)
    def trees(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = token_counter(rank_file)
        for series in texts:
            made = [TokenTree(t or "", count) for t in series]
            yield pd.DataFrame({"chars": [t.chars for t in made], "tokens": [t.tokens for t in made]})

    return docs.withColumn("tree", trees("text")).withColumn("n_tokens", F.get("tree.tokens", F.lit(1)).cast("long"))


def apply_edits(counted: DataFrame, rank_file: str) -> DataFrame:
    """Apply the column edits (array of start, end, replacement) to counted texts with their trees.

    Places refer to the text before all edits, in code points; where two edits
    overlap, the one that starts first is cut short. Returns the table with text,
    tree and n_tokens after the edits, without edits, and with encoded_chars: the
    characters that had to be encoded again.
    """
    result = f"struct<text: string, tree: {TREE}, encoded_chars: long>"

    @F.pandas_udf(result)
    def edited(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        count = token_counter(rank_file)
        for texts, trees, edits in batches:
            rows = []
            for text, chars, tokens, wanted in zip(texts, trees["chars"], trees["tokens"], edits):
                if wanted is None or not len(wanted):
                    rows.append((text, {"chars": chars, "tokens": tokens}, 0))
                    continue
                tree, before = TokenTree(text or "", count, (chars, tokens)), len(text or "")
                for edit in sorted(wanted, key=lambda e: (e["start"], e["end"]), reverse=True):
                    end = min(edit["end"], before)
                    tree.replace(min(edit["start"], end), end, edit["replacement"] or "")
                    before = min(edit["start"], end)
                rows.append((tree.text, {"chars": tree.chars, "tokens": tree.tokens}, tree.encoded))
            yield pd.DataFrame(rows, columns=["text", "tree", "encoded_chars"])

    done = counted.withColumn("edits", edited("text", "tree", "edits"))
    changed = done.withColumns({"text": F.col("edits.text"), "tree": F.col("edits.tree"), "encoded_chars": F.col("edits.encoded_chars")})
    return changed.withColumn("n_tokens", F.get("tree.tokens", F.lit(1)).cast("long")).drop("edits")


def personal_edits(text: str) -> list[dict]:
    """Edits that mask e-mail addresses and long numbers."""
    return [
        {"start": m.start(), "end": m.end(), "replacement": mask} for pattern, mask in PERSONAL for m in pattern.finditer(text)
    ]


def masking_edits(texts: Column) -> Column:
    """The edits that mask personal data in each text."""

    @F.pandas_udf("array<struct<start: int, end: int, replacement: string>>")
    def edits(series: pd.Series) -> pd.Series:
        return pd.Series([personal_edits(t or "") for t in series], dtype=object)

    return edits(texts)
