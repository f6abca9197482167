"""Token counts that follow edits without encoding whole texts again.

Byte-pair encoding works within pre-tokens, so the count of a text is the sum
over its pre-tokens. A document keeps a segment tree whose leaves are runs of
pre-tokens with their characters and tokens. An edit re-splits from shortly
before its start until a boundary falls on an old leaf boundary again; only
those leaves and the sums above them change.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.corpus import read_corpus

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 64
#: Personal data and secrets to mask: mail addresses, network addresses, assigned keys and passwords.
PRIVATE = re.compile(r"[\w.+-]+@[\w-]+\.[\w.-]*\w|\b\d{1,3}(?:\.\d{1,3}){3}\b|(?<=\b)(?:password|secret|token|api_key)=\S+")
MASK = "<private>"
Edit = tuple[int, int, str]


class Vocabulary:
    """A rank file of base64 tokens; travels as bytes and is parsed where it is used."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = file.read()

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.ranks.splitlines())}
        return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def known(self) -> dict[str, int]:
        return {}

    def count(self, piece: str) -> int:
        """Tokens of one pre-token; frequent ones are remembered."""
        n = self.known.get(piece)
        if n is None:
            n = len(self.encoding.encode_ordinary(piece))
            if len(self.known) < 200_000:
                self.known[piece] = n
        return n


class TokenTree:
    """Characters and tokens per leaf and, above, per subtree; node 1 is the whole text."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.width = 1 << max(0, len(chars) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), dtype=np.int64)
        self.sums[self.width:self.width + len(chars)] = np.column_stack([chars, tokens]) if len(chars) else np.zeros((0, 2))
        level = self.width
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level:2] + self.sums[level + 1:2 * level:2]
            level //= 2
        self.encoded = 0

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf begins."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if char - start >= self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.width
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, edit: Edit, vocabulary: Vocabulary) -> str:
        """Replace text[start:end] and update the tree; returns the new text."""
        start, end, new = edit
        changed = text[:start] + new + text[end:]
        if not text:
            pieces = regex.findall(PATTERN, changed)
            self.put(0, len(changed), sum(map(vocabulary.count, pieces)))
            self.encoded += len(pieces)
            return changed
        # A pre-token depends on one character after the white space that follows it at most.
        first, at = self.leaf_at(max(0, start - 2))
        last, bound = self.leaf_at(min(max(end, start + 1), len(text)) - 1)
        bound += int(self.sums[self.width + last, 0])
        shift, tokens = len(changed) - len(text), 0
        begin = at
        for piece in regex.finditer(PATTERN, changed, pos=begin):
            while bound + shift < piece.end() and last + 1 < self.width and bound < len(text):
                last += 1
                bound += int(self.sums[self.width + last, 0])
            tokens += vocabulary.count(piece[0])
            self.encoded += 1
            if piece.end() == bound + shift and bound >= end:
                break
        self.put(first, bound + shift - begin, tokens)
        for leaf in range(first + 1, last + 1):
            self.put(leaf, 0, 0)
        return changed


def leaves(text: str | None, vocabulary: Vocabulary) -> tuple[list[int], list[int]]:
    """Characters and tokens of each run of 64 pre-tokens."""
    pieces = regex.findall(PATTERN, text or "")
    runs = [pieces[i:i + LEAF] for i in range(0, len(pieces), LEAF)]
    return [sum(map(len, run)) for run in runs], [sum(map(vocabulary.count, run)) for run in runs]


def private_spans(text: str | None) -> list[Edit]:
    """Edits that mask private data."""
    return [(m.start(), m.end(), MASK) for m in PRIVATE.finditer(text or "")]


def token_tree(text: Column, vocabulary: Vocabulary) -> Column:
    """struct(chars, tokens): the leaves of a text's tree, to be stored beside it; null and empty texts have none."""

    @F.pandas_udf("chars array<int>, tokens array<int>")
    def build(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([leaves(t, vocabulary) for t in texts], columns=["chars", "tokens"])

    return build(text)


def recount(text: Column, tree: Column, vocabulary: Vocabulary, edits: object = private_spans) -> Column:
    """struct(n_edits, n_tokens, n_encoded) after ``edits(text)``, a list of separate (start, end, new) spans.

    Edits apply from the last to the first, so that earlier positions stay
    valid. ``n_encoded`` counts the pre-tokens that had to be encoded again.
    """

    @F.pandas_udf("n_edits int, n_tokens long, n_encoded long")
    def apply(texts: pd.Series, trees: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text_, chars, tokens in zip(texts, trees["chars"], trees["tokens"], strict=True):
            spans = sorted(edits(text_), reverse=True)
            if spans:
                tree_ = TokenTree(chars, tokens)
                for span in spans:
                    text_ = tree_.edit(text_ or "", span, vocabulary)
                rows.append((len(spans), tree_.tokens, tree_.encoded))
            else:
                rows.append((0, int(sum(tokens)), 0))
        return pd.DataFrame(rows, columns=["n_edits", "n_tokens", "n_encoded"])

    return apply(text, tree)


def masked_token_counts(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Tokens of every document as it is and with private data masked.

    The vocabulary is a tiktoken rank file; by default the 50k byte-level one
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = Vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text", token_tree(F.col("text"), vocabulary).alias("tree"))
    masked = docs.withColumn("masked", recount(F.col("text"), F.col("tree"), vocabulary))
    return masked.select("doc_id", F.aggregate("tree.tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_tokens"),
                         F.col("masked.n_edits").alias("n_edits"), F.col("masked.n_tokens").alias("n_tokens_masked"),
                         F.col("masked.n_encoded").alias("n_encoded_again"))
