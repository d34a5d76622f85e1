"""SentencePiece encoding and decoding of whole texts.

A text is cut before each run of spaces into words, which pieces never cross.  The
substrings of a word that are in the piece table are the edges of its lattice.  Models of the
byte-pair kind don't want the path with the best sum of scores but the one left by merging
the best neighbours first, so that is how the lattice is walked.  Each task keeps the words it
has met, as most words of a text are common ones.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import sentencepiece_model_pb2

from gridlens.llm.text_arrays import chunks

SPACE = "▁"  # the model's visible form of a space
ORDINARY, BYTE = 1, 6  # kinds of pieces in a model file
SHORT = 64  # longer words are merged by way of a heap
NO_PIECE = (np.inf, None)
KNOWN_WORDS, KNOWN_PARTS = 100_000, 250_000  # what a task keeps; the first it meets are the common ones


class PieceModel:
    """The pieces of a byte-pair model file that has byte pieces for unknown characters."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        self.ranks = {p.piece: (-p.score, i) for i, p in enumerate(model.pieces) if p.type == ORDINARY}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.plain = [p.piece.replace(SPACE, " ").encode() if p.type == ORDINARY else b"" for p in model.pieces]
        for byte, i in self.bytes.items():
            self.plain[i] = bytes([byte])
        # Characters that stand side by side in some piece; between others no piece reaches.
        self.joined = {p[i : i + 2] for p in self.ranks for i in range(len(p) - 1)}
        self.words: dict[str, list[int]] = {}
        self.parts: dict[str, list[int]] = {}

    def encode_word(self, word: str) -> list[int]:
        """The ids of a word, put together from parts that no piece reaches across."""
        ids, start, joined, parts = [], 0, self.joined, self.parts
        for i in range(1, len(word) + 1):
            if word[i - 1 : i + 1] not in joined:
                part = word[start:i]
                found = parts.get(part)
                if found is None:
                    found = self.merge(part)
                    if len(parts) < KNOWN_PARTS:
                        parts[part] = found
                ids += found
                start = i
        return ids

    def merge(self, word: str) -> list[int]:
        """Merges neighbouring parts of a word, best score first, then from the left, as
        long as a piece spells both together."""
        ranks, size = self.ranks, len(word)
        if word in ranks and size == 1:
            return [ranks[word][1]]
        if size <= SHORT:
            cuts = list(range(size + 1))
            cost = lambda i: ranks.get(word[cuts[i] : cuts[i + 2]], NO_PIECE)[0]
            costs = [ranks.get(word[i : i + 2], NO_PIECE)[0] for i in range(size - 1)]
            while costs and (best := min(costs)) < np.inf:
                i = costs.index(best)
                del cuts[i + 1], costs[i]
                if i:
                    costs[i - 1] = cost(i - 1)
                if i < len(costs):
                    costs[i] = cost(i)
            return self._ids(word, cuts)
        end = list(range(1, size + 1)) + [0]  # where the part that starts here ends; 0: none does
        before = list(range(-1, size))
        edges = [(ranks[pair][0], i, i + 1, i + 2) for i in range(size - 1) if (pair := word[i : i + 2]) in ranks]
        heapq.heapify(edges)
        while edges:
            _, left, middle, right = heapq.heappop(edges)
            if end[left] != middle or end[middle] != right:
                continue
            end[left], end[middle] = right, 0
            before[right] = left
            if right < size and (edge := ranks.get(word[left : end[right]])):
                heapq.heappush(edges, (edge[0], left, right, end[right]))
            if left and (edge := ranks.get(word[before[left] : right])):
                heapq.heappush(edges, (edge[0], before[left], left, right))
        return self._ids(word, [0, *(e for e in end if e)])

    def _ids(self, word: str, cuts: Sequence[int]) -> list[int]:
        """The ids of the parts between cuts; a character without piece becomes its bytes."""
        ids = []
        for start, end in zip(cuts, cuts[1:]):
            piece = self.ranks.get(word[start:end])
            ids += [piece[1]] if piece else [self.bytes[b] for b in word[start:end].encode("utf-8", "replace")]
        return ids

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        if not text:
            return ids
        words, known = text.split(" "), self.words
        if "" in words or SPACE in text:
            shown = SPACE + text.replace(" ", SPACE)
            words = [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", shown)]
        for word in words:
            found = known.get(word)
            if found is None:
                found = self.encode_word(SPACE + word)
                if len(known) < KNOWN_WORDS:
                    known[word] = found
            ids += found
        return ids

    def decode(self, ids: Sequence[int]) -> str:
        """The text of some ids, without the space put before the first word."""
        return b"".join(map(self.plain.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Adds to ``docs`` (text) the piece ``ids`` of each text and whether they decode to
    exactly this text (``restored``).

    ``model`` is a model file, by default the one in the folder TOKENIZER_DIR.  Null counts
    as an empty text, which has no ids.  Only a text that itself holds the model's sign for a
    space isn't restored.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel(_model_path(model)))

    @F.pandas_udf("ids array<int>, restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = shared.value
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch]
            for part in chunks(texts):
                ids, restored = [], []
                for text in texts[part]:
                    found = pieces.encode(text)
                    restored.append(pieces.decode(found) == text)
                    ids.append(np.array(found, np.int32))
                yield pd.DataFrame({"ids": ids, "restored": restored})

    # Declared nondeterministic, so that Spark doesn't repeat the call for each field.
    kept = docs.drop("ids", "restored")
    return kept.withColumn("_encoded", encode.asNondeterministic()("text")).select(
        *[F.col(f"`{c}`") for c in kept.columns], "_encoded.ids", "_encoded.restored")


def decode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Adds to ``docs`` (ids) the ``text`` that the ids stand for; null for null."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel(_model_path(model)))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda ids: None if ids is None else shared.value.decode(ids))

    return docs.withColumn("text", decode("ids"))


def run_encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs).drop("text")
