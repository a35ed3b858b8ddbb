"""Token counts of whole texts under a unigram vocabulary, without building the tokens.

The best segmentation of a word is found by dynamic programming over its
characters.  An Aho-Corasick automaton gives the vocabulary's matches ending at
each character, longest first; the program carries only the best score and the
number of pieces that reach it.  Of equal scores the first stays, which is the
longest last piece, as in the ``tokenizers`` library.
"""

from __future__ import annotations

import os
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mercato.llm.text import read_table, slices

MARK = "▁"
#: What a character outside the vocabulary costs beyond the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words kept per Python worker; at the limit the store starts anew.
KEPT = 1_000_000


def read_vocabulary(model_file: str) -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a sentencepiece model file."""
    model = SentencePieceProcessor(model_file=model_file)
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()))


class PieceCounts(dict):
    """Number of pieces of each word; the word's leading mark is implied."""

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.characters = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        text = MARK + word
        best, pieces = [0.0] + [float("-inf")] * len(text), [0] * (len(text) + 1)
        matches = self.matches.iter(text)
        end, match = next(matches, (-1, None))
        for at, character in enumerate(text):
            while end == at:
                score = best[at + 1 - match[0]] + match[1]
                if score > best[at + 1]:
                    best[at + 1], pieces[at + 1] = score, pieces[at + 1 - match[0]] + 1
                end, match = next(matches, (-1, None))
            if character not in self.characters and best[at] + self.unknown > best[at + 1]:
                best[at + 1], pieces[at + 1] = best[at] + self.unknown, pieces[at] + len(character.encode())
        if len(self) >= KEPT:
            self.clear()
        self[word] = pieces[-1]
        return pieces[-1]

    def of_text(self, text: str) -> int:
        """Pieces of a whole text, whose words each start with a mark in place of the blank before them."""
        words = text.replace(" ", MARK).split(MARK)
        if not words[0]:  # the text is empty or starts with a mark of its own
            del words[0]
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def piece_counts(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounts:
    """One store per Python worker, which outlives its tasks."""
    return PieceCounts(vocabulary)


def count_tokens(documents: DataFrame, vocabulary: tuple[tuple[str, float], ...]) -> DataFrame:
    """Number of tokens of each row's whole ``text``: ``document`` (a struct of all columns but ``text``), ``n_tokens``.

    ``vocabulary`` holds (piece, score); characters outside it count as their
    UTF-8 bytes.  NULL and empty texts have none; repeated rows count alike.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("document")
    rows = documents.select(kept, "text")

    def count(batches):
        store = piece_counts(vocabulary)
        for part in slices(batches):
            n = [store.of_text(text or "") for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("document"), pa.array(n, pa.int64())], names=["document", "n_tokens"])

    return rows.mapInArrow(count, f"document {rows.schema['document'].dataType.simpleString()}, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count of every document under the pieces and scores of a 32,000-piece vocabulary."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_vocabulary(model_file))
    return counted.select("document.*", "n_tokens")
