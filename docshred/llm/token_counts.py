"""Token counts under a unigram vocabulary, without building the tokens.

The best segmentation of a text has the largest sum of piece scores.  An Aho-Corasick automaton
lists every vocabulary piece at every position, and dynamic programming carries only the best
score and its number of pieces.  Ties go to the longer last piece, as in the tokenizers that use
such vocabularies.  No piece continues from a word into the white space after it, so words are
solved one by one and each distinct word once per worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: White space becomes this sign, which pieces hold only in front.
MARK = "▁"
CHUNK = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: A character without a piece costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED = 400_000


def read_vocabulary(model_file: str) -> dict[str, float]:
    """Scores of the ordinary pieces of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    skip = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not skip(i)}


class PieceCounter(dict):
    """Word to (number of pieces, score) of its best segmentation.  A character without a piece
    counts as its UTF-8 bytes."""

    def __init__(self, vocabulary: dict[str, float]) -> None:
        import ahocorasick

        super().__init__()
        if any(MARK in p.lstrip(MARK) for p in vocabulary):
            raise ValueError("a piece holds white space after another character; words can't be solved alone")
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> tuple[int, float]:
        best, count, unknown = [0.0], [0], self.unknown
        matches, at = self.pieces.iter(word), -1
        end, (size, score) = next(matches, (len(word), (0, 0.0)))
        for at, char in enumerate(word):
            top, pieces, single = None, 0, False
            while end == at:  # longest first
                value = best[at + 1 - size] + score
                if top is None or value > top:
                    top, pieces = value, count[at + 1 - size] + 1
                single |= size == 1
                end, (size, score) = next(matches, (len(word), (0, 0.0)))
            if not single and (top is None or best[at] + unknown > top):
                top, pieces = best[at] + unknown, count[at] + len(char.encode("utf-8", "surrogatepass"))
            best.append(top)
            count.append(pieces)
        found = (count[-1], best[-1])
        if len(word) < 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def count(self, text: str) -> tuple[int, float]:
        """Pieces and score of a text, which starts with a space of its own."""
        found = [self[w] for w in CHUNK.findall(MARK + text.replace(" ", MARK))] if text else []
        return sum(n for n, _ in found), sum(s for _, s in found)


_COUNTERS: dict[str, PieceCounter] = {}


def counter(model_file: str) -> PieceCounter:
    """The worker's counter for a vocabulary file, which tasks on one worker share."""
    if model_file not in _COUNTERS:
        _COUNTERS[model_file] = PieceCounter(read_vocabulary(model_file))
    return _COUNTERS[model_file]


def count_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, n_chars, n_tokens, score`` for every row of ``docs`` (``doc_id, text``).

    Null and empty texts have 0 tokens; repeated rows are counted each; other columns are
    ignored.  ``model_file`` must be readable on the executors; by default
    ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = counter(path)
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            found = [pieces.count(t) for t in texts]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_chars": [len(t) for t in texts],
                                "n_tokens": [n for n, _ in found], "score": [float(s) for _, s in found]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {id_type}, n_chars long, n_tokens long, score double")
