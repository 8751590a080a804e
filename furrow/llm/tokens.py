"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character, and a
Viterbi pass carries only the best score and that path's piece count.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from furrow.llm.batches import texts, with_results

SPACE = "▁"
#: How far below the worst piece an unknown character scores.
UNKNOWN = 10.0
#: Words whose counts a task remembers at most.
REMEMBERED = 400_000


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model file, without control, unknown and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.IsControl, model.IsUnknown, model.IsByte, model.IsUnused)
    return {model.IdToPiece(i): model.GetScore(i) for i in range(model.GetPieceSize()) if not any(f(i) for f in special)}


class PieceCounter(dict):
    """Counts by word, made when first asked for.

    A text is cut before blanks that follow something else, and around line breaks, if no
    piece reaches across such a place; the best path then consists of the parts' best paths.
    """

    def __init__(self, vocabulary: dict[str, float]):
        super().__init__()
        import ahocorasick  # needed here alone; the other operators work without it

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.values(), default=0.0) - UNKNOWN
        apart = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in vocabulary)
        self.parts = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if apart else r"(?s:.+)").findall

    def __missing__(self, word: str) -> int:
        count = self.viterbi(word)
        if len(word) <= 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def viterbi(self, word: str) -> int:
        """Tokens of the best path; of equal paths into a character, the one whose last piece is longest.

        A character that is no piece by itself may stand alone as unknown and counts its UTF-8 bytes.
        """
        score, count = [0.0], [0]
        matches = self.automaton.iter(word) if len(self.automaton) else iter(())
        end, found = next(matches, (len(word), None))
        for i, character in enumerate(word):
            best, pieces, alone = None, 0, False
            while end == i:  # longest first
                length, value = found
                alone |= length == 1
                total = score[i + 1 - length] + value
                if best is None or total > best:
                    best, pieces = total, count[i + 1 - length] + 1
                end, found = next(matches, (len(word), None))
            if not alone and (best is None or score[i] + self.unknown > best):
                best, pieces = score[i] + self.unknown, count[i] + len(character.encode())
            score.append(best)
            count.append(pieces)
        return count[-1]

    def total(self, text: str | None) -> int:
        """Tokens of a text, which gets a leading blank as the tokenizer gives it; none for null or empty."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.parts(SPACE + text.replace(" ", SPACE))))


def count_tokens(docs: DataFrame, vocabulary: dict[str, float], text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``. The vocabulary, tens of thousands of pieces, goes to every task."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        counter = PieceCounter(sent.value)
        return lambda batch: [[counter.total(t.decode() if t else None) for t in texts(batch, text)]]

    return with_results(docs, text, prepare, [T.StructField("n_tokens", T.LongType())])
