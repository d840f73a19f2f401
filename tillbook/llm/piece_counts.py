"""Token counts under a unigram piece vocabulary, shared along a trie of words.

A text's words are segmented into vocabulary pieces with the highest added score.  The distinct
words of a block of texts are inserted in a trie.  The best score and piece count of a prefix
depend on the prefix alone, so each trie node is computed once for all words that run through it;
a node where a word ends holds the word's count.

The vocabulary file ranks its pieces by frequency.  A piece scores minus the logarithm of its
rank, as Zipf's law has it, and no model is trained.  A character without a piece costs one token per
UTF-8 byte.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.words import kept_by_worker, text_blocks
from tillbook.plans.tables import table_path

SPACE = "▁"
# The counts of earlier blocks are kept up to this many words.
MAX_WORDS = 1_000_000
_BYTE_SCORE = -20.0


class PieceCounter:
    """Counts the pieces of words under scored pieces."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        # ends[c] holds the lengths of the pieces whose last letter is c.
        lengths: dict[str, set[int]] = {}
        for piece in scores:
            lengths.setdefault(piece[-1], set()).add(len(piece))
        self.ends = {c: sorted(n) for c, n in lengths.items()}

    def count(self, words: list[str]) -> list[int]:
        """Number of pieces of each word.

        Sorted words visit the trie depth first, so the path to the current node is all that
        must be kept: its best scores and piece counts by depth.
        """
        order = sorted(range(len(words)), key=words.__getitem__)
        result = [0] * len(words)
        best, pieces, path = [0.0], [0], ""
        get, ends = self.scores.get, self.ends
        for i in order:
            word = words[i]
            if word != path:
                shared = len(os.path.commonprefix((path, word)))
                del best[shared + 1 :], pieces[shared + 1 :]
                for end in range(shared + 1, len(word) + 1):
                    last = word[end - 1]
                    size = len(last.encode("utf-8", "surrogatepass"))
                    top, count = best[end - 1] + _BYTE_SCORE * size, pieces[end - 1] + size
                    for n in ends.get(last, ()):
                        if n > end:
                            break
                        score = get(word[end - n : end])
                        if score is not None and (score := score + best[end - n]) > top:
                            top, count = score, pieces[end - n] + 1
                    best.append(top)
                    pieces.append(count)
                path = word
            result[i] = pieces[len(word)]
        return result


def rank_scores(pieces: list[str]) -> dict[str, float]:
    """Scores of pieces listed from the most to the least frequent."""
    return {piece: -math.log(rank) for rank, piece in enumerate(pieces, 2) if piece}


def _counter(model_file: str) -> tuple[PieceCounter, dict[str, int]]:
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return PieceCounter(rank_scores([model.id_to_piece(i) for i in sorted(plain, key=lambda i: -model.get_score(i))])), {}


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Tokens of every whole text: ``doc_id``, ``n_words`` and ``n_tokens``.

    Words are separated by any white space, which the pieces count as a mark in front of a word.
    NULL and empty texts have none.  Repeated rows stay, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = kept_by_worker(("pieces", model_file), lambda: _counter(model_file))
        for batch in batches:
            for block in text_blocks(batch):
                texts = [(t or "").split() for t in block["text"].to_pylist()]
                fresh = list({word for text in texts for word in text}.difference(known))
                known.update(zip(fresh, counter.count([SPACE + word for word in fresh])))
                totals = [sum(map(known.__getitem__, text)) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [block["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(totals, pa.int64())],
                    names=["doc_id", "n_words", "n_tokens"],
                )
                if len(known) > MAX_WORDS:
                    known.clear()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def piece_file(folder: str | None = None) -> str:
    """The ranked piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and token counts of every document."""
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), piece_file())
