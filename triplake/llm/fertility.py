"""Rejects documents whose text a public vocabulary splits unlike other text of the same language.

Fertility is measured over whole texts: characters per token, the share of tokens that fall back to
single bytes, and the entropy of the document's tokens. What is usual depends on the language, and for
entropy and spreads on the length, in which they vary smoothly. ``USUAL`` holds it as fixed numbers, so
no amount of poor text changes how a document is judged. A document is rejected when it lies ``FAR``
spreads below the usual in characters per token or entropy, ``JOINTLY`` in both together, or ``FAR``
above it in byte fallback.

A language that ``USUAL`` lacks is judged by the best tenth of its texts, which poor ones can only shift
noticeably when they make up most of the language. Texts of a null language may be in any, so they are
held to the lowest numbers of ``USUAL``, or to their best tenth if that is lower still.

Plain rules come first: too few words, or too many words inside repeated windows of three words.

Null and empty texts have no words and are rejected. Repeated rows are judged alike. Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .words import Memo, kept_by_worker

FAR, JOINTLY = 8.0, 5.0
LEAST_SPREAD = 0.02  # of what is usual, or of all tokens for byte fallback
CHARS_SPREAD = 0.9  # of characters per token, times the root of the number of tokens
#: Characters per token, the entropy that long texts approach, and what a text lacks of it times the root of
#: its number of tokens. Medians of good prose under the 32,000-piece vocabulary; others need their own.
USUAL = {"de": (2.24, 6.95, 12.6), "en": (2.22, 7.20, 14.8), "es": (1.94, 7.03, 13.5), "fr": (1.98, 6.86, 11.6)}
BEST = {"_chars": 0.9, "_entropy": 0.9, "_bytes": 0.1}  # where the best tenth begins
TO_BEST = 1.28  # spreads from the centre to there
REMEMBERED = 150_000  # words a worker keeps, in about 60 MB
SYMBOLS = b"#*$%&|<>"
NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))  # separators, and all but the first byte of a character
MEASURES = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,"
            " n_tokens: long, byte_share: double, entropy: double>")


def words_in_repeats(numbers: np.ndarray) -> int:
    """Words inside windows of three that occur more than once; equal words have equal numbers."""
    if len(numbers) < 4:
        return 0
    a, b, c = numbers[:-2], numbers[1:-1], numbers[2:]
    if numbers.max() < 1 << 21:
        windows = a << 42 | b << 21 | c
    else:
        windows = np.unique(a << 32 | b, return_inverse=True)[1] << 32 | c
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = times[which] > 1
    inside = np.zeros(len(numbers), bool)
    for i in range(3):
        inside[i:len(numbers) - 2 + i] |= repeated
    return int(inside.sum())


class Gauge:
    """Measures whole texts under one vocabulary. Words are encoded one by one and remembered."""

    def __init__(self, model: bytes):
        pieces = SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
        self.tokens = Memo(lambda word: np.array(pieces.encode(word.decode()), "<u4").tobytes(), limit=REMEMBERED)

    def measure(self, text: bytes) -> tuple:
        self.tokens.trim()
        words = text.split()
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        tokens = np.frombuffer(b"".join(map(self.tokens.__getitem__, words)), "<u4")
        byte_share = entropy = 0.0
        if len(tokens):
            shares = np.unique(tokens.astype(np.uint16 if len(self.is_byte) <= 1 << 16 else np.uint32),
                               return_counts=True)[1] / len(tokens)
            byte_share, entropy = float(self.is_byte[tokens].mean()), float(-(shares * np.log2(shares)).sum())
        places = dict(zip(words, range(len(words))))
        numbers = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
        return (len(words), len(text.translate(None, NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)), words_in_repeats(numbers), len(tokens), byte_share, entropy)


@kept_by_worker
def gauge(model: bytes) -> Gauge:
    return Gauge(model)


def measures(text: Column, model_path: str) -> Column:
    """Plain and tokeniser measures of each text. The vocabulary file is read once, by the caller."""
    with open(model_path, "rb") as file:
        model = file.read()
    kind = pa.struct([(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                "n_repeat_words", "n_tokens")]
                     + [("byte_share", pa.float64()), ("entropy", pa.float64())])

    @F.arrow_udf(MEASURES)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = gauge(model).measure
        for texts in batches:
            rows = [of(t.as_py()) for t in texts]
            columns = zip(*rows) if rows else [[]] * kind.num_fields
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))

    # Declared nondeterministic so that filters on the result don't measure each text once more.
    return measure.asNondeterministic()(F.coalesce(text, F.lit("")).cast("binary"))


def judge(measured: DataFrame, language: str = "lang", least_words: int = 50, most_repeats: int = 50,
          usual: dict[str, tuple[float, float, float]] = USUAL) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with a column ``measures``.

    ``measured`` is read twice, once for languages that ``usual`` lacks.
    """
    m, lang = F.col("measures"), F.col(language)
    failed = (m["n_words"] < least_words) | (100 * m["n_repeat_words"] > most_repeats * m["n_words"])
    short = 1 / F.sqrt(F.greatest(m["n_tokens"], F.lit(1)))

    def expected(of) -> Column:
        own = [F.when(lang == name, of(*numbers)) for name, numbers in usual.items()]
        return F.coalesce(*own, F.least(*(of(*numbers) for numbers in usual.values())))

    chars, entropy = expected(lambda c, _, __: F.lit(c)), expected(lambda _, most, lack: most - lack * short)
    judged = measured.withColumns({
        "base_failed": failed, "_listed": F.coalesce(lang.isin(*usual), F.lit(False)), "_language": lang,
        "_chars": F.try_divide(m["word_chars"], m["n_tokens"]) / chars, "_entropy": m["entropy"] / entropy,
        "_bytes": m["byte_share"]})
    best = (judged.filter(~F.col("base_failed") & ~F.col("_listed")).groupBy(F.col("_language").alias("_l"))
            .agg(*(F.percentile_approx(c, F.lit(q)).alias(f"{c}_best") for c, q in BEST.items())))
    judged = judged.join(F.broadcast(best), F.col("_language").eqNullSafe(F.col("_l")), "left")

    def below(c: str, spread: Column) -> Column:
        centre = F.col(f"{c}_best") * (1 - TO_BEST * LEAST_SPREAD)
        centre = F.when(lang.isNull(), F.least(centre, F.lit(1.0))).otherwise(centre)
        return (F.col(c) / F.coalesce(centre, F.lit(1.0)) - 1) / spread

    low = (below("_chars", F.greatest(F.lit(LEAST_SPREAD), CHARS_SPREAD * short / chars)),
           below("_entropy", F.lit(LEAST_SPREAD)))
    more_bytes = (F.col("_bytes") - F.coalesce("_bytes_best", F.lit(0.0))) / LEAST_SPREAD
    odd = (low[0] < -FAR) | (low[1] < -FAR) | (low[0] + low[1] < -JOINTLY) | (more_bytes > FAR)
    return (judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False)))
            .drop("_listed", "_language", "_l", *BEST, *(f"{c}_best" for c in BEST)))
