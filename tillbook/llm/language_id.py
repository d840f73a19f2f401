"""Language identification with interpolated Kneser-Ney models of letters.

Texts are lower-cased, and everything that is no letter becomes a single space.  Each
language has a model over runs of four such characters.  All n-grams of one order are kept
in one sorted array of 64-bit hashes with a column of log probabilities per language, already
interpolated with the lower orders.  A text gets the language with the lowest cross-entropy
per character.  A text is rejected if even that is higher than what labelled texts of the
language show.

Models with too many n-grams for one process stay in tables, which the n-grams of the texts are
joined to.  Both ways use every n-gram and give the same cross-entropies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.words import kept_by_worker, mix, send_small_batches, text_blocks
from tillbook.plans.tables import table_path, workspace

ORDER = 4
UNKNOWN = "und"
# Models with more values (n-grams times languages) than this stay in tables.
MAX_VALUES = 5_000_000
# Cross-entropies are counted in steps of this size for the rejection limits.
_ENTROPY_STEP = 0.001
_PAD, _SPACE = 1, 32
_BUFFER = 2_000_000


def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return kept_by_worker("letters", lambda: np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``ORDER`` characters packed into 64 bits, and per text its first run and letter count.

    Each text is padded in front, so its first letter already ends a run.
    """
    lowered = [t.lower() for t in texts]
    pad = "\x01" * (ORDER - 1)
    codes = np.frombuffer(pad.join(["", *lowered]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t) + ORDER - 1 for t in lowered], np.int64)
    starts = np.cumsum(lengths) - lengths
    letter = _letters()[codes]
    codes = np.where(letter, codes, _SPACE)
    codes[codes > 0xFFFF] = 0xFFFD
    padding = (starts[:, None] + np.arange(ORDER - 1)).ravel()
    codes[padding] = _PAD
    keep = codes != _SPACE
    keep[1:] |= codes[:-1] != _SPACE
    after = padding[ORDER - 2 :: ORDER - 1] + 1
    after = after[after < len(codes)]
    keep[after] &= codes[after] != _SPACE
    counts = np.add.reduceat(letter, starts)
    ends = np.append(np.cumsum(keep) - keep, keep.sum())[np.append(starts, len(codes))]
    codes = codes[keep].astype(np.uint64)
    grams = codes[ORDER - 1 :].copy()
    for i in range(1, ORDER):
        grams |= codes[ORDER - 1 - i : len(codes) - i] << np.uint64(16 * i)
    inner = codes[ORDER - 1 :] != _PAD
    first = np.append(np.cumsum(inner) - inner, inner.sum())[ends - np.append(np.zeros(len(texts), int), ORDER - 1)]
    return grams[inner], first, counts


def _gram_counts(languages: list[str]) -> Callable:
    number = {name: i for i, name in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[np.ndarray]] = {}
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for language, parts in waiting.items():
                grams, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(grams), language), pa.int32()), pa.array(grams.view(np.int64)), pa.array(counts)],
                    names=["language", "gram", "n"],
                )
            waiting.clear()

        for batch in batches:
            for block in text_blocks(batch):
                grams, first, _ = letter_grams([t or "" for t in block["text"].to_pylist()])
                for i, language in enumerate(block["lang"].to_pylist()):
                    waiting.setdefault(number[language], []).append(grams[first[i] : first[i + 1]])
                size += len(grams)
            if size > _BUFFER:
                yield from flush()
                size = 0
        yield from flush()

    return run


def _grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, at = np.unique(keys, return_inverse=True)
    sums = np.zeros((len(unique), values.shape[1]))
    np.add.at(sums, at, values)
    return unique, sums


@dataclass
class LanguageModels:
    """Log probabilities of all languages by n-gram order, and the rejection limits."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: np.ndarray
    limits: np.ndarray

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """One row per n-gram, one column per language, in natural logarithms."""
        if order == 0:
            return np.broadcast_to(self.floor, (len(grams), len(self.languages)))
        keys, values = self.grams[order - 1]
        hashes = mix(grams)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        result = values[at]
        missing = np.flatnonzero(keys[at] != hashes)
        if len(missing):
            rest = grams[missing]
            lower = self.log_probabilities(rest & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            keys, values = self.contexts[order - 1]
            hashes = mix(rest >> np.uint64(16))
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            result[missing] = lower + np.where((keys[at] == hashes)[:, None], values[at], 0)
        return result

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each language, and the texts' letter counts."""
        grams, first, letters = letter_grams(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(np.diff(first))
        if len(full):
            sums[full] = np.add.reduceat(self.log_probabilities(grams), first[full], axis=0)
        return -sums / np.maximum(np.diff(first), 1)[:, None], letters


def kneser_ney(languages: list[str], grams: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Fit interpolated Kneser-Ney models to n-gram counts (a column per language).

    The lower orders count in how many different contexts a run was seen.
    """
    levels = {ORDER: (grams, counts)}
    for order in range(ORDER - 1, 0, -1):
        above, seen = levels[order + 1]
        levels[order] = _grouped(above & np.uint64((1 << 16 * order) - 1), (seen > 0).astype(float))
    floor = np.full(len(languages), 1 / (len(levels[1][0]) + 1))
    lower_keys, lower = np.zeros(1, np.uint64), floor[None, :]
    tables, contexts = [], []
    for order in range(1, ORDER + 1):
        keys, seen = levels[order]
        once, twice = (seen == 1).sum(0), (seen == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        before, totals = _grouped(keys >> np.uint64(16), seen)
        _, kinds = _grouped(keys >> np.uint64(16), (seen > 0).astype(float))
        weight = np.where(totals > 0, discount * kinds / np.maximum(totals, 1), 1)
        at = np.searchsorted(before, keys >> np.uint64(16))
        own = np.maximum(seen - discount, 0) / np.maximum(totals[at], 1)
        suffix = np.searchsorted(lower_keys, keys & np.uint64((1 << 16 * (order - 1)) - 1))
        probability = own + weight[at] * lower[suffix]
        lower_keys, lower = keys, probability
        for target, k, v in ((tables, keys, probability), (contexts, before, weight)):
            sort = np.argsort(mix(k))
            target.append((mix(k)[sort], np.log(v[sort]).astype(np.float32)))
    return LanguageModels(languages, tables, contexts, np.log(floor), np.full(len(languages), np.inf))


@dataclass
class StoredModels:
    """The same models as tables in a folder, for any number of n-grams."""

    languages: list[str]
    folder: str
    floor: float
    limits: np.ndarray

    def probabilities(self, grams: DataFrame, order: int = ORDER) -> DataFrame:
        """Add ``values``, a probability per language, to different n-grams in the column ``gram``."""
        spark = grams.sparkSession

        def by_language(name: str, key: str, value: str) -> DataFrame:
            pairs = F.map_from_entries(F.collect_list(F.struct("language", value)))
            return spark.read.parquet(f"{self.folder}/{name}-{order}").groupBy(key).agg(pairs.alias(name))

        asked = grams.select("gram", _context().alias("context"), _suffix(order - 1).alias("suffix"))
        if order == 1:
            asked = asked.withColumn("lower", F.array_repeat(F.lit(self.floor), len(self.languages)))
        else:
            lower = self.probabilities(asked.select(F.col("suffix").alias("gram")).distinct(), order - 1)
            asked = asked.join(lower.select(F.col("gram").alias("suffix"), F.col("values").alias("lower")), "suffix")
        weights = by_language("contexts", "context", "weight")
        found = asked.join(by_language("grams", "gram", "probability"), "gram", "left").join(
            F.broadcast(weights) if order == 1 else weights, "context", "left"
        )

        def value(lower: Column, language: Column) -> Column:
            weight = F.coalesce(F.try_element_at("contexts", language), F.lit(1.0))
            return F.coalesce(F.try_element_at("grams", language), lower * weight)

        return found.select("gram", F.transform("lower", value).alias("values"))

    def cross_entropies(self, texts: DataFrame) -> DataFrame:
        """``text_key``, ``letters`` and ``entropies`` of each different ``text`` with a letter."""
        spark = texts.sparkSession
        path = workspace(spark, "language_texts")
        different = texts.select(_text_key("text").alias("text_key"), "text").where("text is not null").dropDuplicates(["text_key"])
        different.mapInArrow(_text_grams, "text_key string, letters long, gram long, n long").write.parquet(path)
        grams = spark.read.parquet(path)
        valued = grams.join(self.probabilities(grams.select("gram").distinct()), "gram")
        sums = [(F.sum(-F.log(F.col("values")[i]) * F.col("n")) / F.sum("n")) for i in range(len(self.languages))]
        return valued.groupBy("text_key").agg(F.max("letters").alias("letters"), F.array(*sums).alias("entropies"))

    def verdicts(self, texts: DataFrame) -> DataFrame:
        """``text_key``, ``lang_pred``, ``score`` and ``accepted`` of each different ``text`` with a letter."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    entropies = np.array(batch["entropies"].to_pylist())
                    names, score, accepted = _verdicts(self, entropies, batch["letters"].to_numpy())
                    yield pa.RecordBatch.from_arrays(
                        [batch["text_key"], pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                        names=["text_key", "lang_pred", "score", "accepted"],
                    )

        return self.cross_entropies(texts).mapInArrow(run, "text_key string, lang_pred string, score double, accepted boolean")


def _text_key(text: Column | str) -> Column:
    return F.md5(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def _context() -> Column:
    return F.shiftrightunsigned("gram", 16)


def _suffix(order: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << 16 * order) - 1).cast("long"))


def _text_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch):
            grams, first, letters = letter_grams(block["text"].to_pylist())
            for i in np.flatnonzero(letters):
                found, counts = np.unique(grams[first[i] : first[i + 1]], return_counts=True)
                key = pa.array([block["text_key"][i].as_py()] * len(found), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [key, pa.array(np.full(len(found), letters[i], np.int64)), pa.array(found.view(np.int64)), pa.array(counts)],
                    names=["text_key", "letters", "gram", "n"],
                )


def store_models(languages: list[str], counts: DataFrame) -> StoredModels:
    """Fit what ``kneser_ney`` fits, in tables, to ``counts`` (``language, gram, n``)."""
    spark = counts.sparkSession
    folder = workspace(spark, "language_models")
    counts.select("language", "gram", "n").write.parquet(f"{folder}/counts-{ORDER}")
    for order in range(ORDER - 1, 0, -1):
        above = spark.read.parquet(f"{folder}/counts-{order + 1}")
        above.groupBy("language", _suffix(order).alias("gram")).agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/counts-{order}")
    floor = 1 / (spark.read.parquet(f"{folder}/counts-1").select("gram").distinct().count() + 1)
    for order in range(1, ORDER + 1):
        seen = spark.read.parquet(f"{folder}/counts-{order}").withColumn("context", _context())
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        share = once / F.greatest(once + 2 * twice, F.lit(1))
        # One row per language.
        discounts = F.broadcast(seen.groupBy("language").agg(F.least(F.greatest(share, F.lit(0.1)), F.lit(0.9)).alias("discount")))
        totals = seen.groupBy("language", "context").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
        totals.join(discounts, "language").withColumn("weight", F.col("discount") * F.col("kinds") / F.col("total")).write.parquet(
            f"{folder}/contexts-{order}"
        )
        contexts = spark.read.parquet(f"{folder}/contexts-{order}")
        # Single letters have one context per language.
        joined = seen.join(F.broadcast(contexts) if order == 1 else contexts, ["language", "context"])
        if order == 1:
            joined = joined.withColumn("lower", F.lit(floor))
        else:
            lower = spark.read.parquet(f"{folder}/grams-{order - 1}")
            lower = lower.select("language", F.col("gram").alias("suffix"), F.col("probability").alias("lower"))
            joined = joined.withColumn("suffix", _suffix(order - 1)).join(lower, ["language", "suffix"])
        own = F.greatest(F.col("n") - F.col("discount"), F.lit(0.0)) / F.col("total")
        joined.select("language", "gram", (own + F.col("weight") * F.col("lower")).alias("probability")).write.parquet(
            f"{folder}/grams-{order}"
        )
    return StoredModels(languages, folder, floor, np.full(len(languages), np.inf))


def _rejection_limits(scored: DataFrame, languages: list[str]) -> np.ndarray:
    """What 99 % of a language's labelled texts stay within, and a margin, from ``language`` and ``entropy`` of each text.

    The texts are counted by cross-entropy, so what leaves Spark doesn't grow with their number.
    """
    steps = F.ceil(F.col("entropy") / _ENTROPY_STEP).alias("steps")
    counts: pd.DataFrame = scored.groupBy("language", steps).agg(F.count(F.lit(1)).alias("n")).toPandas()
    limits = np.full(len(languages), np.inf)
    for language, own in counts.sort_values("steps").groupby("language"):
        within = own["n"].cumsum() >= 0.99 * own["n"].sum()
        limits[language] = own["steps"][within].iloc[0] * _ENTROPY_STEP + 1.0
    return limits


def train(labelled: DataFrame, max_values: int = MAX_VALUES) -> LanguageModels | StoredModels | None:
    """Fit a model per language to every row of ``labelled`` (``text`` and ``lang``).

    Rows without a language are left out; NULL texts add nothing.  The n-gram counts are
    gathered over all rows, and the models keep every n-gram: in memory up to ``max_values`` values,
    else in tables.  The rejection limit of a language comes from all its rows.  Returns None if no row has a language and a letter.
    """
    spark = labelled.sparkSession
    send_small_batches(spark)
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    rows = rows.where("lang is not null and text is not null").where(F.col("text").rlike(r"\p{L}"))
    # One row per language.
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    path = workspace(spark, "language_id")
    rows.mapInArrow(_gram_counts(languages), "language int, gram long, n long").groupBy("language", "gram").agg(
        F.sum("n").alias("n")
    ).write.parquet(path)
    table = spark.read.parquet(path)
    pairs = table.count()
    if not pairs:
        return None
    if pairs * len(languages) > max_values:
        models = store_models(languages, table)
        number = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
        own = rows.select(_text_key("text").alias("text_key"), number.alias("language"))
        scored = own.join(models.cross_entropies(rows), "text_key").select("language", F.expr("entropies[language]").alias("entropy"))
    else:
        found: pd.DataFrame = table.toPandas()
        grams, at = np.unique(found["gram"].to_numpy().view(np.uint64), return_inverse=True)
        counts = np.zeros((len(grams), len(languages)))
        counts[at, found["language"]] = found["n"]
        models = kneser_ney(languages, grams, counts)
        scored = rows.mapInArrow(_own_entropy(models), "language int, entropy double")
    models.limits = _rejection_limits(scored, languages)
    return models


def _own_entropy(models: LanguageModels) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                entropies, letters = models.cross_entropies(block["text"].to_pylist())
                own = np.array([models.languages.index(x) for x in block["lang"].to_pylist()])
                told = letters > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[told], pa.int32()), pa.array(entropies[np.arange(len(own)), own][told])],
                    names=["language", "entropy"],
                )

    return run


def _judge(models: LanguageModels | None, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    if models is None:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
    return _verdicts(models, *models.cross_entropies(texts))


def _verdicts(
    models: LanguageModels | StoredModels, entropies: np.ndarray, letters: np.ndarray
) -> tuple[list[str], np.ndarray, np.ndarray]:
    best = entropies.argmin(1)
    lowest = entropies[np.arange(len(best)), best]
    # The share of the best language if all were equally likely, for twenty characters.
    score = 1 / np.exp(20 * (lowest[:, None] - entropies)).sum(1)
    names = [models.languages[b] if n else UNKNOWN for b, n in zip(best, letters)]
    return names, np.where(letters > 0, score, 0.0), (letters > 0) & (lowest <= models.limits[best])


def predict_language(documents: DataFrame, models: LanguageModels | StoredModels | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to ``doc_id`` of every document.

    NULL texts and texts without a letter are ``und`` with score 0 and not accepted.  Equal
    cross-entropies go to the first language by name.  Only ``text`` is looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                names, score, accepted = _judge(models, [t or "" for t in block["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [block["doc_id"], pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                    names=["doc_id", "lang_pred", "score", "accepted"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if isinstance(models, StoredModels):
        judged = rows.withColumn("text_key", _text_key("text")).join(models.verdicts(rows), "text_key", "left")
        return judged.select(
            "doc_id",
            F.coalesce("lang_pred", F.lit(UNKNOWN)).alias("lang_pred"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
            F.coalesce("accepted", F.lit(False)).alias("accepted"),
        )
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def recognised_documents(documents: DataFrame, models: LanguageModels | StoredModels | None) -> DataFrame:
    """The rows of ``documents`` whose language is accepted, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                yield block.filter(pa.array(_judge(models, [t or "" for t in block["text"].to_pylist()])[2], pa.bool_()))

    if isinstance(models, StoredModels):
        accepted = models.verdicts(documents.select("text")).where("accepted")
        return documents.join(accepted, _text_key(documents["text"]) == accepted["text_key"], "left_semi")
    return documents.mapInArrow(run, documents.schema)


def held_out():
    """One document in four, by its id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by models that never saw the held-out ones."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    models = train(documents.where(~held_out()))
    return predict_language(documents, models).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
